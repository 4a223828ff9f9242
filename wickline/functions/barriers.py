"""Take-profit and stop-loss barriers for a long trade opened at a bar's close.

Barriers are inclusive, a bar that touches both counts as a take-profit, and orders fill at the
barrier even if the price gaps past it. All three assumptions bias results in the strategy's favour.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from wickline.settings import Strategy

TAKE_PROFIT, STOP_LOSS, UNDECIDED = 1, 0, -1

LOOKAHEAD_COLUMNS = ("best_high", "stopped", "fallback_price")


def upper_barrier(take_profit: Column | float) -> Column:
    return F.col("close") * (1 + take_profit)


def lower_barrier(stop_loss: float) -> Column:
    return F.col("close") * (1 - stop_loss)


def lead_values(
    column: Column | str, window: WindowSpec, num_bars: int
) -> list[Column]:
    """Return the column's value in each of the next `num_bars` bars; null past the series end."""
    return [F.lead(column, offset).over(window) for offset in range(1, num_bars + 1)]


def lookahead_columns(window: WindowSpec, strategy: Strategy) -> dict[str, Column]:
    """Build columns that resolve a trade for any take-profit, so sweeps look ahead only once.

    `best_high` is the highest price reached up to and including the bar that hits the stop-loss.
    `stopped` is true if the stop-loss is hit. `fallback_price` is the exit price if the take-profit
    is not reached: the stop-loss price or the last close, or null if there is no later bar.
    """
    highs, lows, closes = (
        lead_values(name, window, strategy.max_hold)
        for name in ("high", "low", "close")
    )
    stop_price = lower_barrier(strategy.stop_loss)
    best_high = F.lit(None)
    for high, low in zip(reversed(highs), reversed(lows), strict=True):
        best_high = F.greatest(high, F.when(low > stop_price, best_high))
    stopped = F.coalesce(
        *(F.when(low <= stop_price, True) for low in lows), F.lit(False)
    )
    return {
        "best_high": best_high,
        "stopped": stopped,
        "fallback_price": F.when(stopped, stop_price).otherwise(
            F.coalesce(*reversed(closes))
        ),
    }


def lookahead_label(take_profit: Column | float) -> Column:
    """Label a row by the first barrier hit. Requires the lookahead columns."""
    return (
        F.when(F.col("best_high") >= upper_barrier(take_profit), TAKE_PROFIT)
        .when(F.col("stopped"), STOP_LOSS)
        .otherwise(UNDECIDED)
    )


def lookahead_exit_price(take_profit: Column | float) -> Column:
    """Return the trade's exit price. Requires the lookahead columns."""
    target = upper_barrier(take_profit)
    return F.when(F.col("best_high") >= target, target).otherwise(
        F.col("fallback_price")
    )


def result_label() -> Column:
    """Map a trade's `result` column to its label."""
    result = F.col("result")
    return (
        F.when(result == "tp", TAKE_PROFIT)
        .when(result == "sl", STOP_LOSS)
        .otherwise(UNDECIDED)
    )


def is_decided() -> Column:
    return F.col("label") != UNDECIDED
