"""Trade returns under each cost model, computed from `entry_price` and `exit_price`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.settings import Slippage

TOTAL_LOSS_RETURN = -1.0


def gross_return() -> Column:
    return F.expr("(exit_price - entry_price) / entry_price")


def flat_fee_return(fee: float) -> Column:
    """Compute the net return with both entry and exit fees charged on the entry price."""
    return gross_return() - 2 * fee


def notional_fee_return(fee: float) -> Column:
    """Compute the net return on entry notional, charging each fill's fee on its own notional."""
    gross = gross_return()
    return gross - fee * (2 + gross)


def exposure() -> Column:
    """Compute the notional per unit of capital. Requires the position sizing columns."""
    return F.expr("capital_fraction * leverage")


def leveraged_return(fee: float, multiplier: Column | float) -> Column:
    """Compute the return on capital for an exposure multiplier, capping the loss at 100%."""
    return F.greatest(multiplier * notional_fee_return(fee), F.lit(TOTAL_LOSS_RETURN))


def returns_after_slippage(slippage: Slippage) -> dict[str, Column]:
    """Build columns for slippage-adjusted fill prices, returns and PnL."""
    entry_fill = F.col("entry_price") + slippage.per_fill
    exit_fill = F.col("exit_price") - slippage.per_fill
    gross = (exit_fill - entry_fill) / entry_fill
    net = gross - 2 * slippage.fee
    return {
        "entry_slippage": F.lit(slippage.per_fill),
        "exit_slippage": F.lit(slippage.per_fill),
        "entry_price_real": entry_fill,
        "exit_price_real": exit_fill,
        "gross_return_real": gross,
        "net_return_real": net,
        "pnl": net * slippage.position_size,
    }
