"""Trade ledgers: ordered trades with compounded equity and capital.

Every signal opens a trade, even while an earlier trade is still open, and returns compound in entry
order. All monetary amounts are therefore proportional to a running product, so no loop is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import costs
from wickline.functions.validity import is_finite, is_positive
from wickline.operators.labels import trade_exits
from wickline.operators.series import Series, running_max, running_product
from wickline.operators.signals import entries
from wickline.settings import Sizing, Slippage, Strategy

TRADE_ORDER = ("entry_time", "trade_id")
CURVE_COLUMNS = ("equity", "peak", "drawdown")
FILL_COLUMNS = ("exit_time", "entry_price", "exit_price", "result")


def stored_trades(trade_log: DataFrame, is_valid: Column) -> Series:
    """Return each run's valid trades, deduplicated and in entry order."""
    return Series.of(trade_log, ["run_id"], TRADE_ORDER).where(is_valid).drop_repeats()


def has_finite_pnl() -> Column:
    return is_finite(F.col("pnl"))


def has_prices() -> Column:
    return is_positive(F.col("entry_price")) & is_positive(F.col("exit_price"))


def is_ruin() -> Column:
    return F.col("pnl") <= costs.TOTAL_LOSS_RETURN


def with_equity(trades: Series, stop_after: Column | None = None) -> Series:
    """Add `equity`, the running product of 1 + `pnl`, and its pre-trade value `equity_before`.

    If `stop_after` is given, each series is truncated after the first trade that matches it.
    """
    growth = 1 + F.col("pnl")
    cumulative_growth = running_product(growth)
    if stop_after is None:
        compounded = trades.preceding(equity_before=cumulative_growth)
    else:
        compounded = trades.preceding(
            equity_before=cumulative_growth, ended=running_max(stop_after)
        )
        compounded = compounded.transform(
            lambda df: df.where("ended IS NOT TRUE").drop("ended")
        )
    return compounded.with_columns(equity=F.col("equity_before") * growth)


def with_drawdown(trades: Series) -> Series:
    """Add `peak` and `drawdown`. The peak starts at the first trade's equity, not at 1."""
    return (
        trades.preceding(peak=running_max("equity"))
        .with_columns(peak=F.greatest("peak", "equity"))
        .with_columns(drawdown=F.try_divide("equity", "peak") - 1)
    )


def with_capital(trades: Series, fee: float) -> Series:
    """Size trades by `leverage`, `initial_capital` and `capital_fraction`, until a total loss.

    Adds position size, fees and PnL in USD, capital before and after each trade, and equity.
    """
    exposure = costs.exposure()
    returns = trades.with_columns(
        net_return=exposure * costs.notional_fee_return(fee),
        pnl=costs.leveraged_return(fee, exposure),
    )
    capital = F.expr("initial_capital * equity_before")
    margin = capital * F.col("capital_fraction")
    notional = margin * F.col("leverage")
    quantity = notional / F.col("entry_price")
    gross_pnl = F.expr("exit_price - entry_price") * quantity
    entry_fee = fee * notional
    exit_fee = fee * quantity * F.col("exit_price")
    return with_equity(returns, stop_after=is_ruin()).with_columns(
        capital_before=capital,
        margin_used=margin,
        position_notional=notional,
        quantity=quantity,
        gross_pnl_usd=gross_pnl,
        entry_fee_usd=entry_fee,
        exit_fee_usd=exit_fee,
        fees_usd=entry_fee + exit_fee,
        pnl_usd=gross_pnl - (entry_fee + exit_fee),
        capital_after=F.expr("initial_capital * equity"),
    )


def signal_trades(bars: Series, scores: DataFrame, strategy: Strategy) -> Series:
    """Return each symbol's trades under the strategy, with times, prices and `gross_return`."""
    return as_trades(entries(bars, scores, strategy, trade_exits(strategy)))


def as_trades(entry_bars: Series) -> Series:
    """Convert entry bars with exit columns to the `signal_trades` schema."""
    trades = entry_bars.with_columns(entry_time=F.col("ts"), entry_price=F.col("close"))
    return trades.keep("entry_time", *FILL_COLUMNS).with_columns(
        gross_return=costs.gross_return()
    )


def flat_fee_ledger(trades: Series, fee: float) -> DataFrame:
    """Build an unleveraged ledger from `signal_trades`, allocating all capital to each trade."""
    net_return = costs.flat_fee_return(fee)
    curve = with_drawdown(
        with_equity(trades.with_columns(net_return=net_return, pnl=net_return))
    )
    return_columns = ("gross_return", "net_return", "pnl")
    return curve.rows.select(
        "symbol", "entry_time", *FILL_COLUMNS, *return_columns, *CURVE_COLUMNS
    )


def margin_ledger(trades: Series, fee: float, sizing: Sizing) -> DataFrame:
    """Build a leveraged ledger from `signal_trades`, charging fees on notional."""
    sizing_columns = {name: F.lit(float(value)) for name, value in vars(sizing).items()}
    curve = with_drawdown(with_capital(trades.with_columns(**sizing_columns), fee))
    return curve.rows.selectExpr(
        "symbol",
        "entry_time",
        *FILL_COLUMNS,
        "gross_return",
        "net_return",
        "pnl AS leveraged_return",
        "leverage",
        "margin_used",
        "position_notional",
        "quantity",
        "gross_pnl_usd",
        "entry_fee_usd",
        "exit_fee_usd",
        "fees_usd",
        "pnl_usd",
        "capital_before",
        "capital_after",
        "pnl",
        "capital_after AS equity_capital",
        *CURVE_COLUMNS,
    )


def repriced_ledger(trades: Series, slippage: Slippage) -> DataFrame:
    """Reprice a ledger with slippage and higher fees, recomputing its equity and drawdown."""
    slippage_columns = costs.returns_after_slippage(slippage)
    fills = trades.keep(*FILL_COLUMNS)
    curve = with_drawdown(with_equity(fills.with_columns(**slippage_columns)))
    return curve.rows.select(*fills.columns, *slippage_columns, *CURVE_COLUMNS)
