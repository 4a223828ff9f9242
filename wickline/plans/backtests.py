"""Jobs that evaluate, reprice and resize the stored ledgers of previous backtest runs."""

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.literals import create_literal_df
from wickline.operators import exposure, ledger, limits, metrics, runs, sweeps
from wickline.operators.lookups import broadcast_if_small
from wickline.operators.positions import drop_overlapping_trades
from wickline.operators.series import Series
from wickline.settings import (
    LEVERAGED_MODE,
    Sizing,
    Slippage,
    Strategy,
    require_fraction,
)
from wickline.sources.folders import resolved
from wickline.sources.ledgers import (
    ROW_POSITION_COLUMNS,
    WHOLE_KEY,
    WHOLE_LEDGER,
    read_ledger,
)
from wickline.sources.tables import read_table
from wickline.sources.workspace import Workspace

# If a ledger already has these columns, metrics use the stored values instead of recomputing them.
_STORED_CURVE_COLUMNS = ("equity", "drawdown")


def _read_booked_trades(spark: SparkSession, data_dir: str) -> Series:
    trade_log = read_table(spark, data_dir, "trade_log")
    return ledger.stored_trades(trade_log, ledger.has_finite_pnl())


def _read_priced_trades(spark: SparkSession, data_dir: str) -> Series:
    return ledger.stored_trades(
        read_table(spark, data_dir, "trade_log"), ledger.has_prices()
    )


def _read_ledger_series(spark: SparkSession, path: str) -> Series:
    ledger_df, key, order_columns = read_ledger(spark, path)
    bucket = F.expr("trade_id div 16384") if order_columns[0] == "trade_id" else None
    return Series.of(ledger_df, [key], order_columns, bucket)


def _build_ledger_report(
    spark: SparkSession, path: str, leverage_hint: float
) -> DataFrame:
    """Return one metrics row per series in a stored ledger, or one no-trade row if it is empty."""
    trades = _read_ledger_series(spark, path)
    (key,), expected_keys = trades.keys, trades.rows.select(*trades.keys).distinct()
    if expected_keys.isEmpty():
        placeholder_key = WHOLE_LEDGER if key == WHOLE_KEY else None
        expected_keys = create_literal_df(
            spark, [(placeholder_key,)], **dict(expected_keys.dtypes)
        )
    booked_trades = trades.where(ledger.has_finite_pnl())
    return metrics.backtest_report(
        booked_trades, expected_keys, F.lit(float(leverage_hint))
    )


def backtest_metrics(
    spark: SparkSession,
    data_dir: str,
    ledger_path: str | None = None,
    leverage_hint: float = 1.0,
) -> DataFrame:
    """Report the six performance metrics and the leverage of every recorded run.

    If `ledger_path` is set, report on that ledger instead. It needs `pnl` and a row order, and is
    grouped by run if possible, otherwise by symbol, otherwise treated as a single series.
    `leverage_hint` is used if the ledger does not specify leverage.
    """
    if ledger_path is not None:
        return _build_ledger_report(spark, ledger_path, leverage_hint)
    recorded_runs = read_table(spark, data_dir, "backtest_runs").select(
        "run_id", "mode", "leverage"
    )
    trade_log = read_table(spark, data_dir, "trade_log", optional=_STORED_CURVE_COLUMNS)
    trades = ledger.stored_trades(trade_log, ledger.has_finite_pnl())
    fallback_leverage = F.coalesce("leverage", runs.default_leverage_for_mode())
    return metrics.backtest_report(trades, recorded_runs, fallback_leverage).drop(
        "mode", "leverage"
    )


def ledger_file_report(
    spark: SparkSession,
    data_dir: str,
    ledger_paths: tuple[str, ...] = ("ledger", "leveraged_ledger"),
    labels: tuple[str, ...] = (),
    leverage_hint: float = 1.0,
) -> DataFrame:
    """Compare metrics across stored ledgers with plain, leveraged, repriced or minimal schemas.

    Relative paths are resolved against `data_dir`. `labels` defaults to the paths.
    """

    def build_labeled_report(path: str, label: str) -> DataFrame:
        report = _build_ledger_report(
            spark, resolved(spark, data_dir, path), leverage_hint
        )
        series = F.coalesce(report[0].cast("string"), F.lit(WHOLE_LEDGER)).alias(
            "series"
        )
        return report.select(
            F.lit(label).alias("ledger"), series, *metrics.METRICS, "leverage_used"
        )

    labeled_paths = zip(ledger_paths, labels or ledger_paths, strict=True)
    return reduce(
        DataFrame.unionByName,
        (build_labeled_report(path, label) for path, label in labeled_paths),
    )


def latest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the metrics of each symbol's most recently written run."""
    latest_runs = runs.latest_runs(read_table(spark, data_dir, "backtest_runs"))
    trade_log = read_table(spark, data_dir, "trade_log", optional=_STORED_CURVE_COLUMNS)
    latest_run_trades = trade_log.join(
        broadcast_if_small(latest_runs.select("run_id")), "run_id", "left_semi"
    )
    trades = ledger.stored_trades(latest_run_trades, ledger.has_finite_pnl())
    report = metrics.backtest_report(
        trades, latest_runs, runs.default_leverage_for_mode()
    )
    return report.select(*latest_runs.columns, *metrics.METRICS, "leverage_used")


def validate_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply option defaults to every run and flag invalid runs with a rejection reason."""
    validated_runs = runs.validate_runs(read_table(spark, data_dir, "backtest_runs"))
    return validated_runs.select("run_id", *runs.OPTION_DEFAULTS, "valid", "problem")


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equity, running peak and drawdown after every trade of every run."""
    curve = ledger.with_drawdown(
        ledger.with_equity(_read_booked_trades(spark, data_dir))
    )
    return curve.rows.select(
        "trade_id", "run_id", "entry_time", "pnl", *ledger.CURVE_COLUMNS
    )


def slippage_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slippage: Slippage = Slippage(),
    ledger_path: str | None = None,
) -> DataFrame:
    """Reprice the ledgers with slippage and higher fees, store them and report their metrics.

    If `ledger_path` is set, reprice that ledger from another job instead of the recorded runs.
    """
    if ledger_path is None:
        trades = _read_priced_trades(spark, data_dir)
    else:
        trades = _read_ledger_series(spark, ledger_path).where(ledger.has_prices())
    workspace = Workspace(spark, output_dir)
    repriced_ledger = ledger.repriced_ledger(trades, slippage).drop(
        *ROW_POSITION_COLUMNS
    )
    stored_ledger = workspace.store("repriced_ledger", repriced_ledger)
    workspace.report(
        "repriced_ledger", metrics.curve_metrics(stored_ledger, trades.keys)
    )
    return stored_ledger


def leveraged_capital(
    spark: SparkSession, data_dir: str, fee: float = Strategy.fee
) -> DataFrame:
    """Recompute margin, notional, fees and capital for each leveraged run from its options."""
    leveraged_runs = read_table(spark, data_dir, "backtest_runs").where(
        F.col("mode") == LEVERAGED_MODE
    )
    sizings = runs.valid_sizings(leveraged_runs)
    trades = _read_priced_trades(spark, data_dir).keep("entry_price", "exit_price")
    sized_trades = ledger.with_capital(
        trades.transform(lambda df: df.join(sizings, "run_id")), fee
    )
    return sized_trades.rows.select(
        "trade_id",
        "run_id",
        "capital_before",
        "margin_used",
        "position_notional",
        "quantity",
        "fees_usd",
        "pnl_usd",
        "capital_after",
        ledger.is_ruin().alias("ruined"),
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's drawdown periods, with their depth, duration and recovery."""
    curve = ledger.with_drawdown(
        ledger.with_equity(_read_booked_trades(spark, data_dir))
    )
    return exposure.underwater_episodes(curve.keep("peak", "drawdown").settle())


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run by day: trade counts by exit type, wins, return and closing equity."""
    return metrics.daily_results(read_table(spark, data_dir, "trade_log"))


def trade_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent open trades per run, which compounded equity does not reflect."""
    return exposure.concurrent_trades(read_table(spark, data_dir, "trade_log"))


def cost_model_comparison(
    spark: SparkSession,
    data_dir: str,
    flat_fee: float = Strategy.fee,
    slippage: Slippage = Slippage(),
) -> DataFrame:
    """Compare each run's metrics under flat fees, fees on notional, and slippage."""
    return sweeps.compute_cost_model_metrics(
        _read_priced_trades(spark, data_dir), flat_fee, slippage
    )


def leverage_sweep(
    spark: SparkSession,
    data_dir: str,
    leverages: tuple[float, ...] = (1.0, 2.0, 3.0, 5.0, 10.0),
    capital_fractions: tuple[float, ...] = (0.25, 0.5, 1.0),
    initial_capital: float = Sizing.initial_capital,
    fee: float = Strategy.fee,
) -> DataFrame:
    """Report each ledger's growth, drawdown and ruin over a grid of leverages and capital fractions."""
    sizings = [
        Sizing(leverage, initial_capital, fraction)
        for leverage, fraction in product(leverages, capital_fractions)
    ]
    return sweeps.compute_sizing_metrics(
        _read_priced_trades(spark, data_dir), sizings, fee
    )


def single_position_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop overlapping trades so each run holds one position at a time, then recompute equity."""
    trades = _read_booked_trades(spark, data_dir).keep("exit_time", "pnl")
    non_overlapping_trades = (
        drop_overlapping_trades(trades).settle().numbered("number", "taken")
    )
    return ledger.with_equity(non_overlapping_trades).rows.selectExpr(
        "trade_id",
        "run_id",
        "number + 1 AS trade_no",
        "entry_time",
        "exit_time",
        "pnl",
        "equity",
    )


def breakeven_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the highest fee per side, up to 1%, at which each run still breaks even."""
    return limits.find_break_even_fee(_read_priced_trades(spark, data_dir))


def max_safe_leverage(
    spark: SparkSession,
    data_dir: str,
    drawdown_limit: float = 0.2,
    fee: float = Strategy.fee,
) -> DataFrame:
    """Solve for the highest leverage, up to 100, that keeps each run within a drawdown limit."""
    require_fraction("drawdown_limit", drawdown_limit)
    return limits.find_max_safe_leverage(
        _read_priced_trades(spark, data_dir), fee, drawdown_limit
    )
