"""Rolling windows over the live feed.

Each symbol's latest bars are kept as state between batches. A micro-batch loads the state for its
symbols, appends its own bars, and applies the batch operators unchanged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.barriers import result_label
from wickline.functions.costs import flat_fee_return
from wickline.functions.decisions import is_confident
from wickline.functions.kernels import SERVING_BARS
from wickline.operators.candles import filter_after_watermarks, series_by_symbol
from wickline.operators.features import with_complete_features
from wickline.operators.labels import trade_exits
from wickline.operators.ledger import with_equity
from wickline.operators.lookups import broadcast_by_count, build_date_filter
from wickline.operators.series import Series, running_max
from wickline.operators.signals import with_scores
from wickline.schemas import (
    ARRIVAL_ORDER,
    BAR_COLUMNS,
    BAR_KEY,
    FEATURES,
    TABLE_SCHEMAS,
)
from wickline.settings import Strategy
from wickline.sources.folders import checkpoint
from wickline.sources.plain_tables import Write
from wickline.streaming.carried import KeyedStateStore
from wickline.streaming.runner import BatchHandler

Emitter = Callable[[DataFrame], Write]

HISTORY_COLUMNS = TABLE_SCHEMAS["candles"]
BALANCE_COLUMNS = {"symbol": "string", "balance": "double"}
PAPER_TRADE_COLUMNS = {
    "symbol": "string",
    "entry_time": "timestamp",
    "exit_time": "timestamp",
    "entry_price": "double",
    "exit_price": "double",
    "result": "string",
    "pnl": "double",
    "equity": "double",
}


def filter_in_order_bars(messages_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Keep messages whose `ts` is later than any previously received for the same symbol.

    This drops duplicates, corrections and late bars, so emitted rows never need updating.
    """
    arrivals = Series.of(
        filter_after_watermarks(messages_df, history_df), ["symbol"], ARRIVAL_ORDER
    )
    running_max_df = arrivals.preceding(latest_ts=running_max("ts")).rows
    return running_max_df.where("latest_ts IS NULL OR ts > latest_ts").select(
        *BAR_COLUMNS
    )


def _build_lookback_handler(
    lookback_store: KeyedStateStore,
    lookback_size: int,
    process_bars: Callable[[Series, int], list[Write]],
) -> BatchHandler:
    """Build a handler that passes each batch's accepted bars and their history to `process_bars`.

    Up to `lookback_size` earlier bars are prepended per symbol. `recency` is 0 for new bars and
    numbers the earlier ones from 1, most recent first.
    """

    def process_batch(messages_df: DataFrame, batch_id: int) -> list[Write]:
        # State holds at most `lookback_size` bars per symbol, so no series needs splitting.
        state = Series(
            ("symbol",), ("ts",), lookback_store.fetch(messages_df, batch_id)
        )
        history_df = state.latest(lookback_size, "recency").rows
        new_bars_df = filter_in_order_bars(messages_df, state.rows).withColumn(
            "recency", F.lit(0)
        )
        bars = series_by_symbol(checkpoint(history_df.unionByName(new_bars_df)))
        latest_bars_df = bars.keep(*BAR_COLUMNS).latest(lookback_size, "recency").rows
        return process_bars(bars, batch_id) + lookback_store.saving(
            latest_bars_df, batch_id
        )

    return process_batch


def live_features(lookback_store: KeyedStateStore, emit: Emitter) -> BatchHandler:
    """Build a handler that emits `price` and serving features for accepted bars that have them all."""

    def process_bars(bars: Series, _: int) -> list[Write]:
        features_df = bars.rolling(
            with_complete_features(serving=True, keep=["close"])
        ).rows.where("recency = 0")
        return [emit(features_df.selectExpr(*BAR_KEY, "close AS price", *FEATURES))]

    return _build_lookback_handler(lookback_store, SERVING_BARS - 1, process_bars)


def live_labels(
    lookback_store: KeyedStateStore, strategy: Strategy, emit: Emitter
) -> BatchHandler:
    """Build a handler that emits each accepted bar's label in the batch containing its exit bar."""

    def process_bars(bars: Series, _: int) -> list[Write]:
        labeled_df = _get_newly_closed_trades(bars, strategy).withColumn(
            "label", result_label()
        )
        return [
            emit(labeled_df.selectExpr(*BAR_KEY, "label", "exit_time AS decided_ts"))
        ]

    return _build_lookback_handler(lookback_store, strategy.max_hold, process_bars)


def build_paper_trade_handler(
    lookback_store: KeyedStateStore,
    balance_store: KeyedStateStore,
    read_scores: Callable[[], DataFrame],
    strategy: Strategy,
    emit: Emitter,
) -> BatchHandler:
    """Build a handler that emits high-confidence trades as they close, with realised equity.

    Open trades are derived from the lookback bars, so they need no separate state. Scores are
    reloaded in each batch, so a score applies if it is stored by the time its trade closes.
    """

    def process_bars(bars: Series, batch_id: int) -> list[Write]:
        closed_df = checkpoint(_get_newly_closed_trades(bars, strategy))
        score_filter = build_date_filter(closed_df) & is_confident(
            "prob", strategy.threshold
        )
        closed_keys = broadcast_by_count(closed_df.select(*BAR_KEY), closed_df.count())
        trades_df = checkpoint(
            with_scores(
                closed_df,
                read_scores()
                .where(score_filter)
                .join(closed_keys, list(BAR_KEY), "left_semi"),
            )
            .withColumnsRenamed({"ts": "entry_time", "close": "entry_price"})
            .withColumn("pnl", flat_fee_return(strategy.fee))
            .join(balance_store.fetch(closed_df, batch_id), "symbol", "left")
        )
        equity_series = with_equity(
            Series.of(trades_df, ["symbol"], ["exit_time", "entry_time"])
        )
        ledger = equity_series.with_columns(equity=F.expr("nvl(balance, 1) * equity"))
        final_equity = F.max_by("equity", F.struct(*ledger.order))
        balances_df = ledger.aggregate(final_equity.alias("balance"))
        return [emit(ledger.rows), *balance_store.saving(balances_df, batch_id)]

    return _build_lookback_handler(lookback_store, strategy.max_hold, process_bars)


def _get_newly_closed_trades(bars: Series, strategy: Strategy) -> DataFrame:
    """Return entry bars and exit details for trades that close on one of the batch's new bars."""
    is_final = (F.col("result") != "timeout") | (
        F.col("bars_held") == strategy.max_hold
    )
    return (
        bars.rolling(trade_exits(strategy))
        .rows.where(is_final)
        .where("bars_held >= recency")
    )
