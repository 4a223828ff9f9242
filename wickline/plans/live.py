"""Streaming jobs on the live feed, polls, scores and trades.

Each job processes all available files and returns its output table, unless `pace` keeps it running
continuously. When restarted with the same `output_dir`, it resumes without losing or duplicating
rows. Feed files must land in message arrival order; the order of rows within a file, and of files
within a micro-batch, does not matter.

Micro-batches only append files to an output, so downstream readers and streams can consume it.
"""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions.clock import MINUTE, floor_time
from wickline.functions.decisions import is_confident
from wickline.functions.literals import create_literal_df
from wickline.functions.validity import is_probability, is_valid_bar
from wickline.ml.classifier import with_probability
from wickline.operators import polls
from wickline.operators.candles import invalid_rows
from wickline.operators.deliveries import (
    delivery_counts,
    delivery_mismatches,
    delivery_summary,
)
from wickline.operators.feed import first_arrivals
from wickline.operators.ledger import has_finite_pnl
from wickline.operators.signals import hourly_signal_counts
from wickline.plans.stages import load_or_train_model, stored_scores
from wickline.schemas import (
    BAR_KEY,
    BAR_VALUES,
    FEATURE_SCHEMA,
    LABEL_SCHEMA,
    TABLE_SCHEMAS,
    to_ddl,
)
from wickline.settings import Boosting, Pace, Strategy
from wickline.sources.compaction import STATE_DIR, compact_days
from wickline.sources.folders import checkpoint, children
from wickline.sources.plain_tables import CsvLog, DayTable, RevisionTable, Write
from wickline.sources.tables import read_table, stream_table
from wickline.sources.workspace import JOURNALS_DIR, Workspace
from wickline.streaming import arrivals, history, upserts
from wickline.streaming.carried import KeyedStateStore
from wickline.streaming.publishing import SignalOutputs
from wickline.streaming.runner import (
    BatchHandler,
    get_committed_batch_count,
    build_foreach_batch_writer,
    build_parquet_stream_writer,
    run_streams,
)

# Paper trades use a slightly lower take-profit than the model's training labels.
PAPER_STRATEGY = Strategy(take_profit=0.0020)

_BAR_KEY_COLUMNS = {"symbol": "string", "ts": "timestamp"}
_REVISION = {"revision": "int"}
_SIGNAL_COLUMNS = {
    "ts": "timestamp",
    "price": "double",
    "probability": "double",
    "alert": "boolean",
}


def _run_stream(
    workspace: Workspace,
    pace: Pace,
    name: str,
    stream: DataFrame,
    handler: BatchHandler,
    after_batch: Callable[[], None] = lambda: None,
    **others: DataStreamWriter,
) -> None:
    """Run a streaming query, storing its journal and checkpoint under `name`."""
    writer = build_foreach_batch_writer(
        stream, workspace.journal(name), handler, after_batch
    )
    if get_committed_batch_count(workspace.journals[name]):
        # Rerun the callback in case a shutdown interrupted it after the last committed batch.
        after_batch()
    run_streams(workspace, pace, **{name: writer}, **others)


def _get_seen_keys_table(
    workspace: Workspace,
    name: str,
    key_columns: dict[str, str],
    time_column: str = "ts",
) -> DayTable:
    return workspace.plain(
        DayTable, f"{STATE_DIR}/{name}", key_columns, tuple(key_columns), time_column
    )


def _get_lookback_state(workspace: Workspace, name: str) -> KeyedStateStore:
    return KeyedStateStore(
        workspace, f"{STATE_DIR}/{name}", history.HISTORY_COLUMNS, "symbol"
    )


def _build_scoring_outputs(
    workspace: Workspace,
    name: str,
    leading_columns: dict[str, str],
    model: PipelineModel | None,
    threshold: float,
) -> tuple[SignalOutputs, history.Emitter]:
    """Return the log and alert outputs, and a function that scores feature rows for the log."""
    outputs = SignalOutputs(
        workspace, name, leading_columns | _SIGNAL_COLUMNS, "ts", F.col("alert")
    )

    def score_features(features: DataFrame) -> Write:
        scored_df = with_probability(model, features, "probability")
        is_alert = is_confident("probability", threshold)
        return outputs.log.appending(scored_df.withColumn("alert", is_alert))

    return outputs, score_features


def _publish_signals(
    workspace: Workspace, pace: Pace, name: str, lines: DataFrame, threshold: float
) -> SignalOutputs:
    """Publish each distinct line once, deduplicating against a state table rather than the log."""
    columns = TABLE_SCHEMAS["logged_signals"]
    is_alert = is_confident("probability", threshold)
    outputs = SignalOutputs(workspace, name, columns, "logged_at", is_alert)
    seen_keys = _get_seen_keys_table(workspace, outputs.log.name, columns, "logged_at")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> list[Write]:
        new_lines = arrivals.filter_unseen_rows(
            batch_df.distinct(), seen_keys, batch_id
        )
        return [seen_keys.appending(new_lines), outputs.log.appending(new_lines)]

    _run_stream(
        workspace, pace, outputs.log.name, lines, publish_batch, outputs.send_alerts
    )
    return outputs


def _read_valid_feed(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return stream_table(spark, data_dir, "candle_feed", pace).where(is_valid_bar())


def live_signal_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    pace: Pace = Pace(),
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Score the latest bar of every poll, log each score, raise alerts and report failed polls."""
    workspace = Workspace(spark, output_dir)
    model = load_or_train_model(workspace, data_dir, model_path, strategy, boosting)
    poll_columns = {"poll_id": "bigint", "symbol": "string", "logged_at": "timestamp"}
    outputs, score_features = _build_scoring_outputs(
        workspace, "poll", poll_columns, model, strategy.threshold
    )
    seen_keys = _get_seen_keys_table(
        workspace, "poll_scores", poll_columns, "logged_at"
    )

    def score_new_polls(batch_df: DataFrame, batch_id: int) -> list[Write]:
        new_polls = arrivals.filter_unseen_rows(
            batch_df.dropDuplicates(["poll_id"]), seen_keys, batch_id
        )
        return [seen_keys.appending(new_polls), score_features(new_polls)]

    stream = stream_table(spark, data_dir, "candle_polls", pace)
    features = polls.compute_poll_features(stream).withColumnRenamed(
        "polled_at", "logged_at"
    )
    failure_writer = build_parquet_stream_writer(
        polls.failed_polls(stream), workspace.path("reports/failed_polls")
    )
    send_alerts = outputs.send_alerts
    _run_stream(
        workspace,
        pace,
        "poll_scores",
        features,
        score_new_polls,
        send_alerts,
        failed_polls=failure_writer,
    )
    return outputs.log.read()


def stream_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    pace: Pace = Pace(),
    strategy: Strategy = Strategy(),
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Score each closed feed bar exactly once, log it with the bar's timestamp and raise alerts."""
    workspace = Workspace(spark, output_dir)
    model = load_or_train_model(workspace, data_dir, model_path, strategy, boosting)
    outputs, score_features = _build_scoring_outputs(
        workspace, "feed", {"symbol": "string"}, model, strategy.threshold
    )
    handler = history.live_features(
        _get_lookback_state(workspace, "feed_scores"), score_features
    )
    feed = _read_valid_feed(spark, data_dir, pace)
    _run_stream(workspace, pace, "feed_scores", feed, handler, outputs.send_alerts)
    return outputs.log.read()


def stream_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Store deduplicated feed bars, keeping the first arrival, and quarantine invalid messages."""
    workspace = Workspace(spark, output_dir)
    columns = TABLE_SCHEMAS["candles"] | {
        "msg_id": "bigint",
        "received_at": "timestamp",
    }
    table = workspace.plain(DayTable, "live_candles", columns, BAR_KEY)

    def append_new_bars(messages: DataFrame, batch_id: int) -> list[Write]:
        bars = first_arrivals(messages, *BAR_VALUES)
        return [table.appending(arrivals.filter_unseen_rows(bars, table, batch_id))]

    feed = stream_table(spark, data_dir, "candle_feed", pace)
    quarantine_writer = build_parquet_stream_writer(
        invalid_rows(feed), workspace.path("quarantine/candle_feed")
    )
    _run_stream(
        workspace,
        pace,
        table.name,
        feed.where(is_valid_bar()),
        append_new_bars,
        invalid_messages=quarantine_writer,
    )
    return table.read()


def stream_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append serving features for each new feed bar, computed from its symbol's last 200 bars."""
    workspace = Workspace(spark, output_dir)
    table = workspace.plain(DayTable, "live_features", FEATURE_SCHEMA, BAR_KEY)
    handler = history.live_features(
        _get_lookback_state(workspace, table.name), table.appending
    )
    _run_stream(
        workspace, pace, table.name, _read_valid_feed(spark, data_dir, pace), handler
    )
    return table.read()


def stream_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Append each feed bar's label as soon as its outcome is known."""
    workspace = Workspace(spark, output_dir)
    columns = {**LABEL_SCHEMA, "decided_ts": "timestamp"}
    table = workspace.plain(DayTable, "live_labels", columns, BAR_KEY)
    handler = history.live_labels(
        _get_lookback_state(workspace, table.name), strategy, table.appending
    )
    _run_stream(
        workspace, pace, table.name, _read_valid_feed(spark, data_dir, pace), handler
    )
    return table.read()


def stream_paper_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    strategy: Strategy = PAPER_STRATEGY,
    scores_path: str | None = None,
) -> DataFrame:
    """Paper-trade the feed using stored scores, appending each trade and the updated equity on exit."""
    workspace = Workspace(spark, output_dir)
    table_spec = history.PAPER_TRADE_COLUMNS, ("symbol", "entry_time"), "exit_time"
    ledger = workspace.plain(DayTable, "paper_ledger", *table_spec)
    lookback_state = _get_lookback_state(workspace, ledger.name)
    balance_state = KeyedStateStore(
        workspace, f"{STATE_DIR}/balances", history.BALANCE_COLUMNS, "symbol"
    )
    read_scores = partial(stored_scores, spark, data_dir, scores_path)
    handler = history.build_paper_trade_handler(
        lookback_state, balance_state, read_scores, strategy, ledger.appending
    )
    _run_stream(
        workspace, pace, ledger.name, _read_valid_feed(spark, data_dir, pace), handler
    )
    return ledger.read()


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    threshold: float = Strategy.threshold,
) -> DataFrame:
    """Stream the signal log and raise one alert for every distinct line above the threshold."""
    lines = stream_table(spark, data_dir, "logged_signals", pace)
    alert_lines = lines.where(is_confident("probability", threshold))
    return _publish_signals(
        Workspace(spark, output_dir), pace, "logged", alert_lines, threshold
    ).alerts()


def publish_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    threshold: float = Strategy.threshold,
) -> DataFrame:
    """Publish deduplicated signals to a CSV log and raise alerts for those above the threshold."""
    lines = stream_table(spark, data_dir, "logged_signals", pace)
    valid_lines = lines.where(is_probability(F.col("probability")))
    return _publish_signals(
        Workspace(spark, output_dir), pace, "published", valid_lines, threshold
    ).log.read()


def signal_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_dir: str | None = None,
) -> DataFrame:
    """Aggregate the CSV log lines and alerts that downstream consumers receive, by symbol and hour.

    The signals are published first unless `published_dir` points to the output of `publish_signals`.
    Both consumers depend only on path, format and schema. The alert stream has its own checkpoint.
    """
    workspace = Workspace(spark, output_dir)
    columns = TABLE_SCHEMAS["logged_signals"]
    if published_dir is None:
        publish_signals(spark, data_dir, workspace.root)
    publisher_workspace = Workspace(spark, published_dir or workspace.root)
    alerts = spark.readStream.schema(to_ddl(columns)).parquet(
        publisher_workspace.path("published_alerts")
    )
    sink_path = workspace.path("received_alerts")
    run_streams(
        workspace,
        Pace(),
        received_alerts=build_parquet_stream_writer(alerts, sink_path),
    )
    lines = publisher_workspace.plain(CsvLog, "published_log", columns, ()).read()
    return hourly_signal_counts(
        lines, spark.read.schema(to_ddl(columns)).parquet(sink_path)
    )


def signal_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_dir: str | None = None,
    threshold: float = Strategy.threshold,
) -> DataFrame:
    """Count missing, duplicate and unexpected published log lines and alerts per symbol.

    The signals are published first unless `published_dir` points to the output of `publish_signals`,
    which is then read without modification. A line that has landed but has not been processed yet
    counts as missing. The `delivery_faults` report lists every mismatched line.
    """
    workspace = Workspace(spark, output_dir)
    columns = TABLE_SCHEMAS["logged_signals"]
    if published_dir is None:
        publish_signals(spark, data_dir, workspace.root, threshold=threshold)
    publisher_workspace = Workspace(spark, published_dir or workspace.root)
    # List downstream files first, so a concurrent publisher cannot make a valid line look unexpected.
    alerts = spark.read.schema(to_ddl(columns)).parquet(
        publisher_workspace.path("published_alerts")
    )
    lines = publisher_workspace.plain(CsvLog, "published_log", columns, ()).read()
    expected_lines = read_table(spark, data_dir, "logged_signals").where(
        is_probability(F.col("probability"))
    )
    counts = checkpoint(delivery_counts(expected_lines, lines, alerts, threshold))
    workspace.report("delivery_faults", delivery_mismatches(counts))
    return delivery_summary(counts)


def stream_signal_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    threshold: float = Strategy.threshold,
) -> DataFrame:
    """Join incoming scores with feed prices and append the results to a CSV signal log."""
    workspace = Workspace(spark, output_dir)
    log = workspace.plain(
        CsvLog, "signal_log", arrivals.SIGNAL_LOG_COLUMNS, ("ts", "symbol")
    )
    table_spec = arrivals.JOIN_SIDE_COLUMNS, arrivals.JOIN_SIDE_KEY
    join_state = workspace.plain(DayTable, f"{STATE_DIR}/{log.name}", *table_spec)

    def join_scores_with_prices(join_sides: DataFrame, batch_id: int) -> list[Write]:
        new_rows = arrivals.filter_unseen_rows(
            arrivals.deduplicate_join_sides(join_sides), join_state, batch_id
        )
        lines = arrivals.build_completed_log_lines(new_rows, join_state, threshold)
        return [join_state.appending(new_rows), log.appending(lines)]

    scores = stream_table(spark, data_dir, "model_scores", pace)
    feed = stream_table(spark, data_dir, "candle_feed", pace)
    _run_stream(
        workspace,
        pace,
        log.name,
        arrivals.union_join_sides(scores, feed),
        join_scores_with_prices,
    )
    return log.read()


def stream_gap_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Record gaps of missing minutes in each symbol's feed and count those that arrive late."""
    workspace = Workspace(spark, output_dir)
    table_spec = upserts.GAP_COLUMNS | _REVISION, upserts.GAP_KEY, "gap_end"
    gaps = workspace.plain(RevisionTable, "feed_gaps", *table_spec)
    seen_keys = _get_seen_keys_table(workspace, gaps.name, _BAR_KEY_COLUMNS)
    watermark_state = KeyedStateStore(
        workspace, f"{STATE_DIR}/feed_marks", upserts.WATERMARK_COLUMNS, "symbol"
    )

    def upsert_gaps(messages: DataFrame, batch_id: int) -> list[Write]:
        new_bars = arrivals.filter_unseen_rows(
            first_arrivals(messages), seen_keys, batch_id
        )
        watermarks = watermark_state.fetch(new_bars, batch_id)
        updates = upserts.compute_gap_updates(new_bars, watermarks, gaps).withColumn(
            "revision", F.lit(batch_id)
        )
        new_watermarks = upserts.get_latest_watermarks(
            watermarks.union(new_bars.select(*BAR_KEY))
        )
        return [
            seen_keys.appending(new_bars),
            gaps.appending(updates),
            *watermark_state.saving(new_watermarks, batch_id),
        ]

    feed = _read_valid_feed(spark, data_dir, pace).withColumn(
        "ts", floor_time("ts", MINUTE)
    )
    _run_stream(workspace, pace, gaps.name, feed, upsert_gaps)
    return gaps.current(gaps.read()).drop("revision")


def stream_resample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
    minutes: int = 5,
) -> DataFrame:
    """Incrementally resample the feed into multi-minute candles, including late-arriving bars."""
    workspace = Workspace(spark, output_dir)
    columns = upserts.WINDOW_COLUMNS | _REVISION
    table = workspace.plain(RevisionTable, "live_windows", columns, BAR_KEY)
    seen_keys = _get_seen_keys_table(workspace, table.name, _BAR_KEY_COLUMNS)

    def upsert_windows(messages: DataFrame, batch_id: int) -> list[Write]:
        new_bars = arrivals.filter_unseen_rows(
            first_arrivals(messages, *BAR_VALUES), seen_keys, batch_id
        )
        updated_windows = upserts.merge_windows(new_bars, table, minutes * MINUTE)
        revisions = updated_windows.withColumn("revision", F.lit(batch_id))
        return [seen_keys.appending(new_bars), table.appending(revisions)]

    _run_stream(
        workspace,
        pace,
        table.name,
        _read_valid_feed(spark, data_dir, pace),
        upsert_windows,
    )
    return table.current(table.read()).drop("first_ts", "last_ts", "revision")


def stream_run_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each run's trade count, win rate, profit factor, expectancy and equity."""
    workspace = Workspace(spark, output_dir)
    totals = KeyedStateStore(
        workspace, "run_totals", upserts.RUN_TOTAL_COLUMNS, "run_id"
    )
    trade_key = {"trade_id": "bigint", "entry_time": "timestamp"}
    seen_keys = _get_seen_keys_table(workspace, "run_totals", trade_key, "entry_time")

    def upsert_run_totals(batch_df: DataFrame, batch_id: int) -> list[Write]:
        new_trades = arrivals.filter_unseen_rows(
            batch_df.distinct(), seen_keys, batch_id
        )
        updated_totals = upserts.merge_run_totals(
            new_trades, totals.fetch(new_trades, batch_id)
        )
        return [
            seen_keys.appending(new_trades),
            *totals.saving(updated_totals, batch_id),
        ]

    booked_trades = stream_table(spark, data_dir, "trade_log", pace).where(
        has_finite_pnl()
    )
    _run_stream(
        workspace,
        pace,
        "run_totals",
        booked_trades.select(*trade_key, "run_id", "pnl"),
        upsert_run_totals,
    )
    return upserts.compute_run_metrics(
        totals.everything(get_committed_batch_count(workspace.journals["run_totals"]))
    )


def compact_closed_days(
    spark: SparkSession, data_dir: str, outputs: bool = False, min_files: int = 8
) -> DataFrame:
    """Compact small files in a job's closed day partitions and return the compacted partitions.

    Run this on a job's output directory between runs; continuous jobs compact automatically. With
    `outputs`, result tables are compacted in addition to state tables, so downstream streams would
    read the rewritten files as new rows. Signal logs and alerts are never compacted.
    """
    workspace = Workspace(spark, data_dir)
    journals = map(workspace.journal, children(spark, workspace.path(JOURNALS_DIR)))
    compacted_days = [
        day for journal in journals for day in compact_days(journal, outputs, min_files)
    ]
    file_count_columns = dict.fromkeys(("files_before", "files_after"), "bigint")
    return create_literal_df(
        spark, compacted_days, table_name="string", day="date", **file_count_columns
    )
