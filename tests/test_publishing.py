"""Tests for the signal log, alerts and shared candle table as read by downstream consumers."""

import math
import os
import shutil

import pytest

from tests.market import START, append_table_file
from tests.support import (
    assert_same_rows,
    assert_same_rows_as_files,
    get_data_file_mtimes,
    run_reference_sql,
    stopped_after_moves,
)
from wickline import Pace
from wickline.functions.clock import HOUR
from wickline.plans import live, shared
from wickline.schemas import TABLE_SCHEMAS, to_ddl
from wickline.streaming.publishing import SignalOutputs

SYMBOLS = ["X", "x", " padded ", 'a,"b"\\', "two\nlines", "#é🙂"]


def test_consumer_receives_each_alert_exactly_once_over_seventy_batches(
    spark, tmp_path
):
    job_dirs = (str(tmp_path), str(tmp_path / "out"))
    alerts_dir = tmp_path / "out/logged_alerts"

    def publish(batch_ids: range):
        for batch_id in batch_ids:
            signals = [
                (SYMBOLS[n % 6], START + n * HOUR, None, 0.9)
                for n in (batch_id, batch_id // 2)
            ]
            append_table_file(tmp_path, "logged_signals", signals)
            os.utime(
                tmp_path / f"logged_signals.parquet/part-{batch_id}.parquet",
                (batch_id, batch_id),
            )
        return live.stream_alerts(spark, *job_dirs, Pace(files_per_batch=1))

    publish(range(1))
    stream_df = spark.readStream.schema(
        to_ddl(TABLE_SCHEMAS["logged_signals"])
    ).parquet(str(alerts_dir))
    stream_writer = stream_df.writeStream.format("memory").queryName("received")
    consumer_query = stream_writer.trigger(processingTime="3 seconds").start()
    try:
        for batch_ids in (range(1, 9), range(9, 70)):
            alerts_df = publish(batch_ids)
        consumer_query.processAllAvailable()
    finally:
        consumer_query.stop()
    assert (
        alerts_dir / "_spark_metadata/69.compact"
    ).exists() and alerts_df.count() == 70
    assert_same_rows(
        spark.table("received"), run_reference_sql("stream_alerts", tmp_path)
    )
    assert_same_rows_as_files(alerts_df, alerts_dir)


def test_digest_counts_rows_received_by_both_consumers(
    cramped_spark, tmp_path, monkeypatch
):
    spark = cramped_spark
    published_dir = str(tmp_path / "pub lic")
    consumer_dir = str(tmp_path / "readers")
    prices = [None, math.nan, -math.inf, 0.1 + 0.2, 5e-324, 1e300]
    signals = [
        (symbol, START + i * HOUR // 4 + 1, price, probability)
        for symbol in SYMBOLS
        for i, price in enumerate(prices)
        for probability in (0.0, 0.65, 0.6500000000000001, 1.0, 1.5, math.nan, None)
    ]
    input_dir = append_table_file(tmp_path, "logged_signals", signals[::2])
    with monkeypatch.context() as patch:
        patch.setattr(SignalOutputs, "send_alerts", lambda _: None)
        live.publish_signals(spark, input_dir, published_dir)
    partial_df = live.signal_digest(spark, "unused", consumer_dir, published_dir)
    assert (
        partial_df.where("lines = 0 OR alerts > 0").isEmpty()
        and not partial_df.isEmpty()
    )
    for batch in ([], signals):
        if batch:
            append_table_file(tmp_path, "logged_signals", batch)
        live.publish_signals(spark, input_dir, published_dir)
        digest_df = live.signal_digest(spark, "unused", consumer_dir, published_dir)
        assert_same_rows(digest_df, run_reference_sql("signal_digest", input_dir))
    expected_log = run_reference_sql("publish_signals", input_dir)
    assert_same_rows_as_files(expected_log, f"{published_dir}/published_log")


def test_audit_detects_missing_duplicate_and_unexpected_rows(spark, tmp_path):
    published_dir = tmp_path / "published"
    audit_dir = str(tmp_path / "audit")
    symbol = SYMBOLS[3]
    duplicated = [(symbol, START, None, 0.9), (symbol, START, math.nan, 0.1)]
    valid, unexpected, missing = (
        [(name, START, 1.5, probability) for probability in (0.2, 0.65, 0.7)]
        for name in "Xxy"
    )
    live.publish_signals(
        spark,
        append_table_file(tmp_path, "logged_signals", duplicated),
        str(published_dir),
    )
    # Inject synthetic duplicates by copying the log files, which also duplicates their alerts.
    for log_file in list(published_dir.glob("published_log/*.csv")):
        shutil.copy(log_file, log_file.with_name(f"again-{log_file.name}"))
    live.publish_signals(
        spark,
        append_table_file(tmp_path, "logged_signals", valid + unexpected),
        str(published_dir),
    )
    (tmp_path / "due").mkdir()
    expected_dir = append_table_file(
        tmp_path / "due", "logged_signals", duplicated + valid * 2 + missing
    )
    mtimes = get_data_file_mtimes(published_dir)
    audit_df = live.signal_delivery_audit(
        spark, expected_dir, audit_dir, str(published_dir)
    )
    assert {row.symbol: row[1:] for row in audit_df.collect()} == {
        symbol: (2, 0, 2, 0, 1, 0, 1, 0),
        "X": (3, 0, 0, 0, 1, 0, 0, 0),
        "x": (0, 0, 0, 3, 0, 0, 0, 1),
        "y": (3, 3, 0, 0, 1, 1, 0, 0),
    }
    mismatch_counts_df = (
        spark.read.parquet(f"{audit_dir}/reports/delivery_faults")
        .groupBy("symbol")
        .count()
    )
    assert dict(mismatch_counts_df.collect()) == {symbol: 2, "x": 3, "y": 3}
    assert get_data_file_mtimes(published_dir) == mtimes


def test_shared_table_is_unaffected_by_writer_order_interruptions_and_reruns(
    spark, awkward_dir, tmp_path, monkeypatch
):
    out = str(tmp_path)
    table_path = tmp_path / "candles.parquet"
    for writer in ("download", "feed", "archive"):
        with stopped_after_moves(monkeypatch, 2):
            shared.fill_shared_candles(spark, awkward_dir, out, (writer,))
        bars_df = shared.fill_shared_candles(spark, awkward_dir, out, (writer,))
        assert bars_df.groupBy("symbol", "ts").count().where("count > 1").isEmpty()
        assert_same_rows_as_files(bars_df, table_path)
        rejected_df = spark.read.parquet(f"{out}/quarantine/shared_{writer}").dropna(
            subset="reason"
        )
        assert rejected_df.select("source").distinct().collect() == [(writer,)]
    mtimes = get_data_file_mtimes(table_path)
    actual_df = shared.shared_candle_table(spark, awkward_dir, out)
    assert_same_rows(actual_df, run_reference_sql("shared_candle_table", awkward_dir))
    assert get_data_file_mtimes(table_path) == mtimes


def test_rejects_unknown_writer(spark):
    with pytest.raises(ValueError, match="rumour"):
        shared.fill_shared_candles(spark, "unused", writers=("archive", "rumour"))
