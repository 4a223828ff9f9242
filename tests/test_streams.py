"""Streams must end with the same rows wherever batches are cut and whenever they are stopped."""

import os
import time
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from tests.market import (
    START,
    make_edge_case_tables,
    append_table_file,
    minute_timestamps,
    random_walk_candles,
)
from tests.support import (
    assert_same_rows,
    assert_same_rows_as_files,
    get_data_file_mtimes,
    run_sql,
    run_reference_sql,
    run_until_commit,
    stopped_after_moves,
    unreadable,
)
from wickline import Pace, Strategy
from wickline.functions.clock import DAY
from wickline.ml.classifier import with_probability
from wickline.ml.publishing import load_model
from wickline.plans import live, sql
from wickline.streaming import runner

NUM_BATCHES = 3
LOW_THRESHOLD_STRATEGY = Strategy(threshold=0.3)

# The outputs whose files, read plainly, must always hold just what their job returns.
PLAIN_OUTPUTS = {
    live.stream_candles: "live_candles",
    live.stream_features: "live_features",
    live.stream_labels: "live_labels",
    live.stream_paper_trades: "paper_ledger",
    live.stream_alerts: "logged_alerts",
    live.stream_signal_log: "signal_log",
    live.stream_scores: "feed_log",
    live.live_signal_log: "poll_log",
    live.publish_signals: "published_log",
}

# The price that each log must show beside a score.
PRICE_QUERIES = {
    "feed": f"SELECT symbol, ts, close AS price FROM ({sql.build_query('stream_candles')})",
    "poll": "SELECT poll_id, polled_at AS logged_at, bars[-1].close AS price FROM candle_polls",
}


@pytest.fixture(scope="module")
def tables():
    rows = make_edge_case_tables()
    rows["candle_feed"].sort(key=lambda message: (message[-1], message[0]))
    return rows


def write_input_batch(tables, folder: Path, delivery: int) -> str:
    """Land a share of every table. Each symbol's messages are spread over all deliveries."""
    for name, rows in tables.items():
        series = {}
        for row in rows:
            series.setdefault(row[1] if name == "candle_feed" else None, []).append(row)
        share = [
            row
            for own in series.values()
            for place, row in enumerate(own)
            if place * NUM_BATCHES // len(own) == delivery
        ]
        append_table_file(folder / "in", name, share[::-1])
    return str(folder / "in")


@pytest.fixture
def run_in_pieces(spark, tables, tmp_path, monkeypatch):
    """Run a job after each delivery. The second run first dies amid putting its files in place."""

    def run(job, **options):
        output = tmp_path / "out" / PLAIN_OUTPUTS.get(job, "none")
        published = {}
        for delivery in range(NUM_BATCHES):
            folders = write_input_batch(tables, tmp_path, delivery), str(
                tmp_path / "out"
            )
            if delivery == 1:
                with stopped_after_moves(monkeypatch, 2):
                    job(spark, *folders, **options)
            published |= get_data_file_mtimes(output)
            result = job(spark, *folders, **options)
            assert published.items() <= get_data_file_mtimes(output).items()
            if job in PLAIN_OUTPUTS:
                assert_same_rows_as_files(result, output)
        assert not spark.streams.active
        return result

    return run


@pytest.mark.parametrize(
    "job",
    [
        live.stream_candles,
        live.stream_features,
        live.stream_labels,
        live.stream_alerts,
        live.publish_signals,
        live.stream_signal_log,
        live.stream_gap_alerts,
        live.stream_resample,
        live.stream_run_metrics,
    ],
)
def test_batches_and_restarts_change_nothing(run_in_pieces, awkward_dir, job):
    assert_same_rows(run_in_pieces(job), run_reference_sql(job.__name__, awkward_dir))


def test_open_paper_trades_and_equity_survive_batches_and_restarts(
    run_in_pieces, awkward_dir
):
    scores = f"{awkward_dir}/model_scores.parquet"
    ledger = run_in_pieces(live.stream_paper_trades, scores_path=scores)
    assert_same_rows(ledger, run_reference_sql("stream_paper_trades", awkward_dir))


@pytest.mark.parametrize(
    ("job", "features", "keys", "output"),
    [
        (live.stream_scores, "stream_features", ["symbol", "ts"], "feed"),
        (live.live_signal_log, "poll_features", ["poll_id", "symbol", "ts"], "poll"),
    ],
)
def test_live_scores_equal_batch_scores_and_alerts_go_apart(
    spark,
    run_in_pieces,
    awkward_dir,
    trained_dir,
    tmp_path,
    job,
    features,
    keys,
    output,
):
    log = run_in_pieces(
        job, model_path=f"{trained_dir}/model", strategy=LOW_THRESHOLD_STRATEGY
    )
    rows = spark.createDataFrame(run_reference_sql(features, awkward_dir))
    scored = with_probability(
        load_model(spark, f"{trained_dir}/model"), rows, "probability"
    )
    assert_same_rows(
        log.select(*keys, "probability"), scored.select(*keys, "probability")
    )
    prices = spark.createDataFrame(run_sql(PRICE_QUERIES[output], awkward_dir))
    assert log.join(prices, prices.columns, "left_anti").isEmpty()
    alerts = spark.read.parquet(f"{tmp_path}/out/{output}_alerts")
    assert 0 < alerts.count() < log.count()
    assert_same_rows(
        alerts, log.where(log.probability > LOW_THRESHOLD_STRATEGY.threshold)
    )
    for path in (tmp_path / "out" / f"{output}_log").glob("*.csv"):
        assert path.read_text().startswith(",".join(log.columns))


def test_failed_polls_are_reported(spark, awkward_dir, trained_dir, tmp_path):
    live.live_signal_log(spark, awkward_dir, str(tmp_path), f"{trained_dir}/model")
    failed = spark.read.parquet(f"{tmp_path}/reports/failed_polls").collect()
    assert {row.reason for row in failed} == {
        "no_answer",
        "empty_answer",
        "bad_newest_bar",
    }


def test_a_backlog_can_be_taken_file_by_file(spark, tables, awkward_dir, tmp_path):
    for delivery in range(NUM_BATCHES):
        folder = write_input_batch(tables, tmp_path, delivery)
    landed = live.stream_candles(spark, folder, str(tmp_path), Pace(files_per_batch=1))
    assert_same_rows(landed, run_reference_sql("stream_candles", awkward_dir))
    assert (
        len(list(tmp_path.glob("progress/live_candles/commits/[0-9]"))) == NUM_BATCHES
    )
    rejected = (
        spark.read.parquet(f"{tmp_path}/quarantine/candle_feed")
        .select("reason")
        .distinct()
    )
    assert rejected.count() == 5


@contextmanager
def kept_running(spark, job, *arguments) -> Iterator[Future]:
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(job, spark, *arguments)
        try:
            yield running
        finally:
            while not running.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.1)


def wait_for_path(path: Path) -> None:
    deadline = time.monotonic() + 120
    while not path.exists():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def write_feed_batch(folder: Path, bars: list[tuple]) -> str:
    """Land some bars as the feed's next file."""
    number = len(list(folder.glob("candle_feed.parquet/*")))
    messages = [(1000 * number + place, *bar, number) for place, bar in enumerate(bars)]
    append_table_file(folder, "candle_feed", messages)
    os.utime(f"{folder}/candle_feed.parquet/part-{number}.parquet", (number, number))
    return str(folder)


@pytest.mark.parametrize("job", [live.stream_features, live.stream_gap_alerts])
def test_silent_symbols_cost_nothing_and_keep_their_history(
    spark, tmp_path, monkeypatch, job
):
    busy = random_walk_candles("busy", minute_timestamps(40))
    quiet = [random_walk_candles(f"quiet {n}", minute_timestamps(30)) for n in range(6)]
    folders = (str(tmp_path), str(tmp_path / "out"))
    pace = Pace(files_per_batch=1)
    write_feed_batch(tmp_path, busy[:25] + [bar for bars in quiet for bar in bars[:25]])
    write_feed_batch(tmp_path, busy[25:28])
    job(spark, *folders, pace)
    parked = list(tmp_path.glob("out/carried/*/parked/*/*.parquet"))
    write_feed_batch(tmp_path, busy[28:30])
    with unreadable(parked):
        job(spark, *folders, pace)
    (active,) = tmp_path.glob("out/carried/*/active/version=2")
    assert spark.read.parquet(str(active)).select("symbol").distinct().collect() == [
        ("busy",)
    ]
    write_feed_batch(tmp_path, quiet[0][20:25] + quiet[0][26:])
    with unreadable(path for path in parked if b"quiet 0" not in path.read_bytes()):
        run_until_commit(monkeypatch, job, spark, *folders, pace)
    assert_same_rows(
        job(spark, *folders, pace), run_reference_sql(job.__name__, tmp_path)
    )


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (live.stream_candles, ["live_candles"]),
        (live.stream_resample, ["carried/live_windows", "live_windows"]),
    ],
)
def test_only_compaction_rewrites_history_and_only_closed_days(
    spark, tmp_path, monkeypatch, job, names
):
    closed = random_walk_candles("X", minute_timestamps(6))
    current = random_walk_candles("X", minute_timestamps(4, START + DAY))
    folders = (str(tmp_path), str(tmp_path / "out"))
    pace = Pace(files_per_batch=1)

    def files(day: str) -> dict[Path, int]:
        found = (
            item
            for name in names
            for item in get_data_file_mtimes(f"{folders[1]}/{name}").items()
        )
        return {path: modified for path, modified in found if day in path.parent.name}

    for number in range(2):
        write_feed_batch(tmp_path, [closed[number], current[number]])
    job(spark, *folders, pace)
    still_open = files("02-29")
    private = live.compact_closed_days(spark, folders[1], min_files=2).collect()
    assert [(row[0], str(row.day), *row[2:]) for row in private] == [
        (name, "2024-02-28", 2, 1) for name in names[:-1]
    ]
    with stopped_after_moves(monkeypatch, 1):
        live.compact_closed_days(spark, folders[1], outputs=True, min_files=2)
    job(spark, *folders, pace)
    compacted = files("02-28")
    assert len(compacted) == len(names) and files("02-29") == still_open
    write_feed_batch(tmp_path, closed + current)
    assert_same_rows(
        job(spark, *folders, pace), run_reference_sql(job.__name__, tmp_path)
    )
    assert (compacted | still_open).items() < files("day=").items()
    assert not list(tmp_path.glob("out/progress/*/state"))


def test_a_running_job_compacts_its_private_days_between_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_EVERY_SECONDS", 0)
    monkeypatch.setattr(
        runner, "compact_days", partial(runner.compact_days, min_files=2)
    )
    for number in range(2):
        append_table_file(
            tmp_path,
            "logged_signals",
            [("X", ts + number, 1.0, 0.9) for ts in (0, DAY)],
        )
    out = tmp_path / "out"
    pace = Pace(every_seconds=1, files_per_batch=1)
    with kept_running(spark, live.stream_alerts, str(tmp_path), str(out), pace):
        wait_for_path(out / f"journals/logged_log/records/{2:012}.done")
    assert len(get_data_file_mtimes(out / "carried/logged_log/day=1970-01-01")) == 1
    assert len(get_data_file_mtimes(out / "logged_log")) == 2


def test_a_continuous_job_picks_up_files_until_it_is_stopped(
    spark, tables, awkward_dir, tmp_path
):
    folder = write_input_batch(tables, tmp_path, 0)
    pace = Pace(every_seconds=1)
    with kept_running(
        spark, live.stream_alerts, folder, str(tmp_path), pace
    ) as running:
        wait_for_path(tmp_path / "progress/logged_log/commits/0")
        for delivery in range(1, NUM_BATCHES):
            write_input_batch(tables, tmp_path, delivery)
            wait_for_path(tmp_path / f"progress/logged_log/commits/{delivery}")
    assert_same_rows(running.result(), run_reference_sql("stream_alerts", awkward_dir))
