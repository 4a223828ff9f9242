"""Tests that segmenting a series bounds the work per task without changing results."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from wickline.functions.clock import DAY, MINUTE
from wickline.operators import lookups
from wickline.operators.segments import (
    SEGMENT,
    tree_reduce_groupings,
    get_max_segment_rows,
)
from wickline.operators.series import (
    POSITION,
    Rolling,
    Series,
    previous,
    running_max,
    running_product,
    running_sum,
)

# Timestamps per key: evenly spaced, one row per segment, all identical, and too few to segment.
TIMES = {
    "steady": [(i - 200) * MINUTE for i in range(500)],
    "sparse": [i * DAY for i in range(170)],
    "burst": [0] * 700,
    "short": [i * MINUTE for i in range(40)],
    "copied": [0, MINUTE],
}
VALUES = {
    key: [random.Random(i).choice((0.5, 1.0, 2.0, -1.0)) for i in range(len(times))]
    for key, times in TIMES.items()
}


@pytest.fixture(scope="module")
def rows(cramped_spark):
    unique_records = [
        (key, ts, i, VALUES[key][i])
        for key, times in TIMES.items()
        for i, ts in enumerate(times)
    ]
    records = unique_records + unique_records[::7] + unique_records[-1:] * 900
    schema = "key string, ts bigint, place int, value double"
    df = cramped_spark.createDataFrame(
        random.Random(1).sample(records, len(records)), schema
    )
    return df.withColumn("ts", F.timestamp_micros("ts")).checkpoint()


@pytest.fixture(scope="module")
def series(rows):
    return Series.of(rows, ["key"], ["ts", "place"]).drop_repeats()


def collect_by_key(series: Series, column: str) -> dict[str, list]:
    records = sorted(series.rows.select("key", "place", column).collect())
    return {
        key: [row[2] for row in group]
        for key, group in itertools.groupby(records, lambda r: r[0])
    }


def test_segments_do_not_exceed_row_limit(cramped_spark, rows):
    series = Series.of(rows, ["key"], ["ts", "place"])
    sizes_df = series.cut.groupBy(*series.segment_keys).count()
    assert sizes_df.agg(F.max("count")).first()[0] <= get_max_segment_rows(
        cramped_spark
    )
    assert {row.key for row in series.whole.collect()} == {"short"}


@pytest.mark.parametrize("extent", [0, 90, 5_000, 1_000_000])
def test_tree_reduce_groupings_bound_rows_per_task(spark, extent):
    rows_per_segment, max_rows = 1_000, 100_000
    segments_df = spark.range(-7, extent - 6).withColumnRenamed("id", SEGMENT)
    for grouping in tree_reduce_groupings(extent, rows_per_segment, max_rows):
        groups_df = segments_df.groupBy(grouping.alias("group")).agg(
            F.count("*"), F.min(SEGMENT)
        )
        segments_df = groups_df.toDF("group", "members", SEGMENT)
        assert (
            segments_df.agg(F.max("members")).first()[0] * rows_per_segment <= max_rows
        )
    assert segments_df.count() * rows_per_segment <= max_rows


def test_short_series_are_not_segmented(rows):
    assert Series.of(rows.where("key = 'short'"), ["key"], ["ts"]).cut is None


def test_rows_are_numbered_across_segments(series):
    numbered = series.numbered("number", "size").with_columns(
        both=F.array("number", "size")
    )
    expected = {
        key: [[n, len(times)] for n in range(len(times))]
        for key, times in TIMES.items()
    }
    assert collect_by_key(numbered, "both") == expected


@pytest.mark.parametrize("bound", ["LISTED_KEYS", "BROADCAST_ROWS"])
def test_segments_long_series_when_keys_exceed_list_or_broadcast_limit(
    rows, monkeypatch, bound
):
    monkeypatch.setattr(lookups, bound, 1)
    series = (
        Series.of(rows, ["key"], ["ts", "place"])
        .drop_repeats()
        .numbered("number", "size")
    )
    assert collect_by_key(series, "number") == {
        key: list(range(len(TIMES[key]))) for key in TIMES
    }


@pytest.mark.parametrize(
    ("running", "plain"),
    [
        (running_sum, sum),
        (running_product, math.prod),
        (running_max, lambda values: max(values, default=None)),
        (previous, lambda values: values[-1] if values else None),
    ],
)
def test_running_aggregates_include_all_preceding_rows(series, running, plain):
    expected = {
        key: [plain(values[:n]) for n in range(len(values))]
        for key, values in VALUES.items()
    }
    assert collect_by_key(series.preceding(found=running("value")), "found") == expected


@pytest.mark.parametrize(("before", "after"), [(3, 0), (0, 5), (7, 4), (120, 60)])
def test_rolling_windows_span_segment_boundaries(series, before, after):
    def collect_window(rows, window):
        neighbours = F.collect_list("place").over(window.rowsBetween(-before, after))
        return rows.withColumn(
            "seen", F.array_append(neighbours, F.least(POSITION, F.lit(before)))
        )

    expected = {
        key: [
            [*range(max(n - before, 0), min(n + after + 1, len(times))), min(n, before)]
            for n in range(len(times))
        ]
        for key, times in TIMES.items()
    }
    assert (
        collect_by_key(series.rolling(Rolling(collect_window, before, after)), "seen")
        == expected
    )


def test_latest_rows_are_deduplicated_and_span_segments(rows):
    latest = Series.of(rows, ["key"], ["ts", "place"]).latest(60, "rank")
    expected = {
        key: list(range(min(len(times), 60), 0, -1)) for key, times in TIMES.items()
    }
    assert collect_by_key(latest, "rank") == expected
