"""A shared candle table populated by the live feed, the archive and the downloader.

The table is `candles.parquet` in `output_dir`, so any candle job can use that directory as its
`data_dir`. Writers run sequentially, and each reads only its own input and the table. All values
of a bar come from the highest-priority source that has it, so writes are idempotent and
order-independent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.validity import is_valid_bar
from wickline.operators.candles import invalid_rows, select_bars_to_upsert, valid_bars
from wickline.operators.feed import first_arrivals
from wickline.plans import features, labels
from wickline.schemas import BAR_KEY, BAR_VALUES, TABLE_SCHEMAS
from wickline.settings import Pace, Strategy
from wickline.sources import pages
from wickline.sources.folders import checkpoint
from wickline.sources.plain_tables import DayTable, Write
from wickline.sources.tables import read_table, stream_table
from wickline.sources.workspace import Workspace
from wickline.streaming.runner import (
    build_foreach_batch_writer,
    build_parquet_stream_writer,
    run_streams,
)

# Ordered by priority, most trusted source first.
SOURCES = ("archive", "download", "feed")

_TABLE = "candles.parquet"
_JOURNAL = "shared_candles"


def _table(workspace: Workspace) -> DayTable:
    return workspace.plain(
        DayTable, _TABLE, TABLE_SCHEMAS["candles"] | {"source": "string"}, BAR_KEY
    )


def _with_source(source: str, rows: DataFrame) -> DataFrame:
    return rows.withColumn("source", F.lit(source))


def _build_upsert_writes(
    workspace: Workspace, source: str, valid: DataFrame, bars: DataFrame
) -> list[Write]:
    """Build the writes that upsert `bars` into the shared table.

    New bars are appended. A day partition is rewritten only if a higher-priority source supersedes
    one of its bars. The partitions to read come from `valid`, the rows before deduplication, so
    that deduplicating and comparing with the stored bars share one shuffle.
    """
    table = _table(workspace)
    existing_bars = table.including(valid.select(*BAR_KEY))
    upserts = checkpoint(
        select_bars_to_upsert(_with_source(source, bars), existing_bars, SOURCES)
    )
    return [table.replacing(upserts.where("supersedes").select(*BAR_KEY), upserts)]


def _write_archive(workspace: Workspace, data_dir: str, _: Pace) -> None:
    journal = workspace.journal(_JOURNAL)
    archive = read_table(workspace.spark, data_dir, "candles")
    workspace.quarantine(
        "shared_archive", _with_source("archive", invalid_rows(archive))
    )
    writes = _build_upsert_writes(
        workspace, "archive", archive.where(is_valid_bar()), valid_bars(archive)
    )
    journal.commit(writes, writer="archive")


def _write_download(workspace: Workspace, data_dir: str, _: Pace) -> None:
    journal = workspace.journal(_JOURNAL)
    entries = checkpoint(
        pages.page_entries(read_table(workspace.spark, data_dir, "candle_pages"))
    )
    workspace.quarantine(
        "shared_download", _with_source("download", pages.rejected_entries(entries))
    )
    valid_entries = entries.where("reason IS NULL")
    bars = pages.page_bars(entries)
    journal.commit(
        _build_upsert_writes(workspace, "download", valid_entries, bars),
        writer="download",
    )


def _write_feed(workspace: Workspace, data_dir: str, pace: Pace) -> None:
    def build_batch_writes(messages: DataFrame, _: int) -> list[Write]:
        return _build_upsert_writes(
            workspace, "feed", messages, first_arrivals(messages, *BAR_VALUES)
        )

    feed = stream_table(workspace.spark, data_dir, "candle_feed", pace)
    rejected = _with_source("feed", invalid_rows(feed))
    run_streams(
        workspace,
        pace,
        shared_feed=build_foreach_batch_writer(
            feed.where(is_valid_bar()), workspace.journal(_JOURNAL), build_batch_writes
        ),
        shared_rejects=build_parquet_stream_writer(
            rejected, workspace.path("quarantine/shared_feed")
        ),
    )


_WRITERS = {"feed": _write_feed, "archive": _write_archive, "download": _write_download}


def fill_shared_candles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    writers: tuple[str, ...] = tuple(_WRITERS),
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert bars into the shared table from the selected writers: feed, archive or download."""
    if unknown := set(writers) - set(_WRITERS):
        raise ValueError(
            f"writers must be among {tuple(_WRITERS)}, not {sorted(unknown)}"
        )
    workspace = Workspace(spark, output_dir)
    for writer in writers:
        _WRITERS[writer](workspace, data_dir, pace)
    return _table(workspace).read()


def shared_candle_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    writers: tuple[str, ...] = tuple(_WRITERS),
    pace: Pace = Pace(),
    strategy: Strategy = Strategy(),
) -> DataFrame:
    """Populate the shared table, write its features and labels, and return bars joined to both."""
    workspace = Workspace(spark, output_dir)
    bars = fill_shared_candles(spark, data_dir, workspace.root, writers, pace)
    feature_rows = features.feature_matrix(spark, workspace.root, workspace.root)
    label_rows = workspace.store(
        "labels", labels.first_touch_labels(spark, workspace.root, strategy)
    )
    labeled_bars = bars.join(label_rows.select(*BAR_KEY, "label"), list(BAR_KEY))
    return labeled_bars.join(
        feature_rows.select(*BAR_KEY, "ema21_dist"), list(BAR_KEY), "left"
    )
