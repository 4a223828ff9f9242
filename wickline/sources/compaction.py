"""Small-file compaction for closed day partitions written by streaming jobs."""

from collections.abc import Iterator
from typing import NamedTuple

from wickline.sources.folders import children, get_total_bytes
from wickline.sources.journal import Journal
from wickline.sources.plain_tables import DayTable, Write

# Workspace folder for internal state tables, which only the streaming jobs read.
STATE_DIR = "carried"

_SMALL_FILE_BYTES = 8 << 20


class CompactionResult(NamedTuple):
    table: str
    day: str
    files_before: int
    files_after: int


def compact_days(
    journal: Journal, outputs: bool = False, min_files: int = 8
) -> Iterator[CompactionResult]:
    """Compact closed day partitions with at least `min_files` small files, one at a time.

    A partition is closed once its table has a later one. Late data may still arrive as new files.
    Only state tables are compacted; set `outputs` to include the other day-partitioned tables.
    """
    spark = journal.spark
    for name, table in journal.tables().items():
        if not isinstance(table, DayTable) or not (
            outputs or name.startswith(f"{STATE_DIR}/")
        ):
            continue
        for day in table.parts()[:-1]:
            partition_dir = table.folder(day)
            num_files = len(children(spark, partition_dir))
            if (
                num_files >= min_files
                and get_total_bytes(spark, partition_dir)
                < num_files * _SMALL_FILE_BYTES
            ):
                with journal.lock:
                    journal.catch_up()
                    overwrite = Write(
                        table, table.current(table.read([day])), replaces=[day]
                    )
                    journal.commit([overwrite], writer="compaction")
                yield CompactionResult(
                    name, day, num_files, len(children(spark, partition_dir))
                )
