"""Write-ahead journal for crash-safe, exactly-once commits across multiple plain tables.

Spark's append duplicates rows on retry, and an interrupted overwrite loses the partition. Each
commit is therefore fully staged, then recorded, and only then applied. Every apply step is
idempotent, and the next process to open the journal completes any pending commit. The protocol is
transparent to readers of the tables.
"""

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wickline.functions.literals import empty_table
from wickline.schemas import to_ddl
from wickline.sources import folders
from wickline.sources.formats import build_file_writer
from wickline.sources.plain_tables import (
    PARTITION_COUNT_THRESHOLD,
    PlainTable,
    Write,
    build_plain_table,
)

_PENDING, _DONE = ".pending", ".done"
_MAX_CONCURRENT_WRITES = 16


class ConcurrentChangeError(RuntimeError):
    """Another writer modified the tables while this commit was being staged."""


class Journal:
    """A single-writer commit log for a set of tables under `root`.

    `notes` holds the metadata accumulated across commits, such as a stream's last batch. Threads
    that share a journal must synchronize on its `lock`.
    """

    def __init__(self, spark: SparkSession, root: str, path: str) -> None:
        self.spark, self._root = spark, root
        self._records = f"{path}/records"
        self._staging = f"{path}/staged"
        self.lock = threading.Lock()
        self._own = folders.OwnedFolders()
        self.catch_up()

    def catch_up(self) -> None:
        """Load the latest journal record and apply its commit if it is still pending."""
        self._last = folders.find_last_numbered_name(self.spark, self._records)
        record = {"number": -1, "notes": {}, "tables": {}}
        if self._last:
            record = folders.read_record(self.spark, f"{self._records}/{self._last}")
        self.changes, self.notes = record["number"] + 1, record["notes"]
        self._layouts = record["tables"]
        if self._last.endswith(_PENDING):
            tables = self.tables()
            for name, staging_name, overwritten_parts in record["writes"]:
                self._put_in_place(
                    tables[name], f"{self._staging}/{staging_name}", overwritten_parts
                )
            pending_name, self._last = self._last, self._last.replace(_PENDING, _DONE)
            folders.move(
                self.spark,
                f"{self._records}/{pending_name}",
                f"{self._records}/{self._last}",
            )

    def tables(self) -> dict[str, PlainTable]:
        """Return every table written through this journal, keyed by name."""
        location_args = self.spark, self._root
        return {
            name: build_plain_table(*location_args, name, **layout)
            for name, layout in self._layouts.items()
        }

    def commit(
        self, writes: Sequence[Write], writer: str = "job", **notes: Any
    ) -> None:
        """Commit the writes, at most one per table. Each sees the tables' pre-commit state."""

        def stage(index: int) -> tuple[str, str, list[str]]:
            write = writes[index]
            staging_name = f"{self.changes}-{writer}-{index}"
            return (
                write.table.name,
                staging_name,
                _stage_write(write, f"{self._staging}/{staging_name}"),
            )

        staged_writes = _write_concurrently(self.spark, stage, range(len(writes)))
        layouts = self._layouts | {table.name: table.layout() for table, _, _ in writes}
        if folders.find_last_numbered_name(self.spark, self._records) != self._last:
            raise ConcurrentChangeError(
                f"{self._records} has another writer; run this one again"
            )
        record = {
            "number": self.changes,
            "notes": self.notes | notes,
            "tables": layouts,
        }
        record_path = f"{self._records}/{self.changes:012}"
        folders.write_record(
            self.spark, record_path + _PENDING, record | {"writes": staged_writes}
        )
        self.catch_up()
        for path in (
            record_path + _DONE,
            *(
                f"{self._staging}/{staging_name}"
                for _, staging_name, _ in staged_writes
            ),
        ):
            self._own.add(path)
        self._own.remove_all_but(self.spark, {record_path + _DONE})

    def _put_in_place(
        self, table: PlainTable, staging_path: str, overwritten_parts: list[str]
    ) -> None:
        """Apply a staged write. Appended files are moved; overwrite data stays staged for retries."""
        spark = self.spark
        prefix = f"{table.partition}="
        staged_parts = _list_staged_partitions(table, staging_path)
        for part in sorted(staged_parts.difference(overwritten_parts)):
            folders.move_into(
                spark, f"{staging_path}/{prefix}{part}", table.folder(part)
            )
        parts_to_clear = [
            part for part in overwritten_parts if part not in staged_parts
        ]
        is_full_overwrite = len(
            parts_to_clear
        ) > PARTITION_COUNT_THRESHOLD and _has_only_partitions(table, overwritten_parts)
        source_paths = [
            f"{staging_path}/{prefix}{part}"
            for part in overwritten_parts
            if part in staged_parts
        ]
        if source_paths or is_full_overwrite:
            reader = spark.read.schema(
                to_ddl({**table.columns, table.partition: "string"})
            )
            staged_df = reader.option("basePath", staging_path).parquet(
                *source_paths or [staging_path]
            )
            writer = build_file_writer(
                staged_df.sortWithinPartitions(table.partition, *table.keys), "parquet"
            )
            writer = writer.option(
                "partitionOverwriteMode", "static" if is_full_overwrite else "dynamic"
            )
            writer.save(table.path, partitionBy=table.partition)
        if is_full_overwrite:
            parts_to_clear = [] if source_paths else [table.blank_part]
        if not folders.exists(spark, table.path):
            parts_to_clear = [table.blank_part]
        # Dynamic partition overwrite skips partitions with no rows, so clear each one separately.
        _write_concurrently(
            spark, partial(_write_empty_partition, table), parts_to_clear
        )


def _stage_write(write: Write, staging_path: str) -> list[str]:
    """Write the rows to the staging path and return the partitions to overwrite.

    Clearing a partition costs one Spark job. If a write clears many partitions, and more than it
    leaves untouched, the untouched ones are staged too so the whole table is overwritten at once.
    """
    table = write.table

    def save(df: DataFrame, mode: str) -> None:
        partitioned_df = df.select(*table.columns, table.part().alias(table.partition))
        rebalanced_df = partitioned_df.hint("rebalance", table.partition)
        sorted_df = rebalanced_df.sortWithinPartitions(table.partition, *table.keys)
        writer = build_file_writer(sorted_df, table.file_format).partitionBy(
            table.partition
        )
        writer.save(staging_path, mode=mode)

    save(write.rows, "overwrite")
    replaced_parts = table.stored_parts(write.replaces)
    parts_to_clear = (
        set(replaced_parts) - _list_staged_partitions(table, staging_path)
        if len(replaced_parts) > PARTITION_COUNT_THRESHOLD
        else ()
    )
    if len(parts_to_clear) <= PARTITION_COUNT_THRESHOLD:
        return replaced_parts
    untouched_parts = set(table.parts()).difference(replaced_parts)
    if len(untouched_parts) >= len(parts_to_clear) or not _has_only_partitions(
        table, [*replaced_parts, *untouched_parts]
    ):
        return replaced_parts
    save(table.read(untouched_parts), "append")
    return sorted(
        {
            *replaced_parts,
            *untouched_parts,
            *_list_staged_partitions(table, staging_path),
        }
    )


def _list_staged_partitions(table: PlainTable, staging_path: str) -> set[str]:
    dir_names = folders.children(table.spark, staging_path)
    return {name.removeprefix(f"{table.partition}=") for name in dir_names}


def _has_only_partitions(table: PlainTable, parts: Sequence[str]) -> bool:
    dir_names = {f"{table.partition}={part}" for part in parts}
    return dir_names.issuperset(folders.children(table.spark, table.path))


def _write_concurrently(
    spark: SparkSession, write_fn: Callable, items: Sequence
) -> list:
    """Run writes in a thread pool, since small writes are dominated by Spark scheduling latency."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn), item)
            for item in items
        ]
        return [future.result() for future in futures]


def _write_empty_partition(table: PlainTable, part: str) -> None:
    empty_df = empty_table(table.spark, table.columns)
    build_file_writer(empty_df, table.file_format).save(table.folder(part))
