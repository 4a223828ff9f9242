"""Table-backed streaming state, keyed by symbol or run.

Spark's keyed state would process a key's entire backlog in one task. Storing state in a table
instead lets a micro-batch parallelize a hot key using the batch operators.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.sources.folders import checkpoint, exists
from wickline.sources.plain_tables import BucketTable, Write
from wickline.sources.workspace import Workspace


class KeyedStateStore:
    """Bounded per-key state, where each batch reads and writes little beyond its own keys.

    State for active keys is stored in one directory per batch. Once idle keys account for most of
    those rows, their state is moved to a hash-partitioned table. It incurs no I/O there until a
    batch contains an inactive key, and then only that key's bucket is read.
    """

    def __init__(
        self, workspace: Workspace, name: str, columns: dict[str, str], key: str
    ) -> None:
        self._key, self._columns = key, list(columns)
        self._active = workspace.versioned(f"{name}/active", columns)
        self._parked = workspace.plain(BucketTable, f"{name}/parked", columns, (key,))

    def fetch(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the state saved by earlier batches for the keys in this batch."""
        active_df = self._active.read_version(batch_id - 1)
        batch_keys = batch_df.select(self._key).distinct()
        matched_df = active_df.join(batch_keys, self._key, "left_semi")
        if not exists(self._parked.spark, self._parked.path):
            return matched_df
        inactive_keys = checkpoint(batch_keys.join(active_df, self._key, "left_anti"))
        return matched_df.unionByName(self._parked.matching(inactive_keys))

    def saving(self, updates_df: DataFrame, batch_id: int) -> list[Write]:
        """Stage replacement state for the keys in `updates_df` and return any writes to commit.

        The new state takes effect only if the batch commits.
        """
        state_df = updates_df.select(*self._columns)
        writes = []
        if batch_id:
            state_df = checkpoint(state_df)
            previous_df = self._active.read_version(batch_id - 1)
            idle_df = checkpoint(previous_df.join(state_df, self._key, "left_anti"))
            signed_counts_df = idle_df.select(F.lit(1).alias("side")).union(
                state_df.select(F.lit(-1))
            )
            if (signed_counts_df.agg(F.sum("side")).first()[0] or 0) > 0:
                writes = [
                    self._parked.replacing(
                        idle_df.select(self._key).distinct(), idle_df
                    )
                ]
            else:
                state_df = state_df.unionByName(idle_df)
        self._active.stage(state_df.hint("rebalance"), batch_id)
        self._active.retire_all_but([batch_id - 1, batch_id])
        return writes

    def everything(self, committed_batch_count: int) -> DataFrame:
        active_df = self._active.read_version(committed_batch_count - 1)
        return active_df.unionByName(
            self._parked.read().join(active_df, self._key, "left_anti")
        )
