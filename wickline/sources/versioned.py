"""Versioned tables with atomic appends that are safe to interrupt and retry."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.literals import empty_table
from wickline.schemas import to_ddl
from wickline.sources.folders import OwnedFolders, exists, glob_paths
from wickline.sources.formats import configure_file_reader, build_file_writer

_VERSION_PATH_PATTERN = r"/version=(\d+)/[^/]*$"


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table with one `version=<n>` directory per write, numbered from 0.

    A version is committed once Spark writes its `_SUCCESS` marker, and is immutable afterwards.
    An interrupted write is therefore invisible and causes no data loss.
    """

    spark: SparkSession
    path: str
    columns: dict[str, str]
    file_format: str = "parquet"
    _written: OwnedFolders = field(
        default_factory=OwnedFolders, init=False, compare=False
    )

    def next_version(self) -> int:
        markers = glob_paths(self.spark, f"{self.path}/version=*/_SUCCESS")
        return max(
            (int(re.search(_VERSION_PATH_PATTERN, path)[1]) + 1 for path in markers),
            default=0,
        )

    def is_new(self) -> bool:
        return self.next_version() == 0

    def has(self, version: int) -> bool:
        return exists(self.spark, f"{self._folder(version)}/_SUCCESS")

    def commit(self, df: DataFrame, version: int | None = None) -> None:
        """Write a version, matching columns by name. Does nothing if the version already exists."""
        version = self.next_version() if version is None else version
        if not self.has(version):
            self.stage(df, version)

    def stage(self, df: DataFrame, version: int) -> None:
        """Write a version that takes effect only once another table commits the same version.

        This makes multi-table updates atomic: until that commit, a retry overwrites the staged data.
        """
        version_path = self._folder(version)
        writer = build_file_writer(df.select(*self.columns), self.file_format)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            version_path
        )
        self._written.add(version_path)

    def beside(self, name: str, columns: dict[str, str]) -> "VersionedTable":
        """Return a sidecar table for job metadata, hidden from readers of this table."""
        return VersionedTable(self.spark, f"{self.path}/_{name}", columns)

    def retire_all_but(self, retained_versions: Iterable[int]) -> None:
        """Delete this run's versions except `retained_versions`. Earlier runs are unaffected."""
        self._written.remove_all_but(
            self.spark, set(map(self._folder, retained_versions))
        )

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the versions in the range `[since, before)`, or all versions by default."""
        end = self.next_version() if before is None else before
        return self.read_versions(range(max(since, 0), end))

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return empty_table(self.spark, self.columns)
        reader = configure_file_reader(self.spark.read, self.file_format).schema(
            to_ddl(self.columns)
        )
        return reader.load([self._folder(version) for version in versions])

    def read_version(self, version: int) -> DataFrame:
        """Read a single version. Version -1 returns an empty DataFrame."""
        return self.read(version, version + 1)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"
