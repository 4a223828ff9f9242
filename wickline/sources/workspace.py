"""The output directory for a job's tables, reports, models and streaming progress."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.folders import exists, get_shared_folder
from wickline.sources.formats import build_file_writer
from wickline.sources.journal import Journal
from wickline.sources.plain_tables import PlainTable
from wickline.sources.tables import read_validated_parquet
from wickline.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

JOURNALS_DIR = "journals"


class Workspace:
    """Named outputs under `output_dir`, or under a new directory in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.root = (
            output_dir or f"{get_shared_folder(spark)}/wickline-{uuid.uuid4().hex}"
        )
        self.journals: dict[str, Journal] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite a Parquet table and read it back. An empty table keeps its schema."""
        self._write(name, df, "parquet", *partition_by)
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        if partition_by and not stored_df.inputFiles():
            # An empty partitioned write creates no files, so write unpartitioned to keep the schema.
            return self.store(name, df.limit(0))
        return stored_df.select(*df.columns)

    def stored(self, name: str, columns: dict[str, str]) -> DataFrame:
        """Read and validate a table written by an earlier job, failing if it does not exist."""
        if not exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"Nothing is stored at {self.path(name)}")
        return read_validated_parquet(self.spark, self.path(name), columns)

    def report(self, name: str, df: DataFrame) -> None:
        """Overwrite the table `reports/<name>`."""
        self._write(f"reports/{name}", df, "parquet")

    def quarantine(self, name: str, df: DataFrame) -> None:
        """Overwrite the table `quarantine/<name>` with rejected rows and their rejection reasons."""
        self._write(f"quarantine/{name}", df, "parquet")

    def export(self, name: str, df: DataFrame) -> None:
        """Overwrite a directory of CSV files, each with a header."""
        self._write(name, df, "csv")

    def versioned(
        self, name: str, columns: dict[str, str], file_format: str = "parquet"
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), columns, file_format)

    def plain[Table: PlainTable](
        self, table_class: type[Table], name: str, *layout: object
    ) -> Table:
        """Return a journal-managed table. `layout` starts with its columns and keys."""
        return table_class(self.spark, self.root, name, *layout)

    def journal(self, name: str) -> Journal:
        """Open a journal and recover any pending commit. Call this before reading its tables."""
        self.journals[name] = Journal(
            self.spark, self.root, self.path(f"{JOURNALS_DIR}/{name}")
        )
        return self.journals[name]

    def _write(
        self, name: str, df: DataFrame, file_format: str, *partition_by: str
    ) -> None:
        build_file_writer(df, file_format).save(
            self.path(name), partitionBy=partition_by or None
        )
        log.info("Wrote %s", self.path(name))
