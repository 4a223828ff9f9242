"""Test helpers for comparing tables and running each job's reference SQL."""

import csv
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.market import to_arrow_table
from wickline import Boosting
from wickline.plans import sql
from wickline.sources import folders
from wickline.sources.versioned import VersionedTable

# Enough trees to test model integration, with a leaf size suited to the small synthetic dataset.
# The workflow tests fit the model with its default settings.
FEW_TREES = Boosting(trees=5, min_leaf_rows=100)


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(query: str, input_dir: str | Path) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET timezone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return conn.sql(query).to_arrow_table()


def run_reference_sql(job_name: str, input_dir: str | Path) -> pa.Table:
    return run_sql(sql.build_query(job_name), input_dir)


def _normalise_table(data: DataFrame | pa.Table) -> pa.Table:
    """Return a deterministically sorted Arrow table with microsecond timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual, expected = _normalise_table(actual), _normalise_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        actual_values, expected_values = (
            table[name].to_numpy() for table in (actual, expected)
        )
        if pa.types.is_floating(actual[name].type):
            matches = np.isclose(
                actual_values, expected_values, rtol=1e-7, atol=1e-9, equal_nan=True
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            matches = np.array([left == right for left, right in pairs], dtype=bool)
        mismatch_indices = np.flatnonzero(~matches)
        sample_indices = mismatch_indices[:3]
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows:\n"
            f"{actual.take(sample_indices).to_pylist()}\n{expected.take(sample_indices).to_pylist()}"
        )


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list, sorted by the `order_by` columns."""
    return [row[0] for row in df.orderBy(*order_by).select(column).collect()]


def make_input_df(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def run_until_commit(monkeypatch, job, *args, **kwargs) -> None:
    """Run a job and inject a failure when it tries to commit."""

    def fail_commit(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "commit", fail_commit)
        patch.setattr(folders, "write_record", fail_commit)
        with pytest.raises(Exception, match="stopped on purpose"):
            job(*args, **kwargs)


@contextmanager
def stopped_after_moves(monkeypatch, count: int) -> Iterator[None]:
    """Inject a failure after `count` file or directory moves and assert that the block raises."""
    original_move, calls = folders.move, []

    def move_then_fail(*args):
        original_move(*args)
        calls.append(args)
        if len(calls) == count:
            raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(folders, "move", move_then_fail)
        yield


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the given files, preserving their sizes and modification times."""

    def overwrite_preserving_mtime(path: Path, content: bytes) -> None:
        mtime_ns = path.stat().st_mtime_ns
        path.write_bytes(content)
        os.utime(path, ns=(mtime_ns, mtime_ns))

    originals = {path: path.read_bytes() for path in paths}
    assert originals
    for path, content in originals.items():
        overwrite_preserving_mtime(path, b"?" * len(content))
    yield
    for path, content in originals.items():
        overwrite_preserving_mtime(path, content)


def get_data_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each Parquet or CSV file under a directory, including hidden ones, to its mtime."""
    paths = (
        path
        for path in Path(directory).rglob("*")
        if path.suffix in (".parquet", ".csv")
    )
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def read_without_spark(directory: str | Path, schema: pa.Schema) -> pa.Table:
    """Read every data file under a directory directly, as a non-Spark consumer would."""
    parts = [schema.empty_table()]
    for path in get_data_file_mtimes(directory):
        if path.suffix == ".parquet":
            parts.append(pq.ParquetFile(path).read().cast(schema))
            continue
        with path.open(newline="") as csv_file:
            rows = list(csv.DictReader(csv_file))
        defaults = {
            field.name: "" if field.type == pa.string() else None for field in schema
        }
        columns = {
            name: [row[name] or default for row in rows]
            for name, default in defaults.items()
        }
        parts.append(pa.table(columns).cast(schema))
    return pa.concat_tables(parts)


def assert_same_rows_as_files(
    actual: DataFrame | pa.Table, directory: str | Path
) -> None:
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert_same_rows(read_without_spark(directory, table.schema), table)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(predictions: pd.DataFrame) -> float:
    """Return the fraction of positive-negative pairs `prob` ranks correctly, counting ties as half."""
    positive_ranks = predictions.prob.rank()[predictions.label == 1]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        predictions.label == 0
    ).sum()


def log_loss(label: pd.Series, prob: pd.Series | float) -> float:
    return -np.log(np.where(label == 1, prob, 1 - prob)).mean()


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call `func` and return the number of Spark jobs it triggers."""
    scheduler = spark._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    func()
    return scheduler.numTotalJobs() - jobs_before
