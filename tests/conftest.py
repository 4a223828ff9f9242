import pytest
from pyspark.sql import SparkSession

from tests.market import make_edge_case_tables, append_table_file
from tests.support import FEW_TREES, data_dir
from wickline.operators.segments import SEGMENT_ROWS_SETTING
from wickline.plans.models import train_classifier
from wickline.schemas import TABLE_SCHEMAS
from wickline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
    }
    return build_session("tests", options)


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """A session with tiny segments and Arrow batches, no auto-broadcast, and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, "150")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in make_edge_case_tables().items():
        append_table_file(tables_dir, name, rows[::2])
        append_table_file(tables_dir, name, rows[1::2])
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        append_table_file(tables_dir, name, [])
    return str(tables_dir)


@pytest.fixture(scope="session")
def supplied_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def trained_dir(spark: SparkSession, supplied_dir: str, tmp_path_factory) -> str:
    """The output directory of a small classifier trained on the sample candle data."""
    output_dir = str(tmp_path_factory.mktemp("trained"))
    train_classifier(spark, supplied_dir, output_dir, boosting=FEW_TREES)
    return output_dir
