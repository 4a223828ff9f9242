"""Hadoop FileSystem utilities and checkpointing to the cluster's shared storage."""

import json
import math
import re
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_HIDDEN_PREFIXES = ("_", ".")


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return the Hadoop Path class and configuration.

    Cached because the lookup takes more JVM calls than the path operation itself.
    """
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _get_fs_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolved(spark: SparkSession, folder: str, path: str) -> str:
    """Resolve `path` relative to `folder`, unless it is already absolute."""
    return spark._jvm.org.apache.hadoop.fs.Path(folder, path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def find_last_numbered_name(spark: SparkSession, path: str) -> str:
    """Return a folder's last digit-prefixed name, or "" if none, without fetching the others."""
    fs, pattern = _get_fs_and_path(spark, f"{escape_glob(path)}/[0-9]*")
    sorted_statuses = fs.globStatus(pattern)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else ""


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder so that it appears atomically. The target must not exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}")


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder's files into a new or existing folder. Safe to retry after an interruption."""
    if not exists(spark, target):
        move(spark, source, target)
        return
    for name in children(spark, source):
        # Object stores rename by copying, so an interrupted move can leave both copies.
        if not exists(spark, f"{target}/{name}"):
            move(spark, f"{source}/{name}", f"{target}/{name}")


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Create a small JSON file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_record(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class OwnedFolders:
    """Tracks the folders written by this run, so that cleanup never deletes any others."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def add(self, path: str) -> None:
        self._paths.add(path)

    def remove_all_but(self, spark: SparkSession, needed: set[str]) -> None:
        for path in self._paths - needed:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
        self._paths &= needed


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, where it defaults to a folder in the warehouse.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so that it survives executor loss."""
    folder = get_shared_folder(rows.sparkSession)
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return rows.checkpoint()


def checkpoint_with_file_packing(rows: DataFrame) -> DataFrame:
    """Checkpoint and coalesce so that each task reads several small files, as in a table scan.

    A regular checkpoint keeps its original partition count, however small the partitions are.
    """
    spark = rows.sparkSession
    checkpointed_df = checkpoint(rows)
    folder = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_partitions = math.ceil(get_total_bytes(spark, folder) / max_partition_bytes)
    return checkpointed_df.coalesce(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )
