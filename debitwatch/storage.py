"""Helpers for the cluster's shared file system, and intermediate tables that truncate lineage."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be unset only in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
    )


def unique_dir_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/debitwatch-{label}-{uuid4().hex}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted when Spark exits."""
    directory = unique_dir_path(spark, label)
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return directory


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back, with any partition columns last.

    The result is computed once, survives executor loss, and gives the planner accurate size
    statistics, so it is broadcast only if it really is small.
    """
    return _store(df, create_scratch_dir(df.sparkSession, label), *partition_by)


def _store(df: DataFrame, directory: str, *partition_by: str) -> DataFrame:
    df.write.mode("append").partitionBy(*partition_by).parquet(directory)
    return df.sparkSession.read.schema(df.schema).parquet(directory)


class IterationCheckpoint:
    """Checkpoint for an iterative computation. Storing a version deletes the previous one."""

    def __init__(self, label: str) -> None:
        self._purpose = label
        self._folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may be derived from the checkpoint that it replaces."""
        previous_dir, self._folder = self._folder, create_scratch_dir(
            df.sparkSession, self._purpose
        )
        stored_df = _store(df, self._folder)
        if previous_dir:
            file_system, path = _resolve_hadoop_path(df.sparkSession, previous_dir)
            file_system.delete(path, True)
        return stored_df


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.count("*").alias("rows")), label
    )
    return materialized_df, observation.get["rows"]


def read_parquet(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it is missing."""
    if exists(spark, directory):
        return spark.read.schema(schema).parquet(directory)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).limit(0).select(*null_columns)


def create_small_df(
    spark: SparkSession, records: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records, such as one per day, without Python workers."""
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a regular file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def make_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def total_bytes(spark: SparkSession, files: Iterable[str]) -> int:
    """Return the total size of the parent directories of ``files`` (URIs from ``inputFiles``)."""
    directories = (
        _resolve_hadoop_path(spark, name)
        for name in {unquote(f.rpartition("/")[0]) for f in files}
    )
    return sum(
        file_system.getContentSummary(path).getLength()
        for file_system, path in directories
    )


class OwnedFolders:
    """Tracks the directories created by this run, so that it never deletes any others."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def claim(self, directories: Iterable[str]) -> None:
        """Mark the directories that don't exist yet as owned. Call this before writing to them."""
        self._made.update(
            [
                directory
                for directory in directories
                if not exists(self._spark, directory)
            ]
        )

    def remove(self, directory: str) -> bool:
        """Delete a directory if this run owns it, and return whether it was deleted."""
        if directory not in self._made:
            return False
        file_system, path = _resolve_hadoop_path(self._spark, directory)
        return file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
