"""Input sources, checkpoint location and output tables for streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from debitwatch.operators.joins import union_all
from debitwatch.schemas import COUNT, LINES_SCHEMA, Feed, columns
from debitwatch.session import run_concurrently
from debitwatch.sources.deliveries import (
    LINES_TABLE,
    bind_columns,
    delivered_schema,
    read_feed,
    table_path,
)
from debitwatch.storage import is_file, glob_paths, read_parquet

# Part of the storage layout: state must be read with the same value it was written with.
EPOCHS_PER_SNAPSHOT = 8


@dataclass(frozen=True, eq=False)
class EpochTable:
    """A Parquet table with one partition per micro-batch.

    After a failure, Spark replays the same rows with the same ``epoch``, overwriting that
    partition. These idempotent writes make the table an exactly-once sink.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def write(self, epoch: int, df: DataFrame) -> DataFrame:
        """Write a micro-batch and return its rows, read back from storage."""
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.partitionBy(*self.partition_by).parquet(f"{self.folder}/epoch={epoch}")
        return self.read_epoch(epoch)

    def read_epoch(self, epoch: int) -> DataFrame:
        """Read one micro-batch. The result is empty for epochs before the first."""
        return read_parquet(self.spark, f"{self.folder}/epoch={epoch}", self.schema)

    def read_through(self, epoch: int) -> DataFrame:
        """Read all micro-batches up to and including ``epoch``, with an ``epoch`` column."""
        df = read_parquet(self.spark, self.folder, columns(self.schema, epoch=COUNT))
        return df.where(F.col("epoch") <= epoch)

    def last_epoch(self) -> int:
        """Return the latest fully written epoch, or -1 if there is none."""
        markers = glob_paths(self.spark, f"{self.folder}/epoch=*/_SUCCESS")
        return max(
            (int(re.search(r"(\d+)/_SUCCESS$", path)[1]) for path in markers),
            default=-1,
        )

    def read(self) -> DataFrame:
        """Read as an append-only table, returning the rows of all completed micro-batches."""
        return self.read_through(self.last_epoch()).drop("epoch")

    def read_merged(self, key: str) -> DataFrame:
        """Read as a changelog, returning the latest row for each key."""
        return get_latest_versions(self.read_through(self.last_epoch()), key)


@dataclass(frozen=True, eq=False)
class StateTable:
    """A state table with one row per key, where each micro-batch writes only the keys it updates.

    A full snapshot is written every ``EPOCHS_PER_SNAPSHOT`` epochs to limit how far back reads go.
    """

    versions: EpochTable
    key: str

    def write(self, epoch: int, df: DataFrame) -> DataFrame:
        """Upsert rows by key and return all rows written for this epoch."""
        if epoch and epoch % EPOCHS_PER_SNAPSHOT == 0:
            updates = df.select(
                *self.versions.schema.names, F.lit(epoch).alias("epoch")
            )
            df = get_latest_versions(
                updates.unionByName(self._since_snapshot(epoch - 1)), self.key
            )
        return self.versions.write(epoch, df)

    def before(self, epoch: int, keys: DataFrame) -> DataFrame:
        """Return the state of the given keys before ``epoch``."""
        distinct_keys = keys.select(self.key).distinct()
        matched_df = self._since_snapshot(epoch - 1).join(
            distinct_keys, self.key, "left_semi"
        )
        return get_latest_versions(matched_df, self.key)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return get_latest_versions(
            self._since_snapshot(self.versions.last_epoch()), self.key
        )

    def _since_snapshot(self, end_epoch: int) -> DataFrame:
        snapshot_epoch = end_epoch - max(end_epoch, 0) % EPOCHS_PER_SNAPSHOT
        return union_all(
            self.versions.read_epoch(epoch).withColumn("epoch", F.lit(epoch))
            for epoch in range(snapshot_epoch, end_epoch + 1)
        )


def get_latest_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest ``epoch`` for each key."""
    row = F.struct(*(name for name in versions.columns if name != "epoch"))
    return (
        versions.groupBy(key).agg(F.max_by(row, "epoch").alias("row")).select("row.*")
    )


def write_tables_concurrently(
    epoch: int, dfs_by_table: Mapping[EpochTable | StateTable, DataFrame]
) -> list[DataFrame]:
    """Write a micro-batch to several tables concurrently and return the rows written to each."""
    spark = next(iter(dfs_by_table.values())).sparkSession
    writes = (partial(table.write, epoch, df) for table, df in dfs_by_table.items())
    return run_concurrently(spark, writes)


@dataclass(frozen=True)
class Site:
    """Input and output locations for one streaming job.

    Attributes:
        spark: the Spark session.
        arrivals_dir: new Parquet files land under ``<arrivals_dir>/<table>.parquet/``.
        data_dir: the directory of static lookup tables.
        store_dir: the job's checkpoint and output directory.
        files_per_trigger: the maximum number of files per micro-batch. Rejected by jobs that
            require complete days in each micro-batch.
    """

    spark: SparkSession
    arrivals_dir: str
    data_dir: str
    store_dir: str
    files_per_trigger: int | None = None

    def arriving(self, feed: Feed) -> DataFrame:
        """Read a feed's deliveries as a stream."""
        return bind_columns(self._stream(feed.source, delivered_schema(feed)), feed)

    def arriving_days(self, feed: Feed) -> DataFrame:
        """Like ``arriving``, for jobs that require complete days in each micro-batch."""
        if self.files_per_trigger:
            raise ValueError(
                "files_per_trigger could split a day, which this job can't take"
            )
        return self.arriving(feed)

    def arrived(self, feed: Feed, files: Sequence[str]) -> DataFrame:
        """Batch-read specific files of a feed, given as ``_metadata.file_path`` values."""
        reader = self.spark.read.schema(delivered_schema(feed))
        base_path = table_path(self.arrivals_dir, feed.source)
        if not is_file(self.spark, base_path):
            reader = reader.option("basePath", base_path)
        escaped_paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files
        )
        return bind_columns(reader.parquet(*escaped_paths), feed)

    def arriving_lines(self) -> DataFrame:
        """Read raw text file lines as a stream."""
        return self._stream(LINES_TABLE, LINES_SCHEMA)

    def delivered(self, feed: Feed) -> DataFrame:
        """Batch-read all deliveries of a static feed."""
        return read_feed(self.spark, self.data_dir, feed)

    def table(self, name: str, schema: StructType, *partition_by: str) -> EpochTable:
        """Return an epoch-partitioned table under ``store_dir``."""
        return EpochTable(self.spark, f"{self.store_dir}/{name}", schema, partition_by)

    def state(self, name: str, schema: StructType, key: str) -> StateTable:
        """Return a keyed state table under ``store_dir``."""
        return StateTable(self.table(name, schema), key)

    def drain(self, writer: DataStreamWriter) -> None:
        """Resume from the checkpoint, process all available data, and stop."""
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.store_dir}/checkpoint"
        )
        checkpointed_writer.trigger(availableNow=True).start().awaitTermination()

    def drain_into(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Like ``drain``, calling ``batch_fn`` with each micro-batch and its epoch."""
        self.drain(stream.writeStream.outputMode(mode).foreachBatch(batch_fn))

    def _stream(self, table: str, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        path = table_path(self.arrivals_dir, table)
        # The file source requires a directory or a glob, so pass a single file as a glob.
        return reader.parquet(
            f"{path[:-1]}[{path[-1]}]" if is_file(self.spark, path) else path
        )
