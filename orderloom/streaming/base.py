"""Shared streaming components: a checkpointed job base class and a table that supports upserts."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderloom.operators.joins import prefilter_by_keys
from orderloom.schemas import LONG, record
from orderloom.sources.versioned import (
    MAX_WRITES,
    Batch,
    VersionedTable,
    key_lookup_write_options,
)
from orderloom.sources.workspace import new_folder, scratch_space


class StreamJob(ABC):
    """A streaming job with its tables and checkpoint under ``root`` (default: a new shared folder).

    On restart, Spark replays the unfinished micro-batch with the same batch id. Each table tracks
    its last committed batch id, so a partially applied batch performs only its remaining writes.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_folder(spark, "stream"))

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan. With an aggregation, micro-batches contain the updated groups.

        Drop unused columns here, because ``apply`` cannot push column pruning down to the scan.
        """
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output committed so far."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Return the configured stream writer, ready for a trigger and ``start``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                self.apply(batch_df, Batch("stream", batch_id))

        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(write_batch)
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop and return the result."""
        self.writer(*streams).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def table(
        self, name: str, schema: StructType, partition: str | None = None
    ) -> VersionedTable:
        """Return a versioned table under the job's root, for appends and overwrites."""
        return VersionedTable(self.spark, f"{self.root}/{name}", schema, partition)

    def keyed_table(self, name: str, schema: StructType) -> "KeyedTable":
        """Return a keyed table under the job's root, for upserts."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema)


class KeyedTable:
    """A merge-on-read table keyed by its first column. Upsert cost scales with the batch size.

    Each batch appends only its own rows, and readers select the latest row for each key.
    Files are sorted by key, so point lookups read only a few pages. After ``max_writes`` batches
    the table is compacted to remove superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        max_writes: int = MAX_WRITES,
    ):
        self._key, *self._values = schema.names
        self._max_writes = max_writes
        table_schema = StructType([*schema, *record(batch=LONG)])
        self._table = VersionedTable(
            spark, root, table_schema, write_options=key_lookup_write_options(self._key)
        )

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        batch_id = lit(batch.number).cast(LONG).alias("batch")
        updates = df.select(self._key, *self._values, batch_id)
        manifest = self._table.manifest()
        if manifest.includes(batch):
            # Spark commits streaming state only when the batch is evaluated, even on a replay.
            df.write.format("noop").mode("append").save()
        elif len(manifest.folders) < self._max_writes:
            self._table.append(updates.sortWithinPartitions(self._key), batch)
        else:
            latest = self._latest(updates.unionByName(self._table.read()))
            self._table.replace(latest.sortWithinPartitions(self._key), batch)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to ``keys``."""
        manifest = self._table.manifest()
        df = self._table.read(manifest)
        if keys is not None:
            keys = keys.select(self._key)
            df = prefilter_by_keys(df, keys, self._key).join(
                keys, self._key, "left_semi"
            )
        return (self._latest(df) if len(manifest.folders) > 1 else df).drop("batch")

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = max_by(struct(*self._values, "batch"), "batch").alias("latest")
        return df.groupBy(self._key).agg(latest).select(self._key, "latest.*")
