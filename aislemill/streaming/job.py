"""Base class and helpers for streaming jobs: source setup, query startup and replay of stored tables."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislemill.functions.times import period_number
from aislemill.session import parallelism, run_concurrently
from aislemill.sinks.merge_table import MergeTable
from aislemill.sources.tables import SCHEMAS, read_table
from aislemill.storage import Location, unique_folder_path

DELIVERY_COUNT = 3

# Keep keyed state in RocksDB on the executors' disks and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


class StreamingJob(ABC):
    """Merges files arriving under ``<landing_dir>/<table>`` into tables in the job's directory.

    All progress is stored in that directory, so a new instance resumes exactly where the last stopped.

    Attributes:
        sources: Names of the input tables that the job reads as streams.
        arrival_column: Arrival timestamp column, used to order rows during a replay.
        unused_columns: Wide source columns that the job never reads and a replay doesn't copy.
    """

    sources: ClassVar[tuple[str, ...]]
    arrival_column: ClassVar[str]
    unused_columns: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the ``sources`` streams into the rows that each micro-batch needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data ingested so far."""

    def table(
        self, name: str, schema: str, combine: Callable[[DataFrame], DataFrame]
    ) -> MergeTable:
        """Return the named merge table in the job's directory."""
        return MergeTable(self.spark, f"{self.folder}/{name}", schema, combine)

    def start(self, landing_dir: str, **trigger: Any) -> StreamingQuery:
        """Start the streaming query. Without a ``trigger``, process the available files and stop."""
        streams = []
        for source in self.sources:
            Location(self.spark, f"{landing_dir}/{source}").make_folder()
            reader = self.spark.readStream.schema(SCHEMAS[source])
            streams.append(
                reader.option("recursiveFileLookup", True).parquet(
                    f"{landing_dir}/{source}"
                )
            )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_cached)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"availableNow": True}))
        )
        with _state_store_settings(self.spark):
            return writer.start()

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Force evaluation so the state store advances even if the batch is skipped as already applied.
            batch_df.persist().write.format("noop").mode("overwrite").save()
            self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        data_dir: str,
        target: str | None,
        deliveries: int = DELIVERY_COUNT,
    ) -> StreamingJob:
        """Backfill from stored tables, split by arrival time into ``deliveries`` slices.

        The query stops after each slice and restarts from its checkpoint for the next.
        """
        job_dir = (
            f"{target}/{cls.__name__}"
            if target
            else unique_folder_path(spark, cls.__name__)
        )
        staging_dir = unique_folder_path(spark, "deliveries")
        tables = {
            name: read_table(spark, data_dir, name).drop(*cls.unused_columns)
            for name in cls.sources
        }
        _write_time_slices(
            tables, cls.arrival_column, deliveries, f"{staging_dir}/waiting"
        )
        for slice_index in range(deliveries):
            for source in cls.sources:
                partition_path = f"{source}/delivery={slice_index}"
                if (
                    pending_dir := Location(
                        spark, f"{staging_dir}/waiting/{partition_path}"
                    )
                ).exists():
                    Location(spark, f"{staging_dir}/landed/{source}").make_folder()
                    pending_dir.move_to(
                        Location(spark, f"{staging_dir}/landed/{partition_path}")
                    )
            cls(spark, job_dir).start(f"{staging_dir}/landed").awaitTermination()
        return cls(spark, job_dir)


def _write_time_slices(
    tables: Mapping[str, DataFrame], arrival_col: str, num_slices: int, output_dir: str
) -> None:
    """Write the tables partitioned into equal arrival-time ranges. Rows with the same time share a slice."""
    arrival_sec = period_number(F.col(arrival_col), "1 second")
    arrivals = reduce(
        DataFrame.union, [df.select(arrival_col) for df in tables.values()]
    )
    min_sec, max_sec = arrivals.agg(
        F.zeroifnull(F.min(arrival_sec)), F.zeroifnull(F.max(arrival_sec))
    ).first()
    slice_index = F.floor(
        (arrival_sec - min_sec) * num_slices / (max_sec - min_sec + 1)
    )

    def write_table(name: str, df: DataFrame) -> None:
        writer = df.withColumn("delivery", slice_index).write.partitionBy("delivery")
        writer.parquet(f"{output_dir}/{name}")

    run_concurrently(
        arrivals.sparkSession, [partial(write_table, *item) for item in tables.items()]
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row doesn't overload a single task.
    """
    batch_times = (
        stream.withColumn("_batch_at", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg(F.min("_batch_at").alias("_first"), F.max("_batch_at").alias("_last"))
    )
    return batch_times.where("_first = _last").select(*stream.columns)


@contextmanager
def _state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store settings while a query starts and copies the session config."""
    settings = {
        name: spark.conf.get(name, default)
        for name, default in _STATE_STORE_DEFAULTS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(parallelism(spark))
    with _STREAM_START_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
