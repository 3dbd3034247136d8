"""Helpers for reading streams and for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratingsflow.runtime import stage, temporary_scratch
from ratingsflow.sources import filesystem
from ratingsflow.streaming.tables import StreamTable

Reader = Callable[[SparkSession, str], DataFrame]

# Deduplication state never expires, so keep it on disk in RocksDB, not on the heap, and use changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries, and a ``read`` function that returns the current state of its output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for all queries to terminate and return the output table. If one query fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Sink:
    """The output folder for a job's tables and checkpoints, and its trigger interval.

    With an ``interval`` such as ``30 seconds`` the job runs until stopped. Without one it processes all available
    data and terminates (``availableNow``), which suits scheduled runs.
    """

    folder: str
    interval: str | None = None

    def append(self, streams: Mapping[str, DataFrame], reader: Reader) -> RunningJob:
        """Start appending each stream to a plain Parquet table of the same name, using Spark's exactly-once file sink."""
        spark = next(iter(streams.values())).sparkSession
        queries = [
            self._start(
                spark,
                stream_df.writeStream.format("parquet").option(
                    "path", f"{self.folder}/{name}"
                ),
                name,
            )
            for name, stream_df in streams.items()
        ]
        return RunningJob(queries, lambda: reader(spark, self.folder))

    def update(
        self,
        stream_df: DataFrame,
        table: StreamTable,
        compute_changes: Callable[[DataFrame], DataFrame],
        reader: Reader,
    ) -> RunningJob:
        """Start a query that applies ``compute_changes`` to each micro-batch and commits the result to ``table``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.commit(batch_id, lambda: compute_changes(batch_df))

        return self.for_each_batch(stream_df, process_batch, reader)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        reader: Reader,
    ) -> RunningJob:
        """Start a query that passes each micro-batch and its id to ``process_batch``.

        The batch is staged to disk first, so stateful operators run exactly once even if ``process_batch`` skips a
        replayed batch. ``process_batch`` receives a regular DataFrame that it can scan repeatedly, with adaptive query
        execution. Scratch data written during a batch is deleted when the batch ends.
        """
        spark = stream_df.sparkSession

        def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(spark):
                process_batch(
                    spark.read.schema(batch_df.schema).parquet(
                        *stage(batch_df).inputFiles()
                    ),
                    batch_id,
                )

        query = self._start(
            spark,
            stream_df.writeStream.outputMode("update").foreachBatch(stage_and_process),
            "main",
        )
        return RunningJob([query], lambda: reader(spark, self.folder))

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        """Start a query. It copies the session config on start, so the state store defaults are only set until then."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        ).trigger(**trigger)
        unset_keys = [
            key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_DEFAULTS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of Parquet files from ``path``, which may be a folder or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_file(spark, path):
        # The file source treats a literal path as a folder, but a glob pattern can also match a single file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{filesystem.escape_glob(name)}}}"
    return reader.parquet(path)
