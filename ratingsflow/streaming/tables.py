"""Merge-on-read tables updated exactly once per micro-batch, at a cost that scales with batch size, not table size.

Plain Parquet does not support merges, so each batch commits its changes as a folder and readers combine the folders
with the table's ``merge`` function. Whenever ``fan_in`` adjacent folders each cover the same number of batches, they
are compacted into one. This keeps both read and write amplification logarithmic in the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratingsflow.runtime import create_small_df
from ratingsflow.sources import filesystem


def _append_only(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamTable:
    """A merge-on-read Parquet table. ``merge`` must preserve the schema and be associative and commutative, like sum or max."""

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = _append_only
    fan_in: int = 16

    def commit(self, batch_id: int, compute_changes: Callable[[], DataFrame]) -> None:
        """Write a batch's already merged changes and compact if due. Does nothing if the batch is already committed."""
        if self._cover(batch_id, batch_id + 1):
            return
        self._write(compute_changes(), batch_id, batch_id + 1)
        compaction_span = self.fan_in
        while (batch_id + 1) % compaction_span == 0:
            start = batch_id + 1 - compaction_span
            self._write(
                self._fold(self._cover(start, batch_id + 1)), start, batch_id + 1
            )
            compaction_span *= self.fan_in

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read the current table, or the snapshot preceding ``before_batch``, which is what a replayed batch must see."""
        return self._fold(
            self._cover(0, float("inf") if before_batch is None else before_batch)
        )

    def superseded(self, before_batch: int) -> list[str]:
        """List the folders superseded by compaction before ``before_batch``.

        They can be deleted once no reader or replay is older than that batch.
        """
        names = filesystem.list_committed_folders(self.spark, self.path, "batches-*")
        earlier_folders = {
            f"{self.path}/{name}"
            for name in names
            if int(name.split("-")[2]) <= before_batch
        }
        return sorted(earlier_folders - set(self._cover(0, before_batch)))

    def _write(self, rows: DataFrame, start: int, stop: int) -> None:
        folder = f"{self.path}/batches-{start}-{stop}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(folder)
        filesystem.mark_complete(self.spark, folder)

    def _cover(self, start: int, stop: float) -> list[str]:
        """Return the fewest committed folders that cover the batch range ``[start, stop)``."""
        folders = []
        while start < stop:
            names = filesystem.list_committed_folders(
                self.spark, self.path, f"batches-{start}-*"
            )
            names_by_end = {
                end: name for name in names if (end := int(name.split("-")[2])) <= stop
            }
            if not names_by_end:
                break
            start = max(names_by_end)
            folders.append(f"{self.path}/{names_by_end[start]}")
        return folders

    def _fold(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return df if len(folders) == 1 else self.merge(df)


def declare_table(
    name: str, schema: str, merge: Callable[[DataFrame], DataFrame] = _append_only
) -> Callable[[SparkSession, str], StreamTable]:
    """Return a factory that opens the table ``name`` in a job's folder, for use by both the job and its readers."""
    return lambda spark, folder: StreamTable(spark, f"{folder}/{name}", schema, merge)
