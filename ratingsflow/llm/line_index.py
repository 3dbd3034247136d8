"""An LSM-style index of the line hashes seen in a corpus, stored as levelled sorted runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratingsflow.runtime import scratch_path, shuffle_partitions, union_all
from ratingsflow.sources import filesystem

LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


class SortedRun(NamedTuple):
    """Metadata for a run of hashes first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int
    path: str


class LineIndex:
    """A persistent line hash index with one new sorted run per batch.

    Every ``fanout`` runs at one level are compacted into a single run at the next level. Runs are Parquet tables
    bucketed and sorted by hash, so a batch can be sort-merge joined against them without shuffling them.
    A run is visible only once committed, so a later application can resume from the same ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 2):
        if fanout < 2:
            raise ValueError("Compaction needs at least two runs.")
        self.spark = spark
        self.folder = folder or scratch_path(spark, "lines")
        self.fanout = fanout

    def add(self, batch_id: int, hashes_df: DataFrame) -> DataFrame:
        """Store and return the rows whose hash was not seen in an earlier batch.

        ``hashes_df`` holds distinct ``hash_high, hash_low, owner`` rows. Batch ids must be increasing. Replaying a
        batch, for example after a failure, is idempotent and returns the original result.
        """
        committed_runs = self._stored()
        if existing_runs := [
            run for run in committed_runs if run.first == run.last == batch_id
        ]:
            return self._read(existing_runs[0])
        if any(run.last > batch_id for run in committed_runs):
            raise ValueError(f"Batch {batch_id} comes after a later one.")
        self._compact()
        num_buckets = (
            committed_runs[0].buckets
            if committed_runs
            else shuffle_partitions(self.spark)
        )
        for run in self.runs():
            hashes_df = hashes_df.join(
                self._read(run).select(*LINE_HASH_COLUMNS).hint("merge"),
                LINE_HASH_COLUMNS,
                "anti",
            )
        return self._read(self._write(hashes_df, batch_id, batch_id, 0, num_buckets))

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        committed_runs = self._stored()
        return [
            run
            for run in committed_runs
            if not any(_supersedes(other, run) for other in committed_runs)
        ]

    def superseded(self) -> list[str]:
        """Return the paths of runs replaced by compaction, which can be deleted once their batches have finished."""
        active_runs = self.runs()
        return [run.path for run in self._stored() if run not in active_runs]

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self.fanout :]) == self.fanout
            and latest_runs[0].level == latest_runs[-1].level
        ):
            first_run = latest_runs[0]
            last_run = latest_runs[-1]
            merged_df = union_all(map(self._read, latest_runs)).repartition(
                first_run.buckets, *LINE_HASH_COLUMNS
            )
            self._write(
                merged_df,
                first_run.first,
                last_run.last,
                first_run.level + 1,
                first_run.buckets,
            )

    def _stored(self) -> list[SortedRun]:
        folder_names = filesystem.list_committed_folders(
            self.spark, self.folder, "run-*"
        )
        return sorted(
            SortedRun(*map(int, name.split("-")[1:5]), f"{self.folder}/{name}")
            for name in folder_names
        )

    def _write(
        self,
        hashes_df: DataFrame,
        first_batch: int,
        last_batch: int,
        level: int,
        num_buckets: int,
    ) -> SortedRun:
        path = f"{self.folder}/run-{first_batch}-{last_batch}-{level}-{num_buckets}-{uuid.uuid4().hex[:8]}"
        with self._table_name() as table_name:
            hashes_df.write.format("parquet").bucketBy(
                num_buckets, *LINE_HASH_COLUMNS
            ).sortBy(*LINE_HASH_COLUMNS).saveAsTable(table_name, path=path)
        filesystem.mark_complete(self.spark, path)
        return SortedRun(first_batch, last_batch, level, num_buckets, path)

    def _read(self, run: SortedRun) -> DataFrame:
        bucket_columns = ", ".join(LINE_HASH_COLUMNS)
        with self._table_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} (hash_high bigint, hash_low bigint, owner bigint) USING parquet "
                f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {run.buckets} BUCKETS LOCATION :path",
                {"path": run.path},
            )
            return self.spark.table(table_name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through the catalog. The table is external, so dropping it keeps the data files.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _supersedes(run: SortedRun, other: SortedRun) -> bool:
    return (
        run.level > other.level and run.first <= other.first and other.last <= run.last
    )
