"""Hash bucketing of tables by key, so that key lookups can prune partitions instead of running a full scan."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, pmod, xxhash64

from ratingsflow import settings

_MIN_BUCKETS = 8


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec for a table. Partition directories are named ``bucket=<number>-of-<count>``."""

    key: Sequence[str]
    count: int

    @classmethod
    def for_rows(cls, df: DataFrame, key_columns: Sequence[str]) -> Buckets:
        return cls(
            key_columns,
            max(
                _MIN_BUCKETS,
                math.ceil(df.count() / settings.BUCKET_ROWS.of(df.sparkSession)),
            ),
        )

    @classmethod
    def of_folders(
        cls, bucket_dirs: Sequence[str], key_columns: Sequence[str]
    ) -> Buckets:
        return cls(
            key_columns,
            int(bucket_dirs[0].rpartition("-of-")[2]) if bucket_dirs else _MIN_BUCKETS,
        )

    def write(self, df: DataFrame, path: str) -> None:
        bucketed_df = df.repartitionById(self.count, self._number()).withColumn(
            "bucket", self._name()
        )
        bucketed_df.write.partitionBy("bucket").parquet(path)

    def holding(self, keys_df: DataFrame, bucket_dirs: Sequence[str]) -> list[str]:
        """Return the directories that the given keys hash to. Collects at most one name per bucket to the driver."""
        bucket_names = {
            name for (name,) in keys_df.select(self._name()).distinct().collect()
        }
        return [
            bucket_dir
            for bucket_dir in bucket_dirs
            if bucket_dir.rpartition("=")[2] in bucket_names
        ]

    def _number(self) -> Column:
        return pmod(xxhash64(*self.key), self.count).cast("int")

    def _name(self) -> Column:
        return concat(self._number().cast("string"), lit(f"-of-{self.count}"))
