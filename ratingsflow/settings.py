"""Size thresholds that select physical execution strategies, each configurable through the Spark conf.

Each limit bounds the size of a single task or broadcast. Data over the limit is split, never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table that is broadcast to executors.
BROADCAST_BYTES = ConfigLimit("spark.ratingsflow.join.broadcastBytes", 128 << 20)

# Maximum packed size of a movie vector table that is broadcast to Python workers. Larger tables are joined.
PACKED_BYTES = ConfigLimit("spark.ratingsflow.join.packedBytes", 512 << 20)

# Maximum rows per join key, from each side, in one task of a many-to-many join.
JOIN_FRAGMENT_ROWS = ConfigLimit("spark.ratingsflow.join.fragmentRows", 2_000)

# Maximum features in the dense movie vector; less frequent features are stored as sparse. Aggregations over
# up to this many columns stay within whole-stage code generation.
DENSE_FEATURES = ConfigLimit("spark.ratingsflow.content.denseFeatures", 92)

# Maximum vector components per search task, applied separately to the catalog and the queries.
TILE_VALUES = ConfigLimit("spark.ratingsflow.search.tileValues", 8_000_000)

# Maximum narrow rows, such as ratings, that one task sorts or groups in memory.
TASK_ROWS = ConfigLimit("spark.ratingsflow.shuffle.taskRows", 1_000_000)

# Initial target rows per table bucket; a merge rewrites whole buckets.
BUCKET_ROWS = ConfigLimit("spark.ratingsflow.storage.bucketRows", 4_000_000)

# Maximum ratings per customer or movie in one factor solve. Hot keys are sharded until the last iteration.
FACTOR_SHARE_ROWS = ConfigLimit("spark.ratingsflow.als.shareRows", 250_000)

# Ratings per ALS block.
FACTOR_BLOCK_ROWS = ConfigLimit("spark.ratingsflow.als.blockRows", 4_000_000)

# Maximum rating count at which both factor tables are shuffled. Above it, movie factors are broadcast if they fit.
FACTOR_SHUFFLED_ROWS = ConfigLimit("spark.ratingsflow.als.shuffledRows", 1_000_000)
