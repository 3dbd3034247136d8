"""Customer segmentation by genre preference."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    transform_keys,
)
from pyspark.sql.types import StructField, StructType

from ratingsflow.operators.content.features import GENRE
from ratingsflow.operators.content.personal import profiles
from ratingsflow.operators.content.space import FeatureSpace
from ratingsflow.operators.history import get_rated_pairs
from ratingsflow.operators.sampling import SEED
from ratingsflow.runtime import stage


def segment_customers(
    ratings: DataFrame, movies: DataFrame, num_segments: int = 8, seed: int = SEED
) -> DataFrame:
    """Cluster customers with k-means on the mean genre vector of their rated movies.

    Returns ``customer_id, history_size, segment``.
    """
    space = FeatureSpace.fit(movies, groups=[GENRE])
    features = _to_sparse_features(
        profiles(
            get_rated_pairs(ratings), space.unit_vectors(space.encode(movies)), space
        ),
        space,
    )
    if features.isEmpty():
        segmented = features.withColumn("segment", lit(0))
    else:
        segmented = (
            KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment")
            .fit(features)
            .transform(features)
        )
    return segmented.select("customer_id", "history_size", "segment")


def _to_sparse_features(customer_profiles: DataFrame, space: FeatureSpace) -> DataFrame:
    """Build a sparse Spark ML ``features`` vector over all labels, with rare labels indexed after common ones.

    No built-in function creates a sparse vector, so the underlying struct is written and read back as ``VectorUDT``.
    """
    entries = transform(
        "vector", lambda value, i: struct(i.alias("key"), value.alias("value"))
    )
    for name in space.sparse_columns:
        entries = concat(
            entries,
            sort_array(
                map_entries(transform_keys(name, lambda key, _: key + space.width))
            ),
        )
    vector_struct = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(space.width + space.sizes[GENRE]).alias("size"),
        col("entries.key").alias("indices"),
        col("entries.value").alias("values"),
    )
    customers = customer_profiles.select("customer_id", "history_size")
    non_zero = F.filter(entries, lambda entry: entry.value != 0)
    features = customer_profiles.withColumn("entries", non_zero).select(
        *customers.columns, vector_struct.alias("features")
    )
    return stage(
        features, StructType([*customers.schema, StructField("features", VectorUDT())])
    )
