"""Corpus table loading, model training and mixing targets shared by the named queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from ratingsflow.llm.domains import DomainClassifier
from ratingsflow.llm.mixing import MixingTargets, equal_source_weights
from ratingsflow.llm.toxicity import ToxicityModel
from ratingsflow.sources.tables import table_path

TOXICITY_THRESHOLD = 0.3
LOW_QUALITY = "low_quality"

# Target token shares: high-quality text by language, plus a small share of text labelled low quality.
DOMAIN_WEIGHTS = {"en": 0.40, "de": 0.20, "fr": 0.20, "es": 0.15, LOW_QUALITY: 0.05}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC32 of its ``doc_id``. Null ids belong to no fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def is_toxicity_held_out() -> Column:
    return in_fold(4, 2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on three quarters of the labels, holding out the rest for evaluation."""
    training_labels = load_table(spark, data_dir, "labels").where(
        ~is_toxicity_held_out()
    )
    return ToxicityModel.fit(load_table(spark, data_dir, "documents"), training_labels)


def train_domain_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train the domain classifier, labelling high-quality documents by language and poor ones as ``low_quality``."""
    quality_df = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled_df = docs.select("doc_id", "lang").join(quality_df, "doc_id")
    domain = when(col("quality") > 0, col("lang")).when(
        col("quality") == 0, LOW_QUALITY
    )
    return DomainClassifier.fit(
        docs, labelled_df.select("doc_id", domain.alias("domain"))
    )


def build_mixing_targets(docs: DataFrame) -> MixingTargets:
    """Build mixing targets from ``DOMAIN_WEIGHTS``, with an equal weight for every source."""
    return MixingTargets(DOMAIN_WEIGHTS, equal_source_weights(docs))
