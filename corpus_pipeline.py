"""Build a training data mix from raw documents: filter toxic text, deduplicate, decontaminate and resample.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from ratingsflow.llm import recipe
from ratingsflow.llm.decontamination import drop_contaminated
from ratingsflow.llm.line_dedup import drop_repeated_lines
from ratingsflow.llm.mixing import mix_documents
from ratingsflow.llm.simhash import drop_near_duplicates
from ratingsflow.runtime import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return recipe.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, recipe.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and recompute ``n_chars``. No documents are dropped."""
    cleaned = drop_repeated_lines(docs, min_length=10)
    return cleaned.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_contaminated(
        docs, recipe.load_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the mixing targets. A document may appear zero or more times."""
    classifier = recipe.train_domain_classifier(
        docs, recipe.load_table(spark, sf_dir, "labels")
    )
    return mix_documents(docs, classifier, recipe.build_mixing_targets(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = recipe.load_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
