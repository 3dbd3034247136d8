"""One report query per corpus operator, run on a folder of tables. Long outputs are reported as SHA-256 digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from ratingsflow.llm import recipe
from ratingsflow.llm.decontamination import find_contamination
from ratingsflow.llm.embedding_dedup import find_near_duplicate_vectors
from ratingsflow.llm.language_id import LanguageTagger
from ratingsflow.llm.language_model import score_documents
from ratingsflow.llm.line_dedup import dedupe_lines
from ratingsflow.llm.mixing import build_mixing_plan
from ratingsflow.llm.recipe import in_fold, load_table
from ratingsflow.llm.simhash import find_near_duplicate_groups
from ratingsflow.llm.substring_dedup import remove_repeated_substrings


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        load_table(spark, sf_dir, "documents"), shingle_words=3, radius=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with language models trained on four fifths of the corpus."""
    return score_documents(
        load_table(spark, sf_dir, "documents"), held_out=in_fold(5, 1)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document overlap with the benchmark, and which items they match."""
    contamination_df = find_contamination(
        load_table(spark, sf_dir, "documents"),
        load_table(spark, sf_dir, "benchmark"),
        window_words=10,
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(
            array_join(sort_array(col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines dropped from each document because they appear in an earlier document."""
    deduped_df = dedupe_lines(load_table(spark, sf_dir, "documents"), min_length=10)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text")).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    scored_df = recipe.train_toxicity_model(spark, sf_dir).score(
        load_table(spark, sf_dir, "documents")
    )
    return scored_df.select(
        "doc_id",
        recipe.is_toxicity_held_out().alias("held_out"),
        "score",
        (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _array_size("spans").alias("n_flagged_windows"),
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes removed by substring deduplication and its words shared with other documents."""
    deduped_df = remove_repeated_substrings(
        load_table(spark, sf_dir, "documents"), min_bytes=400, min_shared_words=51
    )
    digest = _sha256(col("kept")).alias("kept_sha256")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans").alias("n_spans"),
        digest,
        "n_shared_words",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language with a tagger trained on two thirds of the corpus."""
    docs = load_table(spark, sf_dir, "documents")
    is_held_out = in_fold(3, 1)
    tagged_df = (
        LanguageTagger.fit(docs.where(~is_held_out))
        .tag(docs)
        .withColumnRenamed("lang", "lang_pred")
    )
    segment_count = _array_size("segments").alias("n_segments")
    return tagged_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", segment_count
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's similarity links and near-duplicate group among vectors with the same label."""
    return find_near_duplicate_vectors(
        load_table(spark, sf_dir, "embeddings"), min_cosine=0.98, label="label"
    )


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document sampling rates fitted to the target domain shares, with equal shares for all sources."""
    docs = load_table(spark, sf_dir, "documents")
    classifier = recipe.train_domain_classifier(
        docs, load_table(spark, sf_dir, "labels")
    )
    plan_df = build_mixing_plan(docs, classifier, recipe.build_mixing_targets(docs))
    return plan_df.withColumn("posteriors", array_max("posteriors")).withColumnRenamed(
        "posteriors", "posterior"
    )


def _array_size(column: Column | str) -> Column:
    return size(column).cast("bigint")


def _sha256(column: Column) -> Column:
    return sha2(column.cast("binary"), 256)
