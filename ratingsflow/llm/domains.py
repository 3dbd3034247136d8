"""Soft domain membership by multinomial naive Bayes, with built-in functions only."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    greatest,
    ln,
    posexplode,
    split,
    xxhash64,
    zeroifnull,
)

from ratingsflow.llm.corpus import ROW_KEY, row_key_columns, text_or_empty
from ratingsflow.runtime import stage

UNKNOWN = "unknown"

_MAX_DOMAINS = 64
_SMOOTHING = 0.5

# Words are not independent, so a text's evidence counts as that of at most this many. Mixed texts then stay mixed.
_EFFECTIVE_WORDS = 16


@dataclass(frozen=True)
class DomainClassifier:
    """``terms`` has a word's hash and its log probability in each domain."""

    domains: list[str]
    log_priors: list[float]
    terms: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labelled: DataFrame,
        sample_rows: int = 10_000,
        vocabulary: int = 20_000,
    ) -> DomainClassifier:
        """Learn the ``vocabulary`` commonest words from at most ``sample_rows`` distinct ``doc_id, domain`` labels.

        Null ids and domains are ignored. Without any example there is one domain, ``unknown``.
        """
        labels = (
            labelled.select("doc_id", col("domain").cast("string")).dropna().distinct()
        )
        chosen = stage(
            labels.orderBy(xxhash64("doc_id"), "doc_id", "domain").limit(sample_rows)
        )
        sizes = dict(sorted(chosen.groupBy("domain").count().collect())) or {UNKNOWN: 1}
        if len(sizes) > _MAX_DOMAINS:
            raise ValueError(f"There may be at most {_MAX_DOMAINS} domains.")

        words = (
            docs.select("doc_id", "text")
            .join(broadcast(chosen), "doc_id")
            .select("domain", _explode_words())
        )
        by_domain = array(*(count_if(col("domain") == domain) for domain in sizes))
        counted = words.where(col("word") != "").groupBy(xxhash64("word").alias("term"))
        counts = counted.agg(by_domain.alias("counts"), count("*").alias("total"))
        counts = stage(counts.orderBy(desc("total"), "term").limit(vocabulary))
        smoothed = [col("counts")[place] + _SMOOTHING for place in range(len(sizes))]
        totals = counts.agg(*map(F.sum, smoothed)).first()
        logs = [
            ln(smoothed[at] / (total or 1)).alias(f"log_{at}")
            for at, total in enumerate(totals)
        ]
        return cls(
            list(sizes),
            [math.log(size) for size in sizes.values()],
            counts.select("term", *logs),
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """The row key, ``source``, ``n_tokens`` and ``posteriors`` of each distinct row, and its ``n_rows`` repeats.

        Tokens are the words between ASCII white space. A text with no known word has the prior as its posteriors.
        """
        places = range(len(self.domains))
        rows = docs.select(
            *row_key_columns("source"), col("source").cast("string"), "text"
        )
        words = rows.select(*ROW_KEY, "source", _explode_words()).withColumn(
            "term", xxhash64("word")
        )
        known = words.join(broadcast(self.terms), "term", "left")
        summed = known.groupBy(*ROW_KEY, "source").agg(
            count_if(col("position") == 0).alias("n_rows"),
            count_if(col("word") != "").alias("n_words"),
            count("log_0").alias("n_known"),
            *(F.sum(f"log_{at}").alias(f"log_{at}") for at in places),
        )
        damping = greatest("n_rows", col("n_known") / _EFFECTIVE_WORDS)
        scores = array(
            *(self.log_priors[at] + zeroifnull(f"log_{at}") / damping for at in places)
        )
        odds = array(*(exp(col("scores")[at] - array_max("scores")) for at in places))
        total = sum(col("odds")[at] for at in places)
        return (
            summed.withColumn("scores", scores)
            .withColumn("odds", odds)
            .select(
                *ROW_KEY,
                "source",
                "n_rows",
                expr("n_words div n_rows").alias("n_tokens"),
                array(*(col("odds")[at] / total for at in places)).alias("posteriors"),
            )
        )


def _explode_words() -> Column:
    """At least one row per text; white space at either end gives an empty word."""
    return posexplode(split(text_or_empty(), r"\s+")).alias("position", "word")
