"""Score texts with a self-attention language model trained on the corpus itself.

The model is trained on every subword of every training text. Each shard of the corpus runs gradient descent in
parallel, and Spark averages the weights after each round. A word unigram model over the same texts is the baseline.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from ratingsflow.llm.attention import ModelConfig, AttentionModel
from ratingsflow.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    iter_chunks,
    select_text_bytes,
)
from ratingsflow.llm.optimizer import Adam
from ratingsflow.llm.ragged import to_list_array, slices, segment_sums
from ratingsflow.llm.subwords import (
    TOKEN_ID_DTYPE,
    SubwordEncoder,
    read_ranks,
    unpack_token_ids,
)
from ratingsflow.llm.words import NON_SPACE_TABLE, Words
from ratingsflow.runtime import stage

# Each distinct word is counted and split into subwords once per chunk, so larger chunks amortise that cost better.
_CHUNK_BYTES = 6 << 20
_COUNT_STEPS_PER_DOUBLING = 8
_SUM_BLOCK_SIZE = 16

_ENCODED_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, held_out boolean, n_tokens bigint, n_frequent bigint, frequent_gain double, "
    "other_words array<bigint>, ids binary"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The data is split evenly across ``rounds``, in shards of about ``shard_tokens`` tokens.

    Training makes enough full passes over the data to see ``fewest_tokens`` subwords, capped at ``most_passes``.
    """

    rounds: int = 4
    shard_tokens: int = 2_000_000
    batch_tokens: int = 3_500
    fewest_steps: int = 80
    learning_rate: float = 0.05
    fewest_tokens: int = 6_000_000
    most_passes: int = 8

    def passes(self, num_tokens: float) -> int:
        return max(
            1, min(math.ceil(self.fewest_tokens / max(num_tokens, 1)), self.most_passes)
        )


@dataclass(frozen=True)
class _WordCounts:
    """Word counts keyed by 64-bit hash. Only the size-bounded ``frequent`` is sent to tasks; ``others`` is joined."""

    words: int
    distinct: int
    frequent: pd.Series
    others: DataFrame


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    tokenizer_path: str | None = None,
    model_config: ModelConfig = ModelConfig(),
    training_config: TrainingConfig = TrainingConfig(),
    frequent_words: int = 500_000,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Tokens are words split on ASCII whitespace, with A-Z lower-cased, plus one end-of-text token, so a null or empty
    text has a single token. Duplicate rows are trained on and scored once per occurrence. With no training rows, the
    subword distribution is uniform.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under a unigram model with add-0.5 smoothing), ``score`` (log10 probability under
    the attention model) and ``n_subwords``.
    """
    ranks = read_ranks(tokenizer_path)
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = select_text_bytes(docs, is_held_out.alias("held_out"))
    counts = _count_words(texts.where(~col("held_out")), frequent_words)
    encoded = stage(
        _encode_texts(texts, ranks, counts.frequent).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    model = train(
        encoded.where(~col("held_out")), len(ranks) + 1, model_config, training_config
    )

    eos_count = int(model.counts[model.end])
    train_tokens = counts.words + eos_count
    vocab_size = counts.distinct + min(eos_count, 1)
    oov_log_prob = math.log10(0.5 / (train_tokens + 0.5 * (vocab_size + 1)))
    rare_word_stats = (
        encoded.select("row", explode("other_words").alias("word"))
        .join(counts.others, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_other"),
            F.sum(log10(2 * col("count") + 1)).alias("other_gain"),
        )
    )
    gain = (
        col("frequent_gain") + zeroifnull("other_gain") + math.log10(2 * eos_count + 1)
    )
    scored = _score_encoded(encoded.drop("other_words", "text_hash"), model).join(
        rare_word_stats, "row", "left"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_other") + min(eos_count, 1)).alias(
            "n_known"
        ),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (col("n_tokens") * oov_log_prob + gain).alias("base_score"),
        "score",
        "n_subwords",
    )


def _count_words(texts: DataFrame, frequent_words: int) -> _WordCounts:
    """Count words and collect the most frequent to the driver, which also keeps hot keys out of the later join."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in iter_chunks(batches, _CHUNK_BYTES):
            vocabulary = Words.of(chunk, NON_SPACE_TABLE).vocabulary()
            yield pa.record_batch(
                {"word": vocabulary.hashes, "count": vocabulary.counts()}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_batches, "word bigint, count bigint"
    )
    counts = stage(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    bucket_col = floor(log2("count") * _COUNT_STEPS_PER_DOUBLING)
    total_words = 0
    distinct_words = 0
    cutoff = math.inf
    for bucket, num_words, occurrences in sorted(
        counts.groupBy(bucket_col).agg(count("*"), F.sum("count")).collect()
    )[::-1]:
        total_words = total_words + occurrences
        distinct_words = distinct_words + num_words
        cutoff = bucket if distinct_words <= frequent_words else cutoff
    frequent_table = counts.where(bucket_col >= cutoff).toArrow()
    frequent_counts = pd.Series(
        frequent_table["count"].to_numpy(), frequent_table["word"].to_numpy()
    )
    return _WordCounts(
        total_words, distinct_words, frequent_counts, counts.where(bucket_col < cutoff)
    )


def _encode_texts(
    texts: DataFrame, ranks: dict[bytes, int], frequent_counts: pd.Series
) -> DataFrame:
    """Encode texts as subword ids and compute their unigram statistics.

    A word's gain is its log10 probability minus that of an out-of-vocabulary word.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for rows, chunk in iter_chunks(batches, _CHUNK_BYTES):
            encoder = encoder or SubwordEncoder(ranks)
            words = Words.of(chunk, NON_SPACE_TABLE)
            vocabulary = words.vocabulary()
            bounds = words.bounds
            gains = np.log10(
                2 * frequent_counts.reindex(vocabulary.hashes, fill_value=0).to_numpy()
                + 1
            )[vocabulary.codes]
            rare_indices = np.flatnonzero(gains == 0)
            rare_bounds = rare_indices.searchsorted(bounds)
            yield pa.record_batch(
                {
                    **{name: rows[name] for name in (*ROW_KEY, "held_out")},
                    "n_tokens": np.diff(bounds) + 1,
                    "n_frequent": np.diff(bounds - rare_bounds),
                    "frequent_gain": segment_sums(gains, bounds),
                    "other_words": to_list_array(
                        vocabulary.hashes[vocabulary.codes[rare_indices]], rare_bounds
                    ),
                    "ids": encoder.encode(words, vocabulary),
                }
            )

    return texts.mapInArrow(encode_batches, _ENCODED_SCHEMA)


def train(
    encoded: DataFrame,
    vocab_size: int,
    model_config: ModelConfig,
    training_config: TrainingConfig,
) -> AttentionModel:
    """Train a model on the packed ``ids``. Rows are sharded by row key hash, independently of input partitioning."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(vocab_size)
        for _, chunk in iter_chunks(batches, column="ids"):
            counts += np.bincount(
                np.frombuffer(b"".join(chunk), TOKEN_ID_DTYPE), minlength=vocab_size
            )
            counts[-1] += len(chunk)
        return counts

    model = AttentionModel(
        model_config,
        _sum_over_partitions(encoded.select("ids"), count_tokens, vocab_size),
    )
    num_epochs = training_config.passes(model.counts.sum())
    tokens_per_round = num_epochs * model.counts.sum() / training_config.rounds
    num_shards = max(2, math.ceil(tokens_per_round / training_config.shard_tokens))
    shuffle_keys = array(
        *(xxhash64(*ROW_KEY, lit(epoch)) for epoch in range(num_epochs))
    )
    examples = encoded.select(explode(shuffle_keys).alias("draw"), "ids")
    for round_index in range(training_config.rounds):
        shard_id = (
            pmod("draw", training_config.rounds * num_shards) - round_index * num_shards
        ).cast("int")
        round_df = (
            examples.where(shard_id.between(0, num_shards - 1))
            .repartitionById(num_shards, shard_id)
            .sortWithinPartitions("draw")
        )
        train_shard = _make_shard_trainer(
            model, training_config, round_index, tokens_per_round / num_shards
        )
        weighted_sum = _sum_over_partitions(
            round_df, train_shard, len(model.weights) + 1
        )
        model = (
            model.with_weights(weighted_sum[:-1] / weighted_sum[-1])
            if weighted_sum[-1]
            else model
        )
    return model


def _make_shard_trainer(
    initial_model: AttentionModel,
    config: TrainingConfig,
    round_index: int,
    shard_tokens: float,
) -> Callable:
    """Build a function that trains on one shard and returns ``[*(weights * token_count), token_count]``."""
    batch_tokens = min(config.batch_tokens, shard_tokens / config.fewest_steps)
    batch_size = max(1, round(batch_tokens / initial_model.architecture.stride))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        model = initial_model.with_weights(initial_model.weights)
        tokens_seen = 0
        rng = np.random.default_rng(round_index)
        optimizer = Adam(model.weights)
        for _, chunk in iter_chunks(batches, _CHUNK_BYTES, "ids"):
            windows, loss_mask, _ = model.windows(unpack_token_ids(chunk))
            order = rng.permutation(len(windows))
            windows = windows.take(order, axis=0)
            loss_mask = loss_mask.take(order, axis=0)
            for batch in slices(len(windows), batch_size):
                progress = (
                    round_index + min(tokens_seen / shard_tokens, 0.9)
                ) / config.rounds
                optimizer.step(
                    model.gradient(windows[batch], loss_mask[batch]),
                    config.learning_rate * (1 - progress),
                )
                tokens_seen += np.count_nonzero(loss_mask[batch])
        return np.append(model.weights, 1.0) * tokens_seen

    return train_shard


def _sum_over_partitions(
    df: DataFrame, partition_fn: Callable, size: int
) -> np.ndarray:
    """Sum one vector per partition in Spark, so that only ``size`` values are collected to the driver."""
    value_columns = [f"value_{i}" for i in range(_SUM_BLOCK_SIZE)]
    num_blocks = math.ceil(size / _SUM_BLOCK_SIZE)

    def emit_nonzero_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = np.pad(
            partition_fn(batches), (0, num_blocks * len(value_columns) - size)
        ).reshape(num_blocks, -1)
        block_indices = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            [block_indices, *blocks[block_indices].T], ["row", *value_columns]
        )

    schema = ", ".join(["row bigint", *(f"{name} double" for name in value_columns)])
    block_indices, *values = (
        df.mapInArrow(emit_nonzero_blocks, schema)
        .groupBy("row")
        .sum(*value_columns)
        .toArrow()
        .columns
    )
    total = np.zeros((num_blocks, len(value_columns)))
    total[block_indices.to_numpy()] = np.column_stack(values)
    return total.ravel()[:size]


def _score_encoded(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_chunks(batches, column="ids"):
            sequences = unpack_token_ids(chunk)
            scored = rows.drop_columns("ids").append_column(
                "score", pa.array(model.log10_probabilities(sequences))
            )
            yield scored.append_column(
                "n_subwords", pa.array([len(ids) + 1 for ids in sequences])
            )

    return encoded.mapInArrow(
        score_batches,
        encoded.drop("ids").schema.add("score", "double").add("n_subwords", "long"),
    )
