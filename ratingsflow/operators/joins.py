"""Skew-resistant joins that keep partitions balanced when one key has a large share of the rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from ratingsflow import settings
from ratingsflow.functions.batches import pack_table, deserialize_table
from ratingsflow.runtime import materialize, shuffle_partitions, stage

# A hot key has at least 1 / _MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
_MAX_HOT_KEYS = 1_000
_MIN_HOT_KEY_ROWS = 100

# Salted slices are hash-partitioned, so many small slices are needed to fill the partitions evenly.
_SLICES_PER_PARTITION = 32

_WORD_BYTES = 8
_NARROW_ROW_OVERHEAD_FACTOR = 16

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of the rows with a single aggregation. The result is cached per DataFrame."""
    if df not in _size_cache:
        variable_sizes = [
            f"coalesce({size}, 0)"
            for field in df.schema
            if (size := _variable_length_size_sql(field))
        ]
        fixed_size = _WORD_BYTES * (len(df.columns) + 2)
        _size_cache[df] = (
            df.selectExpr(
                f"sum({' + '.join([f'{fixed_size}L', *variable_sizes])})"
            ).first()[0]
            or 0
        )
    return _size_cache[df]


def _variable_length_size_sql(field: StructField) -> str | None:
    """Return SQL for the size of a variable-length field, or ``None`` if the field fits its fixed-width row slot."""
    data_type = field.dataType
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"array_size(`{field.name}`) * {_WORD_BYTES}"
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType, StructType)):
        return f"octet_length(string(`{field.name}`))"
    return None


def fits_broadcast(df: DataFrame) -> bool:
    return measure_size_bytes(df) <= settings.BROADCAST_BYTES.of(df.sparkSession)


def try_broadcast_packed(chunks: DataFrame) -> Broadcast | None:
    """Broadcast the rows as a dict of ``number`` to binary ``piece``, or return ``None`` if over the size limit."""
    spark = chunks.sparkSession
    materialized = materialize(chunks)
    if (
        materialized.agg(F.sum(octet_length("piece"))).first()[0] or 0
    ) > settings.PACKED_BYTES.of(spark):
        return None
    rows = materialized.toLocalIterator(prefetchPartitions=True)
    return spark.sparkContext.broadcast({row.number: bytes(row.piece) for row in rows})


def build_packed_lookup_join(
    lookup: DataFrame, key: str
) -> Callable[..., DataFrame] | None:
    """Build a ``(facts, how)`` function for a map-side inner or left join; ``None`` if the lookup is too large.

    The lookup must have one row per integer ``key``. The facts are not shuffled, and packed vectors use a fraction of
    the memory they would need in a regular broadcast join.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {"piece": [pack_table(pa.Table.from_batches([batch]))]}
            )

    chunks = (
        lookup.dropna(subset=key).orderBy(key).mapInArrow(pack_batches, "piece binary")
    )
    broadcast = try_broadcast_packed(
        chunks.withColumn("number", monotonically_increasing_id())
    )
    value_schema = lookup.drop(key).schema.toNullable()

    def join(facts: DataFrame, how: str = "inner") -> DataFrame:
        def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.concat_tables(
                deserialize_table(chunk) for _, chunk in sorted(broadcast.value.items())
            ).combine_chunks()
            keys = table[key].to_numpy()
            for batch in filter(len, batches):
                indices = keys.searchsorted(batch[key].fill_null(0).to_numpy()).clip(
                    None, len(keys) - 1
                )
                found = pc.equal(batch[key], pa.array(keys[indices])).fill_null(False)
                for name in value_schema.names:
                    batch = batch.append_column(
                        name, table[name].chunk(0).take(indices)
                    )
                yield batch.append_column("_found", found)

        schema = StructType(
            [*facts.schema, *value_schema, StructField("_found", BooleanType())]
        )
        joined = facts.mapInArrow(join_batches, schema)
        found = col("_found")
        if how == "inner":
            return joined.where(found).drop("_found")
        return joined.withColumns(
            {name: when(found, col(name)) for name in value_schema.names}
        ).drop("_found")

    return None if broadcast is None else join


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    key: str | list[str],
    how: str = "inner",
    rescan: bool = False,
) -> DataFrame:
    """Join a large fact table to a lookup table with few rows per key; ``how`` is inner or a left join type.

    A lookup within the broadcast limit is broadcast, which avoids shuffling the facts. A larger one falls back to
    ``join_skewed``, which scans the facts several times, so they are staged first. Set ``rescan`` to skip staging
    when the facts are as cheap to read as a table.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    return join_skewed(facts if rescan else stage(facts), lookup, key, how)


def join_narrow_lookup(
    facts: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table that grows with the number of customers. Both sides should be cheap to rescan.

    The driver's hash table for narrow rows is several times their raw size, and a job holds many such tables at once.
    Unlike ``join_lookup``, this therefore broadcasts only up to a fraction of the broadcast limit.
    """
    if measure_size_bytes(
        lookup
    ) * _NARROW_ROW_OVERHEAD_FACTOR <= settings.BROADCAST_BYTES.of(facts.sparkSession):
        return facts.join(F.broadcast(lookup), key, how)
    return join_skewed(facts, lookup, key, how)


def join_skewed(
    facts: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run a salted join to a lookup table that grows with the facts. Both sides should be cheap to rescan.

    Each hot key is salted in proportion to its share of the facts, and only lookup rows for hot keys are replicated.
    """
    keys = [key] if isinstance(key, str) else key
    num_slices = _SLICES_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    hashes_by_salt_count = defaultdict(list)
    for key_hash, share in _find_hot_keys(facts, keys).items():
        hashes_by_salt_count[1 << int(share * num_slices).bit_length()].append(key_hash)
    salt_count = coalesce(
        *(
            when(_key_hash_in(keys, hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        ),
        lit(1),
    )
    salted = facts.withColumn(
        "_salt", pmod(F.hash(*_hashable_columns(facts)), salt_count)
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _hashable_columns(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]


@contextmanager
def repeated_lookup(
    facts: DataFrame, template: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a join function for iterative jobs whose lookups have one row per key and the size of ``template``.

    The join strategy is chosen once. If the facts need a shuffle, it is done once and reused across iterations.
    """
    if fits_broadcast(template):
        yield lambda lookup: facts.join(F.broadcast(lookup), key)
        return
    is_hot = _key_hash_in([key], list(_find_hot_keys(facts, [key])))
    hot_df = facts.where(is_hot).persist()
    cold_df = facts.where(~is_hot).repartition(key).sortWithinPartitions(key).persist()

    def join(lookup: DataFrame) -> DataFrame:
        return hot_df.join(F.broadcast(lookup.where(is_hot)), key).unionByName(
            cold_df.join(lookup.hint("merge"), key)
        )

    try:
        yield join
    finally:
        hot_df.unpersist()
        cold_df.unpersist()


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> dict[int, float]:
    """Map the hash of each hot key, including null, to its share of the rows, using a frequent-items sketch."""
    sketch = facts.select(xxhash64(*keys).alias("key")).selectExpr(
        "count(*)", f"approx_top_k(key, {_MAX_HOT_KEYS})"
    )
    total, top_keys = sketch.first()
    return {
        key_hash: count / total
        for key_hash, count in top_keys
        if count >= max(total / _MAX_HOT_KEYS, _MIN_HOT_KEY_ROWS)
    }


def _key_hash_in(keys: list[str], hashes: list[int]) -> Column:
    return xxhash64(*keys).isin(hashes) if hashes else lit(False)


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Run an inner many-to-many fragment-and-replicate join, splitting each hot key into a grid of bounded fragments.

    ``left_id`` and ``right_id`` are the row ID columns. Each output row also gets ``match_count``, the number of
    matches for its key, and ``is_first``, which is true for the match between the key's lowest left and right IDs.
    """
    fragment_rows = settings.JOIN_FRAGMENT_ROWS.of(left.sparkSession)

    def compute_key_stats(df: DataFrame, id_col: str, side: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.count("*").alias(f"{side}_rows"), F.min(id_col).alias(f"{side}_first")
        )

    def count_fragments(side: str) -> Column:
        return ceil(col(f"{side}_rows") / fragment_rows)

    def assign_fragments(
        df: DataFrame, id_col: str, side: str, other_side: str
    ) -> DataFrame:
        return (
            join_lookup(df, key_stats, key)
            .withColumn(
                f"{side}_fragment", pmod(xxhash64(id_col), count_fragments(side))
            )
            .withColumn(
                f"{other_side}_fragment",
                explode(sequence(lit(0), count_fragments(other_side) - 1)),
            )
        )

    key_stats = materialize(
        compute_key_stats(left, left_id, "left").join(
            compute_key_stats(right, right_id, "right"), key
        )
    )
    join_keys = [key, "left_fragment", "right_fragment"]
    right_cols = [column for column in right.columns if column != key]
    matches = assign_fragments(left, left_id, "left", "right").join(
        assign_fragments(right, right_id, "right", "left")
        .select(*join_keys, *right_cols)
        .hint("merge"),
        join_keys,
    )
    return matches.select(
        *left.columns,
        *right_cols,
        (col("left_rows") * col("right_rows")).alias("match_count"),
        (
            (col(left_id) == col("left_first")) & (col(right_id) == col("right_first"))
        ).alias("is_first"),
    )
