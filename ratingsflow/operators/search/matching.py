"""Top-k vector search between queries and items, without a cross join.

Items have ``item_id`` and ``vector``, queries ``query_id`` and ``vector``. Both may also have ``rare``, a map of
sparse components. Ties are broken by the smaller ``item_id``, and zero and negative scores are eligible.

Regardless of input size, each query is first scored against its most promising block of items. Those matches set a
score lower bound, and cells that cannot beat it are pruned. If the packed cells are small enough they are broadcast,
so each query is shuffled only once. Otherwise a query is joined with every block that has an unpruned cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    ln,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from ratingsflow.functions.batches import empty_table
from ratingsflow.functions.numbers import RANKING_DECIMALS, round_for_ranking
from ratingsflow.functions.vectors import empty_map, collect_ordered_list
from ratingsflow.operators.averaging import compute_mean_vectors
from ratingsflow.operators.joins import join_narrow_lookup, join_skewed
from ratingsflow.operators.ordering import deduplicate_by_key
from ratingsflow.operators.search import kernel
from ratingsflow.operators.search.index import (
    ItemIndex,
    rare_length,
    tile_rows,
    vector_columns,
)
from ratingsflow.operators.search.lane import MATCH_LISTS_SCHEMA, QueryBatch
from ratingsflow.operators.search.metric import Metric, apply_metric_weights
from ratingsflow.runtime import (
    run_concurrently,
    shuffle_partitions,
    create_small_df,
    repartition_if_small,
    stage,
    task_slots,
)

_MAX_ID = 2**63 - 1
_QUERY_KEY = ["query_id", "metric"]
_MATCHES_SCHEMA = (
    "query_id bigint, metric int, k int, rank int, item_id bigint, score double"
)
_CALIBRATION_QUERIES = 500

# Each query batch gets its own copy of the items, so it needs at least this many queries to amortize that cost.
_MIN_QUERIES_PER_BATCH = 2_000

# Number of excluded pairs or result entries that use as much task memory as one query.
_PAIRS_PER_QUERY = 8


def top_matches(
    queries: DataFrame,
    index: ItemIndex,
    k: int | Column,
    exclusions: DataFrame | None = None,
    metrics: Sequence[Metric] = (),
    recall: float | None = None,
    whole: bool = False,
) -> DataFrame:
    """Return the top ``k`` items per query as ``query_id, rank, item_id, score, metric``; ``k`` may vary by query.

    ``metric`` is the position in ``metrics``, which defaults to the index's metric. The ``(query_id, item_id)`` pairs
    in ``exclusions``, which may already include the item's ``block`` and ``cell``, are removed before taking the top
    ``k``. If the queries have a ``floor`` column, items that score below it may be omitted.

    Results are exact unless a target ``recall`` is given. In that case cells unlikely to contain a match are also
    pruned, less aggressively for queries with a high ``copies`` count. Scores are exact either way.

    With ``whole``, each non-empty match list is one row of ``query_id, metric, item_ids, scores``, best match first.
    """
    matches = _search(queries, index, k, exclusions, metrics, recall)
    return _to_match_lists(matches) if whole else _to_match_rows(matches)


def _search(
    queries: DataFrame,
    index: ItemIndex,
    k: int | Column,
    exclusions: DataFrame | None,
    metrics: Sequence[Metric],
    recall: float | None,
) -> DataFrame:
    """Run the search for ``top_matches``.

    When one task computes a query's full match list, the result uses ``MATCH_LISTS_SCHEMA``, which is cheaper to
    shuffle than one row per match.
    """
    spark, metrics = queries.sparkSession, metrics or [index.metric]
    queries = (
        queries if "copies" in queries.columns else queries.withColumn("copies", lit(1))
    )

    def prepare_queries() -> tuple[DataFrame, int, int]:
        passthrough_columns = [
            name for name in ("query_id", "copies", "floor") if name in queries.columns
        ]
        staged = stage(
            _with_k(queries, [*passthrough_columns, *vector_columns(queries)], k)
        )
        num_queries, num_results = staged.agg(
            count("*"), zeroifnull(F.sum("k"))
        ).first()
        return staged, num_queries * len(metrics), num_results * len(metrics)

    def prepare_exclusions() -> tuple[DataFrame | None, int]:
        if exclusions is None:
            return None, 0
        with_cells = (
            exclusions
            if "cell" in exclusions.columns
            else stage(index.with_blocks(exclusions.drop("block")))
        )
        return with_cells, with_cells.count()

    (
        (query_df, num_queries, num_results),
        (exclusion_df, num_exclusions),
        packed_cells,
    ) = run_concurrently(
        spark, prepare_queries, prepare_exclusions, lambda: index.packed_cells
    )
    if recall is not None:
        threshold = _calibrate_surprise_threshold(
            apply_metric_weights(query_df, metrics), index, exclusion_df, recall
        )
        query_df = query_df.withColumn("tolerance", threshold + ln("copies"))
    if packed_cells is not None:
        return _search_query_batches(
            query_df,
            index,
            exclusion_df,
            num_queries,
            num_results + num_exclusions * len(metrics),
            metrics,
        )
    tiles = _Tiles.of(index, num_queries, exclusion_df, num_exclusions)
    home_matches, probes = _search_home_regions(
        apply_metric_weights(query_df, metrics), tiles
    )
    if recall is not None:
        probes = probes.where(col("surprise") <= col("tolerance"))
    return _merge_lists(
        home_matches.unionByName(
            tiles.apply(probes, kernel.best_matches, _MATCHES_SCHEMA)
        )
    )


def _search_query_batches(
    queries: DataFrame,
    index: ItemIndex,
    exclusions: DataFrame | None,
    num_queries: int,
    num_pairs: int,
    metrics: Sequence[Metric] = (),
) -> DataFrame:
    """Hash-partition queries and their exclusions into bounded batches, and search the broadcast cells per batch.

    Pass ``metrics`` for queries that are not weighted yet; they are replicated per metric only after the shuffle.
    """
    spark = queries.sparkSession
    slots = task_slots(queries.sparkSession)
    batches_for_memory = math.ceil(
        (num_queries + num_pairs / _PAIRS_PER_QUERY)
        / tile_rows(index.items, index.metric)
    )
    batches_for_full_waves = math.ceil(batches_for_memory / slots) * slots
    num_batches = max(
        min(batches_for_memory, num_queries),
        min(batches_for_full_waves, num_queries // _MIN_QUERIES_PER_BATCH),
        1,
    )
    packed_cells = index.packed_cells
    cells = index.cells
    region_cells = index.region_cells
    match_fn = kernel.best_matches
    empty_result = empty_table(MATCH_LISTS_SCHEMA)

    def partition_by_batch(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "lane", pmod(xxhash64("query_id"), num_batches).cast("int")
        ).repartitionById(num_batches, "lane")

    def group_by_batch(df: DataFrame) -> GroupedData:
        return df.toDF(*df.columns).groupBy("lane")

    def search_batch(query_table: pa.Table, exclusion_table: pa.Table) -> pa.Table:
        return (
            QueryBatch(
                query_table, exclusion_table, packed_cells.value, match_fn
            ).search(cells, region_cells)
            if len(query_table)
            else empty_result
        )

    exclusions = (
        create_small_df(spark, [], "query_id bigint, item_id bigint, cell int")
        if exclusions is None
        else exclusions
    )
    weighted = (
        apply_metric_weights(partition_by_batch(queries), metrics)
        if metrics
        else partition_by_batch(queries)
    )
    batches = group_by_batch(weighted.withColumn("rare_length", rare_length(weighted)))
    return batches.cogroup(
        group_by_batch(
            partition_by_batch(exclusions.select("query_id", "item_id", "cell"))
        )
    ).applyInArrow(search_batch, MATCH_LISTS_SCHEMA)


def _search_home_regions(
    queries: DataFrame, tiles: _Tiles
) -> tuple[DataFrame, DataFrame]:
    """Return each query's matches in its home region, and its probes of other regions that could improve on them."""
    with_home = stage(tiles.index.with_home(queries))
    home_probes = with_home.withColumns(
        {"floor": lit(-math.inf), "region": col("home")}
    )
    home_matches = stage(tiles.apply(home_probes, kernel.best_matches, _MATCHES_SCHEMA))

    kth_matches = home_matches.where(col("rank") == col("k")).select(
        *_QUERY_KEY, "score", "item_id"
    )
    if tiles.index.region_blocks > 1:
        kth_matches = deduplicate_by_key(
            kth_matches, _QUERY_KEY, [desc("score"), "item_id"]
        )
    lower_bounds = {
        "floor": coalesce("score", lit(-math.inf)),
        "floor_id": coalesce("item_id", lit(_MAX_ID)),
    }
    with_bounds = with_home.join(
        kth_matches.hint("merge"), _QUERY_KEY, "left"
    ).withColumns(lower_bounds)
    return home_matches, _plan_region_probes(with_bounds, tiles.index).where(
        col("region") != col("home")
    )


def _to_match_rows(matches: DataFrame) -> DataFrame:
    """Convert either output format of ``_search`` to one row per match."""
    if "item_ids" in matches.columns:
        matches = matches.select(
            "query_id",
            "metric",
            "scores",
            posexplode("item_ids").alias("place", "item_id"),
        )
        matches = matches.withColumns(
            {"rank": col("place") + 1, "score": col("scores")[col("place")]}
        )
    return matches.select("query_id", "rank", "item_id", "score", "metric")


def _to_match_lists(matches: DataFrame) -> DataFrame:
    """Convert either output format of ``_search`` to one row per non-empty match list."""
    if "item_ids" in matches.columns:
        return matches.select(*_QUERY_KEY, "item_ids", "scores").where(
            size("item_ids") > 0
        )
    return matches.groupBy(*_QUERY_KEY).agg(
        *(
            collect_ordered_list(name, "rank").alias(f"{name}s")
            for name in ("item_id", "score")
        )
    )


@dataclass(frozen=True)
class Histories:
    """Deduplicated query histories.

    ``members`` maps each query to its representative, the smallest ``query_id`` with an identical history.
    ``pairs`` holds only the histories of the representatives.
    """

    pairs: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, histories: DataFrame, k: int | Column) -> Histories:
        """Build from distinct ``(query_id, item_id)`` pairs, for a top-``k`` search."""
        pairs = stage(_with_k(histories, ["query_id", "item_id"], k))
        digest_columns = {
            f"digest_{seed}": bit_xor(xxhash64(lit(seed), "item_id", "k"))
            for seed in range(2)
        }
        digests = stage(
            pairs.groupBy("query_id").agg(
                *(value.alias(name) for name, value in digest_columns.items())
            )
        )
        representatives = stage(
            digests.groupBy(*digest_columns).agg(
                F.min("query_id").alias("query_id"), count("*").alias("copies")
            )
        )
        members = join_narrow_lookup(
            digests.withColumnRenamed("query_id", "member"),
            representatives,
            list(digest_columns),
        )
        return cls(
            join_narrow_lookup(pairs, representatives, "query_id").drop(
                *digest_columns
            ),
            members.select("member", "query_id"),
        )


def match_histories(
    histories: Histories,
    index: ItemIndex,
    metrics: Sequence[Metric] = (),
    recall: float | None = None,
    whole: bool = False,
) -> DataFrame:
    """Return the top matches for the mean vector of each history's indexed items, excluding those items."""

    def search() -> DataFrame:
        indexed_pairs = stage(index.with_blocks(histories.pairs))
        width = len(index.metric.by_component)
        mean_vectors = compute_mean_vectors(
            indexed_pairs, index.items, ["query_id", "k", "copies"], "item_id", width
        )
        return _search(mean_vectors, index, col("k"), indexed_pairs, metrics, recall)

    members, representative_matches = run_concurrently(
        index.items.sparkSession, lambda: stage(histories.members), search
    )
    matches = join_skewed(members, representative_matches, "query_id").withColumn(
        "query_id", col("member")
    )
    return _to_match_lists(matches) if whole else _to_match_rows(matches)


def links_above(index: ItemIndex, threshold: float) -> DataFrame:
    """Return edges ``(left, right)`` with the same connected components as all pairs scoring at least ``threshold``.

    Each tile emits a spanning forest instead of all its pairs, so a dense cluster produces few edges per item.
    """
    lower_bounds = {
        "floor": lit(threshold - 0.5 * 10.0**-RANKING_DECIMALS),
        "floor_id": lit(_MAX_ID),
    }
    items = (
        repartition_if_small(index.items)
        .withColumnsRenamed({"item_id": "query_id", "block": "own"})
        .withColumns(lower_bounds)
    )
    probes = _plan_region_probes(apply_metric_weights(items, [index.metric]), index)
    forward_probes = probes.where(
        (col("region") + 1) * index.region_blocks > col("own")
    )
    return (
        _Tiles.of(index, index.items.count())
        .apply(forward_probes, kernel.links, "left bigint, right bigint")
        .distinct()
    )


@dataclass(frozen=True)
class _Tiles:
    """Splits a search into tiles, each pairing one item block with one of ``lanes`` query batches.

    This bounds the tile size even if every query probes the same block.
    """

    index: ItemIndex
    excluded: DataFrame | None
    lanes: int

    @classmethod
    def of(
        cls,
        index: ItemIndex,
        num_queries: int,
        exclusions: DataFrame | None = None,
        num_pairs: int = 0,
    ) -> _Tiles:
        batches_for_memory = (num_queries + num_pairs / _PAIRS_PER_QUERY) / tile_rows(
            index.items, index.metric
        )
        batches_for_parallelism = min(
            task_slots(index.items.sparkSession) / max(index.blocks, 1),
            num_queries / _MIN_QUERIES_PER_BATCH,
        )
        return cls(
            index,
            exclusions,
            math.ceil(max(batches_for_memory, batches_for_parallelism, 1)),
        )

    def apply(
        self,
        probes: DataFrame,
        kernel_fn: Callable[..., Iterator[pa.Table]],
        schema: str,
    ) -> DataFrame:
        """Run ``kernel_fn`` on each tile's queries, cogrouped with its items and excluded pairs.

        Excluded pairs are shuffled as rows, so a history is never collected into a single value. Tiles are assigned
        to partitions by id, because hash partitioning could put several large tiles in the same task.
        """
        spark = probes.sparkSession
        empty_result = empty_table(schema)
        num_partitions = min(
            max(self.index.blocks, 1) * self.lanes,
            max(shuffle_partitions(spark), 4 * task_slots(spark)),
        )
        first_tile = col("block") * self.lanes
        query_tile = first_tile + pmod(xxhash64("query_id"), self.lanes).cast("int")
        query_side = probes.withColumn(
            "block", self.index.blocks_of(col("region"))
        ).withColumn("tile", query_tile)
        item_side = self.index.items.drop("cell").withColumn(
            "query_id", lit(None).cast("bigint")
        )
        item_side = item_side.withColumn(
            "tile", explode(sequence(first_tile, first_tile + self.lanes - 1))
        )
        if self.excluded is not None:
            # Pad with empty values, not nulls: Spark takes quadratic time to write runs of null lists to Arrow.
            padded_exclusions = self.excluded.withColumns(
                {"tile": query_tile, "vector": array(), "rare": empty_map()}
            )
            item_side = item_side.unionByName(
                padded_exclusions.select(*item_side.columns)
            )

        def group_by_tile(df: DataFrame) -> GroupedData:
            # Re-alias with toDF: if both cogroup sides share source columns, Spark prunes them from the second side.
            return (
                df.repartitionById(num_partitions, "tile")
                .toDF(*df.columns)
                .groupBy("tile")
            )

        def process_tile(query_table: pa.Table, block_table: pa.Table) -> pa.Table:
            results = (
                list(kernel_fn(query_table, block_table))
                if len(query_table) and block_table["query_id"].null_count
                else []
            )
            return pa.concat_tables(results) if results else empty_result

        return (
            group_by_tile(query_side)
            .cogroup(group_by_tile(item_side))
            .applyInArrow(process_tile, schema)
        )


def _with_k(df: DataFrame, columns: Sequence[str], k: int | Column) -> DataFrame:
    return df.select(*columns, lit(k).cast("int").alias("k")).where(col("k") > 0)


def _plan_region_probes(queries: DataFrame, index: ItemIndex) -> DataFrame:
    passthrough_columns = queries.drop("floor_id", "score", "item_id").columns
    return index.with_contenders(queries).select(
        *passthrough_columns, inline("contenders")
    )


def _merge_lists(matches: DataFrame) -> DataFrame:
    """Merge per-block matches into the top ``k`` for each query and metric."""
    window = Window.partitionBy(*_QUERY_KEY).orderBy(
        round_for_ranking(col("score")).desc(), "item_id"
    )
    ranked = matches.withColumn("rank", row_number().over(window)).where(
        col("rank") <= col("k")
    )
    return ranked.select("query_id", "rank", "item_id", "score", "metric")


def _calibrate_surprise_threshold(
    queries: DataFrame, index: ItemIndex, exclusions: DataFrame | None, recall: float
) -> float:
    """Return the ``surprise`` threshold that reaches ``recall``, from an exact search of a deterministic sample."""
    sample = stage(
        queries.orderBy(xxhash64(*_QUERY_KEY), *_QUERY_KEY).limit(_CALIBRATION_QUERIES)
    )
    if exclusions is not None:
        exclusions = exclusions.join(
            broadcast(sample.select("query_id")), "query_id", "left_semi"
        )
    num_exclusions = 0 if exclusions is None else exclusions.count()
    tiles = _Tiles.of(index, _CALIBRATION_QUERIES, exclusions, num_exclusions)
    home_matches, probes = _search_home_regions(sample, tiles)
    probes = stage(probes)
    if index.packed_cells is None:
        exact_matches = _merge_lists(
            home_matches.unionByName(
                tiles.apply(probes, kernel.best_matches, _MATCHES_SCHEMA)
            )
        )
    else:
        exact_matches = _to_match_rows(
            _search_query_batches(
                sample, index, exclusions, _CALIBRATION_QUERIES, num_exclusions
            )
        )
    with_regions = stage(
        index.with_blocks(exact_matches).withColumn(
            "region", expr(f"block div {index.region_blocks}")
        )
    )
    probed_surprise = index.with_surprise(
        with_regions.join(probes, [*_QUERY_KEY, "region"]).select(
            "vector", "floor", "cell"
        )
    )
    home_surprise = with_regions.join(
        probes, [*_QUERY_KEY, "region"], "left_anti"
    ).select(lit(0.0))
    surprise_values = probed_surprise.select("surprise").union(home_surprise)
    quantile_expr = f"percentile_disc({float(recall)}) WITHIN GROUP (ORDER BY surprise)"
    return surprise_values.selectExpr(quantile_expr).first()[0] or 0.0
