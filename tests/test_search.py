"""Tests for similarity search: correctness against brute force and effectiveness of bound-based pruning."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ratingsflow import settings
from ratingsflow.operators.components import connected_components
from ratingsflow.operators.search import (
    Cells,
    Histories,
    ItemIndex,
    Metric,
    Part,
    kernel,
    links_above,
    match_histories,
    top_matches,
)
from ratingsflow.operators.search.lane import QueryBatch
from tests.comparison import assert_rows, collect_rows
from tests.traffic import get_executed_plan, shuffled

PART_WIDTHS = (4, 1, 3)
NUM_SPARSE_KEYS = 6
TILE_CONFS = {
    "whole regions": {},
    "split cells": {settings.TILE_VALUES: 16 * 11},
    "too large to broadcast": {settings.PACKED_BYTES: 0},
}


@pytest.fixture(params=TILE_CONFS)
def limits(request):
    return TILE_CONFS[request.param]


@pytest.fixture
def pairs_scored(spark, monkeypatch):
    counter = spark.sparkContext.accumulator(0)
    best_matches = kernel.best_matches

    def best_matches_spy(queries, block):
        counter.add(len(queries) * block["query_id"].null_count)
        return best_matches(queries, block)

    monkeypatch.setattr(kernel, "best_matches", best_matches_spy)
    return counter


def build_index(spark, items, metric):
    return ItemIndex.build(spark.createDataFrame(items.table("item_id")), metric)


def make_metric(*weights):
    return Metric(
        tuple(
            Part(width, weight, first_key=2 * i)
            for i, (width, weight) in enumerate(zip(PART_WIDTHS, weights))
        )
    )


@dataclass
class Points:
    ids: np.ndarray
    dense: np.ndarray
    rare: np.ndarray

    @classmethod
    def random(cls, rng, count, coarse=False):
        """Generate signed, sparse vectors, including zero vectors. About a third are duplicates of the first."""
        values = rng.normal(0.3, 1, (count, sum(PART_WIDTHS) + NUM_SPARSE_KEYS))
        values = values.round() if coarse else values
        values *= rng.random(values.shape) < np.repeat(
            [0.7, 0.05], [sum(PART_WIDTHS), NUM_SPARSE_KEYS]
        )
        values[rng.random(count) < 0.05] = 0
        values[rng.random(count) < 0.33] = values[0]
        return cls(
            rng.permutation(count) * 2**34 - 2**40,
            values[:, : sum(PART_WIDTHS)],
            values[:, sum(PART_WIDTHS) :],
        )

    def table(self, id_col, **columns):
        sparse_entries = [
            [(int(idx), row[idx]) for idx in np.flatnonzero(row)] for row in self.rare
        ]
        sparse_maps = pa.array(sparse_entries, pa.map_(pa.int32(), pa.float64()))
        return pa.table(
            {
                id_col: self.ids,
                "vector": list(self.dense),
                "rare": sparse_maps,
                **columns,
            }
        )

    def scores(self, items, metric):
        weights = [part.weight for part in metric.parts]
        return (
            self.dense * np.repeat(weights, PART_WIDTHS) @ items.dense.T
            + self.rare * np.repeat(weights, 2) @ items.rare.T
        )

    def means(self, mask):
        weights = mask / mask.sum(axis=1, keepdims=True)
        return Points(np.arange(len(mask)), weights @ self.dense, weights @ self.rare)


def brute_force_top_k(queries, items, metric, k_values, exclusion_mask):
    return [
        (int(query_id), rank, int(items.ids[idx]), float(scores[idx]))
        for query_id, scores, k, excluded in zip(
            queries.ids, queries.scores(items, metric), k_values, exclusion_mask
        )
        for rank, idx in enumerate(
            [
                idx
                for idx in np.lexsort((items.ids, -scores.round(9)))
                if not excluded[idx]
            ][:k],
            1,
        )
    ]


def generate_random_pairs(rng, num_queries, num_items):
    """Return a boolean query-item mask. Some queries have one item, some have most, and the first has all."""
    mask = rng.random((num_queries, num_items)) < rng.choice(
        [0.0, 0.01, 0.9], (num_queries, 1)
    )
    mask[0] = mask[
        np.arange(num_queries), rng.integers(num_items, size=num_queries)
    ] = True
    return mask


def make_pair_table(query_ids, items, mask, **columns):
    query_idx, item_idx = np.nonzero(mask)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "item_id": items.ids[item_idx],
            **{name: values[query_idx] for name, values in columns.items()},
        }
    )


def find_connected_components(edges):
    components = {}
    for left, right in edges:
        if left != right and components.get(left, {left}) is not components.get(right):
            merged = components.get(left, {left}) | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    return [(int(node), int(min(component))) for node, component in components.items()]


@hypothesis_settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    item_count=st.sampled_from([1, 2, 30, 1_500]),
    coarse=st.booleans(),
)
def test_single_tile_equals_brute_force(seed, item_count, coarse):
    rng = np.random.default_rng(seed)
    items = Points.random(rng, item_count, coarse)
    queries = Points.random(rng, 200, coarse)
    exclusion_mask = generate_random_pairs(rng, 200, item_count)
    k_values = rng.choice([1, 5, 70], 200).astype(np.int32)
    tables = [
        items.table("item_id"),
        make_pair_table(queries.ids, items, exclusion_mask),
    ]
    block = pa.concat_tables(tables, promote_options="default")
    query_table = queries.table(
        "query_id", k=k_values, metric=k_values * 0, floor=np.full(200, -np.inf)
    )
    matches = pa.concat_tables(kernel.best_matches(query_table, block)).drop_columns(
        ["metric", "k"]
    )
    expected = brute_force_top_k(
        queries, items, make_metric(1, 1, 1), k_values, exclusion_mask
    )
    assert_rows([tuple(row.values()) for row in matches.to_pylist()], expected)


def test_top_matches_equal_brute_force(spark, configured, limits):
    rng = np.random.default_rng(2)
    metric = make_metric(1.0, -0.5, 0.3)
    items = Points.random(rng, 600, coarse=True)
    queries = Points.random(rng, 20, coarse=True)
    exclusion_mask = generate_random_pairs(rng, 20, 600)
    k_values = rng.choice([0, 3, 10, 150], 20)
    with configured(limits):
        matches = top_matches(
            spark.createDataFrame(queries.table("query_id", length=k_values)),
            build_index(spark, items, metric),
            col("length"),
            spark.createDataFrame(make_pair_table(queries.ids, items, exclusion_mask)),
        )
        assert_rows(
            matches.drop("metric"),
            brute_force_top_k(queries, items, metric, k_values, exclusion_mask),
        )


@pytest.mark.parametrize("coarse", [False, True])
def test_match_histories_equals_brute_force_for_each_metric(spark, coarse):
    rng = np.random.default_rng(3)
    weight_sets = [(0.3, 0.2, 0.5), (0.0, 1.0, 0.0), (0.0, 0.0, 0.0), (-0.5, 1.0, -1.0)]
    items = Points.random(rng, 1_500, coarse)
    history_mask = np.tile(generate_random_pairs(rng, 60, 1_500), (2, 1))
    unknown_items = spark.createDataFrame(
        [(1, 7), (999, 7)], "query_id bigint, item_id bigint"
    )
    histories = spark.createDataFrame(
        make_pair_table(np.arange(120), items, history_mask)
    ).union(unknown_items)
    metrics = [make_metric(*weights) for weights in weight_sets]
    expected = [
        (*row, metric_idx)
        for metric_idx, metric in enumerate(metrics)
        for row in brute_force_top_k(
            items.means(history_mask), items, metric, [7] * 120, history_mask
        )
    ]
    assert_rows(
        match_histories(
            Histories.of(histories, 7), build_index(spark, items, metrics[0]), metrics
        ),
        expected,
    )


def test_large_weights_do_not_overflow_ranking_or_prune_sparse_components(spark):
    points = Points.random(np.random.default_rng(7), 300, coarse=True)
    metric = make_metric(1e12, 0.0, -1e11)
    index = build_index(spark, points, metric)
    matches = top_matches(
        index.items.withColumnRenamed("item_id", "query_id"), index, 3
    )
    expected = brute_force_top_k(
        points, points, metric, [3] * 300, np.zeros((300, 300), bool)
    )
    assert_rows(matches.select("item_id", "score"), [row[2:] for row in expected])


@pytest.mark.parametrize("count", [3, 200_000])
def test_ranking_with_large_weight_is_independent_of_catalog_size(spark, count):
    items_df = spark.range(count).selectExpr(
        "id AS item_id", "array(if(id < 2, 1D + id * 2e-13D, 1D / id)) AS vector"
    )
    query_df = spark.range(1).selectExpr("id AS query_id", "array(1D) AS vector")
    matches = top_matches(
        query_df, ItemIndex.build(items_df, Metric((Part(1, 1e5),))), 3
    )
    assert_rows(matches.select("rank", "item_id"), [(1, 1), (2, 0), (3, 2)])


def test_pruning_and_history_deduplication_skip_most_pairs(spark, pairs_scored):
    vectors = (
        np.repeat(np.eye(20), 500, axis=0)
        + np.random.default_rng(8).random((10_000, 20)) / 100
    )
    items_df = spark.createDataFrame(
        pa.table({"item_id": np.arange(10_000), "vector": list(vectors)})
    )
    histories = spark.range(5_000).selectExpr(
        "id AS query_id", "id % 1000 * 10 AS item_id"
    )
    matches = match_histories(
        Histories.of(histories, 10), ItemIndex.build(items_df, Metric.dot_product(20))
    ).toPandas()
    assert (
        len(matches) == 50_000
        and (matches.item_id // 500 == matches.query_id % 1_000 // 50).all()
    )
    assert pairs_scored.value < 0.15 * 1_000 * 10_000


def test_only_first_block_of_duplicate_vectors_is_searched(spark, pairs_scored):
    duplicates_df = spark.range(6_400).selectExpr(
        "id AS item_id", "array(0.6D, 0.8D) AS vector"
    )
    index = ItemIndex.build(duplicates_df, Metric.dot_product(2))
    matches = top_matches(
        duplicates_df.withColumnRenamed("item_id", "query_id"), index, 2
    )
    assert_rows(
        matches.groupBy("rank", "item_id").count(), [(1, 0, 6_400), (2, 1, 6_400)]
    )
    assert index.blocks == 10 and pairs_scored.value == 6_400 * 640


def test_empty_index_or_queries_return_no_matches(spark):
    vectors_df = spark.range(5).selectExpr(
        "id AS item_id", "array(double(id)) AS vector"
    )
    for queries_df, items_df in (
        (vectors_df, vectors_df.limit(0)),
        (vectors_df.limit(0), vectors_df),
    ):
        index = ItemIndex.build(items_df, Metric.dot_product(1))
        assert (
            collect_rows(
                top_matches(queries_df.toDF("query_id", "vector"), index, 2, recall=0.9)
            )
            == []
        )


def test_links_yield_same_components_as_all_pairs_comparison(spark, configured, limits):
    items = Points.random(np.random.default_rng(5), 500, coarse=True)
    metric = make_metric(1.0, 0.5, 1.0)
    expected = find_connected_components(
        items.ids[np.argwhere(items.scores(items, metric) >= 12)]
    )
    with configured(limits):
        links = collect_rows(links_above(build_index(spark, items, metric), 12))
    assert expected
    assert_rows(find_connected_components(links), expected)


def test_dense_cluster_yields_few_links_per_item(spark):
    near_duplicates_df = spark.range(3_000).selectExpr(
        "id AS item_id", "array(1D, id / 1e6) AS vector"
    )
    assert (
        links_above(
            ItemIndex.build(near_duplicates_df, Metric.dot_product(2)), 0.95
        ).count()
        < 4 * 3_000
    )


@pytest.mark.parametrize(
    "limits", [{}, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}]
)
def test_connected_components_of_chains_stars_and_pairs(spark, configured, limits):
    chain = [(node, node + 1) for node in range(-150, 150)]
    star = [(2**40, 1_000 + leaf) for leaf in range(300)]
    edges = [*chain, *star, (5_000, 5_001), (5_001, 5_000), (6_000, 6_000)]
    with configured(limits):
        assert_rows(
            connected_components(
                spark.createDataFrame(edges, "left bigint, right bigint")
            ),
            find_connected_components(edges),
        )


def test_approximate_search_is_near_exact_for_heavily_duplicated_histories(spark):
    rng = np.random.default_rng(9)
    metric = make_metric(1.0, 1.0, 1.0)
    items = Points.random(rng, 3_000)
    queries = Points.random(rng, 200)
    duplicate_counts = np.where(np.arange(200) < 100, 1_000_000, 1)
    queries_df = spark.createDataFrame(
        queries.table("query_id", copies=duplicate_counts)
    )
    matches = {
        row[:3]
        for row in collect_rows(
            top_matches(queries_df, build_index(spark, items, metric), 5, recall=0.6)
        )
    }
    exact = brute_force_top_k(
        queries, items, metric, [5] * 200, np.zeros((200, 3_000), bool)
    )
    duplicated_recall, unique_recall = np.reshape(
        [row[:3] in matches for row in exact], (2, -1)
    ).mean(axis=1)
    assert duplicated_recall > 0.99 and unique_recall < 0.9


def test_approximate_search_scores_fewer_pairs_meets_recall_and_ignores_partitioning(
    spark, configured, pairs_scored
):
    rng = np.random.default_rng(6)
    metric = make_metric(1.0, 0.2, 0.5)
    items = Points.random(rng, 12_000)
    queries = Points.random(rng, 4_000)

    def run_search(num_partitions, recall):
        pairs_before = pairs_scored.value
        tables = (queries.table("query_id"), items.table("item_id"))
        queries_df, items_df = (
            spark.createDataFrame(table).repartition(num_partitions) for table in tables
        )
        with configured({"spark.sql.shuffle.partitions": num_partitions}):
            matches = top_matches(
                queries_df, ItemIndex.build(items_df, metric), 10, recall=recall
            ).toPandas()
        return (
            matches.sort_values(["query_id", "rank"]),
            pairs_scored.value - pairs_before,
        )

    (approx, approx_pairs), (repartitioned, _), (exact, exact_pairs) = (
        run_search(2, 0.95),
        run_search(8, 0.95),
        run_search(8, None),
    )
    assert (
        approx.item_id.tolist()
        == repartitioned.item_id.tolist()
        != exact.item_id.tolist()
    )
    assert (
        len(approx.drop_duplicates(["query_id", "item_id"])) == 40_000
        and approx_pairs < 0.7 * exact_pairs
    )
    query_idx = approx.query_id.map(dict(zip(queries.ids, range(4_000))))
    item_idx = approx.item_id.map(dict(zip(items.ids, range(12_000))))
    np.testing.assert_allclose(
        approx.score, queries.scores(items, metric)[query_idx, item_idx], atol=1e-9
    )
    assert (
        approx.score.to_numpy()
        >= exact.groupby("query_id").score.transform("min").to_numpy() - 1e-9
    ).mean() >= 0.9


def test_query_is_shuffled_once_regardless_of_blocks_probed(spark):
    rng = np.random.default_rng(10)
    metric = make_metric(1.0, 1.0, 1.0)
    items = Points.random(rng, 6_000)
    queries = Points.random(rng, 20_000)
    index = build_index(spark, items, metric)
    queries_df = spark.createDataFrame(queries.table("query_id"))
    with shuffled(spark) as shuffle_stats:
        assert top_matches(queries_df, index, 5).count() == 100_000
    assert 20_000 <= shuffle_stats.rows < 1.1 * (20_000 + 6_000)


@pytest.mark.parametrize("by_length", [False, True])
def test_scores_too_close_for_single_precision_are_ranked_correctly(spark, by_length):
    rng = np.random.default_rng(11)
    items = 1_000 + rng.random((2_000, 4)) / 1e5
    queries = rng.normal(size=(50, 4))
    items_df = spark.createDataFrame(
        pa.table({"item_id": np.arange(2_000), "vector": list(items)})
    )
    queries_df = spark.createDataFrame(
        pa.table({"query_id": np.arange(50), "vector": list(queries)})
    )
    matches = top_matches(
        queries_df, ItemIndex.build(items_df, Metric.dot_product(4), by_length), 20
    )
    top_k_ids = np.argsort(-(queries @ items.T).round(9), axis=1, kind="stable")[
        :, :20
    ].tolist()
    expected = [
        (query, rank, item)
        for query, item_ids in enumerate(top_k_ids)
        for rank, item in enumerate(item_ids, 1)
    ]
    assert_rows(matches.select("query_id", "rank", "item_id"), expected)


@pytest.mark.parametrize(
    "limits", [{}, {settings.PACKED_BYTES: 0}], ids=["lanes", "tiles"]
)
def test_array_output_equals_brute_force_and_avoids_collect_list_when_broadcast(
    spark, configured, limits
):
    rng = np.random.default_rng(14)
    metric = make_metric(1.0, 0.5, 0.3)
    items = Points.random(rng, 300, coarse=True)
    history_mask = generate_random_pairs(rng, 20, 300)
    with configured(limits):
        histories = Histories.of(
            spark.createDataFrame(make_pair_table(np.arange(20), items, history_mask)),
            4,
        )
        match_lists = match_histories(
            histories, build_index(spark, items, metric), whole=True
        )
        assert ("collect_list" in get_executed_plan(match_lists)) == bool(limits)
        rows = collect_rows(match_lists)
    exploded_rows = [
        (query, rank, *match)
        for query, _, *arrays in rows
        for rank, match in enumerate(zip(*arrays), 1)
    ]
    assert len(rows) == 19
    assert_rows(
        exploded_rows,
        brute_force_top_k(
            items.means(history_mask), items, metric, [4] * 20, history_mask
        ),
    )


def test_query_is_shuffled_once_regardless_of_metric_count(spark):
    rng = np.random.default_rng(15)
    metrics = [make_metric(1.0, weight, 1.0) for weight in (0.0, 0.5, 2.0)]
    items = Points.random(rng, 100)
    queries = Points.random(rng, 5_000)
    index = build_index(spark, items, metrics[0])
    queries_df = spark.createDataFrame(queries.table("query_id"))
    with shuffled(spark) as shuffle_stats:
        assert top_matches(queries_df, index, 2, metrics=metrics).count() == 30_000
    assert 5_000 <= shuffle_stats.rows < 1.1 * 5_000


def test_only_top_candidates_are_scored_in_double_precision(monkeypatch):
    rng = np.random.default_rng(12)
    original_products = kernel._products
    fully_scored_counts = []

    def products_spy(queries, items, block):
        fully_scored_counts.append(len(queries))
        return original_products(queries, items, block)

    monkeypatch.setattr(kernel, "_products", products_spy)
    items = rng.normal(size=(2_000, 8))
    queries = np.vstack([np.zeros(8), rng.normal(size=(99, 8))])
    block = pa.table(
        {
            "item_id": np.arange(2_000),
            "vector": list(items),
            "query_id": pa.nulls(2_000, pa.int64()),
        }
    )
    query_columns = {
        "query_id": np.arange(100),
        "vector": list(queries),
        "k": [5] * 100,
        "metric": [0] * 100,
    }
    matches = pa.concat_tables(
        kernel.best_matches(
            pa.table(query_columns | {"floor": np.full(100, -np.inf)}), block
        )
    )
    scores = queries @ items.T
    assert (
        matches["item_id"].to_pylist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    np.testing.assert_allclose(
        matches["score"], -np.sort(-scores)[:, :5].ravel(), rtol=1e-13
    )
    assert fully_scored_counts == [1]


def test_mixed_label_cells_are_pruned_by_label_set_bounds(spark, pairs_scored):
    rng = np.random.default_rng(13)
    weights = np.repeat([1.0, 0.01], [60, 4])
    labels = rng.permuted(np.tile(np.arange(60) < 20, (800, 1)), axis=1) / np.sqrt(20)
    vectors = np.hstack([np.repeat(labels, 8, axis=0), rng.normal(size=(6_400, 4))])
    queries = vectors[rng.integers(6_400, size=(300, 3))].mean(axis=1)
    items_df = spark.createDataFrame(
        pa.table({"item_id": np.arange(6_400), "vector": list(vectors)})
    )
    queries_df = spark.createDataFrame(
        pa.table({"query_id": np.arange(300), "vector": list(queries)})
    )
    matches = top_matches(
        queries_df, ItemIndex.build(items_df, Metric((Part(60), Part(4, 0.01)))), 3
    )
    top_k_ids = np.argsort(-(queries * weights @ vectors.T).round(9), kind="stable")[
        :, :3
    ].tolist()
    expected = [
        (query, rank, item)
        for query, item_ids in enumerate(top_k_ids)
        for rank, item in enumerate(item_ids, 1)
    ]
    assert_rows(matches.select("query_id", "rank", "item_id"), expected)
    assert pairs_scored.value < 0.25 * 300 * 6_400


def test_likelihoods_are_computed_only_for_unpruned_cells(spark, monkeypatch):
    original_surprises = Cells.surprises
    evaluated_counts = []

    def surprises_spy(cells, queries, thresholds):
        evaluated_counts.append(len(queries) * len(cells.first_id))
        return original_surprises(cells, queries, thresholds)

    vectors = (
        np.repeat(np.eye(20), 300, axis=0)
        + np.random.default_rng(16).random((6_000, 20)) / 100
    )
    items_df = spark.createDataFrame(
        pa.table({"item_id": np.arange(6_000), "vector": list(vectors)})
    )
    index = ItemIndex.build(items_df, Metric.dot_product(20))
    constants = {"metric": 0, "k": 3, "rare_length": 0.0}
    query_columns = {name: [value] * 200 for name, value in constants.items()} | {
        "tolerance": np.full(200, 3.0)
    }
    queries = pa.table(
        query_columns | {"query_id": np.arange(200), "vector": list(vectors[::30])}
    )
    exclusions = pa.table(
        {name: pa.array([], pa.int64()) for name in ("query_id", "item_id", "cell")}
    )
    batch = QueryBatch(
        queries, exclusions, index.packed_cells.value, kernel.best_matches
    )
    monkeypatch.setattr(Cells, "surprises", surprises_spy)
    match_lists = batch.search(index.cells, index.region_cells)
    assert (
        np.array(match_lists["item_ids"].to_pylist()) // 300
        == np.arange(200)[:, None] // 10
    ).all()
    assert 0 < sum(evaluated_counts) < 0.3 * 200 * len(index.cells.first_id)


def test_queries_probing_same_cell_are_scored_in_bounded_batches(spark, monkeypatch):
    best_matches = kernel.best_matches

    def size_limited_best_matches(queries, block):
        if len(queries) > 8_192:
            raise MemoryError
        return best_matches(queries, block)

    monkeypatch.setattr(kernel, "best_matches", size_limited_best_matches)
    monkeypatch.setattr("ratingsflow.operators.search.matching.task_slots", lambda _: 1)
    items_df = spark.range(50).selectExpr(
        "id AS item_id", "array(double(id)) AS vector"
    )
    queries_df = spark.range(20_000).selectExpr("id AS query_id", "array(1D) AS vector")
    matches = top_matches(
        queries_df, ItemIndex.build(items_df, Metric.dot_product(1)), 1
    )
    assert_rows(matches.groupBy("item_id").count(), [(49, 20_000)])


def test_score_threshold_prunes_lower_matches_but_keeps_ties(spark):
    items_df = spark.range(2_000).selectExpr(
        "id AS item_id", "array(double(id div 2)) AS vector"
    )
    queries_df = spark.range(2).selectExpr(
        "id AS query_id", "array(1D) AS vector", "if(id = 0, 999D, NULL) AS floor"
    )
    matches = top_matches(
        queries_df, ItemIndex.build(items_df, Metric.dot_product(1)), 3
    ).select("query_id", "item_id")
    assert_rows(matches, [(0, 1_998), (0, 1_999), (1, 1_998), (1, 1_999), (1, 1_996)])
