import math

import numpy as np
import pytest

from ratingsflow.llm.embedding_dedup import find_near_duplicate_vectors
from ratingsflow.llm.quantizer import ProductQuantizer
from tests.comparison import assert_rows
from tests.llm.brute_force import min_reachable_ids
from tests.llm.corpora import CONFLICTING_COLUMNS


def table(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<float>, topic int"
    ).repartition(3)
    return df.selectExpr("*", *(f"0 AS `{name}`" for name in CONFLICTING_COLUMNS))


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_clustered_vectors(seed, num_clusters, cluster_size, dimension=48):
    """Generate vectors whose within-cluster cosine similarities fall on both sides of the 0.98 threshold."""
    rng = np.random.default_rng(seed)
    noise = l2_normalize(
        rng.normal(size=(num_clusters, cluster_size, dimension))
    ) * rng.uniform(0.08, 0.19, (num_clusters, cluster_size, 1))
    return (
        (l2_normalize(rng.normal(size=(num_clusters, 1, dimension))) + noise)
        .reshape(-1, dimension)
        .astype(np.float32)
    )


def brute_force_embedding_dedup(rows):
    blocks, edges = {}, []
    for i, (_, vector, topic) in enumerate(rows):
        if (
            topic is not None
            and vector
            and None not in vector
            and any(vector)
            and all(map(math.isfinite, vector))
        ):
            blocks.setdefault((topic, len(vector)), []).append(i)
    for row_indices in blocks.values():
        vectors = l2_normalize(np.array([rows[i][1] for i in row_indices]))
        edges += np.array(row_indices)[
            np.argwhere(np.triu(vectors @ vectors.T >= 0.98, 1))
        ].tolist()
    ids = [row[0] for row in rows]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    canonical_ids = min_reachable_ids(range(len(rows)), ids, edges)
    return [
        (*row, row[0] is not None and row[0] == row[2])
        for row in zip(ids, degrees, canonical_ids)
    ]


@pytest.mark.parametrize("tile_rows", [1_024, 40])
def test_groups_match_brute_force(spark, tile_rows):
    vectors = np.vstack(
        [
            generate_clustered_vectors(0, 60, 5),
            3 * generate_clustered_vectors(1, 1, 200),
        ]
    ).tolist()
    rows = [(7 * i, vector, i % 2) for i, vector in enumerate(vectors)]
    edge_case_vectors = [None, [], [0.0] * 48, [1.0, 2.0], [1.0] * 99]
    edge_case_vectors += [
        [component, *vectors[0][1:]] for component in (None, math.nan, math.inf)
    ]
    rows += [(10_000 + i, vector, 0) for i, vector in enumerate(edge_case_vectors * 2)]
    rows += [rows[2], (-5, vectors[20], 0), (None, vectors[30], 0), (0, vectors[41], 1)]
    rows += [(-1, vectors[0], None), (-2, vectors[0], None)]
    assert_rows(
        find_near_duplicate_vectors(
            table(spark, rows), label="topic", tile_rows=tile_rows
        ),
        brute_force_embedding_dedup(rows),
    )


def test_recall_against_brute_force_with_small_sample(spark):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(generate_clustered_vectors(2, 700, 3).tolist())
    ]
    actual = (
        find_near_duplicate_vectors(table(spark, rows), sample_values=48 * 400)
        .toPandas()
        .sort_values("vec_id")
        .n_links
    )
    expected = np.array(
        [degree for _, degree, _, _ in brute_force_embedding_dedup(rows)]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()


def test_quantizer_prunes_most_pairs_and_lower_bounds_true_distance():
    points = l2_normalize(generate_clustered_vectors(3, 2_000, 1))
    quantizer = ProductQuantizer.fit(points, 44, 0.98, 0.99)
    list_members = points[quantizer.nearest_lists(points)[:, 0] == 0]
    codes, errors = quantizer.encode(list_members, np.zeros(len(list_members), int))
    lower_bounds = quantizer.distances(points, 0, codes) - errors[:, None]
    assert (
        lower_bounds <= np.linalg.norm(list_members[:, None] - points, axis=2) + 1e-4
    ).all()
    assert (lower_bounds > 0.2).mean() > 0.99 and quantizer.probes < 11


def test_handles_empty_input_and_single_vector(spark):
    assert find_near_duplicate_vectors(table(spark, []), label="topic").collect() == []
    assert_rows(
        find_near_duplicate_vectors(table(spark, [(4, [2.0], 1)])), [(4, 0, 4, True)]
    )
