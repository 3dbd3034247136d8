"""Tests for the correctness and shuffle cost of the mean vector strategies."""

import numpy as np
import pyarrow as pa
import pytest

from ratingsflow import settings
from ratingsflow.operators.averaging import compute_mean_vectors
from tests.traffic import shuffled

PACKED_CONF = {
    settings.BROADCAST_BYTES: 0,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 70,
}
SHUFFLE_JOIN_CONF = {settings.BROADCAST_BYTES: 0, settings.PACKED_BYTES: 0}


def assert_group_means(spark, num_groups):
    """Assert that the group means match NumPy and return the number of membership rows.

    Group 0 contains every item, group 1 contains only an item with no vector, and the last group has a null key.
    """
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 60)) * (rng.random((300, 60)) < 0.5)
    is_member = rng.random((num_groups, 301)) < 0.05
    matrix[0], is_member[0], is_member[1], is_member[2:, 0] = (
        0,
        True,
        np.arange(301) == 300,
        True,
    )
    group_ids, item_indices = np.nonzero(is_member)
    members = pa.table(
        {
            "owner": pa.array(group_ids, mask=group_ids == num_groups - 1),
            "item": item_indices * 2**40,
        }
    )
    vectors = pa.table({"item": np.arange(300) * 2**40, "vector": list(matrix)})
    means = compute_mean_vectors(
        spark.createDataFrame(members),
        spark.createDataFrame(vectors),
        ["owner"],
        "item",
        60,
    )
    actual = means.fillna(num_groups - 1).toPandas().sort_values("owner")
    matched_mask = np.delete(is_member[:, :300], 1, axis=0)
    assert (
        actual.owner.tolist() == [0, *range(2, num_groups)]
        and actual.members.tolist() == matched_mask.sum(axis=1).tolist()
    )
    np.testing.assert_allclose(
        np.stack(actual.vector),
        matched_mask @ matrix / matched_mask.sum(axis=1, keepdims=True),
        atol=1e-12,
    )
    return len(members)


@pytest.mark.parametrize(
    "limits", [{}, PACKED_CONF, SHUFFLE_JOIN_CONF], ids=["whole", "packed", "joined"]
)
def test_means_match_brute_force(spark, configured, limits):
    with configured(limits):
        assert_group_means(spark, 50)


def test_vectors_too_wide_for_broadcast_join_are_not_shuffled_per_member(
    spark, configured
):
    with configured(PACKED_CONF), shuffled(spark) as shuffle_metrics:
        num_members = assert_group_means(spark, 5_000)
    assert 0 < shuffle_metrics.bytes < 15 * num_members
