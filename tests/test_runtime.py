"""Tests that results depend only on storage shared by all executors."""

from types import SimpleNamespace

import pytest

from ratingsflow.queries import collaborative
from ratingsflow.runtime import shared_folder
from tests.comparison import assert_rows, collect_rows


def make_fake_cluster_session(conf):
    """Return a fake cluster session that records the directories passed to ``setCheckpointDir``."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, folders=checkpoint_dirs)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert shared_folder(session) == "hdfs:///scratch"
    assert session.folders == ["hdfs:///scratch/"]


def test_cluster_without_checkpoint_dir_raises_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_cluster_session({}))


@pytest.mark.parametrize(
    "query", [collaborative.als_recommendations, collaborative.rating_biases]
)
def test_iterative_results_survive_cache_eviction(spark, small_tables, query):
    result = query(spark, small_tables)
    expected = collect_rows(result)
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows(result.select("*"), expected)
