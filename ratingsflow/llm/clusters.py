"""Assign one canonical representative (``leader``) to each cluster of duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ratingsflow.operators.components import connected_components
from ratingsflow.operators.joins import join_skewed
from ratingsflow.runtime import stage


def merge_linked_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Set each ``node``'s ``leader`` to the minimum leader in its connected component of ``(left, right)`` edges."""
    components = stage(
        groups.select("node", "leader").join(connected_components(edges), "node")
    )
    min_leaders = components.groupBy("component").agg(F.min("leader").alias("smallest"))
    updates = join_skewed(
        components.select("node", "component"), min_leaders, "component"
    ).drop("component")
    return (
        groups.join(updates, "node", "left")
        .withColumn("leader", coalesce("smallest", "leader"))
        .drop("smallest")
    )
