"""Similarity metric for vector search: a weighted sum of dot products over the parts of a vector."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, transform_values, zip_with

from ratingsflow.functions.vectors import literal_array


class Part(NamedTuple):
    """A slice of ``width`` dense components, such as one feature group, plus the sparse keys from ``first_key`` on.

    Parts with higher ``emphasis`` take priority when items are clustered. This only affects how much the search
    can prune, never an exact result.
    """

    width: int
    weight: float = 1.0
    emphasis: float = 1.0
    first_key: int = 0


@dataclass(frozen=True)
class Metric:
    parts: tuple[Part, ...]

    @classmethod
    def dot_product(cls, width: int) -> Metric:
        return cls((Part(width),))

    @property
    def by_component(self) -> list[Part]:
        return [part for part in self.parts for _ in range(part.width)]

    @property
    def slices(self) -> list[slice]:
        offsets = list(accumulate((part.width for part in self.parts), initial=0))
        return list(map(slice, offsets, offsets[1:]))


def apply_metric_weights(queries: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Replicate each query per metric, scaled so that a plain dot product gives that metric's score.

    The ``metric`` column holds the zero-based position in ``metrics``.
    """
    metric_weights = [
        {
            "dense": [part.weight for part in metric.by_component],
            "parts": [part.weight for part in metric.parts],
        }
        for metric in metrics
    ]
    weights = literal_array(
        metric_weights, "struct<dense: array<double>, parts: array<double>>"
    )

    def scale_sparse_value(key: Column, value: Column) -> Column:
        part_index = (
            sum((key >= part.first_key).cast("int") for part in metrics[0].parts) - 1
        )
        return value * col("weights.parts")[part_index]

    scaled_columns = {
        "vector": zip_with(
            "vector", "weights.dense", lambda value, weight: value * weight
        )
    }
    if "rare" in queries.columns:
        scaled_columns["rare"] = transform_values("rare", scale_sparse_value)
    return (
        queries.select("*", posexplode(weights).alias("metric", "weights"))
        .withColumns(scaled_columns)
        .drop("weights")
    )
