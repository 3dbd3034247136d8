"""Distributed maximum inner product search (MIPS), shared by all recommenders."""

from ratingsflow.operators.search.index import Cells, ItemIndex
from ratingsflow.operators.search.matching import (
    Histories,
    links_above,
    match_histories,
    top_matches,
)
from ratingsflow.operators.search.metric import Metric, Part

__all__ = [
    "Cells",
    "Histories",
    "ItemIndex",
    "Metric",
    "Part",
    "links_above",
    "match_histories",
    "top_matches",
]
