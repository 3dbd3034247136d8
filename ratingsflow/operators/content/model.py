"""The fitted content-based model.

Movie similarity is the weighted sum of five cosine similarities, one per feature group. With each group L2-normalised,
the sum reduces to a single dot product, so the pairwise similarity matrix is never materialised.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame

from ratingsflow.operators.content.features import FEATURE_GROUPS
from ratingsflow.operators.content.space import FeatureSpace
from ratingsflow.operators.search import Histories, ItemIndex, Metric, match_histories
from ratingsflow.runtime import run_concurrently, build_persistent

# Weight of each feature group in the similarity score, unless calibrated or overridden.
DEFAULT_WEIGHTS = {
    "genre": 0.3,
    "overview": 0.3,
    "vote_avg": 0.2,
    "vote_count": 0.1,
    "year": 0.1,
}

Weights = Mapping[str, float]


@dataclass(frozen=True)
class ContentModel:
    """A fitted feature space with its encoded catalogue and feature group weights.

    ``movies`` holds the encoded catalogue with ``title`` and an ``is_new`` flag for movies added after fitting.
    ``neighbours``, once computed, has ``movie_id, rank, similar_movie_id, score`` up to rank ``neighbour_count``.
    ``built_index`` is a prebuilt search index over exactly these movies, such as a saved one, valid for any weights.
    """

    space: FeatureSpace
    movies: DataFrame
    movie_count: int
    weights: Weights
    neighbours: DataFrame | None = None
    neighbour_count: int = 0
    built_index: ItemIndex | None = None

    @classmethod
    def fit(
        cls, movies: DataFrame, stop_words: DataFrame | None = None
    ) -> ContentModel:
        """Fit on a catalogue with one row per ``movie_id`` and a ``release_year`` or ``release_year_bins`` column."""
        space = FeatureSpace.fit(movies, stop_words)
        encoded = space.encode(movies, "title").selectExpr("*", "false AS is_new")
        return cls(space, encoded, space.scales.movie_count, DEFAULT_WEIGHTS)

    def with_weights(self, overrides: Weights) -> ContentModel:
        """Override the given weights without normalising. Features are reused; stored neighbours are invalidated."""
        if unknown := set(overrides) - set(FEATURE_GROUPS):
            raise ValueError(f"Unknown feature groups: {', '.join(sorted(unknown))}")
        return replace(
            self,
            weights={**self.weights, **overrides},
            neighbours=None,
            neighbour_count=0,
        )

    def with_movies(self, movies: DataFrame, movie_count: int) -> ContentModel:
        """Return a model over other encoded movies with the same fitted state and weights, but no index or neighbours."""
        return ContentModel(self.space, movies, movie_count, self.weights)

    def vectors(self, key: str = "movie_id") -> DataFrame:
        return self.space.unit_vectors(self.movies).withColumnRenamed("movie_id", key)

    @cached_property
    def index(self) -> ItemIndex:
        """The search index for the model's weights, built lazily and cached."""
        metric = self.space.metric(self.weights)
        if self.built_index:
            return replace(self.built_index, metric=metric)
        return build_persistent(
            lambda: ItemIndex.build(self.vectors("item_id"), metric)
        )

    def metrics(self, variants: Sequence[Weights]) -> list[Metric]:
        """Return the similarity metric for each set of weight overrides."""
        return [
            self.space.metric(self.with_weights(overrides).weights)
            for overrides in variants
        ]

    def search(
        self,
        pairs: DataFrame,
        top_n: int | Column,
        variants: Sequence[Weights] = (),
        recall: float | None = None,
        whole: bool = False,
    ) -> DataFrame:
        """Find the most similar unseen movies for each history of ``(query_id, item_id)`` pairs, per weight variant."""
        histories, index = run_concurrently(
            pairs.sparkSession, lambda: Histories.of(pairs, top_n), lambda: self.index
        )
        return match_histories(histories, index, self.metrics(variants), recall, whole)
