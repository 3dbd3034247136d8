"""Fit a feature space on a movie catalogue and encode movies as feature vectors.

A bounded number of the most common features have fixed indices in a dense vector and are encoded row by row without
a shuffle. Free-text genres can have an unbounded long tail of labels. These stay in a DataFrame and are encoded in a
sparse ``rare`` map, which keeps vectors narrow and scores exact. The map exists only when the vocabulary exceeds the
dense feature limit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    map_filter,
    map_from_entries,
    posexplode_outer,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    transform_values,
    when,
)

from ratingsflow import settings
from ratingsflow.functions.vectors import dot, empty_map, literal_array, sparse_dot
from ratingsflow.operators.content import features
from ratingsflow.operators.content.features import (
    FEATURE_GROUPS,
    GENRE,
    MAX_TERMS,
    MISSING_PERIOD,
    OVERVIEW,
    VOTE_GROUPS,
    YEAR,
    ScalingParams,
)
from ratingsflow.operators.joins import join_lookup
from ratingsflow.operators.ordering import with_row_index
from ratingsflow.operators.search import Metric, Part
from ratingsflow.runtime import materialize, union_all

# Grouping movies by genre prunes far more candidates than grouping them by period or by overview.
_GROUP_SCALE_FACTORS = {OVERVIEW: 0.1, YEAR: 0.5}


class Feature(NamedTuple):
    feature_group: str
    feature: str
    position: int
    idf: float


@dataclass(frozen=True)
class FeatureSpace:
    """A fitted feature vocabulary and its scaling parameters.

    ``common`` holds the dense features by group, ``rare`` the sparse features, and ``sizes`` the total feature count
    per group. Positions are ordered by group, then by feature name in code point order, with the ``missing`` period
    last in its group.
    """

    common: dict[str, list[Feature]]
    rare: DataFrame | None
    sizes: dict[str, int]
    scales: ScalingParams

    @classmethod
    def fit(
        cls,
        movies: DataFrame,
        stop_words: DataFrame | None = None,
        groups: Sequence[str] = FEATURE_GROUPS,
        max_terms: int = MAX_TERMS,
    ) -> FeatureSpace:
        """Fit on a catalogue with one row per movie and a ``release_year`` or ``release_year_bins`` column."""
        scales = ScalingParams.fit(movies)
        limit = settings.DENSE_FEATURES.of(movies.sparkSession)
        vocabulary = features.vocabulary(
            scales.with_periods(movies),
            scales.movie_count,
            groups,
            stop_words,
            max_terms,
        )
        top_rows = _sort_by_dense_priority(vocabulary).take(limit + 1)
        dense, sparse, sizes = (
            _build_dense_features(top_rows)
            if len(top_rows) <= limit
            else _split_dense_and_sparse(vocabulary, limit)
        )
        # A group without dense features gets a single placeholder dimension that is always zero.
        by_group = {
            group: [feature for feature in dense if feature.feature_group == group]
            or [Feature(group, "", -1, 0.0)]
            for group in FEATURE_GROUPS
            if group in groups
        }
        return cls(
            by_group, sparse, {group: sizes[group] for group in by_group}, scales
        )

    @property
    def width(self) -> int:
        return sum(map(len, self.common.values()))

    @property
    def sparse_columns(self) -> list[str]:
        return [] if self.rare is None else ["rare"]

    def encode(self, movies: DataFrame, *extra_cols: str) -> DataFrame:
        """Return ``movie_id``, ``extra_cols``, one array of feature values per group, and ``rare``.

        Out-of-vocabulary tokens are ignored. Each group is L2-normalized, except the vote groups, which keep their
        scale.
        """
        movies = self.scales.with_periods(movies)
        token_groups = [group for group in self.common if group not in VOTE_GROUPS]
        if self.rare is not None:
            movies = movies.join(
                self._rare_weights(movies, token_groups).hint("merge"),
                "movie_id",
                "left",
            )
            movies = movies.withColumn("rare", coalesce("rare", empty_map()))
        elif OVERVIEW in self.common:
            movies = features.repartition_texts(movies, self.scales.movie_count)
        votes = {
            group: array(self.scales.scaled_vote(group))
            for group in self.common
            if group in VOTE_GROUPS
        }
        weighted = (
            movies.withColumns(
                {
                    **votes,
                    **{group: self._known_tokens(group) for group in token_groups},
                }
            )
            .withColumns({group: self._dense_weights(group) for group in token_groups})
            .withColumns(
                {f"{group}_length": self._length(group) for group in token_groups}
            )
        )

        def normalize_dense(group: str) -> Column:
            return expr(
                f"if({group}_length > 0, transform({group}, weight -> weight / {group}_length), {group})"
            )

        def normalize_sparse(pos: Column, weight: Column) -> Column:
            return weight / coalesce(
                *(
                    when(self._is_in(pos, group), col(f"{group}_length"))
                    for group in token_groups
                )
            )

        normalized = {group: normalize_dense(group) for group in token_groups}
        normalized |= {
            name: transform_values(name, normalize_sparse)
            for name in self.sparse_columns
        }
        # Materialize so that later filters are not pushed down with all of these expressions inlined into one another.
        return materialize(
            weighted.withColumns(normalized).select(
                "movie_id", *extra_cols, *self.common, *self.sparse_columns
            )
        )

    def value_vectors(self, encoded: DataFrame) -> DataFrame:
        """Return ``movie_id, vector, rare`` with the feature values of all groups concatenated."""
        return encoded.select(
            "movie_id", concat(*self.common).alias("vector"), *self.sparse_columns
        )

    def unit_vectors(self, encoded: DataFrame) -> DataFrame:
        """Return ``movie_id, vector, rare`` with each group L2-normalized, so per-group dot products are cosines.

        A vote group has a single feature, so normalization leaves only its sign: the cosine similarity of two votes
        is 1 unless one of them is missing or equals the catalogue minimum.
        """
        groups = (
            array(signum(col(group)[0])) if group in VOTE_GROUPS else group
            for group in self.common
        )
        return encoded.select(
            "movie_id", concat(*groups).alias("vector"), *self.sparse_columns
        )

    def group_vectors(self, encoded: DataFrame, group: str) -> DataFrame:
        """Return ``movie_id, vector, rare`` with the feature values of a single group."""
        sparse_cols = (self._rare_of(group).alias(name) for name in self.sparse_columns)
        return encoded.select("movie_id", col(group).alias("vector"), *sparse_cols)

    def named_values(self, vectors: DataFrame, *keys: str) -> DataFrame:
        """Explode vectors into one ``keys, feature_group, feature, position, value`` row per non-zero component."""
        columns = [*keys, "feature_group", "feature", "position", "value"]
        feature_dicts = [
            feature._asdict() for group in self.common.values() for feature in group
        ]
        metadata = literal_array(
            feature_dicts,
            "struct<feature_group: string, feature: string, position: int>",
        )
        dense = vectors.select(
            *keys, posexplode_outer("vector").alias("place", "value")
        ).where(col("value") != 0)
        dense_rows = dense.select("*", metadata[col("place")].alias("name")).select(
            *keys, "name.*", "value"
        )
        if self.rare is None:
            return dense_rows
        sparse = vectors.select(*keys, explode("rare").alias("position", "value"))
        return dense_rows.unionByName(
            join_lookup(sparse, self.rare, "position").select(*columns)
        )

    def feature_rows(self, movies: DataFrame) -> DataFrame:
        """Return one ``movie_id, feature_group, feature, position, value`` row per non-zero movie feature."""
        return self.named_values(self.value_vectors(self.encode(movies)), "movie_id")

    def metric(self, weights: Mapping[str, float]) -> Metric:
        """Build the metric for ``unit_vectors``: a weighted sum of per-group cosine similarities."""
        return Metric(
            tuple(
                Part(
                    len(members),
                    float(weights[group]),
                    _GROUP_SCALE_FACTORS.get(group, 1.0),
                    self._positions(group).start,
                )
                for group, members in self.common.items()
            )
        )

    def group_dot(self, group: str, prefix: str) -> Column:
        """Compute one group's dot product between the vector columns and their ``<prefix>_`` counterparts."""
        start = dict(
            zip(self.common, accumulate(map(len, self.common.values()), initial=0))
        )[group]
        product = dot(
            "vector", f"{prefix}_vector", range(start, start + len(self.common[group]))
        )
        return (
            product
            if self.rare is None
            else product + sparse_dot(self._rare_of(group), col(f"{prefix}_rare"))
        )

    def prefixed(self, prefix: str) -> list[Column]:
        """Return the vector columns aliased with ``<prefix>_``, for use as the second operand of ``group_dot``."""
        return [
            col(name).alias(f"{prefix}_{name}")
            for name in ("vector", *self.sparse_columns)
        ]

    def _positions(self, group: str) -> range:
        start = dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))[group]
        return range(start, start + self.sizes[group])

    def _is_in(self, position: Column, group: str) -> Column:
        return position.between(
            self._positions(group).start, self._positions(group).stop - 1
        )

    def _rare_of(self, group: str) -> Column:
        return map_filter("rare", lambda pos, _: self._is_in(pos, group))

    def _known_tokens(self, group: str) -> Column:
        """Return the 1-based feature index of each token that is a dense feature of the group."""
        feature_names = [feature.feature for feature in self.common[group]]
        known_tokens = F.filter(
            features.tokens(group), lambda token: token.isin(feature_names)
        )
        return transform(
            known_tokens,
            lambda token: array_position(literal_array(feature_names, "string"), token),
        )

    def _dense_weights(self, group: str) -> Column:
        """Compute the TF-IDF weight of each dense feature from the column produced by ``_known_tokens``."""
        idfs = ", ".join(f"{feature.idf!r}D" for feature in self.common[group])
        term_frequency = f"size({group}) - size(array_remove({group}, i + 1))"
        return expr(f"transform(array({idfs}), (idf, i) -> idf * ({term_frequency}))")

    def _rare_weights(self, movies: DataFrame, groups: Sequence[str]) -> DataFrame:
        tokens = union_all(
            movies.select(
                "movie_id",
                lit(group).alias("feature_group"),
                explode(features.tokens(group)).alias("feature"),
            )
            for group in groups
            if self.sizes[group]
            > sum(feature.position >= 0 for feature in self.common[group])
        )
        return (
            join_lookup(tokens, self.rare, ["feature_group", "feature"])
            .groupBy("movie_id", "position")
            .agg(F.sum("idf").alias("weight"))
            .groupBy("movie_id")
            .agg(
                map_from_entries(
                    sort_array(collect_list(struct("position", "weight")))
                ).alias("rare")
            )
        )

    def _length(self, group: str) -> Column:
        sum_sq = expr(
            f"aggregate({group}, 0D, (total, weight) -> total + weight * weight)"
        )
        return sqrt(
            sum_sq
            if self.rare is None
            else sum_sq + sparse_dot(self._rare_of(group), col("rare"))
        )


def _sort_by_dense_priority(vocabulary: DataFrame) -> DataFrame:
    """Sort features by priority for the dense vector: vote features first, then by descending movie count."""
    return vocabulary.orderBy(
        ~col("feature_group").isin(*VOTE_GROUPS),
        desc("movie_count"),
        "feature_group",
        "feature",
    )


def _build_dense_features(rows: list[Row]) -> tuple[list[Feature], None, Counter]:
    def sort_key(row: Row) -> tuple:
        is_missing_period = (row.feature_group, row.feature) == (YEAR, MISSING_PERIOD)
        return FEATURE_GROUPS.index(row.feature_group), is_missing_period, row.feature

    indexed = enumerate(sorted(rows, key=sort_key))
    dense = [
        Feature(row.feature_group, row.feature, position, row.idf)
        for position, row in indexed
    ]
    return dense, None, Counter(row.feature_group for row in rows)


def _split_dense_and_sparse(
    vocabulary: DataFrame, limit: int
) -> tuple[list[Feature], DataFrame, Counter]:
    group = col("feature_group")
    name = col("feature")
    order_by = [
        array_position(lit(list(FEATURE_GROUPS)), group),
        (group == YEAR) & (name == MISSING_PERIOD),
        name,
    ]
    indexed = with_row_index(vocabulary, order_by, "position").withColumn(
        "position", col("position").cast("int")
    )
    top_features = (
        _sort_by_dense_priority(indexed)
        .limit(limit)
        .orderBy("position")
        .select(*Feature._fields)
    )
    dense = [Feature(*row) for row in top_features.collect()]
    sparse = indexed.where(
        ~col("position").isin([feature.position for feature in dense])
    )
    return (
        dense,
        sparse.select(*Feature._fields),
        Counter(dict(indexed.groupBy(group).count().collect())),
    )


def label_tfidf(movies: DataFrame) -> DataFrame:
    """Return ``movie_id, genre, weight`` with the L2-normalized TF-IDF of each movie's lower-cased genres."""
    rows = FeatureSpace.fit(movies, groups=[GENRE]).feature_rows(movies)
    return rows.select(
        "movie_id", col("feature").alias("genre"), col("value").alias("weight")
    )


def text_tfidf(
    movies: DataFrame, stop_words: DataFrame | None = None, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Return ``movie_id, term, weight`` with the L2-normalized TF-IDF of each overview over the most frequent terms."""
    rows = FeatureSpace.fit(movies, stop_words, [OVERVIEW], max_terms).feature_rows(
        movies
    )
    return rows.select(
        "movie_id", col("feature").alias("term"), col("value").alias("weight")
    )
