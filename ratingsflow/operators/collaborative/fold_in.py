"""Compute latent factors for customers not seen in training, with the movie factors held fixed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from ratingsflow.operators.collaborative.least_squares import solve_factors
from ratingsflow.operators.collaborative.model import FactorModel
from ratingsflow.operators.collaborative.serving import recommend_by_als
from ratingsflow.operators.joins import join_lookup
from ratingsflow.runtime import materialize


def fold_in(model: FactorModel, ratings: DataFrame) -> FactorModel:
    """Return a copy of the model with its customer factors replaced by ones fitted to ``ratings`` of known movies."""
    return replace(
        model,
        customers=solve_factors(ratings, model.movies, "customer_id", model.settings),
    )


def recommend_for_new_customers(
    model: FactorModel, events: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return top-N recommendations for customers in ``events`` who are not in the model, excluding rated movies."""
    ratings = events.select("customer_id", "movie_id", "rating")
    cold_start_ratings = materialize(
        join_lookup(
            ratings, model.customers.select("customer_id"), "customer_id", "left_anti"
        )
    )
    return recommend_by_als(
        fold_in(model, cold_start_ratings), top_n, seen=cold_start_ratings
    )
