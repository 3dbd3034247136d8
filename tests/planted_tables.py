"""A small synthetic dataset with a known signal: each customer prefers one of four genres, and movies vary in quality."""

from datetime import datetime, timedelta

import numpy as np

from ratingsflow.sources.tables import SCHEMAS, table_path
from tests.odd_rows import EDGE_CASE_ROWS

GENRE_KEYWORDS = {
    "War": "battle siege",
    "Music": "song concert",
    "Crime": "theft alibi",
    "Western": "saloon ranch",
}


def write_synthetic_tables(spark, output_dir):
    """Write the synthetic input tables, including edge-case rows. IDs extend beyond the 32-bit range."""
    rng = np.random.default_rng(0)
    genres = list(GENRE_KEYWORDS)
    quality = rng.uniform(1, 3.5, 120)

    def make_movie_row(movie_idx):
        genre = genres[movie_idx % 4]
        overview = f"The {GENRE_KEYWORDS[genre]} of {' '.join(rng.choice(['love', 'town', 'night', 'river'], 2))}"
        return (
            movie_idx << 33,
            1950 + movie_idx % 70,
            f"Movie {movie_idx}",
            genre,
            0.0,
            "1,5",
            None,
            None,
            6.0,
            9.0,
            overview,
        )

    def generate_ratings(customer_idx, num_ratings):
        is_preferred = np.arange(120) % 4 == customer_idx % 4
        weights = np.where(is_preferred, 4, 1)
        for movie_idx in rng.choice(
            120, num_ratings, replace=False, p=weights / weights.sum()
        ):
            yield int(movie_idx) << 33, customer_idx << 32, round(
                quality[movie_idx] + 1.5 * is_preferred[movie_idx]
            )

    movies = {row[0]: row for row in map(make_movie_row, range(120))}
    historical_ratings = [
        row for customer_idx in range(300) for row in generate_ratings(customer_idx, 25)
    ]
    feed_ratings = [
        row
        for customer_idx in range(200, 340)
        for row in generate_ratings(customer_idx, 4)
    ]
    timestamps = [
        datetime(2023, 1, 1) + timedelta(minutes=10 * event_id)
        for event_id in range(len(feed_ratings))
    ]
    tables = {
        "movies": list(movies.values()),
        "ratings": [(*row, "2020-01-01") for row in historical_ratings],
        "rating_feed": [
            (event_id, *row, ts, ts)
            for event_id, (row, ts) in enumerate(zip(feed_ratings, timestamps))
        ],
        "rated_movies": [
            (*row, 1, 2020, 3, True, *movies[row[0]][2:4], "", 1.5, 6.0, 9.0, None)
            for row in historical_ratings
        ],
        "stop_words": [("the",), ("of",)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(
            rows + EDGE_CASE_ROWS.get(name, []), SCHEMAS[name]
        ).write.parquet(table_path(output_dir, name))
