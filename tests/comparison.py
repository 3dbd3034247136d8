"""Compare Spark results with DuckDB results or with plain Python rows."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

from ratingsflow.sources.tables import SCHEMAS, table_path


def connect_duckdb(folder):
    """Return an in-process DuckDB connection with a view for every input table in the folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(folder, name)
        if os.path.exists(path):
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
    return connection


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def _sort_key(row):
    """Sort by non-float values first, so that floating-point noise cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        matches = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql, folder):
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql`` in DuckDB."""
    actual = df.toArrow()
    expected = connect_duckdb(folder).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert getattr(actual_field.type, "value_type", actual_field.type) == getattr(
            expected_field.type, "value_type", expected_field.type
        ), actual_field.name
    assert_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def collect_factor_matrix(factors_df):
    return pd.DataFrame.from_dict(
        dict(collect_rows(factors_df)), orient="index"
    ).sort_index()


def mask_scores(scores, pairs):
    """Return a copy of ``scores`` with the given (row label, column label) pairs set to negative infinity."""
    row_indices = scores.index.get_indexer(pairs.iloc[:, 0])
    col_indices = scores.columns.get_indexer(pairs.iloc[:, 1])
    values = scores.to_numpy(copy=True)
    is_present = (row_indices >= 0) & (col_indices >= 0)
    values[row_indices[is_present], col_indices[is_present]] = -np.inf
    return pd.DataFrame(values, scores.index, scores.columns)


def assert_top_k_lists(top_k_df, scores, k):
    """Assert that ``top_k_df`` (subject, rank, item, score) holds each subject's ``k`` highest ``scores`` in order."""
    top_k_df = (
        top_k_df.toPandas()
        .iloc[:, :4]
        .set_axis(["subject", "rank", "item", "score"], axis=1)
        .sort_values(["subject", "rank"])
    )
    assert not top_k_df.duplicated(["subject", "item"]).any()
    expected_scores = scores.to_numpy()[
        scores.index.get_indexer(top_k_df.subject),
        scores.columns.get_indexer(top_k_df.item),
    ]
    np.testing.assert_allclose(top_k_df.score, expected_scores, atol=1e-8)
    np.testing.assert_allclose(
        expected_scores.reshape(-1, k), -np.sort(-scores.to_numpy())[:, :k], atol=1e-8
    )
    assert (np.diff(top_k_df.score.to_numpy().reshape(-1, k)) <= 0).all()
