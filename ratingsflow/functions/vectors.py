"""Arithmetic on array and map columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    create_map,
    expr,
    from_json,
    isnotnull,
    lit,
    map_values,
    map_zip_with,
    named_struct,
    sort_array,
    when,
)


def dot(left: str, right: str, indices: Iterable[int]) -> Column:
    """Compute the dot product of two array columns over ``indices``, in double precision.

    The sum is unrolled because higher-order array functions do not support whole-stage code generation.
    """
    return expr(
        " + ".join(f"double({left}[{index}]) * {right}[{index}]" for index in indices)
        or "0D"
    )


def sparse_dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two ``map<int, double>`` columns."""
    products = map_zip_with(left, right, lambda _, a, b: coalesce(a * b, lit(0.0)))
    return aggregate(map_values(products), lit(0.0), lambda acc, x: acc + x)


def empty_map() -> Column:
    """Return an empty sparse vector."""
    return create_map().cast("map<int,double>")


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending it to the JVM in one call rather than one per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def double_array(elements: Iterable[str]) -> Column:
    """Build an ``array<double>`` from SQL expressions, parsing them all in a single call."""
    return expr(f"array({', '.join(elements)})").cast("array<double>")


def collect_ordered_list(value: Column | str, position: Column | str) -> Column:
    """Aggregate non-null values into a list ordered by ``position``. Intended for lists of bounded length."""
    entry = when(
        isnotnull(value), named_struct(lit("position"), position, lit("value"), value)
    )
    return sort_array(collect_list(entry))["value"]
