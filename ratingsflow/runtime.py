"""Helpers for shared scratch space, checkpointing and concurrent Spark actions."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ratingsflow import settings
from ratingsflow.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

# Scratch directories created within the innermost ``temporary_scratch`` block.
_scratch_paths: ContextVar[list[str]] = ContextVar("made")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ratingsflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the files that ``materialize`` and ``stage`` wrote within the block.

    DataFrames created in the block must not be used after it exits.
    """
    created_paths: list[str] = []
    token = _scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = filesystem.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


def build_persistent(build: Callable[[], Result]) -> Result:
    """Run ``build`` in a fresh context so its output survives any enclosing ``temporary_scratch`` block."""
    return Context().run(build)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, which survives executor loss."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (created_paths := _scratch_paths.get(None)) is not None:
        created_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def stage(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, which is much faster to re-read than a checkpoint for many narrow rows."""
    path = scratch_path(df.sparkSession, "stage")
    _scratch_paths.get([]).append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a shuffle partition count that scales with ``rows`` so each partition fits in memory."""
    return max(task_slots(spark), math.ceil(rows / settings.TASK_ROWS.of(spark)))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input that is expensive per row across all task slots. Large inputs are unchanged."""
    num_slots = task_slots(df.sparkSession)
    return (
        df.repartition(num_slots) if df.rdd.getNumPartitions() * 2 <= num_slots else df
    )


def parallel_map(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run a Spark action for each item concurrently, so that small jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent callables with ``parallel_map`` and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of settings or results. Uses Arrow to avoid starting Python workers."""
    parsed_schema = StructType.fromDDL(schema)
    if records := [dict(zip(parsed_schema.names, row)) for row in rows]:
        return spark.createDataFrame(pa.Table.from_pylist(records), parsed_schema)
    return (
        spark.range(0)
        .limit(0)
        .select(
            *(
                lit(None).cast(field.dataType).alias(field.name)
                for field in parsed_schema
            )
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
