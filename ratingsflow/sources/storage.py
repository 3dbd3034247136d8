"""Versioned table storage with atomic overwrites.

Overwriting a folder deletes the old data before the new data exists, so a failure in between leaves nothing
usable. Here each write goes to a new version folder, ``<path>/v000001-<id>/<part>``, that becomes visible only
once it is committed. Readers use the latest committed version. A job can therefore read a table while replacing
it, and related tables can be updated atomically. A version may carry over data files from earlier versions by
listing them in a manifest, so a small change rewrites little data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratingsflow.runtime import parallel_map, create_small_df
from ratingsflow.sources import filesystem

DEFAULT_PART = "rows"
_CARRYOVER_MANIFEST = "_CARRIED"

# With the 1 MB default, strings repeated on every rating of a movie quickly fall back to plain encoding.
_PARQUET_OPTIONS = {"parquet.dictionary.page.size": 16 << 20}
_VERSION_GLOB = "v[0-9][0-9][0-9][0-9][0-9][0-9]-*"


def _list_version_names(spark: SparkSession, path: str) -> list[str]:
    return sorted(
        folder.split("/")[-1] for folder in filesystem.glob(spark, path, _VERSION_GLOB)
    )


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest committed version, or ``None`` if there is none."""
    committed_names = filesystem.list_committed_folders(spark, path, _VERSION_GLOB)
    return f"{path}/{committed_names[-1]}" if committed_names else None


def require_version(spark: SparkSession, path: str) -> str:
    version_path = current_version(spark, path)
    if version_path is None:
        raise FileNotFoundError(f"Nothing complete is stored at {path}")
    return version_path


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List older version folders that the current version does not reference. Deletion is left to a retention policy."""
    current_path = current_version(spark, path)
    referenced = (
        {
            data_path.rsplit("/", 2)[0]
            for data_path in list_data_paths(spark, current_path)
        }
        if current_path
        else set()
    )
    folders = (f"{path}/{name}" for name in _list_version_names(spark, path))
    return [
        folder
        for folder in folders
        if folder < (current_path or "") and folder not in referenced
    ]


def list_data_paths(spark: SparkSession, version_path: str) -> list[str]:
    """List a version's data files or bucket folders, including those carried over from earlier versions."""
    written_paths = [
        f"{version_path}/{DEFAULT_PART}/{match.split('/')[-1]}"
        for match in filesystem.glob(spark, version_path, f"{DEFAULT_PART}/[!_.]*")
    ]
    manifest_entries = filesystem.read_lines(
        spark, f"{version_path}/{_CARRYOVER_MANIFEST}"
    )
    return written_paths + [
        f"{version_path.rpartition('/')[0]}/{entry}" for entry in manifest_entries
    ]


@contextmanager
def new_version(
    spark: SparkSession, path: str, carried: Sequence[str] = ()
) -> Iterator[str]:
    """Yield a new version folder to write to, and commit it if the block exits without an error.

    ``carried`` lists data paths of the current version that the new version references without copying.
    """
    version_number = (
        max((int(name[1:7]) for name in _list_version_names(spark, path)), default=0)
        + 1
    )
    folder = f"{path}/v{version_number:06d}-{uuid.uuid4().hex[:8]}"
    yield folder
    if carried:
        filesystem.write_lines(
            spark,
            f"{folder}/{_CARRYOVER_MANIFEST}",
            ["/".join(data_path.split("/")[-3:]) for data_path in carried],
        )
    filesystem.mark_complete(spark, folder)


def write_part(df: DataFrame, version_path: str, part: str = DEFAULT_PART) -> DataFrame:
    """Write one Parquet table to a version folder and return a DataFrame that reads it back."""
    df.write.options(**_PARQUET_OPTIONS).parquet(f"{version_path}/{part}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{version_path}/{part}")


def write_tables(
    tables: Mapping[str, DataFrame], path: str, carried: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Atomically replace the data at ``path``, keeping the ``carried`` paths, and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, path, carried) as version_path:
        written_dfs = parallel_map(
            spark, lambda name: write_part(tables[name], version_path, name), tables
        )
    return dict(zip(tables, written_dfs))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically replace the Parquet table at ``path`` and return a DataFrame that reads it back."""
    return write_tables({DEFAULT_PART: df}, path)[DEFAULT_PART]


def resolve_table_path(spark: SparkSession, path: str, part: str = DEFAULT_PART) -> str:
    """Return the table's folder in the current version, or ``path`` itself if the table is unversioned."""
    return (
        f"{require_version(spark, path)}/{part}"
        if _list_version_names(spark, path)
        else path
    )


def read_table(
    spark: SparkSession, path: str, schema: str | None = None, part: str = DEFAULT_PART
) -> DataFrame:
    """Read a versioned table written by this module, or any plain Parquet file or folder."""
    resolved_path = resolve_table_path(spark, path, part)
    if part == DEFAULT_PART and resolved_path != path:
        return read_data_paths(
            spark, list_data_paths(spark, resolved_path.rpartition("/")[0]), schema
        )
    return read_data_paths(spark, [resolved_path], schema)


def read_data_paths(
    spark: SparkSession, data_paths: Sequence[str], schema: str | None
) -> DataFrame:
    if schema is None:
        return spark.read.parquet(*data_paths)
    return (
        spark.read.schema(schema).parquet(*data_paths)
        if data_paths
        else create_small_df(spark, [], schema)
    )


def load_or_build(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path`` if it has a committed version; otherwise build and write it."""
    return (
        read_table(spark, path)
        if current_version(spark, path)
        else write_table(build(), path)
    )
