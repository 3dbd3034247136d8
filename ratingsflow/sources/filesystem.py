"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match ``pattern``, or an empty list if the folder does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a folder's commit marker. It is always written last, and readers ignore the folder until it exists."""
    fs, marker_path = get_fs_and_path(spark, f"{folder}/{_COMPLETE}")
    fs.create(marker_path, False).close()


def list_committed_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the committed subfolders that match ``pattern``."""
    return sorted(
        marker.split("/")[-2]
        for marker in glob(spark, folder, f"{pattern}/{_COMPLETE}")
    )


def write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    stream.write(bytearray("".join(f"{line}\n" for line in lines).encode()))
    stream.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Return the lines of a small file, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode().splitlines()
    finally:
        stream.close()
