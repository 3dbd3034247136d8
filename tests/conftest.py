import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ratingsflow import settings
from tests.odd_rows import write_with_edge_case_rows
from tests.raw_files import write_raw_files

# Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.executorEnv.PYTHONPATH", str(Path(settings.__file__).parents[1]))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def get_sample_tables_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd_tables"))
    write_with_edge_case_rows(small_tables, folder)
    return folder


@pytest.fixture(scope="session")
def raw_folder(small_tables, tmp_path_factory):
    return write_raw_files(small_tables, tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides Spark settings or the library's limits."""

    @contextmanager
    def override_conf(overrides):
        keys = [
            key.key if isinstance(key, settings.ConfigLimit) else key
            for key in overrides
        ]
        original_values = [spark.conf.get(key, None) for key in keys]
        for key, value in zip(keys, overrides.values()):
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key, value in zip(keys, original_values):
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf
