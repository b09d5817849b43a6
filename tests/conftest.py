"""Shared test fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.extracts import write_extract
from tests.odd_rows import EDGE_CASE_ROWS
from tradelens.session import build_session
from tradelens.sources.extract import Extract
from tradelens.sources.warehouse import Warehouse

SHORT_RUN_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession, using a time zone with daylight saving time to expose time zone dependencies."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(SHORT_RUN_JVM_OPTIONS),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample extracts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest sample extract with edge-case rows appended."""
    return write_extract(
        tmp_path_factory.mktemp("odd"), base=data_dir / "sf0.001", **EDGE_CASE_ROWS
    )


@pytest.fixture
def extract_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Extract]:
    """Return a factory that builds an extract from the given rows per table. Omitted tables are empty."""
    return lambda **tables: Extract(
        spark, write_extract(tmp_path_factory.mktemp("extract"), **tables)
    )


@pytest.fixture
def run(
    spark: SparkSession, extract_of: Callable[..., Extract]
) -> Callable[..., DataFrame]:
    """Return a function that runs a job on an extract built from the given rows per table."""
    return lambda job, **tables: job(spark, extract_of(**tables).folder)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
