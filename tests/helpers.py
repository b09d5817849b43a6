"""Helpers for comparing results, inspecting query plans, and simulating failures."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tests.extracts import run_duckdb_query
from tradelens.sources.warehouse import Warehouse
from tradelens.statements import get_job_sql

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class SimulatedCrash(RuntimeError):
    """Raised to simulate an application crash at a specific point."""


def crash(*arguments: object, **options: object) -> None:
    """Raise ``SimulatedCrash``. Accepts any arguments so it can replace any function."""
    raise SimulatedCrash


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def values(df: DataFrame) -> list:
    """Collect the first column as a list, preserving row order."""
    return [row[0] for row in df.collect()]


def get_expected_rows(job: Callable, extract_dir: str) -> Counter:
    """Run the job's reference SQL on an extract and return the rows as a multiset."""
    return to_multiset(run_duckdb_query(extract_dir, get_job_sql(job))[1])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final adaptive query execution (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def stored(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a warehouse table through the catalog."""
    return warehouse.spark.table(f"{warehouse.database}.{table}")


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Simulate a restart without a metastore: drop the catalog entries and reopen the warehouse from its files."""
    for object_type in ("VIEW", "TABLE"):
        for _, name, is_temporary in warehouse.spark.sql(
            f"SHOW {object_type}S IN {warehouse.database}"
        ).collect():
            if not is_temporary:
                warehouse.spark.sql(f"DROP {object_type} {warehouse.qualified(name)}")
    return Warehouse(warehouse.spark, warehouse.folder.url)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
