"""Temporary view helpers. Views are not materialized, so filters are still pushed down to the source files."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame


def create_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a uniquely named temporary view and drop it on exit. DataFrames built from it remain usable."""
    name = f"{purpose}_{uuid4().hex}"
    try:
        yield create_temp_view(rows, name)
    finally:
        rows.sparkSession.catalog.dropTempView(name)
