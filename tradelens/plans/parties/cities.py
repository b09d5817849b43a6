"""Point-in-time queries on city history, and incremental updates to a stored snapshot."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import history
from tradelens.operators.changes import replace_keys
from tradelens.operators.grouping import except_normalized
from tradelens.sources.extract import Extract
from tradelens.sources.warehouse import Table, Warehouse

YEAR_STARTS = tuple(datetime(year, 1, 1) for year in range(2013, 2018))


def cities_changed_since(
    spark: SparkSession, source_dir: str, *, moment: datetime = datetime(2015, 1, 1)
) -> DataFrame:
    """Return cities inserted or given a new version after ``moment``, excluding those since deleted."""
    versions = Extract(spark, source_dir)["city_versions"]
    columns = ["city_id", "city_name", "valid_from"]
    return except_normalized(
        history.get_current_versions(versions).select(*columns),
        history.as_of(versions, moment).select(*columns),
    )


def cities_as_of(
    spark: SparkSession, source_dir: str, *, moments: Sequence[datetime] = YEAR_STARTS
) -> DataFrame:
    """Return a snapshot of the city table as of each timestamp in ``moments``."""
    snapshots = history.get_snapshots_as_of(
        Extract(spark, source_dir)["city_versions"], moments
    )
    return snapshots.select(
        "as_of", "city_id", "city_name", "state_province_id", "valid_from"
    )


def _deduplicate_cities(versions: DataFrame) -> DataFrame:
    return history.get_latest_versions(
        versions, "city_id", ["valid_from", "city_name", "state_province_id"]
    ).drop("valid_from")


def city_changes(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Diff two snapshots of the city table. A name that differs only in case counts as an update."""
    old_snapshot = old_snapshot.withColumnsRenamed(
        {"city_name": "old_city_name", "state_province_id": "old_state_province_id"}
    )
    is_unchanged = (F.col("city_name") == F.col("old_city_name")) & (
        F.col("state_province_id") == F.col("old_state_province_id")
    )
    change_type = (
        F.when(F.col("old_city_name").isNull(), "insert")
        .when(F.col("city_name").isNull(), "delete")
        .when(is_unchanged, "unchanged")
        .otherwise("update")
    )
    return old_snapshot.join(new_snapshot, "city_id", "full").select(
        "city_id",
        change_type.alias("change_type"),
        "old_city_name",
        "city_name",
        "state_province_id",
    )


def apply_city_changes(snapshot: Table, changes: DataFrame) -> None:
    """Apply the inserts, updates and deletes from :func:`city_changes`. This operation is idempotent."""
    changed_rows = changes.filter(F.col("change_type") != "unchanged")
    replace_keys(
        snapshot,
        changed_rows.select("city_id"),
        changed_rows.filter(F.col("change_type") != "delete"),
    )


def city_change_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    taken_at: datetime = datetime(2015, 1, 1),
) -> DataFrame:
    """Save a city snapshot as of ``taken_at``, merge in later changes, and return each city's change."""
    versions = Extract(spark, source_dir)["city_versions"]
    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = warehouse.save(
        "city_snapshot", _deduplicate_cities(history.as_of(versions, taken_at))
    )
    current_cities = _deduplicate_cities(history.get_current_versions(versions))
    changes = warehouse.save(
        "city_changes", city_changes(snapshot.read(), current_cities)
    ).read()
    apply_city_changes(snapshot, changes)
    return changes.select("city_id", "change_type", "old_city_name").join(
        snapshot.read(), "city_id", "left"
    )
