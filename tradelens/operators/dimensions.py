"""Lookups from business ids to the warehouse's surrogate keys.

All four dimensions share one key table. Each row belongs to the dimension whose business id column is non-null.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.history import get_current_versions, build_daily_timeline
from tradelens.operators.joins import skew_join

BUSINESS_ID_COLUMNS = {
    "city": "city_id",
    "customer": "customer_id",
    "employee": "employee_id",
    "stock_item": "stock_item_id",
}


@dataclass(frozen=True)
class DimensionRole:
    """A role that a dimension plays in a fact table, with its business id column and output surrogate key column."""

    dimension: str
    id_column: str
    key_column: str
    required: bool = True

    @property
    def count_column(self) -> str:
        """The name of the column that :func:`with_version_counts` adds for this role."""
        return f"{self.key_column}_count"


def unpivot_dimension_keys(dimension_keys: DataFrame) -> DataFrame:
    """Unpivot the key table to long format, with ``dimension_name`` and ``business_id`` columns."""
    id_columns = [
        F.col(column).alias(dimension)
        for dimension, column in BUSINESS_ID_COLUMNS.items()
    ]
    members = dimension_keys.unpivot(
        ["dimension_key", "valid_from", "valid_to"],
        id_columns,
        "dimension_name",
        "business_id",
    )
    return members.filter(F.col("business_id").isNotNull())


def get_role_keys(dimension_keys: DataFrame, role: DimensionRole) -> DataFrame:
    """Return the business id and key of every version in the role's dimension, aliased to the role's column names."""
    business_id = F.col(BUSINESS_ID_COLUMNS[role.dimension])
    return dimension_keys.filter(business_id.isNotNull()).select(
        business_id.alias(role.id_column), F.col("dimension_key").alias(role.key_column)
    )


def with_keys(
    facts: DataFrame, dimension_keys: DataFrame, *roles: DimensionRole
) -> DataFrame:
    """Look up surrogate keys, ignoring validity periods.

    Each fact fans out to one row per matching version. Facts with no match for a required role are dropped.
    """
    for role in roles:
        how = "inner" if role.required else "left"
        facts = skew_join(
            facts, get_role_keys(dimension_keys, role), role.id_column, how
        )
    return facts


def with_version_counts(
    facts: DataFrame, dimension_keys: DataFrame, *roles: DimensionRole
) -> DataFrame:
    """Add the number of keys that :func:`with_keys` would match for each role, or null if there are none."""
    for role in roles:
        counts = (
            get_role_keys(dimension_keys, role)
            .groupBy(role.id_column)
            .agg(F.count("*").alias(role.count_column))
        )
        facts = skew_join(facts, counts, role.id_column, "left")
    return facts


def with_current_keys(
    facts: DataFrame, dimension_keys: DataFrame, *roles: DimensionRole
) -> DataFrame:
    """Add the highest key among each member's current versions, or null. No rows are dropped or duplicated."""
    for role in roles:
        current_keys = get_role_keys(get_current_versions(dimension_keys), role)
        max_keys = current_keys.groupBy(role.id_column).agg(
            F.max(role.key_column).alias(role.key_column)
        )
        facts = skew_join(facts, max_keys, role.id_column, "left")
    return facts


def key_timeline(dimension_keys: DataFrame) -> DataFrame:
    """Build the daily timeline of effective keys for every dimension member, for use by :func:`with_keys_as_of`."""
    return build_daily_timeline(
        unpivot_dimension_keys(dimension_keys),
        ["dimension_name", "business_id"],
        "dimension_key",
    )


def with_keys_as_of(
    facts: DataFrame, timeline: DataFrame, date_column: str, *roles: DimensionRole
) -> DataFrame:
    """Add the key effective as of each row's ``date_column``, or null. No rows are dropped or duplicated."""
    for role in roles:
        intervals = timeline.filter(F.col("dimension_name") == role.dimension).select(
            "business_id",
            "first_day",
            "end_day",
            F.col("dimension_key").alias(role.key_column),
        )
        join_condition = (
            (F.col(role.id_column) == F.col("business_id"))
            & (F.col("first_day") <= F.col(date_column))
            & (F.col(date_column) < F.col("end_day"))
        )
        facts = facts.join(intervals, join_condition, "left").select(
            *facts.columns, role.key_column
        )
    return facts
