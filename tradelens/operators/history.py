"""Queries on SCD Type 2 tables, where each row version is valid over ``[valid_from, valid_to)``."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.dates import ceil_to_date, timestamp_literal
from tradelens.sources.scratch import materialize_as_parquet

BEGINNING_OF_TIME = date.min
END_OF_TIME = date.max


def is_current() -> Column:
    """Check whether a version is current, indicated by a ``valid_to`` in the year 9999."""
    return F.col("valid_to").between(
        timestamp_literal(date(END_OF_TIME.year, 1, 1)), timestamp_literal(datetime.max)
    )


def _is_valid_at(timestamp: Column) -> Column:
    return (F.col("valid_from") <= timestamp) & (timestamp < F.col("valid_to"))


def get_current_versions(versions_df: DataFrame) -> DataFrame:
    """Return the current (open-ended) versions."""
    return versions_df.filter(is_current())


def as_of(versions_df: DataFrame, timestamp: date | datetime) -> DataFrame:
    """Return the versions valid at a timestamp. On the boundary between two versions, only the later one matches."""
    return versions_df.filter(_is_valid_at(timestamp_literal(timestamp)))


def get_snapshots_as_of(
    versions_df: DataFrame, timestamps: Sequence[date | datetime]
) -> DataFrame:
    """Return several point-in-time snapshots from a single scan, identified by the ``as_of`` column."""
    timestamp_array = F.array(
        *[timestamp_literal(timestamp) for timestamp in timestamps]
    )
    return versions_df.select(F.explode(timestamp_array).alias("as_of"), "*").filter(
        _is_valid_at(F.col("as_of"))
    )


def get_latest_versions(
    versions_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return each key with the ``order_by`` columns of its latest version, their lexicographic maximum."""
    return (
        versions_df.groupBy(key)
        .agg(F.max(F.struct(*order_by)).alias("_latest"))
        .select(key, "_latest.*")
    )


def _explode_block_sizes(max_size: Column) -> Column:
    """Generate one row per power of two up to ``max_size``, which must be positive."""
    exponents = F.sequence(F.lit(0), F.length(F.bin(max_size)) - 1)
    return F.explode(
        F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
    ).alias("_size")


def build_daily_timeline(
    versions_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Flatten versions into non-overlapping spans ``[first_day, end_day)``, each with its ``value_column`` value.

    Each day uses the version valid at the midnight that starts it. Overlaps are resolved by latest ``valid_from``,
    then largest value, so a join on the spans can never fan out.

    Version start and end dates split each key's timeline into numbered spans, at most one per calendar day. Versions
    are then joined to spans through aligned blocks of 1, 2, 4, ... spans, as in a segment tree: a version is assigned
    to the first and last block of each size that it covers, and a span looks up the blocks that contain it. The cost
    is ``O(n log n)`` regardless of overlap, and the work is partitioned by block.
    """
    date_bounds = [
        ceil_to_date(name).alias(name.removeprefix("valid"))
        for name in ("valid_from", "valid_to")
    ]
    ranges_df = versions_df.groupBy(*keys, *date_bounds).agg(
        F.max(F.struct("valid_from", value_column)).alias("_version")
    )
    ranges_df = materialize_as_parquet(
        ranges_df.filter(F.col("_from") < F.col("_to")), "version-ranges"
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    span_columns = {
        "end_day": F.lead("first_day").over(window),
        "_span": F.row_number().over(window) - 1,
        "_spans": F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        - 1,
    }
    boundaries_df = ranges_df.select(
        *keys, F.explode(F.array("_from", "_to")).alias("first_day")
    ).distinct()
    spans_df = materialize_as_parquet(boundaries_df.withColumns(span_columns), "spans")

    for bound, index in (("_from", "_first"), ("_to", "_end")):
        ranges_df = ranges_df.join(
            spans_df.select(*keys, "first_day", "_span").toDF(*keys, bound, index),
            [*keys, bound],
        )
    first_block = F.ceil(F.col("_first") / F.col("_size"))
    last_block = F.floor(F.col("_end") / F.col("_size")) - 1
    block_versions_df = (
        ranges_df.select("*", _explode_block_sizes(F.col("_end") - F.col("_first")))
        .filter(first_block <= last_block)
        .withColumn(
            "_block", F.explode(F.array_distinct(F.array(first_block, last_block)))
        )
        .groupBy(*keys, "_size", "_block")
        .agg(F.max("_version").alias("_version"))
    )
    return (
        spans_df.filter(F.col("end_day").isNotNull())
        .select("*", _explode_block_sizes(F.col("_spans")))
        .withColumn("_block", F.floor(F.col("_span") / F.col("_size")))
        .join(block_versions_df, [*keys, "_size", "_block"])
        .groupBy(*keys, "first_day", "end_day")
        .agg(F.max("_version")[value_column].alias(value_column))
    )
