"""Row numbers, running totals and lag values for tables and groups of any size.

A window function would send an entire table or group to one task. These operators instead range-partition the rows,
process each partition independently, and collect only one aggregate per partition.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import ColumnOrName
from tradelens.operators.joins import skew_join
from tradelens.sources.scratch import checkpoint_rows

# monotonically_increasing_id() stores the position within a partition in its low bits and the partition ID above them.
_POSITION_BITS = 33

# Spark numbers its output files with five digits, so beyond this many partitions the names would not sort in order.
_MOST_RANGES = 100_000


def _repartition_by_range(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
        > _MOST_RANGES
    ):
        return df.repartitionByRange(_MOST_RANGES, *order_by)
    return df.repartitionByRange(*order_by)


def _with_partition_position(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's partition ID (``_range``) and ``_position`` in it, checkpointed to be stable on executor loss."""
    sorted_df = _repartition_by_range(df, order_by).sortWithinPartitions(*order_by)
    return checkpoint_rows(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    ).withColumns(
        {
            "_range": F.shiftright("_place", _POSITION_BITS).cast("int"),
            "_position": F.col("_place").bitwiseAND((1 << _POSITION_BITS) - 1),
        }
    )


def _partition_offset(indexed_df: DataFrame, measure: ColumnOrName) -> Column:
    """Return the sum of ``measure`` over all partitions that precede the row's partition."""
    partition_sums = dict(indexed_df.groupBy("_range").agg(F.sum(measure)).collect())
    offsets = accumulate(
        (
            partition_sums.get(index, 0)
            for index in range(max(partition_sums, default=0))
        ),
        initial=0,
    )
    return F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col("_range")
    ]


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, start: int = 1
) -> DataFrame:
    """Prepend a row number column that counts from ``start`` in the given order. The result is sorted by it.

    Rows that tie on all ``order_by`` columns share a partition. If many ties are possible, end ``order_by`` with a
    tiebreaker column.
    """
    indexed_df = _with_partition_position(df, order_by)
    return indexed_df.select(
        (_partition_offset(indexed_df, F.lit(1)) + F.col("_position") + start).alias(
            name
        ),
        *df.columns,
    )


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Prepend a zero-based row number within each group. Keys must not be null."""
    numbered_df = with_row_number(df, [*keys, *order_by], name)
    offsets_df = numbered_df.groupBy(*keys).agg(F.min(name).alias("_first"))
    return (
        skew_join(numbered_df, offsets_df, keys)
        .withColumn(name, F.col(name) - F.col("_first"))
        .drop("_first")
    )


def running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], totals: Mapping[str, str]
) -> DataFrame:
    """Add cumulative sums that include the current row. ``totals`` maps output names to non-null integer columns."""
    indexed_df = _with_partition_position(df, order_by)
    window = (
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = [
        (_partition_offset(indexed_df, measure) + F.sum(measure).over(window)).alias(
            name
        )
        for name, measure in totals.items()
    ]
    return indexed_df.select(*df.columns, *sums)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    column: str,
    name: str,
) -> DataFrame:
    """Add the previous row's value of ``column``, or null for a group's first row. Keys must not be null."""
    numbered_df = with_row_number(df, [*keys, *order_by], "_row")
    lagged_df = numbered_df.select(
        (F.col("_row") + 1).alias("_row"), *keys, F.col(column).alias(name)
    )
    return numbered_df.join(lagged_df, ["_row", *keys], "left").select(
        *df.columns, name
    )
