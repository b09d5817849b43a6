"""Join helpers that plan as equi-joins with splittable partitions, regardless of input size and skew."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import ColumnOrName, quoted

# Keys are bucketed into log-scale bands of this relative width, giving at most 22,400 bands over the bigint range.
_BAND_WIDTH = 1 / 256
_MOST_RANGES = 24

_MAX_BROADCAST_IDS = 2_000_000
_ROUTE = "_route"


def _coerced_key_sql(left_df: DataFrame, right_df: DataFrame, key: str) -> str:
    """Return SQL for the join key in the common type of both sides. An int and an equal bigint hash differently."""
    if left_df.schema[key].dataType == right_df.schema[key].dataType:
        return quoted(key)
    ((_, common_type),) = left_df.select(key).union(right_df.select(key)).dtypes
    return f"CAST({quoted(key)} AS {common_type})"


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table in a way that lets Spark split hot keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup that was just grouped or joined on the same key
    needs no shuffle, so all rows for a hot key would go to one task. Adding the key's hash as a join key satisfies
    both conditions. A small lookup is still broadcast. ``how`` is inner, left, left_semi or left_anti.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.expr(
        f"hash({', '.join(_coerced_key_sql(df, lookup_df, key) for key in join_keys)})"
    )
    joined_df = df.withColumn(_ROUTE, key_hash).join(
        lookup_df.withColumn(_ROUTE, key_hash), [*join_keys, _ROUTE], how
    )
    columns = dict.fromkeys([*df.columns, *joined_df.columns])
    return joined_df.selectExpr(*[quoted(name) for name in columns if name != _ROUTE])


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which shuffles both sides, for a DataFrame whose size Spark misestimates.

    Spark estimates a join's size as the product of its inputs, so it would broadcast the order lines rather than
    orders joined to their customers. It also estimates rendered text at the size of its compressed source.
    """
    return df.hint("merge")


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Count a materialized integer column and broadcast it if it fits in 16 MB. Otherwise joins shuffle."""
    return F.broadcast(ids_df) if ids_df.count() <= _MAX_BROADCAST_IDS else ids_df


def where_in(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Keep rows whose value is in the single column of ``values_df``. Both sides may contain duplicates."""
    return skew_join(df, values_df.toDF(column).distinct(), column, "left_semi")


def where_absent(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Keep rows whose value is null or not in the single column of ``values_df``."""
    return skew_join(df, values_df.toDF(column).distinct(), column, "left_anti")


def compute_key_ranges(df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Compute a few inclusive ranges that cover all values of an integer column and exclude its widest gaps."""
    value = F.col(key).cast("double")
    band = F.floor(F.signum(value) * F.log1p(F.abs(value)) / _BAND_WIDTH)
    bands = sorted(
        row[1:]
        for row in df.select(key)
        .dropna()
        .groupBy(band)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    if not bands:
        return []
    gaps = [
        (lower, upper)
        for (_, lower), (upper, _) in pairwise(bands)
        if upper - lower > 1 + abs(lower) * _BAND_WIDTH
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MOST_RANGES - 1]
    bounds = sorted(
        [bands[0][0], *(bound for gap in widest_gaps for bound in gap), bands[-1][1]]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def filter_by_key_ranges(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a join input to the key ranges of ``other_df`` (see :func:`compute_key_ranges`).

    The ranges are collected eagerly, because only literals are pushed down to the Parquet reader for file skipping.
    """
    predicates = [
        F.col(key).between(lower, upper)
        for lower, upper in compute_key_ranges(other_df, key)
    ]
    return df.filter(reduce(or_, predicates, F.lit(False)))


def has_rows(df: DataFrame) -> Column:
    """Return a scalar subquery that is true if the DataFrame is not empty."""
    return df.agg(F.count("*") > 0).scalar()


def where_not_in(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Filter with SQL ``NOT IN`` semantics: keep no rows if ``values_df`` has a null, and all rows if it is empty.

    Spark's built-in ``NOT IN`` broadcasts the values regardless of size. This version shuffles them when needed.
    """
    values_df = values_df.toDF(column)
    has_no_nulls = F.col(column).isNotNull() & ~has_rows(
        values_df.filter(F.col(column).isNull())
    )
    return where_absent(df, column, values_df).filter(
        has_no_nulls | ~has_rows(values_df)
    )


def join_any_key(
    df: DataFrame, candidates: Sequence[ColumnOrName], other_df: DataFrame, key: str
) -> DataFrame:
    """Inner join where ``other_df[key]`` equals any candidate column. Each matching pair of rows appears once.

    The equivalent ``OR`` condition would require a nested loop join.
    """
    exploded_df = df.withColumn(key, F.explode(F.array_distinct(F.array(*candidates))))
    return skew_join(exploded_df, other_df, key)


def cross_join_summary(
    df: DataFrame, summary_df: DataFrame, max_rows: int, *, outer: bool = False
) -> DataFrame:
    """Return the Cartesian product with a small summary, such as yearly totals, without planning a join.

    The summary is passed as a single array in a scalar subquery, and the query fails if it exceeds ``max_rows`` rows.
    With ``outer``, an empty summary preserves the input rows, with nulls in the summary columns.
    """
    entries = F.collect_list(F.struct(*summary_df.columns))
    limit_error = F.raise_error(f"The summary to repeat has more than {max_rows} rows")
    array_df = summary_df.limit(max_rows + 1).agg(
        F.when(F.count("*") <= max_rows, entries).otherwise(limit_error)
    )
    inline_fn = F.inline_outer if outer else F.inline
    return df.withColumn("_summary", array_df.scalar()).select(
        *df.columns, inline_fn("_summary")
    )
