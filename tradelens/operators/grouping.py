"""Grouping, ranking and pivoting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.columns import ColumnOrName, as_column
from tradelens.functions.text import normalize_text


def _normalize_columns(df: DataFrame) -> list[Column]:
    return [
        normalize_text(name) if data_type == "string" else F.col(name)
        for name, data_type in df.dtypes
    ]


def distinct_normalized(df: DataFrame) -> DataFrame:
    """Deduplicate rows, ignoring case and trailing spaces. Keeps the duplicate that sorts first by code point."""
    min_row = F.min(F.struct(*df.columns)).alias("_row")
    return df.groupBy(*_normalize_columns(df)).agg(min_row).select("_row.*")


def group_by_normalized(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by a string column, ignoring case and trailing spaces. Each group keeps its minimum original key."""
    return (
        df.groupBy(normalize_text(key).alias("_folded"))
        .agg(F.min(key).alias(key), *aggregates)
        .drop("_folded")
    )


def except_normalized(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the :func:`distinct_normalized` rows not in ``other_df``, using one shuffle. Nulls compare equal."""
    combined_df = df.withColumn("_other", F.lit(False)).union(
        other_df.withColumn("_other", F.lit(True))
    )
    grouped_df = combined_df.groupBy(*_normalize_columns(df)).agg(
        F.min(F.struct(*df.columns)).alias("_row"), F.bool_or("_other").alias("_other")
    )
    return grouped_df.filter(~F.col("_other")).select("_row.*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    places: int = 1,
    rank_column: str = "rank",
) -> DataFrame:
    """Return each group's rows with a rank of at most ``places``. Ties share a rank and leave a gap after it.

    Spark applies the rank limit before the shuffle as well, which reduces the data shuffled for large groups.
    """
    ranked_df = df.withColumn(
        rank_column, F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_column) <= places)


def top_n_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), *df.columns
    )


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    labels: Mapping[int | str, str],
    measure: ColumnOrName,
) -> DataFrame:
    """Pivot on ``column``, summing the measure into one column per value in ``labels``, named by its label.

    Unlisted values get no column, and cells with no rows are null. Uses conditional sums because they need a single
    aggregation, whereas ``pivot`` plans two.
    """
    pivot_column, measure = F.col(column), as_column(measure)
    aggregates = [
        F.sum(F.when(pivot_column == value, measure)).alias(label)
        for value, label in labels.items()
    ]
    return df.groupBy(*keys).agg(*aggregates)
