"""Items and sales by country of manufacture, read from each item's JSON custom fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import sum_or_zero
from tradelens.functions.text import equals_any
from tradelens.operators.grouping import group_by_normalized
from tradelens.plans.common import origin, get_sold_lines_for_years, sum_units_by_item
from tradelens.sources.extract import Extract
from tradelens.sources.literals import create_literal_df


def _aggregate_by_origin(
    extract: Extract, item_metrics_df: DataFrame, how: str, agg_expr: Column
) -> DataFrame:
    """Aggregate item-level metrics by country of origin, ignoring case and padding in country names."""
    items_df = extract["stock_items"].select("stock_item_id", origin().alias("country"))
    return group_by_normalized(
        items_df.join(item_metrics_df, "stock_item_id", how), "country", agg_expr
    )


def items_by_origin(
    spark: SparkSession, source_dir: str, *, country: str = "China"
) -> DataFrame:
    """Return the items whose custom fields specify the given country of manufacture."""
    items_df = Extract(spark, source_dir)["stock_items"]
    return items_df.filter(equals_any(origin(), country)).select(
        "stock_item_id", "stock_item_name"
    )


def order_lines_by_origin(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = 2015,
    placeholder_country: str = "USA"
) -> DataFrame:
    """Count the order lines in ``year`` by origin and append a zero-count row for ``placeholder_country``.

    The row is appended even if that country has sales. :func:`units_by_origin` needs no placeholder row.
    """
    extract = Extract(spark, source_dir)
    item_counts_df = (
        get_sold_lines_for_years(extract, year).groupBy("stock_item_id").count()
    )
    origin_counts_df = _aggregate_by_origin(
        extract, item_counts_df, "inner", F.sum("count").alias("line_count")
    )
    return origin_counts_df.union(
        create_literal_df(spark, [(placeholder_country, 0)], origin_counts_df.schema)
    )


def units_by_origin(
    spark: SparkSession, source_dir: str, *, year: int = 2015
) -> DataFrame:
    """Sum the units sold in ``year`` for every origin in the catalogue, with 0 for origins without sales."""
    extract = Extract(spark, source_dir)
    item_units_df = sum_units_by_item(get_sold_lines_for_years(extract, year))
    return _aggregate_by_origin(
        extract, item_units_df, "left", sum_or_zero("units_sold").alias("units_sold")
    )
