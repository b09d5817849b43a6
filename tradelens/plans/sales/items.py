"""Sales and purchase quantities by item, and items with no sales in given states."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelens.functions.dates import in_years
from tradelens.functions.text import equals_any, unpadded_length
from tradelens.operators.grouping import distinct_normalized
from tradelens.operators.history import get_current_versions
from tradelens.operators.joins import where_in
from tradelens.plans.common import (
    get_customers,
    prefilter_table,
    sum_outers_by_item,
    get_purchase_lines_for_year,
    get_sold_lines_for_years,
    sold_lines,
    sum_units_by_item,
)
from tradelens.sources.extract import Extract
from tradelens.sources.views import create_temp_view

_CREATE_ITEM_SALES_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION item_sales(first_day DATE, last_day DATE)
    RETURNS TABLE (stock_item_id BIGINT, units_sold BIGINT, net_amount DECIMAL(38, 2))
    RETURN SELECT stock_item_id, sum(quantity), sum(quantity * unit_price)
           FROM sold_lines
           WHERE order_date BETWEEN first_day AND last_day
           GROUP BY stock_item_id
"""


def _join_item_names(extract: Extract, totals_df: DataFrame) -> DataFrame:
    joined_df = totals_df.toDF("stock_item_id", "total_quantity").join(
        extract["stock_items"], "stock_item_id"
    )
    return joined_df.select("stock_item_id", "stock_item_name", "total_quantity")


def sold_by_item(
    spark: SparkSession, source_dir: str, *, year: int = 2013
) -> DataFrame:
    """Return the units of each item ordered by customers in ``year``, net of returns."""
    extract = Extract(spark, source_dir)
    return _join_item_names(
        extract, sum_units_by_item(get_sold_lines_for_years(extract, year))
    )


def purchased_by_item(
    spark: SparkSession, source_dir: str, *, year: int = 2013
) -> DataFrame:
    """Return the outer packs of each item purchased from suppliers in ``year``."""
    extract = Extract(spark, source_dir)
    return _join_item_names(
        extract, sum_outers_by_item(get_purchase_lines_for_year(extract, year))
    )


def item_sales_between(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2016, 1, 1),
    last_day: date = date(2016, 12, 31)
) -> DataFrame:
    """Register the SQL table function ``item_sales(first_day, last_day)`` and query it for the given date range."""
    create_temp_view(sold_lines(Extract(spark, source_dir)), "sold_lines")
    spark.sql(_CREATE_ITEM_SALES_SQL)
    return spark.sql("SELECT * FROM item_sales(?, ?)", args=[first_day, last_day])


def _get_described_item_names(
    extract: Extract, table_name: str, min_length: int
) -> DataFrame:
    lines_df = extract[table_name].filter(unpadded_length("description") >= min_length)
    item_ids_df = lines_df.select("stock_item_id").distinct()
    return distinct_normalized(
        extract["stock_items"]
        .join(item_ids_df, "stock_item_id")
        .select("stock_item_name")
    )


def long_purchase_descriptions(
    spark: SparkSession, source_dir: str, *, min_length: int = 10
) -> DataFrame:
    """Return the names of items with a purchase line description of at least ``min_length`` characters."""
    return _get_described_item_names(
        Extract(spark, source_dir), "purchase_order_lines", min_length
    )


def long_sales_descriptions(
    spark: SparkSession, source_dir: str, *, min_length: int = 10
) -> DataFrame:
    """Return the names of items with an order line description of at least ``min_length`` characters."""
    return _get_described_item_names(
        Extract(spark, source_dir), "order_lines", min_length
    )


def items_not_sold_in_states(
    spark: SparkSession,
    source_dir: str,
    *,
    year: int = 2014,
    states: Sequence[str] = ("Alabama", "Georgia")
) -> DataFrame:
    """Return the items not invoiced in ``year`` to any customer whose delivery city is in one of ``states``."""
    extract = Extract(spark, source_dir)
    cities_df = get_current_versions(extract["city_versions"]).filter(
        equals_any("state_province_name", *states)
    )
    state_customers_df = where_in(
        get_customers(extract), "delivery_city_id", cities_df.select("city_id")
    )
    invoices_df = extract["invoices"].filter(in_years("invoice_date", year))
    state_invoices_df = invoices_df.join(state_customers_df, "customer_id", "left_semi")
    lines_df = prefilter_table(extract, "invoice_lines", invoices_df, "invoice_id")
    state_lines_df = lines_df.join(state_invoices_df, "invoice_id", "left_semi")
    unsold_df = extract["stock_items"].join(
        state_lines_df.select("stock_item_id").distinct(), "stock_item_id", "left_anti"
    )
    return unsold_df.select("stock_item_id", "stock_item_name")
