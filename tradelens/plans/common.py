"""Business definitions shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.amounts import net_amount
from tradelens.functions.dates import days_between, in_years
from tradelens.functions.json import json_value
from tradelens.operators.history import get_current_versions
from tradelens.operators.joins import skew_join, filter_by_key_ranges
from tradelens.sources.extract import Extract

_TOTAL_COLUMNS = ("order_id", "order_date", "order_total", "customer_id")


def get_customers(extract: Extract) -> DataFrame:
    """Return the companies, with columns renamed to match orders and invoices."""
    return extract["companies"].withColumnsRenamed(
        {"company_id": "customer_id", "company_name": "customer_name"}
    )


def customer_states(extract: Extract) -> DataFrame:
    """Return each customer's ``state_province_id`` from the current version of its delivery city.

    A city should have one current version. If it has several, all are included and ``versions`` holds their count.
    Jobs use it as a weight instead of duplicating rows.
    """
    cities_df = get_current_versions(extract["city_versions"]).withColumnRenamed(
        "city_id", "delivery_city_id"
    )
    states_df = cities_df.groupBy("delivery_city_id", "state_province_id").agg(
        F.count("*").alias("versions")
    )
    customer_states_df = skew_join(
        get_customers(extract), states_df, "delivery_city_id"
    )
    return customer_states_df.select("customer_id", "state_province_id", "versions")


def order_year() -> Column:
    """Return the year of ``order_date``."""
    return F.year("order_date").alias("order_year")


def prefilter_table(
    extract: Extract, table: str, selected_df: DataFrame, key: str
) -> DataFrame:
    """Read a table, pruning most rows that cannot match the selected orders or invoices.

    Lines have no date column, so a report on one day or year would shuffle the lines of all years. IDs are assigned
    in order of entry, so filtering on the period's ID ranges removes nearly all other lines before the shuffle.
    """
    return filter_by_key_ranges(extract[table], selected_df, key)


def sold_lines(extract: Extract, order_filter: Column | None = None) -> DataFrame:
    """Join order lines to their sales orders, optionally filtering the orders."""
    if order_filter is None:
        return extract["order_lines"].join(extract["sales_orders"], "order_id")
    orders_df = extract["sales_orders"].filter(order_filter)
    return prefilter_table(extract, "order_lines", orders_df, "order_id").join(
        orders_df, "order_id"
    )


def get_sold_lines_for_years(
    extract: Extract, first_year: int, last_year: int | None = None
) -> DataFrame:
    """Return :func:`sold_lines` for orders dated in a year or range of years."""
    return sold_lines(extract, in_years("order_date", first_year, last_year))


def get_purchase_lines_for_year(extract: Extract, year: int) -> DataFrame:
    """Return the purchase order lines dated in the given year."""
    return extract["purchase_order_lines"].filter(in_years("order_date", year))


def sum_units_by_item(lines_df: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute ``units_sold`` per item. Aggregating before joining on the item avoids skew from best sellers."""
    return lines_df.groupBy("stock_item_id", *extra_keys).agg(
        F.sum("quantity").alias("units_sold")
    )


def sum_outers_by_item(purchases_df: DataFrame) -> DataFrame:
    """``outers_purchased`` per item. An outer is a pack of the item's ``quantity_per_outer`` units."""
    return purchases_df.groupBy("stock_item_id").agg(
        F.sum("ordered_outers").alias("outers_purchased")
    )


def filter_catalogue_items(df: DataFrame, extract: Extract) -> DataFrame:
    """Keep rows whose ``stock_item_id`` exists in the item catalogue."""
    return df.join(extract["stock_items"], "stock_item_id", "left_semi")


def get_group_members(
    extract: Extract, group_column: str, *item_columns: str
) -> DataFrame:
    """Build the item-group bridge table: one row per item and distinct ``stock_group_id`` or ``stock_group_name``."""
    groups = F.array_distinct(F.col("stock_groups")[group_column])
    bridge_df = extract["stock_items"].select(
        "stock_item_id", *item_columns, F.explode(groups).alias(group_column)
    )
    return bridge_df.filter(F.col(group_column).isNotNull())


def origin() -> Column:
    """Extract an item's country of manufacture from its custom fields, without normalizing it."""
    return json_value("custom_fields", "$.CountryOfManufacture")


def order_totals(extract: Extract) -> DataFrame:
    """Return ``order_id``, ``order_date``, ``order_total`` and ``customer_id`` for all sales orders that have lines.

    Lines without a price are skipped, and the total is null if no line has one.
    """
    totals_df = (
        extract["order_lines"]
        .groupBy("order_id")
        .agg(F.sum(net_amount()).alias("order_total"))
    )
    return totals_df.join(extract["sales_orders"], "order_id").select(*_TOTAL_COLUMNS)


def compute_totals_join_first(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Compute :func:`order_totals`, joining first so that lines of filtered-out orders are not aggregated."""
    lines_by_order = skew_join(lines_df, orders_df, "order_id").groupBy(
        "order_id", "order_date", "customer_id"
    )
    return lines_by_order.agg(F.sum(net_amount()).alias("order_total")).select(
        *_TOTAL_COLUMNS
    )


def compute_totals_for_orders(extract: Extract, orders_df: DataFrame) -> DataFrame:
    """Compute :func:`order_totals` for the given orders only."""
    return compute_totals_join_first(
        prefilter_table(extract, "order_lines", orders_df, "order_id"), orders_df
    )


def deliveries(extract: Extract) -> DataFrame:
    """Return invoices that have a sales order, with the order's dates and ``days`` from order to confirmed delivery.

    ``customer_id`` is the billed company, which may differ from the one that placed the order.
    """
    orders_df = extract["sales_orders"].select(
        "order_id", "order_date", "expected_delivery_date"
    )
    joined_df = extract["invoices"].join(orders_df, "order_id")
    return joined_df.withColumn(
        "days", days_between("order_date", "confirmed_delivery_time")
    )
