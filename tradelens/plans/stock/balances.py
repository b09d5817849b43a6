"""Stock balances, computed as purchases minus sales.

Purchases are recorded in outer packs and sales in units. :func:`overstocked_items` and :func:`stock_balance`
compare the two as recorded; every other job here converts packs to units first.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.amounts import sum_or_zero
from tradelens.functions.dates import month_start
from tradelens.plans.common import (
    get_group_members,
    filter_catalogue_items,
    get_purchase_lines_for_year,
    get_sold_lines_for_years,
    sold_lines,
)
from tradelens.sources.extract import Extract
from tradelens.sources.warehouse import Warehouse


def _outers_to_units(outers_column: str) -> Column:
    return F.col(outers_column).cast("bigint") * F.col("quantity_per_outer")


def _aggregate_item_flows(
    sales: DataFrame, purchases: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate ``units_sold`` and ``outers_purchased`` per item in one shuffle. A total with no lines is null."""
    keys = ["stock_item_id", *extra_keys]
    all_lines = sales.select(*keys, "quantity").unionByName(
        purchases.select(*keys, "ordered_outers"), allowMissingColumns=True
    )
    return all_lines.groupBy(*keys).agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("ordered_outers").alias("outers_purchased"),
    )


def _with_units_purchased(flows: DataFrame, extract: Extract) -> DataFrame:
    """Filter the flows to catalogue items, add ``units_purchased``, and fill null unit totals with 0."""
    pack_sizes = extract["stock_items"].select("stock_item_id", "quantity_per_outer")
    converted = flows.join(pack_sizes, "stock_item_id").withColumn(
        "units_purchased", _outers_to_units("outers_purchased")
    )
    return converted.fillna(0, ["units_sold", "units_purchased"])


def overstocked_items(
    spark: SparkSession, source_dir: str, *, year: int = 2015
) -> DataFrame:
    """Return items with both sales and purchases in ``year`` where packs purchased exceed units sold."""
    extract = Extract(spark, source_dir)
    flows = _aggregate_item_flows(
        get_sold_lines_for_years(extract, year),
        get_purchase_lines_for_year(extract, year),
    )
    overstocked = filter_catalogue_items(
        flows.filter(F.col("units_sold") < F.col("outers_purchased")), extract
    )
    return overstocked.withColumnsRenamed(
        {"units_sold": "sold_quantity", "outers_purchased": "purchased_quantity"}
    )


def overstocked_items_in_units(
    spark: SparkSession, source_dir: str, *, year: int = 2015
) -> DataFrame:
    """Return items with more units purchased than sold in ``year``, including items with no sales."""
    extract = Extract(spark, source_dir)
    flows = _with_units_purchased(
        _aggregate_item_flows(
            get_sold_lines_for_years(extract, year),
            get_purchase_lines_for_year(extract, year),
        ),
        extract,
    )
    surplus = F.col("units_purchased") - F.col("units_sold")
    return flows.filter(surplus > 0).select(
        "stock_item_id", "units_sold", "units_purchased", surplus.alias("surplus_units")
    )


def stock_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units sold, packs purchased and their difference for each stock group with both sales and purchases."""
    extract = Extract(spark, source_dir)
    flows = _aggregate_item_flows(
        extract["order_lines"], extract["purchase_order_lines"]
    )
    return (
        get_group_members(extract, "stock_group_id")
        .join(flows, "stock_item_id")
        .groupBy("stock_group_id")
        .agg(
            F.sum("units_sold").alias("sold"),
            F.sum("outers_purchased").alias("purchased"),
        )
        .dropna(subset=["sold", "purchased"])
        .withColumn("remaining_stock", F.col("purchased") - F.col("sold"))
    )


def stock_balance_in_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units sold, purchased and remaining for every stock group."""
    extract = Extract(spark, source_dir)
    flows = _aggregate_item_flows(
        extract["order_lines"], extract["purchase_order_lines"]
    )
    return (
        get_group_members(extract, "stock_group_id", "quantity_per_outer")
        .join(flows, "stock_item_id", "left")
        .groupBy("stock_group_id")
        .agg(
            sum_or_zero("units_sold").alias("units_sold"),
            sum_or_zero(_outers_to_units("outers_purchased")).alias("units_purchased"),
        )
        .withColumn("remaining_units", F.col("units_purchased") - F.col("units_sold"))
    )


def monthly_stock_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units purchased, units sold and closing stock per item and month, from an opening balance of zero."""
    extract = Extract(spark, source_dir)
    sales, purchases = (
        lines.withColumn("month_start", month_start("order_date"))
        for lines in (sold_lines(extract), extract["purchase_order_lines"])
    )
    running_window = (
        Window.partitionBy("stock_item_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    closing_units = F.sum(F.col("units_purchased") - F.col("units_sold")).over(
        running_window
    )
    return _with_units_purchased(
        _aggregate_item_flows(sales, purchases, "month_start"), extract
    ).select(
        "stock_item_id",
        "month_start",
        "units_purchased",
        "units_sold",
        closing_units.alias("closing_units"),
    )


def _build_movements(
    lines: DataFrame,
    movement_type: str,
    source_id_column: str,
    company_id_column: str,
    units: Column,
) -> DataFrame:
    return lines.select(
        F.col("order_date").alias("movement_date"),
        "stock_item_id",
        F.lit(movement_type).alias("movement_type"),
        F.col(source_id_column).alias("source_id"),
        F.col(company_id_column).alias("company_id"),
        units.alias("units"),
    )


def stock_movement_ledger(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``stock_ledger`` table with one signed movement, in units, per purchase line and sales line."""
    extract = Extract(spark, source_dir)
    pack_sizes = extract["stock_items"].select("stock_item_id", "quantity_per_outer")
    purchases = extract["purchase_order_lines"].join(pack_sizes, "stock_item_id")
    sales = filter_catalogue_items(sold_lines(extract), extract)
    incoming = _build_movements(
        purchases,
        "purchase",
        "purchase_order_id",
        "supplier_id",
        _outers_to_units("ordered_outers"),
    )
    outgoing = _build_movements(
        sales, "sale", "order_id", "customer_id", -F.col("quantity").cast("bigint")
    )
    return (
        Warehouse(spark, warehouse_dir)
        .save("stock_ledger", incoming.union(outgoing))
        .read()
    )
