"""Reports on catalogue items and purchases by supplier."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import integer_mean
from tradelens.functions.text import unpadded_length
from tradelens.operators.grouping import pivot_sum, top_n_per_group
from tradelens.plans.sales.pivots import YEARS
from tradelens.sources.extract import Extract


def _sum_outers_by_item_and_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    purchases_df = Extract(spark, source_dir)["purchase_order_lines"]
    return purchases_df.groupBy("stock_item_id", "supplier_id").agg(
        F.sum("ordered_outers").alias("outers_purchased")
    )


def item_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item with the name and phone number of its catalogue supplier."""
    extract = Extract(spark, source_dir)
    suppliers_df = extract["companies"].withColumnsRenamed(
        {"company_id": "supplier_id", "company_name": "supplier_name"}
    )
    joined_df = extract["stock_items"].join(suppliers_df, "supplier_id")
    return joined_df.select(
        "stock_item_id", "stock_item_name", "supplier_name", "phone_number"
    )


def supplier_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean lead time of each supplier's items, in whole days."""
    items_df = Extract(spark, source_dir)["stock_items"]
    return items_df.groupBy("supplier_id").agg(
        integer_mean("lead_time_days").alias("avg_lead_days")
    )


def main_supplier_of_each_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top supplier of each purchased item by outer packs ordered, including ties."""
    outers_df = _sum_outers_by_item_and_supplier(spark, source_dir)
    return top_n_per_group(
        outers_df, ["stock_item_id"], [F.desc("outers_purchased")]
    ).select(*outers_df.columns)


def single_source_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the items that depend on a single supplier for all their purchases."""
    suppliers_by_item = _sum_outers_by_item_and_supplier(spark, source_dir).groupBy(
        "stock_item_id"
    )
    counts_df = suppliers_by_item.agg(
        F.min("supplier_id").alias("supplier_id"), F.count("*").alias("suppliers")
    )
    return counts_df.filter(F.col("suppliers") == 1).drop("suppliers")


def supplier_by_year_pivot(
    spark: SparkSession, source_dir: str, *, years: Sequence[int] = YEARS
) -> DataFrame:
    """Pivot the outer packs purchased from each supplier by year, with null for years without orders."""
    purchases_df = Extract(spark, source_dir)["purchase_order_lines"].withColumn(
        "year", F.year("order_date")
    )
    return pivot_sum(
        purchases_df,
        ["supplier_id"],
        "year",
        {year: f"y{year}" for year in years},
        "ordered_outers",
    )


def purchases_between(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2016, 1, 1),
    last_day: date = date(2016, 12, 31),
) -> DataFrame:
    """Return the purchase lines ordered between ``first_day`` and ``last_day``, inclusive."""
    purchases_df = Extract(spark, source_dir)["purchase_order_lines"]
    return purchases_df.filter(F.col("order_date").between(first_day, last_day))


def expected_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count purchase lines and sum outer packs by due date, which is the order date plus the item's lead time."""
    extract = Extract(spark, source_dir)
    purchases_df = extract["purchase_order_lines"].join(
        extract["stock_items"], "stock_item_id"
    )
    lines_by_due_date = purchases_df.groupBy(
        F.date_add("order_date", F.col("lead_time_days")).alias("due_date")
    )
    return lines_by_due_date.agg(
        F.count("*").alias("line_count"), F.sum("ordered_outers").alias("outers_due")
    )


def description_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count purchase lines by description length, excluding padding. A spike indicates truncation."""
    purchases_df = Extract(spark, source_dir)["purchase_order_lines"]
    lines_by_length = purchases_df.groupBy(
        unpadded_length("description").alias("description_length")
    )
    return lines_by_length.agg(F.count("*").alias("line_count"))
