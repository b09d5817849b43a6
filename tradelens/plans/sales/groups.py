"""Revenue and distinct customers by stock group. An item in several groups counts in full for each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import net_amount
from tradelens.plans.common import get_group_members, order_year, sold_lines
from tradelens.sources.extract import Extract


def revenue_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the net invoiced amount by stock group."""
    extract = Extract(spark, source_dir)
    item_revenue_df = (
        extract["invoice_lines"]
        .groupBy("stock_item_id")
        .agg(F.sum(net_amount()).alias("amount"))
    )
    joined_df = item_revenue_df.join(
        get_group_members(extract, "stock_group_name"), "stock_item_id"
    )
    return joined_df.groupBy("stock_group_name").agg(
        F.sum("amount").alias("amount_invoiced")
    )


def approx_buyers_by_group_year(
    spark: SparkSession, source_dir: str, *, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers per stock group and year, with an all-years subtotal whose year is null.

    The yearly HyperLogLog sketches are merged for the subtotal, so the lines are scanned only once. The default
    of 14 bits gives a standard error below 1%.
    """
    extract = Extract(spark, source_dir)
    sketches_df = (
        sold_lines(extract)
        .join(get_group_members(extract, "stock_group_id"), "stock_item_id")
        .groupBy("stock_group_id", order_year())
        .agg(F.hll_sketch_agg("customer_id", sketch_bits).alias("buyers"))
    )
    grouped_sketches = sketches_df.groupingSets(
        [("stock_group_id", "order_year"), ("stock_group_id",)],
        "stock_group_id",
        "order_year",
    )
    return grouped_sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers")
    )
