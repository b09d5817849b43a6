"""Sales summaries by time period, package type and line type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import (
    MONEY_TOTAL_TYPE,
    compute_line_amounts,
    net_amount,
)
from tradelens.functions.dates import month_start
from tradelens.operators.grouping import group_by_normalized
from tradelens.plans.common import order_year, sold_lines
from tradelens.sources.extract import Extract
from tradelens.sources.literals import create_literal_df

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders by year and month."""
    orders_df = Extract(spark, source_dir)["sales_orders"]
    grouped_orders = orders_df.groupBy(
        order_year(), F.month("order_date").alias("order_month")
    )
    return grouped_orders.agg(F.count("*").alias("order_count"))


def orders_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders by day of the week for shift planning. Days without orders have a count of 0."""
    orders_df = Extract(spark, source_dir)["sales_orders"].select(
        F.dayname("order_date"), F.lit(1)
    )
    zero_counts_df = create_literal_df(
        spark, [(weekday, 0) for weekday in WEEKDAYS], "weekday string, orders int"
    )
    return (
        zero_counts_df.union(orders_df)
        .groupBy("weekday")
        .agg(F.sum("orders").alias("order_count"))
    )


def tax_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum net, tax and gross amounts by month and tax rate. Amounts are rounded per line before summing."""
    grouped_lines = sold_lines(Extract(spark, source_dir)).groupBy(
        month_start("order_date").alias("month_start"), "tax_rate"
    )
    return grouped_lines.agg(
        *[
            F.sum(amount).alias(name)
            for name, amount in compute_line_amounts(MONEY_TOTAL_TYPE).items()
        ]
    )


def sales_by_package_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the ordered units and net amount by package type."""
    # Pre-aggregate by the raw name so that only a few rows need to be normalized.
    grouped_lines = Extract(spark, source_dir)["order_lines"].groupBy(
        "package_type_name"
    )
    totals_df = grouped_lines.agg(
        F.sum("quantity").alias("units_sold"), F.sum(net_amount()).alias("net_amount")
    )
    return group_by_normalized(
        totals_df,
        "package_type_name",
        *[F.sum(name).alias(name) for name in ("units_sold", "net_amount")]
    )


def sales_and_returns_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count lines and sum units by year and revenue effect: ``sale``, ``return``, ``void`` or ``unpriced``."""
    net_sign = F.sign(net_amount())
    line_kind = (
        F.when(net_sign == 1, "sale")
        .when(net_sign == -1, "return")
        .when(net_sign == 0, "void")
    )
    grouped_lines = sold_lines(Extract(spark, source_dir)).groupBy(
        order_year(), line_kind.otherwise("unpriced").alias("line_kind")
    )
    return grouped_lines.agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("units")
    )
