"""Order and invoice activity by customer account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.plans.common import get_customers, order_year, compute_totals_for_orders
from tradelens.sources.extract import Extract

_ORDERS_IN_PERIOD_SQL = (
    "SELECT * FROM {orders} WHERE order_date BETWEEN :first_day AND :last_day"
)


def last_order_of_each_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's latest order date, or null for customers with no orders."""
    extract = Extract(spark, source_dir)
    last_orders = (
        extract["sales_orders"]
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )
    customers = (
        get_customers(extract)
        .filter(~F.col("is_supplier"))
        .select("customer_id", "customer_name")
    )
    return customers.join(last_orders, "customer_id", "left")


def orders_against_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare order and invoice counts per customer and year. A count is null if that side has no records."""
    extract = Extract(spark, source_dir)

    def count_by_year(table: str, date_column: str, alias: str) -> DataFrame:
        return (
            extract[table]
            .groupBy("customer_id", F.year(date_column).alias("year"))
            .agg(F.count("*").alias(alias))
        )

    order_counts = count_by_year("sales_orders", "order_date", "order_count")
    return order_counts.join(
        count_by_year("invoices", "invoice_date", "invoice_count"),
        ["customer_id", "year"],
        "full",
    )


def account_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order and per invoice, without deduplicating same-day activity."""
    extract = Extract(spark, source_dir)
    orders = extract["sales_orders"].select("customer_id", "order_date", F.lit("order"))
    invoices = extract["invoices"].select(
        "customer_id", "invoice_date", F.lit("invoice")
    )
    return orders.union(invoices).toDF("customer_id", "activity_date", "activity")


def customer_years_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each customer's years by descending order count. Ties share a rank."""
    orders = Extract(spark, source_dir)["sales_orders"]
    yearly_counts = orders.groupBy("customer_id", order_year()).agg(
        F.count("*").alias("order_count")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("order_count"))
    return yearly_counts.withColumn("year_rank", F.rank().over(rank_window))


def account_statements(
    spark: SparkSession,
    source_dir: str,
    *,
    first_day: date = date(2016, 1, 1),
    last_day: date = date(2016, 12, 31)
) -> DataFrame:
    """Return each customer's order count and total amount for a period, excluding orders without lines."""
    extract = Extract(spark, source_dir)
    period = {"first_day": first_day, "last_day": last_day}
    totals = compute_totals_for_orders(
        extract,
        spark.sql(_ORDERS_IN_PERIOD_SQL, args=period, orders=extract["sales_orders"]),
    )
    by_customer = totals.groupBy("customer_id")
    return by_customer.agg(
        F.count("*").alias("order_count"), F.sum("order_total").alias("amount_ordered")
    )


def order_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers by year and by the number of distinct months in which they ordered."""
    orders = Extract(spark, source_dir)["sales_orders"]
    active_months = orders.select(
        "customer_id", order_year(), F.month("order_date")
    ).distinct()
    month_counts = active_months.groupBy("customer_id", "order_year").count()
    customer_counts = month_counts.groupBy(
        "order_year", F.col("count").alias("months")
    ).count()
    return customer_counts.toDF("order_year", "active_months", "customer_count")
