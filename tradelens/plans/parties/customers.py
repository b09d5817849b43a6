"""Customer retention, churn and low purchase activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import sum_or_zero
from tradelens.plans.common import get_customers, get_sold_lines_for_years
from tradelens.sources.extract import Extract


def lapsed_customers(
    spark: SparkSession, source_dir: str, *, cutoff: date = date(2016, 1, 1)
) -> DataFrame:
    """Return customers whose latest order was before ``cutoff``."""
    extract = Extract(spark, source_dir)
    last_orders = (
        extract["sales_orders"]
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order"))
    )
    lapsed = last_orders.filter(F.col("last_order") < cutoff)
    return (
        get_customers(extract)
        .join(lapsed, "customer_id", "left_semi")
        .select("customer_id", "customer_name")
    )


def light_buyers(
    spark: SparkSession,
    source_dir: str,
    *,
    item_pattern: str = "%mug%",
    year: int = 2016,
    fewer_than: int = 10
) -> DataFrame:
    """Return contact details for customers that ordered matching items in ``year`` on under ``fewer_than`` lines.

    ``item_pattern`` is a case-insensitive ``LIKE`` pattern for the item name. Order lines are counted, not units.
    """
    extract = Extract(spark, source_dir)
    items = extract["stock_items"].filter(F.col("stock_item_name").ilike(item_pattern))
    lines = get_sold_lines_for_years(extract, year).join(
        items, "stock_item_id", "left_semi"
    )
    low_volume_customers = (
        lines.groupBy("customer_id").count().filter(F.col("count") < fewer_than)
    )
    contacts = extract["people"].select(
        F.col("person_id").alias("primary_contact_person_id"),
        F.col("full_name").alias("primary_contact_name"),
    )
    return (
        get_customers(extract)
        .join(low_volume_customers, "customer_id", "left_semi")
        .join(contacts, "primary_contact_person_id")
        .select("customer_name", "customer_id", "phone_number", "primary_contact_name")
    )


def customer_retention_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each year's active customers (new, retained and returned) and lapsed customers that never ordered again.

    Customers with the same set of order years are aggregated before exploding to one row per year.
    """
    orders = Extract(spark, source_dir)["sales_orders"]
    order_years = F.sort_array(F.collect_set(F.year("order_date"))).alias("years")
    cohorts = orders.groupBy("customer_id").agg(order_years).groupBy("years").count()
    final_year = orders.agg(F.year(F.max("order_date"))).scalar()
    cohort_years = cohorts.withColumn("final_year", final_year).withColumn(
        "order_year", F.explode(F.sequence(F.array_min("years"), "final_year"))
    )

    year = F.col("order_year")
    is_active = F.array_contains("years", year)
    is_new = F.array_min("years") == year
    was_active = F.array_contains("years", year - 1)
    segments = {
        "active_customers": is_active,
        "new_customers": is_new,
        "retained_customers": is_active & was_active,
        "returned_customers": is_active & ~was_active & ~is_new,
        "lapsed_customers": F.array_max("years") < year,
    }
    return cohort_years.groupBy("order_year").agg(
        *[
            sum_or_zero(F.when(condition, F.col("count"))).alias(name)
            for name, condition in segments.items()
        ]
    )
