"""Delivery lead time and destination reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.amounts import integer_mean
from tradelens.functions.dates import days_between
from tradelens.functions.text import concat_non_null
from tradelens.operators.history import get_current_versions
from tradelens.operators.joins import skew_join
from tradelens.plans.common import (
    customer_states,
    get_customers,
    deliveries,
    prefilter_table,
)
from tradelens.sources.extract import Extract

PERCENTILES = (50, 90, 99)


def _get_deliveries_with_state(extract: Extract) -> DataFrame:
    return deliveries(extract).join(customer_states(extract), "customer_id")


def _average_days() -> Column:
    return integer_mean("days", weight="versions").alias("avg_days")


def delivery_days_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean time from order to confirmed delivery, in whole days, by the billed customer's state."""
    return (
        _get_deliveries_with_state(Extract(spark, source_dir))
        .groupBy("state_province_id")
        .agg(_average_days())
    )


def delivery_days_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mean delivery time in whole days, grouped and sorted by state and order month across all years."""
    return (
        _get_deliveries_with_state(Extract(spark, source_dir))
        .groupBy("state_province_id", F.month("order_date").alias("order_month"))
        .agg(_average_days())
        .orderBy("state_province_id", "order_month")
    )


def delivery_day_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivery time percentiles per state, showing the median and the tail that a mean would hide.

    Days are integers, so each state's deliveries aggregate to a small histogram. It merges across tasks like a
    quantile sketch but yields exact percentiles.
    """
    confirmed = _get_deliveries_with_state(Extract(spark, source_dir)).filter(
        F.col("confirmed_delivery_time").isNotNull()
    )
    histogram = confirmed.groupBy("state_province_id", "days").agg(
        F.sum("versions").alias("deliveries")
    )
    state_window = Window.partitionBy("state_province_id")
    cumulative_counts = histogram.withColumns(
        {
            "delivery_count": F.sum("deliveries").over(state_window),
            "at_or_below": F.sum("deliveries").over(state_window.orderBy("days")),
        }
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = (
            F.col("at_or_below") * 100 >= F.col("delivery_count") * percent
        )
        return F.min(F.when(meets_threshold, F.col("days"))).alias(f"p{percent}_days")

    return cumulative_counts.groupBy("state_province_id", "delivery_count").agg(
        *map(compute_percentile, PERCENTILES)
    )


def delivery_details(
    spark: SparkSession, source_dir: str, *, day: date = date(2014, 7, 1)
) -> DataFrame:
    """Return the item, quantity, address and phone numbers for each line ordered on ``day``, once per invoice.

    The street comes from the billed customer's delivery address; city, state and country from its postal address.
    """
    extract = Extract(spark, source_dir)
    orders = extract["sales_orders"].filter(F.col("order_date") == day)
    billed_customers = get_customers(extract).select(
        "customer_id",
        "customer_name",
        F.col("phone_number").alias("customer_phone"),
        concat_non_null("delivery_address_line1", "delivery_address_line2").alias(
            "delivery_address"
        ),
        F.col("postal_city_id").alias("city_id"),
    )
    contacts = extract["people"].select(
        F.col("person_id").alias("contact_person_id"),
        F.col("phone_number").alias("contact_phone"),
    )
    shipments = (
        prefilter_table(extract, "invoices", orders, "order_id")
        .join(orders, "order_id", "left_semi")
        .join(contacts, "contact_person_id")
        .join(billed_customers, "customer_id")
        .join(get_current_versions(extract["city_versions"]), "city_id")
        .join(extract["countries"], "country_id")
    )
    return (
        skew_join(
            prefilter_table(extract, "order_lines", orders, "order_id"),
            orders,
            "order_id",
            "left_semi",
        )
        .join(shipments, "order_id")
        .join(extract["stock_items"], "stock_item_id")
        .select(
            "stock_item_name",
            "delivery_address",
            "state_province_name",
            "city_name",
            "country_name",
            "customer_name",
            "customer_phone",
            "quantity",
            "contact_phone",
        )
    )


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoices delivered after the order's expected delivery date, with the number of days late."""
    extract = Extract(spark, source_dir)
    days_late = days_between("expected_delivery_date", "confirmed_delivery_time")
    late_invoices = (
        extract["invoices"]
        .join(extract["sales_orders"], "order_id")
        .filter(days_late > 0)
    )
    return late_invoices.select("invoice_id", "order_id", days_late.alias("days_late"))
