"""Staff workload reports for orders and deliveries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.grouping import top_n_rows
from tradelens.operators.joins import join_any_key
from tradelens.sources.extract import Extract
from tradelens.sources.views import create_temp_view


def orders_to_chase(
    spark: SparkSession, source_dir: str, *, today: date = date(2017, 1, 1)
) -> DataFrame:
    """Return orders placed on or before ``today`` that have a backorder, or are overdue and unpicked."""
    is_overdue_unpicked = F.col("picked_by_person_id").isNull() & (
        F.col("expected_delivery_date") < today
    )
    needs_follow_up = (F.col("order_date") <= today) & (
        F.col("backorder_order_id").isNotNull() | is_overdue_unpicked
    )
    orders = Extract(spark, source_dir)["sales_orders"].filter(needs_follow_up)
    return orders.select(
        "order_id", "customer_id", "salesperson_person_id", "expected_delivery_date"
    )


def salesperson_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total, picked and backordered orders per salesperson."""
    orders = Extract(spark, source_dir)["sales_orders"]
    return orders.groupBy("salesperson_person_id").agg(
        F.count("order_id").alias("order_count"),
        F.count("picked_by_person_id").alias("picked_count"),
        F.count("backorder_order_id").alias("backordered_count"),
    )


def orders_handled_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the orders each person handled as salesperson or picker. An order handled in both roles counts once."""
    extract = Extract(spark, source_dir)
    role_columns = ["salesperson_person_id", "picked_by_person_id"]
    pair_counts = extract["sales_orders"].groupBy(*role_columns).count()
    counts_with_person = join_any_key(
        pair_counts, role_columns, extract["people"], "person_id"
    )
    return counts_with_person.groupBy("person_id", "full_name").agg(
        F.sum("count").alias("order_count")
    )


def deliveries_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count confirmed deliveries per day."""
    confirmed_invoices = Extract(spark, source_dir)["invoices"].dropna(
        subset=["confirmed_delivery_time"]
    )
    by_date = confirmed_invoices.groupBy(
        F.col("confirmed_delivery_time").cast("date").alias("delivery_date")
    )
    return by_date.agg(F.count("*").alias("delivery_count"))


def busiest_delivery_days(
    spark: SparkSession, source_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the top ``count`` days by delivery volume, for fleet sizing. Ties are broken by earliest date."""
    daily_counts = deliveries_per_day(spark, source_dir)
    return top_n_rows(
        daily_counts, [F.desc("delivery_count"), "delivery_date"], count, "day_rank"
    )


def unconfirmed_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the ``unconfirmed_deliveries`` temp view of invoices with no delivery time and their contact details."""
    extract = Extract(spark, source_dir)
    contacts = extract["people"].withColumnRenamed("person_id", "contact_person_id")
    unconfirmed_invoices = extract["invoices"].filter(
        F.col("confirmed_delivery_time").isNull()
    )
    invoices_with_contact = unconfirmed_invoices.join(
        contacts, "contact_person_id", "left"
    ).select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        F.col("full_name").alias("contact_name"),
        "phone_number",
    )
    return create_temp_view(invoices_with_contact, "unconfirmed_deliveries")
