"""Order-to-invoice reconciliation, invoicing delays and invoiced revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import net_amount
from tradelens.functions.dates import days_between
from tradelens.operators.history import get_current_versions
from tradelens.operators.joins import has_rows, skew_join
from tradelens.plans.common import get_customers
from tradelens.sources.extract import Extract
from tradelens.sources.literals import conform_to_schema

VOUCHER_COLUMNS = (
    "voucher_no string, account_no string, booked_at timestamp_ntz, whole_amount bigint"
)


def multi_invoice_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with multiple invoices, indicating multiple shipments. Null order IDs form one group."""
    invoice_counts = Extract(spark, source_dir)["invoices"].groupBy("order_id").count()
    return invoice_counts.filter(F.col("count") > 1).select("order_id")


def orders_not_invoiced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with no matching invoice, flagging whether they are definitely uninvoiced.

    An invoice with a null ``order_id`` could belong to any order, so ``absent_from_all`` is null instead of true if
    one exists. Likewise, ``absent_from_customer`` is null if such an invoice is billed to the order's customer.
    """
    extract = Extract(spark, source_dir)
    invoices = extract["invoices"]
    unassigned_invoices = invoices.filter(F.col("order_id").isNull())
    customers_with_unassigned = unassigned_invoices.select(
        "customer_id", F.lit(True).alias("in_doubt")
    ).distinct()
    unmatched_orders = extract["sales_orders"].join(
        invoices.select("order_id").distinct(), "order_id", "left_anti"
    )
    return skew_join(
        unmatched_orders, customers_with_unassigned, "customer_id", "left"
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        F.when(~has_rows(unassigned_invoices), True).alias("absent_from_all"),
        F.when(F.col("in_doubt").isNull(), True).alias("absent_from_customer"),
    )


def order_invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order items whose invoiced and ordered quantities differ, with the mismatch type."""
    extract = Extract(spark, source_dir)
    keys = ["order_id", "stock_item_id"]
    assigned_invoices = extract["invoices"].filter(F.col("order_id").isNotNull())
    invoice_lines = extract["invoice_lines"].join(assigned_invoices, "invoice_id")
    quantities = (
        extract["order_lines"]
        .select(*keys, F.col("quantity").alias("ordered"))
        .unionByName(
            invoice_lines.select(*keys, F.col("quantity").alias("invoiced")),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            F.sum("ordered").alias("ordered_quantity"),
            F.sum("invoiced").alias("invoiced_quantity"),
        )
    )
    ordered_quantity = F.col("ordered_quantity")
    invoiced_quantity = F.col("invoiced_quantity")
    mismatch_type = (
        F.when(invoiced_quantity.isNull(), "not_invoiced")
        .when(ordered_quantity.isNull(), "not_ordered")
        .when(invoiced_quantity < ordered_quantity, "under")
        .otherwise("over")
    )
    return quantities.filter(
        ~ordered_quantity.eqNullSafe(invoiced_quantity)
    ).withColumn("mismatch", mismatch_type)


def invoicing_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count invoices by the number of days between order date and invoice date."""
    extract = Extract(spark, source_dir)
    matched_invoices = extract["invoices"].join(extract["sales_orders"], "order_id")
    by_delay = matched_invoices.groupBy(
        days_between("order_date", "invoice_date").alias("days_to_invoice")
    )
    return by_delay.agg(F.count("*").alias("invoice_count"))


def _get_invoices_with_amount(extract: Extract) -> DataFrame:
    amounts = (
        extract["invoice_lines"]
        .groupBy("invoice_id")
        .agg(F.sum(net_amount()).alias("amount"))
    )
    return amounts.join(extract["invoices"], "invoice_id")


def revenue_by_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the net invoiced amount by the billed customer's delivery country and continent."""
    extract = Extract(spark, source_dir)
    cities = get_current_versions(extract["city_versions"]).select(
        F.col("city_id").alias("delivery_city_id"), "country_id"
    )
    return (
        _get_invoices_with_amount(extract)
        .join(get_customers(extract), "customer_id")
        .groupBy("delivery_city_id")
        .agg(F.sum("amount").alias("amount"))
        .join(cities.distinct(), "delivery_city_id")
        .join(extract["countries"], "country_id")
        .groupBy("continent_name", "country_id", "country_name")
        .agg(F.sum("amount").alias("amount_invoiced"))
    )


def bookkeeping_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast invoices that have lines to the ledger schema: string IDs, midnight timestamps and integer amounts."""
    invoices = _get_invoices_with_amount(Extract(spark, source_dir))
    vouchers = invoices.select("invoice_id", "customer_id", "invoice_date", "amount")
    return conform_to_schema(vouchers, VOUCHER_COLUMNS, by_position=True)
