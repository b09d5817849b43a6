"""Data marts: the smaller warehouse tables that departments query directly."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import net_amount
from tradelens.functions.dates import timestamp_literal, month_start
from tradelens.operators import history
from tradelens.operators.changes import (
    append_unique,
    append_with_identity,
    delete_where,
    rebuild_keys,
)
from tradelens.operators.joins import skew_join
from tradelens.plans.common import (
    get_customers,
    order_totals,
    compute_totals_for_orders,
)
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import materialize_as_parquet
from tradelens.sources.warehouse import TableDefinition, Warehouse

SUPPLIER_DIRECTORY = TableDefinition(
    "supplier_directory",
    "company_id bigint, company_name string, phone_number string, fax_number string",
)
PURCHASE_ORDERS = TableDefinition(
    "purchase_orders",
    "purchase_order_id bigint, supplier_id bigint, order_date date, line_count bigint",
)
PURCHASE_ORDER_REJECTS = TableDefinition(
    "purchase_order_rejects", PURCHASE_ORDERS.columns
)
MONTHLY_VOLUMES = TableDefinition(
    "monthly_volumes",
    "source_table string, period_start timestamp_ntz, row_count decimal(20,0)",
)
CUSTOMER_TURNOVER = TableDefinition(
    "customer_turnover",
    "customer_id bigint, order_count bigint, turnover decimal(38,2)",
)
CUSTOMER_NUMBERS = TableDefinition(
    "customer_numbers", "customer_no bigint, customer_id bigint, first_order_date date"
)
DAILY_SALES = TableDefinition(
    "daily_sales", "order_date date, order_count bigint, turnover decimal(38,2)"
)


def _aggregate_turnover(totals: DataFrame, group_key: str) -> DataFrame:
    return totals.groupBy(group_key).agg(
        F.count("*").alias("order_count"), F.sum("order_total").alias("turnover")
    )


def customer_locations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``customer_locations`` table with the latest name and state of each customer's delivery city."""
    extract = Extract(spark, source_dir)
    sort_columns = ["valid_to", "valid_from", "city_name", "state_province_name"]
    cities = history.get_latest_versions(
        extract["city_versions"], "city_id", sort_columns
    )
    customers = (
        get_customers(extract)
        .filter(~F.col("is_supplier"))
        .withColumnRenamed("delivery_city_id", "city_id")
    )
    customer_cities = skew_join(customers, cities, "city_id", "left")
    locations = customer_cities.select(
        "customer_id", "customer_name", "city_name", "state_province_name"
    )
    return Warehouse(spark, warehouse_dir).save("customer_locations", locations).read()


def supplier_directory(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recreate the ``supplier_directory`` table from its definition and load all suppliers."""
    directory = Warehouse(spark, warehouse_dir).create(SUPPLIER_DIRECTORY)
    directory.append(Extract(spark, source_dir)["companies"].filter("is_supplier"))
    return directory.read()


def staff_and_contacts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write employees to ``call_list``, add a ``company_id`` column, and append each company's primary contact."""
    extract = Extract(spark, source_dir)
    people = extract["people"]
    employees = people.filter("is_employee").select(
        "person_id", "full_name", "phone_number"
    )
    call_list = Warehouse(spark, warehouse_dir).save("call_list", employees)
    call_list.add_columns("company_id bigint")
    companies = extract["companies"].select(
        "company_id", F.col("primary_contact_person_id").alias("person_id")
    )
    call_list.append(companies.join(people, "person_id"))
    return call_list.read()


def purchase_order_headers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append missing headers to ``purchase_orders`` and return all accepted and rejected orders.

    An order is rejected if its lines have no single consistent supplier and date. Until corrected, it is listed in
    ``purchase_order_rejects`` with the conflicting columns set to null, and is returned with ``accepted`` false.
    """
    headers, rejects = map(
        Warehouse(spark, warehouse_dir).open, (PURCHASE_ORDERS, PURCHASE_ORDER_REJECTS)
    )
    lines = Extract(spark, source_dir)["purchase_order_lines"]
    consistent_values = [
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in ("supplier_id", "order_date")
    ]
    source_headers = lines.groupBy("purchase_order_id").agg(
        *consistent_values, F.count("*").alias("line_count")
    )
    new_headers = materialize_as_parquet(
        source_headers.join(headers.read(), "purchase_order_id", "left_anti"),
        "purchase-orders",
    )
    is_valid = F.col("supplier_id").isNotNull() & F.col("order_date").isNotNull()
    append_unique(
        headers, new_headers.filter(is_valid), "purchase_order_id", is_stored=True
    )
    rejects.refresh(new_headers.filter(~is_valid))
    return (
        headers.read()
        .withColumn("accepted", F.lit(True))
        .union(rejects.read().withColumn("accepted", F.lit(False)))
    )


def monthly_volumes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``monthly_volumes`` with monthly row counts per dated source table, to detect incomplete extracts."""
    extract = Extract(spark, source_dir)
    volumes = Warehouse(spark, warehouse_dir).create(MONTHLY_VOLUMES)
    date_columns = {
        "sales_orders": "order_date",
        "invoices": "invoice_date",
        "purchase_order_lines": "order_date",
    }
    for table, date_column in date_columns.items():
        volumes.append(
            extract[table].groupBy(F.lit(table), month_start(date_column)).count(),
            by_position=True,
        )
    return volumes.read()


def customer_turnover(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite ``customer_turnover`` with each customer's order count and turnover to date."""
    turnover = Warehouse(spark, warehouse_dir).open(CUSTOMER_TURNOVER)
    turnover.refresh(
        _aggregate_turnover(order_totals(Extract(spark, source_dir)), "customer_id")
    )
    return turnover.read()


def customer_numbers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new customers to ``customer_numbers``, assigning sequential numbers by first order date."""
    target = Warehouse(spark, warehouse_dir).open(CUSTOMER_NUMBERS)
    orders = Extract(spark, source_dir)["sales_orders"]
    first_order_dates = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date")
    )
    new_customers = first_order_dates.join(target.read(), "customer_id", "left_anti")
    append_with_identity(
        target, new_customers, "customer_no", ["first_order_date", "customer_id"]
    )
    return target.read()


def billable_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy invoice lines to ``billable_lines`` and delete those with a zero net amount. Unpriced lines are kept."""
    lines = Warehouse(spark, warehouse_dir).save(
        "billable_lines", Extract(spark, source_dir)["invoice_lines"]
    )
    delete_where(lines, net_amount() == 0)
    return lines.read()


def daily_sales_restatement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    edited_since: datetime = datetime(2015, 1, 1),
) -> DataFrame:
    """Recompute ``daily_sales`` for every order date that has an order edited at or after ``edited_since``."""
    extract = Extract(spark, source_dir)
    orders = extract["sales_orders"]
    sales = Warehouse(spark, warehouse_dir).open(DAILY_SALES)
    affected_dates = orders.filter(
        F.col("last_edited_when") >= timestamp_literal(edited_since)
    ).select("order_date")
    rebuild_keys(
        sales,
        affected_dates,
        orders,
        lambda df: _aggregate_turnover(
            compute_totals_for_orders(extract, df), "order_date"
        ),
    )
    return sales.read()
