"""Back-office directories of people and companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.dates import in_years
from tradelens.functions.text import normalize_text
from tradelens.operators.grouping import distinct_normalized
from tradelens.operators.joins import where_not_in
from tradelens.plans.common import get_purchase_lines_for_year
from tradelens.sources.extract import Extract


def company_address_list(
    spark: SparkSession, source_dir: str, *, addressee: str = "Goods inward"
) -> DataFrame:
    """Return each company's delivery address using shipping label column names."""
    return Extract(spark, source_dir)["companies"].select(
        F.col("company_id").alias("account_no"),
        F.col("company_name").alias("ship_to"),
        F.lit(addressee).alias("attention"),
        F.col("delivery_address_line1").alias("street"),
        F.col("delivery_address_line2").alias("unit"),
        F.col("phone_number").alias("phone"),
    )


def phone_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all people with their phone numbers, sorted by name (case-insensitive), then by ID."""
    people = Extract(spark, source_dir)["people"].withColumn(
        "sort_name", normalize_text("full_name")
    )
    return people.orderBy("sort_name", "person_id").select(
        "full_name", "person_id", "phone_number"
    )


def distinct_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate people by name, phone and fax number, ignoring case and padding."""
    return distinct_normalized(
        Extract(spark, source_dir)["people"].select(
            "full_name", "phone_number", "fax_number"
        )
    )


def people_leading_no_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-employees who are not any company's primary contact, using SQL ``NOT IN`` null semantics."""
    extract = Extract(spark, source_dir)
    non_employees = (
        extract["people"].filter(~F.col("is_employee")).select("person_id", "full_name")
    )
    return where_not_in(
        non_employees,
        "person_id",
        extract["companies"].select("primary_contact_person_id"),
    )


def trading_partners(
    spark: SparkSession, source_dir: str, *, year: int = 2016
) -> DataFrame:
    """Return the distinct companies that ordered, were invoiced or supplied goods in ``year``."""
    extract = Extract(spark, source_dir)
    ordering_customers = (
        extract["sales_orders"]
        .filter(in_years("order_date", year))
        .select("customer_id")
    )
    billed_customers = (
        extract["invoices"].filter(in_years("invoice_date", year)).select("customer_id")
    )
    suppliers = get_purchase_lines_for_year(extract, year).select("supplier_id")
    return (
        ordering_customers.union(billed_customers)
        .union(suppliers)
        .toDF("company_id")
        .distinct()
    )
