"""Maintain an invoice register with gapless IDs, and delete invoices past their retention period."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.dates import in_period, timestamp_literal
from tradelens.operators.changes import append_with_identity, delete_where, replace_keys
from tradelens.sources.extract import Extract
from tradelens.sources.schemas import SOURCE_SCHEMAS
from tradelens.sources.warehouse import Table, TableDefinition, Warehouse

INVOICE_REGISTER = TableDefinition(
    "invoice_register",
    "register_id bigint, batch_no int, invoice_id bigint, customer_id bigint, invoice_date date",
)

# Partition both tables by the invoice's delivery year so that retention deletes leave later years untouched.
RETAINED_INVOICES, RETAINED_LINES = (
    TableDefinition(
        table,
        f"{SOURCE_SCHEMAS[table]}, delivery_year int",
        partition_by="delivery_year",
    )
    for table in ("invoices", "invoice_lines")
)


def register_invoices(invoices: DataFrame, register: Table, batch_no: int) -> None:
    """Append a batch to the register, continuing its ID sequence in customer and invoice order."""
    batch = invoices.select(
        F.lit(batch_no).alias("batch_no"), "invoice_id", "customer_id", "invoice_date"
    )
    append_with_identity(register, batch, "register_id", ["customer_id", "invoice_id"])


def invoice_register(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    batch_starts: Sequence[date] = (date(2015, 1, 1), date(2016, 1, 1)),
) -> DataFrame:
    """Rebuild the ``invoice_register`` table in batches, starting a new batch at each date in ``batch_starts``."""
    invoices = Extract(spark, source_dir)["invoices"]
    register = Warehouse(spark, warehouse_dir).create(INVOICE_REGISTER)
    for batch_no, (start, end) in enumerate(
        pairwise([None, *batch_starts, None]), start=1
    ):
        register_invoices(
            invoices.filter(in_period("invoice_date", start, end)), register, batch_no
        )
    return register.read()


def store_invoices(extract: Extract, warehouse: Warehouse) -> tuple[Table, Table]:
    """Rebuild the warehouse's invoice and invoice line tables from the extract."""
    invoices = warehouse.open(RETAINED_INVOICES)
    lines = warehouse.open(RETAINED_LINES)
    invoices_with_year = extract["invoices"].withColumn(
        "delivery_year", F.year("confirmed_delivery_time")
    )
    invoices.refresh(invoices_with_year)
    lines.refresh(
        extract["invoice_lines"].join(invoices_with_year, "invoice_id", "left")
    )
    return invoices, lines


def delete_delivered_before(cutoff: datetime, invoices: Table, lines: Table) -> None:
    """Delete invoices delivered before ``cutoff``, and their lines. Unconfirmed invoices are always retained.

    Lines are deleted first, so an interrupted run can be retried without leaving orphaned lines.
    """
    is_expired = F.col("confirmed_delivery_time") < timestamp_literal(cutoff)
    replace_keys(lines, invoices.read().filter(is_expired).select("invoice_id"))
    delete_where(invoices, is_expired)


def invoice_retention_delete(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2014, 1, 1),
) -> DataFrame:
    """Copy invoices and lines to the warehouse, delete expired ones, and return retained invoices with line counts."""
    invoices, lines = store_invoices(
        Extract(spark, source_dir), Warehouse(spark, warehouse_dir)
    )
    delete_delivered_before(cutoff, invoices, lines)

    line_counts = (
        lines.read().groupBy("invoice_id").agg(F.count("*").alias("line_count"))
    )
    retained_invoices = invoices.read().select(
        "invoice_id",
        "order_id",
        "customer_id",
        "invoice_date",
        "confirmed_delivery_time",
    )
    return retained_invoices.join(line_counts, "invoice_id", "left").fillna(
        0, ["line_count"]
    )
