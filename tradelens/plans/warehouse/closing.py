"""Daily close: incrementally append one day to the order table and the invoice archive, preserving earlier days."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import sum_or_zero
from tradelens.operators.changes import append_unique
from tradelens.plans.common import compute_totals_for_orders
from tradelens.plans.fulfilment.archive import (
    INVOICE_ARCHIVE,
    archive_day,
    with_document_counts,
)
from tradelens.plans.warehouse.daily_orders import DAILY_ORDERS, LOAD_DAYS, load_day
from tradelens.sources.extract import Extract
from tradelens.sources.literals import create_literal_df
from tradelens.sources.warehouse import Table, Warehouse

CLOSE_REPORT_COLUMNS = """
    load_date date, batch_rows bigint, accepted boolean, stored_orders bigint, stored_total bigint,
    archive_id bigint, archived_invoices bigint, archived_lines bigint"""


def run_day_close(
    extract: Extract, day: date, orders: Table, archive: Table
) -> DataFrame:
    """Append a day's order totals and invoice document, and return a one-row summary of both tables.

    The whole batch of totals is rejected if any of its orders already exists. The document is archived under a
    new id regardless.
    """
    key_check = load_day(extract, day, orders)
    archive_id = archive_day(extract, day, archive)
    order_stats = orders.read().agg(F.count("*"), sum_or_zero("order_total")).first()
    archive_stats = (
        with_document_counts(archive.read())
        .agg(sum_or_zero("invoice_count"), sum_or_zero("line_count"))
        .first()
    )
    report = (
        day,
        key_check.batch_rows,
        key_check.accepted,
        *order_stats,
        archive_id,
        *archive_stats,
    )
    return create_literal_df(extract.spark, [report], CLOSE_REPORT_COLUMNS)


def close_day(
    spark: SparkSession, source_dir: str, warehouse_dir: str, *, day: date
) -> DataFrame:
    """Append one day to the ``daily_orders`` and ``invoice_archive`` tables, creating them if they do not exist."""
    warehouse = Warehouse(spark, warehouse_dir)
    return run_day_close(
        Extract(spark, source_dir),
        day,
        warehouse.open(DAILY_ORDERS),
        warehouse.open(INVOICE_ARCHIVE),
    )


def daily_close(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    opening_day: date = date(2015, 1, 1),
    days: Sequence[date] = (*LOAD_DAYS, LOAD_DAYS[0]),
) -> DataFrame:
    """Backfill orders before ``opening_day``, then run :func:`close_day` for each day, returning one row per run."""
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    historical_totals = compute_totals_for_orders(
        extract, extract["sales_orders"].filter(F.col("order_date") < opening_day)
    )
    append_unique(warehouse.open(DAILY_ORDERS), historical_totals, "order_id")
    reports = [
        close_day(spark, source_dir, warehouse.folder.url, day=day).select(
            F.lit(call_no).alias("call_no"), "*"
        )
        for call_no, day in enumerate(days, start=1)
    ]
    return reduce(DataFrame.union, reports)
