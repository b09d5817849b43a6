"""All-or-nothing batch loads into order tables keyed by ``order_id``."""

from collections.abc import Iterable, Sequence
from dataclasses import astuple
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.dates import in_period, on_days
from tradelens.operators.changes import KeyCheckResult, append_unique
from tradelens.plans.common import compute_totals_for_orders
from tradelens.sources.extract import Extract
from tradelens.sources.literals import create_literal_df
from tradelens.sources.scratch import checkpoint_rows
from tradelens.sources.warehouse import Table, TableDefinition, Warehouse

DAILY_ORDERS = TableDefinition(
    "daily_orders",
    "order_id bigint, order_date date, order_total bigint, customer_id bigint",
)
ORDER_TOTALS = TableDefinition(
    "order_totals",
    "order_id bigint, order_date date, order_total decimal(38,2), customer_id bigint, load_run int",
)
ORDER_CUSTOMERS = TableDefinition(
    "order_customers", "order_id bigint, customer_id bigint"
)

BATCH_LOG_COLUMNS = """
    batch_no int, batch_rows bigint, null_key_rows bigint, repeated_keys bigint, stored_keys bigint,
    accepted boolean, table_rows bigint"""

# Default order dates for the daily load.
LOAD_DAYS = (
    date(2015, 1, 1),
    date(2015, 1, 2),
    date(2016, 6, 17),
    date(2016, 9, 3),
    date(2014, 4, 11),
)


def load_day(extract: Extract, day: date, target: Table) -> KeyCheckResult:
    """Append one day's order totals, rejecting the batch if any of its orders already exists in the target.

    Totals are cast to the target column's type: an integer column drops the cents, truncating toward zero.
    """
    orders = extract["sales_orders"].filter(F.col("order_date") == day)
    return append_unique(target, compute_totals_for_orders(extract, orders), "order_id")


def load_days(
    extract: Extract, days: Sequence[date], target: Table
) -> list[KeyCheckResult]:
    """Load each day in sequence as :func:`load_day` does, scanning the order lines only once."""
    totals = checkpoint_rows(
        compute_totals_for_orders(
            extract, extract["sales_orders"].filter(on_days("order_date", days))
        )
    )
    batches = (totals.filter(F.col("order_date") == day) for day in days)
    return [
        append_unique(target, batch, "order_id", is_stored=True) for batch in batches
    ]


def daily_order_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    days: Sequence[date] = LOAD_DAYS,
) -> DataFrame:
    """Rebuild the ``daily_orders`` table with the given days' order totals, truncated to integers."""
    target = Warehouse(spark, warehouse_dir).create(DAILY_ORDERS)
    load_days(Extract(spark, source_dir), days, target)
    return target.read()


def backfill_days(
    extract: Extract, start: date | None, end: date | None, target: Table, load_run: int
) -> KeyCheckResult:
    """Append all days in ``[start, end)`` that are missing from the target as a single batch.

    Batches are all-or-nothing, so a day with any existing row is complete. The collected list of loaded days is
    bounded by the number of calendar days.
    """
    loaded_days = target.read().agg(F.collect_set("order_date")).first()[0]
    is_missing = in_period("order_date", start, end) & ~on_days(
        "order_date", loaded_days
    )
    missing_totals = compute_totals_for_orders(
        extract, extract["sales_orders"].filter(is_missing)
    )
    return append_unique(
        target, missing_totals.withColumn("load_run", F.lit(load_run)), "order_id"
    )


def order_totals_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_ends: Sequence[date | None] = (date(2015, 1, 1), None, None),
) -> DataFrame:
    """Backfill the ``order_totals`` table, preserving cents, with one run per exclusive end date (None for no limit).

    Runs are idempotent: each loads only the missing days, so a run after a complete backfill adds nothing.
    """
    extract = Extract(spark, source_dir)
    target = Warehouse(spark, warehouse_dir).open(ORDER_TOTALS)
    for load_run, end in enumerate(run_ends, start=1):
        backfill_days(extract, None, end, target, load_run)
    return target.read()


def append_batches(batches: Iterable[DataFrame], target: Table, key: str) -> DataFrame:
    """Append batches to a keyed table in order, continuing after a rejection, and return one log row per batch."""
    log_rows = []
    for batch_no, batch in enumerate(batches, start=1):
        key_check = append_unique(target, batch.select(*target.schema.names), key)
        log_rows.append(
            (batch_no, *astuple(key_check), key_check.accepted, target.read().count())
        )
    return create_literal_df(target.spark, log_rows, BATCH_LOG_COLUMNS)


def order_batch_rejection(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    year: int = 2015,
) -> DataFrame:
    """Rebuild the ``order_customers`` table from six batches split around ``year``, and log the rejection reasons.

    The batches split by order date do not overlap. The others demonstrate failure modes: filtering by edit time
    selects orders that are already loaded, invoices have duplicate or null order ids, and a batch may be sent twice.
    """
    extract = Extract(spark, source_dir)
    orders = extract["sales_orders"]
    start = datetime(year, 1, 1)
    end = datetime(year + 1, 1, 1)
    later_orders = orders.filter(in_period("order_date", end.date(), None))
    batches = [
        orders.filter(in_period("order_date", None, start.date())),
        orders.filter(in_period("last_edited_when", start, end)),
        orders.filter(in_period("order_date", start.date(), end.date())),
        extract["invoices"].filter(in_period("invoice_date", end.date(), None)),
        later_orders,
        later_orders,
    ]
    return append_batches(
        batches, Warehouse(spark, warehouse_dir).create(ORDER_CUSTOMERS), "order_id"
    )
