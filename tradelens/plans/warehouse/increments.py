"""Incrementally load the order fact table with the orders edited since the last run."""

import calendar
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import compute_line_amounts
from tradelens.functions.dates import in_period, timestamp_literal, month_start
from tradelens.operators.changes import replace_keys, without
from tradelens.plans.common import sold_lines
from tradelens.plans.warehouse.order_facts import AMOUNT_COLUMNS
from tradelens.sources.extract import Extract
from tradelens.sources.warehouse import TableDefinition, Warehouse

_LINE_COLUMNS = f"""
    order_id bigint, customer_id bigint, order_date date, stock_item_id bigint, quantity int,
    {AMOUNT_COLUMNS}, lineage_key int, order_month date"""

INCREMENT_STAGING = TableDefinition("order_increment_staging", _LINE_COLUMNS)
INCREMENTAL_FACT = TableDefinition(
    "incremental_order_fact", _LINE_COLUMNS, partition_by="order_month"
)
LOAD_LOG = TableDefinition(
    "order_load_log", "lineage_key int, cutoff timestamp_ntz, row_count bigint"
)


def _one_month_before(timestamp: datetime) -> datetime:
    year, month = (
        (timestamp.year, timestamp.month - 1)
        if timestamp.month > 1
        else (timestamp.year - 1, 12)
    )
    return timestamp.replace(
        year=year,
        month=month,
        day=min(timestamp.day, calendar.monthrange(year, month)[1]),
    )


def load_increment(
    extract: Extract, warehouse: Warehouse, cutoff: datetime | None, lineage_key: int
) -> None:
    """Replace the fact rows of orders edited since the previous run and before ``cutoff``.

    A one-month lookback from the previous cutoff captures late-arriving edits, and only the affected monthly
    partitions are rewritten. If ``cutoff`` is None, there is no upper bound and the latest edit time is logged as
    the cutoff. The log is written last, so a retry or rerun reprocesses the same orders.
    """
    staging, fact, load_log = (
        warehouse.open(table)
        for table in (INCREMENT_STAGING, INCREMENTAL_FACT, LOAD_LOG)
    )
    previous_runs = load_log.read().filter(F.col("lineage_key") < lineage_key)
    previous_cutoff = previous_runs.agg(F.max("cutoff")).first()[0]
    start = previous_cutoff and _one_month_before(previous_cutoff)
    in_load_window = in_period("last_edited_when", start, cutoff)
    changed_orders = extract["sales_orders"].filter(in_load_window)

    derived_columns = {
        "lineage_key": F.lit(lineage_key),
        "order_month": month_start("order_date"),
    }
    staging.refresh(
        sold_lines(extract, in_load_window).withColumns(
            derived_columns | compute_line_amounts()
        )
    )
    replace_keys(fact, changed_orders.select("order_id"), staging.read())

    high_watermark = (
        timestamp_literal(cutoff)
        if cutoff
        else changed_orders.agg(F.max("last_edited_when")).scalar()
    )
    log_entry = (
        staging.read()
        .groupBy()
        .count()
        .select(F.lit(lineage_key), high_watermark, "count")
    )
    load_log.refresh(
        without(load_log.read(), F.col("lineage_key") == lineage_key).union(log_entry)
    )


def order_fact_incremental_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    cutoffs: Sequence[datetime | None] = (
        datetime(2015, 1, 1),
        datetime(2016, 1, 1),
        None,
    ),
    first_lineage_key: int = 8,
) -> DataFrame:
    """Run one incremental load per cutoff, with consecutive lineage keys, and return ``incremental_order_fact``.

    Lineage keys up to the last completed load are skipped, so a restart resumes from the last logged cutoff.
    """
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    last_completed_key = (
        warehouse.open(LOAD_LOG).read().agg(F.max("lineage_key")).first()[0]
    )
    for lineage_key, cutoff in enumerate(cutoffs, start=first_lineage_key):
        if last_completed_key is None or lineage_key > last_completed_key:
            load_increment(extract, warehouse, cutoff, lineage_key)
    return warehouse.open(INCREMENTAL_FACT).read().drop("order_month")
