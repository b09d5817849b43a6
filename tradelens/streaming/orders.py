"""Maintain order totals, order facts and upcoming order counts from order and order line streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelens.functions.amounts import compute_line_amounts, net_amount
from tradelens.operators.dimensions import with_current_keys
from tradelens.plans.common import prefilter_table
from tradelens.plans.warehouse.order_facts import AMOUNT_COLUMNS, CUSTOMER, STOCK_ITEM
from tradelens.sources.extract import Extract
from tradelens.sources.warehouse import TableDefinition, Warehouse
from tradelens.streaming.running import run_available_now, each_batch, replayed
from tradelens.streaming.sinks import (
    LiveTableDefinition,
    LiveTable,
    update_running_totals,
)

LIVE_ORDER_TOTALS = LiveTableDefinition(
    "live_order_totals",
    "order_id bigint, order_date date, customer_id bigint, line_count bigint, order_total decimal(38,2)",
    merge="""
        SELECT order_id, order_date, customer_id, sum(line_count) AS line_count, sum(order_total) AS order_total,
               max(batch_id) AS batch_id
        FROM {changes} GROUP BY ALL""",
)
LIVE_ORDER_FACT = LiveTableDefinition(
    "live_order_fact",
    f"order_id bigint, order_date_key date, customer_key bigint, stock_item_key bigint, quantity int, {AMOUNT_COLUMNS}",
)
UPCOMING_ORDER_COUNTS = TableDefinition(
    "upcoming_order_counts",
    "as_of_date date, order_count bigint, unpicked_count bigint, backordered_count bigint",
)


def maintain_order_totals(
    lines: DataFrame, source_dir: str, warehouse: Warehouse
) -> DataStreamWriter:
    """Aggregate incoming order lines into per-order running totals in ``live_order_totals``.

    Each micro-batch rereads the sales orders from the extract and drops lines with no matching order.
    """
    table = LiveTable(warehouse, LIVE_ORDER_TOTALS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders = prefilter_table(
            Extract(warehouse.spark, source_dir), "sales_orders", batch_df, "order_id"
        )
        increments = (
            batch_df.groupBy("order_id")
            .agg(
                F.count("*").alias("line_count"),
                F.sum(net_amount()).alias("order_total"),
            )
            .join(orders.select("order_id", "order_date", "customer_id"), "order_id")
        )
        table.apply(increments, batch_id)

    return each_batch(
        lines.select("order_id", "quantity", "unit_price"),
        warehouse,
        LIVE_ORDER_TOTALS.name,
        process_batch,
    )


def stream_order_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the order lines and return each order's line count and total."""
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        spark,
        maintain_order_totals(
            replayed(extract, "order_lines", warehouse), source_dir, warehouse
        ),
    )
    return LiveTable(warehouse, LIVE_ORDER_TOTALS).read()


def build_order_facts(lines: DataFrame, extract: Extract) -> DataFrame:
    """Inner join lines to their orders, adding line amounts and current customer and stock item surrogate keys."""
    joined_lines = lines.join(
        prefilter_table(extract, "sales_orders", lines, "order_id"), "order_id"
    )
    lines_with_keys = with_current_keys(
        joined_lines, extract["dimension_keys"], CUSTOMER, STOCK_ITEM
    )
    return lines_with_keys.withColumns(
        {"order_date_key": F.col("order_date")} | compute_line_amounts()
    )


def append_order_facts(
    lines: DataFrame, source_dir: str, warehouse: Warehouse
) -> DataStreamWriter:
    """Append lines of known orders to ``live_order_fact`` exactly once, with amounts and current surrogate keys."""
    table = LiveTable(warehouse, LIVE_ORDER_FACT)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(
            build_order_facts(batch_df, Extract(warehouse.spark, source_dir)), batch_id
        )

    return each_batch(
        lines.drop("description", "package_type_name"),
        warehouse,
        LIVE_ORDER_FACT.name,
        process_batch,
    )


def stream_order_fact_append(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the order lines and return the resulting fact table."""
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        spark,
        append_order_facts(
            replayed(extract, "order_lines", warehouse), source_dir, warehouse
        ),
    )
    return LiveTable(warehouse, LIVE_ORDER_FACT).read()


def maintain_upcoming_order_counts(
    orders: DataFrame, warehouse: Warehouse, days: int = 7
) -> DataStreamWriter:
    """Maintain ``upcoming_order_counts`` with the number of orders in the ``days`` days after each date.

    Each micro-batch is pre-aggregated by order date, so only the daily counts are exploded across as-of dates.
    """
    table = warehouse.open(UPCOMING_ORDER_COUNTS)
    count_exprs = {
        "order_count": F.count("*"),
        "unpicked_count": F.count_if(F.col("picked_by_person_id").isNull()),
        "backordered_count": F.count("backorder_order_id"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = batch_df.groupBy("order_date").agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
        as_of_dates = F.array(
            *[F.date_sub("order_date", offset) for offset in range(1, days + 1)]
        )
        update_running_totals(
            table,
            daily_counts.select(
                F.explode(as_of_dates).alias("as_of_date"), *count_exprs
            ),
            batch_id,
            list(count_exprs),
        )

    projected_orders = orders.select(
        "order_date", "picked_by_person_id", "backorder_order_id"
    )
    return each_batch(
        projected_orders, warehouse, UPCOMING_ORDER_COUNTS.name, process_batch
    )


def stream_next_week_order_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    days: int = 7,
) -> DataFrame:
    """Replay the sales orders and return the order counts for the ``days`` days after each date."""
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        spark,
        maintain_upcoming_order_counts(
            replayed(extract, "sales_orders", warehouse), warehouse, days
        ),
    )
    return warehouse.open(UPCOMING_ORDER_COUNTS).read()
