"""Maintain delivery time metrics and multi-invoice orders from a stream of invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelens.functions.amounts import integer_divide
from tradelens.functions.dates import days_between
from tradelens.plans.common import customer_states
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import checkpoint_rows, materialize_as_parquet
from tradelens.sources.warehouse import TableDefinition, Warehouse
from tradelens.streaming.running import run_available_now, each_batch, replayed
from tradelens.streaming.sinks import (
    LiveTableDefinition,
    LiveTable,
    update_running_totals,
)

STATE_DELIVERY_DAYS = TableDefinition(
    "state_delivery_days",
    "state_province_id bigint, delivery_count bigint, total_days bigint, avg_days bigint",
)
ARRIVED_ORDERS = LiveTableDefinition(
    "arrived_orders", "order_id bigint, order_date date"
)
EARLY_INVOICES = LiveTableDefinition(
    "invoices_ahead_of_order",
    "order_id bigint, customer_id bigint, confirmed_delivery_time timestamp_ntz",
)
MULTI_INVOICE_ORDERS = LiveTableDefinition(
    "multi_invoice_orders",
    "order_id bigint, invoice_count bigint, first_invoice_date date, last_invoice_date date",
    merge="""
        SELECT order_id, max(invoice_count) AS invoice_count, min(first_invoice_date) AS first_invoice_date,
               max(last_invoice_date) AS last_invoice_date, max(batch_id) AS batch_id
        FROM {changes} GROUP BY ALL""",
)
MULTI_INVOICE_ALERTS = LiveTableDefinition(
    "multi_invoice_alerts",
    "order_id bigint, invoice_count bigint",
    show="SELECT * FROM {merged}",
)


def _match_with_orders(
    batch_df: DataFrame,
    batch_id: int,
    orders_table: LiveTable,
    invoice_buffer: LiveTable,
) -> DataFrame:
    """Join invoices to their orders and return the pairs newly matched in this micro-batch.

    An invoice that arrives before its order is buffered once, then looked up only by newly arrived orders.
    """
    has_order_date = F.col("order_date").isNotNull()
    orders = batch_df.filter(has_order_date).select("order_id", "order_date")
    invoices = batch_df.filter(~has_order_date).drop("order_date")
    known_orders = (
        orders_table.earlier(invoices, batch_id, "order_id")
        .select(*orders.columns)
        .union(orders)
    )
    joined_invoices = checkpoint_rows(invoices.join(known_orders, "order_id", "left"))
    orders_table.apply(orders, batch_id)
    invoice_buffer.apply(joined_invoices.filter(~has_order_date), batch_id)
    buffered_matches = invoice_buffer.earlier(orders, batch_id, "order_id").join(
        orders, "order_id"
    )
    return joined_invoices.filter(has_order_date).union(
        buffered_matches.select(*joined_invoices.columns)
    )


def maintain_delivery_days(
    orders: DataFrame,
    invoices: DataFrame,
    state_lookup: DataFrame,
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Match orders and invoices regardless of arrival order, and update the metrics in ``state_delivery_days``.

    ``state_lookup`` is the static result of :func:`tradelens.plans.common.customer_states`. A stream-stream join
    could never evict rows from its state store. Instead, only order dates and the few invoices that arrive
    before their order are persisted in tables.
    """
    metrics_table = warehouse.open(STATE_DELIVERY_DAYS)
    orders_table = LiveTable(warehouse, ARRIVED_ORDERS)
    invoice_buffer = LiveTable(warehouse, EARLY_INVOICES)
    derived_columns = {"avg_days": integer_divide("total_days", "delivery_count")}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = _match_with_orders(
            batch_df, batch_id, orders_table, invoice_buffer
        ).join(state_lookup, "customer_id")
        increments = deliveries.select(
            "state_province_id",
            F.col("versions").alias("delivery_count"),
            (
                days_between("order_date", "confirmed_delivery_time")
                * F.col("versions")
            ).alias("total_days"),
        )
        update_running_totals(
            metrics_table,
            increments,
            batch_id,
            ["delivery_count", "total_days"],
            derived_columns,
        )

    delivered_invoices = invoices.select(
        "order_id", "customer_id", "confirmed_delivery_time"
    ).dropna()
    combined_stream = delivered_invoices.unionByName(
        orders.select("order_id", "order_date"), allowMissingColumns=True
    )
    return each_batch(
        combined_stream, warehouse, STATE_DELIVERY_DAYS.name, process_batch
    )


def stream_delivery_days(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay orders and invoices, and return the delivery count and total and average delivery days per state."""
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    state_lookup = materialize_as_parquet(customer_states(extract), "customer-states")
    orders = replayed(extract, "sales_orders", warehouse)
    invoices = replayed(extract, "invoices", warehouse)
    run_available_now(
        spark, maintain_delivery_days(orders, invoices, state_lookup, warehouse)
    )
    return warehouse.open(STATE_DELIVERY_DAYS).read()


def maintain_multi_invoice_orders(
    invoices: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert orders with multiple invoices into ``multi_invoice_orders`` and emit one alert per order.

    The alert is written to ``multi_invoice_alerts`` in the micro-batch that contains the order's second invoice.
    """
    table = LiveTable(warehouse, MULTI_INVOICE_ORDERS)
    alerts = LiveTable(warehouse, MULTI_INVOICE_ALERTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_orders = checkpoint_rows(batch_df)
        existing_alerts = alerts.earlier(updated_orders, batch_id, "order_id")
        alerts.apply(
            updated_orders.join(existing_alerts, "order_id", "left_anti"), batch_id
        )
        table.apply(updated_orders, batch_id)

    multi_invoice_orders = (
        invoices.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("invoice_count"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
        )
        .filter(F.col("invoice_count") > 1)
    )
    return each_batch(
        multi_invoice_orders, warehouse, MULTI_INVOICE_ORDERS.name, process_batch
    ).outputMode("update")


def stream_multi_invoice_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the invoices and return the multi-invoice orders with their alert counts."""
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        spark,
        maintain_multi_invoice_orders(
            replayed(extract, "invoices", warehouse), warehouse
        ),
    )
    orders, alerts = (
        LiveTable(warehouse, table).read()
        for table in (MULTI_INVOICE_ORDERS, MULTI_INVOICE_ALERTS)
    )
    alert_counts = alerts.groupBy("order_id").agg(F.count("*").alias("alert_count"))
    return orders.join(alert_counts, "order_id", "left").fillna(0, ["alert_count"])
