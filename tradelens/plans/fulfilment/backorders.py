"""Resolve backorder chains to their final order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.dates import days_between
from tradelens.operators.graph import find_terminal_nodes
from tradelens.sources.extract import Extract


def backorder_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traverse each order's backorder chain to the last existing order, at any depth.

    The status is ``complete`` if that order has no backorder, ``broken`` if it references a missing order, and
    ``loop`` if the chain contains a cycle. Only the few orders with a valid backorder reference are traversed.
    """
    orders = Extract(spark, source_dir)["sales_orders"].select(
        "order_id", "order_date", "backorder_order_id"
    )
    terminal_status = F.when(
        F.col("backorder_order_id").isNull(), "complete"
    ).otherwise("broken")
    existing_ids = orders.select(F.col("order_id").alias("backorder_order_id"))
    edges = orders.join(existing_ids, "backorder_order_id").select(
        "order_id", "backorder_order_id"
    )
    terminal_nodes = find_terminal_nodes(edges).toDF(
        "order_id", "final_order_id", "hops"
    )

    final_orders = orders.select(
        F.col("order_id").alias("final_order_id"),
        F.col("order_date").alias("final_date"),
        terminal_status.alias("chain_status"),
    )
    linked_orders = (
        terminal_nodes.join(orders, "order_id")
        .join(final_orders, "final_order_id", "left")
        .select(
            "order_id",
            F.coalesce("chain_status", F.lit("loop")).alias("chain_status"),
            "final_order_id",
            F.col("hops").cast("int"),
            days_between("order_date", "final_date").alias("days_to_final"),
        )
    )
    unlinked_orders = orders.join(terminal_nodes, "order_id", "left_anti")
    return linked_orders.union(
        unlinked_orders.select(
            "order_id", terminal_status, "order_id", F.lit(0), F.lit(0)
        )
    )
