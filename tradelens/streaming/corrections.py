"""Maintain a corrected order fact table from order line and revision streams that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelens.plans.warehouse.order_facts import AMOUNT_COLUMNS
from tradelens.sources.extract import Extract
from tradelens.sources.warehouse import Warehouse
from tradelens.streaming.orders import build_order_facts
from tradelens.streaming.running import run_available_now, each_batch, replayed
from tradelens.streaming.sinks import LiveTableDefinition, LiveTable

# Withdrawn lines are soft-deleted because they must still supersede their order's earlier revisions.
CORRECTED_ORDER_FACT = LiveTableDefinition(
    "corrected_order_fact",
    f"""order_id bigint, revision_no int, order_date_key date, customer_key bigint, stock_item_key bigint, quantity int,
    {AMOUNT_COLUMNS}, revision_line_id bigint, is_withdrawn boolean""",
    merge="""
        SELECT * FROM {changes} AS line
        LEFT SEMI JOIN (SELECT order_id, max(revision_no) AS revision_no FROM {changes} GROUP BY ALL) AS latest
        USING (order_id, revision_no)""",
    show="SELECT * EXCEPT (revision_line_id, is_withdrawn, batch_id) FROM {merged} WHERE NOT is_withdrawn",
)


def maintain_corrected_order_facts(
    lines: DataFrame, revisions: DataFrame, source_dir: str, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain ``corrected_order_fact`` with each known order's latest revision, excluding withdrawn lines.

    The original order lines are revision 0. A revision may span several micro-batches, and redelivered revision lines
    are deduplicated by ``revision_line_id``.
    """
    table = LiveTable(warehouse, CORRECTED_ORDER_FACT)
    is_revision = F.col("revision_line_id").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_revisions = table.earlier(batch_df, batch_id, "revision_line_id")
        batch_revisions = batch_df.filter(is_revision).dropDuplicates(
            ["revision_line_id"]
        )
        new_revisions = batch_revisions.join(
            existing_revisions, "revision_line_id", "left_anti"
        )
        new_lines = batch_df.filter(~is_revision).unionByName(new_revisions)
        table.apply(
            build_order_facts(new_lines, Extract(warehouse.spark, source_dir)), batch_id
        )

    original_lines = lines.drop("description", "package_type_name")
    original_lines = original_lines.withColumns(
        {"revision_no": F.lit(0), "is_withdrawn": F.lit(False)}
    )
    combined_stream = original_lines.unionByName(
        revisions.drop("received_at"), allowMissingColumns=True
    )
    return each_batch(
        combined_stream, warehouse, CORRECTED_ORDER_FACT.name, process_batch
    )


def stream_order_fact_corrections(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the order lines and their revisions, and return the fact rows for each order's latest revision."""
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    lines, revisions = (
        replayed(extract, table, warehouse)
        for table in ("order_lines", "order_line_revisions")
    )
    run_available_now(
        spark, maintain_corrected_order_facts(lines, revisions, source_dir, warehouse)
    )
    return LiveTable(warehouse, CORRECTED_ORDER_FACT).read()
