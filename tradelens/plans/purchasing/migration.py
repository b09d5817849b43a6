"""Migrate purchase documents to purchase orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import normalize_text
from tradelens.operators.changes import get_next_id
from tradelens.operators.joins import skew_join
from tradelens.operators.numbering import with_row_number
from tradelens.plans.purchasing.records import (
    deduplicate_documents,
    parse_typed_records,
)
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import materialize_as_parquet
from tradelens.sources.warehouse import Table, Warehouse

PROVENANCE_COLUMNS = "document_id bigint, record_index int"

_ORDER_KEYS = ["sent_at", "document_id", "supplier_id", "order_date"]


def _resolve_records(records_df: DataFrame, extract: Extract) -> DataFrame:
    """Look up each record's item id and pack count, flagging unknown suppliers or items and invalid quantities."""
    join_keys = ["document_id", "record_index"]
    outers_df = (
        extract["purchase_quantities"]
        .groupBy(*join_keys)
        .agg(F.sum("ordered_outers").alias("ordered_outers"))
    )
    suppliers_df = extract["companies"].select(
        F.col("company_id").alias("supplier_id"), "is_supplier"
    )
    items_by_name = extract["stock_items"].groupBy(
        normalize_text("stock_item_name").alias("name_key")
    )
    item_lookup_df = items_by_name.agg(F.min("stock_item_id").alias("stock_item_id"))
    joined_df = records_df.join(outers_df, join_keys, "left")
    enriched_df = joined_df.withColumn(
        "name_key", normalize_text("stock_item_name")
    ).join(suppliers_df, "supplier_id", "left")
    status = (
        F.when(F.col("record_status") != "ok", F.col("record_status"))
        .when(~F.col("is_supplier").eqNullSafe(True), "unknown_supplier")
        .when(F.col("stock_item_id").isNull(), "unknown_item")
        .when(F.zeroifnull(F.col("ordered_outers").try_cast("int")) <= 0, "no_quantity")
        .otherwise("ok")
    )
    resolved_df = skew_join(enriched_df, item_lookup_df, "name_key", "left").withColumn(
        "record_status", status
    )
    return resolved_df.drop("name_key", "is_supplier")


def migrate_documents(
    extract: Extract, lines_table: Table, warehouse: Warehouse
) -> None:
    """Append a purchase line for each valid record that has not been migrated yet.

    A record's quantity is the sum of its entries in ``purchase_quantities``. Records with the same document, supplier
    and date form one purchase order. Order ids continue from the existing maximum, in ``sent_at`` order. Rejected
    records are written to ``migration_rejects`` and retried on the next run, since missing data may arrive late.
    """
    existing_df = lines_table.read()
    parsed_df = parse_typed_records(
        deduplicate_documents(extract["purchase_documents"])
    )
    pending_df = parsed_df.join(
        existing_df.filter(F.col("document_id").isNotNull()),
        ["document_id", "record_index"],
        "left_anti",
    )
    records_df = materialize_as_parquet(
        _resolve_records(pending_df, extract), "migrated-records"
    )
    is_valid = F.col("record_status") == "ok"
    warehouse.save("migration_rejects", records_df.filter(~is_valid))

    valid_df = records_df.filter(is_valid)
    next_id = get_next_id(existing_df, "purchase_order_id")
    orders_df = with_row_number(
        valid_df.select(*_ORDER_KEYS).distinct(),
        _ORDER_KEYS,
        "purchase_order_id",
        start=next_id,
    )
    lines_df = skew_join(valid_df, orders_df, _ORDER_KEYS)
    lines_table.append(lines_df.withColumn("description", F.col("stock_item_name")))


def purchase_order_migration(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy the purchase lines to the warehouse, append the document records as new orders, and return the new lines.

    Each new line includes its source ``document_id`` and ``record_index`` for provenance.
    """
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    lines_table = warehouse.save(
        "purchase_order_lines", extract["purchase_order_lines"]
    )
    lines_table.add_columns(PROVENANCE_COLUMNS)
    migrate_documents(extract, lines_table, warehouse)
    return lines_table.read().filter(F.col("document_id").isNotNull())
