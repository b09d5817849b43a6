"""Upsert offered prices from purchase documents into the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import normalize_text
from tradelens.operators.changes import get_next_id
from tradelens.operators.joins import where_absent
from tradelens.operators.numbering import with_row_number
from tradelens.plans.purchasing.records import (
    deduplicate_documents,
    parse_typed_records,
)
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import materialize_as_parquet
from tradelens.sources.warehouse import Table, Warehouse


def get_latest_offers(documents_df: DataFrame) -> DataFrame:
    """Return the latest valid pair of ``offered_name`` and ``offered_price`` for each ``name_key``."""
    is_valid_offer = (
        F.col("stock_item_name").isNotNull() & F.col("unit_price").isNotNull()
    )
    offer = F.struct(
        "sent_at", "document_id", "record_index", "stock_item_name", "unit_price"
    )
    # Use conditional aggregation instead of a filter so that Spark does not parse each record twice.
    records_by_name = parse_typed_records(documents_df).groupBy(
        normalize_text("stock_item_name").alias("name_key")
    )
    return (
        records_by_name.agg(F.max(F.when(is_valid_offer, offer)).alias("offer"))
        .filter(F.col("offer").isNotNull())
        .select(
            "name_key",
            F.col("offer.stock_item_name").alias("offered_name"),
            F.col("offer.unit_price").alias("offered_price"),
        )
    )


def merge_offers(documents_df: DataFrame, catalogue_table: Table) -> None:
    """Upsert the latest offers in a single write, updating matched prices and inserting unmatched items with new ids.

    Name matching ignores case and trailing spaces. ``merge_action`` records the outcome for each item.
    """
    offers_df = materialize_as_parquet(get_latest_offers(documents_df), "offers")
    items_df = catalogue_table.read().withColumn(
        "name_key", normalize_text("stock_item_name")
    )
    is_repriced = F.col("offered_price") != F.col("unit_price")
    existing_df = items_df.join(offers_df, "name_key", "left").select(
        "stock_item_id",
        "stock_item_name",
        F.coalesce("offered_price", "unit_price").alias("unit_price"),
        F.when(is_repriced, "updated").otherwise("unchanged").alias("merge_action"),
    )
    unmatched_df = where_absent(
        offers_df, "name_key", items_df.select("name_key")
    ).select("offered_name", "offered_price")
    inserts_df = with_row_number(
        unmatched_df,
        ["offered_name"],
        "stock_item_id",
        start=get_next_id(items_df, "stock_item_id"),
    )
    catalogue_table.refresh(
        existing_df.union(inserts_df.withColumn("merge_action", F.lit("inserted")))
    )


def purchase_item_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy the catalogue prices to the ``item_catalogue`` table and upsert the offers from purchase documents."""
    extract = Extract(spark, source_dir)
    items_df = extract["stock_items"].select(
        "stock_item_id",
        "stock_item_name",
        "unit_price",
        F.lit("unchanged").alias("merge_action"),
    )
    catalogue_table = Warehouse(spark, warehouse_dir).save("item_catalogue", items_df)
    merge_offers(deduplicate_documents(extract["purchase_documents"]), catalogue_table)
    return catalogue_table.read()
