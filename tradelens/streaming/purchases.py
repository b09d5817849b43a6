"""Parse a stream of purchase documents into individual records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradelens.functions import json
from tradelens.plans.purchasing.records import (
    deduplicate_documents,
    is_object,
    is_invalid_document,
    member,
    explode_records,
)
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import checkpoint_rows
from tradelens.sources.warehouse import Warehouse
from tradelens.streaming.running import run_available_now, each_batch, replayed
from tradelens.streaming.sinks import LiveTableDefinition, LiveTable

ARRIVED_RECORDS = LiveTableDefinition(
    "arrived_purchase_records",
    """document_id bigint, record_index int, sent_at timestamp_ntz, stock_item_name string,
    supplier_reference string, order_date_text string""",
)
UNUSABLE_DOCUMENTS = LiveTableDefinition(
    "unusable_purchase_documents",
    "document_id bigint, sent_at timestamp_ntz, unusable_payload string",
)


def append_purchase_records(
    documents: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append each new document's records to ``arrived_purchase_records`` without validating them.

    Documents without a parsable array of records are quarantined in ``unusable_purchase_documents``. Incoming documents
    are deduplicated against both tables, so redeliveries are dropped however late they arrive.
    """
    records = LiveTable(warehouse, ARRIVED_RECORDS)
    quarantine = LiveTable(warehouse, UNUSABLE_DOCUMENTS)
    record_columns = {
        "is_object": is_object(),
        "stock_item_name": json.string(member("StockItemName")),
        "supplier_reference": json.string(member("SupplierReference")),
        "order_date_text": json.string(member("OrderDate")),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_records, quarantined = (
            table.earlier(batch_df, batch_id, "document_id")
            for table in (records, quarantine)
        )
        processed_ids = (
            existing_records.select("document_id")
            .union(quarantined.select("document_id"))
            .distinct()
        )
        new_documents = deduplicate_documents(batch_df).join(
            processed_ids, "document_id", "left_anti"
        )
        parsed = checkpoint_rows(
            explode_records(new_documents)
            .withColumns(record_columns)
            .drop("record", "members")
        )
        records.apply(parsed.filter("is_object"), batch_id)
        quarantine.apply(parsed.filter(is_invalid_document()), batch_id)

    return each_batch(documents, warehouse, ARRIVED_RECORDS.name, process_batch)


def stream_purchase_records(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the purchase documents and return their records."""
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        spark,
        append_purchase_records(
            replayed(extract, "purchase_documents", warehouse), warehouse
        ),
    )
    return LiveTable(warehouse, ARRIVED_RECORDS).read()
