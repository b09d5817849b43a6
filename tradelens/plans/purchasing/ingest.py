"""Ingest JSON files from an inbox into a typed table of purchase records, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.documents import JSON_OPTIONS
from tradelens.plans.purchasing.records import TYPED_COLUMNS, parse_typed_records
from tradelens.sources.extract import Extract
from tradelens.sources.schemas import SOURCE_SCHEMAS
from tradelens.sources.scratch import checkpoint_rows, new_scratch_path
from tradelens.sources.warehouse import Table, Warehouse

# Each payload is a single JSON string, and by default the reader rejects strings over 20 million characters.
_MAX_PAYLOAD_LENGTH = 2**31 - 1


def read_inbox(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Read and deduplicate purchase documents from a directory of JSON Lines files.

    A corrupt line becomes a document with a null ID and the raw line as its payload, so that it is quarantined
    rather than dropped.
    """
    raw_documents = (
        spark.read.schema(f"{SOURCE_SCHEMAS['purchase_documents']}, unreadable string")
        .options(
            columnNameOfCorruptRecord="unreadable", maxStringLen=_MAX_PAYLOAD_LENGTH
        )
        .json(inbox_dir)
    )
    document_id = F.when(F.col("unreadable").isNull(), F.col("document_id"))
    payload = F.coalesce("unreadable", "payload")
    documents = raw_documents.select(
        document_id.alias("document_id"),
        "sent_at",
        payload.alias("payload"),
        F.when(document_id.isNull(), payload).alias("stand_in_id"),
    )
    return documents.dropDuplicates(["document_id", "stand_in_id"]).drop("stand_in_id")


def ingest_documents(documents: DataFrame, warehouse: Warehouse) -> tuple[Table, Table]:
    """Rebuild the ``purchase_records`` and ``purchase_quarantine`` tables, parsing each document once."""
    records = checkpoint_rows(parse_typed_records(documents))
    is_valid = F.col("record_status") == "ok"
    accepted = warehouse.save(
        "purchase_records", records.filter(is_valid).drop("raw_text")
    )
    return accepted, warehouse.save("purchase_quarantine", records.filter(~is_valid))


def purchase_document_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Land the extracted documents as JSON files, ingest them, and return both accepted and quarantined records."""
    inbox_dir = new_scratch_path(spark, "purchase-inbox")
    Extract(spark, source_dir)["purchase_documents"].write.options(**JSON_OPTIONS).json(
        inbox_dir
    )
    tables = ingest_documents(
        read_inbox(spark, inbox_dir), Warehouse(spark, warehouse_dir)
    )
    accepted, quarantined = (
        table.read().select(
            "document_id", "record_index", "record_status", *TYPED_COLUMNS
        )
        for table in tables
    )
    return accepted.union(quarantined)
