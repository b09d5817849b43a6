"""Inspect purchase documents without assuming a record schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import json
from tradelens.functions.columns import evaluate_once
from tradelens.operators.documents import explode_json_object
from tradelens.plans.purchasing.records import (
    RECORDS_PATH,
    deduplicate_documents,
    explode_records,
)
from tradelens.sources.extract import Extract
from tradelens.sources.views import create_temp_view


def _extract_document_part(
    spark: SparkSession, source_dir: str, part_col: Column
) -> DataFrame:
    """Select ``part_col`` from each document, then deduplicate. Projecting first avoids shuffling full payloads."""
    return deduplicate_documents(
        Extract(spark, source_dir)["purchase_documents"].select("document_id", part_col)
    )


def leading_purchase_records(
    spark: SparkSession, source_dir: str, *, path: str = RECORDS_PATH, count: int = 2
) -> DataFrame:
    """Return each document's first ``count`` records as rows of JSON text, null unless an object or array."""
    leading_records = evaluate_once(
        json.json_elements("payload", path),
        lambda nodes: F.array(*[F.get(nodes, index) for index in range(count)]),
    )
    documents_df = _extract_document_part(
        spark, source_dir, leading_records.alias("records")
    )
    records_df = documents_df.select(
        "document_id", F.posexplode("records").alias("record_index", "record")
    )
    return records_df.select(
        "document_id",
        "record_index",
        json.container(F.col("record")).alias("record_json"),
    )


def shred_purchase_records(
    spark: SparkSession, source_dir: str, *, path: str = RECORDS_PATH, element: int = 0
) -> DataFrame:
    """Explode one record per document into rows of member name, value and type. Values are not validated.

    Also creates the view ``staged_purchase_records`` with the first two records, or enough to include ``element``.
    """
    records_df = leading_purchase_records(
        spark, source_dir, path=path, count=max(2, element + 1)
    )
    create_temp_view(records_df, "staged_purchase_records")
    selected_df = _extract_document_part(
        spark,
        source_dir,
        F.get(json.json_elements("payload", path), element).alias("record"),
    )
    return explode_json_object(selected_df, "record")


def purchase_member_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return record and document counts and the first and last ``sent_at`` for each JSON member name and type."""
    records_df = explode_records(
        deduplicate_documents(Extract(spark, source_dir)["purchase_documents"])
    )
    members_df = records_df.select(
        "document_id", "sent_at", F.inline(F.map_entries("members"))
    )
    counts_by_document_df = members_df.groupBy(
        "document_id",
        "sent_at",
        json.string(F.col("key")).alias("member_name"),
        json.get_node_type(F.col("value")).alias("member_type"),
    ).count()
    return counts_by_document_df.groupBy("member_name", "member_type").agg(
        F.sum("count").alias("record_count"),
        F.count("*").alias("document_count"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
