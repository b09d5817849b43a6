"""Record parsing for purchase documents, shared by all purchasing jobs.

A document's payload is JSON with an array of records. Suppliers write these by hand, so any part may be
malformed. The functions here report invalid input with nulls and a status instead of raising an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions import json, validation
from tradelens.functions.columns import evaluate_once

RECORDS_PATH = "$.PurchaseOrders"
INVALID_DOCUMENT_INDEX = -1
TYPED_COLUMNS = (
    "stock_item_name",
    "supplier_id",
    "unit_price",
    "outer_package_ids",
    "order_date",
)


def deduplicate_documents(documents_df: DataFrame) -> DataFrame:
    """Deduplicate by ``document_id``. Redelivered documents are exact copies with the same id."""
    return documents_df.dropDuplicates(["document_id"])


def explode_records(documents_df: DataFrame) -> DataFrame:
    """Explode each document's array into rows with ``record_index``, the JSON node ``record`` and ``members``.

    ``members`` is null unless the element is an object. A document without a parseable array produces a single row
    with index -1 and its payload in ``unusable_payload``.
    """

    def build_struct(index: Column, record: Column, payload: Column) -> Column:
        return F.struct(
            index.alias("record_index"),
            record.alias("record"),
            payload.alias("unusable_payload"),
        )

    null_string = F.lit(None).cast("string")
    records = F.transform(
        json.json_elements("payload", RECORDS_PATH),
        lambda node, index: build_struct(index, node, null_string),
    )
    fallback = F.array(
        build_struct(F.lit(INVALID_DOCUMENT_INDEX), null_string, F.col("payload"))
    )
    exploded_df = documents_df.select(
        "document_id", "sent_at", F.inline(F.coalesce(records, fallback))
    )
    return exploded_df.withColumn("members", json.members(F.col("record")))


def is_invalid_document() -> Column:
    """Return whether a row from :func:`explode_records` represents a document without a parseable array."""
    return F.col("record_index") == INVALID_DOCUMENT_INDEX


def is_object() -> Column:
    """Return whether a row from :func:`explode_records` contains a JSON object."""
    return json.get_node_type(F.col("record")) == json.JsonType.OBJECT.value


def member(name: str) -> Column:
    """Return the JSON node of the named member in a row from :func:`explode_records`."""
    return json.member(F.col("members"), name)


def _parse_id_list(node: Column) -> Column:
    """Parse a single id or an array of ids into an array, returning null if any id is invalid."""
    ids = F.transform(
        F.coalesce(json.elements(node), F.array(node)),
        lambda item: validation.to_id(json.scalar(item)),
    )
    return evaluate_once(
        ids,
        lambda values: F.when(
            F.forall(values, lambda value: value.isNotNull()), values
        ),
    )


def parse_typed_records(documents_df: DataFrame) -> DataFrame:
    """Parse the rows from :func:`explode_records` into validated, typed columns with a ``record_status``.

    The status is the first validation failure, or ``ok``. Invalid rows keep their original input in ``raw_text``.
    """
    typed_df = explode_records(documents_df).withColumns(
        {
            "stock_item_name": validation.to_name(json.string(member("StockItemName"))),
            "supplier_id": validation.to_id(json.scalar(member("Supplier"))),
            "unit_price": validation.to_price(json.scalar(member("UnitPrice"))),
            "outer_package_ids": _parse_id_list(member("OuterPackageId")),
            "order_date": validation.to_date(json.string(member("OrderDate"))),
        }
    )
    status = (
        F.when(is_invalid_document(), "bad_document")
        .when(~is_object(), "not_object")
        .when(F.col("stock_item_name").isNull(), "bad_name")
        .when(F.col("supplier_id").isNull(), "bad_supplier")
        .when(F.col("unit_price").isNull(), "bad_price")
        .when(F.col("order_date").isNull(), "bad_date")
        .otherwise("ok")
    )
    raw_text = F.when(
        status != "ok", F.coalesce("unusable_payload", json.as_text(F.col("record")))
    )
    return typed_df.select(
        "document_id",
        "sent_at",
        "record_index",
        status.alias("record_status"),
        *TYPED_COLUMNS,
        raw_text.alias("raw_text"),
    )
