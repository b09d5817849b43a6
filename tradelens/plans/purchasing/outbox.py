"""Build outbound documents for suppliers.

Documents that grow with supplier volume are split into parts of at most ``rows_per_part`` rows, with a zero-based
``part_no``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.dates import month_start
from tradelens.operators.documents import (
    JSON_ARRAY,
    ROWS_PER_PART,
    XML_ROWS,
    documents,
    with_nested_json,
    with_part_numbers,
)
from tradelens.sources.extract import Extract

_ORDER_KEYS = ["supplier_id", "order_date", "purchase_order_id"]
_LINE_FIELDS = ["stock_item_id", "ordered_outers", "description"]


def supplier_price_lists(
    spark: SparkSession, source_dir: str, *, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Render each supplier's items and catalogue prices as JSON arrays for the supplier to confirm."""
    fields = ["stock_item_id", "barcode", "unit_price", "recommended_retail_price"]
    items_df = Extract(spark, source_dir)["stock_items"].select("supplier_id", *fields)
    items_df = with_part_numbers(
        items_df, ["supplier_id"], ["stock_item_id"], rows_per_part
    )
    item_json = JSON_ARRAY.render(items_df, *fields)
    return documents(
        items_df, ["supplier_id", "part_no"], ["stock_item_id"], item_json, JSON_ARRAY
    )


def purchase_orders_as_xml(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render each purchase order's lines as XML rows."""
    lines_df = Extract(spark, source_dir)["purchase_order_lines"]
    return documents(
        lines_df,
        _ORDER_KEYS,
        _LINE_FIELDS,
        XML_ROWS.render(lines_df, *_LINE_FIELDS),
        XML_ROWS,
    )


def supplier_statements(
    spark: SparkSession, source_dir: str, *, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Render purchase orders with nested ``lines`` as JSON arrays per supplier and month.

    Parts are split by line count. An order that spans a part boundary appears in both parts, with its lines
    divided between them.
    """
    fields = ["stock_item_id", "ordered_outers"]
    group_keys = ["supplier_id", "month_start"]
    order_keys = ["order_date", "purchase_order_id"]
    lines_df = Extract(spark, source_dir)["purchase_order_lines"].withColumn(
        "month_start", month_start("order_date")
    )
    lines_df = with_part_numbers(
        lines_df.select(*group_keys, *order_keys, *fields),
        group_keys,
        [*order_keys, *fields],
        rows_per_part,
    )
    orders_df = documents(
        lines_df,
        [*group_keys, "part_no", *order_keys],
        fields,
        JSON_ARRAY.render(lines_df, *fields),
        JSON_ARRAY,
    )
    order_json = with_nested_json(
        JSON_ARRAY.render(orders_df, "purchase_order_id", "order_date"),
        "lines",
        F.col("document"),
    )
    return documents(
        orders_df, [*group_keys, "part_no"], order_keys, order_json, JSON_ARRAY
    )
