"""Export orders for downstream systems. Each export's output directory must not already exist."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradelens.functions.dates import month_start
from tradelens.functions.text import normalize_text
from tradelens.operators.documents import (
    JSON_ARRAY,
    XML_ROWS,
    DocumentLayout,
    documents,
    with_part_numbers,
)
from tradelens.operators.numbering import with_row_number
from tradelens.plans.common import get_customers
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import new_scratch_path


def _export_and_reload(df: DataFrame, export_dir: str | None) -> DataFrame:
    output_dir = export_dir or new_scratch_path(df.sparkSession, "export")
    df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def _render_documents(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fields: Sequence[str],
    layout: DocumentLayout,
    rows_per_part: int | None,
) -> DataFrame:
    """Render one document per key, or per key and ``part_no`` if ``rows_per_part`` is set."""
    if rows_per_part:
        df = with_part_numbers(df, keys, order_by, rows_per_part)
        keys = [*keys, "part_no"]
    return documents(df, keys, order_by, layout.render(df, *fields), layout)


def sorted_order_export(
    spark: SparkSession, source_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export all orders with a global row number, sorted by customer name, date and id.

    Each file holds one range of ``row_no``, so reading the files in name order preserves the sort order.
    """
    extract = Extract(spark, source_dir)
    columns = ["customer_name", "order_date", "order_id", "customer_id"]
    orders_df = extract["sales_orders"].join(
        get_customers(extract), "customer_id", "left"
    )
    sortable_df = orders_df.select(
        *columns, normalize_text("customer_name").alias("sort_name")
    )
    numbered_df = with_row_number(
        sortable_df, ["sort_name", "order_date", "order_id"], "row_no"
    )
    return _export_and_reload(numbered_df.select("row_no", *columns), export_dir)


def customer_orders_json_export(
    spark: SparkSession,
    source_dir: str,
    export_dir: str | None = None,
    *,
    rows_per_part: int | None = None
) -> DataFrame:
    """Export orders as one JSON array per customer and month, sorted by date and id.

    If ``rows_per_part`` is set, each document is split into numbered parts to limit its size.
    """
    orders_df = Extract(spark, source_dir)["sales_orders"].withColumn(
        "order_month", month_start("order_date")
    )
    fields = [
        "order_id",
        "order_date",
        "expected_delivery_date",
        "backorder_order_id",
        "picked_by_person_id",
    ]
    keys = ["customer_id", "order_month"]
    order_by = ["order_date", "order_id"]
    documents_df = _render_documents(
        orders_df, keys, order_by, fields, JSON_ARRAY, rows_per_part
    )
    return _export_and_reload(
        documents_df.withColumnRenamed("row_count", "order_count"), export_dir
    )


def order_lines_xml_export(
    spark: SparkSession,
    source_dir: str,
    export_dir: str | None = None,
    *,
    rows_per_part: int | None = None
) -> DataFrame:
    """Export each order's lines as XML rows, sorted by their content for deterministic output.

    If ``rows_per_part`` is set, each document is split into numbered parts to limit its size.
    """
    lines_df = Extract(spark, source_dir)["order_lines"]
    fields = ["stock_item_id", "description", "quantity", "unit_price"]
    documents_df = _render_documents(
        lines_df, ["order_id"], fields, fields, XML_ROWS, rows_per_part
    )
    return _export_and_reload(
        documents_df.withColumnRenamed("row_count", "line_count"), export_dir
    )
