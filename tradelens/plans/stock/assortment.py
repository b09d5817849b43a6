"""Search and listing queries for catalogue items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.text import concat_non_null, normalize_text
from tradelens.operators.grouping import except_normalized
from tradelens.operators.joins import where_in
from tradelens.operators.numbering import with_row_number
from tradelens.sources.extract import Extract


def items_named_like(
    spark: SparkSession, source_dir: str, *, pattern: str = "%mug%"
) -> DataFrame:
    """Return items whose name matches a case-insensitive ``LIKE`` pattern."""
    items = Extract(spark, source_dir)["stock_items"]
    return items.filter(F.col("stock_item_name").ilike(pattern)).select(
        "stock_item_id", "stock_item_name"
    )


def slow_to_restock_items(
    spark: SparkSession, source_dir: str, *, min_lead_days: int = 14
) -> DataFrame:
    """Return chilled items with a long lead time, which cannot be stockpiled or reordered at short notice."""
    items = Extract(spark, source_dir)["stock_items"].filter("is_chiller_stock")
    return items.filter(F.col("lead_time_days") >= min_lead_days).select(
        "stock_item_id", "stock_item_name", "supplier_id", "lead_time_days"
    )


def shelf_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build each item's label from its brand, name and size, skipping null parts."""
    brand = F.concat("brand", F.lit(" "))
    size = F.concat(F.lit(", "), "item_size")
    label = concat_non_null(brand, F.rtrim("stock_item_name"), size)
    return Extract(spark, source_dir)["stock_items"].select(
        "stock_item_id", label.alias("label")
    )


def retail_price_guide(
    spark: SparkSession, source_dir: str, *, no_price: str = "On request"
) -> DataFrame:
    """Return each item's recommended retail price as a string, or ``no_price`` if it is null."""
    price_text = F.coalesce(
        F.col("recommended_retail_price").cast("string"), F.lit(no_price)
    )
    items = Extract(spark, source_dir)["stock_items"]
    return items.select(
        "stock_item_id", "stock_item_name", price_text.alias("retail_price")
    )


def catalogue_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number the items from 1 in case-insensitive alphabetical order, for the printed catalogue."""
    items = Extract(spark, source_dir)["stock_items"]
    sortable_items = items.select(
        "stock_item_id",
        "stock_item_name",
        normalize_text("stock_item_name").alias("sort_name"),
    )
    return with_row_number(
        sortable_items, ["sort_name", "stock_item_id"], "entry_no"
    ).drop("sort_name")


def returned_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find items with at least one customer return, indicated by a negative order line quantity."""
    extract = Extract(spark, source_dir)
    returned_item_ids = (
        extract["order_lines"].filter(F.col("quantity") < 0).select("stock_item_id")
    )
    return where_in(
        extract["stock_items"].select("stock_item_id", "stock_item_name"),
        "stock_item_id",
        returned_item_ids,
    )


def dead_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return items that were purchased but never ordered by a customer."""
    extract = Extract(spark, source_dir)
    purchased_ids, ordered_ids = (
        extract[table].select("stock_item_id")
        for table in ("purchase_order_lines", "order_lines")
    )
    return except_normalized(purchased_ids, ordered_ids)
