"""Item catalogue jobs that flatten JSON custom fields into columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import json
from tradelens.functions.columns import evaluate_once
from tradelens.operators.documents import explode_json
from tradelens.operators.grouping import group_by_normalized
from tradelens.plans.common import origin
from tradelens.sources.extract import Extract
from tradelens.sources.warehouse import Warehouse

ADDED_COLUMNS = "item_range string, shelf_life string"


def with_custom_fields(items: DataFrame) -> DataFrame:
    """Add ``json_status`` and a column for each known custom field, parsing each item's JSON once."""
    parsed = items.withColumn("_members", json.parse_object("custom_fields"))
    country, tags, item_range, shelf_life = (
        json.member(F.col("_members"), name)
        for name in ("CountryOfManufacture", "Tags", "Range", "ShelfLife")
    )
    status = (
        F.when(F.col("custom_fields").isNull(), "missing")
        .when(F.col("_members").isNotNull() | json.is_valid("custom_fields"), "ok")
        .otherwise("invalid")
    )
    return parsed.select(
        *items.columns,
        status.alias("json_status"),
        json.scalar(country).alias("country_of_manufacture"),
        json.scalar(item_range).alias("item_range"),
        json.scalar(shelf_life).alias("shelf_life"),
        evaluate_once(F.get(json.elements(tags), 0), json.scalar).alias("first_tag"),
        json.container(tags).alias("tags_json"),
        json.container(country).alias("countries_json"),
    )


def item_custom_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's custom fields as columns, with a JSON status of ``ok``, ``invalid`` or ``missing``."""
    items = Extract(spark, source_dir)["stock_items"].select(
        "stock_item_id", "custom_fields"
    )
    return with_custom_fields(items).drop("custom_fields")


def custom_field_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode each item's custom fields, including unknown ones, into rows of name, value and type."""
    items = Extract(spark, source_dir)["stock_items"]
    return explode_json(items.select("stock_item_id", "custom_fields"), "custom_fields")


def item_shelf_lives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's chiller flag and the shelf life from its custom fields."""
    shelf_life = json.json_value("custom_fields", "$.ShelfLife").alias("shelf_life")
    return Extract(spark, source_dir)["stock_items"].select(
        "stock_item_id", "is_chiller_stock", shelf_life
    )


def prices_by_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the item count and the minimum and maximum price for each product range in the custom fields."""
    item_range = json.json_value("custom_fields", "$.Range").alias("item_range")
    items = Extract(spark, source_dir)["stock_items"].select(item_range, "unit_price")
    return group_by_normalized(
        items,
        "item_range",
        F.count("*").alias("item_count"),
        F.min("unit_price").alias("lowest_price"),
        F.max("unit_price").alias("highest_price"),
    )


def item_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the flattened ``item_snapshot`` table, then add null columns for range and shelf life."""
    items = Extract(spark, source_dir)["stock_items"]
    flattened_items = items.withColumn("country_of_manufacture", origin()).drop(
        "custom_fields", "stock_groups"
    )
    snapshot = Warehouse(spark, warehouse_dir).save("item_snapshot", flattened_items)
    snapshot.add_columns(ADDED_COLUMNS)
    return snapshot.read()


def item_price_list(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the prices of unchilled items, evolve the schema, and append chilled items with range and shelf life.

    Existing rows are not rewritten, so the added columns are null for them.
    """
    items = Extract(spark, source_dir)["stock_items"]
    is_chilled = F.col("is_chiller_stock")
    unchilled_items = items.filter(~is_chilled).select(
        "stock_item_id", "stock_item_name", "unit_price"
    )
    price_list = Warehouse(spark, warehouse_dir).save(
        "item_price_list", unchilled_items
    )
    price_list.add_columns(ADDED_COLUMNS)
    price_list.append(with_custom_fields(items.filter(is_chilled)))
    return price_list.read()
