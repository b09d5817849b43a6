"""Best-selling items by city, by state and overall."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.dates import in_years
from tradelens.operators.grouping import top_n_per_group
from tradelens.operators.history import get_current_versions
from tradelens.operators.joins import skew_join, without_broadcast
from tradelens.plans.common import (
    customer_states,
    get_customers,
    filter_catalogue_items,
    prefilter_table,
    order_year,
)
from tradelens.sources.extract import Extract

NO_SALES = "No Sales"

# A frequent-items sketch that tracks k items has a count error of at most 3.5 / k times the total row count.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 1024


def _count_current_city_versions(extract: Extract) -> DataFrame:
    return (
        get_current_versions(extract["city_versions"])
        .groupBy("city_id")
        .agg(F.count("*").alias("versions"))
    )


def _get_top_items_by_city(extract: Extract, year: int) -> DataFrame:
    """Return the catalogue items with the highest order ``line_count`` in ``year`` for each delivery city."""
    orders_df = extract["sales_orders"].filter(in_years("order_date", year))
    city_orders_df = orders_df.join(
        get_customers(extract), "customer_id"
    ).withColumnRenamed("delivery_city_id", "city_id")
    lines_df = prefilter_table(extract, "order_lines", orders_df, "order_id").join(
        without_broadcast(city_orders_df), "order_id"
    )
    counts_df = lines_df.groupBy("city_id", "stock_item_id").agg(
        F.count("*").alias("line_count")
    )
    return top_n_per_group(
        filter_catalogue_items(counts_df, extract), ["city_id"], [F.desc("line_count")]
    )


def top_item_per_city(
    spark: SparkSession, source_dir: str, *, year: int = 2016
) -> DataFrame:
    """Return each delivery city's top item by order line count in ``year``, including ties.

    Cities without sales are excluded. A city's line count is multiplied by its number of current versions.
    """
    extract = Extract(spark, source_dir)
    top_items_df = skew_join(
        _get_top_items_by_city(extract, year),
        _count_current_city_versions(extract),
        "city_id",
    )
    return top_items_df.select(
        "city_id",
        "stock_item_id",
        (F.col("line_count") * F.col("versions")).alias("line_count"),
    )


def top_item_all_cities(
    spark: SparkSession, source_dir: str, *, year: int = 2016
) -> DataFrame:
    """Return every current city with its most often ordered items in ``year`` and their line count, or ``No Sales``."""
    extract = Extract(spark, source_dir)
    cities_df = _count_current_city_versions(extract).join(
        _get_top_items_by_city(extract, year), "city_id", "left"
    )
    label = F.coalesce(F.col("line_count").cast("string"), F.lit(NO_SALES))
    return cities_df.select("city_id", "stock_item_id", label.alias("sales_label"))


def top_items_per_state_year(
    spark: SparkSession, source_dir: str, *, top_n: int = 3
) -> DataFrame:
    """Return the items ranked in the ``top_n`` by units sold for each state and year. Ties share a rank."""
    extract = Extract(spark, source_dir)
    orders_df = extract["sales_orders"].join(
        without_broadcast(customer_states(extract)), "customer_id"
    )
    sales_df = (
        extract["order_lines"]
        .join(without_broadcast(orders_df), "order_id")
        .groupBy("state_province_id", order_year(), "stock_item_id")
        .agg(F.sum(F.col("quantity") * F.col("versions")).alias("units_sold"))
    )
    return top_n_per_group(
        sales_df,
        ["state_province_id", "order_year"],
        [F.desc("units_sold")],
        top_n,
        "item_rank",
    )


def approx_best_sellers(
    spark: SparkSession,
    source_dir: str,
    *,
    min_share: float = 0.005,
    tolerance: float = 0.001
) -> DataFrame:
    """Find the items on at least ``min_share`` of all order lines, in a single pass that shuffles only sketches.

    There are no false negatives. The count error is less than ``tolerance`` times the total line count, and items
    with a share below ``min_share - tolerance`` are never returned. The per-task sketches are merged in two stages
    so that no single task has to read them all.
    """
    max_items_tracked = math.ceil(2 * _SKETCH_ERROR_FACTOR / tolerance)
    threshold = min_share - tolerance / 2
    max_candidates = math.ceil(1 / (min_share - tolerance))
    sketches_df = (
        Extract(spark, source_dir)["order_lines"]
        .select(
            "stock_item_id",
            (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "stock_item_id", F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("lines"),
        )
    )
    # Group by a constant so that empty input yields no rows. A global aggregate would fail with no sketches to merge.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", "sketch", F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    estimates = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(max_candidates)
    )
    candidates_df = merged_df.select(
        F.inline(estimates).alias("stock_item_id", "approx_lines"), "total_lines"
    )
    return candidates_df.filter(
        F.col("approx_lines") >= F.col("total_lines") * threshold
    )
