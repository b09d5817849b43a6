"""FIFO allocation of sold units to purchase lots.

An item's lots and demands (collectively, its *entries*) form two queues of units. Each entry's end offset marks the
end of one allocation. Most items are queued and matched within one task, after a single shuffle. A high-volume item
would skew that task, so its running totals are computed over sorted ranges and matched in buckets of bounded size.
"""

from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.operators.joins import skew_join
from tradelens.operators.numbering import running_totals
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import materialize_as_parquet

_ENTRY_KEYS = ("stock_item_id", "is_lot", "day", "document_id")

_ENTRIES_PER_TASK = 150_000


def _get_lots(extract: Extract) -> DataFrame:
    purchases = extract["purchase_order_lines"].withColumnRenamed(
        "order_date", "purchase_date"
    )
    keys = ["stock_item_id", "purchase_date", "purchase_order_id"]
    ordered_outers = purchases.groupBy(*keys).agg(
        F.sum("ordered_outers").alias("outers")
    )
    lots = ordered_outers.select(
        "stock_item_id", F.lit(True), "purchase_date", "purchase_order_id", "outers"
    )
    return lots.toDF(*_ENTRY_KEYS, "quantity")


def _get_demands(extract: Extract) -> DataFrame:
    ordered_units = (
        extract["order_lines"]
        .groupBy("stock_item_id", "order_id")
        .agg(F.sum("quantity").alias("units"))
    )
    dated_units = ordered_units.filter("units > 0").join(
        extract["sales_orders"], "order_id"
    )
    demands = dated_units.select(
        "stock_item_id", F.lit(False), "order_date", "order_id", "units"
    )
    return demands.toDF(*_ENTRY_KEYS, "quantity")


def _convert_to_units(entries: DataFrame) -> DataFrame:
    """Convert quantities to ``units``, keeping only entries of catalogue items with positive units.

    Lot quantities are in outer packs; demand quantities are already in units.
    """
    units = F.col("quantity") * F.when(
        F.col("is_lot"), F.col("quantity_per_outer")
    ).otherwise(1)
    return entries.filter(F.col("is_listed") & (units > 0)).select(
        *_ENTRY_KEYS, units.alias("units")
    )


def _fifo_order() -> list[Column]:
    return [F.asc_nulls_last("day"), F.asc_nulls_last("document_id")]


def _with_unit_range(entries: DataFrame, end: Column) -> DataFrame:
    return (
        entries.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("units"))
        .drop("units")
    )


def _build_item_queues(entries: DataFrame) -> DataFrame:
    """Add each entry's cumulative unit range within its item's lot or demand queue."""
    queue_window = Window.partitionBy("stock_item_id", "is_lot").orderBy(*_fifo_order())
    return _with_unit_range(
        entries,
        F.sum("units").over(queue_window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def _build_global_queues(entries: DataFrame) -> DataFrame:
    """Add each entry's row number and cumulative unit range in queues of any length that span all items.

    A filler entry pads each item's shorter queue, so that the lot and demand queues start the next item at the
    same offset.
    """
    is_lot, units = F.col("is_lot"), F.col("units")
    surplus = entries.groupBy("stock_item_id").agg(
        F.sum(F.when(is_lot, units).otherwise(-units)).alias("units")
    )
    fillers = surplus.filter(units != 0).withColumns(
        {"is_lot": units < 0, "units": F.abs(units), "filler": F.lit(True)}
    )
    padded = entries.unionByName(fillers, allowMissingColumns=True).withColumns(
        {
            "one": F.lit(1),
            "bought": F.when(is_lot, units).otherwise(0),
            "sold": F.when(is_lot, 0).otherwise(units),
        }
    )
    sort_keys = ["stock_item_id", "is_lot", F.asc_nulls_first("filler"), *_fifo_order()]
    totals = running_totals(
        padded,
        sort_keys,
        {"entry_no": "one", "lots_end": "bought", "demands_end": "sold"},
    )
    queue = _with_unit_range(
        totals, F.when(is_lot, F.col("lots_end")).otherwise(F.col("demands_end"))
    )
    return materialize_as_parquet(
        queue.select(*entries.drop("units").columns, "entry_no", "start", "end"),
        "queue",
    )


def _split_into_buckets(queue: DataFrame, size: int) -> DataFrame:
    """Split the units at the end of every ``size``-th entry, and explode entries into a row per bucket (``stretch``).

    An entry spans from the previous entry's end to its own, and keeps its ``end`` only in its last bucket.
    One boundary per bucket is collected to the driver.
    """
    boundaries = {
        float(row.end)
        for row in queue.filter(F.col("entry_no") % size == 0).select("end").collect()
    }
    splits = sorted({-inf, 0.0, *boundaries, inf})
    bucketizer = Bucketizer(
        splitsArray=[splits, splits],
        inputCols=["start", "end"],
        outputCols=["first", "last"],
    )
    bucket_ids = F.sequence(F.col("first").cast("int"), F.col("last").cast("int"))
    exploded = bucketizer.transform(queue).withColumn("stretch", F.explode(bucket_ids))
    return exploded.withColumn(
        "end", F.when(F.col("stretch") == F.col("last"), F.col("end"))
    )


def _match_lots_to_demands(entries: DataFrame, *keys: str) -> DataFrame:
    """Scan each group by descending ``end``, allocating units from the last seen lot to the last seen demand."""
    desc_window = Window.partitionBy(*keys).orderBy(F.desc_nulls_first("end"))

    def last_matching_entry(condition: Column) -> Column:
        entry = F.when(condition, F.struct("document_id", "day", "start"))
        return F.last(entry, ignorenulls=True).over(
            desc_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    is_lot = F.col("is_lot")
    window_columns = {
        "lot": last_matching_entry(is_lot),
        "demand": last_matching_entry(~is_lot),
        "end_before": F.lead("end").over(desc_window),
    }
    allocations = entries.withColumns(window_columns).select(
        "stock_item_id",
        F.col("lot.document_id").alias("purchase_order_id"),
        F.col("lot.day").alias("purchase_date"),
        F.col("demand.document_id").alias("order_id"),
        F.col("demand.day").alias("sale_date"),
        (F.col("end") - F.greatest("end_before", "lot.start", "demand.start")).alias(
            "units"
        ),
        F.datediff("demand.day", "lot.day").alias("days_in_stock"),
    )
    return allocations.filter("units > 0")


def stock_fifo_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the units allocated from each purchase lot to each order, and their days in stock.

    An item's nth unit sold is matched to its nth unit purchased, even if the purchase came later. Unsold units have a
    null order, and unmet demand has a null purchase. Lots and demands with zero or negative units are ignored.
    """
    extract = Extract(spark, source_dir)
    entries = materialize_as_parquet(
        _get_lots(extract).union(_get_demands(extract)), "entries"
    )
    catalogue = extract["stock_items"].select(
        "stock_item_id", "quantity_per_outer", F.lit(True).alias("is_listed")
    )
    items = materialize_as_parquet(
        entries.groupBy("stock_item_id")
        .count()
        .join(catalogue, "stock_item_id", "left"),
        "traded-items",
    )

    entry_count = items.agg(F.sum("count")).first()[0] or 1
    num_partitions = max(
        ceil(entry_count / _ENTRIES_PER_TASK),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    skew_threshold = ceil(entry_count / num_partitions / 2)
    skewed_items = materialize_as_parquet(
        items.filter(F.col("count") > skew_threshold), "best-sellers"
    )

    # A partition has no more items than entries, so they fit in memory and a shuffle hash join avoids a sort.
    unskewed_entries = skew_join(
        entries, skewed_items, "stock_item_id", "left_anti"
    ).repartition(num_partitions, "stock_item_id")
    item_queues = _build_item_queues(
        _convert_to_units(
            unskewed_entries.join(items.hint("shuffle_hash"), "stock_item_id")
        )
    )

    skewed_entries = materialize_as_parquet(
        _convert_to_units(skew_join(entries, skewed_items, "stock_item_id")),
        "best-seller-entries",
    )
    bucketed_queues = _split_into_buckets(
        _build_global_queues(skewed_entries), skew_threshold
    )
    return _match_lots_to_demands(item_queues, "stock_item_id").union(
        _match_lots_to_demands(bucketed_queues, "stock_item_id", "stretch")
    )
