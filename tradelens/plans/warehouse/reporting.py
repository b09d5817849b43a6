"""Reporting layer: a sales cube with all subtotals, plus a persistent view and table function."""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.amounts import net_amount
from tradelens.operators.history import get_current_versions
from tradelens.operators.joins import skew_join
from tradelens.plans.common import get_customers, order_year
from tradelens.plans.sales.pivots import YEARS
from tradelens.plans.sales.totals import create_total_function
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import new_scratch_path, materialize_as_parquet
from tradelens.sources.warehouse import Warehouse

_CREATE_GROUP_UNITS_SQL = """
    CREATE OR REPLACE VIEW {units_by_group_year} AS
    WITH item_units AS (
        SELECT stock_item_id, year(order_date) AS order_year, sum(quantity) AS units_sold
        FROM {order_lines} JOIN {sales_orders} USING (order_id)
        GROUP BY ALL
    ),
    members AS (
        SELECT stock_item_id, explode(array_distinct(array_compact(stock_groups.stock_group_name))) AS stock_group_name
        FROM {stock_items}
    )
    SELECT stock_group_name, order_year, sum(units_sold) AS units_sold
    FROM item_units JOIN members USING (stock_item_id)
    GROUP BY ALL
"""

_CREATE_ORDER_TOTALS_SQL = """
    CREATE OR REPLACE VIEW {totals_by_order} AS
    SELECT * FROM (SELECT order_id, sum(quantity * unit_price) AS order_total FROM {order_lines} GROUP BY ALL)
    JOIN (SELECT order_id FROM {sales_orders}) USING (order_id)
"""

_YEAR_TOTALS_SQL = """
    SELECT year(orders.order_date) AS order_year, sum(total.order_total) AS year_total
    FROM sales_orders AS orders JOIN LATERAL order_total(orders.order_id) AS total
    GROUP BY ALL
"""

_TABLES = ("stock_items", "order_lines", "sales_orders")
_DEFINITIONS = ("units_by_group_year", "totals_by_order", "order_total")

_ROWS_PER_TASK = 250_000


def publish_definitions(warehouse: Warehouse) -> None:
    """Create or replace the view ``units_by_group_year`` and the table function ``order_total(id)`` in the catalog.

    They query the warehouse's ``stock_items``, ``order_lines`` and ``sales_orders``, so they reflect subsequent loads.
    Spark resolves table functions only in the current database, so callers must first ``USE`` the warehouse database.
    """
    qualified_names = {
        name: warehouse.qualified(name) for name in _TABLES + _DEFINITIONS
    }
    for statement in (_CREATE_GROUP_UNITS_SQL, _CREATE_ORDER_TOTALS_SQL):
        warehouse.spark.sql(statement.format_map(qualified_names))
    create_total_function(
        warehouse.spark,
        qualified_names["order_total"],
        qualified_names["totals_by_order"],
        lasting=True,
    )


def _query_published_definitions(
    spark: SparkSession, database: str, years: Sequence[int]
) -> DataFrame:
    """Query the published view and function by their catalog names, for each year and stock group."""
    spark.catalog.setCurrentDatabase(database)
    groups = (
        spark.table("stock_items")
        .select(F.inline("stock_groups"))
        .select("stock_group_name")
        .dropna()
    )
    report = (
        groups.distinct()
        .withColumn("order_year", F.explode(F.lit(list(years))))
        .join(
            spark.table("units_by_group_year"),
            ["order_year", "stock_group_name"],
            "left",
        )
        .join(spark.sql(_YEAR_TOTALS_SQL), "order_year", "left")
    )
    return report.withColumns(
        {name: F.zeroifnull(name) for name in ("units_sold", "year_total")}
    )


def reporting_catalog_publish(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    database: str | None = None,
    later_from: date = date(2016, 1, 1),
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Publish the sales view and order-total function, and query both from new sessions before and after a load.

    The first snapshot covers orders dated before ``later_from``. Later orders are appended before the second.
    """
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir, database)
    in_second_batch = F.col("order_date") >= later_from
    snapshot_path = new_scratch_path(spark, "readings")

    def write_snapshot(snapshot_no: int) -> None:
        report = _query_published_definitions(
            spark.newSession(), warehouse.database, years
        )
        report.select(F.lit(snapshot_no).alias("reading_no"), "*").write.parquet(
            snapshot_path, "append"
        )

    for table in ("stock_items", "order_lines"):
        warehouse.save(table, extract[table])
    orders = warehouse.save(
        "sales_orders", extract["sales_orders"].filter(~in_second_batch)
    )
    publish_definitions(warehouse)
    write_snapshot(1)
    orders.append(extract["sales_orders"].filter(in_second_batch))
    write_snapshot(2)
    return spark.read.parquet(snapshot_path)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_with_subtotals(
    df: DataFrame,
    group_keys: Sequence[str],
    rollup_column: str,
    level_bit: int,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by ``group_keys`` with and without ``rollup_column``. Subtotal rows add ``level_bit`` to ``level``.

    Grouping sets are avoided because Spark would lose the existing partitioning and shuffle again.
    """
    expanded = df.withColumn("added", F.explode(F.lit([0, level_bit])))
    level_offset = F.col("added")
    with_levels = expanded.withColumns(
        {
            "level": F.col("level") + level_offset,
            rollup_column: F.when(level_offset == 0, F.col(rollup_column)),
        }
    )
    return with_levels.groupBy("level", *group_keys, rollup_column).agg(*aggregates)


def _repartition_by_order(df: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition by order into ``slice``, so that grouping or joining on that column needs no further shuffle."""
    return df.withColumn(
        "slice", F.pmod(F.hash("order_id"), F.lit(num_partitions))
    ).repartitionById(num_partitions, "slice")


def _join_copartitioned(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Hash join without a shuffle or sort. The lookup has at most one row per order, so its partitions fit in memory."""
    return df.join(lookup.hint("shuffle_hash"), ["slice", key], how)


def _with_states(
    orders: DataFrame, customer_states: DataFrame, num_partitions: int
) -> DataFrame:
    """Add the customer's state to orders partitioned by ``slice``, looking up each customer once per partition."""
    customers = (
        orders.select("slice", "customer_id")
        .distinct()
        .repartition(num_partitions, "customer_id")
    )
    state_lookup = customers.join(customer_states, "customer_id").repartitionById(
        num_partitions, "slice"
    )
    return _join_copartitioned(orders, state_lookup, "customer_id", "left")


def _aggregate_totals_and_buyers(
    per_order: DataFrame, measure_columns: Sequence[str]
) -> DataFrame:
    """Aggregate each partition into totals by state, plus one row per customer and year.

    Customer rows have level 1, null measures, the purchased stock groups in ``groups`` and the customer ID as
    ``owner``. On ``is_total`` rows, ``owner`` is a hash used only to distribute the totals across tasks.
    """
    is_total = F.col("is_total")
    is_group_rollup = F.col("level") == 1
    # Wrap each ID in an array because collect_set would drop the null group.
    purchased_groups = F.collect_set(
        F.when(~is_group_rollup, F.array("stock_group_id"))
    )
    group_keys = [
        F.when(is_total, F.hash("slice", "state_province_id"))
        .otherwise(F.col("customer_id"))
        .alias("owner"),
        F.when(is_total, F.col("state_province_id")).alias("state_of_total"),
        F.when(~is_total, F.flatten("bought")).alias("groups"),
    ]
    return (
        per_order.withColumn(
            "bought",
            purchased_groups.over(
                Window.partitionBy("customer_id", "order_year", "slice")
            ),
        )
        .withColumn("is_total", F.explode(F.lit([True, False])))
        .filter(is_total | is_group_rollup)
        .groupBy(
            "slice", "level", "stock_group_id", "order_year", "is_total", *group_keys
        )
        .agg(
            *[
                F.sum(F.when(is_total, F.col(name))).alias(name)
                for name in measure_columns
            ]
        )
    )


def _explode_groups(df: DataFrame) -> DataFrame:
    """Keep every input row and add a level 0 row for each element of its ``groups`` array."""
    exploded = df.select(
        "*", F.posexplode_outer(F.array_prepend("groups", None)).alias("place", "group")
    )
    level = F.when(F.col("place") > 0, 0).otherwise(F.col("level"))
    return exploded.withColumns(
        {"level": level, "stock_group_id": F.coalesce("group", "stock_group_id")}
    )


def sales_summary(extract: Extract) -> DataFrame:
    """Build a cube of line, order and customer counts, units and net amount by year, state and stock group.

    ``summary_level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for state and 1 for stock group. Each order
    has one customer and each customer one state, so aggregating from lines to orders to customers turns every distinct
    count into a plain count.

    A task holds one entry per stock group for each of its orders or customers, so the partition count scales with the
    row count. All measures except the customer count are additive across order partitions and are pre-aggregated by
    state within each one. Each partition emits one row per customer and year, which avoids skew from large customers.
    """
    lines = extract["order_lines"]
    orders = extract["sales_orders"].select("order_id", "customer_id", order_year())
    row_count = max(lines.count(), orders.count())
    num_partitions = max(
        ceil(row_count / _ROWS_PER_TASK), extract.spark.sparkContext.defaultParallelism
    )

    cities = get_current_versions(extract["city_versions"]).groupBy(
        F.col("city_id").alias("delivery_city_id")
    )
    city_states = cities.agg(F.min("state_province_id").alias("state_province_id"))
    customer_states = skew_join(get_customers(extract), city_states, "delivery_city_id")
    customer_states = materialize_as_parquet(
        customer_states.select("customer_id", "state_province_id"), "customer-states"
    )

    group_ids = F.array_distinct(F.array_compact("stock_groups.stock_group_id"))
    items = extract["stock_items"].select("stock_item_id", group_ids.alias("groups"))
    measures = {
        "line_count": F.lit(1),
        "units_sold": F.col("quantity"),
        "net_amount": net_amount(),
    }
    null_group = F.array(F.lit(None))
    groups = F.when(F.array_size("groups") > 0, F.col("groups")).otherwise(null_group)
    order_sums = (
        _repartition_by_order(
            skew_join(lines, items, "stock_item_id", "left"), num_partitions
        )
        .select(
            "*",
            F.posexplode(F.concat(null_group, groups)).alias("place", "stock_group_id"),
        )
        .groupBy(
            "slice",
            (F.col("place") == 0).cast("int").alias("level"),
            "stock_group_id",
            "order_id",
        )
        .agg(
            *[F.sum(measure).alias(name) for name, measure in measures.items()],
            F.lit(1).alias("order_count"),
        )
    )
    per_order = _join_copartitioned(
        order_sums,
        _with_states(
            _repartition_by_order(orders, num_partitions),
            customer_states,
            num_partitions,
        ),
        "order_id",
    )
    per_partition = _aggregate_totals_and_buyers(
        per_order, ["order_count", *measures]
    ).repartition(num_partitions, "owner")
    owner_keys = ["stock_group_id", "is_total", "owner", "state_of_total"]
    per_owner = _aggregate_with_subtotals(
        _explode_groups(per_partition),
        owner_keys,
        "order_year",
        4,
        *_sum_columns("order_count", *measures),
    )

    is_customer_row = ~F.col("is_total")
    with_state = per_owner.join(
        customer_states,
        is_customer_row & (F.col("owner") == F.col("customer_id")),
        "left",
    )
    with_state = with_state.withColumn(
        "state_province_id", F.coalesce("state_of_total", "state_province_id")
    )
    customer_count = F.count_if(is_customer_row).alias("customer_count")
    aggregates = [
        *_sum_columns("line_count", "order_count"),
        customer_count,
        *_sum_columns("units_sold", "net_amount"),
    ]
    summary = _aggregate_with_subtotals(
        with_state,
        ["order_year", "stock_group_id"],
        "state_province_id",
        2,
        *aggregates,
    )
    group_keys = ["order_year", "state_province_id", "stock_group_id"]
    return summary.select(
        F.col("level").alias("summary_level"),
        *group_keys,
        *summary.drop("level", *group_keys).columns,
    )


def sales_summary_mart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``sales_summary`` table so that reports can query any subtotal without scanning order lines."""
    return (
        Warehouse(spark, warehouse_dir)
        .save("sales_summary", sales_summary(Extract(spark, source_dir)))
        .read()
    )
