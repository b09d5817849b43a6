"""Order total calculations and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.changes import without
from tradelens.operators.grouping import top_n_rows
from tradelens.operators.joins import skew_join, where_in, filter_by_key_ranges
from tradelens.plans.common import order_totals, compute_totals_join_first
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import materialize_as_parquet
from tradelens.sources.views import create_temp_view, staged

_CREATE_TOTAL_FUNCTION_SQL = """
    CREATE OR REPLACE {lifetime} FUNCTION {name}(wanted_id BIGINT)
    RETURNS TABLE (total_order_id BIGINT, order_total DECIMAL(38, 2))
    RETURN SELECT order_id, order_total FROM {totals} WHERE order_id = wanted_id
"""

_ORDER_TOTAL_LOOKUP_SQL = """
    SELECT orders.order_id, orders.customer_id, total.*
    FROM {orders} AS orders LEFT JOIN LATERAL order_total(orders.order_id) AS total
"""

_BACKORDER_TOTALS_SQL = """
    SELECT backorders.backorder_order_id, total.order_total AS backorder_total
    FROM {backorders} AS backorders LEFT JOIN LATERAL backorder_total(backorders.backorder_order_id) AS total
"""


def create_total_function(
    spark: SparkSession, name: str, totals_view: str, *, lasting: bool = False
) -> None:
    """Create a SQL table function that returns the row in ``totals_view`` for a given order id, if any."""
    spark.sql(
        _CREATE_TOTAL_FUNCTION_SQL.format(
            lifetime="" if lasting else "TEMPORARY", name=name, totals=totals_view
        )
    )


def register_order_total(extract: Extract) -> None:
    """Register the SQL table function ``order_total(id)``.

    It returns one row if the order exists and has lines, and no rows otherwise. Its argument may be a constant or,
    in a lateral join, a column of another table.
    """
    create_temp_view(order_totals(extract), "order_totals")
    create_total_function(extract.spark, "order_total", "order_totals")


def total_of_order(spark: SparkSession, source_dir: str, *, order_id: int) -> DataFrame:
    """Return one order's total as a single row, or no rows if the order does not exist or has no lines."""
    register_order_total(Extract(spark, source_dir))
    return spark.sql(
        "SELECT * FROM order_total(:order_id)", args={"order_id": order_id}
    )


def order_total_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every sales order with its ``order_total`` result, or nulls if it has no lines."""
    extract = Extract(spark, source_dir)
    register_order_total(extract)
    return spark.sql(_ORDER_TOTAL_LOOKUP_SQL, orders=extract["sales_orders"])


def backorder_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the backorder total for each order with a backorder, or null if the backorder is missing or empty."""
    extract = Extract(spark, source_dir)
    orders = extract["sales_orders"].select("order_id", "backorder_order_id").dropna()
    backorder_ids = materialize_as_parquet(
        orders.select("backorder_order_id").distinct(), "backorders"
    )
    backorders = where_in(extract["sales_orders"], "order_id", backorder_ids)
    create_temp_view(
        compute_totals_join_first(extract["order_lines"], backorders),
        "backorder_totals",
    )
    create_total_function(spark, "backorder_total", "backorder_totals")
    backorder_totals = spark.sql(_BACKORDER_TOTALS_SQL, backorders=backorder_ids)
    return skew_join(orders, backorder_totals, "backorder_order_id")


def invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every invoice with its order's full total, or nulls if it has no order with lines."""
    extract = Extract(spark, source_dir)
    totals = order_totals(extract).select(
        "order_id", F.col("order_id").alias("total_order_id"), "order_total"
    )
    return skew_join(extract["invoices"], totals, "order_id", "left")


def next_week_orders(
    spark: SparkSession, source_dir: str, *, day: date = date(2014, 1, 1), days: int = 7
) -> DataFrame:
    """Stage the order totals, drop those dated before ``day``, and return the orders in the next ``days`` days.

    Orders dated ``day`` remain staged but are not returned. Staging uses a view, so filters are pushed down to
    the source files and only the returned totals are computed.
    """
    extract = Extract(spark, source_dir)
    orders = extract["sales_orders"]
    order_date = F.col("order_date")
    is_upcoming = (order_date > day) & (order_date <= F.date_add(F.lit(day), days))
    with staged(
        compute_totals_join_first(extract["order_lines"], orders), "order_totals"
    ) as totals:
        upcoming_totals = without(totals, order_date < day).filter(is_upcoming)
        return filter_by_key_ranges(
            upcoming_totals, orders.filter(is_upcoming), "order_id"
        )


def largest_orders(
    spark: SparkSession, source_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the top ``count`` orders by total, ranked from 1. Ties are broken by ascending order id."""
    priced_orders = order_totals(Extract(spark, source_dir)).filter(
        F.col("order_total").isNotNull()
    )
    totals = priced_orders.select(
        "order_id", "customer_id", "order_date", "order_total"
    )
    return top_n_rows(totals, [F.desc("order_total"), "order_id"], count, "order_rank")


def unusually_large_orders(
    spark: SparkSession, source_dir: str, *, factor: int = 3
) -> DataFrame:
    """Return orders exceeding ``factor`` times the customer's mean order total, for a credit check.

    The totals are read twice, so they are materialized to avoid aggregating the order lines again.
    """
    totals = materialize_as_parquet(
        order_totals(Extract(spark, source_dir)).drop("order_date"), "order-totals"
    )
    customer_stats = totals.groupBy("customer_id").agg(
        F.sum("order_total").alias("turnover"),
        F.count("order_total").alias("priced_orders"),
    )
    is_large = (
        F.col("order_total") * F.col("priced_orders") > F.col("turnover") * factor
    )
    return (
        skew_join(totals, customer_stats, "customer_id")
        .filter(is_large)
        .select("order_id", "customer_id", "order_total")
    )
