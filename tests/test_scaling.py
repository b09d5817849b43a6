"""Tests for query plan properties that determine scalability on large, skewed data."""

import re
from datetime import date

from pyspark.sql import functions as F

from tests.extracts import make_rows
from tests.helpers import (
    NO_BROADCAST,
    NO_COALESCING,
    to_multiset,
    configured,
    get_expected_rows,
    get_physical_plan,
)
from tradelens.functions.dates import on_days
from tradelens.operators import joins
from tradelens.operators.numbering import running_totals
from tradelens.plans.common import compute_totals_for_orders
from tradelens.plans.parties.accounts import account_statements
from tradelens.plans.purchasing.inspection import shred_purchase_records
from tradelens.plans.sales import items, rankings, totals
from tradelens.plans.stock import allocation
from tradelens.plans.warehouse import reporting
from tradelens.plans.warehouse.audits import order_fact_lookup_audit
from tradelens.plans.warehouse.order_facts import ORDER_LINE_STAGING, stage_order_lines

# Lower the AQE thresholds so that a few kilobytes trigger skew handling, instead of the default hundreds of megabytes.
SKEW_JOIN_CONF = NO_BROADCAST | {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark):
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    facts = spark.range(30_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup = facts.select("key").distinct()

    def get_max_partition_size(joined_df):
        partition_stats = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("payload")
        )
        return max(partition.rows for partition in partition_stats.collect())

    with configured(spark, SKEW_JOIN_CONF | NO_COALESCING):
        assert get_max_partition_size(facts.join(lookup, "key")) >= 10_000
        assert get_max_partition_size(joins.skew_join(facts, lookup, "key")) <= 5_000


def test_duplicate_lines_are_numbered_across_multiple_tasks(
    spark, extract_of, warehouse
):
    staging = warehouse.create(ORDER_LINE_STAGING)
    with configured(spark, NO_COALESCING):
        stage_order_lines(
            extract_of(sales_orders=[{}], order_lines=[{}] * 400), staging, F.lit(True)
        )
    rows_per_file = staging.read().groupBy(F.input_file_name()).count().collect()
    assert max(row["count"] for row in rows_per_file) <= 200


def test_year_filter_is_pushed_down_and_columns_are_pruned(spark, odd_dir):
    with configured(spark, FULL_PLAN_CONF):
        plan = get_physical_plan(items.sold_by_item(spark, odd_dir, year=2014))
    assert (
        "GreaterThanOrEqual(order_date,2014-01-01), LessThanOrEqual(order_date,2014-12-31)"
        in plan
    )
    assert (
        "ReadSchema: struct<order_id:bigint,stock_item_id:bigint,quantity:int>" in plan
    )


def test_date_and_id_range_filters_are_pushed_down_through_staged_view(
    spark, extract_of
):
    extract = extract_of(
        sales_orders=[
            {"order_id": day, "order_date": date(2015, 3, day)} for day in range(1, 20)
        ]
    )
    with configured(spark, FULL_PLAN_CONF):
        plan = get_physical_plan(
            totals.next_week_orders(spark, extract.folder, day=date(2015, 3, 1))
        )
    assert (
        "GreaterThan(order_date,2015-03-01), LessThanOrEqual(order_date,2015-03-08)"
        in plan
    )
    (scan,) = [line for line in plan.splitlines() if "order_lines.parquet" in line]
    assert "GreaterThanOrEqual(order_id,2), LessThanOrEqual(order_id,8)" in scan


def test_literal_order_id_is_pushed_down_through_table_function(spark, odd_dir):
    with configured(spark, FULL_PLAN_CONF):
        assert (
            get_physical_plan(totals.total_of_order(spark, odd_dir, order_id=42)).count(
                "EqualTo(order_id,42)"
            )
            == 2
        )


def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(rankings.top_items_per_state_year(spark, odd_dir))
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial")
        for line in plan.splitlines()
    )


def get_lines_scan(df):
    with configured(df.sparkSession, FULL_PLAN_CONF):
        (scan,) = [
            line
            for line in get_physical_plan(df).splitlines()
            if "order_lines.parquet" in line
        ]
    return scan


def test_separate_id_range_is_pushed_down_for_each_day(extract_of):
    extract = extract_of(
        sales_orders=[
            {"order_id": n, "order_date": date(2015, 3, n // 10)}
            for n in range(10, 300)
        ]
    )
    orders = extract["sales_orders"].filter(
        on_days("order_date", [date(2015, 3, 2), date(2015, 3, 28)])
    )
    scan = get_lines_scan(compute_totals_for_orders(extract, orders))
    for lower, upper in ((20, 29), (280, 289)):
        assert (
            f"And(GreaterThanOrEqual(order_id,{lower}),LessThanOrEqual(order_id,{upper}))"
            in scan
        )


def test_bounded_number_of_ranges_covers_sparse_keys(spark):
    keys = [
        -(2**63),
        2**63 - 1,
        0,
        *(sign * 3**power for power in range(39) for sign in (1, -1)),
    ]
    ranges = joins.compute_key_ranges(
        spark.createDataFrame([(key,) for key in [*keys, None]], "key bigint"), "key"
    )
    assert 1 < len(ranges) <= 24
    assert all(any(lower <= key <= upper for lower, upper in ranges) for key in keys)


def test_account_statements_scan_only_lines_in_period(spark, extract_of):
    extract = extract_of(
        sales_orders=[
            {"order_id": n, "order_date": date(2014 + n // 5, 1, 1)} for n in range(20)
        ]
    )
    scan = get_lines_scan(account_statements(spark, extract.folder))
    assert "GreaterThanOrEqual(order_id,10), LessThanOrEqual(order_id,14)" in scan


def test_backorder_values_applies_semi_join_before_aggregation(spark, odd_dir):
    with configured(spark, NO_BROADCAST):
        assert (
            "LeftSemi"
            in get_physical_plan(totals.backorder_values(spark, odd_dir)).partition(
                "partial_sum"
            )[2]
        )


def test_shredding_parses_each_payload_once_before_shuffle(spark, odd_dir):
    after_shuffle, before_shuffle = get_physical_plan(
        shred_purchase_records(spark, odd_dir)
    ).split("Exchange")
    assert "payload" not in after_shuffle
    assert before_shuffle.count("regexp_replace") == 1


def test_lookup_audit_summary_does_not_recompute_joins(spark, odd_dir):
    assert "Join" not in get_physical_plan(order_fact_lookup_audit(spark, odd_dir))


def test_summary_partition_count_scales_with_line_count(spark, extract_of, monkeypatch):
    monkeypatch.setattr(reporting, "_ROWS_PER_TASK", 10, raising=False)
    parallelism = spark.sparkContext.defaultParallelism
    for num_tasks in (2 * parallelism, 6 * parallelism):
        extract = extract_of(
            sales_orders=[{}], order_lines=make_rows("order_id", *range(10 * num_tasks))
        )
        with configured(spark, NO_BROADCAST):
            plan = get_physical_plan(reporting.sales_summary(extract))
        partition_counts = re.findall(
            r"Exchange .*\b(?:slice|order_id|customer_id)#.*, (\d+)\), ", plan
        )
        assert set(map(int, partition_counts)) == {num_tasks}


def test_summary_counts_customer_once_across_partitions(spark, extract_of):
    orders = [(n, n % 7 if n % 2 else 1, date(2013 + n % 3, 1, 1)) for n in range(60)]
    lines = [(n % 61, n % 4, n % 9 - 2, n % 5 or None) for n in range(400)]
    items = [
        (1, make_rows("stock_group_id", 7, 7, 8)),
        (2, make_rows("stock_group_id", 8, None)),
        (3, []),
    ]
    extract = extract_of(
        sales_orders=make_rows("order_id customer_id order_date", *orders),
        order_lines=make_rows("order_id stock_item_id quantity unit_price", *lines),
        stock_items=make_rows("stock_item_id stock_groups", *items),
        companies=make_rows(
            "company_id delivery_city_id", (1, 1), (2, 1), (3, 2), (4, 404)
        ),
        city_versions=make_rows("city_id state_province_id", (1, 10), (1, 11), (2, 20)),
    )
    with configured(spark, NO_BROADCAST):
        assert to_multiset(reporting.sales_summary(extract)) == get_expected_rows(
            reporting.sales_summary_mart, extract.folder
        )


def test_summary_shuffles_one_row_per_customer_for_all_stock_groups(
    spark, extract_of, monkeypatch
):
    extract = extract_of(
        sales_orders=make_rows("order_id customer_id", *[(n, n) for n in range(500)]),
        order_lines=make_rows("order_id", *range(500)),
        stock_items=[{"stock_groups": make_rows("stock_group_id", *range(9))}],
        companies=make_rows("company_id", *range(500)),
        city_versions=[{}],
    )
    dataframe_cls = type(extract["sales_orders"])
    shuffle_inputs = []
    original_repartition = dataframe_cls.repartition

    def spy_repartition(df, *args):
        shuffle_inputs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    assert to_multiset(reporting.sales_summary(extract)) == get_expected_rows(
        reporting.sales_summary_mart, extract.folder
    )
    max_partial_aggregate_rows = 10 * spark.sparkContext.defaultParallelism
    assert max(df.count() for df in shuffle_inputs) <= 500 + max_partial_aggregate_rows


def test_fifo_allocation_range_partitions_only_skewed_item_across_tasks(
    spark, extract_of, monkeypatch
):
    lines = make_rows(
        "order_id stock_item_id", *[(n, n % 100 if n % 2 else 0) for n in range(2_000)]
    )
    extract = extract_of(
        stock_items=make_rows("stock_item_id", *range(100)),
        purchase_order_lines=make_rows(
            "stock_item_id ordered_outers", *[(item, 500) for item in range(100)]
        ),
        sales_orders=make_rows("order_id", *range(2_000)),
        order_lines=lines,
    )
    sorted_row_counts = []

    def spy_running_totals(df, *args):
        sorted_row_counts.append(df.count())
        return running_totals(df, *args)

    monkeypatch.setattr(allocation, "running_totals", spy_running_totals)
    monkeypatch.setattr(allocation, "_ENTRIES_PER_TASK", 100, raising=False)
    with configured(spark, NO_COALESCING):
        allocations = allocation.stock_fifo_allocation(spark, extract.folder)
        partition_sizes = (
            allocations.filter("stock_item_id = 0")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(sorted_row_counts) == 1_002
    assert max(row["count"] for row in partition_sizes) <= 500
    assert to_multiset(allocations) == get_expected_rows(
        allocation.stock_fifo_allocation, extract.folder
    )
