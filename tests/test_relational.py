"""Joins, grouping, ranking and row numbering."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.helpers import (
    NO_COALESCING,
    to_multiset,
    configured,
    get_physical_plan,
    values,
)
from tradelens.operators import grouping, joins
from tradelens.operators.numbering import with_row_number
from tradelens.sources.literals import create_literal_df


def make_single_column_df(spark, items, schema="x int"):
    return create_literal_df(spark, [(item,) for item in items], schema)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    df = create_literal_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "x int, name string"
    )
    lookup_df = create_literal_df(
        spark, [(1, 10), (1, 11), (3, 30), (None, 0)], "x bigint, code int"
    )
    assert to_multiset(joins.skew_join(df, lookup_df, "x", how)) == to_multiset(
        df.join(lookup_df, "x", how)
    )


def test_join_any_key_returns_each_matching_pair_once(spark):
    df = create_literal_df(
        spark, [(1, 1), (None, 2), (1, 2), (7, None)], "a int, b int"
    )
    joined_df = joins.join_any_key(
        df, ["a", "b"], make_single_column_df(spark, [1, 2, None]), "x"
    )
    assert to_multiset(joined_df) == to_multiset(
        [(1, 1, 1), (None, 2, 2), (1, 2, 1), (1, 2, 2)]
    )


@pytest.mark.parametrize(
    ("excluded", "kept"), [([1], [2]), ([1, None], []), ([], [1, 2, None])]
)
def test_not_in_follows_three_valued_logic(spark, excluded, kept):
    result_df = joins.where_not_in(
        make_single_column_df(spark, [1, 2, None]),
        "x",
        make_single_column_df(spark, excluded),
    )
    assert to_multiset(result_df) == to_multiset((item,) for item in kept)


def test_cross_join_summary_returns_cartesian_product(spark):
    df = make_single_column_df(spark, [1, 2])
    summary_df = make_single_column_df(spark, ["a", "b"], "y string")
    assert to_multiset(joins.cross_join_summary(df, summary_df, 2)) == to_multiset(
        [(1, "a"), (1, "b"), (2, "a"), (2, "b")]
    )
    assert to_multiset(
        joins.cross_join_summary(df, summary_df.limit(0), 2, outer=True)
    ) == to_multiset([(1, None), (2, None)])


def test_cross_join_summary_over_row_limit_raises_instead_of_truncating(spark):
    with pytest.raises(Py4JJavaError, match="more than 2 rows"):
        joins.cross_join_summary(
            make_single_column_df(spark, [1]), spark.range(3), 2
        ).collect()


def test_distinct_normalized_keeps_lexicographically_smallest_variant(spark):
    names_df = make_single_column_df(
        spark, ["b ", "B ", "B", " b", None, None], "x string"
    )
    assert to_multiset(grouping.distinct_normalized(names_df)) == to_multiset(
        [("B",), (" b",), (None,)]
    )


def test_except_normalized_deduplicates_and_is_null_safe(spark):
    left_df, right_df = (
        make_single_column_df(spark, items, "x string")
        for items in (["a", "a", None, "c", "C"], ["A ", None])
    )
    assert values(grouping.except_normalized(left_df, right_df)) == ["C"]


def test_top_n_per_group_ranks_ties_equally_with_gaps(spark):
    counts_df = create_literal_df(
        spark, [(1, 5), (1, 5), (1, 3), (1, 2), (2, 1)], "city int, n int"
    )
    ranked_df = grouping.top_n_per_group(counts_df, ["city"], [F.desc("n")], places=3)
    assert to_multiset(ranked_df) == to_multiset(
        [(1, 5, 1), (1, 5, 1), (1, 3, 3), (2, 1, 1)]
    )


def test_pivot_leaves_empty_cells_null_and_excludes_unlisted_values(spark):
    sales_df = create_literal_df(
        spark,
        [(1, "a", 2), (1, "a", 3), (1, "z", 9), (2, "z", 9)],
        "key int, kind string, n int",
    )
    pivot_df = grouping.pivot_sum(
        sales_df, ["key"], "kind", {"a": "first", "b": "second"}, "n"
    )
    assert pivot_df.columns == ["key", "first", "second"]
    assert to_multiset(pivot_df) == to_multiset([(1, 5, None), (2, None, None)])


@pytest.mark.parametrize("size", [0, 2, 500])
def test_row_numbers_are_consecutive_and_sorted_across_partitions(spark, size):
    items = random.Random(4).choices([None, *range(-20, 20)], k=size)
    with configured(spark, NO_COALESCING):
        numbered_df = with_row_number(
            spark.createDataFrame([(item,) for item in items], "x int"),
            ["x"],
            "n",
            start=2**60,
        )
    sorted_items = sorted(items, key=lambda item: (item is not None, item))
    assert numbered_df.collect() == list(enumerate(sorted_items, start=2**60))


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    with configured(spark, NO_COALESCING):
        numbered_df = with_row_number(
            spark.range(1000, numPartitions=4).withColumn("x", F.col("id") % 7),
            ["x"],
            "n",
        )
    original_rows = numbered_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered_df.collect() == original_rows
    assert "Exchange" not in get_physical_plan(numbered_df)


def test_range_partition_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr("tradelens.operators.numbering._MOST_RANGES", 2)
    numbered_df = with_row_number(spark.range(100), [F.desc("id")], "n")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() == 2
    assert numbered_df.collect() == list(enumerate(range(99, -1, -1), start=1))
