"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import Counter

from tests.extracts import run_duckdb_query
from tradelens.plans.sales.groups import approx_buyers_by_group_year
from tradelens.plans.sales.rankings import approx_best_sellers

EXACT_BUYERS_SQL = """
    SELECT link.stock_group_id AS group_id, year(order_date) AS order_year, count(DISTINCT customer_id)
    FROM (SELECT stock_item_id, unnest(stock_groups) AS link FROM stock_items)
    JOIN order_lines USING (stock_item_id)
    JOIN sales_orders USING (order_id)
    WHERE group_id IS NOT NULL
    GROUP BY group_id, ROLLUP (order_year)
"""


def test_approx_buyer_counts_are_within_three_percent(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    exact_counts = {
        (group, year): count
        for group, year, count in run_duckdb_query(source_dir, EXACT_BUYERS_SQL)[1]
    }
    estimates = approx_buyers_by_group_year(spark, source_dir).collect()
    assert Counter(row[:2] for row in estimates) == Counter(exact_counts.keys())
    assert all(
        abs(estimate - exact_counts[group, year]) <= 0.03 * exact_counts[group, year]
        for group, year, estimate in estimates
    )


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark, extract_of):
    exact_counts = Counter({-1: 20_000, -2: 300, -3: 239}) + Counter(range(39_461))
    extract = extract_of(
        order_lines=[{"stock_item_id": item_id} for item_id in exact_counts.elements()]
    )
    best_sellers = approx_best_sellers(spark, extract.folder).collect()
    assert sorted(row.stock_item_id for row in best_sellers) == [-2, -1]
    assert all(
        row.total_lines == 60_000
        and abs(row.approx_lines - exact_counts[row.stock_item_id]) <= 60
        for row in best_sellers
    )


def test_empty_input_returns_no_best_sellers(spark, extract_of):
    assert approx_best_sellers(spark, extract_of().folder).collect() == []
