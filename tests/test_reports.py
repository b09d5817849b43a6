"""Report behaviour not covered by SQL parity tests: sort order, non-default arguments, views and functions."""

from datetime import date

import pytest

from tests.extracts import run_duckdb_query
from tests.helpers import NO_COALESCING, to_multiset, configured, values
from tradelens.plans.fulfilment.delivery import delivery_days_by_month
from tradelens.plans.fulfilment.invoicing import orders_not_invoiced
from tradelens.plans.parties.directories import phone_book
from tradelens.plans.sales import pivots, totals
from tradelens.statements import get_job_sql


@pytest.mark.parametrize("report", [delivery_days_by_month, phone_book])
def test_report_sort_order_matches_reference_sql(spark, odd_dir, report):
    with configured(spark, NO_COALESCING):
        assert (
            report(spark, odd_dir).collect()
            == run_duckdb_query(odd_dir, get_job_sql(report))[1]
        )


def test_next_week_orders_excludes_start_date(spark, extract_of):
    days = (9, 10, 11, 13, 14)
    extract = extract_of(
        sales_orders=[
            {"order_id": day, "order_date": date(2015, 6, day)} for day in days
        ],
        order_lines=[{"order_id": day} for day in days],
    )
    assert sorted(
        values(
            totals.next_week_orders(
                spark, extract.folder, day=date(2015, 6, 10), days=3
            )
        )
    ) == [11, 13]


def test_total_of_order_returns_at_most_one_row(spark, extract_of):
    extract = extract_of(
        sales_orders=[{"order_id": order_id} for order_id in (1, 2, 3)],
        order_lines=[{"order_id": 1, "quantity": 4}] * 2
        + [{"order_id": 2, "unit_price": None}, {"order_id": 404}],
    )
    results = [
        totals.total_of_order(spark, extract.folder, order_id=order_id).collect()
        for order_id in (1, 2, 3, 404)
    ]
    assert results == [[(1, 8)], [(2, None)], [], []]


def test_overall_and_membership_pivots_differ_as_documented(spark, extract_of):
    extract = extract_of(
        stock_items=[
            {"stock_item_id": 1, "stock_groups": [{"stock_group_name": "Mugs"}]},
            {"stock_item_id": 2, "stock_groups": [{"stock_group_name": "Toys"}]},
        ],
        sales_orders=[{"order_date": date(2021, 1, 1)}],
        order_lines=[
            {"stock_item_id": 1, "quantity": 3},
            {"stock_item_id": 2, "quantity": 4},
        ],
    )
    years = (2020, 2021)
    groups = ("Mugs", "Board games")
    pivots.group_by_year_overall_pivot(spark, extract.folder, years=years)
    pivots.group_by_year_membership_pivot(spark, extract.folder, years=years)
    json_df = pivots.overall_pivot_as_json(
        spark, extract.folder, years=years, groups=groups
    )

    assert to_multiset(spark.table("overall_units_group_by_year")) == to_multiset(
        [("Mugs", None, 0), ("Toys", None, 0)]
    )
    assert to_multiset(spark.table("overall_units_year_by_group")) == to_multiset(
        [(2021, 7, None), (2021, 0, 0)]
    )
    assert to_multiset(spark.table("units_group_by_year")) == to_multiset(
        [("Mugs", 0, 3), ("Toys", 0, 4)]
    )
    assert values(json_df) == [
        '[{"years":2021,"Mugs":7},{"years":2021,"Mugs":0,"Board games":0}]'
    ]


def test_order_is_confirmed_uninvoiced_when_no_invoice_has_null_order_id(
    spark, extract_of
):
    extract = extract_of(
        sales_orders=[{"order_id": 1}, {"order_id": 2}], invoices=[{"order_id": 1}]
    )
    result_df = orders_not_invoiced(spark, extract.folder).drop(
        "customer_id", "order_date"
    )
    assert result_df.collect() == [(2, True, True)]
