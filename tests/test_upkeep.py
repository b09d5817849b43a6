"""Hand-computed cases for dimension history, length limits, published definitions, sales summary and FIFO allocation."""

import random
from datetime import date, datetime

import pytest

from tests.extracts import make_rows
from tests.helpers import (
    NO_COALESCING,
    SimulatedCrash,
    simulate_restart,
    to_multiset,
    configured,
    crash,
    get_expected_rows,
    stored,
)
from tradelens.plans.stock.allocation import stock_fifo_allocation
from tradelens.plans.warehouse import bounded_texts, member_versions, reporting


def make_may_timestamp(day):
    return datetime(2017, 5, day)


def test_scd2_merge_applies_changes_in_order_and_is_idempotent(
    spark, extract_of, warehouse, monkeypatch
):
    extract = extract_of(
        dimension_keys=[
            {"dimension_key": 7, "city_id": 1, "valid_from": make_may_timestamp(2)}
        ],
        member_changes=make_rows(
            "change_id changed_at city_id is_deleted member_name",
            *[
                (1, make_may_timestamp(1), 1, False, "too early"),
                (9, make_may_timestamp(3), 1, False, "a"),
                (2, make_may_timestamp(4), 1, False, "a"),
            ],
            *[
                (3, make_may_timestamp(5), 1, False, "A"),
                (4, make_may_timestamp(5), 1, True, None),
                (5, make_may_timestamp(6), 1, False, "A"),
            ],
            *[
                (6, make_may_timestamp(7), 1, True, None),
                (7, make_may_timestamp(8), 1, True, None),
                (8, make_may_timestamp(8), None, False, "no member"),
            ],
        ),
    )
    member_versions.dimension_version_merge(
        spark, extract.folder, warehouse.folder.url, run_ends=[]
    )

    def run_merge(should_crash=False):
        tables = member_versions.MEMBER_VERSIONS, member_versions.MERGED_CHANGES
        versions, merged_changes = map(simulate_restart(warehouse).open, tables)
        if should_crash:
            monkeypatch.setattr(versions, "refresh", crash)
        member_versions.merge_member_changes(
            extract["member_changes"], versions, merged_changes, None, None
        )
        return to_multiset(
            versions.read().select(
                "dimension_key", "member_name", "valid_from", "valid_to"
            )
        )

    with pytest.raises(SimulatedCrash):
        run_merge(should_crash=True)
    expected_history = [
        (7, None, make_may_timestamp(2), make_may_timestamp(3)),
        (8, "a", make_may_timestamp(3), make_may_timestamp(5)),
        (9, "A", make_may_timestamp(5), make_may_timestamp(5)),
        (10, "A", make_may_timestamp(6), make_may_timestamp(7)),
    ]
    assert run_merge() == run_merge() == to_multiset(expected_history)


def test_load_truncates_only_padding_and_quarantines_rows_over_length_limit(
    spark, extract_of, warehouse
):
    within_limit = "🧩" * 49
    over_limit = "🧩" * 50 + "!"
    lines = make_rows(
        "description package_type_name",
        (within_limit + " " * 9, "Box "),
        (over_limit, "x" * 51),
        ("", "x" * 52),
    )
    report = bounded_texts.declared_length_load(
        spark, extract_of(order_lines=lines).folder, warehouse.folder.url
    )
    assert to_multiset(report) == to_multiset(
        [
            ("description", 100, 101, 1, 1, 2),
            ("package_type_name", 50, 52, 2, 1, 2),
            ("item_range", 255, None, 0, 0, 0),
            ("shelf_life", 255, None, 0, 0, 0),
        ]
    )
    valid_df = stored(warehouse, "bounded_order_lines").select(
        "description", "package_type_name"
    )
    assert to_multiset(valid_df) == to_multiset([(within_limit + "  ", "Box ")])
    quarantined_df = stored(warehouse, "bounded_order_lines_quarantine").select(
        "description", "overlong_columns"
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [
            (over_limit, ["description", "package_type_name"]),
            ("", ["package_type_name"]),
        ]
    )


def test_publish_definitions_is_idempotent_and_visible_to_other_sessions(
    spark, extract_of, warehouse
):
    extract = extract_of(
        stock_items=[
            {"stock_groups": make_rows("stock_group_name", "Mugs", "Mugs", None)}
        ],
        sales_orders=[{}],
        order_lines=make_rows("order_id quantity", (1, 4), (1, 4), (404, 1)),
    )
    for table in ("stock_items", "sales_orders", "order_lines"):
        warehouse.save(table, extract[table])
    for _ in range(2):
        reporting.publish_definitions(warehouse)
    other_session = spark.newSession()
    other_session.sql(f"USE {warehouse.database}")
    assert to_multiset(
        other_session.sql("SELECT * FROM order_total(1)")
    ) == to_multiset([(1, 8)])
    assert to_multiset(other_session.table("units_by_group_year")) == to_multiset(
        [("Mugs", 2015, 8)]
    )


def test_summary_counts_each_line_order_and_customer_once_per_subtotal(run):
    summary = run(
        reporting.sales_summary_mart,
        stock_items=[{"stock_groups": make_rows("stock_group_id", 7, 7, 8)}],
        sales_orders=make_rows(
            "order_id order_date", (1, date(2014, 1, 1)), (2, date(2015, 1, 1))
        ),
        order_lines=make_rows(
            "order_id stock_item_id quantity unit_price",
            *[(1, 1, 2, 3)] * 2,
            (2, 404, -1, None),
        ),
    )
    assert to_multiset(
        summary.filter("summary_level >= 6").drop("order_year", "state_province_id")
    ) == to_multiset(
        [
            (6, 7, 2, 1, 1, 4, 12),
            (6, 8, 2, 1, 1, 4, 12),
            (6, None, 1, 1, 1, -1, None),
            (7, None, 3, 2, 1, 3, 12),
        ]
    )


def test_summary_keeps_null_keys_and_counts_duplicate_orders_companies_and_items(run):
    day = date(2015, 1, 1)
    stock_groups = make_rows("stock_group_id", 7)
    summary = run(
        reporting.sales_summary_mart,
        stock_items=make_rows(
            "stock_item_id stock_groups",
            (1, stock_groups),
            (2, stock_groups),
            (2, stock_groups),
        ),
        companies=make_rows(
            "company_id delivery_city_id", (0, 1), (1, 2), (1, 2), (None, 1)
        ),
        city_versions=make_rows("city_id state_province_id", (1, 10), (2, 20)),
        sales_orders=make_rows(
            "order_id customer_id order_date",
            (1, 0, day),
            (1, 0, day),
            (2, 1, day),
            (3, None, None),
        ),
        order_lines=make_rows(
            "order_id stock_item_id quantity unit_price",
            *[
                (1, 1, 2, 3),
                (2, 1, 5, None),
                (3, 2, 1, 1),
                (3, None, None, 1),
                (None, 1, 1, 1),
            ],
        ),
    )
    assert to_multiset(summary.filter("summary_level IN (0, 7)")) == to_multiset(
        [
            *[(0, 2015, 10, 7, 2, 2, 1, 4, 12), (0, 2015, 20, 7, 2, 2, 2, 10, None)],
            *[
                (0, None, None, 7, 2, 1, 1, 2, 2),
                (0, None, None, None, 1, 1, 1, None, None),
            ],
            (7, None, None, None, 7, 5, 4, 16, 14),
        ]
    )


def test_summary_is_empty_without_order_lines(run):
    assert run(reporting.sales_summary_mart, sales_orders=[{}]).isEmpty()


def test_allocates_units_in_fifo_order(run):
    allocations = run(
        stock_fifo_allocation,
        stock_items=make_rows("stock_item_id quantity_per_outer", (1, 5), (2, 5)),
        purchase_order_lines=make_rows(
            "purchase_order_id order_date stock_item_id ordered_outers",
            *[
                (20, date(2015, 6, 1), 1, 1),
                (10, date(2015, 6, 9), 1, 1),
                (10, date(2015, 6, 9), 2, 2),
            ],
        ),
        sales_orders=make_rows(
            "order_id order_date", (1, date(2015, 6, 3)), (2, date(2015, 6, 4))
        ),
        order_lines=make_rows(
            "order_id stock_item_id quantity",
            (1, 1, 7),
            (2, 1, 4),
            (1, 2, -3),
            (2, 2, 1),
        ),
    )
    first_item_rows = [
        (1, 20, 1, 5, 2),
        (1, 10, 1, 2, -6),
        (1, 10, 2, 3, -5),
        (1, None, 2, 1, None),
    ]
    second_item_rows = [(2, 10, 2, 1, -5), (2, 10, None, 9, None)]
    assert to_multiset(allocations.drop("purchase_date", "sale_date")) == to_multiset(
        first_item_rows + second_item_rows
    )


def test_allocations_are_unchanged_by_range_partitioning(spark, odd_dir):
    with configured(spark, NO_COALESCING):
        assert to_multiset(stock_fifo_allocation(spark, odd_dir)) == get_expected_rows(
            stock_fifo_allocation, odd_dir
        )


@pytest.mark.parametrize(
    "unknown_items", [[], range(100, 300)], ids=["best seller", "ordinary item"]
)
def test_allocation_sorts_nulls_last_and_counts_duplicate_orders_and_items(
    run, unknown_items
):
    june_1 = date(2015, 6, 1)
    june_2 = date(2015, 6, 2)
    allocations = run(
        stock_fifo_allocation,
        stock_items=make_rows(
            "stock_item_id quantity_per_outer",
            (1, 2),
            (2, 3),
            (2, 3),
            (3, None),
            (4, -2),
            (None, 1),
        ),
        purchase_order_lines=make_rows(
            "purchase_order_id order_date stock_item_id ordered_outers",
            *[
                (10, None, 1, 2),
                (None, june_1, 1, 1),
                (30, june_1, 1, 1),
                (40, june_1, 1, None),
                (50, june_1, 1, 0),
            ],
            *[
                (10, june_1, 2, 1),
                (10, june_1, 3, 1),
                (10, june_1, 4, -1),
                (20, june_1, 4, 1),
                (10, june_1, None, 1),
            ],
            *[(10, june_1, item, 1) for item in unknown_items],
        ),
        sales_orders=make_rows(
            "order_id order_date",
            (1, None),
            (2, june_2),
            (2, june_2),
            (3, june_2),
            (None, june_1),
        ),
        order_lines=make_rows(
            "order_id stock_item_id quantity",
            *[
                (1, 1, 5),
                (2, 1, 3),
                (2, 1, -1),
                (3, 1, None),
                (404, 1, 1),
                (None, 1, 1),
            ],
            *[(3, 2, 2), (3, 3, 7), (3, None, 1), (3, 99, 1)],
        ),
    )
    assert to_multiset(allocations) == to_multiset(
        [
            *[(1, 30, june_1, 2, june_2, 2, 1), (1, None, june_1, 2, june_2, 2, 1)],
            *[(1, 10, None, 1, None, 4, None), (1, None, None, 1, None, 1, None)],
            *[(2, 10, june_1, 3, june_2, units, 1) for units in (2, 1, 1)],
            (2, 10, june_1, None, None, 2, None),
            (3, None, None, 3, june_2, 7, None),
            (4, 10, june_1, None, None, 2, None),
        ]
    )


@pytest.mark.parametrize("outer", [1, 2**31 - 1], ids=["small packs", "huge packs"])
def test_lots_and_demands_spanning_multiple_buckets_are_fully_allocated(
    spark, extract_of, monkeypatch, outer
):
    monkeypatch.setattr(
        "tradelens.plans.stock.allocation._ENTRIES_PER_TASK", 10, raising=False
    )
    rng = random.Random(5)
    quantities = [0, 1, 1, 1, 2, 2, 3, 90]
    purchases = [
        (
            n,
            make_may_timestamp(rng.randint(1, 9)).date(),
            n % 7 // 3,
            rng.choice(quantities),
        )
        for n in range(150)
    ]
    lines = [
        (rng.randrange(200), rng.choice([1, 1, 1, 2, 3, n]), rng.choice(quantities))
        for n in range(400)
    ]
    extract = extract_of(
        stock_items=make_rows(
            "stock_item_id quantity_per_outer",
            (0, outer),
            *[(item, 1) for item in range(1, 300)],
        ),
        purchase_order_lines=make_rows(
            "purchase_order_id order_date stock_item_id ordered_outers",
            *purchases,
            (150, make_may_timestamp(5).date(), 0, 2**29),
        ),
        sales_orders=make_rows(
            "order_id order_date",
            *[(n, make_may_timestamp(rng.randint(1, 9)).date()) for n in range(200)],
        ),
        order_lines=make_rows("order_id stock_item_id quantity", *lines),
    )
    assert to_multiset(
        stock_fifo_allocation(spark, extract.folder)
    ) == get_expected_rows(stock_fifo_allocation, extract.folder)
