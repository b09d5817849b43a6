"""Load behaviour on reruns, failure recovery and source data changes."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import (
    SimulatedCrash,
    simulate_restart,
    to_multiset,
    crash,
    get_expected_rows,
    stored,
    values,
)
from tradelens.plans.fulfilment import records
from tradelens.plans.parties.cities import apply_city_changes, city_change_merge
from tradelens.plans.warehouse import (
    audits,
    daily_orders,
    dimensions,
    increments,
    marts,
    nightly,
    order_facts,
)
from tradelens.sources.extract import Extract

DAY = date(2015, 6, 1)


def test_duplicate_daily_load_is_logged_and_leaves_target_unchanged(
    extract_of, warehouse, caplog
):
    extract = extract_of(
        sales_orders=[
            {"order_id": 1, "order_date": DAY},
            {"order_id": 2, "order_date": DAY},
        ],
        order_lines=[{"order_id": 1, "quantity": -1, "unit_price": Decimal("12.99")}],
    )
    target = warehouse.create(daily_orders.DAILY_ORDERS)
    assert daily_orders.load_day(extract, DAY, target).accepted
    assert daily_orders.load_day(extract, DAY, target).stored_keys == 1
    assert "Rejected a batch" in caplog.text
    assert to_multiset(target.read()) == to_multiset([(1, DAY, -12, 1)])


def test_backfill_loads_missing_days_before_and_after_existing_data(
    extract_of, warehouse
):
    extract = extract_of(
        sales_orders=[
            {"order_id": day, "order_date": date(2015, 6, day)} for day in (1, 2, 3)
        ],
        order_lines=[{"order_id": day} for day in (1, 2, 3)],
    )
    target = warehouse.open(daily_orders.ORDER_TOTALS)
    daily_orders.backfill_days(extract, date(2015, 6, 2), date(2015, 6, 3), target, 1)
    target = simulate_restart(warehouse).open(daily_orders.ORDER_TOTALS)
    daily_orders.backfill_days(extract, None, None, target, 2)
    assert to_multiset(target.read().select("order_id", "load_run")) == to_multiset(
        [(1, 2), (2, 1), (3, 2)]
    )


def test_fact_load_rerun_overwrites_staging_and_appends_facts(
    spark, odd_dir, warehouse
):
    row_count = get_expected_rows(order_facts.order_fact_load, odd_dir).total()
    order_facts.order_fact_load(spark, odd_dir, warehouse.folder.url)
    fact_df = order_facts.order_fact_load(
        spark, odd_dir, warehouse.folder.url, lineage_key=9
    )
    staging_df = stored(warehouse, "order_staging")
    assert to_multiset(fact_df.groupBy("lineage_key").count()) == to_multiset(
        [(8, row_count), (9, row_count)]
    )
    assert to_multiset(staging_df.groupBy("lineage_key").count()) == to_multiset(
        [(9, row_count)]
    )
    assert len(staging_df.columns) == 24


def test_incremental_load_replaces_edited_orders_and_is_idempotent(
    extract_of, warehouse
):
    def make_order(order_id, order_month, edited_month):
        edited_at = datetime(2015, edited_month, 5)
        return {
            "order_id": order_id,
            "order_date": date(2015, order_month, 1),
            "last_edited_when": edited_at,
        }

    initial_extract = extract_of(
        sales_orders=[
            make_order(1, 1, 1),
            make_order(2, 1, 1),
            make_order(3, 2, 2),
            make_order(4, 3, 3),
        ],
        order_lines=[{"order_id": order_id} for order_id in (1, 2, 3, 4, 4)],
    )
    increments.load_increment(initial_extract, warehouse, datetime(2015, 3, 31), 8)

    # Order 2 moves to another month, order 3's line is deleted, and order 4 falls in the lookback window.
    updated_extract = extract_of(
        sales_orders=[
            make_order(1, 1, 1),
            make_order(2, 6, 7),
            make_order(3, 2, 7),
            make_order(4, 3, 3),
        ],
        order_lines=[{"order_id": order_id} for order_id in (1, 2, 4, 4)],
    )
    for _ in range(2):
        warehouse = simulate_restart(warehouse)
        increments.load_increment(updated_extract, warehouse, None, 9)
        fact_df = (
            warehouse.open(increments.INCREMENTAL_FACT)
            .read()
            .select("order_id", "order_month", "lineage_key")
        )
        assert to_multiset(fact_df) == to_multiset(
            [(1, date(2015, 1, 1), 8), (2, DAY, 9), *[(4, date(2015, 3, 1), 9)] * 2]
        )
        load_log_df = warehouse.open(increments.LOAD_LOG).read()
        assert to_multiset(load_log_df) == to_multiset(
            [(8, datetime(2015, 3, 31), 5), (9, datetime(2015, 7, 5), 3)]
        )


def test_restart_skips_logged_increments(spark, extract_of, warehouse, monkeypatch):
    extract_dir = extract_of(sales_orders=[{}], order_lines=[{}]).folder
    load_calls = []
    cutoffs = [datetime(2015, 1, 1), datetime(2016, 1, 1)]
    increments.order_fact_incremental_load(
        spark, extract_dir, warehouse.folder.url, cutoffs=cutoffs
    )
    monkeypatch.setattr(
        increments, "load_increment", lambda *args: load_calls.append(args[2:])
    )
    increments.order_fact_incremental_load(
        spark, extract_dir, simulate_restart(warehouse).folder.url
    )
    assert load_calls == [(None, 10)]


def test_purchase_order_with_conflicting_suppliers_is_quarantined_until_corrected(
    spark, extract_of, warehouse
):
    def load_headers(*second_order_supplier_ids):
        lines = [
            {},
            *(
                {"purchase_order_id": 2, "supplier_id": supplier_id}
                for supplier_id in second_order_supplier_ids
            ),
        ]
        extract_dir = extract_of(purchase_order_lines=lines).folder
        return to_multiset(
            marts.purchase_order_headers(spark, extract_dir, warehouse.folder.url)
        )

    assert load_headers(5, 6) == to_multiset(
        [(1, 1, DAY, 1, True), (2, None, DAY, 2, False)]
    )
    assert values(stored(warehouse, "purchase_order_rejects")) == [2]
    assert load_headers(5, 5) == to_multiset(
        [(1, 1, DAY, 1, True), (2, 5, DAY, 2, True)]
    )


def test_nightly_run_resumes_from_failed_stage(spark, odd_dir, warehouse, monkeypatch):
    expected = get_expected_rows(nightly.warehouse_nightly_run, odd_dir)

    def run_nightly(failing_stage=None):
        with monkeypatch.context() as patch:
            if failing_stage:
                patch.setitem(nightly.STAGES, failing_stage, crash)
            return to_multiset(
                nightly.warehouse_nightly_run(
                    spark, odd_dir, simulate_restart(warehouse).folder.url
                )
            )

    with pytest.raises(SimulatedCrash):
        run_nightly(failing_stage="facts")
    assert run_nightly(failing_stage="countries") == expected
    assert run_nightly() == expected
    assert to_multiset(stored(warehouse, "nightly_stage_log")) == to_multiset(
        (n, stage) for n in (1, 2) for stage in nightly.STAGES
    )


def test_missing_dimension_members_are_inserted_once_with_unbounded_validity(
    spark, odd_dir, warehouse
):
    extract = Extract(spark, odd_dir)
    table = warehouse.save("dimension_keys", extract["dimension_keys"])
    inserted_count = dimensions.add_missing_members(extract, table).count()
    assert dimensions.add_missing_members(extract, table).isEmpty()
    new_rows = to_multiset(table.read()) - to_multiset(extract["dimension_keys"])
    assert table.read().count() == extract["dimension_keys"].count() + inserted_count
    assert [row[-2:] for row in new_rows] == [
        (datetime(1, 1, 1), datetime(9999, 12, 31))
    ] * inserted_count


def test_retention_delete_can_be_retried_after_partial_failure(
    extract_of, warehouse, monkeypatch
):
    cutoff = datetime(2014, 1, 1)
    delivery_times = {1: datetime(2013, 12, 31, 23, 59), 2: cutoff, 3: None}
    extract = extract_of(
        invoices=[
            {"invoice_id": key, "confirmed_delivery_time": time}
            for key, time in delivery_times.items()
        ],
        invoice_lines=[
            {"invoice_line_id": key, "invoice_id": key} for key in (1, 2, 3, 404)
        ],
    )
    invoices, lines = records.store_invoices(extract, warehouse)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(records, "delete_where", crash)
        records.delete_delivered_before(cutoff, invoices, lines)
    for _ in range(2):
        records.delete_delivered_before(cutoff, invoices, lines)
        assert (sorted(values(invoices.read())), sorted(values(lines.read()))) == (
            [2, 3],
            [2, 3, 404],
        )


def test_city_change_merge_is_idempotent(spark, odd_dir, warehouse):
    city_change_merge(spark, odd_dir, warehouse.folder.url)
    snapshot, changes = map(
        simulate_restart(warehouse).saved, ("city_snapshot", "city_changes")
    )
    merged_rows = to_multiset(snapshot.read())
    apply_city_changes(snapshot, changes.read())
    assert to_multiset(snapshot.read()) == merged_rows


def test_lookup_audit_reconciles_with_fact_load(spark, odd_dir, warehouse):
    outcomes = audits.order_fact_lookup_audit(
        spark, odd_dir, warehouse.folder.url
    ).collect()
    assert (
        sum(row.fact_rows for row in outcomes)
        == get_expected_rows(order_facts.order_fact_load, odd_dir).total()
    )
    quarantine_counts_df = (
        stored(warehouse, "order_line_quarantine").groupBy("outcome").count()
    )
    assert to_multiset(quarantine_counts_df) == to_multiset(
        (row.outcome, row.line_count) for row in outcomes if not row.fact_rows
    )


def test_restatement_fully_recomputes_only_affected_days(spark, extract_of, warehouse):
    edited_at = datetime(2016, 1, 1)
    orders = [
        {"order_id": 1, "order_date": DAY, "last_edited_when": edited_at},
        {"order_id": 2, "order_date": DAY},
        {"order_id": 3, "order_date": date(2015, 6, 2)},
    ]
    for quantity, watermark in ((1, datetime(2000, 1, 1)), (10, edited_at)):
        lines = [{"order_id": order_id, "quantity": quantity} for order_id in (1, 2, 3)]
        extract = extract_of(sales_orders=orders, order_lines=lines)
        sales_df = marts.daily_sales_restatement(
            spark, extract.folder, warehouse.folder.url, edited_since=watermark
        )
    assert to_multiset(sales_df) == to_multiset(
        [(DAY, 2, 20), (date(2015, 6, 2), 1, 1)]
    )


def test_link_audit_stores_orphan_ids_with_row_counts(spark, extract_of, warehouse):
    extract = extract_of(
        stock_items=[{}],
        order_lines=[{"order_id": 404}, {"order_id": 404, "stock_item_id": 9}],
    )
    audits.source_link_audit(spark, extract.folder, warehouse.folder.url)
    expected_orphans = [
        ("order_lines.order_id", 404, 2),
        ("order_lines.stock_item_id", 9, 1),
    ]
    assert to_multiset(stored(warehouse, "orphan_ids")) == to_multiset(expected_orphans)
