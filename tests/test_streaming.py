"""Tests that streaming jobs match batch results for any arrival order and recover from mid-batch crashes."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.extracts import build_arrow_table, read_rows
from tests.helpers import (
    SimulatedCrash,
    simulate_restart,
    to_multiset,
    crash,
    get_expected_rows,
    values,
)
from tradelens.plans.common import customer_states
from tradelens.sources.extract import Extract
from tradelens.sources.folders import Folder
from tradelens.streaming import (
    cities,
    corrections,
    invoices,
    orders,
    purchases,
    running,
    sinks,
)
from tradelens.streaming.sinks import LiveTableDefinition, LiveTable


class Inbox:
    """Landing directories for test streams. Each file written is read as one micro-batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def deliver(self, table, rows):
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            build_arrow_table(table, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def deliver_shuffled(self, source_dir, table):
        rows = read_rows(source_dir, table)
        random.Random(9).shuffle(rows)
        for start in range(3):
            self.deliver(table, rows[start::3])

    def stream(self, table):
        return running.read_parquet_stream(
            self.spark, str(self.folder / f"{table}.parquet"), table, files_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def run_with_crash(spark, warehouse, monkeypatch):
    """Return a runner that crashes a job between writing and committing its second batch, then restarts it.

    Tables are compacted every two batches here, so the retried batch also triggers a compaction.
    """
    monkeypatch.setattr(sinks, "FAN_IN", 2)

    def each_batch_then_crash(stream, target, name, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise SimulatedCrash

        return running.each_batch(stream, target, name, process_then_crash)

    def run(module, job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="SimulatedCrash"
        ):
            patch.setattr(module, "each_batch", each_batch_then_crash)
            running.run_available_now(spark, job(warehouse))
        running.run_available_now(spark, job(simulate_restart(warehouse)))

    return run


def test_order_totals(odd_dir, inbox, warehouse, run_with_crash):
    inbox.deliver_shuffled(odd_dir, "order_lines")
    run_with_crash(
        orders,
        lambda target: orders.maintain_order_totals(
            inbox.stream("order_lines"), odd_dir, target
        ),
    )
    totals = LiveTable(warehouse, orders.LIVE_ORDER_TOTALS).read()
    assert to_multiset(totals) == get_expected_rows(orders.stream_order_totals, odd_dir)


def test_order_facts(odd_dir, inbox, warehouse, run_with_crash):
    inbox.deliver_shuffled(odd_dir, "order_lines")
    run_with_crash(
        orders,
        lambda target: orders.append_order_facts(
            inbox.stream("order_lines"), odd_dir, target
        ),
    )
    facts = LiveTable(warehouse, orders.LIVE_ORDER_FACT).read()
    assert to_multiset(facts) == get_expected_rows(
        orders.stream_order_fact_append, odd_dir
    )


def test_upcoming_order_counts(odd_dir, inbox, warehouse, run_with_crash):
    inbox.deliver_shuffled(odd_dir, "sales_orders")
    run_with_crash(
        orders,
        lambda target: orders.maintain_upcoming_order_counts(
            inbox.stream("sales_orders"), target
        ),
    )
    counts = warehouse.open(orders.UPCOMING_ORDER_COUNTS).read()
    assert to_multiset(counts) == get_expected_rows(
        orders.stream_next_week_order_counts, odd_dir
    )


def test_delivery_days(spark, odd_dir, inbox, warehouse, run_with_crash):
    tables = ("sales_orders", "invoices")
    for table in tables:
        inbox.deliver_shuffled(odd_dir, table)
    states = customer_states(Extract(spark, odd_dir))
    run_with_crash(
        invoices,
        lambda target: invoices.maintain_delivery_days(
            *map(inbox.stream, tables), states, target
        ),
    )
    delivery_stats = warehouse.open(invoices.STATE_DELIVERY_DAYS).read()
    assert to_multiset(delivery_stats) == get_expected_rows(
        invoices.stream_delivery_days, odd_dir
    )


def test_invoice_joins_order_arriving_several_batches_later(
    spark, extract_of, inbox, warehouse
):
    states = customer_states(extract_of(companies=[{}], city_versions=[{}]))
    inbox.deliver(
        "invoices",
        [{"order_id": 4, "confirmed_delivery_time": datetime(2015, 6, 4, 9)}],
    )
    for order_ids in ([0, 1, 2, 3], [4]):
        for order_id in order_ids:
            inbox.deliver(
                "sales_orders", [{"order_id": order_id, "order_date": date(2015, 6, 1)}]
            )
        streams = inbox.stream("sales_orders"), inbox.stream("invoices")
        running.run_available_now(
            spark,
            invoices.maintain_delivery_days(
                *streams, states, simulate_restart(warehouse)
            ),
        )
    assert to_multiset(
        warehouse.open(invoices.STATE_DELIVERY_DAYS).read()
    ) == to_multiset([(1, 1, 3, 3)])


def test_purchase_stream_deduplicates_and_quarantines_invalid_documents(
    odd_dir, inbox, warehouse, run_with_crash
):
    inbox.deliver_shuffled(odd_dir, "purchase_documents")
    inbox.deliver("purchase_documents", read_rows(odd_dir, "purchase_documents"))
    documents = inbox.stream("purchase_documents")
    run_with_crash(
        purchases, lambda target: purchases.append_purchase_records(documents, target)
    )
    records = LiveTable(warehouse, purchases.ARRIVED_RECORDS).read()
    assert to_multiset(records) == get_expected_rows(
        purchases.stream_purchase_records, odd_dir
    )
    quarantine = LiveTable(warehouse, purchases.UNUSABLE_DOCUMENTS).read()
    assert sorted(values(quarantine.filter("document_id < 0"))) == [-10, -9, -8, -7]


def test_alert_is_emitted_once_on_second_invoice(
    spark, inbox, warehouse, run_with_crash
):
    def job(target):
        return invoices.maintain_multi_invoice_orders(inbox.stream("invoices"), target)

    def write_invoices(*order_ids):
        inbox.deliver("invoices", [{"order_id": order_id} for order_id in order_ids])

    write_invoices(1, 2, 2, None, None)
    running.run_available_now(spark, job(warehouse))
    write_invoices(1, 2, 3)
    run_with_crash(invoices, job)
    write_invoices(1)
    running.run_available_now(spark, job(warehouse))

    alerts = LiveTable(warehouse, invoices.MULTI_INVOICE_ALERTS).read()
    assert to_multiset(alerts.select("order_id", "batch_id")) == to_multiset(
        [(2, 0), (1, 1)]
    )
    counts = LiveTable(warehouse, invoices.MULTI_INVOICE_ORDERS).read()
    assert to_multiset(counts.select("order_id", "invoice_count")) == to_multiset(
        [(1, 3), (2, 3)]
    )


def test_city_is_deleted_only_when_current_version_closes_and_stays_deleted(
    spark, inbox, warehouse, run_with_crash
):
    def job(target):
        return cities.maintain_current_cities(inbox.stream("city_versions"), target)

    changed_at = datetime(2015, 1, 1)
    inbox.deliver(
        "city_versions",
        [
            {"city_id": 1, "city_name": "newest", "valid_from": changed_at},
            {"city_id": 2, "city_name": "outdated"},
            {"city_id": 3, "city_name": "deleted", "valid_to": changed_at},
            {"city_id": 4, "city_name": "deleted later"},
        ],
    )
    running.run_available_now(spark, job(warehouse))
    inbox.deliver(
        "city_versions",
        [
            {"city_id": 1, "city_name": "straggler", "valid_to": changed_at},
            {"city_id": 2, "city_name": "renamed", "valid_from": changed_at},
            {"city_id": 3, "city_name": "straggler", "valid_to": datetime(2013, 1, 1)},
            {"city_id": 3, "city_name": "as it was while open"},
            {"city_id": 4, "valid_to": changed_at},
            {
                "city_id": 1,
                "city_name": "momentary",
                "valid_from": changed_at,
                "valid_to": changed_at,
            },
        ],
    )
    run_with_crash(cities, job)
    current_cities = LiveTable(warehouse, cities.CURRENT_CITIES).read()
    assert to_multiset(current_cities.select("city_id", "city_name")) == to_multiset(
        [(1, "newest"), (2, "renamed")]
    )


def test_replay_processes_rows_once_across_multiple_batches(spark, odd_dir, warehouse):
    extract, sizes = Extract(spark, odd_dir), []
    for _ in range(2):
        stream = running.replayed(extract, "people", warehouse)
        writer = running.each_batch(
            stream,
            warehouse,
            "sizes",
            lambda batch_df, _: sizes.append(batch_df.count()),
        )
        running.run_available_now(spark, writer)
    assert len(sizes) == running.REPLAY_BATCHES
    assert sum(sizes) == extract["people"].count()


@pytest.mark.parametrize("files_at_first", [1, 2])
def test_replay_ingests_new_files_after_restart(
    spark, inbox, warehouse, files_at_first
):
    for order_ids in (range(files_at_first), range(files_at_first, 7)):
        for order_id in order_ids:
            inbox.deliver("sales_orders", [{"order_id": order_id}])
        target = simulate_restart(warehouse).folder.url
        counts = orders.stream_next_week_order_counts(
            spark, str(inbox.folder), target, days=2
        )
        assert values(counts.select("order_count")) == [order_ids.stop] * 2


def test_keeps_latest_revision_with_late_or_duplicate_events(
    extract_of, inbox, warehouse, run_with_crash
):
    def make_revision(line_id, order_id, revision_no, **fields):
        return dict(
            fields,
            revision_line_id=line_id,
            order_id=order_id,
            revision_no=revision_no,
            quantity=line_id,
        )

    def job(target):
        streams = inbox.stream("order_lines"), inbox.stream("order_line_revisions")
        return corrections.maintain_corrected_order_facts(*streams, source_dir, target)

    source_dir = extract_of(
        sales_orders=[{"order_id": order_id} for order_id in (1, 2, 3, 4)]
    ).folder
    inbox.deliver(
        "order_line_revisions",
        [make_revision(10, 1, 2), make_revision(30, 3, 1, is_withdrawn=True)],
    )
    inbox.deliver(
        "order_line_revisions",
        [
            make_revision(10, 1, 2),
            make_revision(11, 1, 1),
            make_revision(20, 2, 1, is_withdrawn=True),
        ],
    )
    inbox.deliver(
        "order_line_revisions",
        [make_revision(11, 1, 1), make_revision(12, 1, 2), make_revision(31, 3, 2)],
    )
    for order_ids in ([2, 4], [1, 4, 404], [2, 3]):
        inbox.deliver("order_lines", [{"order_id": order_id} for order_id in order_ids])
    run_with_crash(corrections, job)
    facts = (
        LiveTable(warehouse, corrections.CORRECTED_ORDER_FACT)
        .read()
        .select("order_id", "revision_no", "quantity")
    )
    assert to_multiset(facts) == to_multiset(
        [(1, 2, 10), (1, 2, 12), (3, 2, 31), (4, 0, 1), (4, 0, 1)]
    )


def test_batch_io_cost_does_not_grow_with_batch_count(
    spark, warehouse, tmp_path, monkeypatch
):
    table = LiveTable(warehouse, LiveTableDefinition("events", "id bigint"))
    list_folder = Folder.names
    listings = []
    seen_files = set()
    costs = []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listings.append(list_folder(folder)) or listings[-1],
    )
    for batch_id in range(24):
        listings.clear()
        table.apply(
            spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=1), batch_id
        )
        new_files = set(tmp_path.rglob("*.parquet")) - seen_files
        seen_files |= new_files
        costs.append(
            (
                sum(pq.read_metadata(file).num_rows for file in new_files),
                sum(map(len, listings)),
            )
        )

    assert [rows_written for rows_written, _ in costs] == ([10] * 7 + [80]) * 3
    assert costs[16:] == costs[8:16]
    assert len(table.read().inputFiles()) == 3
    assert sorted(values(table.read())) == list(range(240))


def test_compaction_is_atomic_for_readers(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sinks, "FAN_IN", 2)
    definition = LiveTableDefinition("events", "id bigint")
    table = LiveTable(warehouse, definition)
    table.apply(spark.range(0, 1), 0)
    monkeypatch.setattr(table, "_show", crash)
    with pytest.raises(SimulatedCrash):
        table.apply(spark.range(1, 2), 1)
    assert values(table.read()) == [0]
    assert sorted(values(LiveTable(warehouse, definition).read())) == [0, 1]
