"""Tests for JSON and XML documents, the invoice archive, and file exports."""

import json
import random
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from operator import itemgetter
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.extracts import read_rows, make_rows
from tests.helpers import (
    NO_COALESCING,
    to_multiset,
    configured,
    get_expected_rows,
    get_physical_plan,
    stored,
)
from tradelens.operators.documents import (
    JSON_ARRAY,
    ROWS_PER_PART,
    XML_ROWS,
    documents,
    with_part_numbers,
)
from tradelens.plans.fulfilment import archive
from tradelens.plans.purchasing import outbox
from tradelens.plans.sales import exports, pivots
from tradelens.sources.extract import Extract
from tradelens.sources.warehouse import Warehouse


def to_archived_record(row):
    """Convert a source row to the record expected from parsing its archived JSON."""

    def to_json_value(value):
        if isinstance(value, datetime):
            return value.isoformat(timespec="microseconds")
        return value.isoformat() if isinstance(value, date) else value

    return {
        name: to_json_value(value) for name, value in row.items() if value is not None
    }


def group_invoices_by_day(source_dir):
    lines_by_invoice = defaultdict(list)
    invoices_by_day = defaultdict(list)
    for line in sorted(
        read_rows(source_dir, "invoice_lines"), key=itemgetter("invoice_line_id")
    ):
        lines_by_invoice[line["invoice_id"]].append(to_archived_record(line))
    for invoice in sorted(
        read_rows(source_dir, "invoices"), key=itemgetter("invoice_id")
    ):
        if lines_by_invoice[invoice["invoice_id"]]:
            invoices_by_day[invoice["invoice_date"]].append(
                to_archived_record(invoice)
                | {"il": lines_by_invoice[invoice["invoice_id"]]}
            )
    return invoices_by_day


@pytest.mark.parametrize("layout", [JSON_ARRAY, XML_ROWS], ids=["json", "xml"])
def test_parts_are_bounded_zero_indexed_and_reassemble_to_full_document(spark, layout):
    rng = random.Random(8)
    rows = [
        (rng.choice([1, 1, 1, 2, n]), rng.choice([None, "🧩", "]", "copy", "copy"]))
        for n in range(3, 200)
    ]
    df = spark.createDataFrame(rows, "key int, x string")
    rendered_row = layout.render(df, "x")
    numbered_df = with_part_numbers(df, ["key"], ["x"], rows_per_part=10)
    parts = sorted(
        documents(
            numbered_df, ["key", "part_no"], ["x"], rendered_row, layout
        ).collect()
    )
    assert max(part.row_count for part in parts) == 10
    for unsplit in documents(
        df.repartition(3), ["key"], ["x"], rendered_row, layout
    ).collect():
        parts_for_key = [part for part in parts if part.key == unsplit.key]
        assert [part.part_no for part in parts_for_key] == list(
            range((unsplit.row_count + 9) // 10)
        )
        bodies = [
            part.document.removeprefix(layout.opener).removesuffix(layout.closer)
            for part in parts_for_key
        ]
        assert (
            layout.opener + layout.separator.join(bodies) + layout.closer
            == unsplit.document
        )


def test_oversized_document_error_includes_key(spark):
    df = spark.createDataFrame([(1, "small")] + [(7, "large")] * 9, "key int, x string")
    with pytest.raises(SparkRuntimeException, match='{"key":7} exceeds 100 bytes'):
        documents(
            df, ["key"], ["x"], JSON_ARRAY.render(df, "x"), JSON_ARRAY, max_bytes=100
        ).collect()


def test_export_writes_single_document_regardless_of_row_count(
    spark, extract_of, tmp_path
):
    extract = extract_of(
        sales_orders=[{"order_id": order_id} for order_id in range(ROWS_PER_PART + 1)]
    )
    exports.customer_orders_json_export(spark, extract.folder, str(tmp_path / "export"))
    (document,) = pq.read_table(tmp_path / "export")["document"].to_pylist()
    assert [order["order_id"] for order in json.loads(document)] == list(
        range(ROWS_PER_PART + 1)
    )


def test_supplier_statement_parts_contain_every_purchase_line(spark, odd_dir):
    parts = outbox.supplier_statements(spark, odd_dir, rows_per_part=3).collect()
    parsed_lines = [
        (
            order["purchase_order_id"],
            part.supplier_id,
            date.fromisoformat(order["order_date"]),
            *line.values(),
        )
        for part in parts
        for order in json.loads(part.document)
        for line in order["lines"]
    ]
    assert max(part.document.count("stock_item_id") for part in parts) == 3
    assert to_multiset(parsed_lines) == to_multiset(
        Extract(spark, odd_dir)["purchase_order_lines"].drop("description")
    )


def test_archive_contains_all_invoices_for_each_day_customer_was_invoiced(
    spark, odd_dir
):
    invoices_by_day = group_invoices_by_day(odd_dir)
    days = sorted(
        {
            row["invoice_date"]
            for row in read_rows(odd_dir, "invoices")
            if row["customer_id"] == 1
        }
    )
    rows = archive.invoice_json_archive(spark, odd_dir).orderBy("archive_id").collect()

    assert [(row.archive_id, row.delivery_date.date()) for row in rows] == list(
        enumerate(days, start=1)
    )
    assert any(row.document is None for row in rows)
    for row, day in zip(rows, days, strict=True):
        assert (row.document and json.loads(row.document, parse_float=Decimal)) == (
            invoices_by_day[day] or None
        )
        assert row.invoice_count == len(invoices_by_day[day])
        assert row.line_count == sum(
            len(invoice["il"]) for invoice in invoices_by_day[day]
        )


def test_rearchiving_day_appends_same_document_with_new_id(spark, odd_dir, warehouse):
    table = warehouse.create(archive.INVOICE_ARCHIVE)
    for _ in range(2):
        archive.archive_day(Extract(spark, odd_dir), date(2015, 6, 1), table)
    first, second = table.read().orderBy("archive_id").collect()
    assert (first.archive_id, second.archive_id) == (1, 2)
    assert first.document and first.document == second.document


def test_days_and_invoices_split_across_parts_round_trip(
    spark, odd_dir, warehouse, tmp_path
):
    extract = Extract(spark, odd_dir)
    archive_dir = tmp_path / "archive"
    archive.write_archive_files(extract, str(archive_dir), lines_per_part=2)
    parts = [
        json.loads(line)
        for file in archive_dir.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert (
        max(len(part) for part in parts)
        == max(len(invoice["il"]) for part in parts for invoice in part)
        == 2
    )

    invoices_table, lines_table = archive.restore_archive_files(
        str(archive_dir), warehouse
    )
    source_invoices_df = extract["invoices"]
    source_lines_df = extract["invoice_lines"]
    assert to_multiset(invoices_table.read()) == to_multiset(
        source_invoices_df.join(source_lines_df, "invoice_id", "left_semi")
    )
    assert to_multiset(lines_table.read()) == to_multiset(
        source_lines_df.join(source_invoices_df, "invoice_id").select(
            *source_lines_df.columns
        )
    )


def test_restore_avoids_repeated_file_scans_and_joins(
    spark, odd_dir, warehouse, monkeypatch
):
    plans, original_save = [], Warehouse.save

    def capture_plan_and_save(self, name, rows):
        plans.append(get_physical_plan(rows))
        return original_save(self, name, rows)

    monkeypatch.setattr(Warehouse, "save", capture_plan_and_save)
    restored_df = archive.invoice_archive_restore(spark, odd_dir, warehouse.folder.url)
    assert not [
        plan
        for plan in (*plans, get_physical_plan(restored_df))
        if "FileScan" in plan or "Join" in plan
    ]
    joined_df = stored(warehouse, "restored_invoice_lines").join(
        stored(warehouse, "restored_invoices"), "invoice_id"
    )
    assert (
        to_multiset(restored_df)
        == to_multiset(joined_df.select(*restored_df.columns))
        == get_expected_rows(archive.invoice_archive_restore, odd_dir)
    )


@pytest.mark.parametrize(
    "repeated_text", ["", "other"], ids=["copied invoice", "shared id"]
)
def test_restore_preserves_nulls_and_fans_out_lines_on_duplicate_invoice_ids(
    run, repeated_text
):
    day = date(2015, 6, 1)
    invoices = [
        (1, None, None),
        (2, day, ""),
        (2, day, repeated_text),
        (3, day, "no lines"),
        (None, day, "no id"),
    ]
    restored_df = run(
        archive.invoice_archive_restore,
        invoices=make_rows("invoice_id invoice_date delivery_instructions", *invoices),
        invoice_lines=make_rows(
            "invoice_line_id invoice_id",
            (10, 1),
            (10, 1),
            (None, 1),
            (20, 2),
            (30, 9),
            (40, None),
        ),
    )
    duplicate_id_rows = [(20, 2, day, text) for text in {"", repeated_text}] * 4
    result_df = restored_df.select(
        "invoice_line_id", "invoice_id", "invoice_date", "delivery_instructions"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (10, 1, None, None),
            (10, 1, None, None),
            (None, 1, None, None),
            *duplicate_id_rows,
        ]
    )


def test_restoring_empty_archive_returns_no_rows(run):
    assert run(archive.invoice_archive_restore).isEmpty()


def test_sorted_export_preserves_row_order_across_part_files(spark, odd_dir, tmp_path):
    with configured(spark, NO_COALESCING):
        row_count = exports.sorted_order_export(
            spark, odd_dir, str(tmp_path / "export")
        ).count()
    files = sorted((tmp_path / "export").glob("part-*"))
    assert len(files) > 1
    assert [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ] == list(range(1, row_count + 1))


def test_pivot_exports_match_view(spark, odd_dir, tmp_path):
    pivots.year_by_group_membership_pivot(spark, odd_dir, str(tmp_path))
    view_rows = [
        list(row)
        for row in spark.table("units_year_by_group").orderBy("order_year").collect()
    ]
    (json_text,) = [file.read_text() for file in tmp_path.glob("json/part-*")]
    (xml_text,) = [file.read_text() for file in tmp_path.glob("xml/part-*")]
    assert json.loads(json_text) == [
        dict(zip(["years", *pivots.GROUPS], row, strict=True)) for row in view_rows
    ]
    assert [
        [int(cell.text) for cell in row]
        for row in ElementTree.fromstring(f"<all>{xml_text}</all>")
    ] == view_rows


def test_archive_parts_preserve_line_order_per_day(spark, odd_dir):
    def explode_lines(invoices):
        return [
            invoice | {"il": line} for invoice in invoices for line in invoice["il"]
        ]

    invoices_by_day = group_invoices_by_day(odd_dir)
    parsed_lines_by_day = defaultdict(list)
    for part in sorted(
        archive.invoice_json_archive_parts(spark, odd_dir, lines_per_part=2).collect()
    ):
        lines = parsed_lines_by_day[part.delivery_date.date()]
        assert len(lines) == 2 * part.part_no and part.line_count <= 2
        lines += explode_lines(json.loads(part.document or "[]", parse_float=Decimal))
    assert max(map(len, parsed_lines_by_day.values())) > 2
    assert parsed_lines_by_day == {
        day: explode_lines(invoices_by_day[day]) for day in parsed_lines_by_day
    }
