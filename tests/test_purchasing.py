"""Ingesting and merging purchase documents. All documents, valid or malformed, are synthetic test data."""

import json
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import to_multiset, stored
from tradelens.plans.purchasing import ingest, inspection, migration, offers


def record(**overrides):
    return {
        "StockItemName": "Mug",
        "Supplier": 5,
        "UnitPrice": "2.50",
        "OrderDate": "2016-01-04",
    } | overrides


def document(document_id, *records, day=1):
    payload = json.dumps({"PurchaseOrders": records})
    return {
        "document_id": document_id,
        "sent_at": datetime(2016, 1, day),
        "payload": payload,
    }


def test_shredding_supports_custom_path_and_element_index(spark, extract_of):
    payload = '{"Inbox": {"Returns": [[1], "void", {"Price": 1.50}]}}'
    extract = extract_of(purchase_documents=[{"payload": payload}])
    shredded_df = inspection.shred_purchase_records(
        spark, extract.folder, path="$.Inbox.Returns", element=2
    )
    assert to_multiset(shredded_df) == to_multiset([(1, "Price", "1.50", 2)])
    assert to_multiset(spark.table("staged_purchase_records")) == to_multiset(
        [(1, 0, "[1]"), (1, 1, None), (1, 2, '{"Price":1.50}')]
    )


def test_quarantine_preserves_raw_input(spark, warehouse, tmp_path):
    excess_scale_record = '{"StockItemName":"Mug","Supplier":5,"UnitPrice":2.500}'
    documents = [
        {
            "document_id": 1,
            "payload": f'{{"PurchaseOrders": [{json.dumps(record())}, {excess_scale_record}, "withdrawn"]}}',
        },
        {"document_id": 2, "payload": '{"PurchaseOrders": ['},
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.json").write_text(
        "\n".join([*map(json.dumps, documents * 2), "garbled", "also garbled"])
    )

    accepted, quarantine = ingest.ingest_documents(
        ingest.read_inbox(spark, str(inbox)), warehouse
    )
    assert to_multiset(
        accepted.read().select("document_id", "record_index", "unit_price")
    ) == to_multiset([(1, 0, Decimal("2.5"))])
    assert to_multiset(
        quarantine.read().select("document_id", "record_status", "raw_text")
    ) == to_multiset(
        [
            (1, "bad_price", excess_scale_record),
            (1, "not_object", "withdrawn"),
            (2, "bad_document", '{"PurchaseOrders": ['),
            (None, "bad_document", "garbled"),
            (None, "bad_document", "also garbled"),
        ]
    )


def test_merge_offers_upserts_latest_offer_and_is_idempotent(extract_of, warehouse):
    extract = extract_of(
        stock_items=[
            {"stock_item_id": 7, "stock_item_name": "MUG "},
            {"stock_item_id": 3, "stock_item_name": "mug"},
        ],
        purchase_documents=[
            document(9, record(UnitPrice="9")),
            document(
                1,
                record(UnitPrice="3"),
                record(UnitPrice="4"),
                record(UnitPrice="5,00"),
                day=2,
            ),
            document(
                2,
                record(StockItemName="jug"),
                record(StockItemName="JUG"),
                record(StockItemName="bowl"),
            ),
        ],
    )
    items_df = extract["stock_items"].select(
        "stock_item_id", "stock_item_name", "unit_price"
    )
    catalogue = warehouse.save(
        "catalogue", items_df.withColumn("merge_action", F.lit("unchanged"))
    )
    expected = to_multiset(
        [
            (3, "mug", 4),
            (7, "MUG ", 4),
            (8, "JUG", Decimal("2.5")),
            (9, "bowl", Decimal("2.5")),
        ]
    )
    for _ in range(2):
        offers.merge_offers(extract["purchase_documents"], catalogue)
        assert to_multiset(catalogue.read().drop("merge_action")) == expected


def test_migration_groups_records_into_new_orders_and_is_idempotent(
    extract_of, warehouse
):
    extract = extract_of(
        stock_items=[{"stock_item_name": "mug"}],
        companies=[
            {"company_id": 5, "is_supplier": True},
            {"company_id": 6, "is_supplier": True},
            {"company_id": 7},
        ],
        purchase_order_lines=[{"purchase_order_id": 40}],
        purchase_documents=[
            document(
                1,
                record(),
                record(Supplier=6),
                record(),
                record(Supplier=7),
                record(StockItemName="jug"),
            ),
            document(2, record()),
        ],
        purchase_quantities=[
            *({"record_index": index, "ordered_outers": 3} for index in (0, 0, 1, 2)),
            *(
                {"document_id": 2, "record_index": 0, "ordered_outers": outers}
                for outers in (5, -5)
            ),
        ],
    )
    lines_table = warehouse.save(
        "purchase_order_lines", extract["purchase_order_lines"]
    )
    lines_table.add_columns(migration.PROVENANCE_COLUMNS)
    for _ in range(2):
        migration.migrate_documents(extract, lines_table, warehouse)
        orders_df = lines_table.read().select(
            "purchase_order_id", "record_index", "ordered_outers"
        )
        assert to_multiset(orders_df) == to_multiset(
            [(40, None, 1), (41, 0, 6), (41, 2, 3), (42, 1, 3)]
        )
        rejects_df = stored(warehouse, "migration_rejects").select(
            "record_index", "record_status"
        )
        assert to_multiset(rejects_df) == to_multiset(
            [(3, "unknown_supplier"), (4, "unknown_item"), (0, "no_quantity")]
        )
