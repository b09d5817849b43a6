"""Edge-case rows to append to a sample extract. All names, numbers and malformed strings are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

# Too large to be represented exactly as a double.
LARGE_ID = 2**60 + 1

NEW_YEAR = datetime(2015, 1, 1)
SPECIAL_CHARS_TEXT = ' 7" <b>&amp; \\ é 倉庫 🧩  '

_ORDER_DATES = [
    date(2014, 7, 1),
    date(2015, 1, 1),
    date(2014, 1, 1),
    date(2014, 1, 8),
    date(2014, 1, 9),
]
_ORDER_DATES += [date(2016, 12, 31), date(2013, 12, 31), date(2019, 2, 28)]


def _make_stock_group(group_id: int | None, name: str | None) -> dict:
    return {"stock_group_id": group_id, "stock_group_name": name}


def _make_payload(*records: object) -> str:
    return json.dumps({"PurchaseOrders": records}, indent=1)


def _make_record(**overrides: object) -> dict:
    return {
        "StockItemName": "Smug Éclair",
        "Supplier": "-2",
        "UnitPrice": "2.5",
        "OrderDate": "2016-02-29",
    } | overrides


EDGE_CASE_ROWS = {
    "sales_orders": [
        *(
            {
                "order_id": LARGE_ID + n,
                "customer_id": LARGE_ID,
                "order_date": day,
                "salesperson_person_id": LARGE_ID,
            }
            for n, day in enumerate(_ORDER_DATES)
        ),
        {
            "order_id": -1,
            "customer_id": -77,
            "backorder_order_id": -1,
            "last_edited_when": datetime(2014, 12, 1),
        },
        {
            "order_id": -2,
            "backorder_order_id": -1,
            "picked_by_person_id": None,
            "last_edited_when": NEW_YEAR,
        },
        {
            "order_id": -3,
            "backorder_order_id": -99,
            "last_edited_when": datetime(2015, 11, 30, 23, 59, 59, 999999),
        },
        {"order_id": 0, "backorder_order_id": -3},
    ],
    "order_lines": [
        *(
            {
                "order_id": LARGE_ID + n,
                "stock_item_id": LARGE_ID,
                "description": SPECIAL_CHARS_TEXT,
            }
            for n in range(8)
        ),
        *[
            {
                "order_id": LARGE_ID,
                "stock_item_id": LARGE_ID,
                "description": "",
                "unit_price": None,
            }
        ]
        * 3,
        {
            "order_id": LARGE_ID + 1,
            "stock_item_id": -5,
            "quantity": -1,
            "unit_price": Decimal("13.99"),
        },
        {"order_id": -1, "unit_price": None},
        {"order_id": -2, "unit_price": Decimal("0.01"), "tax_rate": Decimal("49.995")},
        {"order_id": -2, "quantity": -1, "unit_price": Decimal("0.05")},
        *[
            {
                "order_id": -3,
                "stock_item_id": -1,
                "quantity": 2**31 - 1,
                "unit_price": Decimal("999999.99"),
            }
        ]
        * 2,
        {
            "order_id": -3,
            "stock_item_id": -1,
            "quantity": -(2**31),
            "description": "🧩" * 9 + "   ",
        },
        {"order_id": -404, "stock_item_id": -2, "description": "\tten chars"},
        {"order_id": -404, "description": "🧩" * 51, "package_type_name": "TEXT "},
    ],
    "invoices": [
        {
            "invoice_id": LARGE_ID,
            "order_id": LARGE_ID,
            "customer_id": LARGE_ID,
            "delivery_instructions": f"{SPECIAL_CHARS_TEXT}\n\r\x00}}",
        },
        {
            "invoice_id": -1,
            "order_id": LARGE_ID,
            "customer_id": LARGE_ID,
            "contact_person_id": LARGE_ID,
            "delivery_instructions": "",
        },
        {
            "invoice_id": -2,
            "order_id": None,
            "confirmed_delivery_time": datetime(2014, 1, 1),
        },
        {
            "invoice_id": -3,
            "order_id": None,
            "confirmed_delivery_time": datetime(2015, 9, 27, 2, 30, 0, 123456),
        },
        {
            "invoice_id": -4,
            "order_id": -404,
            "invoice_date": date(2011, 1, 1),
            "confirmed_delivery_time": None,
        },
    ],
    "invoice_lines": [
        {
            "invoice_line_id": LARGE_ID,
            "invoice_id": LARGE_ID,
            "stock_item_id": LARGE_ID,
            "unit_price": Decimal("9" * 16 + ".99"),
        },
        {"invoice_line_id": -1, "invoice_id": LARGE_ID, "unit_price": None},
        {"invoice_line_id": -2, "invoice_id": -1, "quantity": 0},
        {"invoice_line_id": -3, "invoice_id": -3},
        {"invoice_line_id": -4, "invoice_id": -404},
    ],
    "purchase_order_lines": [
        *[
            {
                "purchase_order_id": -1,
                "stock_item_id": LARGE_ID,
                "ordered_outers": 2**31 - 1,
                "description": "<&>",
            }
        ]
        * 2,
        {"purchase_order_id": -1, "stock_item_id": -404, "ordered_outers": 0},
        *(
            {"purchase_order_id": -2, "supplier_id": supplier_id}
            for supplier_id in (1, 900)
        ),
    ],
    "purchase_documents": [
        *[
            {
                "document_id": LARGE_ID,
                "payload": _make_payload(
                    _make_record(Dock={"z": [True, None], "a": SPECIAL_CHARS_TEXT})
                ),
            }
        ]
        * 3,
        {
            "document_id": -1,
            "payload": _make_payload([_make_record()], "{}", None, 7, {}),
        },
        {
            "document_id": -2,
            "payload": _make_payload(
                _make_record(StockItemName="  "), _make_record(StockItemName=7)
            ),
        },
        {
            "document_id": -3,
            "payload": _make_payload(
                _make_record(Supplier=900, OuterPackageId=[1, "2"], UnitPrice=3)
            ),
        },
        {
            "document_id": -4,
            "payload": _make_payload(
                _make_record(
                    Supplier=1, OuterPackageId=[1, "x"], OrderDate="2015-02-29"
                )
            ),
        },
        {
            "document_id": -5,
            "payload": _make_payload(
                _make_record(StockItemName="Brand new 🧩", OuterPackageId="[1]")
            ),
        },
        {"document_id": -6, "payload": _make_payload()},
        {"document_id": -7, "payload": _make_payload(_make_record()) + "}"},
        {
            "document_id": -8,
            "payload": '{"purchaseorders": [{}], "PurchaseOrders": "[{}]"}',
        },
        {"document_id": -9, "payload": ""},
        {"document_id": -10, "payload": None},
    ],
    "stock_items": [
        {
            "stock_item_id": LARGE_ID,
            "stock_item_name": "SMUG ÉCLAIR ",
            "quantity_per_outer": 1000,
            "is_chiller_stock": True,
            "custom_fields": json.dumps(
                {
                    "CountryOfManufacture": "CHINA ",
                    "Range": True,
                    "Tags": [7, SPECIAL_CHARS_TEXT],
                }
            ),
            "stock_groups": [
                _make_stock_group(5, "Mugs"),
                _make_stock_group(5, "mugs"),
                _make_stock_group(99, "Mugs"),
                _make_stock_group(None, "Odd"),
                None,
            ],
        },
        {
            "stock_item_id": -1,
            "stock_item_name": "smug éclair",
            "custom_fields": '{"CountryOfManufacture": "eko"}',
        },
        {
            "stock_item_id": -2,
            "custom_fields": '[{"CountryOfManufacture": "China"}]',
            "stock_groups": [],
        },
        {
            "stock_item_id": -3,
            "custom_fields": "{'CountryOfManufacture': 'China'}",
            "stock_groups": [_make_stock_group(98, None)],
        },
        {
            "stock_item_id": -4,
            "custom_fields": '{"CountryOfManufacture": "China"} and more',
        },
        {
            "stock_item_id": -5,
            "custom_fields": '{"CountryOfManufacture": "[1]", "Tags": {"0": "a"}}',
        },
        {"stock_item_id": -6, "custom_fields": "null"},
    ],
    "companies": [
        {
            "company_id": LARGE_ID,
            "delivery_city_id": LARGE_ID,
            "postal_city_id": LARGE_ID,
            "delivery_address_line2": None,
        },
        {
            "company_id": -1,
            "primary_contact_person_id": -1,
            "alternate_contact_person_id": -1,
            "phone_number": "x1 ",
        },
        {
            "company_id": 900,
            "primary_contact_person_id": -404,
            "alternate_contact_person_id": -1,
            "is_supplier": True,
        },
        {"company_id": -3, "primary_contact_person_id": -404},
    ],
    "people": [
        {
            "person_id": LARGE_ID,
            "full_name": "Åsa Öst",
            "phone_number": None,
            "fax_number": None,
            "is_employee": True,
        },
        {
            "person_id": -2,
            "full_name": "ÅSA ÖST  ",
            "phone_number": None,
            "fax_number": None,
            "is_employee": True,
        },
        {
            "person_id": -3,
            "full_name": " Asa Ost",
            "phone_number": "",
            "fax_number": None,
            "is_employee": True,
        },
        {"person_id": -1, "phone_number": "X1"},
    ],
    "city_versions": [
        *[
            {
                "city_id": LARGE_ID,
                "city_name": "twin ",
                "valid_from": datetime(2016, 1, 1),
            }
        ]
        * 2,
        {
            "city_id": LARGE_ID,
            "city_name": "Twin",
            "state_province_id": LARGE_ID,
            "valid_from": datetime(2016, 1, 1),
        },
        {"city_id": -1, "city_name": "Before", "valid_to": NEW_YEAR},
        {
            "city_id": -1,
            "city_name": "Never",
            "valid_from": NEW_YEAR,
            "valid_to": NEW_YEAR,
        },
        {
            "city_id": -1,
            "city_name": "After",
            "valid_from": NEW_YEAR,
            "valid_to": datetime.max,
        },
        {"city_id": -2, "city_name": "Deleted", "valid_to": datetime(9998, 12, 31)},
    ],
    "countries": [
        {
            "country_id": LARGE_ID,
            "country_name": "Eko",
            "iso_alpha3_code": "EKO",
            "border": b"\x00\xff",
        },
        {"country_id": -1, "country_name": "eko ", "iso_alpha3_code": None},
    ],
    "dimension_keys": [
        {
            "dimension_key": -1,
            "city_id": LARGE_ID,
            "customer_id": LARGE_ID,
            "valid_to": datetime.max,
        },
        {
            "dimension_key": -2,
            "employee_id": LARGE_ID,
            "valid_from": datetime(2014, 7, 1, 0, 0, 1),
        },
        {"dimension_key": -3, "stock_item_id": LARGE_ID},
        {
            "dimension_key": -4,
            "stock_item_id": LARGE_ID,
            "valid_from": datetime(2014, 1, 1),
            "valid_to": NEW_YEAR,
        },
        {
            "dimension_key": -5,
            "stock_item_id": LARGE_ID,
            "valid_from": datetime(2014, 1, 1),
        },
        {"dimension_key": -6},
    ],
    "purchase_quantities": [
        *[{"document_id": -3, "record_index": 0, "ordered_outers": 4}] * 2,
        {"document_id": -3, "record_index": 9},
    ],
    "order_line_revisions": [
        *[
            {
                "revision_line_id": LARGE_ID,
                "order_id": LARGE_ID,
                "revision_no": 2,
                "unit_price": None,
            }
        ]
        * 2,
        {
            "revision_line_id": -1,
            "order_id": LARGE_ID,
            "revision_no": 2,
            "unit_price": None,
        },
        {"revision_line_id": -2, "order_id": LARGE_ID, "is_withdrawn": True},
        {"revision_line_id": -3, "order_id": -2, "is_withdrawn": True},
        {"revision_line_id": -4, "order_id": -404},
    ],
    "member_changes": [
        {
            "change_id": -1,
            "stock_item_id": LARGE_ID,
            "changed_at": NEW_YEAR,
            "member_name": None,
            "member_detail": None,
        },
        *[
            {
                "change_id": LARGE_ID,
                "stock_item_id": LARGE_ID,
                "changed_at": NEW_YEAR,
                "member_name": SPECIAL_CHARS_TEXT,
            }
        ]
        * 2,
        {"change_id": -2, "stock_item_id": LARGE_ID},
        {"change_id": -3, "city_id": LARGE_ID},
        {
            "change_id": -4,
            "city_id": LARGE_ID,
            "customer_id": LARGE_ID,
            "is_deleted": True,
        },
        {"change_id": -5},
    ],
}
