"""Edge cases of the standard reports, tested on small inputs against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.extracts import make_rows
from tests.helpers import to_multiset
from tradelens.plans.fulfilment import delivery, invoicing
from tradelens.plans.parties import cities, contacts, customers
from tradelens.plans.sales import items, origins, rankings, summaries, totals
from tradelens.plans.stock import balances, catalogue
from tradelens.plans.warehouse import dimensions

NEW_YEAR = datetime(2015, 1, 1)


def made_in(country_json):
    return f'{{"CountryOfManufacture": {country_json}}}'


def test_contact_directory_deduplicates_name_variants_and_returns_one_row_per_number(
    run,
):
    result_df = run(
        contacts.contact_directory,
        people=make_rows(
            "person_id full_name fax_number phone_number is_employee",
            *[
                (1, "ann ", None, "1", True),
                (2, "Ann", None, "1", True),
                (3, "Bo", "f", "2", False),
            ],
            (4, "Nobody's contact", "f", "3", False),
        ),
        companies=make_rows(
            "company_id primary_contact_person_id alternate_contact_person_id phone_number fax_number",
            *[(1, 3, 3, "7", "8"), (2, 404, 3, "9", "8")],
        ),
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("Ann", None, "1", "1", None),
            ("Bo", "f", "2", "7", "8"),
            ("Bo", "f", "2", "9", "8"),
        ]
    )


def test_phone_match_ignores_case_and_trailing_spaces_but_not_punctuation(run):
    result_df = run(
        contacts.customers_sharing_contact_phone,
        people=make_rows("person_id phone_number", (1, "12-x"), (2, None)),
        companies=make_rows(
            "company_id company_name phone_number primary_contact_person_id is_supplier",
            *[
                (1, "Twin", "12-X ", 1, False),
                (2, "Twin", "12-x", 1, False),
                (3, "Supplier", "12-x", 1, True),
            ],
            *[
                (4, "No dash", "12x", 1, False),
                (5, "Indented", " 12-x", 1, False),
                (6, "No phone", "", 2, False),
            ],
        ),
    )
    assert to_multiset(result_df) == to_multiset([("Twin",)] * 2)


def test_customer_with_order_on_cutoff_date_is_not_lapsed(run):
    before_cutoff = date(2015, 12, 31)
    cutoff = date(2016, 1, 1)
    result_df = run(
        customers.lapsed_customers,
        companies=make_rows(
            "company_id company_name",
            (1, "Lapsed "),
            (2, "Loyal"),
            (3, "Never ordered"),
        ),
        sales_orders=make_rows(
            "order_id customer_id order_date",
            (1, 1, before_cutoff),
            (2, 2, before_cutoff),
            (3, 2, cutoff),
            (4, 404, before_cutoff),
        ),
    )
    assert to_multiset(result_df) == to_multiset([(1, "Lapsed ")])


@pytest.mark.parametrize(
    ("job", "lines"),
    [
        (items.long_sales_descriptions, "order_lines"),
        (items.long_purchase_descriptions, "purchase_order_lines"),
    ],
)
def test_description_length_counts_code_points_excluding_trailing_spaces(
    run, job, lines
):
    descriptions = [
        (1, "123456789   "),
        (2, " 23456789\t"),
        (3, "🧩" * 9),
        (4, "🧩" * 10),
        (404, "no such item"),
    ]
    result_df = run(
        job,
        stock_items=make_rows(
            "stock_item_id stock_item_name",
            (1, "MUG"),
            (2, "mug"),
            (3, "Jug"),
            (4, "Mug "),
        ),
        **{lines: make_rows("stock_item_id description", *descriptions)},
    )
    assert to_multiset(result_df) == to_multiset([("Mug ",)])


def test_sale_in_state_requires_current_city_version_and_invoice_in_year(run):
    in_year = date(2014, 12, 31)
    after_year = date(2015, 1, 1)
    open_ended = datetime(9999, 1, 1)
    result_df = run(
        items.items_not_sold_in_states,
        city_versions=make_rows(
            "city_id state_province_name valid_to",
            (1, "GEORGIA ", open_ended),
            (2, "Alabama", NEW_YEAR),
        ),
        companies=make_rows("company_id delivery_city_id", (1, 1), (2, 2)),
        invoices=make_rows(
            "invoice_id customer_id invoice_date",
            (1, 1, in_year),
            (2, 2, in_year),
            (3, 1, after_year),
        ),
        invoice_lines=[
            {"invoice_line_id": n, "invoice_id": n, "stock_item_id": n, "quantity": 0}
            for n in (1, 2, 3)
        ],
        stock_items=make_rows("stock_item_id", 1, 2, 3, 4),
    )
    assert to_multiset(result_df.select("stock_item_id")) == to_multiset(
        [(2,), (3,), (4,)]
    )


def test_mean_delivery_days_truncate_toward_zero_and_group_by_invoiced_customer_state(
    run,
):
    result_df = run(
        delivery.delivery_days_by_state,
        city_versions=make_rows("city_id state_province_id", (1, 10), (2, 20), (3, 30)),
        companies=make_rows("company_id delivery_city_id", (1, 1), (2, 2), (3, 3)),
        sales_orders=make_rows(
            "order_id customer_id order_date", (1, 3, date(2015, 1, 3))
        ),
        invoices=make_rows(
            "invoice_id order_id customer_id confirmed_delivery_time",
            *[
                (1, 1, 1, NEW_YEAR),
                (2, 1, 1, datetime(2015, 1, 2, 23, 59)),
                (3, 1, 1, None),
            ],
            *[(4, 1, 2, None), (5, 404, 3, NEW_YEAR)],
        ),
    )
    assert to_multiset(result_df) == to_multiset([(10, -1), (20, None)])


def test_overstock_requires_sales_and_more_outers_purchased_than_units_sold(run):
    result_df = run(
        balances.overstocked_items,
        stock_items=make_rows(
            "stock_item_id quantity_per_outer", (1, 12), (2, 12), (3, 12)
        ),
        sales_orders=[{}],
        order_lines=make_rows(
            "stock_item_id quantity", (1, 3), (1, 3), (1, -2), (2, 5), (404, 1)
        ),
        purchase_order_lines=make_rows(
            "stock_item_id ordered_outers", (1, 5), (2, 5), (3, 5), (404, 5)
        ),
    )
    assert to_multiset(result_df) == to_multiset([(1, 4, 5)])


def test_light_buyers_have_one_to_nine_lines_regardless_of_quantity(run):
    result_df = run(
        customers.light_buyers,
        stock_items=make_rows(
            "stock_item_id stock_item_name", (1, "SMUGGLER hat"), (2, "Müg")
        ),
        companies=make_rows(
            "company_id primary_contact_person_id", (1, 1), (2, 1), (3, 1), (4, 404)
        ),
        people=[{"full_name": "Cy"}],
        sales_orders=[
            {"order_id": n, "customer_id": n, "order_date": date(2016, 1, 1)}
            for n in (1, 2, 3, 4)
        ],
        order_lines=make_rows(
            "order_id stock_item_id quantity",
            *[(1, 1, 50)] * 9,
            *[(2, 1, 1)] * 10,
            (3, 2, 1),
            (4, 1, 1),
        ),
    )
    assert to_multiset(
        result_df.select("customer_id", "primary_contact_name")
    ) == to_multiset([(1, "Cy")])


def test_cities_changed_since_includes_any_version_starting_strictly_after_cutoff(run):
    after_cutoff = datetime(2015, 1, 1, 0, 0, 0, 1)
    versions = [
        {"city_id": 1, "valid_from": NEW_YEAR},
        {"city_id": 2, "city_name": "Same", "valid_to": after_cutoff},
        {"city_id": 2, "city_name": "Same", "valid_from": after_cutoff},
        {"city_id": 2, "city_name": "same ", "valid_from": after_cutoff},
        {"city_id": 3, "city_name": "Deleted", "valid_to": after_cutoff},
    ]
    assert to_multiset(
        run(cities.cities_changed_since, city_versions=versions)
    ) == to_multiset([(2, "Same", after_cutoff)])


def test_delivery_details_use_postal_city_and_repeat_per_invoice(run):
    company = {
        "company_name": "Shop",
        "phone_number": "5",
        "postal_city_id": 2,
        "delivery_address_line1": "Dock",
    }
    result_df = run(
        delivery.delivery_details,
        sales_orders=[{"order_date": date(2014, 7, 1), "customer_id": 404}],
        order_lines=make_rows("stock_item_id quantity", (1, 7), (404, 8)),
        stock_items=[{"stock_item_name": "Mug"}],
        invoices=make_rows("invoice_id contact_person_id", (1, 1), (2, 1), (3, 404)),
        companies=[company | {"delivery_address_line2": "9"}],
        city_versions=make_rows(
            "city_id city_name state_province_name",
            (1, "Delivery", "East"),
            (2, "Postal", "West"),
        ),
        countries=[{"country_name": "Eko"}],
        people=[{"phone_number": None}],
    )
    assert to_multiset(result_df) == to_multiset(
        [("Mug", "Dock9", "West", "Postal", "Eko", "Shop", "5", 7, None)] * 2
    )


def test_stock_balance_counts_full_item_quantity_in_each_distinct_group(run):
    result_df = run(
        balances.stock_balance,
        stock_items=[
            {
                "stock_item_id": 1,
                "stock_groups": make_rows("stock_group_id", 7, 7, 8, None),
            },
            {"stock_item_id": 2, "stock_groups": make_rows("stock_group_id", 8, 9)},
        ],
        order_lines=make_rows("stock_item_id quantity", (1, 5), (1, 5), (2, -1)),
        purchase_order_lines=make_rows("stock_item_id ordered_outers", (1, 4)),
    )
    assert to_multiset(result_df) == to_multiset([(7, 10, 4, -6), (8, 9, 4, -5)])


def test_top_item_per_city_ranks_by_line_count_and_includes_ties(run):
    result_df = run(
        rankings.top_item_per_city,
        city_versions=make_rows("city_id", 1, 2),
        companies=[{}],
        stock_items=make_rows("stock_item_id", 1, 2, 3),
        sales_orders=[{"order_date": date(2016, 12, 31)}],
        order_lines=make_rows(
            "stock_item_id quantity",
            *[(1, 1), (2, 1), (404, 1)] * 2,
            (404, 1),
            (3, 900),
        ),
    )
    assert to_multiset(result_df) == to_multiset([(1, 1, 2), (1, 2, 2)])


def test_multi_invoice_orders_groups_null_order_ids_together(run):
    invoices = make_rows(
        "invoice_id order_id", (1, 404), (2, 404), (3, 5), (4, None), (5, None)
    )
    assert to_multiset(
        run(invoicing.multi_invoice_orders, invoices=invoices)
    ) == to_multiset([(404,), (None,)])


def test_origins_group_by_normalized_name_and_always_include_placeholder_row(run):
    custom_fields = [
        made_in('"usa "'),
        made_in('"\\u0055SA"'),
        made_in('["USA"]'),
        "{",
        made_in('"Unsold"'),
    ]
    result_df = run(
        origins.order_lines_by_origin,
        stock_items=make_rows("stock_item_id custom_fields", *enumerate(custom_fields)),
        sales_orders=[{}],
        order_lines=make_rows(
            "stock_item_id quantity", (0, 9), (0, 9), (1, 9), (2, 9), (3, 9), (404, 9)
        ),
    )
    assert to_multiset(result_df) == to_multiset([("USA", 3), (None, 2), ("USA", 0)])


def test_invoice_total_requires_matching_order_with_lines(run):
    result_df = run(
        totals.invoice_totals,
        sales_orders=make_rows("order_id", 1, 2, 3),
        order_lines=make_rows(
            "order_id quantity unit_price",
            *[(1, 3, Decimal("0.35"))] * 2,
            (1, 9, None),
            (2, 1, None),
            (404, 1, 1),
        ),
        invoices=make_rows(
            "invoice_id order_id", (1, 1), (2, 1), (3, 2), (4, 3), (5, 404), (6, None)
        ),
    )
    matched_rows = [(1, 1, Decimal("2.10")), (2, 1, Decimal("2.10")), (3, 2, None)]
    unmatched_rows = [(4, None, None), (5, None, None), (6, None, None)]
    assert to_multiset(
        result_df.select("invoice_id", "total_order_id", "order_total")
    ) == to_multiset(matched_rows + unmatched_rows)


def test_country_matched_by_name_and_iso_code_gets_two_surrogate_keys(run):
    country_variants = [
        '"ZED "',
        '"zed"',
        '"Zedland"',
        '"Eko"',
        '"abland"',
        '"Nowhere"',
    ]
    result_df = run(
        dimensions.country_dimension,
        stock_items=make_rows(
            "stock_item_id custom_fields", *enumerate(map(made_in, country_variants))
        ),
        countries=make_rows(
            "country_id country_name iso_alpha3_code",
            *[
                (1, "Zedland", "ZED"),
                (2, "Eko", "EKO"),
                (3, "abland", None),
                (4, "Idle", "IDL"),
            ],
        ),
    )
    assert to_multiset(result_df.select("country_key", "country_id")) == to_multiset(
        [(1, 3), (2, 2), (3, 1), (4, 1)]
    )


def test_package_types_group_by_normalized_name(run):
    lines = make_rows(
        "package_type_name quantity",
        ("each", 1),
        ("Each", 2),
        ("Each  ", 4),
        (" Each", 8),
    )
    assert to_multiset(
        run(summaries.sales_by_package_type, order_lines=lines)
    ) == to_multiset([("Each", 7, 7), (" Each", 8, 8)])


def test_product_ranges_group_by_normalized_name(run):
    item_values = [
        (1, '{"Range": "adult"}', 5),
        (2, '{"Range": "Adult "}', 2),
        (3, None, 9),
    ]
    stock_items = make_rows("stock_item_id custom_fields unit_price", *item_values)
    assert to_multiset(
        run(catalogue.prices_by_range, stock_items=stock_items)
    ) == to_multiset([("Adult ", 2, 2, 5), (None, 1, 9, 9)])
