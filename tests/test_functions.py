"""Tests for the text, date, amount, validation and XML functions against hand-computed expected values."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from tests.helpers import values
from tradelens.functions import amounts, dates, text, validation, xml
from tradelens.sources.literals import conform_to_schema, create_literal_df


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression over column ``x`` for each input value."""

    def evaluate(expression, inputs, data_type="string"):
        return values(
            create_literal_df(
                spark, [(value,) for value in inputs], f"x {data_type}"
            ).select(expression)
        )

    return evaluate


def test_comparison_ignores_only_case_and_trailing_spaces(apply):
    inputs = ["ÉCOLE  ", "ecole", " école", "école\t", None]
    assert apply(text.equals_any("x", "École "), inputs) == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_length_counts_code_points_without_padding(apply):
    assert apply(text.unpadded_length("x"), ["ab  ", " 🧩", "   ", None]) == [
        2,
        2,
        0,
        None,
    ]


def test_concatenation_treats_null_as_empty(apply):
    assert apply(text.concat_non_null("x", F.lit(None)), ["a", None]) == ["a", ""]


def test_in_years_includes_first_and_last_day(apply):
    days = [date(2012, 12, 31), date(2013, 1, 1), date(2014, 12, 31), date(2015, 1, 1)]
    assert apply(dates.in_years("x", 2013, 2014), days, "date") == [
        False,
        True,
        True,
        False,
    ]


def test_in_period_includes_start_and_excludes_end(apply):
    timestamps = [
        "2014-12-31 23:59:59.999999",
        "2015-01-01 00:00:00",
        "2015-02-01 00:00:00",
    ]
    in_january = dates.in_period("x", datetime(2015, 1, 1), datetime(2015, 2, 1))
    assert apply(in_january, timestamps, "timestamp_ntz") == [False, True, False]
    assert (
        apply(dates.in_period("x", None, None), timestamps, "timestamp_ntz")
        == [True] * 3
    )


def test_days_between_counts_calendar_days(apply):
    timestamps = [
        "2015-03-02 00:01:00",
        "2015-03-01 23:59:00",
        "2015-02-27 12:00:00",
        None,
    ]
    assert apply(
        dates.days_between(F.lit(date(2015, 3, 1)), "x"), timestamps, "timestamp_ntz"
    ) == [1, 0, -2, None]


@pytest.mark.parametrize(
    ("numbers", "mean"), [([-1, -2, None], -1), ([1, 2], 1), ([None], None)]
)
def test_integer_mean_truncates_toward_zero_and_ignores_nulls(apply, numbers, mean):
    assert apply(amounts.integer_mean("x"), numbers, "int") == [mean]


def test_conform_to_schema_truncates_decimal_to_integer(spark):
    totals_df = create_literal_df(
        spark, [("12.99",), ("-12.99",)], "total decimal(38,2)"
    )
    assert values(conform_to_schema(totals_df, "whole bigint", by_position=True)) == [
        12,
        -12,
    ]


def test_line_amounts_are_exact_and_rounded_once(spark):
    rng = random.Random(1)
    lines = [
        (1, Decimal("0.01"), Decimal("49.995")),
        (-1, Decimal("0.05"), Decimal("10")),
    ] + [
        (
            rng.randint(-999, 999),
            Decimal(rng.randrange(10**12)) / 100,
            Decimal(rng.randrange(10**5)) / 1000,
        )
        for _ in range(300)
    ]
    lines_df = spark.createDataFrame(
        lines, "quantity int, unit_price decimal(18,2), tax_rate decimal(18,3)"
    )
    for quantity, price, rate, *actual_amounts in lines_df.withColumns(
        amounts.compute_line_amounts()
    ).collect():
        exact_amounts = [
            quantity * price * factor for factor in (1, rate / 100, 1 + rate / 100)
        ]
        assert actual_amounts == [
            amount.quantize(Decimal("0.01"), ROUND_HALF_UP) for amount in exact_amounts
        ]


def test_to_id_accepts_only_ascii_digits(apply):
    invalid = ["", "-1", "+1", " 1", "1\n", "1.0", "1e3", "٣", "9" * 19]
    assert apply(validation.to_id(F.col("x")), ["007", "9" * 18, *invalid]) == [
        7,
        10**18 - 1,
    ] + [None] * len(invalid)


def test_to_price_accepts_at_most_two_decimal_places(apply):
    valid = ["5", "0.5", "9" * 16 + ".99"]
    invalid = ["5.", ".5", "5,50", "5.500", "-5", "9" * 17]
    assert apply(validation.to_price(F.col("x")), valid + invalid) == [
        *map(Decimal, valid)
    ] + [None] * len(invalid)


def test_to_date_accepts_only_valid_iso_dates(apply):
    invalid = ["2015-02-29", "2016-2-09", "2016-02-029", "2016-02-09 ", "0000-01-01"]
    assert apply(validation.to_date(F.col("x")), ["2016-02-29", *invalid]) == [
        date(2016, 2, 29)
    ] + [None] * len(invalid)


def test_xml_row_omits_nulls_and_round_trips(spark):
    special_chars_text = "a<b>&amp; \"q\" 'é' 🧩"
    df = create_literal_df(
        spark, [(special_chars_text,), ("",), (None,)], "`T-Shirt size` string"
    )
    escaped_xml, empty_xml, null_xml = values(df.select(xml.row(df.schema)))
    assert (
        ElementTree.fromstring(escaped_xml).findtext("T-Shirtsize")
        == special_chars_text
    )
    assert 'a&lt;b&gt;&amp;amp; "q"' in escaped_xml
    assert (empty_xml, null_xml) == (
        "<row><T-Shirtsize></T-Shirtsize></row>",
        "<row></row>",
    )


def test_xml_element_rejects_invalid_tag_name(spark):
    with pytest.raises(ValueError, match="cannot name"):
        xml.element("1<2", F.lit("text"))
