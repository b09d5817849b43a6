"""Row versions and dimension keys."""

import random
from datetime import date, datetime, timedelta

from tests.helpers import to_multiset, values
from tradelens.operators import history
from tradelens.operators.dimensions import (
    DimensionRole,
    key_timeline,
    with_current_keys,
    with_keys,
    with_keys_as_of,
)
from tradelens.sources.literals import create_literal_df

NEW_YEAR = datetime(2015, 1, 1)
BUYER_ROLE = DimensionRole("customer", "buyer_id", "buyer_key")


def test_as_of_returns_only_new_version_at_change_timestamp(extract_of):
    versions_df = extract_of(
        city_versions=[
            {"city_name": "old", "valid_to": NEW_YEAR},
            {"city_name": "momentary", "valid_from": NEW_YEAR, "valid_to": NEW_YEAR},
            {"city_name": "new", "valid_from": NEW_YEAR},
        ]
    )["city_versions"]
    assert values(history.as_of(versions_df, NEW_YEAR).select("city_name")) == ["new"]
    assert values(
        history.as_of(versions_df, NEW_YEAR - timedelta(microseconds=1)).select(
            "city_name"
        )
    ) == ["old"]


def test_key_lookups_differ_on_missing_and_multi_version_members(spark, extract_of):
    keys_df = extract_of(
        dimension_keys=[
            {"dimension_key": 10, "customer_id": 1},
            {"dimension_key": 11, "customer_id": 1, "valid_to": NEW_YEAR},
            {"dimension_key": 12, "employee_id": 2},
        ]
    )["dimension_keys"]
    facts_df = create_literal_df(spark, [(1,), (2,), (None,)], "buyer_id bigint")
    assert to_multiset(with_keys(facts_df, keys_df, BUYER_ROLE)) == to_multiset(
        [(1, 10), (1, 11)]
    )
    assert to_multiset(with_current_keys(facts_df, keys_df, BUYER_ROLE)) == to_multiset(
        [(1, 10), (2, None), (None, None)]
    )


def test_as_of_key_lookup_matches_brute_force_search(spark, extract_of):
    rng = random.Random(5)
    versions = []
    for key in range(200):
        start = NEW_YEAR + timedelta(hours=12 * rng.randrange(50))
        end = start + timedelta(hours=12 * rng.randrange(-1, 16))
        customer_id = rng.randrange(25)
        versions.append(
            {
                "dimension_key": key,
                "customer_id": customer_id,
                "valid_from": start,
                "valid_to": end,
            }
        )

    def get_expected_key(buyer_id, day):
        midnight = datetime.combine(day, datetime.min.time())
        valid_versions = [
            v
            for v in versions
            if v["customer_id"] == buyer_id
            and v["valid_from"] <= midnight < v["valid_to"]
        ]
        return max(
            ((v["valid_from"], v["dimension_key"]) for v in valid_versions),
            default=(None, None),
        )[1]

    fact_rows = [
        (buyer_id, date(2014, 12, 30) + timedelta(days))
        for buyer_id in range(26)
        for days in range(40)
    ]
    timeline_df = key_timeline(extract_of(dimension_keys=versions)["dimension_keys"])
    result_df = with_keys_as_of(
        spark.createDataFrame(fact_rows, "buyer_id bigint, day date"),
        timeline_df,
        "day",
        BUYER_ROLE,
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, get_expected_key(*row)) for row in fact_rows
    )


def test_key_timeline_flattens_many_overlapping_versions_to_one_interval_each(
    extract_of,
):
    versions = [
        {"dimension_key": n, "customer_id": 1, "valid_from": NEW_YEAR + timedelta(n)}
        for n in range(5_000)
    ]
    timeline_df = key_timeline(extract_of(dimension_keys=versions)["dimension_keys"])
    intervals_df = timeline_df.select("first_day", "dimension_key")
    assert to_multiset(intervals_df) == to_multiset(
        (version["valid_from"].date(), version["dimension_key"]) for version in versions
    )
