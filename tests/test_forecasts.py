"""Tests that the models beat their baselines on held-out data, avoid post-cutoff data leakage, and handle sparse history."""

import math
from datetime import date, datetime
from statistics import mean

import pytest

from tests.extracts import run_duckdb_query, read_rows
from tests.helpers import to_multiset, values
from tradelens.plans.forecasts.customer_lapse import customer_lapse_model
from tradelens.plans.forecasts.delivery_days import delivery_days_model
from tradelens.plans.forecasts.demand import group_demand_forecast
from tradelens.sources.schemas import SOURCE_SCHEMAS

CUTOFF = date(2016, 1, 1)

TRAINING_MEDIAN_SQL = """
    SELECT median(confirmed_delivery_time::DATE - order_date)
    FROM invoices JOIN sales_orders USING (order_id)
    WHERE year(order_date) < 2016 AND year(confirmed_delivery_time) < 2016
"""
GROUP_UNITS_SQL = """
    SELECT group_id, sum(quantity) FILTER (year(order_date) BETWEEN 2013 AND 2015) / 36,
           sum(quantity) FILTER (year(order_date) = 2016)
    FROM (SELECT DISTINCT stock_item_id, unnest(stock_groups).stock_group_id AS group_id FROM stock_items)
    JOIN order_lines USING (stock_item_id)
    JOIN sales_orders USING (order_id)
    GROUP BY ALL
"""


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture
def altered(sample, extract_of):
    """Return a factory that copies the sample extract, applying a transform to each row of one table."""

    def build_extract(table, transform):
        tables = {name: read_rows(sample, name) for name in SOURCE_SCHEMAS}
        return extract_of(
            **tables | {table: [transform(row) for row in tables[table]]}
        ).folder

    return build_extract


def test_delivery_model_beats_baseline_without_leakage(
    spark, sample, altered, tmp_path
):
    rows = delivery_days_model(spark, sample, str(tmp_path / "model")).collect()
    [(median,)] = run_duckdb_query(sample, TRAINING_MEDIAN_SQL)[1]
    confirmed_rows = [row for row in rows if row.actual_days is not None]
    mae = mean(abs(row.predicted_days - row.actual_days) for row in confirmed_rows)
    assert mae <= 0.7 * mean(abs(median - row.actual_days) for row in confirmed_rows)
    assert all(math.isfinite(row.predicted_days) for row in rows)
    assert (tmp_path / "model" / "metadata").exists()

    scored_ids = {row.invoice_id for row in rows}
    outcome_overrides = {
        "confirmed_delivery_time": datetime(2015, 5, 5),
        "invoice_date": date(2015, 5, 5),
    }
    altered_dir = altered(
        "invoices",
        lambda row: row | outcome_overrides if row["invoice_id"] in scored_ids else row,
    )
    rerun_df = delivery_days_model(spark, altered_dir).select(
        "invoice_id", "predicted_days"
    )
    assert to_multiset(rerun_df) == to_multiset(
        (row.invoice_id, row.predicted_days) for row in rows
    )


def test_lapse_model_meets_auc_threshold_without_leakage(spark, sample, altered):
    rows = customer_lapse_model(spark, sample).collect()
    lapsed_scores, retained_scores = (
        [row.lapse_probability for row in rows if row.lapsed is label]
        for label in (True, False)
    )
    auc = mean(
        (positive > negative) + (positive == negative) / 2
        for positive in lapsed_scores
        for negative in retained_scores
    )
    assert auc >= 0.8

    order_history_sql = """
        SELECT customer_id, count(*) FILTER (year(order_date) < 2016) AS prior_orders,
               DATE '2016-01-01' - max(order_date) FILTER (year(order_date) < 2016), bool_and(year(order_date) <> 2016)
        FROM sales_orders GROUP BY ALL HAVING prior_orders > 0"""
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        run_duckdb_query(sample, order_history_sql)[1]
    )

    altered_dir = altered(
        "sales_orders",
        lambda row: row | {"customer_id": 1} if row["order_date"] >= CUTOFF else row,
    )
    rerun_df = customer_lapse_model(spark, altered_dir).select(
        "customer_id", "lapse_probability"
    )
    assert to_multiset(rerun_df) == to_multiset(
        (row.customer_id, row.lapse_probability) for row in rows
    )


def test_demand_forecast_beats_monthly_mean_baseline(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    rows = group_demand_forecast(spark, source_dir).collect()
    units_by_group = {
        group: (monthly_mean, actual)
        for group, monthly_mean, actual in run_duckdb_query(
            source_dir, GROUP_UNITS_SQL
        )[1]
    }
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (group, date(2016, month, 1))
        for group in units_by_group
        for month in range(1, 13)
    )
    assert sum(row.actual_units for row in rows) == sum(
        actual for _, actual in units_by_group.values()
    )
    total_abs_error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    assert total_abs_error <= 0.5 * sum(
        abs(units_by_group[row.stock_group_id][0] - row.actual_units) for row in rows
    )


def test_demand_forecast_ignores_orders_after_cutoff(spark, sample, altered):
    altered_dir = altered(
        "sales_orders", lambda row: row | {"order_date": min(row["order_date"], CUTOFF)}
    )
    before, after = (
        to_multiset(group_demand_forecast(spark, source_dir).drop("actual_units"))
        for source_dir in (sample, altered_dir)
    )
    assert before == after


def test_demand_forecast_includes_oldest_month_in_training(spark, extract_of):
    def run_forecast(oldest_quantity):
        extract = extract_of(
            sales_orders=[
                {"order_id": year, "order_date": date(year, 10, 1)}
                for year in range(2012, 2016)
            ],
            order_lines=[
                {"order_id": 2012, "quantity": oldest_quantity},
                {"order_id": 2015, "quantity": 100},
            ],
            stock_items=[{"stock_groups": [{"stock_group_id": 1}]}],
        )
        return to_multiset(group_demand_forecast(spark, extract.folder))

    assert run_forecast(1) != run_forecast(50)


@pytest.mark.parametrize(
    "first_order",
    [date(2014, 12, 30), date(2015, 12, 31)],
    ids=["one example", "no examples"],
)
def test_models_return_valid_predictions_with_sparse_history(
    spark, extract_of, first_order
):
    source_dir = extract_of(
        sales_orders=[
            {"order_id": 1, "order_date": first_order},
            {"order_id": 2, "order_date": CUTOFF},
        ],
        invoices=[
            {"order_id": 1, "confirmed_delivery_time": datetime(2015, 1, 2)},
            {"invoice_id": 2, "order_id": 2},
        ],
        order_lines=[{"order_id": 1, "quantity": -5}],
        stock_items=[{"stock_groups": [{"stock_group_id": 1}]}],
    ).folder
    (predicted_days,) = values(
        delivery_days_model(spark, source_dir).select("predicted_days")
    )
    (probability,) = values(
        customer_lapse_model(spark, source_dir).select("lapse_probability")
    )
    assert math.isfinite(predicted_days) and 0 <= probability <= 1
    assert (
        values(group_demand_forecast(spark, source_dir).select("forecast_units"))
        == [0.0] * 12
    )
