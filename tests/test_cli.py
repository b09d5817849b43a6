"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.helpers import simulate_restart, to_multiset, stored
from tradelens import cli


def test_options_are_parsed_to_job_parameter_types():
    arguments = [
        "order_totals_backfill",
        "in",
        "--warehouse-dir",
        "out",
        "--run-ends",
        "2014-03-01",
        "none",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.source_dir, options.warehouse_dir, options.run_ends) == (
        "in",
        "out",
        [date(2014, 3, 1), None],
    )


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [([], "top_item_per_city"), (["light_buyers"], "default: %mug%")],
)
def test_help_lists_jobs_and_defaults(capsys, arguments, shown):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--help"])
    assert shown in capsys.readouterr().out


def test_job_writes_result_to_output_path(spark, extract_of, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    extract = extract_of(
        stock_items=[{"stock_item_name": "Mug"}],
        purchase_order_lines=[{"ordered_outers": 4}],
    )
    cli.main(
        [
            "purchased_by_item",
            extract.folder,
            "--year",
            "2015",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "result"))) == to_multiset(
        [(1, "Mug", 4)]
    )


def test_close_day_loads_incrementally_and_rerun_only_appends_to_archive(
    spark, extract_of, warehouse, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    extract = extract_of(
        sales_orders=[
            {"order_id": day, "order_date": date(2015, 6, day)} for day in (1, 2, 3)
        ],
        order_lines=[{"order_id": day, "quantity": 10 * day} for day in (1, 2, 3)],
    )
    for day in ("2015-06-01", "2015-06-02", "2015-06-01"):
        cli.main(
            [
                "close_day",
                extract.folder,
                "--warehouse-dir",
                simulate_restart(warehouse).folder.url,
                "--day",
                day,
            ]
        )
    assert to_multiset(
        stored(warehouse, "daily_orders").select("order_id", "order_total")
    ) == to_multiset([(1, 10), (2, 20)])
    archive_df = stored(warehouse, "invoice_archive").selectExpr(
        "archive_id", "day(delivery_date)"
    )
    assert to_multiset(archive_df) == to_multiset([(1, 1), (2, 2), (3, 1)])
