"""Nightly pipeline for the country dimension, sales facts and sales-by-origin report, resumable by stage."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import MONEY_TOTAL_TYPE, compute_line_amounts
from tradelens.functions.text import normalize_text
from tradelens.operators.joins import skew_join
from tradelens.plans.common import order_year, origin, sold_lines
from tradelens.plans.warehouse.dimensions import (
    get_countries_of_manufacture,
    country_spellings,
)
from tradelens.sources.extract import Extract
from tradelens.sources.literals import create_literal_df
from tradelens.sources.schemas import SOURCE_SCHEMAS
from tradelens.sources.warehouse import Table, TableDefinition, Warehouse

logger = logging.getLogger(__name__)

COUNTRY_DIMENSION = TableDefinition(
    "country_dimension", f"country_key bigint, {SOURCE_SCHEMAS['countries']}"
)
ITEM_COUNTRIES = TableDefinition(
    "item_countries", "stock_item_id bigint, country_id bigint"
)
SALES_FACT = TableDefinition(
    "sales_fact",
    f"""order_id bigint, order_date date, stock_item_id bigint, quantity int,
    total_excluding_tax {MONEY_TOTAL_TYPE}, tax_amount {MONEY_TOTAL_TYPE}""",
)
SALES_BY_ORIGIN = TableDefinition(
    "sales_by_origin",
    f"""country_id bigint, country_name string, order_year int, line_count bigint, units_sold bigint,
    net_amount {MONEY_TOTAL_TYPE}, tax_amount {MONEY_TOTAL_TYPE}""",
)
STAGE_LOG = TableDefinition("nightly_stage_log", "run_no int, stage string")


def _load_countries(extract: Extract, warehouse: Warehouse) -> None:
    dimension = warehouse.open(COUNTRY_DIMENSION)
    dimension.refresh(get_countries_of_manufacture(extract))
    spellings = dimension.read().select(
        "country_id", F.explode(F.array(*country_spellings())).alias("spelling")
    )
    country_lookup = spellings.groupBy("spelling").agg(
        F.min("country_id").alias("country_id")
    )
    items = extract["stock_items"].select(
        "stock_item_id", normalize_text(origin()).alias("spelling")
    )
    warehouse.open(ITEM_COUNTRIES).refresh(
        skew_join(items, country_lookup, "spelling", "left")
    )


def _load_facts(extract: Extract, warehouse: Warehouse) -> None:
    warehouse.open(SALES_FACT).refresh(
        sold_lines(extract).withColumns(compute_line_amounts(MONEY_TOTAL_TYPE))
    )


def _write_report(extract: Extract, warehouse: Warehouse) -> None:
    """Refresh ``sales_by_origin``, pre-aggregating facts by item and year to reduce the country join's input."""
    facts, item_countries, dimension = (
        warehouse.open(table).read()
        for table in (SALES_FACT, ITEM_COUNTRIES, COUNTRY_DIMENSION)
    )
    measures = {
        "line_count": F.count("*"),
        "units_sold": F.sum("quantity"),
        "net_amount": F.sum("total_excluding_tax"),
        "tax_amount": F.sum("tax_amount"),
    }
    report = (
        facts.groupBy("stock_item_id", order_year())
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(item_countries, "stock_item_id", "left")
        .groupBy("country_id", "order_year")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .join(
            dimension.select("country_id", "country_name").distinct(),
            "country_id",
            "left",
        )
    )
    warehouse.open(SALES_BY_ORIGIN).refresh(report)


STAGES = {"countries": _load_countries, "facts": _load_facts, "report": _write_report}


def _get_pending_run(stage_log: Table) -> tuple[int, list[str]]:
    """Return the latest run's number and pending stages if it is incomplete, or the next number and all stages."""
    latest_run = (
        stage_log.read()
        .groupBy("run_no")
        .agg(F.collect_set("stage"))
        .orderBy(F.desc("run_no"))
        .first()
    )
    run_no, completed_stages = latest_run or (0, STAGES)
    pending_stages = [stage for stage in STAGES if stage not in completed_stages]
    return (run_no, pending_stages) if pending_stages else (run_no + 1, list(STAGES))


def warehouse_nightly_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the country dimension and the sales facts, and report sales by country of manufacture and year.

    Each stage overwrites its tables and is logged on completion. After a failure, the next call resumes from
    the first unlogged stage; after a complete run, it starts a new one.
    """
    extract = Extract(spark, source_dir)
    extract.check("stock_items", "countries", "sales_orders", "order_lines")
    warehouse = Warehouse(spark, warehouse_dir)
    stage_log = warehouse.open(STAGE_LOG)
    run_no, stages = _get_pending_run(stage_log)
    for stage in stages:
        logger.info("Nightly run %d: %s", run_no, stage)
        STAGES[stage](extract, warehouse)
        stage_log.append(create_literal_df(spark, [(run_no, stage)], STAGE_LOG.columns))
    return warehouse.open(SALES_BY_ORIGIN).read()
