"""Maintain the current cities table from a stream of row versions that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelens.operators.history import is_current
from tradelens.sources.extract import Extract
from tradelens.sources.warehouse import Warehouse
from tradelens.streaming.running import run_available_now, each_batch, replayed
from tradelens.streaming.sinks import LiveTableDefinition, LiveTable

CURRENT_CITIES = LiveTableDefinition(
    "current_cities",
    """city_id bigint, valid_from timestamp_ntz, is_closed boolean,
    opened struct<valid_to: timestamp_ntz, valid_from: timestamp_ntz, city_name: string, state_province_id: bigint>""",
    merge="""
        SELECT city_id, valid_from, bool_or(is_closed) AS is_closed, max(opened) AS opened, max(batch_id) AS batch_id
        FROM {changes} GROUP BY ALL""",
    show="""
        SELECT city_id, latest.city_name, latest.state_province_id, latest.valid_from
        FROM (SELECT city_id, max(opened) AS latest FROM {merged} WHERE NOT is_closed GROUP BY ALL)""",
)


def maintain_current_cities(
    city_versions: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Apply upserts and deletes to ``current_cities`` so that it shows each city's latest open version.

    A closed version deletes the open row with the same ``valid_from``, regardless of arrival order. It is kept as a
    tombstone so that late data cannot restore a deleted city. Zero-duration versions are ignored.
    """
    table = LiveTable(warehouse, CURRENT_CITIES)
    changes = city_versions.filter(
        is_current() | (F.col("valid_to") > F.col("valid_from"))
    ).select(
        "city_id",
        "valid_from",
        (~is_current()).alias("is_closed"),
        F.when(
            is_current(),
            F.struct("valid_to", "valid_from", "city_name", "state_province_id"),
        ).alias("opened"),
    )
    return each_batch(changes, warehouse, CURRENT_CITIES.name, table.apply)


def stream_current_cities(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the city versions and return the current cities."""
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_available_now(
        spark,
        maintain_current_cities(
            replayed(extract, "city_versions", warehouse), warehouse
        ),
    )
    return LiveTable(warehouse, CURRENT_CITIES).read()
