"""Tables for consumers with ``VARCHAR`` length limits. Rows that exceed a limit are quarantined, never truncated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.lengths import (
    append_with_length_check,
    get_varchar_lengths,
    stored_length,
)
from tradelens.plans.stock.catalogue import with_custom_fields
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import materialize_as_parquet
from tradelens.sources.warehouse import TableDefinition, Warehouse

BOUNDED_ORDER_LINES = TableDefinition(
    "bounded_order_lines",
    """order_id bigint, stock_item_id bigint, description varchar(100), package_type_name varchar(50),
    quantity int, unit_price decimal(18,2), tax_rate decimal(18,3)""",
)
BOUNDED_ITEM_FIELDS = TableDefinition(
    "bounded_item_fields",
    "stock_item_id bigint, item_range varchar(255), shelf_life varchar(255)",
)


def load_with_quarantine(
    warehouse: Warehouse, definition: TableDefinition, df: DataFrame
) -> DataFrame:
    """Rebuild a table and ``<name>_quarantine`` from ``df``, and report statistics per text column across both."""
    target = warehouse.create(definition)
    quarantine = warehouse.save(
        f"{definition.name}_quarantine", append_with_length_check(target, df)
    )
    is_quarantined = F.col("overlong_columns").isNotNull()
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(length).alias("declared_length"),
            F.max(stored_length(name)).alias("longest_length"),
            F.count_if(F.array_contains("overlong_columns", name)).alias(
                "overlong_rows"
            ),
            F.count_if(~is_quarantined).alias("stored_rows"),
            F.count_if(is_quarantined).alias("quarantined_rows"),
        )
        for name, length in get_varchar_lengths(target).items()
    ]
    all_rows = quarantine.read().unionByName(target.read(), allowMissingColumns=True)
    return all_rows.agg(F.array(*column_stats).alias("reports")).select(
        F.inline("reports")
    )


def declared_length_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the order lines and the items' range and shelf life into tables with ``VARCHAR`` length limits."""
    extract = Extract(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    fields = with_custom_fields(extract["stock_items"]).select(
        "stock_item_id", "item_range", "shelf_life"
    )
    line_report = load_with_quarantine(
        warehouse, BOUNDED_ORDER_LINES, extract["order_lines"]
    )
    return line_report.union(
        load_with_quarantine(
            warehouse,
            BOUNDED_ITEM_FIELDS,
            materialize_as_parquet(fields, "item-fields"),
        )
    )
