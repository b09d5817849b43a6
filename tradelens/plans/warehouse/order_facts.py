"""Load the order fact tables: order lines with computed amounts and surrogate keys in place of business IDs.

Keys are looked up at the coarsest grain that has the ID: city and customer per company, salesperson and picker
per order. This limits the order lines, by far the largest input, to two joins.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import compute_line_amounts
from tradelens.functions.dates import in_period
from tradelens.operators.dimensions import (
    DimensionRole,
    key_timeline,
    with_keys,
    with_keys_as_of,
)
from tradelens.operators.joins import skew_join, without_broadcast
from tradelens.operators.numbering import with_row_number
from tradelens.plans.common import get_customers
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import materialize_as_parquet
from tradelens.sources.warehouse import Table, TableDefinition, Warehouse

CITY = DimensionRole("city", "city_id", "city_key")
CUSTOMER = DimensionRole("customer", "customer_id", "customer_key")
STOCK_ITEM = DimensionRole("stock_item", "stock_item_id", "stock_item_key")
SALESPERSON = DimensionRole("employee", "salesperson_person_id", "salesperson_key")
PICKER_AS_CUSTOMER = DimensionRole("customer", "picked_by_person_id", "picker_key")
PICKER_AS_EMPLOYEE = DimensionRole(
    "employee", "picked_by_person_id", "picker_key", required=False
)

AMOUNT_COLUMNS = "total_excluding_tax decimal(18,2), tax_amount decimal(18,2), total_including_tax decimal(18,2)"

ORDER_FACT = TableDefinition(
    "order_fact",
    f"""city_key bigint, customer_key bigint, stock_item_key bigint, order_date_key date, picked_date_key date,
    salesperson_key bigint, picker_key bigint, order_id bigint, backorder_order_id bigint, description string,
    package_type_name string, quantity int, unit_price decimal(18,2), tax_rate decimal(18,3),
    {AMOUNT_COLUMNS}, lineage_key int""",
)
ORDER_STAGING = TableDefinition(
    "order_staging",
    f"""{ORDER_FACT.columns}, city_id bigint, customer_id bigint, stock_item_id bigint,
    salesperson_person_id bigint, picked_by_person_id bigint, last_edited_when timestamp_ntz""",
)
ORDER_LINE_STAGING = TableDefinition(
    "order_line_staging",
    f"""staging_key bigint, order_id bigint, stock_item_id bigint, quantity int, unit_price decimal(18,2),
    tax_rate decimal(18,3), {AMOUNT_COLUMNS}, last_edited_when timestamp_ntz""",
)


def get_customer_cities(extract: Extract) -> DataFrame:
    """Return each company's ``customer_id`` and the ``city_id`` of its delivery city."""
    return get_customers(extract).select(
        "customer_id", F.col("delivery_city_id").alias("city_id")
    )


def load_order_facts(
    extract: Extract,
    staging: Table,
    fact: Table,
    lineage_key: int,
    picker_role: DimensionRole = PICKER_AS_CUSTOMER,
) -> None:
    """Refresh staging with order lines, surrogate keys and amounts, then append it to the fact table.

    Key lookups ignore validity periods, so a line fans out to every version of a member. Lines missing a required
    key are dropped. The load is not idempotent: rerunning it appends duplicates.
    """
    dimension_keys = extract["dimension_keys"]
    keyed_customers = with_keys(
        get_customer_cities(extract), dimension_keys, CITY, CUSTOMER
    )
    orders = skew_join(
        with_keys(extract["sales_orders"], dimension_keys, picker_role, SALESPERSON),
        keyed_customers,
        "customer_id",
    )
    lines = with_keys(extract["order_lines"], dimension_keys, STOCK_ITEM).join(
        orders, "order_id"
    )
    derived_columns = {
        "order_date_key": F.col("order_date"),
        "picked_date_key": F.col("expected_delivery_date"),
        "lineage_key": F.lit(lineage_key),
    }
    staging.refresh(lines.withColumns(derived_columns | compute_line_amounts()))
    fact.append(staging.read())


def order_fact_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    lineage_key: int = 8,
) -> DataFrame:
    """Append to the ``order_fact`` table, looking up ``picker_key`` in the customer dimension.

    Picker IDs are person IDs, so this drops unpicked lines and lines whose picker ID matches no customer ID.
    Use :func:`order_fact_load_employee_picker` to keep them.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fact = warehouse.open(ORDER_FACT)
    load_order_facts(
        Extract(spark, source_dir), warehouse.open(ORDER_STAGING), fact, lineage_key
    )
    return fact.read()


def order_fact_load_employee_picker(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    lineage_key: int = 8,
) -> DataFrame:
    """Append to the ``employee_order_fact`` table, with a nullable ``picker_key`` from the employee dimension."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact = warehouse.open(TableDefinition("employee_order_fact", ORDER_FACT.columns))
    staging = warehouse.open(ORDER_STAGING)
    load_order_facts(
        Extract(spark, source_dir), staging, fact, lineage_key, PICKER_AS_EMPLOYEE
    )
    return fact.read()


def order_fact_point_in_time_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild ``point_in_time_order_fact`` with one row per sold line and the keys valid as of its order date."""
    extract = Extract(spark, source_dir)
    timeline = materialize_as_parquet(
        key_timeline(extract["dimension_keys"]), "key-timeline"
    )
    orders = skew_join(
        extract["sales_orders"], get_customer_cities(extract), "customer_id", "left"
    )
    orders = with_keys_as_of(
        orders, timeline, "order_date", CITY, CUSTOMER, SALESPERSON, PICKER_AS_EMPLOYEE
    )
    lines = extract["order_lines"].join(without_broadcast(orders), "order_id")
    keyed_lines = with_keys_as_of(lines, timeline, "order_date", STOCK_ITEM)
    key_columns = [
        role.key_column
        for role in (CITY, CUSTOMER, STOCK_ITEM, SALESPERSON, PICKER_AS_EMPLOYEE)
    ]
    facts = keyed_lines.select(
        "order_id",
        "order_date",
        "stock_item_id",
        "quantity",
        "unit_price",
        *key_columns,
    )
    return (
        Warehouse(spark, warehouse_dir).save("point_in_time_order_fact", facts).read()
    )


def stage_order_lines(extract: Extract, staging: Table, order_filter: Column) -> None:
    """Overwrite staging with the lines and amounts of the matching orders, numbering ``staging_key`` from 1."""
    sort_columns = [
        "order_id",
        "stock_item_id",
        "quantity",
        "unit_price",
        "tax_rate",
        "file_position",
    ]
    # The file row index is a tiebreaker that is stable across retries and lets duplicate lines span several tasks.
    lines = extract["order_lines"].withColumn(
        "file_position", F.col("_metadata.row_index")
    )
    filtered_lines = lines.join(
        extract["sales_orders"].filter(order_filter), "order_id"
    ).select(*sort_columns, "last_edited_when")
    staging.refresh(
        with_row_number(filtered_lines, sort_columns, "staging_key").withColumns(
            compute_line_amounts()
        )
    )


def order_staging_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_fill_before: date = date(2015, 1, 1),
) -> DataFrame:
    """Create ``order_line_staging``, load orders dated before ``first_fill_before``, then refresh with all orders."""
    extract = Extract(spark, source_dir)
    staging = Warehouse(spark, warehouse_dir).create(ORDER_LINE_STAGING)
    for end in (first_fill_before, None):
        stage_order_lines(extract, staging, in_period("order_date", None, end))
    return staging.read()
