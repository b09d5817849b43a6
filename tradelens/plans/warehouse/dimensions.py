"""Build the country dimension, add missing dimension members and look up surrogate keys."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.dates import timestamp_literal
from tradelens.functions.text import normalize_text
from tradelens.operators.changes import get_next_id
from tradelens.operators.dimensions import (
    BUSINESS_ID_COLUMNS,
    DimensionRole,
    unpivot_dimension_keys,
    with_keys,
)
from tradelens.operators.grouping import distinct_normalized
from tradelens.operators.history import BEGINNING_OF_TIME, END_OF_TIME, as_of
from tradelens.operators.joins import join_any_key
from tradelens.operators.numbering import with_row_number
from tradelens.plans.common import get_customers, origin
from tradelens.sources.extract import Extract
from tradelens.sources.warehouse import Table, Warehouse


def country_spellings() -> list[Column]:
    """Return the normalized country name and ISO alpha-3 code, the two join keys for an item's origin."""
    return [normalize_text("country_name"), normalize_text("iso_alpha3_code")]


def get_countries_of_manufacture(extract: Extract) -> DataFrame:
    """Return the countries referenced by stock items, with a sequential ``country_key`` ordered by name.

    There is one row per spelling in use, so a country referenced by both name and code appears twice.
    """
    origins = distinct_normalized(
        extract["stock_items"].select(origin().alias("origin"))
    )
    spellings = origins.select(normalize_text("origin").alias("spelling"))
    matched_countries = join_any_key(
        extract["countries"], country_spellings(), spellings, "spelling"
    ).drop("spelling")
    # An unpartitioned window is safe here because there are at most two rows per country.
    country_key = (
        F.row_number()
        .over(Window.orderBy(F.lower("country_name"), "country_id"))
        .cast("bigint")
    )
    return matched_countries.select(country_key.alias("country_key"), "*")


def country_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``country_dimension`` table from the countries of manufacture in the stock items' JSON."""
    countries = get_countries_of_manufacture(Extract(spark, source_dir))
    return Warehouse(spark, warehouse_dir).save("country_dimension", countries).read()


def _get_referenced_members(extract: Extract) -> DataFrame:
    def unpivot_business_ids(df: DataFrame, **dimension_by_column: str) -> DataFrame:
        member_structs = [
            F.struct(
                F.lit(dimension).alias("dimension_name"),
                F.col(column).alias("business_id"),
            )
            for column, dimension in dimension_by_column.items()
        ]
        return df.select(F.inline(F.array(*member_structs)))

    orders = extract["sales_orders"]
    customers_with_orders = get_customers(extract).join(
        orders.select("customer_id").distinct(), "customer_id"
    )
    member_dfs = [
        unpivot_business_ids(customers_with_orders, delivery_city_id="city"),
        unpivot_business_ids(
            orders,
            customer_id="customer",
            salesperson_person_id="employee",
            picked_by_person_id="employee",
        ),
        unpivot_business_ids(extract["order_lines"], stock_item_id="stock_item"),
    ]
    return reduce(DataFrame.union, member_dfs).dropna().distinct()


def add_missing_members(extract: Extract, dimension_keys: Table) -> DataFrame:
    """Append members referenced by orders but missing from the table, with unbounded validity. Return the new rows."""
    existing_keys = dimension_keys.read()
    join_keys = ["dimension_name", "business_id"]
    missing = _get_referenced_members(extract).join(
        unpivot_dimension_keys(existing_keys).select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    first_key = get_next_id(existing_keys, "dimension_key")
    business_ids = {
        column: F.when(F.col("dimension_name") == dimension, F.col("business_id"))
        for dimension, column in BUSINESS_ID_COLUMNS.items()
    }
    validity = {
        "valid_from": timestamp_literal(BEGINNING_OF_TIME),
        "valid_to": timestamp_literal(END_OF_TIME),
    }
    new_members = with_row_number(missing, join_keys, "dimension_key", start=first_key)
    dimension_keys.append(new_members.withColumns(business_ids | validity))
    inserted = dimension_keys.read().filter(F.col("dimension_key") >= first_key)
    return unpivot_dimension_keys(inserted).select("dimension_key", *join_keys)


def dimension_missing_members(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy the dimension keys to the warehouse and add missing members so that key lookups do not drop facts."""
    extract = Extract(spark, source_dir)
    dimension_keys = Warehouse(spark, warehouse_dir).save(
        "dimension_keys", extract["dimension_keys"]
    )
    return add_missing_members(extract, dimension_keys)


def dimension_members_as_of(
    spark: SparkSession, source_dir: str, *, moment: datetime = datetime(2015, 1, 1)
) -> DataFrame:
    """Return the surrogate keys valid as of ``moment`` for the members of all dimensions."""
    members = unpivot_dimension_keys(
        as_of(Extract(spark, source_dir)["dimension_keys"], moment)
    )
    return members.select("dimension_key", "dimension_name", "business_id")


def invoice_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoices with the surrogate keys of their billed and ordering customers, across all versions."""
    extract = Extract(spark, source_dir)
    orders = extract["sales_orders"].select(
        "order_id", F.col("customer_id").alias("ordering_customer_id")
    )
    roles = [
        DimensionRole("customer", "customer_id", "billed_customer_key"),
        DimensionRole("customer", "ordering_customer_id", "ordering_customer_key"),
    ]
    keyed_invoices = with_keys(
        extract["invoices"].join(orders, "order_id"), extract["dimension_keys"], *roles
    )
    return keyed_invoices.select(
        "invoice_id", "invoice_date", *[role.key_column for role in roles]
    )
