"""Data quality audits that count the rows joins would silently drop or duplicate."""

from dataclasses import dataclass
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.amounts import net_amount, sum_or_zero
from tradelens.operators.dimensions import with_version_counts
from tradelens.operators.history import get_current_versions
from tradelens.operators.joins import skew_join
from tradelens.plans.warehouse.order_facts import (
    CITY,
    CUSTOMER,
    PICKER_AS_CUSTOMER,
    SALESPERSON,
    STOCK_ITEM,
    get_customer_cities,
)
from tradelens.sources.extract import Extract
from tradelens.sources.schemas import SOURCE_SCHEMAS
from tradelens.sources.scratch import materialize_as_parquet
from tradelens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the first column of a target table."""

    table: str
    column: str
    target: str

    @property
    def name(self) -> Column:
        """The foreign key's name as a ``table.column`` literal."""
        return F.lit(f"{self.table}.{self.column}").alias("link_name")


FOREIGN_KEYS = (
    ForeignKey("order_lines", "order_id", "sales_orders"),
    ForeignKey("order_lines", "stock_item_id", "stock_items"),
    ForeignKey("sales_orders", "customer_id", "companies"),
    ForeignKey("sales_orders", "backorder_order_id", "sales_orders"),
    ForeignKey("sales_orders", "picked_by_person_id", "people"),
    ForeignKey("invoices", "order_id", "sales_orders"),
    ForeignKey("invoices", "customer_id", "companies"),
    ForeignKey("invoice_lines", "invoice_id", "invoices"),
    ForeignKey("invoice_lines", "stock_item_id", "stock_items"),
    ForeignKey("purchase_order_lines", "stock_item_id", "stock_items"),
    ForeignKey("companies", "primary_contact_person_id", "people"),
    ForeignKey("companies", "delivery_city_id", "city_versions"),
)
_REFERENCING_TABLES = sorted({fk.table for fk in FOREIGN_KEYS})
_TARGET_TABLES = sorted({fk.target for fk in FOREIGN_KEYS})


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each extracted table's row count and the range of its first id column, for source reconciliation."""
    extract = Extract(spark, source_dir)

    def profile_table(table: str) -> DataFrame:
        id_column = extract[table].columns[0]
        return extract[table].agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(id_column).alias("first_id"),
            F.max(id_column).alias("last_id"),
        )

    return reduce(DataFrame.union, map(profile_table, SOURCE_SCHEMAS))


def _get_foreign_key_values(extract: Extract, table: str) -> DataFrame:
    """Unpivot non-null foreign key values into rows. Keys and targets are integer-encoded to reduce shuffle size."""
    fk_structs = [
        F.struct(
            F.lit(fk_index),
            F.lit(_TARGET_TABLES.index(fk.target)),
            F.col(fk.column).alias("id"),
        )
        for fk_index, fk in enumerate(FOREIGN_KEYS)
        if fk.table == table
    ]
    return (
        extract[table]
        .select(F.inline(F.array(*fk_structs)))
        .toDF("link_no", "target_no", "orphan_id")
        .dropna()
    )


def _count_foreign_key_rows(extract: Extract, table: str) -> DataFrame:
    count_structs = [
        F.struct(
            fk.name,
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(fk.column)).alias("null_rows"),
        )
        for fk in FOREIGN_KEYS
        if fk.table == table
    ]
    return (
        extract[table]
        .agg(F.array(*count_structs).alias("sizes"))
        .select(F.inline("sizes"))
    )


def _get_target_ids(extract: Extract, table: str) -> DataFrame:
    df = extract[table]
    ids = (
        get_current_versions(df).select(df.columns[0]).distinct()
        if "valid_to" in df.columns
        else df
    )
    return ids.select(F.lit(_TARGET_TABLES.index(table)), df.columns[0]).toDF(
        "target_no", "orphan_id"
    )


def source_link_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check referential integrity by counting the null and orphaned rows for each foreign key in the extract.

    Table schemas are validated first. Unmatched ids are written to the ``orphan_ids`` table.
    """
    extract = Extract(spark, source_dir)
    extract.check(*sorted({*_REFERENCING_TABLES, *_TARGET_TABLES}))
    fk_values = reduce(
        DataFrame.union,
        [_get_foreign_key_values(extract, table) for table in _REFERENCING_TABLES],
    )
    target_ids = reduce(
        DataFrame.union, [_get_target_ids(extract, table) for table in _TARGET_TABLES]
    )
    value_counts = fk_values.groupBy("link_no", "target_no", "orphan_id").agg(
        F.count("*").alias("row_count")
    )
    fk_name = F.array(*[fk.name for fk in FOREIGN_KEYS])[F.col("link_no")].alias(
        "link_name"
    )
    unmatched = value_counts.join(target_ids, ["target_no", "orphan_id"], "left_anti")
    warehouse = Warehouse(spark, warehouse_dir)
    orphans = warehouse.save(
        "orphan_ids", unmatched.select(fk_name, "orphan_id", "row_count")
    )

    row_counts = reduce(
        DataFrame.union,
        [_count_foreign_key_rows(extract, table) for table in _REFERENCING_TABLES],
    )
    orphans_by_fk = orphans.read().groupBy("link_name")
    orphan_counts = orphans_by_fk.agg(
        F.sum("row_count").alias("orphan_rows"), F.count("*").alias("orphan_ids")
    )
    return row_counts.join(orphan_counts, "link_name", "left").fillna(0)


def _count_matches_by_order(extract: Extract) -> DataFrame:
    """Return each order's ``city_id`` (null for an unknown customer) and its match count per dimension lookup."""
    dimension_keys = extract["dimension_keys"]
    known_customers = with_version_counts(
        get_customer_cities(extract), dimension_keys, CITY, CUSTOMER
    )
    orders = with_version_counts(
        extract["sales_orders"], dimension_keys, SALESPERSON, PICKER_AS_CUSTOMER
    )
    orders_with_counts = skew_join(orders, known_customers, "customer_id", "left")
    count_columns = [
        role.count_column for role in (CITY, CUSTOMER, SALESPERSON, PICKER_AS_CUSTOMER)
    ]
    return orders_with_counts.select(
        "order_id", "order_date", "city_id", *count_columns
    )


def _get_line_outcomes(extract: Extract) -> DataFrame:
    """Return every order line with its fact load ``outcome`` and the number of ``fact_rows`` it produces."""
    lines = extract["order_lines"]
    orders = materialize_as_parquet(
        _count_matches_by_order(extract), "order-match-counts"
    )
    lines_with_counts = with_version_counts(
        lines, extract["dimension_keys"], STOCK_ITEM
    ).join(orders, "order_id", "left")

    roles = (CITY, CUSTOMER, STOCK_ITEM, SALESPERSON, PICKER_AS_CUSTOMER)
    match_counts = {role.key_column: F.col(role.count_column) for role in roles}
    fact_rows = prod(match_counts.values())
    outcome = F.when(F.col("order_date").isNull(), "no_order").when(
        F.col("city_id").isNull(), "no_customer"
    )
    for key, count in match_counts.items():
        outcome = outcome.when(count.isNull(), f"no_{key}")
    outcome = outcome.when(fact_rows == 1, "loaded_once").otherwise("multiplied")
    return lines_with_counts.select(
        *lines.columns, outcome.alias("outcome"), fact_rows.alias("fact_rows")
    )


def order_fact_lookup_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize order lines by fact load outcome: dropped (with the reason), loaded once, or duplicated.

    Matches are counted rather than joined, to avoid fan-out. Dropped lines are written to ``order_line_quarantine``.
    """
    is_dropped = F.col("fact_rows").isNull()
    # Materialize the outcomes so the lines are joined only once. Only quarantined lines need their text columns.
    text_columns = {
        name: F.when(is_dropped, F.col(name))
        for name in ("description", "package_type_name")
    }
    lines = materialize_as_parquet(
        _get_line_outcomes(Extract(spark, source_dir)).withColumns(text_columns),
        "line-outcomes",
    )
    Warehouse(spark, warehouse_dir).save(
        "order_line_quarantine", lines.filter(is_dropped).drop("fact_rows")
    )
    return lines.groupBy("outcome").agg(
        F.count("*").alias("line_count"),
        sum_or_zero("fact_rows").alias("fact_rows"),
        F.sum(net_amount()).alias("net_amount"),
    )
