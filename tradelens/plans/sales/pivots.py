"""Units sold by stock group and year, as views and as JSON and XML exports.

There are two kinds of pivot. The *overall* pivots repeat the catalogue-wide total for every group and hard-code
the last year to zero; they exist for downstream consumers that depend on those exact values. The *membership*
pivots aggregate only the items that belong to each group.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.columns import quoted
from tradelens.operators.documents import (
    JSON_ARRAY,
    XML_ROWS,
    DocumentLayout,
    build_summary_document,
)
from tradelens.operators.grouping import pivot_sum
from tradelens.operators.joins import cross_join_summary
from tradelens.plans.common import (
    get_group_members,
    filter_catalogue_items,
    order_year,
    get_sold_lines_for_years,
    sum_units_by_item,
)
from tradelens.sources.extract import Extract
from tradelens.sources.literals import create_literal_df
from tradelens.sources.scratch import checkpoint_rows, new_scratch_path
from tradelens.sources.views import create_temp_view

YEARS = (2013, 2014, 2015, 2016, 2017)

# Stock groups to pivot into columns, in output order. Names must match the catalogue exactly.
GROUPS = (
    "Airline Novelties",
    "Clothing",
    "Computing Novelties",
    "Furry Footwear",
    "Mugs",
    "Novelty Items",
    "Packaging Materials",
    "Toys",
    "T-Shirts",
    "USB Novelties",
)


def _sum_item_units_by_year(extract: Extract, years: Sequence[int]) -> DataFrame:
    units_df = sum_units_by_item(
        get_sold_lines_for_years(extract, min(years), max(years)), order_year()
    )
    return units_df.filter(F.col("order_year").isin(*years))


def _sum_catalogue_units_by_year(extract: Extract, years: Sequence[int]) -> DataFrame:
    units_df = filter_catalogue_items(_sum_item_units_by_year(extract, years), extract)
    return units_df.groupBy("order_year").agg(F.sum("units_sold").alias("units_sold"))


def _get_group_names(extract: Extract) -> DataFrame:
    return (
        get_group_members(extract, "stock_group_name")
        .select("stock_group_name")
        .distinct()
    )


def _is_in_groups(groups: Sequence[str]) -> Column:
    return F.col("stock_group_name").isin(*groups)


def _pivot_by_year(units_df: DataFrame, years: Sequence[int]) -> DataFrame:
    return pivot_sum(
        units_df,
        ["stock_group_name"],
        "order_year",
        {year: f"y{year}" for year in years},
        "units_sold",
    )


def _pivot_by_group(units_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    column_names = {group: re.sub(r"\W+", "_", group.lower()) for group in groups}
    return pivot_sum(
        units_df, ["order_year"], "stock_group_name", column_names, "units_sold"
    )


def _render_pivot(
    pivot_df: DataFrame, groups: Sequence[str], layout: DocumentLayout
) -> DataFrame:
    """Render a year-by-group pivot as one document with the original group names. A year's all-zero row sorts last."""
    renamed_df = pivot_df.toDF("years", *groups)
    is_all_zeros = F.forall(
        F.array(*map(quoted, groups)), lambda value: value.eqNullSafe(0)
    )
    return build_summary_document(renamed_df, ["years", is_all_zeros], layout)


def overall_units_for_every_group(
    spark: SparkSession, source_dir: str, *, years: Sequence[int] = YEARS
) -> DataFrame:
    """Cross join the stock groups with the catalogue-wide units sold per year."""
    extract = Extract(spark, source_dir)
    return cross_join_summary(
        _get_group_names(extract),
        _sum_catalogue_units_by_year(extract, years),
        len(years),
    )


def group_by_year_overall_pivot(
    spark: SparkSession, source_dir: str, *, years: Sequence[int] = YEARS
) -> DataFrame:
    """Create the view ``overall_units_group_by_year``: a row per group, a column per year, the last year set to 0."""
    pivot_df = _pivot_by_year(
        overall_units_for_every_group(spark, source_dir, years=years), years
    )
    return create_temp_view(
        pivot_df.withColumn(f"y{max(years)}", F.lit(0).cast("bigint")),
        "overall_units_group_by_year",
    )


def year_by_group_overall_pivot(
    spark: SparkSession,
    source_dir: str,
    *,
    years: Sequence[int] = YEARS,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Create the view ``overall_units_year_by_group``: a row per year with sales, a column per listed group.

    Groups without items are null. An all-zero row is added for the last year, even if that year has sales.
    """
    extract = Extract(spark, source_dir)
    groups_df = _get_group_names(extract).filter(_is_in_groups(groups))
    units_df = cross_join_summary(
        _sum_catalogue_units_by_year(extract, years), groups_df, len(groups), outer=True
    )
    pivot_df = _pivot_by_group(units_df, groups)
    zero_row_df = create_literal_df(
        spark, [(max(years), *[0] * len(groups))], pivot_df.schema
    )
    return create_temp_view(
        pivot_df.union(zero_row_df).distinct(), "overall_units_year_by_group"
    )


def overall_pivot_as_json(
    spark: SparkSession,
    source_dir: str,
    *,
    years: Sequence[int] = YEARS,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Render the view ``overall_units_year_by_group`` as one JSON array sorted by year, omitting null values."""
    return _render_pivot(
        year_by_group_overall_pivot(spark, source_dir, years=years, groups=groups),
        groups,
        JSON_ARRAY,
    )


def overall_pivot_as_xml(
    spark: SparkSession,
    source_dir: str,
    *,
    years: Sequence[int] = YEARS,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Render the view ``overall_units_year_by_group`` as XML rows sorted by year, omitting null values."""
    return _render_pivot(
        year_by_group_overall_pivot(spark, source_dir, years=years, groups=groups),
        groups,
        XML_ROWS,
    )


def group_by_year_membership_pivot(
    spark: SparkSession, source_dir: str, *, years: Sequence[int] = YEARS
) -> DataFrame:
    """Create the view ``units_group_by_year``: units sold for each group's items, with a column per year."""
    extract = Extract(spark, source_dir)
    members_df = get_group_members(extract, "stock_group_name")
    units_df = members_df.join(
        _sum_item_units_by_year(extract, years), "stock_item_id", "left"
    )
    return create_temp_view(
        _pivot_by_year(units_df, years).fillna(0), "units_group_by_year"
    )


def year_by_group_membership_pivot(
    spark: SparkSession,
    source_dir: str,
    export_dir: str | None = None,
    *,
    years: Sequence[int] = YEARS,
    groups: Sequence[str] = GROUPS,
) -> DataFrame:
    """Create the view ``units_year_by_group`` and export it to new ``json`` and ``xml`` directories.

    The view has one row per requested year with the units sold for each listed group's items. Its rows are
    checkpointed so that both exports and the returned DataFrame are consistent.
    """
    extract = Extract(spark, source_dir)
    members_df = get_group_members(extract, "stock_group_name").filter(
        _is_in_groups(groups)
    )
    units_df = members_df.join(_sum_item_units_by_year(extract, years), "stock_item_id")
    years_df = create_literal_df(spark, [(year,) for year in years], "order_year int")
    pivot_df = _pivot_by_group(
        units_df.unionByName(years_df, allowMissingColumns=True), groups
    ).fillna(0)

    checkpointed_df = checkpoint_rows(create_temp_view(pivot_df, "units_year_by_group"))
    export_dir = export_dir or new_scratch_path(spark, "pivot-export")
    _render_pivot(checkpointed_df, groups, JSON_ARRAY).write.text(f"{export_dir}/json")
    _render_pivot(checkpointed_df, groups, XML_ROWS).write.text(f"{export_dir}/xml")
    return checkpointed_df
