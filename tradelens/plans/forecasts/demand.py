"""Forecast monthly units per stock group using a linear trend with multiplicative seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.plans.common import get_group_members, sold_lines, sum_units_by_item
from tradelens.plans.forecasts.training import PREDICTION_DECIMALS
from tradelens.sources.extract import Extract
from tradelens.sources.scratch import materialize_as_parquet

MONTHS_PER_YEAR = 12

# The full history is used, with weights that decay exponentially at this half-life.
_HALF_LIFE_MONTHS = 18

# Ridge penalty that shrinks slopes towards zero: roughly the weighted sum of squared month deviations for one year.
_SLOPE_SHRINKAGE = 100.0

# Growth rarely continues at the same rate, so only this fraction of the historical trend is extrapolated.
_TREND_DAMPING = 0.8


def _sum_monthly_units(extract: Extract, year: int) -> DataFrame:
    """Sum ``units`` per group and ``month_no``, which is 0 for January of ``year`` and negative before it."""
    month_no = (
        (F.year("order_date") - year) * MONTHS_PER_YEAR + F.month("order_date") - 1
    ).alias("month_no")
    item_units_df = sum_units_by_item(
        sold_lines(extract, F.col("order_date") < date(year + 1, 1, 1)), month_no
    )
    joined_df = item_units_df.join(
        get_group_members(extract, "stock_group_id"), "stock_item_id"
    )
    return joined_df.groupBy("stock_group_id", "month_no").agg(
        F.sum("units_sold").alias("units")
    )


def _season() -> Column:
    return F.pmod("month_no", F.lit(MONTHS_PER_YEAR)).alias("season")


def _recency_weight(month_no: Column) -> Column:
    return F.pow(2.0, month_no / _HALF_LIFE_MONTHS)


def _compute_seasonal_factors(history_df: DataFrame) -> DataFrame:
    """Compute each calendar month's seasonal ``factor`` relative to an average month.

    Factors are pooled across all groups, which is far more stable than per-group estimates. Only full years are used,
    with one weight per year, so that every calendar month is equally represented.
    """
    full_years_df = history_df.filter(
        F.col("month_no")
        >= F.ceil(F.col("first_month") / MONTHS_PER_YEAR) * MONTHS_PER_YEAR
    )
    weighted_units = F.sum(
        F.col("units") * _recency_weight(F.col("month_no") - _season())
    )
    monthly_average = full_years_df.agg(weighted_units / MONTHS_PER_YEAR).scalar()
    season_units_df = full_years_df.groupBy(_season()).agg(
        weighted_units.alias("units")
    )
    return season_units_df.select(
        "season", F.try_divide("units", monthly_average).alias("factor")
    ).filter("factor > 0")


def _with_seasonal_factor(months_df: DataFrame, factors_df: DataFrame) -> DataFrame:
    """Add each month's seasonal factor, defaulting to 1. The factors are broadcast, as there are at most twelve."""
    return (
        months_df.select("*", _season())
        .join(F.broadcast(factors_df), "season", "left")
        .fillna({"factor": 1.0})
    )


def _fit_trends(history_df: DataFrame) -> DataFrame:
    """Fit a linear trend to each group's seasonally adjusted monthly units using weighted ridge regression.

    Months in which returns exceed sales are clipped to zero demand, so the recovery is not mistaken for growth.
    """
    month = F.col("month_no")
    adjusted_units = F.greatest("units", F.lit(0)) / F.col("factor")
    total_weight = F.sum(_recency_weight(month))

    def weighted_mean(value: Column) -> Column:
        return F.sum(_recency_weight(month) * value) / total_weight

    covariance = weighted_mean(month * adjusted_units) - weighted_mean(
        month
    ) * weighted_mean(adjusted_units)
    slope = covariance / (
        weighted_mean(month * month)
        - weighted_mean(month) ** 2
        + _SLOPE_SHRINKAGE / total_weight
    )
    level = weighted_mean(adjusted_units) - slope * weighted_mean(month)
    return history_df.groupBy("stock_group_id").agg(
        level.alias("level"), slope.alias("slope")
    )


def group_demand_forecast(
    spark: SparkSession, source_dir: str, *, year: int = 2016
) -> DataFrame:
    """Return monthly forecasts and actuals for ``year`` per group with prior sales, fitted on those sales only."""
    monthly_df = materialize_as_parquet(
        _sum_monthly_units(Extract(spark, source_dir), year), "monthly-units"
    )
    is_past = F.col("month_no") < 0
    first_month_df = (
        monthly_df.filter(is_past)
        .groupBy("stock_group_id")
        .agg(F.min("month_no").alias("first_month"))
    )
    calendar_df = first_month_df.withColumn(
        "month_no", F.explode(F.sequence("first_month", F.lit(MONTHS_PER_YEAR - 1)))
    )
    months_df = calendar_df.join(
        monthly_df, ["stock_group_id", "month_no"], "left"
    ).fillna(0, ["units"])

    months_df = _with_seasonal_factor(
        months_df, _compute_seasonal_factors(months_df.filter(is_past))
    )
    forecast = (
        F.col("level") + _TREND_DAMPING * F.col("slope") * F.col("month_no")
    ) * F.col("factor")
    return (
        months_df.filter(~is_past)
        .join(_fit_trends(months_df.filter(is_past)), "stock_group_id")
        .select(
            "stock_group_id",
            F.add_months(F.lit(date(year, 1, 1)), F.col("month_no")).alias(
                "month_start"
            ),
            F.col("units").alias("actual_units"),
            F.round(F.greatest(forecast, F.lit(0.0)), PREDICTION_DECIMALS).alias(
                "forecast_units"
            ),
        )
    )
