"""Score churn risk: the probability that a customer places no order in the coming year."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.dates import days_between, in_years
from tradelens.plans.forecasts.training import PREDICTION_DECIMALS, fit_and_reload
from tradelens.sources.extract import Extract

_DEFAULT_PROBABILITY = 0.5


def _build_features() -> dict[str, Column]:
    """Build features that are independent of history length, so that they generalize to a later year."""
    daily_rate = F.col("prior_orders") / F.col("days_since_first")
    return {
        "silence": F.log1p("days_since_last"),
        "orders_missed": F.log1p(daily_rate * F.col("days_since_last")),
        "recent_activity": F.log1p("orders_last_year"),
    }


def _build_labelled_customers(year: int, orders_df: DataFrame) -> DataFrame:
    """Build start-of-year features and the year's ``lapsed`` label for each customer who ordered before ``year``."""
    year_start = F.lit(date(year, 1, 1))
    prior_order_date = F.when(F.col("order_date") < year_start, F.col("order_date"))
    customer_stats_df = orders_df.groupBy("customer_id").agg(
        F.count(prior_order_date).alias("prior_orders"),
        days_between(F.max(prior_order_date), year_start).alias("days_since_last"),
        days_between(F.min(prior_order_date), year_start).alias("days_since_first"),
        F.count_if(in_years("order_date", year - 1)).alias("orders_last_year"),
        (~F.bool_or(in_years("order_date", year))).alias("lapsed"),
    )
    return customer_stats_df.filter(F.col("prior_orders") > 0).withColumns(
        _build_features()
    )


def _build_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(_build_features()), outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=0.01)])


def customer_lapse_model(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    *,
    year: int = 2016
) -> DataFrame:
    """Return each existing customer's probability of placing no order in ``year``, with the actual outcome.

    The model is trained on the previous year's labels, so no orders from the scored year leak into training.
    """
    orders_df = Extract(spark, source_dir)["sales_orders"]
    history_df = orders_df.filter(F.col("order_date") < date(year, 1, 1))
    train_df = _build_labelled_customers(year - 1, history_df).withColumn(
        "label", F.col("lapsed").cast("double")
    )
    model = fit_and_reload(
        _build_pipeline(), train_df.select("label", *_build_features()), model_dir
    )

    scored_df = _build_labelled_customers(year, orders_df)
    probability = F.lit(_DEFAULT_PROBABILITY)
    if model:
        scored_df = model.transform(scored_df)
        probability = vector_to_array(F.col("probability"))[1]
    return scored_df.select(
        "customer_id",
        "prior_orders",
        "days_since_last",
        "lapsed",
        F.round(probability, PREDICTION_DECIMALS).alias("lapse_probability"),
    )
