"""Predict delivery lead time in days."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.dates import days_between, timestamp_literal
from tradelens.operators.history import get_latest_versions
from tradelens.operators.joins import skew_join
from tradelens.plans.common import get_customers, deliveries
from tradelens.plans.forecasts.training import PREDICTION_DECIMALS, fit_and_reload
from tradelens.sources.extract import Extract


def _build_delivery_features(extract: Extract) -> DataFrame:
    """Add the features available at order time: the promised lead time and the customer's last known state."""
    cities_df = get_latest_versions(
        extract["city_versions"],
        "city_id",
        ["valid_to", "valid_from", "state_province_id"],
    )
    customers_df = skew_join(
        get_customers(extract).withColumnRenamed("delivery_city_id", "city_id"),
        cities_df,
        "city_id",
    )
    features = {
        "promised_days": days_between("order_date", "expected_delivery_date").cast(
            "double"
        ),
        "state": F.coalesce(
            F.col("state_province_id").cast("string"), F.lit("unknown")
        ),
    }
    deliveries_df = deliveries(extract)
    return deliveries_df.join(customers_df, "customer_id", "left").withColumns(features)


def _build_pipeline() -> Pipeline:
    """Model a per-state delay on top of the promised days. Light regularization keeps unseen states near the mean."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="state", outputCol="state_no", handleInvalid="keep"),
            OneHotEncoder(inputCol="state_no", outputCol="state_flags"),
            VectorAssembler(
                inputCols=["promised_days", "state_flags"], outputCol="features"
            ),
            LinearRegression(labelCol="days", regParam=0.01),
        ]
    )


def delivery_days_model(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    *,
    cutoff: date = date(2016, 1, 1)
) -> DataFrame:
    """Train on deliveries completed before the cutoff, and predict lead time per invoice for orders on or after it.

    Confirmations dated before their order are data entry errors and are excluded from training. With no training
    data, the prediction falls back to the promised lead time.
    """
    features_df = _build_delivery_features(Extract(spark, source_dir))
    is_completed = (F.col("order_date") < cutoff) & (
        F.col("confirmed_delivery_time") < timestamp_literal(cutoff)
    )
    train_df = features_df.filter(is_completed & (F.col("days") >= 0)).select(
        "promised_days", "state", "days"
    )
    model = fit_and_reload(_build_pipeline(), train_df, model_dir)

    holdout_df = features_df.filter(F.col("order_date") >= cutoff)
    scored_df = (
        model.transform(holdout_df)
        if model
        else holdout_df.withColumn("prediction", F.col("promised_days"))
    )
    predicted_days = F.round(F.greatest("prediction", F.lit(0.0)), PREDICTION_DECIMALS)
    return scored_df.select(
        "invoice_id",
        "order_id",
        F.col("days").alias("actual_days"),
        predicted_days.alias("predicted_days"),
    )
