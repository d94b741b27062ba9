"""Predictive jobs on order history: churn propensity and a revenue forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.operators.marts import COMPLETED, FAILED_STATUSES

CHURN_HORIZON_DAYS = 180
CHURN_FEATURES = [
    "recency_days",
    "tenure_days",
    "orders_90d",
    "orders_365d",
    "total_orders",
    "log_revenue",
    "avg_order_value",
    "failed_share",
    "completed_share",
]


def customer_features(fct_orders: DataFrame, at: date) -> DataFrame:
    """Order-history features of every customer with an order dated on or before ``at``."""
    history = fct_orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(at)))
    days_ago = F.datediff(F.lit(at), F.col("order_date"))
    agg = history.groupBy("customer_id").agg(
        F.min(days_ago).alias("recency_days"),
        F.max(days_ago).alias("tenure_days"),
        F.count_if(days_ago <= 90).alias("orders_90d"),
        F.count_if(days_ago <= 365).alias("orders_365d"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.col("total_amount").cast("double")).alias("revenue"),
        F.count_if(F.col("status").isin(*FAILED_STATUSES)).alias("failed"),
        F.count_if(F.col("status") == COMPLETED).alias("completed"),
    )
    return agg.select(
        "customer_id",
        *[F.col(c).cast("double").alias(c) for c in ["recency_days", "tenure_days", "orders_90d", "orders_365d", "total_orders"]],
        F.log1p(F.greatest(F.col("revenue"), F.lit(0.0))).alias("log_revenue"),
        (F.col("revenue") / F.col("total_orders")).alias("avg_order_value"),
        (F.col("failed") / F.col("total_orders")).cast("double").alias("failed_share"),
        (F.col("completed") / F.col("total_orders")).cast("double").alias("completed_share"),
    )


def churn_labels(fct_orders: DataFrame, features: DataFrame, at: date, horizon_days: int = CHURN_HORIZON_DAYS) -> DataFrame:
    """Label 1 when a customer places no order in the ``horizon_days`` after ``at``."""
    end = at + timedelta(days=horizon_days)
    active = (
        fct_orders.where((F.col("order_date") > F.lit(at)) & (F.col("order_date") <= F.lit(end)))
        .select("customer_id")
        .distinct()
        .withColumn("_active", F.lit(True))
    )
    return features.join(active, "customer_id", "left").withColumn(
        "label", F.when(F.col("_active"), 0.0).otherwise(1.0)
    ).drop("_active")


def churn_pipeline() -> Pipeline:
    """Scaled features into an L2-regularised logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    )


def fit_churn_model(fct_orders: DataFrame, as_of: date, horizon_days: int = CHURN_HORIZON_DAYS) -> PipelineModel:
    """Train on the snapshot one horizon before ``as_of``, labelled by what happened since."""
    train_at = as_of - timedelta(days=horizon_days)
    train = churn_labels(fct_orders, customer_features(fct_orders, train_at), train_at, horizon_days)
    return churn_pipeline().fit(train.na.fill(0.0, CHURN_FEATURES))


def churn_scores(
    model: PipelineModel, fct_orders: DataFrame, customers: DataFrame, as_of: date, horizon_days: int = CHURN_HORIZON_DAYS
) -> DataFrame:
    """Probability of each customer placing no order in the horizon after ``as_of``, one row per id in ``customers``.

    Customers with orders are scored by the model, however long ago they
    ordered. Those without a dated order get the share of customers who had
    none one horizon earlier and have placed none since.
    """
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    features = customer_features(fct_orders, as_of)
    first_order = ids.join(features.select("customer_id", "tenure_days"), "customer_id", "left")
    none = F.col("tenure_days").isNull()
    without = first_order.agg(F.count_if(none).alias("still"), F.count_if(none | (F.col("tenure_days") < horizon_days)).alias("before")).first()
    share = without["still"] / max(without["before"], 1)
    scored = model.transform(features.na.fill(0.0, CHURN_FEATURES)).select(
        "customer_id", "recency_days", "total_orders", "log_revenue", vector_to_array("probability")[1].alias("churn_probability")
    )
    return ids.join(scored, "customer_id", "left").select(
        "customer_id",
        "recency_days",
        F.coalesce("total_orders", F.lit(0.0)).alias("total_orders"),
        F.coalesce("log_revenue", F.lit(0.0)).alias("log_revenue"),
        F.coalesce("churn_probability", F.lit(share)).alias("churn_probability"),
    )


# Revenue forecast ------------------------------------------------------------------

FORECAST_DAYS = 30
HALF_LIFE_WEEKS = 8
"""Age at which a day counts half as much as a new one."""

INTERVAL_Z = 1.2816
"""Normal quantile of a two-sided 80% interval."""


def daily_completed_revenue(fct_order_items: DataFrame) -> DataFrame:
    """Completed line revenue per region and order date."""
    return (
        fct_order_items.where(F.col("is_revenue_recognized") & F.col("order_date").isNotNull())
        .groupBy("region", "order_date")
        .agg(F.sum("line_total").cast("double").alias("revenue"))
    )


def weekday_forecast(
    daily: DataFrame, as_of: date, days: int = FORECAST_DAYS, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Per region, forecast each of the ``days`` days after ``as_of`` by its weekday's weighted mean.

    The mean and spread of each weekday come from all days before ``as_of``
    since the region's first revenue, with weights that fall with age. Days
    without completed revenue count as zero, which the sum of all weights
    accounts for without building a calendar of empty days.
    """
    age = F.datediff(F.lit(as_of), F.col("order_date")) - 1
    past = daily.where(F.col("order_date") < F.lit(as_of)).withColumn("age", age)
    fall = 0.5 ** (1 / half_life_weeks)
    weight = F.pow(F.lit(fall), F.floor(F.col("age") / 7))
    stats = past.groupBy("region", F.dayofweek("order_date").alias("weekday")).agg(
        F.sum(weight * F.col("revenue")).alias("total"),
        F.sum(weight * F.col("revenue") * F.col("revenue")).alias("total_sq"),
        F.max(F.col("age") % 7).alias("latest"),
    )
    regions = past.groupBy("region").agg(F.max("age").alias("oldest"))
    first, last = as_of + timedelta(days=1), as_of + timedelta(days=days)
    calendar = regions.select(
        "region", "oldest", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date")
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    cond = calendar["region"].eqNullSafe(stats["region"]) & (calendar["weekday"] == stats["weekday"])
    weeks = F.floor((F.col("oldest") - F.col("latest")) / 7) + 1
    weights = (1 - F.pow(F.lit(fall), weeks)) / (1 - fall)
    joined = calendar.join(stats, cond, "left").select(
        calendar["region"], "forecast_date", F.coalesce(F.col("total") / weights, F.lit(0.0)).alias("mean"),
        F.coalesce(F.col("total_sq") / weights, F.lit(0.0)).alias("mean_sq"),
    )
    sd = F.sqrt(F.greatest(F.col("mean_sq") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    return joined.select(
        "region",
        "forecast_date",
        F.round("mean", 2).alias("forecast_revenue"),
        F.round(F.greatest(F.col("mean") - sd * INTERVAL_Z, F.lit(0.0)), 2).alias("lower_80"),
        F.round(F.col("mean") + sd * INTERVAL_Z, 2).alias("upper_80"),
    )
