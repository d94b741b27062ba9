"""Predictive jobs checked on held-out periods."""

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartwright import jobs
from cartwright.operators import modeling


def test_churn_model_ranks_held_out_customers(spark, medium_dir):
    fct = jobs.models(spark, medium_dir).fct_orders.cache()
    as_of = date(2025, 12, 31)
    model = modeling.fit_churn_model(fct, as_of - timedelta(days=180))
    held_out_at = as_of - timedelta(days=180)
    test = modeling.churn_labels(fct, modeling.customer_features(fct, held_out_at), held_out_at).na.fill(0.0, modeling.CHURN_FEATURES)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    assert auc > 0.6
    scores = jobs.churn_propensity(spark, medium_dir)
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert scores.count() == scores.select("customer_id").distinct().count()


def test_every_customer_has_one_churn_score(spark, medium_dir):
    scores = jobs.churn_propensity(spark, medium_dir).collect()
    customers = {r.customer_id for r in spark.read.parquet(f"{medium_dir}/raw_customers.parquet").collect() if r.customer_id is not None}
    assert sorted(r.customer_id for r in scores) == sorted(customers)
    assert all(0 <= r.churn_probability <= 1 for r in scores)
    without_orders = {r.churn_probability for r in scores if r.recency_days is None}
    assert len(without_orders) == 1


def test_forecast_totals_on_held_out_month(spark, medium_dir):
    daily = modeling.daily_completed_revenue(jobs.models(spark, medium_dir).fct_order_items).cache()
    cut = date(2026, 5, 31)
    forecast = modeling.weekday_forecast(daily, cut)
    actual = daily.where((F.col("order_date") > F.lit(cut)) & (F.col("order_date") <= F.lit(cut + timedelta(days=30))))
    f = forecast.groupBy("region").agg(F.sum("forecast_revenue").cast("double").alias("f"))
    y = actual.groupBy("region").agg(F.sum("revenue").alias("y"))
    joined = f.join(y, f["region"].eqNullSafe(y["region"]), "full").na.fill(0.0, ["f", "y"])
    err = joined.agg(F.sum(F.abs(F.col("f") - F.col("y"))).alias("abs_err"), F.sum("y").alias("y"), F.sum("f").alias("f")).collect()[0]
    # Per-region monthly totals within half the actual revenue, the overall total within a fifth.
    assert err.abs_err < 0.5 * err.y
    assert abs(err.f - err.y) < 0.2 * err.y
    assert forecast.groupBy("region").count().where("count != 30").count() == 0
    assert forecast.where("lower_80 > forecast_revenue OR upper_80 < forecast_revenue").count() == 0


def test_forecast_uses_old_days_and_favours_new_ones(spark):
    as_of = date(2026, 1, 1)
    ages = [("steady", n, 10.0) for n in range(1, 201)] + [("paused", n, 10.0) for n in range(100, 201)]
    ages += [("grown", n, 10.0 if n <= 100 else 0.0) for n in range(1, 201)]
    daily = spark.createDataFrame([(r, as_of - timedelta(days=n), v) for r, n, v in ages], "region string, order_date date, revenue double")
    found = {(r.region, r.forecast_revenue) for r in modeling.weekday_forecast(daily, as_of).collect()}
    assert {v for r, v in found if r == "steady"} == {10.0}
    assert all(0 < v < 5 for r, v in found if r == "paused")
    assert all(5 < v < 10 for r, v in found if r == "grown")
