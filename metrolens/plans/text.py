"""Narrative, reasoning and recommendation-log jobs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions import strip_ws
from metrolens.operators import facilities as fa
from metrolens.operators import requests as rq
from metrolens.operators import salary as sa
from metrolens.operators import scoring as sc
from metrolens.operators import text as tx
from metrolens.plans import ml as pm
from metrolens.plans.scoring import check_requests, score_requests
from metrolens.session import job_dir, run_dir
from metrolens.sources import sinks
from metrolens.sources.tables import Tables

MODEL_VERSION = "city_recommender-rf200"


def prediction_reasoning(spark: SparkSession, base_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Explanation per prediction of an accepted profile.  Without a
    predictions table, each user's own current city at confidence 0.5 is
    explained (a fixed rule that makes the output checkable)."""
    t = Tables(spark, base_dir)
    accepted = rq.profile_reasons(t.user_profiles).where(F.col("accepted"))
    if predictions is None:
        predictions = t.user_profiles.select("user_id", strip_ws("current_city").alias("predicted_city"),
                                             F.lit(0.5).alias("confidence"))
    return tx.prediction_reasoning(predictions, accepted)


def log_rows(spark: SparkSession, base_dir: str, preds: DataFrame, created_at: dt.datetime,
             model_version: str) -> DataFrame:
    t = Tables(spark, base_dir)
    reasons = prediction_reasoning(spark, base_dir, preds).select("user_id", "text")
    profiles = t.user_profiles.select("user_id", "persona")
    ids = t.city_master.select(F.col("city_name").alias("predicted_city"), "city_id")
    j = preds.join(profiles, "user_id").join(reasons, "user_id", "left").join(ids, "predicted_city", "left")
    return j.select(F.col("user_id").alias("request_id"), "persona", "city_id", "confidence",
                    F.col("text").alias("explanation"), F.lit(model_version).alias("model_version"),
                    F.lit(created_at).cast("timestamp").alias("created_at"))


def append_recommendation_log(spark: SparkSession, base_dir: str, log_path: str,
                              created_at: dt.datetime | None = None,
                              model_version: str = MODEL_VERSION,
                              predictions: DataFrame | None = None) -> tuple[int, int, int]:
    """Append one row per prediction to the log at ``log_path``, skipping
    request ids already logged (first row per id wins within a batch).
    Without ``predictions``, the saved recommender makes them.  They are
    stored first, as the log rows and their explanations both read them."""
    if predictions is None:
        predictions = sinks.write_table(pm.predicted_cities(spark, base_dir), f"{run_dir(spark, 'predictions')}/cities")
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = log_rows(spark, base_dir, predictions, created_at, model_version)
    return sinks.insert_if_absent(spark, rows, log_path, ["request_id"], "request_id")


def predict_city_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted city and confidence for every profile the model can read,
    stored and appended to a fresh recommendation log."""
    home = run_dir(spark, "predictions")
    predictions = sinks.write_table(pm.predicted_cities(spark, base_dir), f"{home}/cities")
    append_recommendation_log(spark, base_dir, f"{home}/log", predictions=predictions)
    return predictions


def recommendation_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions appended to a fresh log; returns the log."""
    path = job_dir(spark, "logs", uuid.uuid4().hex, "recommendations")
    append_recommendation_log(spark, base_dir, path)
    return spark.read.parquet(path)


def history(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest log rows, ties by request id, numbered 1 for the newest."""
    top = log.orderBy(F.col("created_at").desc(), F.col("request_id")).limit(n)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("created_at").desc(), F.col("request_id"))
    return top.select(F.row_number().over(w).cast("int").alias("seq"), "request_id", "created_at")


def recommendation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history(recommendation_log(spark, base_dir))


def comparison_narrative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three template paragraphs per valid comparison request."""
    t = Tables(spark, base_dir)
    checked = check_requests(t.compare_requests, t.city_master)
    ranked = sc.drivers(score_requests(checked))
    prov = fa.provenance_report(t.city_master, t.facilities).select("city_name", "kind", "data_source")
    # One salary equivalent per request: the user's income moved from the
    # winner to the first other city in request order.
    idx = t.city_master.select("city_name", F.col("cost_of_living_index").cast("double").alias("_ix"))
    first_other = (ranked.where(F.col("rank") != 1)
                   .groupBy("request_id").agg(F.min_by("city_name", "position").alias("target_city")))
    win = ranked.where(F.col("rank") == 1).select("request_id", F.col("city_name").alias("winner"),
                                                  F.col("user_monthly_income").alias("income"))
    sal = (win.join(first_other, "request_id")
           .join(idx.withColumnRenamed("city_name", "winner").withColumnRenamed("_ix", "_s"), "winner")
           .join(idx.withColumnRenamed("city_name", "target_city").withColumnRenamed("_ix", "_t"), "target_city")
           .select("request_id", "income", "target_city",
                   sa.equivalent(F.col("income"), F.col("_s"), F.col("_t")).alias("equivalent_salary")))
    return tx.comparison_narrative(ranked, prov, sal)
