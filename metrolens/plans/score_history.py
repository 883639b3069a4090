"""Stored city scores: the current ones and those of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens import config
from metrolens.operators import scoring as sc
from metrolens.session import run_dir
from metrolens.sources.sinks import insert_if_absent
from metrolens.sources.tables import Tables

CURRENT_VERSION = "v1.0"
KEYS = ["city_id", "persona", "score_version"]


def score_versions(cities: DataFrame, months: DataFrame) -> DataFrame:
    """Scores and ranks of every city and persona, now and in each month.

    A month's version holds the cities with a row in that month, scaled among
    themselves, with the month's rent, living cost and air quality.  rank_change is
    how far a city has risen since its preceding month.
    """
    latest = months.groupBy("city_id", "year_month").agg(F.max_by(
        F.struct("avg_rent_2bhk", "cost_of_living_index", "avg_aqi"), "record_id").alias("month"))
    cities = sc.clean_city_attributes(cities)
    monthly = cities.join(latest, "city_id").withColumns({
        "avg_monthly_rent_2bhk": F.col("month.avg_rent_2bhk"), "cost_of_living_index": F.col("month.cost_of_living_index"),
        "pollution_aqi_avg": F.col("month.avg_aqi"), "score_version": F.col("year_month")})
    members = cities.withColumn("score_version", F.lit(CURRENT_VERSION)).unionByName(monthly.drop("month", "year_month"))
    members = sc.clean_city_attributes(members).crossJoin(F.broadcast(sc.personas_frame(cities.sparkSession)))
    ranked = sc.rank_in_set(sc.score_sets(members, ["score_version", "persona"]), ["score_version", "persona"], rank_col="composite_rank")
    earlier = F.lag("composite_rank").over(
        Window.partitionBy("city_id", "persona", F.col("score_version") == CURRENT_VERSION).orderBy("score_version"))
    return ranked.select("city_id", "city_name", "persona", "score_version", *config.SCORE_COLUMNS, "composite_rank",
                         (earlier - F.col("composite_rank")).alias("rank_change"))


def score_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every version of the city scores in ``city_scores`` under ``out_dir`` (a
    new shared folder by default), each city, persona and version once, and return the table.

    `metrolens.plans.exports.city_scores_with_fallback` reads the current version from there.
    """
    path = f"{out_dir or run_dir(spark, 'scores')}/city_scores"
    t = Tables(spark, base_dir)
    insert_if_absent(spark, score_versions(t.city_master, t.city_months), path, KEYS, "city_name")
    return spark.read.parquet(path)
