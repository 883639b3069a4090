"""Where users want to move, and a relocation report for every user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import clean_flag, safe_div, split_pipe, strip_ws
from metrolens.operators import facilities as fa
from metrolens.operators import marts as ma
from metrolens.operators import requests as rq
from metrolens.operators import salary as sa
from metrolens.operators import scoring as sc
from metrolens.operators.health import canonical_city
from metrolens.plans.sqltext import norm
from metrolens.session import run_dir
from metrolens.sources.sinks import write_table
from metrolens.sources.tables import Tables

# DuckDB check of relocation_flows.
RELOCATION_FLOWS_SQL = f"""
WITH k AS (
  SELECT o.city_name AS origin, d.city_name AS destination, q.user_id,
         d.cost_of_living_index AS there, o.cost_of_living_index AS here
  FROM relocation_queries q JOIN user_profiles p USING (user_id)
  JOIN city_master o ON {norm("o.city_name")} = {norm("p.current_city")}
  JOIN city_master d ON {norm("d.city_name")} = {norm("q.selected_city")}
), f AS (
  SELECT origin, destination, count(*) AS moves, count(DISTINCT user_id) AS users, any_value(there) AS there,
         any_value(here) AS here FROM k GROUP BY ALL
)
SELECT f.origin, f.destination, f.moves, f.users, f.moves / sum(f.moves) OVER (PARTITION BY f.origin) AS share,
       CAST(f.moves - coalesce(b.moves, 0) AS BIGINT) AS net_moves, f.there / nullif(f.here, 0) AS cost_ratio
FROM f LEFT JOIN f b ON b.origin = f.destination AND b.destination = f.origin
"""


def flows(outcomes: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per current and chosen city that occurs, staying included.

    The choices are counted first, so everything after works on city pairs.
    Choices that name an unknown city are left out.
    """
    kept = canonical_city(outcomes.where(F.col("selected_city").isNotNull()), cities, "current_city", "origin")
    kept = canonical_city(kept, cities, "selected_city", "destination").dropna(subset=["origin", "destination"])
    pairs = kept.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users"))
    back = pairs.select(F.col("origin").alias("destination"), F.col("destination").alias("origin"),
                        F.col("moves").alias("back"))
    cost = cities.select("city_name", "cost_of_living_index")
    pairs = (pairs.join(back, ["origin", "destination"], "left")
             .join(cost.toDF("origin", "here"), "origin").join(cost.toDF("destination", "there"), "destination"))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("origin"))
    return pairs.select("origin", "destination", "moves", "users", share.alias("share"),
                        (F.col("moves") - F.coalesce("back", F.lit(0))).alias("net_moves"),
                        safe_div(F.col("there"), F.col("here")).alias("cost_ratio"))


def relocation_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Choices per pair of current and chosen city, with shares, net flow and
    the change in living cost."""
    t = Tables(spark, base_dir)
    return flows(ma.relocation_outcomes(t.relocation_queries, t.user_profiles), t.city_master)


def report_members(profiles: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per user and listed city, the current city first, with
    ``reasons`` (empty for users who get a report).

    A repeated city keeps its first place.  Every window is over one user.
    """
    checked = rq.profile_reasons(profiles).select(
        "user_id", "persona", "monthly_income", "accepted", F.col("reasons").alias("_broken"),
        clean_flag("has_children").alias("has_children"),
        F.concat(F.array(F.coalesce(strip_ws("current_city"), F.lit(""))), split_pipe("target_cities")).alias("cities"))
    rows = rq.resolve_names(checked, cities, id_col="user_id",
                            keep=["persona", "monthly_income", "accepted", "_broken", "has_children"],
                            city_cols=config.SCORED_ATTRIBUTES)
    user = Window.partitionBy("user_id")
    rows = rows.withColumn("_unknown", F.max(F.col("city_name").isNull()).over(user))
    again = F.row_number().over(Window.partitionBy("user_id", "city_name").orderBy("position"))
    rows = rows.withColumn("_again", again).where("_again = 1")
    rows = rows.withColumn("_cities", F.count("city_name").over(user))
    own = F.array_compact(F.array(F.when(F.col("_unknown"), "unknown_city"),
                                  F.when(~F.col("_unknown") & (F.col("_cities") < 2), "one_city")))
    rows = rows.withColumn("reasons", F.when(F.col("accepted"), own).otherwise(F.col("_broken")))
    place = F.row_number().over(user.orderBy("position")).cast("int")
    return rows.withColumn("position", place).drop("_unknown", "_again", "_cities", "_broken", "accepted")


def relocation_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every user's cities scored and ranked among themselves, with drivers,
    health facilities and the income needed there.

    Written to ``reports`` under ``out_dir`` (a new shared folder by default);
    users without a report go to ``without_report`` beside it, with the reasons.
    """
    out_dir = out_dir or run_dir(spark, "relocation")
    t = Tables(spark, base_dir)
    members = write_table(report_members(t.user_profiles, t.city_master), f"{out_dir}/members")
    write_table(members.where("size(reasons) > 0 AND position = 1").select("user_id", "reasons"),
                f"{out_dir}/without_report")

    rows = sc.clean_city_attributes(members.where("size(reasons) = 0"))
    rows = sc.rank_in_set(sc.score_sets(rows, ["user_id"], has_children="has_children"), ["user_id"])
    here = F.max(F.when(F.col("position") == 1, F.col("cost_of_living_index"))).over(Window.partitionBy("user_id"))
    rows = rows.withColumn("required_income", sa.equivalent(
        F.col("monthly_income"), F.nullif(here, F.lit(0.0)), F.col("cost_of_living_index")))
    rows = sa.with_delta(sc.drivers(rows), "monthly_income", "required_income")
    known = fa.provenance_report(t.city_master, t.facilities).select("city_name", "total_facilities", "total_beds", "kind")
    best = (F.col("rank") == 1) & F.col("adjusted_life_score").isNotNull()
    return write_table(rows.join(known, "city_name", "left").select(
        "user_id", "position", "city_name", *config.SCORE_COLUMNS, "rank", best.alias("is_best"),
        "top_driver", "top_driver_score", "bottom_driver", "bottom_driver_score",
        "required_income", "delta_pct", "verdict", "total_facilities", "total_beds", "kind"), f"{out_dir}/reports")


def offer_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted user and target city: the income needed there to keep up the
    current living standard, beside the pay offered there lately.

    Unknown targets and the current city are left out, and a target named twice
    counts once.  A value is null if one that it needs is missing or 0 as a divisor.
    """
    t = Tables(spark, base_dir)
    index = t.city_master.select("city_name", F.col("cost_of_living_index").cast("double").alias("index"))
    users = rq.profile_reasons(t.user_profiles).where("accepted").select("user_id", "monthly_income", "current_city", "target_cities")
    users = canonical_city(users, t.city_master, "current_city", "home").where("home IS NOT NULL").join(
        index.select(F.col("city_name").alias("home"), F.col("index").alias("home_index")), "home")
    targets = users.withColumn("target", F.explode(split_pipe("target_cities")))
    targets = canonical_city(targets, t.city_master, "target").where("city_name != home").dropDuplicates(["user_id", "city_name"])
    recent = ma.recent_months(t.city_months).groupBy("city_name").agg(
        F.avg("avg_salary_offered").alias("offered_income"), F.avg("avg_rent_2bhk").alias("rent"))
    rows = targets.join(index, "city_name").join(recent, "city_name", "left").withColumn(
        "required_income", sa.equivalent(F.col("monthly_income"), F.col("home_index"), F.col("index")))
    need, offer = F.col("required_income"), F.col("offered_income")
    return rows.select("user_id", "city_name", "required_income", "offered_income", (safe_div(offer - need, need) * 100).alias("gap_pct"),
                       (offer >= need).alias("covers"), safe_div(F.col("rent"), offer).alias("rent_share"))
