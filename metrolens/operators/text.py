"""Sentences built from computed columns with ``format_string``; every
figure in a sentence is also returned as a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions import round_dp, strip_ws


def words(c: Column) -> Column:
    """Underscores as spaces."""
    return F.regexp_replace(c, "_", " ")


def prediction_reasoning(predictions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Persona phrase, the three priorities in words, city and confidence
    percent (1 dp) per prediction of an accepted profile."""
    j = predictions.join(profiles.select("user_id", "persona", "priority_1", "priority_2", "priority_3"), "user_id")
    prios = F.concat_ws(", ", words(strip_ws("priority_1")), words(strip_ws("priority_2")),
                        words(strip_ws("priority_3")))
    out = j.select("user_id", words(F.col("persona")).alias("persona_phrase"), prios.alias("priorities"),
                   F.col("predicted_city").alias("city"),
                   round_dp(F.col("confidence") * F.lit(100.0), 1).alias("confidence_pct"))
    return out.withColumn("text", F.format_string(
        "As a %s profile who values %s, %s is the recommended city with %.1f%% confidence.",
        "persona_phrase", "priorities", "city", "confidence_pct"))


def comparison_narrative(ranked: DataFrame, provenance: DataFrame, salary: DataFrame) -> DataFrame:
    """Three paragraphs per comparison: why the winner wins, the trade-off
    against the runner-up, and a next step quoting one salary equivalent.

    ``ranked`` holds scored, ranked cities with drivers per request;
    ``provenance`` one row per city (kind, data_source); ``salary`` the
    requested equivalents from the winner (request_id, target_city,
    equivalent_salary), at most one per request.
    """
    win = ranked.where(F.col("rank") == 1).select(
        "request_id", "persona", F.col("city_name").alias("winner"),
        F.col("adjusted_life_score").alias("win_score"), "top_driver", "top_driver_score",
        "bottom_driver", "bottom_driver_score")
    second = ranked.where(F.col("rank") == 2).select(
        "request_id", F.col("city_name").alias("runner_up"), F.col("adjusted_life_score").alias("runner_score"))
    prov = provenance.select(F.col("city_name").alias("winner"), "kind", "data_source")
    j = win.join(second, "request_id", "left").join(prov, "winner", "left").join(salary, "request_id", "left")
    why = F.format_string(
        "%s ranks first for a %s profile with an overall score of %.2f. Its strongest factor is %s (%.0f/100).",
        F.col("winner"), words(F.col("persona")), F.col("win_score"), F.col("top_driver"),
        F.rint("top_driver_score"))
    trade = F.when(F.col("runner_up").isNull(), F.format_string(
        "Its weakest factor is %s (%.0f/100).", F.col("bottom_driver"), F.rint("bottom_driver_score"))).otherwise(
        F.format_string("Its weakest factor is %s (%.0f/100); %s follows with %.2f, %.2f points behind.",
                        F.col("bottom_driver"), F.rint("bottom_driver_score"), F.col("runner_up"),
                        F.col("runner_score"), F.col("win_score") - F.col("runner_score")))
    source = F.coalesce(F.concat(F.lit(" Health facility figures are "), F.col("kind"), F.lit(" (source: "),
                                 F.col("data_source"), F.lit(").")), F.lit(""))
    nxt = F.concat(F.when(F.col("target_city").isNotNull(), F.format_string(
        "Next step: compare offers; an income of %.2f in %s matches %.2f in %s.",
        F.col("income"), F.col("winner"), F.col("equivalent_salary"), F.col("target_city"))).otherwise(
        F.lit("Next step: compare the cost of living and job offers in the top cities.")), source)
    return j.select("request_id", "winner", "runner_up", why.alias("why"), trade.alias("tradeoff"),
                    nxt.alias("next_step"))
