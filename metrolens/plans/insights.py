"""Written insights: each returns its figures as columns plus a sentence
stating only what was computed.  Default cities come from the data through
joins to small aggregates, never from driver-side loops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import round_dp, trunc_long
from metrolens.operators import health as he
from metrolens.operators import marts as ma
from metrolens.operators import salary as sa
from metrolens.operators import scoring as sc
from metrolens.session import run_dir
from metrolens.sources.sinks import write_table
from metrolens.sources.tables import Tables
from metrolens.plans.health import VITALS_HEALTH_SUMMARY_SQL
from metrolens.plans.sqltext import py_round

# DuckDB check of insight_pair_tradeoff with the default pair (city ids 1
# and 2).
INSIGHT_PAIR_TRADEOFF_SQL = f"""
WITH m AS (
  SELECT city_name, {py_round("avg(avg_aqi)", 1)} AS aqi, {py_round("avg(avg_rent_1bhk)", 0)} AS rent
  FROM city_months GROUP BY city_name
), a AS (
  SELECT c.city_name AS city_a, m.aqi AS aqi_a, m.rent AS rent_a
  FROM city_master c LEFT JOIN m ON m.city_name = c.city_name WHERE c.city_id = 1
), b AS (
  SELECT c.city_name AS city_b, m.aqi AS aqi_b, m.rent AS rent_b
  FROM city_master c LEFT JOIN m ON m.city_name = c.city_name WHERE c.city_id = 2
), j AS (
  SELECT city_a, city_b, aqi_a, aqi_b, rent_a, rent_b,
         CASE WHEN aqi_b <> 0 THEN aqi_a / aqi_b END AS aqi_ratio, rent_a - rent_b AS rent_diff
  FROM a CROSS JOIN b
)
SELECT *, printf('%s averages AQI %.1f and 1BHK rent %.0f; %s averages AQI %.1f and rent %.0f '
                 || '(rent difference %.0f).', city_a, aqi_a, rent_a, city_b, aqi_b, rent_b, rent_diff) AS text
FROM j
"""

# DuckDB check of insight_infant_mortality: each city's latest year with
# an infant-death figure and births.
INSIGHT_INFANT_MORTALITY_SQL = f"""
WITH h AS (
  SELECT * FROM ({VITALS_HEALTH_SUMMARY_SQL}) WHERE infant_deaths IS NOT NULL AND total_births > 0
  QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY year DESC, row_id) = 1
), r AS (
  SELECT city_name, year, {py_round("infant_deaths / total_births * 1000.0", 1)} AS rate FROM h
)
SELECT city_name, year, rate, printf('%s recorded %.1f infant deaths per 1,000 births in %d.', city_name, rate, year)
       AS text
FROM r
"""

# DuckDB check of insight_most_selected: the most chosen city overall and
# among early_career users (queries with a profile).
INSIGHT_MOST_SELECTED_SQL = f"""
WITH r AS (
  SELECT q.persona, q.selected_city FROM relocation_queries q JOIN user_profiles p USING (user_id)
  WHERE q.selected_city IS NOT NULL
), s AS (
  SELECT 'all' AS scope, selected_city FROM r
  UNION ALL SELECT 'early_career' AS scope, selected_city FROM r WHERE persona = 'early_career'
), c AS (
  SELECT scope, selected_city, count(*) AS n FROM s GROUP BY ALL
), t AS (
  SELECT *, sum(n) OVER (PARTITION BY scope) AS total,
         row_number() OVER (PARTITION BY scope ORDER BY n DESC, selected_city) AS rk
  FROM c
), w AS (
  SELECT scope, selected_city AS city, n, {py_round("n / total * 100.0", 1)} AS share FROM t WHERE rk = 1
)
SELECT *, printf('%s is the most selected city (%s): %d selections, %.1f%% of the total.', city, scope, n, share)
       AS text
FROM w
"""


def _scores(t: Tables) -> DataFrame:
    return sc.score_all_cities(t.city_master, children=False)


def _top(df: DataFrame, score: str, n: int = 1, name: str = "city_name") -> DataFrame:
    """The ``n`` rows with the highest score, ties by name (a top-k sort)."""
    return df.where(F.col(score).isNotNull()).orderBy(F.col(score).desc(), F.col(name)).limit(n)


def _named_or_first(cities: DataFrame, name: str | None, order: list) -> DataFrame:
    """The named city (case ignored), or the first city by ``order``."""
    if name is not None:
        return cities.where(F.lower("city_name") == name.strip().lower()).select("city_name")
    return cities.orderBy(*order).limit(1).select("city_name")


def insight_persona_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    top = _top(_scores(t).where(F.col("persona") == "budget_focused"), "adjusted_life_score")
    out = top.select("city_name", round_dp(F.col("adjusted_life_score"), 1).alias("composite"),
                     "cost_of_living_index")
    return out.withColumn("text", F.format_string(
        "%s is the top city for budget_focused users with a composite score of %.1f and a cost of "
        "living index of %.1f.", "city_name", "composite", "cost_of_living_index"))


def insight_healthcare(spark: SparkSession, base_dir: str, city: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    pick = _named_or_first(t.city_master, city, [F.col("city_id")])
    s = _scores(t).where(F.col("persona") == "family_focused").join(pick, "city_name")
    out = s.select("city_name", "healthcare_score", "hospital_beds_per_lakh")
    beds = F.when(F.col("hospital_beds_per_lakh").isNull(), F.lit("not recorded")).otherwise(
        F.format_string("%.2f", "hospital_beds_per_lakh"))
    return out.withColumn("text", F.format_string(
        "%s has a family_focused healthcare score of %.2f; hospital beds per lakh: %s.",
        F.col("city_name"), F.col("healthcare_score"), beds))


def insight_gap_to_average(spark: SparkSession, base_dir: str, city: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    pick = _named_or_first(t.city_master, city, [F.col("pollution_aqi_avg").desc_nulls_last(), F.col("city_name")])
    s = _scores(t)
    overall = s.agg(F.avg("environment_score").alias("overall"))
    city_env = (s.join(pick, "city_name").groupBy("city_name", "pollution_aqi_avg")
                .agg(round_dp(F.avg("environment_score"), 1).alias("city_env")))
    j = city_env.crossJoin(F.broadcast(overall))
    gap = F.when(F.col("overall") > 0, (F.col("overall") - F.col("city_env")) / F.col("overall") * F.lit(100.0)) \
        .otherwise(F.lit(0.0))
    out = j.select("city_name", "city_env", "overall", gap.alias("gap_pct"), "pollution_aqi_avg")
    return out.withColumn("text", F.format_string(
        "%s has a mean environment score of %.1f against an all-city mean of %.1f, a gap of %.1f%%, "
        "with an average AQI of %.1f.", "city_name", "city_env", "overall", "gap_pct", "pollution_aqi_avg"))


def _pair(t: Tables, source: str | None, target: str | None, cheap_source: bool) -> DataFrame:
    cm = t.city_master
    hi = [F.col("cost_of_living_index").desc(), F.col("city_name")]
    lo = [F.col("cost_of_living_index").asc(), F.col("city_name")]
    s = _named_or_first(cm, source, lo if cheap_source else hi).select(F.col("city_name").alias("source_city"))
    g = _named_or_first(cm, target, hi if cheap_source else lo).select(F.col("city_name").alias("target_city"))
    ends = cm.join(s.unionAll(g).toDF("city_name"), "city_name", "left_semi")
    m = sa.salary_matrix(ends)
    return m.join(s, "source_city").join(g, "target_city")


def insight_salary_saving(spark: SparkSession, base_dir: str, source: str | None = None,
                          target: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    m = _pair(t, source, target, cheap_source=False)
    saving = (F.lit(int(config.MATRIX_BASE)) - trunc_long(F.col("required"))).cast("long")
    out = m.select("source_city", "target_city", "required", saving.alias("saving"))
    out = out.withColumn("saving_pct", F.col("saving") / F.lit(config.MATRIX_BASE) * F.lit(100.0))
    return out.withColumn("text", F.format_string(
        "A salary of 100,000 in %s matches %.2f in %s, %d less (%.1f%%).",
        "source_city", "required", "target_city", "saving", "saving_pct"))


def insight_salary_premium(spark: SparkSession, base_dir: str, source: str | None = None,
                           target: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    m = _pair(t, source, target, cheap_source=True)
    prem = (trunc_long(F.col("required")) - F.lit(int(config.MATRIX_BASE))) / F.lit(config.MATRIX_BASE) * F.lit(100.0)
    out = m.select("source_city", "target_city", "required", prem.alias("premium_pct"))
    return out.withColumn("text", F.format_string(
        "Moving from %s to %s needs %.2f to match 100,000, %.1f%% more.",
        "source_city", "target_city", "required", "premium_pct"))


def insight_leader_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    top2 = _top(_scores(t).where(F.col("persona") == "early_career"), "career_growth_score", 2)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("career_growth_score").desc(), F.col("city_name"))
    ranked = top2.withColumn("_r", F.row_number().over(w))
    out = ranked.where(F.col("_r") == 1).select(
        F.col("city_name").alias("first_city"), F.col("career_growth_score").alias("first_score")).crossJoin(
        ranked.where(F.col("_r") == 2).select(F.col("city_name").alias("second_city"),
                                              F.col("career_growth_score").alias("second_score")))
    out = out.withColumn("gap", F.col("first_score") - F.col("second_score"))
    return out.withColumn("text", F.format_string(
        "For early_career users %s leads career growth with %.2f, %.2f ahead of %s (%.2f).",
        "first_city", "first_score", "gap", "second_city", "second_score"))


def insight_co_leadership(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    fam = _scores(t).where(F.col("persona") == "family_focused")
    leader = _top(fam, "family_fit_score")
    best_env = fam.agg(F.max("environment_score").alias("_best"))
    out = leader.crossJoin(F.broadcast(best_env)).select(
        "city_name", "family_fit_score", "environment_score",
        F.coalesce(F.col("environment_score") >= F.col("_best"), F.lit(False)).alias("leads_both"))
    return out.withColumn("text", F.format_string(
        "%s leads family fit for family_focused users (%.2f) with an environment score of %.2f; "
        "it %s on environment.", F.col("city_name"), F.col("family_fit_score"),
        F.col("environment_score"), F.when(F.col("leads_both"), "also leads").otherwise("does not lead")))


def insight_pair_tradeoff(spark: SparkSession, base_dir: str, city_a: str | None = None,
                          city_b: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    cm = t.city_master
    a = (cm.where(F.lower("city_name") == city_a.strip().lower()) if city_a
         else cm.where(F.col("city_id") == 1)).select(F.col("city_name").alias("city_a"))
    b = (cm.where(F.lower("city_name") == city_b.strip().lower()) if city_b
         else cm.where(F.col("city_id") == 2)).select(F.col("city_name").alias("city_b"))
    means = t.city_months.groupBy("city_name").agg(
        round_dp(F.avg("avg_aqi"), 1).alias("aqi"), round_dp(F.avg("avg_rent_1bhk"), 0).alias("rent"))
    ma_ = means.select(F.col("city_name").alias("city_a"), F.col("aqi").alias("aqi_a"), F.col("rent").alias("rent_a"))
    mb_ = means.select(F.col("city_name").alias("city_b"), F.col("aqi").alias("aqi_b"), F.col("rent").alias("rent_b"))
    out = a.join(ma_, "city_a", "left").crossJoin(b.join(mb_, "city_b", "left"))
    out = out.select("city_a", "city_b", "aqi_a", "aqi_b", "rent_a", "rent_b",
                     F.when(F.col("aqi_b") != 0, F.col("aqi_a") / F.col("aqi_b")).alias("aqi_ratio"),
                     (F.col("rent_a") - F.col("rent_b")).alias("rent_diff"))
    return out.withColumn("text", F.format_string(
        "%s averages AQI %.1f and 1BHK rent %.0f; %s averages AQI %.1f and rent %.0f (rent difference %.0f).",
        "city_a", "aqi_a", "rent_a", "city_b", "aqi_b", "rent_b", "rent_diff"))


def insight_infant_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    h = he.health_summary(t.vital_rows, t.population_anchors, t.city_master)
    h = h.where(F.col("infant_deaths").isNotNull() & (F.col("total_births") > 0))
    latest = he.latest_rows(h, 1)
    rate = round_dp(F.col("infant_deaths") / F.col("total_births") * F.lit(1000.0), 1)
    out = latest.select("city_name", "year", rate.alias("rate"))
    return out.withColumn("text", F.format_string(
        "%s recorded %.1f infant deaths per 1,000 births in %d.", "city_name", "rate", "year"))


def insight_most_selected(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = ma.relocation_outcomes(t.relocation_queries, t.user_profiles).where(F.col("selected_city").isNotNull())
    scoped = rows.select(F.lit("all").alias("scope"), "selected_city").unionByName(
        rows.where(F.col("persona") == "early_career").select(F.lit("early_career").alias("scope"), "selected_city"))
    counts = scoped.groupBy("scope", "selected_city").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("scope")
    ranked = counts.withColumn("_total", F.sum("n").over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy(F.col("n").desc(), F.col("selected_city"))))
    out = ranked.where(F.col("_r") == 1).select(
        "scope", F.col("selected_city").alias("city"), "n",
        round_dp(F.col("n") / F.col("_total") * F.lit(100.0), 1).alias("share"))
    return out.withColumn("text", F.format_string(
        "%s is the most selected city (%s): %d selections, %.1f%% of the total.", "city", "scope", "n", "share"))


DIGEST_ORDER = ["insight_persona_leader", "insight_healthcare", "insight_gap_to_average",
                "insight_salary_saving", "insight_leader_margin", "insight_co_leadership",
                "insight_pair_tradeoff", "insight_infant_mortality", "insight_most_selected",
                "insight_salary_premium"]


def insight_digest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten insights in fixed order; an insight without a row reads
    'unavailable'.  Also written as text, one entry per line, to ``insights``
    under ``out_dir`` (a new shared folder by default)."""
    parts = []
    for i, name in enumerate(DIGEST_ORDER, start=1):
        df = globals()[name](spark, base_dir)
        if name == "insight_infant_mortality":
            df = df.orderBy("city_name").limit(1)
        elif name == "insight_most_selected":
            df = df.where(F.col("scope") == "all")
        parts.append(df.select(F.lit(i).alias("entry"), F.col("text")).limit(1))
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    ids = spark.createDataFrame([(i, n) for i, n in enumerate(DIGEST_ORDER, start=1)], "entry int, insight string")
    j = ids.join(found, "entry", "left")
    out_dir = out_dir or run_dir(spark, "digest")
    digest = write_table(j.select("entry", "insight", F.col("text").isNotNull().alias("available"),
                                  F.coalesce("text", F.lit("unavailable")).alias("text")), f"{out_dir}/entries")
    # Ten lines, in order, in one file.
    digest.coalesce(1).sortWithinPartitions("entry").select(
        F.format_string("%d. %s", "entry", "text")).write.text(f"{out_dir}/insights")
    return digest.orderBy("entry")
