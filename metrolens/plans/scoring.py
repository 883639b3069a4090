"""City scoring jobs: whole-table persona scores, rankings and lookups, and
batch answers to comparison requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import norm_key, round_dp, strip_ws
from metrolens.operators import requests as rq
from metrolens.operators import scoring as sc
from metrolens.plans.sqltext import norm, py_round, scores_from
from metrolens.session import run_dir
from metrolens.sources.sinks import write_table
from metrolens.sources.tables import Tables

SCORE_COLS = config.SCORE_COLUMNS

# DuckDB check of scores_all_personas: every city per persona, scaled over
# all cities.
SCORES_ALL_PERSONAS_SQL = f"""
SELECT city_name, persona, state, region, income_score, affordability_score, healthcare_score,
       environment_score, career_growth_score, family_fit_score, adjusted_life_score
FROM ({scores_from("(SELECT c.*, p.persona FROM city_master c CROSS JOIN "
                   "(SELECT unnest(['budget_focused', 'early_career', 'family_focused']) AS persona) p)",
                   "persona", "false")})
"""

# DuckDB check of compare_requests_batch: requests validated, cities scaled
# within each valid request, ranked by rounded composite then name.
COMPARE_REQUESTS_BATCH_SQL = f"""
WITH r AS (
  SELECT request_id, persona, coalesce(has_children, false) AS kids, user_monthly_income AS income,
         years_experience AS exp, len(cities) AS n_listed, unnest(cities) AS typed,
         generate_subscripts(cities, 1) AS position
  FROM compare_requests
), m AS (
  SELECT r.*, c.* EXCLUDE (city_name), c.city_name
  FROM r LEFT JOIN city_master c ON {norm("r.typed")} = lower(c.city_name)
), v AS (
  SELECT m.*,
    count(*) FILTER (WHERE city_name IS NULL) OVER (PARTITION BY request_id) AS n_unknown,
    count(DISTINCT city_name) OVER (PARTITION BY request_id) AS n_distinct,
    count(city_name) OVER (PARTITION BY request_id) AS n_matched
  FROM m
), ok AS (
  SELECT * FROM v
  WHERE persona IN ('early_career', 'family_focused', 'budget_focused') AND income > 0
    AND exp BETWEEN 0 AND 50 AND n_listed BETWEEN 2 AND 3 AND n_unknown = 0 AND n_distinct = n_matched
), s AS ({scores_from("ok", "request_id", "kids")})
SELECT request_id, CAST(position AS INTEGER) AS position, city_name, income_score, affordability_score,
       healthcare_score, environment_score, career_growth_score, family_fit_score, adjusted_life_score,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY adjusted_life_score DESC NULLS LAST,
                               city_name) AS INTEGER) AS rank,
       row_number() OVER (PARTITION BY request_id ORDER BY adjusted_life_score DESC NULLS LAST,
                          city_name) = 1 AS is_winner
FROM s
"""

# DuckDB check of city_list.
CITY_LIST_SQL = """
SELECT city_id, city_name, state, region, cost_of_living_index, avg_monthly_rent_1bhk, avg_salary_fresher,
       pollution_aqi_avg, hospital_beds_per_lakh, tech_job_count_index
FROM city_master
"""

_PERSONAS = "(SELECT unnest(['budget_focused', 'early_career', 'family_focused']) AS persona)"
_ALL = f"({scores_from(f'(SELECT c.*, p.persona FROM city_master c CROSS JOIN {_PERSONAS} p)', 'persona', 'false')})"
_RANK = "row_number() OVER (PARTITION BY {} ORDER BY adjusted_life_score DESC NULLS LAST, city_name)"

# DuckDB check of persona_rankings: ranks per persona without and with the
# children bonus.
PERSONA_RANKINGS_SQL = f"""
SELECT persona, has_children, city_name, adjusted_life_score,
       CAST({_RANK.format("persona, has_children")} AS INTEGER) AS rank
FROM ({scores_from(f"(SELECT c.*, p.persona, k.has_children FROM city_master c CROSS JOIN {_PERSONAS} p "
                   "CROSS JOIN (SELECT unnest([false, true]) AS has_children) k)",
                   "persona, has_children", "has_children")})
"""

# DuckDB check of persona_export.
PERSONA_EXPORT_SQL = f"""
SELECT city_name, persona, CAST({_RANK.format("persona")} AS INTEGER) AS rank, {", ".join(SCORE_COLS)}, state,
       region, cost_of_living_index, pollution_aqi_avg, hospital_beds_per_lakh
FROM {_ALL}
"""

# DuckDB check of score_overview: means of the rounded scores over the
# personas, ranked by mean composite then city id.
SCORE_OVERVIEW_SQL = f"""
WITH m AS (
  SELECT city_id, city_name,
    {py_round("avg(income_score)", 2)} AS mean_income,
    {py_round("avg(affordability_score)", 2)} AS mean_affordability,
    {py_round("avg(healthcare_score)", 2)} AS mean_healthcare,
    {py_round("avg(environment_score)", 2)} AS mean_environment,
    {py_round("avg(career_growth_score)", 2)} AS mean_career_growth,
    {py_round("avg(family_fit_score)", 2)} AS mean_family_fit,
    {py_round("avg(adjusted_life_score)", 2)} AS mean_composite
  FROM {_ALL} GROUP BY city_id, city_name
)
SELECT city_name, mean_income, mean_affordability, mean_healthcare, mean_environment, mean_career_growth,
       mean_family_fit, mean_composite,
       CAST(row_number() OVER (ORDER BY mean_composite DESC NULLS LAST, city_id) AS INTEGER) AS rank
FROM m
"""

_DIMS = [("income", "income_score", "Income vs. Cost of Living"),
         ("affordability", "affordability_score", "Affordability"),
         ("healthcare", "healthcare_score", "Healthcare Access"),
         ("environment", "environment_score", "Environment & Pollution"),
         ("career", "career_growth_score", "Career Growth"),
         ("family", "family_fit_score", "Family Fit")]


def _first_equal(values: list[str], names: list[str], target: str) -> str:
    """CASE naming the first of ``values`` equal to ``target`` (nulls never match)."""
    arms = " ".join(f"WHEN {v} = {target} THEN '{n}'" for v, n in zip(values, names))
    return f"CASE {arms} END"


def _pick(values: list[str], names: list[str], fn: str) -> str:
    return _first_equal(values, names, f"{fn}({', '.join(values)})")


# DuckDB check of extreme_dimensions (DuckDB's greatest and least skip nulls).
EXTREME_DIMENSIONS_SQL = f"""
SELECT city_name, persona,
  {_pick([c for _, c, _ in _DIMS], [n for n, _, _ in _DIMS], "greatest")} AS strongest,
  {_pick([c for _, c, _ in _DIMS], [n for n, _, _ in _DIMS], "least")} AS weakest,
  {_RANK.format("persona")} = 1 AS is_leader
FROM {_ALL}
"""

_WEIGHTS = ("CASE persona WHEN 'early_career' THEN [0.30, 0.20, 0.10, 0.10, 0.25, 0.05] "
            "WHEN 'family_focused' THEN [0.10, 0.20, 0.25, 0.15, 0.00, 0.30] "
            "WHEN 'budget_focused' THEN [0.25, 0.35, 0.10, 0.20, 0.05, 0.05] END")
_CONTRIB = [f"(CASE WHEN list_sum(list_transform(w, lambda x: abs(x))) = 0 THEN {c} "
            f"WHEN w[{i + 1}] <> 0 THEN {c} * w[{i + 1}] END)" for i, (_, c, _) in enumerate(_DIMS)]


def _score_of(values: list[str], target: str) -> str:
    arms = " ".join(f"WHEN {v} = {target} THEN {c}" for v, (_, c, _) in zip(values, _DIMS))
    return f"CASE {arms} END"


# DuckDB check of score_drivers: weighted top and bottom dimension per
# request and city, ties to the earliest dimension.
SCORE_DRIVERS_SQL = f"""
WITH s AS (SELECT *, {_WEIGHTS} AS w FROM ({COMPARE_REQUESTS_BATCH_SQL}) b
           JOIN (SELECT request_id, persona FROM compare_requests) USING (request_id))
SELECT request_id, city_name,
  {_pick(_CONTRIB, [l for _, _, l in _DIMS], "greatest")} AS top_driver,
  {_score_of(_CONTRIB, f"greatest({', '.join(_CONTRIB)})")} AS top_driver_score,
  {_pick(_CONTRIB, [l for _, _, l in _DIMS], "least")} AS bottom_driver,
  {_score_of(_CONTRIB, f"least({', '.join(_CONTRIB)})")} AS bottom_driver_score
FROM s
"""

# DuckDB check of best_city.
BEST_CITY_SQL = f"""
SELECT request_id, city_name AS winner, adjusted_life_score
FROM ({COMPARE_REQUESTS_BATCH_SQL}) WHERE rank = 1 AND adjusted_life_score IS NOT NULL
"""

# DuckDB check of city_profile: cities named as salary-request sources with
# the three persona composites scaled over all cities.
CITY_PROFILE_SQL = f"""
WITH k AS (SELECT DISTINCT {norm("source_city")} AS k FROM salary_requests),
p AS (
  SELECT city_id, max(adjusted_life_score) FILTER (WHERE persona = 'early_career') AS early_career_score,
         max(adjusted_life_score) FILTER (WHERE persona = 'family_focused') AS family_focused_score,
         max(adjusted_life_score) FILTER (WHERE persona = 'budget_focused') AS budget_focused_score
  FROM {_ALL} GROUP BY city_id
)
SELECT c.*, p.early_career_score, p.family_focused_score, p.budget_focused_score
FROM city_master c JOIN p USING (city_id) WHERE lower(c.city_name) IN (SELECT k FROM k)
"""

# DuckDB check of score_grid.
SCORE_GRID_SQL = f"""
WITH s AS ({COMPARE_REQUESTS_BATCH_SQL}), l AS (
  SELECT request_id, city_name,
         unnest(['income', 'affordability', 'healthcare', 'environment', 'career_growth', 'family_fit',
                 'composite']) AS score_name,
         unnest([income_score, affordability_score, healthcare_score, environment_score, career_growth_score,
                 family_fit_score, adjusted_life_score]) AS score
  FROM s
)
SELECT request_id, city_name, score_name, score,
       round((max(score) OVER (PARTITION BY request_id, score_name) - score) * 100) < 1 AS is_best,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 70 THEN 'green' WHEN score >= 45 THEN 'amber'
            ELSE 'red' END AS band,
       percent_rank() OVER (PARTITION BY request_id, score_name ORDER BY score ASC NULLS FIRST) AS pct_rank
FROM l
"""

# DuckDB check of resolve_city_names.
RESOLVE_CITY_NAMES_SQL = f"""
WITH r AS (
  SELECT request_id, unnest(cities) AS typed_name, generate_subscripts(cities, 1) AS position
  FROM compare_requests
)
SELECT r.request_id, CAST(r.position AS INTEGER) AS position, r.typed_name, c.city_name,
       bool_and(c.city_name IS NOT NULL) OVER (PARTITION BY r.request_id) AS request_ok
FROM r LEFT JOIN city_master c ON {norm("r.typed_name")} = lower(c.city_name)
"""


# ---------------------------------------------------------------- all cities

def scores_all_personas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city for each persona, scaled over the whole city table."""
    t = Tables(spark, base_dir)
    scored = sc.score_all_cities(t.city_master, children=False)
    return scored.select("city_name", "persona", "state", "region", *SCORE_COLS)


def persona_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank of every city per persona, without and with the children bonus."""
    t = Tables(spark, base_dir)
    scored = sc.score_all_cities(t.city_master, children=None)
    ranked = sc.rank_in_set(scored, ["persona", "has_children"])
    return ranked.select("persona", "has_children", "city_name", "adjusted_life_score", "rank")


def persona_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """BI export: rank and scores per persona plus the city's headline
    attributes."""
    t = Tables(spark, base_dir)
    scored = sc.rank_in_set(sc.score_all_cities(t.city_master, children=False), ["persona"])
    return scored.select("city_name", "persona", "rank", *SCORE_COLS, "state", "region",
                         "cost_of_living_index", "pollution_aqi_avg", "hospital_beds_per_lakh")


def score_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each rounded score over the three personas, ranked by mean
    composite (ties by city id)."""
    t = Tables(spark, base_dir)
    scored = sc.score_all_cities(t.city_master, children=False)
    names = [("mean_income", "income_score"), ("mean_affordability", "affordability_score"),
             ("mean_healthcare", "healthcare_score"), ("mean_environment", "environment_score"),
             ("mean_career_growth", "career_growth_score"), ("mean_family_fit", "family_fit_score"),
             ("mean_composite", "adjusted_life_score")]
    means = scored.groupBy("city_id", "city_name").agg(
        *[round_dp(F.avg(c), 2).alias(n) for n, c in names])
    w = Window.orderBy(F.col("mean_composite").desc_nulls_last(), F.col("city_id"))
    # The city table is a bounded dimension (one row per city); ranking it
    # in one partition is the global order by that the result needs.
    return means.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "city_name", *[n for n, _ in names], "rank")


def extreme_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's strongest and weakest dimension per persona, and whether
    it leads the persona."""
    t = Tables(spark, base_dir)
    scored = sc.score_all_cities(t.city_master, children=False)
    ranked = sc.rank_in_set(scored, ["persona"])
    out = sc.extreme_dimension_names(ranked)
    return out.select("city_name", "persona", "strongest", "weakest",
                      (F.col("rank") == 1).alias("is_leader"))


def city_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline columns of every city, as stored."""
    t = Tables(spark, base_dir)
    return t.city_master.select(
        "city_id", "city_name", "state", "region", "cost_of_living_index",
        "avg_monthly_rent_1bhk", "avg_salary_fresher", "pollution_aqi_avg",
        "hospital_beds_per_lakh", "tech_job_count_index")


def city_profiles(cities: DataFrame, lookups: DataFrame) -> DataFrame:
    """All attributes of each looked-up city (case-insensitive) plus its three
    persona composites, scaled over all cities."""
    scored = sc.score_all_cities(cities, children=False)
    wide = (scored.groupBy("city_id").pivot("persona", config.PERSONAS)
            .agg(F.first("adjusted_life_score"))
            .select("city_id", *[F.col(p).alias(f"{p}_score") for p in config.PERSONAS]))
    keys = lookups.select(norm_key(F.col("name")).alias("_key")).distinct()
    matched = cities.withColumn("_key", norm_key("city_name")).join(keys, "_key", "left_semi").drop("_key")
    return matched.join(wide, "city_id", "left").select(
        *cities.columns, "early_career_score", "family_focused_score", "budget_focused_score")


def city_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles of the cities named as salary-request sources."""
    t = Tables(spark, base_dir)
    lookups = t.salary_requests.select(strip_ws("source_city").alias("name"))
    return city_profiles(t.city_master, lookups)


# ------------------------------------------------------- comparison requests

REQUEST_COLS = ["persona", "has_children", "user_monthly_income", "years_experience"]


def check_requests(requests: DataFrame, cities: DataFrame,
                   max_cities: int = config.MAX_COMPARED) -> DataFrame:
    """Resolved request rows with ``reasons`` and ``valid`` (one exchange on
    request id)."""
    resolved = rq.resolve_names(requests, cities, keep=REQUEST_COLS,
                                city_cols=["city_id", *config.SCORED_ATTRIBUTES])
    resolved = sc.clean_city_attributes(resolved)
    return rq.request_reasons(resolved, max_cities=max_cities)


def score_requests(checked: DataFrame) -> DataFrame:
    """Scores, rank and winner of each valid request's cities, scaled within
    the request."""
    valid = checked.where(F.col("valid"))
    scored = sc.score_sets(valid, ["request_id"], has_children="has_children")
    ranked = sc.rank_in_set(scored, ["request_id"])
    return ranked.withColumn("is_winner", F.col("rank") == 1)


def compare_scored(spark: SparkSession, base_dir: str,
                   max_cities: int = config.MAX_COMPARED) -> DataFrame:
    t = Tables(spark, base_dir)
    return score_requests(check_requests(t.compare_requests, t.city_master, max_cities))


def compare_requests_batch(spark: SparkSession, base_dir: str, max_cities: int = config.MAX_COMPARED,
                           out_dir: str | None = None) -> DataFrame:
    """One row per valid request and city: the seven scores within the
    request's set, rank and winner flag.

    Written to ``scored`` under ``out_dir`` (a new shared folder by default);
    rejected requests go to ``rejected`` beside it, with their reasons.  The
    checked rows are stored once and both tables made from them.
    """
    out_dir = out_dir or run_dir(spark, "comparisons")
    t = Tables(spark, base_dir)
    checked = write_table(check_requests(t.compare_requests, t.city_master, max_cities), f"{out_dir}/checked")
    write_table(rq.rejected_requests(checked), f"{out_dir}/rejected")
    return write_table(score_requests(checked).select(
        "request_id", "position", "city_name", *SCORE_COLS, "rank", "is_winner"), f"{out_dir}/scored")


def compare_rejected(spark: SparkSession, base_dir: str,
                     max_cities: int = config.MAX_COMPARED) -> DataFrame:
    """Quarantine: rejected comparison requests with their reasons."""
    t = Tables(spark, base_dir)
    return rq.rejected_requests(check_requests(t.compare_requests, t.city_master, max_cities))


def minmax_normalise(spark: SparkSession, base_dir: str,
                     max_cities: int = config.MAX_COMPARED) -> DataFrame:
    """Each scored attribute of each valid request's cities scaled to 0-100
    within the request."""
    t = Tables(spark, base_dir)
    checked = check_requests(t.compare_requests, t.city_master, max_cities).where(F.col("valid"))
    scaled = sc.minmax_normalise(checked, ["request_id"], config.SCORED_ATTRIBUTES)
    return scaled.select("request_id", "city_name", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("normalised"))
        for a in config.SCORED_ATTRIBUTES])).alias("_a")).select(
        "request_id", "city_name", "_a.attribute", "_a.normalised")


def score_drivers(spark: SparkSession, base_dir: str,
                  max_cities: int = config.MAX_COMPARED) -> DataFrame:
    """Top and bottom weighted driver of each valid request's cities."""
    out = sc.drivers(compare_scored(spark, base_dir, max_cities))
    return out.select("request_id", "city_name", "top_driver", "top_driver_score",
                      "bottom_driver", "bottom_driver_score")


def best_city(spark: SparkSession, base_dir: str,
              max_cities: int = config.MAX_COMPARED) -> DataFrame:
    """Winner of each valid request: highest rounded composite, ties by name."""
    return sc.best_in_set(compare_scored(spark, base_dir, max_cities), ["request_id"])


def score_grid(spark: SparkSession, base_dir: str,
               max_cities: int = config.MAX_COMPARED) -> DataFrame:
    """Long score grid of each valid request with best flag, band and
    percentile rank."""
    grid = sc.score_grid(compare_scored(spark, base_dir, max_cities), ["request_id"])
    return grid.select("request_id", "city_name", "score_name", "score", "is_best", "band", "pct_rank")


def recommendation_rows(scored: DataFrame) -> DataFrame:
    """Winner of each set with its drivers and the two-sentence text."""
    top = sc.drivers(scored.where((F.col("rank") == 1) & F.col("adjusted_life_score").isNotNull()))
    top_score = F.rint(F.col("top_driver_score")).cast("long")
    bottom_score = F.rint(F.col("bottom_driver_score")).cast("long")
    text = F.format_string(
        "For a %s profile, %s is the best match. Its strongest factor is %s (%d/100) "
        "and its weakest is %s (%d/100).",
        F.regexp_replace("persona", "_", " "), F.col("city_name"), F.col("top_driver"),
        top_score, F.col("bottom_driver"), bottom_score)
    return top.select("request_id", F.col("city_name").alias("winner"), "top_driver",
                      top_score.alias("top_score"), "bottom_driver",
                      bottom_score.alias("bottom_score"), text.alias("text"))


def recommendation_text(spark: SparkSession, base_dir: str,
                        max_cities: int = config.MAX_COMPARED) -> DataFrame:
    """Two-sentence recommendation of each valid request's winner."""
    return recommendation_rows(compare_scored(spark, base_dir, max_cities))


def resolve_city_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed names of each request resolved to canonical names, with a
    per-request flag that every name is known."""
    t = Tables(spark, base_dir)
    resolved = rq.resolve_names(t.compare_requests, t.city_master).where(F.col("position").isNotNull())
    w = Window.partitionBy("request_id")
    ok = F.min(F.col("city_name").isNotNull()).over(w)
    return resolved.select("request_id", "position", "typed_name", "city_name", ok.alias("request_ok"))


def comparison_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content fingerprint of each request, its first occurrence and a repeat
    flag."""
    return rq.comparison_dedup(Tables(spark, base_dir).compare_requests)
