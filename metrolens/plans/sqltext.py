"""Pieces of DuckDB SQL shared by the check queries kept beside each job."""

from __future__ import annotations


def py_round(expr: str, digits: int) -> str:
    """Half-to-even rounding on the exact binary value, as Python's round
    does (DuckDB's own round works on the decimal text instead).  The exact
    error of ``x * 10^d`` comes from a Veltkamp split of ``x``."""
    s = f"{10 ** digits}.0"
    x = f"({expr})"
    p = f"({x} * {s})"
    c = f"(134217729.0 * {x})"
    hi = f"({c} - ({c} - {x}))"
    err = f"(({hi} * {s} - {p}) + ({x} - {hi}) * {s})"
    half = f"({p} - floor({p}) = 0.5)"
    return (f"(CASE WHEN {half} AND {err} > 0 THEN floor({p}) + 1.0 "
            f"WHEN {half} AND {err} < 0 THEN floor({p}) "
            f"ELSE round_even({p}, 0) END / {s})")


def scaled(x: str, part: str) -> str:
    """0-100 min-max scaling within a window partition; 50 for a constant
    or all-null set, null values stay null otherwise."""
    w = f"OVER (PARTITION BY {part})"
    lo, hi = f"min({x}) {w}", f"max({x}) {w}"
    return (f"(CASE WHEN {hi} IS NULL OR {hi} = {lo} THEN 50.0 "
            f"ELSE (({x} - {lo}) / ({hi} - {lo})) * 100.0 END)")


def norm(col: str) -> str:
    """Stripped, lowercased text key."""
    return f"lower(trim({col}, E' \\t\\n\\r'))"


def scores_from(source: str, part: str, kids: str) -> str:
    """SELECT computing the seven scores of every row of ``source`` (which
    holds the 13 attributes and ``persona``), scaled within ``part``."""
    income_q = ("(CASE WHEN persona = 'early_career' THEN avg_salary_fresher ELSE avg_salary_3yr_exp END)"
                " / NULLIF(cost_of_living_index, 0)")
    n = {
        "income": scaled(income_q, part),
        "rent": scaled("avg_monthly_rent_2bhk / NULLIF(avg_salary_3yr_exp, 0)", part),
        "col": scaled("cost_of_living_index", part),
        "beds": scaled("hospital_beds_per_lakh", part),
        "centres": scaled("health_centres_per_lakh", part),
        "death": scaled("crude_death_rate", part),
        "aqi": scaled("pollution_aqi_avg", part),
        "green": scaled("green_space_index", part),
        "tech": scaled("tech_job_count_index", part),
        "startup": scaled("startup_ecosystem_score", part),
        "growth": scaled("avg_salary_3yr_exp / NULLIF(avg_salary_fresher, 0)", part),
        "school": scaled("school_quality_index", part),
        "crime": scaled("crime_index", part),
    }
    cols = ",\n    ".join(f"{v} AS n_{k}" for k, v in n.items())
    return f"""
WITH n AS (
  SELECT *,
    {cols}
  FROM {source}
), d AS (
  SELECT *,
    n_income AS income_score,
    (100.0 - n_rent) * 0.5 + (100.0 - n_col) * 0.5 AS affordability_score,
    n_beds * 0.40 + n_centres * 0.30 + (100.0 - n_death) * 0.30 AS healthcare_score,
    (100.0 - n_aqi) * 0.60 + n_green * 0.40 AS environment_score,
    n_tech * 0.50 + n_startup * 0.30 + n_growth * 0.20 AS career_growth_score
  FROM n
), f AS (
  SELECT *,
    CASE WHEN fam IS NULL THEN NULL ELSE least(greatest(fam, 0.0), 100.0) END AS family_fit_score
  FROM (SELECT *, n_school * 0.30 + (100.0 - n_crime) * 0.30 + healthcare_score * 0.25
               + CASE WHEN {kids} THEN 5.0 ELSE 0.0 END AS fam FROM d)
), c AS (
  SELECT *,
    income_score * w[1] + affordability_score * w[2] + healthcare_score * w[3]
      + environment_score * w[4] + career_growth_score * w[5] + family_fit_score * w[6] AS adjusted_life_score
  FROM (SELECT *, CASE persona
      WHEN 'early_career' THEN [0.30, 0.20, 0.10, 0.10, 0.25, 0.05]
      WHEN 'family_focused' THEN [0.10, 0.20, 0.25, 0.15, 0.00, 0.30]
      WHEN 'budget_focused' THEN [0.25, 0.35, 0.10, 0.20, 0.05, 0.05] END AS w FROM f)
)
SELECT * REPLACE (
  {py_round('income_score', 2)} AS income_score,
  {py_round('affordability_score', 2)} AS affordability_score,
  {py_round('healthcare_score', 2)} AS healthcare_score,
  {py_round('environment_score', 2)} AS environment_score,
  {py_round('career_growth_score', 2)} AS career_growth_score,
  {py_round('family_fit_score', 2)} AS family_fit_score,
  {py_round('adjusted_life_score', 2)} AS adjusted_life_score)
FROM c"""
