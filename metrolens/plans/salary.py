"""Salary-equivalence jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens import config
from metrolens.operators import salary as sa
from metrolens.session import run_dir
from metrolens.sources.sinks import write_table
from metrolens.sources.tables import Tables
from metrolens.plans.sqltext import norm, py_round

# DuckDB check of salary_requests_batch: accepted requests with the
# equivalent salary (2 dp) and multiplier of the rounded salary (4 dp).
SALARY_REQUESTS_BATCH_SQL = f"""
WITH r AS (
  SELECT q.request_id, s.city_name AS source_city, t.city_name AS target_city, q.current_salary,
         {py_round("q.current_salary * (t.cost_of_living_index / s.cost_of_living_index)", 2)} AS equivalent_salary
  FROM salary_requests q
  JOIN city_master s ON {norm("q.source_city")} = lower(s.city_name)
  JOIN city_master t ON {norm("q.target_city")} = lower(t.city_name)
  WHERE q.current_salary > 0 AND s.city_name <> t.city_name
)
SELECT *, {py_round("equivalent_salary / current_salary", 4)} AS multiplier FROM r
"""

# DuckDB check of salary_matrix: every ordered city pair at 100,000.
SALARY_MATRIX_SQL = f"""
SELECT s.city_name AS source_city, t.city_name AS target_city,
       CASE WHEN s.city_name = t.city_name THEN 100000.0
            ELSE {py_round("100000.0 * (t.cost_of_living_index / s.cost_of_living_index)", 2)} END AS required
FROM city_master s CROSS JOIN city_master t
"""


# DuckDB check of salary_training_grid: ordered pairs of different cities at
# six salaries, persona cycling through the sorted list.
SALARY_TRAINING_GRID_SQL = f"""
WITH g AS (
  SELECT s.city_name AS source_city, t.city_name AS target_city, k,
         30000.0::DOUBLE + 54000.0::DOUBLE * k::DOUBLE AS salary,
         s.cost_of_living_index::DOUBLE AS source_cost_index, t.cost_of_living_index::DOUBLE AS target_cost_index
  FROM city_master s JOIN city_master t ON s.city_name <> t.city_name
  CROSS JOIN (SELECT unnest(range(6)) AS k)
)
SELECT source_city, target_city, CAST(k AS INTEGER) AS k, salary,
       (['budget_focused', 'early_career', 'family_focused'])[k % 3 + 1] AS persona,
       source_cost_index, target_cost_index,
       {py_round("salary * (target_cost_index / source_cost_index)", 2)} AS label
FROM g
"""



def _indian(expr: str) -> str:
    """Whole-number text grouped the Indian way (1,00,000), value truncated."""
    v = f"CAST(trunc({expr}) AS BIGINT)"
    d = f"CAST(abs({v}) AS VARCHAR)"
    rest = f"left({d}, greatest(length({d}) - 3, 0))"
    pairs = f"ltrim(reverse(regexp_replace(reverse({rest}), '([0-9][0-9])', '\\1,', 'g')), ',')"
    body = f"CASE WHEN length({d}) <= 3 THEN {d} ELSE {pairs} || ',' || right({d}, 3) END"
    return f"CASE WHEN {v} < 0 THEN '-' ELSE '' END || {body}"


# DuckDB check of salary_delta_report.
SALARY_DELTA_REPORT_SQL = f"""
WITH a AS ({SALARY_REQUESTS_BATCH_SQL}), d AS (
  SELECT *, CASE WHEN current_salary = 0 THEN 0.0
                 ELSE (equivalent_salary - current_salary) / current_salary * 100.0 END AS delta_pct FROM a
)
SELECT request_id, delta_pct,
       CASE WHEN delta_pct > 0.5 THEN 'more_needed' WHEN delta_pct < -0.5 THEN 'saving' ELSE 'same' END AS verdict,
       {_indian("current_salary")} AS current_text, {_indian("equivalent_salary")} AS equivalent_text
FROM d
"""


def checked_salary_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sa.check_salary_requests(t.salary_requests, t.city_master)


ANSWER_COLUMNS = ["request_id", "source_city", "target_city", "current_salary", "equivalent_salary", "multiplier"]


def salary_requests_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Equivalent salary and multiplier of every accepted request.

    Written to ``answers`` under ``out_dir`` (a new shared folder by default);
    rejected requests go to ``rejected`` beside it, with their reasons.
    """
    out_dir = out_dir or run_dir(spark, "salaries")
    checked = checked_salary_requests(spark, base_dir)
    write_table(checked.where(~F.col("valid")).select("request_id", "reasons"), f"{out_dir}/rejected")
    return write_table(sa.answer_salary_requests(checked).select(*ANSWER_COLUMNS), f"{out_dir}/answers")


def salary_rejected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine: rejected salary requests with reasons."""
    return checked_salary_requests(spark, base_dir).where(~F.col("valid")).select("request_id", "reasons")


def salary_matrix(spark: SparkSession, base_dir: str, base: float = config.MATRIX_BASE) -> DataFrame:
    return sa.salary_matrix(Tables(spark, base_dir).city_master, base)


def salary_training_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return sa.salary_training_grid(Tables(spark, base_dir).city_master)


def salary_delta_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return sa.salary_delta_report(sa.answer_salary_requests(checked_salary_requests(spark, base_dir)))
