"""Data-quality checks: required columns, constraint audits and row-count
audits, each reported as rows rather than raised."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import norm_key

# Columns each source table must carry before any job runs.
REQUIRED_COLUMNS = {
    "vital_rows": ["year", "city", "layout"],
    "facilities": ["city", "facility_name", "layout"],
    "city_master": ["city_name", *config.SCORED_ATTRIBUTES],
    "report_lines": ["file_path", "line_no", "text"],
    "air_readings": ["location_id", "parameter", "value", "datetime_local"],
}


class MissingColumnsError(ValueError):
    """A table lacks required columns; the message names them."""


def missing_columns(spark: SparkSession, schemas: dict[str, list[str]],
                    required: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per table and required column absent from its schema."""
    required = required or REQUIRED_COLUMNS
    rows = [(t, c) for t, cols in required.items() for c in cols if c not in set(schemas.get(t, []))]
    return spark.createDataFrame(rows, "table_name string, missing_column string")


def require_columns(df: DataFrame, table: str, required: dict[str, list[str]] | None = None) -> DataFrame:
    """Fail before any job runs when ``df`` lacks a required column."""
    need = (required or REQUIRED_COLUMNS).get(table, [])
    missing = [c for c in need if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")
    return df


def constraint_audit(cities: DataFrame, months: DataFrame, profiles: DataFrame,
                     queries: DataFrame, salary: DataFrame) -> DataFrame:
    """Violations per rule on the conformed tables (one small aggregate
    per rule, stacked)."""
    def count_where(df: DataFrame, cond) -> DataFrame:
        return df.select(F.count_if(cond).cast("long").alias("v"))

    def extra(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("v"))

    def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
        return child.join(parent.select(key).distinct(), key, "left_anti").select(
            F.count(F.lit(1)).cast("long").alias("v"))

    checks = [
        ("city_name_unique", "city_master", extra(cities.where(F.col("city_name").isNotNull()), ["city_name"])),
        ("city_name_not_null", "city_master", count_where(cities, F.col("city_name").isNull())),
        ("city_name_length", "city_master", count_where(cities, F.length("city_name") > 100)),
        ("city_month_unique", "city_months", extra(months, ["city_name", "year_month"])),
        ("city_months_city_fk", "city_months", orphans(months, cities, "city_id")),
        ("user_id_unique", "user_profiles", extra(profiles, ["user_id"])),
        ("queries_user_fk", "relocation_queries", orphans(queries, profiles, "user_id")),
        ("selected_city_not_null", "relocation_queries", count_where(queries, F.col("selected_city").isNull())),
        ("source_differs_from_target", "salary_requests",
         count_where(salary, F.coalesce(norm_key("source_city") == norm_key("target_city"), F.lit(False)))),
    ]
    out = None
    for rule, table, v in checks:
        row = v.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                       F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


@dataclass
class Expectation:
    table: str
    expected: int | None  # None: the table's own count
    allow_empty: bool = False
    tolerance: float = 0.1


def row_count_audit(spark: SparkSession, counts: dict[str, int | None],
                    expectations: list[Expectation]) -> DataFrame:
    """Status per expectation: MISSING (no table), OK (empty allowed),
    EMPTY, OK within tolerance, else MISMATCH; only MISSING and EMPTY are
    fatal.  ``counts`` maps table to its row count, None when absent."""
    rows = []
    for e in expectations:
        actual = counts.get(e.table)
        expected = e.expected if e.expected is not None else actual
        if actual is None:
            status = "MISSING"
        elif e.allow_empty:
            status = "OK"
        elif actual == 0:
            status = "EMPTY"
        elif abs(actual - (expected or 0)) <= e.tolerance * (expected or 0):
            status = "OK"
        else:
            status = "MISMATCH"
        rows.append((e.table, expected, actual, status, status in ("MISSING", "EMPTY")))
    return spark.createDataFrame(
        rows, "table_name string, expected long, actual long, status string, fatal boolean")
