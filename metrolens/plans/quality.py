"""Data-quality and warehouse-load jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from metrolens.functions import clean_flag
from metrolens.operators import facilities as fa
from metrolens.operators import health as he
from metrolens.operators import quality as qa
from metrolens.session import job_dir, run_dir
from metrolens.sources import sinks
from metrolens.sources.tables import Tables, read_table


def required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    schemas = {name: read_table(spark, base_dir, name).columns for name in qa.REQUIRED_COLUMNS if t.exists(name)}
    return qa.missing_columns(spark, schemas)


def constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return qa.constraint_audit(t.city_master, t.city_months, t.user_profiles, t.relocation_queries,
                               t.salary_requests)


def default_expectations() -> list[qa.Expectation]:
    return [qa.Expectation("city_master", 60), qa.Expectation("city_months", 1400),
            qa.Expectation("user_profiles", None), qa.Expectation("relocation_queries", None),
            qa.Expectation("compare_requests", None)]


def row_count_audit(spark: SparkSession, base_dir: str,
                    expectations: list[qa.Expectation] | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    expectations = expectations or default_expectations()
    counts = {e.table: (getattr(t, e.table).count() if t.exists(e.table) else None) for e in expectations}
    return qa.row_count_audit(spark, counts, expectations)


# Targets of the warehouse load, parents first: name, source table, key,
# source-order column and flag columns turned into booleans.
LOAD_PLAN = [
    ("cities", "city_master", ["city_name"], "city_id", []),
    ("monthly_city_metrics", "city_months", ["city_name", "year_month"], "record_id", ["disease_outbreak_flag"]),
    ("user_profiles", "user_profiles", ["user_id"], "user_id", ["has_children"]),
    ("relocation_queries", "relocation_queries", ["query_id"], "query_id", []),
]


def warehouse_load_into(spark: SparkSession, base_dir: str, target_dir: str) -> DataFrame:
    """Load the four conformed tables into ``target_dir`` idempotently and
    return one audit row per target: source rows, inserted, total rows."""
    t = Tables(spark, base_dir)
    audit = []
    for target, source, keys, order_col, flags in LOAD_PLAN:
        df = getattr(t, source)
        if flags:
            df = df.withColumns({c: clean_flag(c) for c in flags})
        audit.append((target, *sinks.insert_if_absent(spark, df, f"{target_dir}/{target}", keys, order_col)))
    return spark.createDataFrame(audit, "table_name string, source_rows long, inserted long, total_rows long")


def warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """A load into a fresh warehouse folder under the shared folder."""
    return warehouse_load_into(spark, base_dir, job_dir(spark, "warehouse", uuid.uuid4().hex))


# Columns of the stored health summary, in order.
HEALTH_SUMMARY_COLUMNS = [
    "city_name", "year", "total_births", "total_deaths", "births_male", "births_female", "deaths_male",
    "deaths_female", "deaths_others", "municipal_births", "municipal_deaths", "births_registered",
    "deaths_registered", "infant_deaths", "death_birth_ratio", "crude_birth_rate_per_1000",
    "crude_death_rate_per_1000", "pop_estimate", "municipal_birth_share", "municipal_death_share",
    "births_completeness", "deaths_completeness", "male_death_share", "female_per_1000_male", "partial_year",
    "data_source",
]


def health_warehouse_load(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load yearly health summaries and facility counts idempotently.

    The targets ``city_health_summary`` (one row per city and year, the smallest
    row_id wins) and ``city_hospital_counts`` lie under ``target_dir``, a new
    shared folder by default.  Keys that are stored already are skipped.
    Returns one audit row per target.
    """
    target_dir = target_dir or run_dir(spark, "warehouse")
    t = Tables(spark, base_dir)
    summary = he.health_summary(t.vital_rows, t.population_anchors, t.city_master)
    counts = [c for c in HEALTH_SUMMARY_COLUMNS if c in he.COUNT_COLUMNS and c not in summary.columns]
    summary = summary.join(t.vital_rows.select("row_id", *counts), "row_id").join(he.vital_ratios(t.vital_rows), "row_id")
    facilities = fa.facility_rollup(t.facilities, t.city_master)
    rejected = he.vital_rejects(he.conform_vitals(t.vital_rows, t.city_master)).count()
    audit = []
    for name, batch, keys, order, columns, bad in [
            ("city_health_summary", summary, ["city_name", "year"], "row_id", HEALTH_SUMMARY_COLUMNS, rejected),
            ("city_hospital_counts", facilities, ["city_name"], "city_name", facilities.columns, 0)]:
        rows, inserted, total = sinks.insert_if_absent(spark, batch, f"{target_dir}/{name}", keys, order, columns)
        audit.append((name, columns, rows + bad, bad, rows - inserted, inserted, total))
    return spark.createDataFrame(audit, "table_name string, stored_columns array<string>, source_rows long, "
                                        "rejected long, skipped long, inserted long, total_rows long")
