"""Vital-statistics, facility and report jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import norm_key
from metrolens.operators import facilities as fa
from metrolens.operators import health as he
from metrolens.operators import reports as rp
from metrolens.operators import scoring as sc
from metrolens.session import run_dir
from metrolens.sources.sinks import insert_if_absent, write_table
from metrolens.sources.tables import Tables
from metrolens.plans.sqltext import norm, py_round

log = logging.getLogger(__name__)

_CANON = "(SELECT lower(city_name) AS k, city_name FROM city_master)"
_BEDS = ("CASE WHEN regexp_full_match(trim(beds, E' \\t\\n\\r'), '[0-9]+(\\.[0-9]+)?') "
         "THEN CAST(trunc(CAST(trim(beds, E' \\t\\n\\r') AS DOUBLE)) AS BIGINT) ELSE 0 END")

# DuckDB check of clean_numeric_columns: typed bed text to an integer.
CLEAN_NUMERIC_COLUMNS_SQL = f"""
SELECT facility_row_id, {_BEDS} AS beds_value, {_BEDS} > 0 AS has_beds FROM facilities
"""

# DuckDB check of facility_rollup: per-city counts, beds, ownership and
# provenance by layout rule.
FACILITY_ROLLUP_SQL = f"""
WITH f AS (
  SELECT c.city_name, f.layout, {_BEDS} AS b, lower(trim(f.facility_type, E' \\t\\n\\r')) AS ty
  FROM facilities f JOIN {_CANON} c ON {norm("f.city")} = c.k
), p AS (
  SELECT *, CASE layout
      WHEN 'municipal_split' THEN coalesce(contains(ty, 'municipal'), false)
      WHEN 'registration' THEN true
      WHEN 'component_deaths' THEN coalesce(ty IN ('govt', 'ward council', 'district council'), false)
      WHEN 'sex_split' THEN coalesce(ty IN ('govt', 'council'), false)
      WHEN 'rates_given' THEN coalesce(ty IN ('govt', 'corporation', 'municipal'), false)
      ELSE false END AS pub FROM f
), a AS (
  SELECT city_name, min(layout) AS layout, count(*) AS total_facilities, sum(b) AS total_beds,
         count(*) FILTER (WHERE pub) AS public_count, count(*) FILTER (WHERE b > 0) AS with_beds
  FROM p GROUP BY city_name
)
SELECT city_name, total_facilities, CAST(total_beds AS BIGINT) AS total_beds, public_count,
       total_facilities - public_count AS private_count,
       CASE layout WHEN 'municipal_split' THEN with_beds > 0 WHEN 'registration' THEN false
            ELSE with_beds * 2 > total_facilities END AS has_bed_data,
       CASE layout WHEN 'municipal_split' THEN 'real' WHEN 'registration' THEN 'real'
            WHEN 'rates_given' THEN 'real' ELSE 'synthetic' END AS data_source,
       CASE layout WHEN 'municipal_split' THEN 0.80 WHEN 'registration' THEN 0.75
            WHEN 'rates_given' THEN 1.00 ELSE 0.70 END::DOUBLE AS data_confidence
FROM a
"""

# DuckDB check of facility_type_counts.
FACILITY_TYPE_COUNTS_SQL = f"""
SELECT c.city_name, lower(trim(f.facility_type, E' \\t\\n\\r')) AS facility_type, count(*) AS n
FROM facilities f JOIN {_CANON} c ON {norm("f.city")} = c.k GROUP BY ALL
"""

# DuckDB check of ward_coverage.
WARD_COVERAGE_SQL = f"""
SELECT c.city_name,
       count(DISTINCT nullif(trim(f.ward, E' \\t\\n\\r'), '')) AS n_wards,
       count(DISTINCT nullif(trim(f.zone_no, E' \\t\\n\\r'), '')) AS n_zones
FROM facilities f JOIN {_CANON} c ON {norm("f.city")} = c.k GROUP BY ALL
"""

# DuckDB check of vital_ratios.
VITAL_RATIOS_SQL = """
SELECT row_id,
  CASE WHEN layout = 'municipal_split' THEN municipal_births / nullif(total_births, 0) END AS municipal_birth_share,
  CASE WHEN layout = 'municipal_split' THEN municipal_deaths / nullif(total_deaths, 0) END AS municipal_death_share,
  CASE WHEN layout = 'registration' THEN births_registered / nullif(births_reported, 0) END AS births_completeness,
  CASE WHEN layout = 'registration' THEN deaths_registered / nullif(deaths_reported, 0) END AS deaths_completeness,
  CASE WHEN layout = 'component_deaths' THEN deaths_male / nullif(total_deaths, 0) END AS male_death_share,
  CASE WHEN layout = 'sex_split' THEN births_female / nullif(births_male, 0) * 1000.0 END AS female_per_1000_male
FROM vital_rows
"""

# DuckDB check of component_sum_check.
COMPONENT_SUM_CHECK_SQL = f"""
SELECT c.city_name, count(*) AS checked,
       count(*) FILTER (WHERE deaths_male + deaths_female + deaths_others <> total_deaths) AS mismatched
FROM vital_rows v JOIN {_CANON} c ON {norm("v.city")} = c.k
WHERE layout = 'component_deaths' AND deaths_male IS NOT NULL AND deaths_female IS NOT NULL
  AND deaths_others IS NOT NULL AND total_deaths IS NOT NULL
GROUP BY ALL
"""

# DuckDB check of estimate_missing_facilities.
ESTIMATE_MISSING_FACILITIES_SQL = f"""
WITH m AS (
  SELECT city_name,
         CAST(greatest(round_even(coalesce(health_centres_per_lakh, 0) * 105.0, 0), 1) AS BIGINT) AS total_facilities,
         CAST(round_even(coalesce(hospital_beds_per_lakh, 0) * 105.0, 0) AS BIGINT) AS total_beds
  FROM city_master WHERE lower(city_name) NOT IN (SELECT {norm("city")} FROM facilities)
)
SELECT city_name, total_facilities, total_beds,
       CAST(round_even(total_facilities * 0.37, 0) AS BIGINT) AS public_count,
       total_facilities - CAST(round_even(total_facilities * 0.37, 0) AS BIGINT) AS private_count,
       false AS has_bed_data, 'estimate' AS data_source, 0.45::DOUBLE AS data_confidence
FROM m
"""

# DuckDB check of population_interpolate: piecewise-linear population per
# city and year with vital rows.
POPULATION_INTERPOLATE_SQL = f"""
WITH v AS (
  SELECT DISTINCT c.city_name, CAST(trunc(CAST(trim(v.year) AS DOUBLE)) AS INTEGER) AS year
  FROM vital_rows v JOIN {_CANON} c ON {norm("v.city")} = c.k
), a AS (
  SELECT c.city_name, a.year AS y, a.population AS p FROM population_anchors a JOIN {_CANON} c ON {norm("a.city_name")} = c.k
), s AS (
  SELECT city_name, list(struct_pack(y := y, p := p) ORDER BY y) AS an FROM a GROUP BY city_name
), j AS (
  SELECT v.city_name, v.year, s.an, len(s.an) AS n FROM v LEFT JOIN s USING (city_name)
)
SELECT city_name, year, CAST(CASE
  WHEN an IS NULL THEN NULL
  WHEN n = 1 THEN an[1].p
  WHEN year <= an[1].y THEN greatest(trunc(an[1].p + ((an[2].p - an[1].p)::DOUBLE / (an[2].y - an[1].y)) * (year - an[1].y)), 1)
  WHEN year >= an[n].y THEN greatest(trunc(an[n].p + ((an[n].p - an[n-1].p)::DOUBLE / (an[n].y - an[n-1].y)) * (year - an[n].y)), 1)
  ELSE (SELECT trunc(lo.p + ((year - lo.y)::DOUBLE / (hi.y - lo.y)) * (hi.p - lo.p))
        FROM (SELECT list_filter(an, lambda e: e.y <= year)[-1] AS lo, list_filter(an, lambda e: e.y > year)[1] AS hi))
  END AS BIGINT) AS pop_estimate
FROM j
"""

# DuckDB check of vitals_health_summary: layout totals, interpolated
# population, rates per 1,000 (given rates passed through) and the ratio.
VITALS_HEALTH_SUMMARY_SQL = f"""
WITH pop AS ({POPULATION_INTERPOLATE_SQL}), v AS (
  SELECT v.*, c.city_name, CAST(trunc(CAST(trim(v.year) AS DOUBLE)) AS INTEGER) AS y,
    CASE layout WHEN 'registration' THEN births_reported WHEN 'sex_split' THEN births_male + births_female
                ELSE total_births END AS b,
    CASE layout WHEN 'registration' THEN deaths_reported WHEN 'sex_split' THEN deaths_male + deaths_female
                ELSE total_deaths END AS d
  FROM vital_rows v JOIN {_CANON} c ON {norm("v.city")} = c.k
)
SELECT v.row_id, v.city_name, v.y AS year, v.layout, v.b AS total_births, v.d AS total_deaths,
  v.infant_deaths, pop.pop_estimate,
  CASE WHEN layout = 'rates_given' THEN v.crude_birth_rate_per_1000
       ELSE v.b / nullif(pop.pop_estimate, 0) * 1000.0 END AS crude_birth_rate_per_1000,
  CASE WHEN layout = 'rates_given' THEN v.crude_death_rate_per_1000
       ELSE v.d / nullif(pop.pop_estimate, 0) * 1000.0 END AS crude_death_rate_per_1000,
  v.d / nullif(v.b, 0) AS death_birth_ratio,
  layout = 'sex_split' AND coalesce(lower(trim(v.partial_year)) IN ('true', 'yes', '1'), false) AS partial_year,
  coalesce(v.data_source, 'real') AS data_source
FROM v LEFT JOIN pop ON pop.city_name = v.city_name AND pop.year = v.y
"""

_FULL = f"(SELECT * FROM ({VITALS_HEALTH_SUMMARY_SQL}) WHERE NOT partial_year)"

# DuckDB check of latest_complete_year.
LATEST_COMPLETE_YEAR_SQL = f"""
SELECT city_name, year, row_id, total_births, total_deaths, crude_death_rate_per_1000
FROM {_FULL} QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY year DESC, row_id) = 1
"""

# DuckDB check of recent_health_years.
RECENT_HEALTH_YEARS_SQL = f"""
SELECT * FROM (
  SELECT city_name, CAST(row_number() OVER (PARTITION BY city_name ORDER BY year DESC, row_id) AS INTEGER) AS seq,
         year, total_births, total_deaths, infant_deaths FROM {_FULL}
) WHERE seq <= 10
"""

# DuckDB check of vitals_summary.
VITALS_SUMMARY_SQL = f"""
SELECT city_name, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year,
       CAST(sum(total_births) FILTER (WHERE NOT partial_year) AS BIGINT) AS sum_births,
       CAST(sum(total_deaths) FILTER (WHERE NOT partial_year) AS BIGINT) AS sum_deaths,
       avg(death_birth_ratio) FILTER (WHERE NOT partial_year) AS mean_death_birth_ratio,
       count(*) FILTER (WHERE partial_year) AS partial_years
FROM ({VITALS_HEALTH_SUMMARY_SQL}) GROUP BY city_name
"""

# DuckDB check of year_over_year.
YEAR_OVER_YEAR_SQL = f"""
WITH y AS (
  SELECT city_name, year, total_births AS b, total_deaths AS d FROM {_FULL}
  QUALIFY row_number() OVER (PARTITION BY city_name, year ORDER BY row_id) = 1
)
SELECT c.city_name, c.year,
       (c.b / nullif(p.b, 0) - 1) * 100 AS births_change_pct,
       (c.d / nullif(p.d, 0) - 1) * 100 AS deaths_change_pct
FROM y c LEFT JOIN y p ON p.city_name = c.city_name AND p.year = c.year - 1
"""

# DuckDB check of complete_periods.
COMPLETE_PERIODS_SQL = f"""
SELECT row_id, city_name, year, total_births, total_deaths FROM {_FULL}
"""

# DuckDB check of health_summary_export.
HEALTH_SUMMARY_EXPORT_SQL = f"""
SELECT h.row_id, h.city_name, h.year, h.total_births, h.total_deaths, h.crude_death_rate_per_1000,
       c.hospital_beds_per_lakh, c.health_centres_per_lakh, c.crude_death_rate AS static_death_rate
FROM {_FULL} h LEFT JOIN city_master c ON c.city_name = h.city_name
"""

# DuckDB check of data_coverage.
DATA_COVERAGE_SQL = f"""
WITH f AS (
  SELECT c.city_name,
         c.city_name IN (SELECT city_name FROM {_FULL}) AS has_vitals,
         lower(c.city_name) IN (SELECT {norm("city")} FROM facilities) AS has_facilities
  FROM city_master c
)
SELECT city_name, has_vitals, has_facilities,
       CASE WHEN has_vitals AND has_facilities THEN 'both' WHEN has_vitals THEN 'vitals_only'
            WHEN has_facilities THEN 'facilities_only' ELSE 'none' END AS coverage
FROM f
"""

# DuckDB check of per_lakh_density: measured densities at the 2024
# population, else stored, else defaults.
PER_LAKH_DENSITY_SQL = f"""
WITH an AS (
  SELECT c.city_name, list(struct_pack(y := a.year, p := a.population) ORDER BY a.year) AS an
  FROM population_anchors a JOIN {_CANON} c ON {norm("a.city_name")} = c.k GROUP BY c.city_name
), pop AS (
  SELECT city_name, CAST(CASE
    WHEN len(an) = 1 THEN an[1].p
    WHEN 2024 <= an[1].y THEN greatest(trunc(an[1].p + ((an[2].p - an[1].p)::DOUBLE / (an[2].y - an[1].y)) * (2024 - an[1].y)), 1)
    WHEN 2024 >= an[len(an)].y THEN greatest(trunc(an[len(an)].p + ((an[len(an)].p - an[len(an)-1].p)::DOUBLE
                                             / (an[len(an)].y - an[len(an)-1].y)) * (2024 - an[len(an)].y)), 1)
    ELSE (SELECT trunc(lo.p + ((2024 - lo.y)::DOUBLE / (hi.y - lo.y)) * (hi.p - lo.p))
          FROM (SELECT list_filter(an, lambda e: e.y <= 2024)[-1] AS lo, list_filter(an, lambda e: e.y > 2024)[1] AS hi))
    END AS BIGINT) AS pop
  FROM an
), j AS (
  SELECT c.city_name, c.hospital_beds_per_lakh AS sb, c.health_centres_per_lakh AS sc, p.pop,
         r.total_facilities AS tf, r.total_beds AS tb, r.has_bed_data AS hb
  FROM city_master c LEFT JOIN pop p ON p.city_name = c.city_name
  LEFT JOIN ({FACILITY_ROLLUP_SQL}) r ON r.city_name = c.city_name
), f AS (
  SELECT *, tf IS NOT NULL AND pop IS NOT NULL AS m,
         tf IS NOT NULL AND pop IS NOT NULL AND NOT (tb = 0 AND NOT hb) AS bm,
         sb IS NOT NULL AND NOT isnan(sb) AS stb, sc IS NOT NULL AND NOT isnan(sc) AS stc
  FROM j
)
SELECT city_name,
  CASE WHEN bm THEN {py_round("tb / nullif(pop, 0) * 100000.0", 2)} WHEN stb THEN sb ELSE 40.0 END
    AS hospital_beds_per_lakh,
  CASE WHEN m THEN {py_round("tf / nullif(pop, 0) * 100000.0", 2)} WHEN stc THEN sc ELSE 2.5 END
    AS health_centres_per_lakh,
  CASE WHEN bm THEN 'measured' WHEN stb THEN 'stored' ELSE 'default' END AS beds_source,
  CASE WHEN m THEN 'measured' WHEN stc THEN 'stored' ELSE 'default' END AS centres_source
FROM f
"""

# DuckDB check of estimate_missing_vitals: seven estimate years per city
# without vital rows, halves rounded to even.
ESTIMATE_MISSING_VITALS_SQL = f"""
WITH c AS (
  SELECT city_name, CASE WHEN isnan(crude_death_rate) THEN NULL ELSE crude_death_rate END AS base
  FROM city_master WHERE lower(city_name) NOT IN (SELECT {norm("city")} FROM vital_rows)
), b AS (
  SELECT city_name, base, i::DOUBLE AS d, i,
         CAST({py_round("75200.0::DOUBLE * (1.0::DOUBLE + 0.021::DOUBLE * i::DOUBLE)", 0)} AS BIGINT) AS tb,
         CAST({py_round("45200.0::DOUBLE * (1.0::DOUBLE + 0.018::DOUBLE * i::DOUBLE)", 0)} AS BIGINT) AS td
  FROM c CROSS JOIN (SELECT unnest(range(7)) AS i)
)
SELECT city_name, CAST(2018 + i AS INTEGER) AS year, tb AS total_births,
       CAST({py_round("tb * 0.515::DOUBLE", 0)} AS BIGINT) AS births_male,
       CAST({py_round("tb * 0.485::DOUBLE", 0)} AS BIGINT) AS births_female,
       td AS total_deaths,
       CAST({py_round("td * 0.535::DOUBLE", 0)} AS BIGINT) AS deaths_male,
       CAST({py_round("td * 0.465::DOUBLE", 0)} AS BIGINT) AS deaths_female,
       base + 0.05::DOUBLE * d AS crude_death_rate,
       base + 8.4::DOUBLE + 0.08::DOUBLE * d AS crude_birth_rate,
       'estimate' AS data_source
FROM b
"""

# DuckDB check of city_master_build.
CITY_MASTER_BUILD_SQL = f"""
WITH d AS ({PER_LAKH_DENSITY_SQL}), l AS ({LATEST_COMPLETE_YEAR_SQL})
SELECT c.* REPLACE (
         d.hospital_beds_per_lakh AS hospital_beds_per_lakh, d.health_centres_per_lakh AS health_centres_per_lakh,
         CASE WHEN l.crude_death_rate_per_1000 IS NOT NULL THEN round(l.crude_death_rate_per_1000, 1)
              ELSE c.crude_death_rate END AS crude_death_rate)
FROM city_master c LEFT JOIN d ON d.city_name = c.city_name LEFT JOIN l ON l.city_name = c.city_name
"""

# DuckDB check of provenance_report with no compared cities.
PROVENANCE_REPORT_SQL = f"""
WITH r AS (({FACILITY_ROLLUP_SQL}) UNION ALL ({ESTIMATE_MISSING_FACILITIES_SQL}))
SELECT city_name, total_facilities, CASE WHEN has_bed_data THEN total_beds END AS total_beds,
       CASE WHEN data_source = 'real' THEN 'real' ELSE 'estimated' END AS kind,
       CASE WHEN data_confidence < 1 THEN data_confidence END AS confidence, data_source,
       CAST(1 AS INTEGER) AS sort_key
FROM r
"""


def _report_number_sql(cell: str) -> str:
    """Commas and blanks removed, read as a number and truncated; anything
    unreadable (blank, nan, '-', junk) gives 0."""
    v = f"TRY_CAST(regexp_replace({cell}, '[,\\s]', '', 'g') AS DOUBLE)"
    return f"(CASE WHEN {v} IS NULL OR isnan({v}) OR isinf({v}) THEN 0 ELSE CAST(trunc({v}) AS BIGINT) END)"


_MONTH_COLS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# DuckDB check of report_parse: quote-aware fields, department filled down,
# blank subjects dropped, numbers cleaned.
REPORT_PARSE_SQL = f"""
WITH l AS (
  SELECT file_path, line_no,
    list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
      lambda c: CASE WHEN regexp_matches(c, '^\\s*".*"\\s*$')
                     THEN replace(regexp_extract(c, '^\\s*"(.*)"\\s*$', 1), '""', '"') ELSE c END) AS c
  FROM report_lines WHERE line_no BETWEEN 5 AND 52
), d AS (
  SELECT *, nullif(trim(c[2], E' \\t\\n\\r'), '') AS dept, trim(c[3], E' \\t\\n\\r') AS subject FROM l
), f AS (
  SELECT *, last_value(dept IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY line_no
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS department
  FROM d
)
SELECT file_path, CAST(line_no AS INTEGER) AS line_no, department, subject,
  {", ".join(f"{_report_number_sql(f'c[{4 + i}]')} AS {m}" for i, m in enumerate(_MONTH_COLS))},
  {_report_number_sql("c[16]")} AS annual_total
FROM f WHERE subject <> ''
"""


def _sql_text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


_DISEASE_ROWS = ", ".join(
    [f"({_sql_text(d)}, {_sql_text(x)}, 'cases')" for d, cs, _ in config.DISEASE_SUBJECTS for x in cs]
    + [f"({_sql_text(d)}, {_sql_text(x)}, 'deaths')" for d, _, ds in config.DISEASE_SUBJECTS for x in ds])

# DuckDB check of disease_burden.
DISEASE_BURDEN_SQL = f"""
WITH p AS ({REPORT_PARSE_SQL}),
m AS (SELECT * FROM (VALUES {_DISEASE_ROWS}) t(disease, subject, kind)),
g AS (SELECT f.file_path, d.disease FROM (SELECT DISTINCT file_path FROM report_lines) f
      CROSS JOIN (SELECT DISTINCT disease FROM m) d)
SELECT g.file_path, g.disease,
       CAST(coalesce(sum(p.annual_total) FILTER (WHERE m.kind = 'cases'), 0) AS BIGINT) AS cases,
       CAST(coalesce(sum(p.annual_total) FILTER (WHERE m.kind = 'deaths'), 0) AS BIGINT) AS deaths
FROM g LEFT JOIN m ON m.disease = g.disease LEFT JOIN p ON p.file_path = g.file_path AND p.subject = m.subject
GROUP BY g.file_path, g.disease
"""

_EXPECTED_ROWS = ", ".join(f"({_sql_text(x)}, CAST({n} AS BIGINT))" for x, n in config.CONTROL_TOTALS)

# DuckDB check of control_totals with the default expectations.
CONTROL_TOTALS_SQL = f"""
WITH p AS ({REPORT_PARSE_SQL}),
e AS (SELECT * FROM (VALUES {_EXPECTED_ROWS}) t(subject, expected_total)),
a AS (SELECT file_path, subject, arg_min(annual_total, line_no) AS actual_total FROM p GROUP BY ALL)
SELECT f.file_path, e.subject, e.expected_total, a.actual_total,
       CASE WHEN a.actual_total IS NULL THEN 'missing' WHEN a.actual_total = e.expected_total THEN 'ok'
            ELSE 'mismatch' END AS status
FROM (SELECT DISTINCT file_path FROM report_lines) f CROSS JOIN e
LEFT JOIN a ON a.file_path = f.file_path AND a.subject = e.subject
"""

_PATH_PARTS = "'part[^/]*/([^/]+)/([^/]+)/[^/]+$'"
_PICKS = ",\n       ".join(
    f"CAST(coalesce(max(t) FILTER (WHERE subject = {_sql_text(x)}), 0) AS BIGINT) AS {c}"
    for x, c in config.REPORT_VITAL_SUBJECTS)

# DuckDB check of report_vitals_summary.
REPORT_VITALS_SUMMARY_SQL = f"""
WITH p AS ({REPORT_PARSE_SQL}),
a AS (SELECT file_path, subject, arg_min(annual_total, line_no) AS t FROM p GROUP BY ALL),
w AS (
  SELECT f.file_path,
       {_PICKS}
  FROM (SELECT DISTINCT file_path FROM report_lines) f LEFT JOIN a USING (file_path) GROUP BY f.file_path
)
SELECT file_path, regexp_extract(file_path, {_PATH_PARTS}, 1) AS city,
       TRY_CAST(regexp_extract(file_path, {_PATH_PARTS}, 2) AS INTEGER) AS year,
       {", ".join(c for _, c in config.REPORT_VITAL_SUBJECTS)},
       CASE WHEN total_births <> 0 THEN infant_deaths / total_births * 1000.0 END AS infant_per_1000_births
FROM w
"""

_REPORT_BY_CITY = f"""(
  SELECT c.city_name, r.* EXCLUDE (city) FROM ({REPORT_VITALS_SUMMARY_SQL}) r
  JOIN {_CANON} c ON {norm("r.city")} = c.k
)"""

# DuckDB check of source_reconcile.
SOURCE_RECONCILE_SQL = f"""
SELECT r.file_path, h.row_id, h.city_name, h.year,
       h.total_births AS annual_births, r.total_births AS report_births, h.total_births - r.total_births AS births_diff,
       h.total_deaths AS annual_deaths, r.total_deaths AS report_deaths, h.total_deaths - r.total_deaths AS deaths_diff
FROM {_REPORT_BY_CITY} r JOIN ({VITALS_HEALTH_SUMMARY_SQL}) h ON h.city_name = r.city_name AND h.year = r.year
"""

# DuckDB check of patch_infant_mortality.
PATCH_INFANT_MORTALITY_SQL = f"""
WITH has AS (SELECT DISTINCT file_path FROM ({REPORT_PARSE_SQL}) WHERE subject = 'Infant deaths'),
patch AS (
  SELECT city_name, year, arg_min(infant_deaths, file_path) AS v
  FROM {_REPORT_BY_CITY} r WHERE file_path IN (SELECT file_path FROM has) GROUP BY ALL
)
SELECT h.row_id, h.city_name, h.year, coalesce(p.v, h.infant_deaths) AS infant_deaths, p.v IS NOT NULL AS patched
FROM ({VITALS_HEALTH_SUMMARY_SQL}) h LEFT JOIN patch p ON p.city_name = h.city_name AND p.year = h.year
"""



def health_table(t: Tables) -> DataFrame:
    return he.health_summary(t.vital_rows, t.population_anchors, t.city_master)


# ------------------------------------------------------------------ vitals

def vitals_health_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conformed city-year health table from the five vital-row layouts.

    Written to ``city_health_summary`` under ``out_dir`` (a new shared folder by
    default); rows whose city or year does not parse go to ``rejected`` beside it.
    """
    out_dir = out_dir or run_dir(spark, "health")
    write_table(vital_rejects(spark, base_dir), f"{out_dir}/rejected")
    return write_table(health_table(Tables(spark, base_dir)), f"{out_dir}/city_health_summary")


def vital_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vital rows whose city or year does not parse, with reasons."""
    t = Tables(spark, base_dir)
    return he.vital_rejects(he.conform_vitals(t.vital_rows, t.city_master))


def population_interpolate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population estimate of every (city, year) that has vital rows."""
    t = Tables(spark, base_dir)
    v = he.conform_vitals(t.vital_rows, t.city_master)
    pairs = v.where(F.col("city_name").isNotNull() & F.col("year").isNotNull()).select("city_name", "year").distinct()
    return he.population_for(pairs, t.population_anchors, t.city_master).select("city_name", "year", "pop_estimate")


def vital_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return he.vital_ratios(Tables(spark, base_dir).vital_rows)


def complete_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return he.complete_periods(health_table(Tables(spark, base_dir))).select(
        "row_id", "city_name", "year", "total_births", "total_deaths")


def latest_complete_year(spark: SparkSession, base_dir: str) -> DataFrame:
    full = he.complete_periods(health_table(Tables(spark, base_dir)))
    return he.latest_rows(full, 1).select("city_name", "year", "row_id", "total_births", "total_deaths",
                                          "crude_death_rate_per_1000")


def recent_health_years(spark: SparkSession, base_dir: str) -> DataFrame:
    full = he.complete_periods(health_table(Tables(spark, base_dir)))
    return he.latest_rows(full, 10).select("city_name", "seq", "year", "total_births", "total_deaths",
                                           "infant_deaths")


def vitals_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return he.vitals_summary(health_table(Tables(spark, base_dir)))


def component_sum_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return he.component_sum_check(t.vital_rows, t.city_master)


def estimate_missing_vitals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return he.estimate_missing_vitals(t.city_master, t.vital_rows).drop("partial_year")


def year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return he.year_over_year(health_table(Tables(spark, base_dir)))


def health_summary_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete-year health rows with the city's stored densities and death
    rate, ordered by city and year."""
    t = Tables(spark, base_dir)
    full = he.complete_periods(health_table(t))
    dim = t.city_master.select("city_name", "hospital_beds_per_lakh", "health_centres_per_lakh",
                               F.col("crude_death_rate").alias("static_death_rate"))
    return full.join(dim, "city_name", "left").select(
        "row_id", "city_name", "year", "total_births", "total_deaths", "crude_death_rate_per_1000",
        "hospital_beds_per_lakh", "health_centres_per_lakh", "static_death_rate").orderBy("city_name", "year")


def data_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city classified by complete-year vitals and facility lines."""
    t = Tables(spark, base_dir)
    vit = he.complete_periods(health_table(t)).select("city_name").distinct().withColumn("has_vitals", F.lit(True))
    fac = fa.facility_lines(t.facilities, t.city_master).select("city_name").distinct() \
        .withColumn("has_facilities", F.lit(True))
    j = (t.city_master.select("city_name").join(vit, "city_name", "left").join(fac, "city_name", "left")
         .withColumn("has_vitals", F.coalesce("has_vitals", F.lit(False)))
         .withColumn("has_facilities", F.coalesce("has_facilities", F.lit(False))))
    cov = (F.when(F.col("has_vitals") & F.col("has_facilities"), "both")
           .when(F.col("has_vitals"), "vitals_only").when(F.col("has_facilities"), "facilities_only")
           .otherwise("none"))
    return j.select("city_name", "has_vitals", "has_facilities", cov.alias("coverage"))


# -------------------------------------------------------------- facilities

def facility_rollup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One facility summary per city, written to ``city_hospital_counts`` under
    ``out_dir`` (a new shared folder by default)."""
    t = Tables(spark, base_dir)
    return write_table(fa.facility_rollup(t.facilities, t.city_master),
                       f"{out_dir or run_dir(spark, 'facilities')}/city_hospital_counts")


def facility_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fa.facility_type_counts(t.facilities, t.city_master)


def ward_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fa.ward_coverage(t.facilities, t.city_master)


def clean_numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return fa.clean_beds(Tables(spark, base_dir).facilities)


def estimate_missing_facilities(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fa.estimate_missing_facilities(t.city_master, t.facilities)


def per_lakh_density(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fa.per_lakh_density(t.city_master, t.facilities, t.population_anchors)


def rebuild_city_master(t: Tables) -> DataFrame:
    """City dimension with refreshed densities and death rate (latest
    complete year's rate per 1,000, 1 dp, else the stored value)."""
    dens = fa.per_lakh_density(t.city_master, t.facilities, t.population_anchors)
    latest = he.latest_rows(he.complete_periods(health_table(t)), 1).select(
        "city_name", F.round("crude_death_rate_per_1000", 1).alias("_rate"))
    cm = t.city_master
    j = cm.join(dens.select("city_name", F.col("hospital_beds_per_lakh").alias("_beds"),
                           F.col("health_centres_per_lakh").alias("_centres")), "city_name", "left") \
        .join(latest, "city_name", "left")
    cols = []
    for c in cm.columns:
        if c == "hospital_beds_per_lakh":
            cols.append(F.col("_beds").alias(c))
        elif c == "health_centres_per_lakh":
            cols.append(F.col("_centres").alias(c))
        elif c == "crude_death_rate":
            cols.append(F.coalesce(F.col("_rate"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def city_master_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The city dimension with refreshed health figures, written to
    ``city_master`` under ``out_dir`` (a new shared folder by default)."""
    return write_table(rebuild_city_master(Tables(spark, base_dir)),
                       f"{out_dir or run_dir(spark, 'cities')}/city_master")


def score_refresh(spark: SparkSession, base_dir: str, score_version: str = "v1.0",
                  out_dir: str | None = None) -> DataFrame:
    """How each city's scores and ranks move once its health figures are refreshed.

    The new scores go to ``city_scores`` under ``out_dir`` (a new shared folder by
    default), each city, persona and version once however often this runs.
    """
    out_dir = out_dir or run_dir(spark, "scores")
    t = Tables(spark, base_dir)
    old, new = (sc.rank_in_set(sc.score_all_cities(cities), ["persona"]) for cities in (t.city_master, rebuild_city_master(t)))
    new = new.select("city_id", "city_name", "persona", F.lit(score_version).alias("score_version"),
                     *config.SCORE_COLUMNS, "rank")
    insert_if_absent(spark, new, f"{out_dir}/city_scores", ["city_id", "persona", "score_version"], "city_id")
    old = old.select("city_id", "persona", F.col("healthcare_score").alias("old_healthcare"),
                     F.col("adjusted_life_score").alias("old_score"), F.col("rank").alias("old_rank"))
    return new.join(old, ["city_id", "persona"]).select(
        "city_id", "city_name", "persona", "score_version", "old_healthcare",
        F.col("healthcare_score").alias("new_healthcare"), "old_score", F.col("adjusted_life_score").alias("new_score"),
        "old_rank", F.col("rank").alias("new_rank"), (F.col("old_rank") - F.col("rank")).alias("rank_change"))


def provenance_report(spark: SparkSession, base_dir: str, compared: list[str] | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return fa.provenance_report(t.city_master, t.facilities, compared)


# ----------------------------------------------------------------- reports

def report_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every report file parsed into one clean row per data line.

    Written to ``reports`` under ``out_dir`` (a new shared folder by default).
    Files with an unexpected header line go to ``header_warnings`` beside it,
    and their number is logged.
    """
    out_dir = out_dir or run_dir(spark, "reports")
    odd = write_table(report_header_warnings(spark, base_dir), f"{out_dir}/header_warnings").count()
    if odd:
        log.warning("%d report files have an unexpected header line: %s/header_warnings", odd, out_dir)
    return write_table(rp.parse_reports(Tables(spark, base_dir).report_lines), f"{out_dir}/reports")


def report_header_warnings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.header_warnings(Tables(spark, base_dir).report_lines)


def control_totals(spark: SparkSession, base_dir: str,
                   expectations: list[tuple[str, int]] | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    parsed = rp.parse_reports(t.report_lines)
    return rp.control_totals(parsed, t.report_lines, expectations or config.CONTROL_TOTALS)


def report_vitals_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = Tables(spark, base_dir).report_lines
    return rp.report_vitals_summary(rp.parse_reports(lines), lines)


def disease_burden(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = Tables(spark, base_dir).report_lines
    return rp.disease_burden(rp.parse_reports(lines), lines)


def csv_skip_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.field_counts(Tables(spark, base_dir).report_lines)


def _report_by_city(t: Tables) -> DataFrame:
    rv = rp.report_vitals_summary(rp.parse_reports(t.report_lines), t.report_lines)
    dim = t.city_master.select(norm_key("city_name").alias("_k"), "city_name")
    return rv.join(dim, norm_key("city") == F.col("_k")).drop("_k")


def source_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report totals beside the annual file's for the same city and year."""
    t = Tables(spark, base_dir)
    rv = _report_by_city(t)
    h = health_table(t)
    j = rv.join(h, ["city_name", "year"])
    return j.select("file_path", "row_id", "city_name", "year",
                    h["total_births"].alias("annual_births"),
                    rv["total_births"].alias("report_births"),
                    (h["total_births"] - rv["total_births"]).alias("births_diff"),
                    h["total_deaths"].alias("annual_deaths"), rv["total_deaths"].alias("report_deaths"),
                    (h["total_deaths"] - rv["total_deaths"]).alias("deaths_diff"))


def patch_infant_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health rows with infant deaths taken from the matching report (the
    smallest file path among reports with an infant-death line)."""
    t = Tables(spark, base_dir)
    patch = he.reported_infant_deaths(rp.parse_reports(t.report_lines), t.report_lines, t.city_master).withColumnRenamed(
        "infant_deaths", "_patch")
    h = health_table(t).join(patch, ["city_name", "year"], "left")
    return h.select("row_id", "city_name", "year",
                    F.coalesce("_patch", "infant_deaths").alias("infant_deaths"),
                    F.col("_patch").isNotNull().alias("patched"))
