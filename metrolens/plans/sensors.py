"""Air-quality jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens import config
from metrolens.operators import sensors as se
from metrolens.session import run_dir
from metrolens.sources.day_table import merge_days, read_days
from metrolens.sources.sinks import table_exists, write_table
from metrolens.sources.tables import Tables

# DuckDB check of station_city_assign.
STATION_CITY_ASSIGN_SQL = """
SELECT s.location_id, c.city_name FROM stations s JOIN city_master c
  ON s.latitude BETWEEN c.min_lat AND c.max_lat AND s.longitude BETWEEN c.min_lon AND c.max_lon
"""

# DuckDB check of sensor_daily_batch (as of 2024-12-31, 90 days).
SENSOR_DAILY_BATCH_SQL = """
WITH r AS (
  SELECT DISTINCT location_id, sensor_id, parameter, value, unit, datetime_local, fetched_at
  FROM air_readings
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND lower(trim(parameter)) IN ('pm25', 'pm2.5', 'pm10', 'no2')
), k AS (
  SELECT location_id, CAST(substr(datetime_local, 1, 10) AS DATE) AS measure_date, value,
         CASE lower(trim(parameter)) WHEN 'pm2.5' THEN 'pm25' ELSE lower(trim(parameter)) END AS p
  FROM r
), a AS (
  SELECT s.location_id, c.city_name FROM stations s JOIN city_master c
    ON s.latitude BETWEEN c.min_lat AND c.max_lat AND s.longitude BETWEEN c.min_lon AND c.max_lon
)
SELECT a.city_name, k.measure_date,
       avg(value) FILTER (WHERE p = 'pm25') AS pm25, avg(value) FILTER (WHERE p = 'pm10') AS pm10,
       avg(value) FILTER (WHERE p = 'no2') AS no2
FROM k JOIN a USING (location_id)
WHERE k.measure_date > DATE '2024-12-31' - INTERVAL 90 DAY AND k.measure_date <= DATE '2024-12-31'
GROUP BY ALL
"""

# DuckDB check of sensor_daily_all (and the final rows of stream_sensor_daily):
# all dates, a reading counted only when fetched by its local day's end plus
# three days.
SENSOR_DAILY_ALL_SQL = """
WITH r AS (
  SELECT DISTINCT location_id, sensor_id, parameter, value, unit, datetime_local, fetched_at
  FROM air_readings
  WHERE value IS NOT NULL AND NOT isnan(value)
    AND lower(trim(parameter)) IN ('pm25', 'pm2.5', 'pm10', 'no2')
), k AS (
  SELECT location_id, CAST(left(datetime_local, 10) AS DATE) AS measure_date, value,
         CASE lower(trim(parameter)) WHEN 'pm2.5' THEN 'pm25' ELSE lower(trim(parameter)) END AS p
  FROM r
  WHERE timezone('UTC', fetched_at) <= timezone('UTC', CAST(
          strftime(CAST(left(datetime_local, 10) AS DATE) + 1, '%Y-%m-%d') || 'T00:00:00'
          || CASE WHEN regexp_matches(datetime_local, '[+-][0-9]{2}:[0-9]{2}$') THEN right(datetime_local, 6)
                  ELSE '+00:00' END AS TIMESTAMPTZ)) + INTERVAL 3 DAY
), a AS (
  SELECT s.location_id, c.city_name FROM stations s JOIN city_master c
    ON s.latitude BETWEEN c.min_lat AND c.max_lat AND s.longitude BETWEEN c.min_lon AND c.max_lon
)
SELECT a.city_name, k.measure_date,
       avg(value) FILTER (WHERE p = 'pm25') AS pm25, avg(value) FILTER (WHERE p = 'pm10') AS pm10,
       avg(value) FILTER (WHERE p = 'no2') AS no2
FROM k JOIN a USING (location_id)
GROUP BY ALL
"""

# DuckDB check of air_quality_monthly.
AIR_QUALITY_MONTHLY_SQL = f"""
WITH d AS ({SENSOR_DAILY_ALL_SQL}), m AS (
  SELECT city_name, strftime(measure_date, '%Y-%m') AS year_month, avg(pm25) AS pm25, avg(pm10) AS pm10,
         avg(no2) AS no2, count(*) AS days
  FROM d GROUP BY ALL
)
SELECT m.city_name, m.year_month, m.pm25, m.pm10, m.no2, m.days, c.avg_aqi
FROM m LEFT JOIN city_months c ON c.city_name = m.city_name AND c.year_month = m.year_month
"""

# DuckDB check of calendar_keys.
CALENDAR_KEYS_SQL = """
SELECT DISTINCT datetime_local, CAST(left(datetime_local, 10) AS DATE) AS local_date,
       left(datetime_local, 7) AS year_month, CAST(substr(datetime_local, 6, 2) AS INTEGER) AS month,
       timezone('UTC', CAST(datetime_local AS TIMESTAMPTZ)) AS utc_time
FROM air_readings
"""

# DuckDB check of standardise_labels.
STANDARDISE_LABELS_SQL = """
SELECT parameter,
       CASE lower(trim(parameter)) WHEN 'pm25' THEN 'pm25' WHEN 'pm2.5' THEN 'pm25' WHEN 'pm10' THEN 'pm10'
            WHEN 'no2' THEN 'no2' END AS canonical, count(*) AS n
FROM air_readings GROUP BY parameter
"""



def station_city_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return se.station_cities(t.stations, t.city_master)


def sensor_daily_batch(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 12, 31),
                       days: int = 90, out_dir: str | None = None) -> DataFrame:
    """Daily city pollutant means over the last ``days`` days up to ``as_of``,
    written to ``air_quality_daily`` under ``out_dir`` (a new shared folder by
    default)."""
    t = Tables(spark, base_dir)
    daily = se.sensor_daily(t.air_readings, t.stations, t.city_master, as_of, days)
    return write_table(daily, f"{out_dir or run_dir(spark, 'sensors')}/air_quality_daily")


def sensor_daily_all(spark: SparkSession, base_dir: str, lateness_days: int = 3) -> DataFrame:
    """All dates, readings beyond the lateness limit excluded (the batch twin
    of the streaming job)."""
    t = Tables(spark, base_dir)
    return se.sensor_daily_all(t.air_readings, t.stations, t.city_master, lateness_days)


def air_quality_monthly(spark: SparkSession, base_dir: str, lateness_days: int = 3) -> DataFrame:
    t = Tables(spark, base_dir)
    daily = se.sensor_daily_all(t.air_readings, t.stations, t.city_master, lateness_days)
    return se.monthly_air_quality(daily, t.city_months)


def standardise_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.standardise_labels(Tables(spark, base_dir).air_readings)


def calendar_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.calendar_keys(Tables(spark, base_dir).air_readings)


def unreadable_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return se.unreadable_times(Tables(spark, base_dir).air_readings)


def air_quality_upkeep(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the stored daily air quality table up to date and return it.

    A load is all readings fetched on one UTC date.  Loads come oldest first, so
    only readings after the newest load in ``<out_dir>/loads`` are read (all of
    them for a new folder, the default).  Loads that wait together are added in
    one go, each under its own date.  ``<out_dir>/days`` keeps sums and counts, and
    only dates with new readings are rewritten.
    """
    out_dir = out_dir or run_dir(spark, "air-quality")
    t = Tables(spark, base_dir)
    readings = t.air_readings
    done = f"{out_dir}/loads"
    newest = spark.read.parquet(done).agg(F.max("load")).first()[0] if table_exists(spark, done) else None
    if newest:
        readings = readings.where(F.col("fetched_at") >= F.lit(dt.datetime.combine(newest + dt.timedelta(days=1), dt.time())))
    counted = se.clean_readings(readings).withColumn("load", F.to_date("fetched_at"))
    fresh = write_table(se.city_day_sums(se.station_day_sums(counted, "load"), se.station_cities(t.stations, t.city_master), "load"),
                        run_dir(spark, "air-quality-load"))
    merge_days(fresh, f"{out_dir}/days")
    readings.select(F.to_date("fetched_at").alias("load")).distinct().write.mode("append").parquet(done)
    counts = [F.col(f"{p}_n") for p in config.POLLUTANTS]
    return read_days(spark, f"{out_dir}/days", fresh).select(
        "city_name", "measure_date", *se.pollutant_means(), sum(counts[1:], counts[0]).alias("readings"),
        F.size("loads").cast("long").alias("loads"), F.array_min("loads").alias("first_load"), F.array_max("loads").alias("last_load"))
