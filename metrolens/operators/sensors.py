"""Air-quality readings: station-to-city assignment, label and calendar
cleaning, and daily pollutant means.

Readings are the largest table and one station may carry a large share of
them.  The daily job therefore filters on the raw local-time text (pushed
into the Parquet scan), removes exact repeats with a shuffle keyed on the
whole row (a hot station spreads over all partitions), pre-aggregates sums
and counts per station, day and pollutant, and only then joins the small
per-station result to cities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import strip_ws

LOCAL_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def canonical_pollutant(raw: Column) -> Column:
    """pm25 / pm2.5 -> pm25, pm10, no2 (after trimming and lowercasing);
    null for any other name.  Only a name that isn't listed as it stands gets
    trimmed, as that takes longer than the lookup."""
    names = F.create_map(*(F.lit(x) for pair in config.POLLUTANT_ALIASES.items() for x in pair))
    return F.coalesce(F.try_element_at(names, raw), F.try_element_at(names, F.lower(strip_ws(raw))))


def local_date(ts_text: Column) -> Column:
    """The local calendar date: the first ten characters of the offset
    timestamp text (not the UTC date); null if they are no date."""
    return F.try_to_date(F.substring(ts_text, 1, 10), "yyyy-MM-dd")


def utc_instant(ts_text: Column) -> Column:
    """The instant an offset timestamp text denotes; null if it doesn't parse."""
    return F.try_to_timestamp(ts_text, F.lit(LOCAL_TS_FORMAT))


_MICROS_PER_DAY = 86_400_000_000


def local_day_end(ts_text: Column) -> Column:
    """Local midnight after the reading, as an instant, using the reading's
    own offset: the instant less the time of day in the text, plus a day.

    The text is parsed once; filters work out each part as often as it is named.
    """
    def part(start: int) -> Column:
        return F.substring(ts_text, start, 2).try_cast("long")

    time_of_day = part(12) * F.lit(3600) + part(15) * F.lit(60) + part(18)
    return F.timestamp_micros(F.unix_micros(utc_instant(ts_text)) + F.lit(_MICROS_PER_DAY) - time_of_day * F.lit(1_000_000))


def calendar_keys(readings: DataFrame) -> DataFrame:
    d = readings.select("datetime_local").distinct()
    return d.select("datetime_local", local_date(F.col("datetime_local")).alias("local_date"),
                    F.substring("datetime_local", 1, 7).alias("year_month"),
                    F.month(local_date(F.col("datetime_local"))).cast("int").alias("month"),
                    utc_instant(F.col("datetime_local")).alias("utc_time"))


def standardise_labels(readings: DataFrame) -> DataFrame:
    return readings.groupBy("parameter").agg(F.count(F.lit(1)).alias("n")).select(
        "parameter", canonical_pollutant(F.col("parameter")).alias("canonical"), "n")


def station_cities(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Every station paired with each city whose bounding box contains it
    (bounds inclusive).

    A range join made an equi-join: each city box is listed under every
    one-degree cell it touches, a station under its own cell, and the join on the
    cell is followed by the exact box test.  So a station meets only the boxes
    near it.
    """
    def cell(column: str) -> Column:
        return F.floor(column).cast("int")

    boxes = cities.select("city_name", "min_lat", "max_lat", "min_lon", "max_lon").filter(
        "min_lat <= max_lat AND min_lon <= max_lon").withColumn(
        "lat_cell", F.explode(F.sequence(cell("min_lat"), cell("max_lat")))).withColumn(
        "lon_cell", F.explode(F.sequence(cell("min_lon"), cell("max_lon"))))
    st = stations.select("location_id", "latitude", "longitude", cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell"))
    j = st.join(boxes, ["lat_cell", "lon_cell"])
    inside = (F.col("latitude").between(F.col("min_lat"), F.col("max_lat"))
              & F.col("longitude").between(F.col("min_lon"), F.col("max_lon")))
    return j.where(inside).select("location_id", "city_name")


def date_window_filter(readings: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Readings whose local date lies in (as_of - days, as_of].

    Written as range predicates on the raw text so that the Parquet scan
    skips row groups; the exact date test follows.
    """
    first = as_of - dt.timedelta(days=days - 1)
    after = as_of + dt.timedelta(days=1)
    raw = F.col("datetime_local")
    d = local_date(raw)
    return readings.where((raw >= F.lit(first.isoformat())) & (raw < F.lit(after.isoformat()))
                          & (d >= F.lit(first)) & (d <= F.lit(as_of)))


def unreadable_times(readings: DataFrame) -> DataFrame:
    """Readings whose local time text has no calendar date or denotes no instant."""
    time = F.col("datetime_local")
    return readings.where(local_date(time).isNull() | utc_instant(time).isNull())


def clean_readings(readings: DataFrame) -> DataFrame:
    """Canonical pollutant, non-null and non-NaN value, a local date, exact repeats once."""
    kept = readings.where(canonical_pollutant(F.col("parameter")).isNotNull()
                          & F.col("value").isNotNull() & ~F.isnan("value") & local_date(F.col("datetime_local")).isNotNull())
    cols = ["location_id", "sensor_id", "parameter", "value", "unit", "datetime_local", "fetched_at"]
    return kept.select(*cols).dropDuplicates(cols)


def station_day_sums(readings: DataFrame, *others: str) -> DataFrame:
    """Sum and count of values per station, local date, pollutant and ``others``.

    The readings are clean, so a cast reads their dates; it is faster than the
    strict check of `local_date`.
    """
    return (readings.groupBy("location_id", F.substring("datetime_local", 1, 10).try_cast("date").alias("measure_date"),
                             canonical_pollutant(F.col("parameter")).alias("pollutant"), *others)
            .agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n")))


def city_day_sums(sums: DataFrame, assignment: DataFrame, *others: str) -> DataFrame:
    """Sum and count per city, day and ``others``, as columns ``<pollutant>_s`` and ``<pollutant>_n``."""
    hits = {p: F.col("pollutant") == p for p in config.POLLUTANTS}
    return sums.join(assignment, "location_id").groupBy("city_name", "measure_date", *others).agg(
        *(F.sum(F.when(hit, F.col("s"))).alias(f"{p}_s") for p, hit in hits.items()),
        *(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias(f"{p}_n") for p, hit in hits.items()))


def pollutant_means() -> list[Column]:
    """The mean of each pollutant from its sum and count; null without a reading."""
    return [F.when(F.col(f"{p}_n") > 0, F.col(f"{p}_s") / F.col(f"{p}_n")).alias(p) for p in config.POLLUTANTS]


def city_daily_means(sums: DataFrame, assignment: DataFrame) -> DataFrame:
    """Daily mean per city and pollutant from station sums (null when the
    city has no reading of that pollutant that day)."""
    return city_day_sums(sums, assignment).select("city_name", "measure_date", *pollutant_means())


def sensor_daily(readings: DataFrame, stations: DataFrame, cities: DataFrame,
                 as_of: dt.date = dt.date(2024, 12, 31), days: int = 90) -> DataFrame:
    """Daily mean PM2.5, PM10 and NO2 per city and local date over the
    ``days`` days up to ``as_of``."""
    windowed = date_window_filter(readings, as_of, days)
    sums = station_day_sums(clean_readings(windowed))
    return city_daily_means(sums, station_cities(stations, cities)).select(
        "city_name", "measure_date", *config.POLLUTANTS)


def counted_within_lateness(readings: DataFrame, lateness_days: int) -> DataFrame:
    """Readings fetched no later than the end of their local day plus the
    lateness limit."""
    limit = local_day_end(F.col("datetime_local")) + F.make_interval(days=F.lit(lateness_days))
    return readings.where(F.col("fetched_at") <= limit)


def sensor_daily_all(readings: DataFrame, stations: DataFrame, cities: DataFrame,
                     lateness_days: int = 3) -> DataFrame:
    """Batch twin of the streaming daily table: all dates, late readings
    beyond the limit excluded."""
    counted = counted_within_lateness(clean_readings(readings), lateness_days)
    sums = station_day_sums(counted)
    return city_daily_means(sums, station_cities(stations, cities)).select(
        "city_name", "measure_date", *config.POLLUTANTS)


def monthly_air_quality(daily: DataFrame, months: DataFrame) -> DataFrame:
    """Monthly mean of the daily pollutant means per city, day count, and the
    stored monthly AQI of the same city and month."""
    m = daily.withColumn("year_month", F.date_format("measure_date", "yyyy-MM"))
    agg = m.groupBy("city_name", "year_month").agg(
        *[F.avg(p).alias(p) for p in config.POLLUTANTS], F.count(F.lit(1)).alias("days"))
    aqi = months.select("city_name", "year_month", "avg_aqi")
    return agg.join(aqi, ["city_name", "year_month"], "left").select(
        "city_name", "year_month", *config.POLLUTANTS, "days", "avg_aqi")
