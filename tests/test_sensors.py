import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from helpers import city_rows
from metrolens.operators import sensors as se
from metrolens.plans.sensors import air_quality_upkeep
from metrolens.sources.day_table import merge_days, read_days
from metrolens.streaming.sensors import run_daily_stream

READ_SCHEMA = ("location_id long, sensor_id long, parameter string, value double, unit string, "
               "datetime_local string, fetched_at timestamp")
STATION_SCHEMA = "location_id long, station_name string, latitude double, longitude double, utc_offset string, provider string"


def stations(spark):
    # City i has the box lat 10+i..10.5+i, lon 70+i..70.5+i (see helpers).
    return spark.createDataFrame([
        (1, "S1", 11.0, 71.0, "+05:30", None),      # inside city 1
        (2, "S2", 11.5, 71.5, "+05:30", None),      # on city 1's corner: inclusive
        (3, "S3", 50.0, 50.0, "+05:45", None),      # in no box
        (4, "S4", 12.2, 72.2, "+06:00", "x"),       # city 2
    ], STATION_SCHEMA)


def ts(s):
    return dt.datetime.fromisoformat(s)


def readings(spark):
    return spark.createDataFrame([
        (1, 10, "PM2.5", 10.0, "u", "2024-12-31T02:00:00+05:30", ts("2024-12-30 21:00:00")),
        (1, 10, "PM2.5", 10.0, "u", "2024-12-31T02:00:00+05:30", ts("2024-12-30 21:00:00")),  # exact repeat
        (1, 10, " pm25 ", 20.0, "u", "2024-12-31T03:00:00+05:30", ts("2024-12-30 22:00:00")),
        (2, 11, "NO2", -5.0, "u", "2024-12-31T04:00:00+05:30", ts("2024-12-31 00:00:00")),
        (1, 12, "so2", 99.0, "u", "2024-12-31T04:00:00+05:30", ts("2024-12-31 00:00:00")),
        (1, 12, "pm10", float("nan"), "u", "2024-12-31T04:00:00+05:30", ts("2024-12-31 00:00:00")),
        (1, 12, "pm10", None, "u", "2024-12-31T04:00:00+05:30", ts("2024-12-31 00:00:00")),
        (3, 13, "pm10", 7.0, "u", "2024-12-31T04:00:00+05:45", ts("2024-12-31 00:00:00")),
        (4, 14, "PM10", 30.0, "u", "2024-10-02T23:00:00+06:00", ts("2024-10-02 17:00:00")),   # before the window
        (4, 14, "PM10", 40.0, "u", "2024-10-03T00:30:00+06:00", ts("2024-10-20 00:00:00")),   # late
        (4, 14, "PM10", 50.0, "u", "2024-10-03T01:30:00+06:00", ts("2024-10-06 17:59:59")),   # just in time
    ], READ_SCHEMA)


def test_station_boxes_are_inclusive(spark):
    got = sorted((r.location_id, r.city_name) for r in se.station_cities(stations(spark), city_rows(spark)).collect())
    assert got == [(1, "Mumbai"), (2, "Mumbai"), (4, "Bengaluru")]


def test_local_date_and_instant(spark):
    df = spark.createDataFrame([("2024-03-01T02:00:00+05:30",)], "datetime_local string")
    r = se.calendar_keys(df.withColumn("x", F.lit(1))).first()
    assert r.local_date == dt.date(2024, 3, 1) and r.month == 3 and r.year_month == "2024-03"
    assert r.utc_time == dt.datetime(2024, 2, 29, 20, 30)


def test_odd_labels_and_times(spark):
    # Made-up labels and times, some deliberately damaged.
    labels = {"pm25": "pm25", " PM2.5\t": "pm25", "pm10\ufeff": "pm10", "NO2": "no2", "pm 10": None, "o3": None, "": None, None: None}
    found = spark.createDataFrame([(x,) for x in labels], "raw string").select(se.canonical_pollutant(F.col("raw"))).collect()
    assert [r[0] for r in found] == list(labels.values())
    ends = {"2024-02-28T23:59:59+05:30": "2024-02-28 18:30:00", "2024-02-28T00:00:00-03:00": "2024-02-29 03:00:00",
            "1969-12-31T12:00:01Z": "1970-01-01 00:00:00", "2024-01-05T24:00:00+05:30": None, "2024-01-05T1:00:00+05:30": None,
            "2024-01-05T01:00:00": None, "2024-01-05": None, "2023-02-29T01:00:00Z": None, "": None, None: None}
    found = spark.createDataFrame([(x,) for x in ends], "text string").select(se.local_day_end(F.col("text")).cast("string")).collect()
    assert [r[0] for r in found] == list(ends.values())


def test_each_reading_is_parsed_once(spark):
    daily = se.sensor_daily_all(readings(spark), stations(spark), city_rows(spark))
    plan = daily._jdf.queryExecution().optimizedPlan().toString()
    # Once to check the date and once for the instant; a label is trimmed once before and once after repeats are removed.
    assert plan.count("gettimestamp(") == 2 and plan.count("regexp_replace(") == 2


def test_daily_batch(spark):
    out = {(r.city_name, r.measure_date): r for r in
           se.sensor_daily(readings(spark), stations(spark), city_rows(spark), dt.date(2024, 12, 31), 90).collect()}
    m = out[("Mumbai", dt.date(2024, 12, 31))]
    assert (m.pm25, m.pm10, m.no2) == (15.0, None, -5.0)
    b = out[("Bengaluru", dt.date(2024, 10, 3))]
    assert b.pm10 == 45.0
    assert ("Bengaluru", dt.date(2024, 10, 2)) not in out
    assert len(out) == 2


def test_lateness_rule(spark):
    out = {(r.city_name, r.measure_date): r for r in
           se.sensor_daily_all(readings(spark), stations(spark), city_rows(spark), lateness_days=3).collect()}
    assert out[("Bengaluru", dt.date(2024, 10, 3))].pm10 == 50.0
    assert out[("Bengaluru", dt.date(2024, 10, 2))].pm10 == 30.0


def test_stream_equals_batch_and_survives_restart(spark):
    src = tempfile.mkdtemp(prefix="readings-")
    work = tempfile.mkdtemp(prefix="stream-")
    rows = readings(spark)
    early = rows.where(F.col("fetched_at") < F.lit(ts("2024-10-10 00:00:00")))
    late = rows.where(F.col("fetched_at") >= F.lit(ts("2024-10-10 00:00:00")))
    early.coalesce(1).write.parquet(f"{src}/batch=1")
    args = (spark, f"{src}/*", rows.schema, stations(spark), city_rows(spark), f"{work}/out", f"{work}/ckpt", 3)
    run_daily_stream(*args)
    late.coalesce(1).write.parquet(f"{src}/batch=2")
    final = run_daily_stream(*args)
    batch = se.sensor_daily_all(rows, stations(spark), city_rows(spark), 3)
    key = ["city_name", "measure_date"]
    assert sorted(final.collect()) == sorted(batch.select(*key, "pm25", "pm10", "no2").collect())
    run_daily_stream(*args)
    daily = spark.read.parquet(f"{work}/out/daily")
    assert daily.count() == daily.select(*key).distinct().count()


def test_stream_keeps_readings_after_a_future_dated_one(spark):
    src = tempfile.mkdtemp(prefix="readings-")
    work = tempfile.mkdtemp(prefix="stream-")
    # Made-up readings; the first comes from a sensor with a wrong clock.
    rows = [(1, 7, "pm25", 10.0 * i, "u", f"{day}T10:00:00+05:30", ts(f"2024-01-0{i} 12:00:00"))
            for i, day in enumerate(["2099-01-01", "2024-01-02", "2024-01-03"], start=1)]
    args = (spark, f"{src}/*", spark.createDataFrame(rows, READ_SCHEMA).schema, stations(spark), city_rows(spark),
            f"{work}/out", f"{work}/ckpt", 3)
    for i, row in enumerate(rows):
        spark.createDataFrame([row], READ_SCHEMA).coalesce(1).write.parquet(f"{src}/batch={i}")
        final = run_daily_stream(*args)
    batch = se.sensor_daily_all(spark.createDataFrame(rows, READ_SCHEMA), stations(spark), city_rows(spark), 3)
    assert sorted(final.collect()) == sorted(batch.select("city_name", "measure_date", "pm25", "pm10", "no2").collect())
    assert final.count() == 3


def _day_end_micros(text):
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    end = dt.datetime.combine(t.date() + dt.timedelta(days=1), dt.time(0), tzinfo=t.tzinfo)
    return int(end.timestamp()) * 1_000_000


def test_local_day_end_matches_calendar_arithmetic(spark, sf001):
    odd = ["2024-03-10T00:00:00+05:30", "2024-03-10T23:59:59+05:30", "2024-12-31T23:30:00+05:45",
           "2024-01-01T00:00:00Z", "2023-12-31T22:00:00-03:00", "1969-12-31T23:00:00+01:00",
           "2024-02-29T05:00:00+06:00"]
    given = spark.read.parquet(os.path.join(sf001, "air_readings.parquet")).select("datetime_local").distinct()
    texts = given.unionByName(spark.createDataFrame([(t,) for t in odd], "datetime_local string"))
    rows = texts.select("datetime_local",
                        F.unix_micros(se.local_day_end(F.col("datetime_local"))).alias("m")).collect()
    assert len(rows) > len(odd)
    for r in rows:
        assert r.m == _day_end_micros(r.datetime_local), r


def test_upkeep_adds_each_load_once(spark):
    home, out = tempfile.mkdtemp(prefix="tables-"), tempfile.mkdtemp(prefix="upkeep-")
    stations(spark).write.parquet(f"{home}/stations.parquet")
    city_rows(spark).write.parquet(f"{home}/city_master.parquet")
    # Made-up readings: one of the second load is late for a day of the first.
    rows = [(1, 7, "pm25", 10.0, "u", "2024-01-01T10:00:00+05:30", ts("2024-01-01 12:00:00")),
            (1, 7, "pm25", 10.0, "u", "2024-01-01T10:00:00+05:30", ts("2024-01-01 12:00:00")),
            (4, 8, "no2", 5.0, "u", "2024-01-01T11:00:00+05:30", ts("2024-01-01 23:59:59")),
            (1, 7, "PM2.5", 40.0, "u", "2024-01-01T12:00:00+05:30", ts("2024-01-03 00:00:00")),
            (1, 7, "pm10", 3.0, "u", "2024-01-03T01:00:00+05:30", ts("2024-01-03 01:00:00")),
            (1, 7, "pm10", 3.0, "u", "not a time", ts("2024-01-03 01:00:00"))]
    first, third, day = dt.date(2024, 1, 1), dt.date(2024, 1, 3), dt.date(2024, 1, 1)

    def land(landed):
        spark.createDataFrame(landed, READ_SCHEMA).write.mode("append").parquet(f"{home}/air_readings.parquet")
        return sorted(tuple(r) for r in air_quality_upkeep(spark, home, f"{out}/a").collect())

    assert land(rows[:3]) == [("Bengaluru", day, None, None, 5.0, 1, 1, first, first), ("Mumbai", day, 10.0, None, None, 1, 1, first, first)]
    untouched = {f for f in os.listdir(f"{out}/a/days") if "2024" in f}
    full = [("Bengaluru", day, None, None, 5.0, 1, 1, first, first), ("Mumbai", day, 25.0, None, None, 2, 2, first, third),
            ("Mumbai", third, None, 3.0, None, 1, 1, third, third)]
    assert land(rows[3:]) == full
    assert untouched < {f for f in os.listdir(f"{out}/a/days") if "2024" in f}
    assert land([]) == full
    # All loads at once, in a new folder.
    assert sorted(tuple(r) for r in air_quality_upkeep(spark, home, f"{out}/b").collect()) == full


def test_a_load_repeated_after_a_failure_changes_nothing(spark):
    path = f"{tempfile.mkdtemp(prefix='days-')}/days"
    sums = "city_name string, measure_date date, load long, pm25_s double, pm25_n long"
    merge_days(spark.createDataFrame([("A", dt.date(2024, 1, 1), 1, 5.0, 1), ("A", dt.date(2024, 1, 2), 1, 7.0, 1)], sums), path)
    kept = os.listdir(f"{path}/measure_date=2024-01-02")
    again = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1, 5.0, 1), ("A", dt.date(2024, 1, 1), 2, 1.0, 2), ("B", dt.date(2024, 1, 1), 2, 9.0, 1)], sums)
    for _ in range(2):
        merge_days(again, path)
        got = sorted(tuple(r) for r in read_days(spark, path, again).select("city_name", "measure_date", "pm25_s", "pm25_n", "loads").collect())
        assert got == [("A", dt.date(2024, 1, 1), 6.0, 3, [1, 2]), ("A", dt.date(2024, 1, 2), 7.0, 1, [1]), ("B", dt.date(2024, 1, 1), 9.0, 1, [2])]
    # A date without new rows keeps its files.
    assert os.listdir(f"{path}/measure_date=2024-01-02") == kept


def test_malformed_times_are_reported_and_left_out(spark):
    rows = readings(spark).unionByName(spark.createDataFrame(
        [(1, 10, "pm25", 999.0, "u", text, ts("2024-12-31 01:00:00")) for text in ("", "2024-13-01T00:00:00+05:30", "junk")], READ_SCHEMA))
    for job in (se.sensor_daily, se.sensor_daily_all):
        assert sorted(job(rows, stations(spark), city_rows(spark)).collect()) == sorted(
            job(readings(spark), stations(spark), city_rows(spark)).collect())
    assert se.unreadable_times(rows).count() == 3
    keys = {r.datetime_local: r for r in se.calendar_keys(rows).collect()}
    assert keys["junk"].local_date is None and keys["junk"].utc_time is None
