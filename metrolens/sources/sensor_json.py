"""Landed sensor API responses (nested JSON) flattened to one reading per
row.

Each landed document holds one location with its sensors and each
sensor's hourly results.  Flattening is two ``explode`` steps on the
document's own arrays; no join and no shuffle is needed, and a document
never has to fit anywhere but its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType, StructField, StructType)

HOUR = StructType([
    StructField("value", DoubleType()),
    StructField("period", StructType([StructField("datetimeFrom", StructType([
        StructField("local", StringType())]))])),
])
SENSOR = StructType([
    StructField("id", LongType()),
    StructField("parameter", StructType([StructField("name", StringType())])),
    StructField("hours", StructType([StructField("results", ArrayType(HOUR))])),
])
LOCATION_DOC = StructType([
    StructField("location", StructType([
        StructField("id", LongType()), StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType())])),
    StructField("sensors", StructType([StructField("results", ArrayType(SENSOR))])),
])


def read_sensor_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed documents read with a declared schema (no inference pass)."""
    return spark.read.schema(LOCATION_DOC).json(path)


def flatten_sensor_json(docs: DataFrame) -> DataFrame:
    """One row per hourly reading: location, sensor, raw parameter name,
    value and local time text."""
    sensors = docs.select(F.col("location.id").alias("location_id"),
                          F.explode_outer("sensors.results").alias("s"))
    hours = sensors.select("location_id", F.col("s.id").alias("sensor_id"),
                           F.col("s.parameter.name").alias("parameter"),
                           F.explode("s.hours.results").alias("h"))
    return hours.select("location_id", "sensor_id", "parameter", F.col("h.value").alias("value"),
                        F.col("h.period.datetimeFrom.local").alias("datetime_local"))
