"""Streaming jobs over a folder of landed tables.  Each call keeps its
progress and outputs in a fresh folder under the shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from metrolens.session import job_dir
from metrolens.sources.tables import Tables
from metrolens.streaming.recommendations import run_recommendation_stream
from metrolens.streaming.sensors import run_daily_stream


def stream_sensor_daily(spark: SparkSession, base_dir: str, lateness_days: int = 3) -> DataFrame:
    """Daily pollutant means from the landed readings read as a stream."""
    t = Tables(spark, base_dir)
    run = job_dir(spark, "streams", "sensor_daily", uuid.uuid4().hex)
    source = os.path.join(base_dir, "air_readings.parque[t]")
    return run_daily_stream(spark, source, t.air_readings.schema, t.stations, t.city_master,
                            f"{run}/out", f"{run}/checkpoint", lateness_days)


def stream_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparison requests read as a stream, each result logged once."""
    t = Tables(spark, base_dir)
    run = job_dir(spark, "streams", "recommendations", uuid.uuid4().hex)
    source = os.path.join(base_dir, "compare_requests.parque[t]")
    return run_recommendation_stream(spark, source, t.compare_requests.schema, t.city_master,
                                     f"{run}/out", f"{run}/checkpoint")
