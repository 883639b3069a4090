"""Daily pollutant means maintained as reading files land.

A reading counts only when it was fetched no later than the end of its
local day plus a lateness limit; that rule is per row, so the result does
not depend on how files are grouped into micro-batches.  Exact repeats are
removed by streaming de-duplication whose state expires with a watermark on
the fetch time.  The fetch time comes from the collector, not from a sensor's
own clock, so one reading dated in the future cannot make later ones look
late.  Files may land up to the watermark delay (lateness plus two days) out
of fetch order.

Nothing but that state is kept in the stream.  Each micro-batch adds its sums
to the stored days it touches, under its own number, so a batch replayed after a
failure or a restart adds nothing twice.  Finished days, whose every reading's
closing instant lies before the newest fetch, are appended to the daily table once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens.operators import sensors as se
from metrolens.sources.day_table import KEYS, merge_days, read_days
from metrolens.sources.sinks import remove_own_folder, table_exists, write_table

READING_COLUMNS = ["location_id", "sensor_id", "parameter", "value", "unit", "datetime_local", "fetched_at"]


def counted_readings(stream: DataFrame, lateness_days: int) -> DataFrame:
    """Streaming plan: clean, lateness rule and de-duplication."""
    rows = stream.select(*READING_COLUMNS).where(
        se.canonical_pollutant(F.col("parameter")).isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
        & se.local_date(F.col("datetime_local")).isNotNull())
    close_at = se.local_day_end(F.col("datetime_local")) + F.make_interval(days=F.lit(lateness_days))
    rows = rows.withColumn("close_at", close_at).where(F.col("fetched_at") <= F.col("close_at"))
    return rows.withWatermark("fetched_at", f"{lateness_days + 2} days").dropDuplicates(READING_COLUMNS)


def run_daily_stream(spark: SparkSession, source: str, schema: StructType, stations: DataFrame,
                     cities: DataFrame, out_dir: str, checkpoint: str, lateness_days: int = 3,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every reading file at ``source`` that has landed (an
    ``availableNow`` trigger) and return the daily table snapshot.

    ``out_dir/days`` holds the sums of all days so far; ``out_dir/daily``
    receives finished days once each.  Rerunning with the same ``checkpoint``
    resumes where the last run stopped.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = counted_readings(reader.parquet(source), lateness_days)
    assignment = se.station_cities(stations, cities)
    days_path, daily_path = f"{out_dir}/days", f"{out_dir}/daily"

    def day_sums(batch: DataFrame, batch_id: int) -> DataFrame:
        times = batch.join(assignment, "location_id").groupBy("city_name", se.local_date(F.col("datetime_local")).alias("measure_date")).agg(
            F.max("close_at").alias("close_at"), F.max("fetched_at").alias("newest_fetch"))
        sums = se.city_day_sums(se.station_day_sums(batch), assignment)
        return sums.join(times, ["city_name", "measure_date"]).withColumn("load", F.lit(batch_id).cast("long"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stage = f"{out_dir}/stage-{uuid.uuid4().hex}"
        fresh = write_table(day_sums(write_table(batch, f"{stage}/readings"), batch_id), f"{stage}/sums")
        merge_days(fresh, days_path)
        newest = fresh.agg(F.max("newest_fetch")).first()[0]
        finished = read_days(session, days_path, fresh).where(F.col("close_at") < F.lit(newest))
        if table_exists(session, daily_path):
            # Days finish in order, but for the cities' different clocks.
            daily = session.read.parquet(daily_path)
            last = daily.agg(F.max("measure_date")).first()[0]
            if last:
                recent = F.col("measure_date") >= F.lit(last - dt.timedelta(days=lateness_days + 2))
                finished = finished.where(recent).join(daily.where(recent).select(*KEYS), KEYS, "left_anti")
        finished.select(*KEYS, *se.pollutant_means()).write.mode("append").parquet(daily_path)
        remove_own_folder(session, stage)

    query = (rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    like = day_sums(spark.createDataFrame([], schema).withColumn("close_at", F.col("fetched_at")), 0)
    return read_days(spark, days_path, like).select(*KEYS, *se.pollutant_means())
