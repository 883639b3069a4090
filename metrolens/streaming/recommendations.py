"""Comparison requests scored as they arrive, each result logged once.

Requests are independent of each other (every request is scaled within its
own city set), so each micro-batch is scored on its own with the batch job's
plan.  The logs are partitioned by ranges of request ids.  A micro-batch looks
its own ranges up there and leaves out what is logged, so neither a request
that arrives again nor a replay after a restart adds anything twice.  The
stream itself keeps no state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens import config
from metrolens.operators import requests as rq
from metrolens.operators import scoring as sc
from metrolens.plans.scoring import check_requests, score_requests
from metrolens.sources.sinks import remove_own_folder, table_exists, write_table


# Requests that share a partition of the logs.
ID_RANGE = 100_000


def winners_with_drivers(checked: DataFrame) -> DataFrame:
    """Winner, its rounded composite and its top and bottom drivers per
    valid request."""
    scored = score_requests(checked)
    top = sc.drivers(scored.where((F.col("rank") == 1) & F.col("adjusted_life_score").isNotNull()))
    return top.select("request_id", F.col("city_name").alias("winner"), "adjusted_life_score",
                      "top_driver", "bottom_driver")


def _not_logged(batch: DataFrame, logs: list[str]) -> DataFrame:
    """The batch's requests whose id is in none of the logs, each id once."""
    session = batch.sparkSession
    batch = batch.dropDuplicates(["request_id"]).withColumn("id_range", F.floor(F.col("request_id") / ID_RANGE))
    ranges = [r[0] for r in batch.select("id_range").distinct().collect()]
    for path in logs:
        if table_exists(session, path):
            logged = session.read.parquet(path).where(F.col("id_range").isin(ranges)).select("request_id")
            batch = batch.join(logged, "request_id", "left_anti")
    return batch.drop("id_range")


def _append(df: DataFrame, path: str) -> None:
    df.withColumn("id_range", F.floor(F.col("request_id") / ID_RANGE)).write.mode("append").partitionBy("id_range").parquet(path)


def run_recommendation_stream(spark: SparkSession, source: str, schema: StructType, cities: DataFrame,
                              out_dir: str, checkpoint: str, max_cities: int = config.MAX_COMPARED,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every landed request file and return the result log."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    log_path, reject_path = f"{out_dir}/log", f"{out_dir}/rejected"

    def publish(batch: DataFrame, batch_id: int) -> None:
        stage = f"{out_dir}/stage-{uuid.uuid4().hex}"
        arrived = write_table(_not_logged(batch, [log_path, reject_path]), f"{stage}/arrived")
        checked = write_table(check_requests(arrived, cities, max_cities), f"{stage}/checked")
        _append(winners_with_drivers(checked), log_path)
        _append(rq.rejected_requests(checked), reject_path)
        remove_own_folder(batch.sparkSession, stage)

    query = (stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(log_path).drop("id_range")
