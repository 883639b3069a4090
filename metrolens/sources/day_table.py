"""A stored table of daily sums per city that grows load by load.

The table is partitioned by date.  A load rewrites only the dates it has rows
for.  Each row names the loads that it holds, so a load that is repeated after
a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.sources.sinks import table_exists

KEYS = ["city_name", "measure_date"]


def read_days(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored days; none if the table doesn't exist.  ``like`` is a load in the form of `merge_days`."""
    schema = _as_rows(like).schema
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _as_rows(fresh: DataFrame) -> DataFrame:
    return fresh.withColumn("loads", F.array("load")).drop("load")


def merge_days(fresh: DataFrame, path: str) -> None:
    """Add ``fresh`` to the stored days.

    ``fresh`` has city_name, measure_date, load (the load's name) and numbers to
    add up; columns of times keep their latest.  It is used more than once, so
    store it first.
    """
    spark = fresh.sparkSession
    # At most as many dates as the calendar has.
    dates = [r[0] for r in fresh.select("measure_date").distinct().collect()]
    if not dates:
        return
    stored = read_days(spark, path, fresh).where(F.col("measure_date").isin(dates))
    known = stored.select(*KEYS, F.explode("loads").alias("load"))
    rows = stored.unionByName(_as_rows(fresh.join(known, [*KEYS, "load"], "left_anti")))
    numbers = [c for c in rows.columns if c not in (*KEYS, "loads")]
    merged = rows.groupBy(*KEYS).agg(
        *((F.max if rows.schema[c].dataType.typeName().startswith("timestamp") else F.sum)(c).alias(c) for c in numbers),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("loads")))).alias("loads"))
    merged.repartition("measure_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "measure_date").parquet(path)
