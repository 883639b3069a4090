"""Idempotent writes: insert-if-absent appends and load audits.

Parquet has no MERGE, so an idempotent load is an anti-join against the
stored keys followed by an append.  It is safe for one writer per target at
a time.  Within a batch the first row per key wins; the choice is a grouped
``min_by`` on the order column, which combines partially on the map side,
so one key repeated many times never gathers its rows into one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col``."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*df.columns)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and return
    the stored rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def insert_if_absent(spark: SparkSession, batch: DataFrame, target: str, keys: list[str],
                     order_col: str, columns: list[str] | None = None) -> tuple[int, int, int]:
    """Append rows of ``batch`` whose key is not yet stored at ``target``.

    The batch is worked out once, into a staging folder beside the target:
    its first row per key.  The new rows are then appended from there, with
    ``columns`` only if given, in ranges of the keys.  Of the target, only the key
    columns are read, and of those only the row groups whose keys overlap the
    batch's.  Returns (source rows, inserted rows, total rows after the load).
    """
    columns = columns or batch.columns
    others = [c for c in columns if c not in keys]
    staging = f"{target.rstrip('/')}_staging_{uuid.uuid4().hex}"
    staged = write_table(batch.groupBy(*keys).agg(
        F.min_by(F.struct(*others), F.col(order_col)).alias("_row"), F.count(F.lit(1)).alias("_rows")), staging)
    source = staged.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    exists = table_exists(spark, target)
    fresh = staged
    before = 0
    if exists:
        stored = spark.read.parquet(target)
        before = stored.count()
        fresh = staged.join(overlapping(stored, staged, keys).select(*keys), keys, "left_anti")
    fresh = fresh.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in columns])
    if exists:
        fresh = fresh.select(*[F.col(c).cast(stored.schema[c].dataType) for c in columns])
    if not exists or not fresh.isEmpty():
        fresh.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("append").parquet(target)
    remove_own_folder(spark, staging)
    total = spark.read.parquet(target).count()
    return source, total - before, total


def overlapping(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose keys lie between the batch's smallest and largest, a
    filter that Spark checks against the statistics of each row group."""
    ends = batch.agg(*(end(k) for k in keys for end in (F.min, F.max))).first()
    for i, k in enumerate(keys):
        if ends[2 * i] is not None:
            stored = stored.where(F.col(k).between(F.lit(ends[2 * i]), F.lit(ends[2 * i + 1])))
    return stored
