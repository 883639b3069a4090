"""Folders of text files as one table of numbered lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.session import run_dir
from metrolens.sources.sinks import write_table


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``: file_path (relative to the
    folder), line_no (from 1) and text.

    A file is read as UTF-8, or as Latin-1 if any of its lines isn't valid
    UTF-8.  A byte-order mark stays in the first line.  A file without lines
    gives no rows.

    Spark may split a file into blocks.  A line's number is its place in its
    block plus the lines of the blocks before.  The executors do all of this, so
    neither the number of files nor the size of one is limited.
    """
    read = spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value")
    # Stored once, so that the places in a block are the same in both uses.
    landed = write_table(read, run_dir(spark, "landed-lines"))
    blocks = landed.groupBy("file", "block").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"), F.bool_and(F.is_valid_utf8("value")).alias("valid"))
    blocks = blocks.select(
        "file", "block", F.expr("first - 1 - sum(lines) OVER (PARTITION BY file ORDER BY block) + lines").alias("shift"),
        F.expr("bool_and(valid) OVER (PARTITION BY file)").alias("utf8"))
    # Spark's paths are encoded like web addresses and start with the store's name.
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    root = re.sub(r"^[A-Za-z0-9+.-]+:(//[^/]*)?", "", folder).strip("/") + "/"
    text = F.when(F.col("utf8"), F.col("value")).otherwise(F.decode(F.col("value").cast("binary"), "ISO-8859-1"))
    return landed.join(blocks, ["file", "block"]).select(
        F.substring(path, F.instr(path, root) + len(root), F.length(path)).alias("file_path"),
        (F.col("at") - F.col("shift")).cast("int").alias("line_no"), text.alias("text"))
