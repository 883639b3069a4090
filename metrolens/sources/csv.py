"""Tolerant CSV reading.

Each line is split on the executors and named by its own file's header, so files
may order or choose their columns differently, and any number of them can be
read.  A leading byte-order mark and blanks around header names are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions import strip_ws
from metrolens.operators.reports import csv_cells
from metrolens.sources.text_files import read_lines


def file_headers(lines: DataFrame) -> DataFrame:
    """file_path and header (the stripped names) of every file in ``lines``."""
    return lines.filter("line_no = 1").select(
        "file_path", F.transform(csv_cells(strip_ws("text")), strip_ws).alias("header"))


def headed_cells(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``lines`` after their file's header, with cells: a map from column name to text.

    ``headers`` is that of `file_headers`, with any other columns; lines of files
    that it lacks are left out, and so are blank lines.  A blank cell and one that
    a short line lacks are null.  Cells past the header are dropped.  Of columns
    with the same name, the first counts.  A cell can't hold a line break.
    """
    cells = lines.filter("line_no > 1").filter(strip_ws("text") != "").withColumn("all", csv_cells(F.col("text")))
    names = F.array_distinct("header")
    values = F.transform(names, lambda name: F.nullif(F.get("all", F.array_position("header", name).cast("int") - 1), F.lit("")))
    return cells.join(headers, "file_path").withColumn("cells", F.map_from_arrays(names, values)).drop("all", "text", "header")


def read_csv_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files below ``folder`` as strings, with a ``source_file`` column.
    A column that a file lacks is null in its rows."""
    lines = read_lines(spark, folder)
    headers = file_headers(lines)
    # One row for each different column name, by its place.
    names = headers.select(F.posexplode("header")).filter("col != ''").groupBy("col").agg(F.min("pos").alias("pos")).orderBy("pos", "col")
    return headed_cells(lines, headers).select(
        F.col("file_path").alias("source_file"), *(F.try_element_at("cells", F.lit(r.col)).alias(r.col) for r in names.collect()))
