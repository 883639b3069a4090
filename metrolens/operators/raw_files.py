"""Raw municipal files told apart by their content: yearly births and deaths in
five layouts, and departmental reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import strip_ws, trunc_long
from metrolens.operators.health import COUNT_COLUMNS, RATE_COLUMNS
from metrolens.operators.reports import csv_cells


def report_files(lines: DataFrame) -> DataFrame:
    """file_path of every departmental report: its fourth line names the report's columns."""
    cells = F.transform(csv_cells(F.col("text")), lambda c: F.lower(strip_ws(c)))
    names = F.slice(cells, 2, len(config.REPORT_HEADER_NAMES))
    return lines.filter(F.col("line_no") == config.REPORT_HEADER_LINE).filter(
        names == F.array(*map(F.lit, config.REPORT_HEADER_NAMES))).select("file_path")


def file_layouts(headers: DataFrame) -> DataFrame:
    """``headers`` (file_path, header) with the layout of each file and the columns it lacks.

    The layout is the one that lacks the fewest columns, and of those the one
    with the most.  A file has it only if ``missing`` is empty.
    """
    options = F.array(*(F.struct(F.size(gap).alias("n"), F.lit(-len(columns)).alias("size"), F.lit(layout).alias("layout"), gap.alias("missing"))
                        for layout, columns in config.LAYOUT_COLUMNS.items()
                        for gap in [F.array_except(F.array(*map(F.lit, columns)), F.transform("header", F.lower))]))
    return headers.withColumn("best", F.array_min(options)).select("*", "best.layout", "best.missing").drop("best")


def vital_lines(cells: DataFrame) -> DataFrame:
    """Lines of yearly files (file_path, line_no, layout, cells) in the columns of
    the vital rows.  Columns that a layout lacks are null, and so are cells that are no number."""

    cells = cells.withColumn("cells", F.transform_keys("cells", lambda name, _: F.lower(name)))

    def cell(name: str) -> Column:
        having = [layout for layout, columns in config.LAYOUT_COLUMNS.items() if name in columns]
        return F.when(F.col("layout").isin(having), F.try_element_at("cells", F.lit(name)))

    def number(name: str) -> Column:
        return F.when(strip_ws(cell(name)).rlike(r"^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$"), strip_ws(cell(name)).try_cast("double"))

    return cells.select(
        "layout", F.col("file_path").alias("source_file"), F.col("line_no").alias("line"),
        *(cell(c).alias(c) for c in ("city", "year", "partial_year", "data_source")),
        *(trunc_long(number(c)).alias(c) for c in COUNT_COLUMNS), *(number(c).alias(c) for c in RATE_COLUMNS))
