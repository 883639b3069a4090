"""Departmental report files landed as numbered text lines.

A report is the set of lines sharing ``file_path``: titles, a header line,
data lines and footers.  Lines are split as CSV with a quote-aware regular
expression, so no file is ever read whole into one task; the department,
written only on a block's first line, is filled down with a window over the
file ordered by line number (a report has a fixed, small number of lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens import config
from metrolens.functions import strip_ws, trunc_long

# A comma and the cell after it; commas between double quotes belong to the
# cell.  Nothing is tried twice, so the time is linear in the line's length.
_CSV_CELL = r',((?:[^,"]++|"[^"]*+"?)*+)'


def _raw_cells(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CSV_CELL), F.lit(1))


def csv_cells(text: Column) -> Column:
    """Cells of one CSV line: quote-aware split, outer quotes removed and
    doubled quotes unescaped."""
    return F.transform(_raw_cells(text), lambda c: F.when(
        c.rlike(r'^\s*".*"\s*$'),
        F.regexp_replace(F.regexp_extract(c, r'^\s*"(.*)"\s*$', 1), '""', '"')).otherwise(c))


def report_number(cell: Column) -> Column:
    """Report mode: commas and blanks removed, read as a number and truncated;
    blank, 'nan', '-' or junk gives 0."""
    text = F.regexp_replace(cell, r"[,\s]", "")
    v = text.try_cast("double")
    # A cast alone would also read a type suffix, as in 12d.
    ok = v.isNotNull() & text.rlike(r"^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$") & (F.abs(v) != F.lit(float("inf")))
    return F.when(ok, trunc_long(v)).otherwise(F.lit(0).cast("long"))


def parse_reports(lines: DataFrame) -> DataFrame:
    """One clean row per kept data line: department (filled down), subject,
    twelve monthly counts and the annual total.  Lines with a blank subject
    are dropped; cells past the sixteenth are ignored."""
    data = lines.where(F.col("line_no").between(config.REPORT_FIRST_DATA_LINE, config.REPORT_LAST_DATA_LINE))
    data = data.select("file_path", "line_no", csv_cells(F.col("text")).alias("c"))
    dept = strip_ws(F.try_element_at(F.col("c"), F.lit(2)))
    data = data.withColumn("_dept", F.when(dept != "", dept))
    w = (Window.partitionBy("file_path").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    data = data.withColumn("department", F.last("_dept", ignorenulls=True).over(w))
    subject = strip_ws(F.try_element_at(F.col("c"), F.lit(3)))
    cells = [report_number(F.try_element_at(F.col("c"), F.lit(4 + i))).alias(m) for i, m in enumerate(config.MONTHS)]
    out = data.select("file_path", F.col("line_no").cast("int").alias("line_no"), "department",
                      subject.alias("subject"), *cells,
                      report_number(F.try_element_at(F.col("c"), F.lit(4 + len(config.MONTHS)))).alias("annual_total"))
    return out.where(F.coalesce(F.col("subject") != "", F.lit(False)))


def header_warnings(lines: DataFrame) -> DataFrame:
    """Files whose header line's first cell does not start with ``SR``."""
    head = lines.where(F.col("line_no") == config.REPORT_HEADER_LINE)
    first = strip_ws(F.try_element_at(csv_cells(F.col("text")), F.lit(1)))
    return head.where(~F.coalesce(first.startswith(config.REPORT_HEADER_MARK), F.lit(False))).select(
        "file_path", F.lit("header line does not start with SR").alias("warning"))


def first_total(parsed: DataFrame, subjects: list[str]) -> DataFrame:
    """Per file and listed subject: annual total of the first line (smallest
    line number) with exactly that subject."""
    return (parsed.where(F.col("subject").isin(subjects))
            .groupBy("file_path", "subject")
            .agg(F.min_by("annual_total", "line_no").alias("actual_total")))


def control_totals(parsed: DataFrame, files: DataFrame, expectations: list[tuple[str, int]]) -> DataFrame:
    """Each file against each expected (subject, total): ok, missing or
    mismatch."""
    spark = parsed.sparkSession
    exp = spark.createDataFrame(expectations, "subject string, expected_total long")
    found = first_total(parsed, [s for s, _ in expectations])
    grid = files.select("file_path").distinct().join(F.broadcast(exp), how="cross")
    j = grid.join(found, ["file_path", "subject"], "left")
    status = (F.when(F.col("actual_total").isNull(), "missing")
              .when(F.col("actual_total") == F.col("expected_total"), "ok").otherwise("mismatch"))
    return j.select("file_path", "subject", "expected_total", "actual_total", status.alias("status"))


def path_city_year(path: Column) -> tuple[Column, Column]:
    """City and year from the path segments after the part folder
    (``.../partNNN/<city>/<year>/<file>``)."""
    m = r"part[^/]*/([^/]+)/([^/]+)/[^/]+$"
    return F.regexp_extract(path, m, 1), F.regexp_extract(path, m, 2).try_cast("int")


def report_vitals_summary(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per file of ``files``: named birth, death and infant-death totals (first
    matching line; absent is 0) and infant deaths per 1,000 births."""
    subjects = [s for s, _ in config.REPORT_VITAL_SUBJECTS]
    found = first_total(parsed, subjects)
    wide = found.groupBy("file_path").pivot("subject", subjects).agg(F.first("actual_total"))
    wide = files.select("file_path").distinct().join(wide, "file_path", "left")
    city, year = path_city_year(F.col("file_path"))
    cols = [F.coalesce(F.col(f"`{s}`"), F.lit(0)).cast("long").alias(c) for s, c in config.REPORT_VITAL_SUBJECTS]
    out = wide.select("file_path", city.alias("city"), year.alias("year"), *cols)
    return out.withColumn("infant_per_1000_births", F.when(
        F.col("total_births") != 0, F.col("infant_deaths") / F.col("total_births") * F.lit(1000.0)))


def disease_burden(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per file of ``files`` and disease: summed cases and deaths over every line of the
    disease's subjects (none gives 0)."""
    spark = parsed.sparkSession
    rows = [(d, s, "cases") for d, cs, _ in config.DISEASE_SUBJECTS for s in cs]
    rows += [(d, s, "deaths") for d, _, ds in config.DISEASE_SUBJECTS for s in ds]
    mapping = spark.createDataFrame(rows, "disease string, subject string, kind string")
    diseases = spark.createDataFrame([(d,) for d, _, _ in config.DISEASE_SUBJECTS], "disease string")
    hits = parsed.select("file_path", "subject", "annual_total").join(F.broadcast(mapping), "subject")
    sums = hits.groupBy("file_path", "disease").agg(
        F.sum(F.when(F.col("kind") == "cases", F.col("annual_total"))).alias("cases"),
        F.sum(F.when(F.col("kind") == "deaths", F.col("annual_total"))).alias("deaths"))
    grid = files.select("file_path").distinct().join(F.broadcast(diseases), how="cross")
    return grid.join(sums, ["file_path", "disease"], "left").select(
        "file_path", "disease", F.coalesce("cases", F.lit(0)).cast("long").alias("cases"),
        F.coalesce("deaths", F.lit(0)).cast("long").alias("deaths"))


def field_counts(lines: DataFrame) -> DataFrame:
    """Per file: fields of the header line and kept / dropped lines after it
    (lines with more fields than the header are dropped; shorter ones kept,
    padded with nulls when read).  A file that ends before its header line has
    null header_fields and no lines of either kind."""
    counted = lines.select("file_path", "line_no", F.size(_raw_cells(F.col("text"))).alias("n"))
    at = F.col("line_no") - config.REPORT_HEADER_LINE
    # Lines with equally many fields are counted together before files are.
    sizes = counted.groupBy("file_path", "n").agg(
        F.count_if(at == 0).alias("headers"), F.count_if(at > 0).alias("after"))
    header = F.max(F.when(F.col("headers") > 0, F.col("n"))).over(Window.partitionBy("file_path"))
    sizes = sizes.withColumn("header_fields", header.cast("int"))
    return sizes.groupBy("file_path", "header_fields").agg(
        F.coalesce(F.sum(F.when(F.col("n") <= F.col("header_fields"), F.col("after"))), F.lit(0)).cast("long").alias("kept"),
        F.coalesce(F.sum(F.when(F.col("n") > F.col("header_fields"), F.col("after"))), F.lit(0)).cast("long").alias("dropped"))
