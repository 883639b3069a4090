"""Loading a folder of raw municipal files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators import health as he
from metrolens.operators import raw_files as rf
from metrolens.operators import reports as rp
from metrolens.session import run_dir
from metrolens.sources.csv import file_headers, headed_cells
from metrolens.sources.sinks import write_table
from metrolens.sources.text_files import read_lines

log = logging.getLogger(__name__)

HEALTH_COLUMNS = ["layout", "source_file", "line", "city_name", "year", "total_births", "total_deaths", "births_male",
                  "births_female", "deaths_male", "deaths_female", "deaths_others", "infant_deaths", "partial_year", "data_source"]


def load_raw_files(spark: SparkSession, folder: str, cities: DataFrame, out_dir: str | None = None) -> DataFrame:
    """One harmonised health row for each data line of the yearly files below ``folder``.

    A file's kind and layout follow from its content.  Infant deaths come from
    the departmental report of the city and year if there is one.  A city or year
    that doesn't parse is null.  Under ``out_dir`` (a new shared folder by
    default) are written:

    - ``health``: the result
    - ``reports``: the parsed reports
    - ``unfit_files``: files that are neither, with the columns that the nearest layout has and they lack
    - ``unfit_lines``: lines whose city or year doesn't parse, with the reasons
    """
    out_dir = out_dir or run_dir(spark, "raw-files")
    lines = write_table(read_lines(spark, folder), f"{out_dir}/lines")
    reports = rf.report_files(lines)
    report_lines = lines.join(reports, "file_path", "left_semi")
    parsed = write_table(rp.parse_reports(report_lines), f"{out_dir}/reports")

    layouts = write_table(rf.file_layouts(file_headers(lines).join(reports, "file_path", "left_anti")), f"{out_dir}/layouts")
    unfit = write_table(layouts.filter("size(missing) > 0").select("file_path", "layout", "missing"), f"{out_dir}/unfit_files").count()
    if unfit:
        log.warning("%d files fit no layout: %s/unfit_files", unfit, out_dir)

    fitting = layouts.filter("size(missing) = 0").drop("missing")
    rows = he.conform_vitals(rf.vital_lines(headed_cells(lines, fitting)), cities)
    infants = he.reported_infant_deaths(parsed, report_lines, cities).withColumnRenamed("infant_deaths", "reported")
    rows = rows.join(infants, ["city_name", "year"], "left").withColumn("infant_deaths", F.coalesce("reported", "infant_deaths"))
    health = write_table(rows.select(*HEALTH_COLUMNS), f"{out_dir}/health")
    rejects = he.vital_rejects(health, ["layout", "source_file", "line"])
    rejected = write_table(rejects, f"{out_dir}/unfit_lines").count()
    if rejected:
        log.warning("%d lines have no known city or year: %s/unfit_lines", rejected, out_dir)
    return health
