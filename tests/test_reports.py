from pyspark.sql import functions as F

from metrolens.operators import reports as rp

LINE_SCHEMA = "line_id long, file_path string, line_no int, text string"


def report_lines(path, data):
    head = ["\ufeffMunicipal Corporation", "Annual report", "Health", "SR,Department,Subject," +
            ",".join(["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]) + ",Total"]
    lines = head + data
    return [(i, path, i, t) for i, t in enumerate(lines, start=1)]


def test_parse_fill_down_and_numbers(spark):
    months = ",".join(["1"] * 12)
    data = [
        f'1,Health Dept,Dengue cases,"1,234", 12 ,nan,-,,x,1,1,1,1,1,1,"2,500",stray,more',
        f"2,,  Swine flu cases ,{months},12.9",
        f"3,,   ,{months},12",
        f"4,  Vital Stats ,Total births,{months},54669",
        f"5,,Dengue cases,{months},7",
    ]
    rows = report_lines("reports/part000/pune/2017/r.csv", data)
    rows.append((99, "reports/part000/pune/2017/r.csv", 53, "Footer,,Total births,,,,,,,,,,,,,1"))
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    out = {r.line_no: r for r in rp.parse_reports(df).collect()}
    assert sorted(out) == [5, 6, 8, 9]
    a = out[5]
    assert (a.department, a.subject, a.jan, a.feb, a.mar, a.apr, a.may, a.jun, a.annual_total) == (
        "Health Dept", "Dengue cases", 1234, 12, 0, 0, 0, 0, 2500)
    assert (out[6].department, out[6].subject, out[6].annual_total) == ("Health Dept", "Swine flu cases", 12)
    assert out[8].department == "Vital Stats" and out[9].department == "Vital Stats"
    parsed = rp.parse_reports(df)
    ct = {r.subject: (r.actual_total, r.status) for r in
          rp.control_totals(parsed, df, [("Dengue cases", 2500), ("Total births", 1), ("Malaria cases", 3)]).collect()}
    assert ct == {"Dengue cases": (2500, "ok"), "Total births": (54669, "mismatch"), "Malaria cases": (None, "missing")}
    burden = {r.disease: (r.cases, r.deaths) for r in rp.disease_burden(parsed, df).collect()}
    assert burden["dengue"] == (2507, 0) and burden["swine flu"] == (12, 0) and burden["rabies"] == (0, 0)
    summary = rp.report_vitals_summary(parsed, df).first()
    assert (summary.city, summary.year, summary.total_births, summary.infant_deaths) == ("pune", 2017, 54669, 0)
    assert summary.infant_per_1000_births == 0.0


def test_header_warning_and_field_counts(spark):
    good = report_lines("a/part1/x/2020/a.csv", ["1,D,S,1,2,3,4,5,6,7,8,9,10,11,12,78", "2,,T,1", "3,,U," + ",".join(["9"] * 20)])
    bad = [(100 + i, "b/part1/y/2021/b.csv", n, t) for i, (n, t) in enumerate(
        [(1, "t"), (2, "t"), (3, "t"), (4, "Serial,Department"), (5, '1,"a,b"')])]
    df = spark.createDataFrame(good + bad, LINE_SCHEMA)
    warn = [r.file_path for r in rp.header_warnings(df).collect()]
    assert warn == ["b/part1/y/2021/b.csv"]
    # Files that end at their header line, or before it.
    df = df.unionAll(spark.createDataFrame(
        [(200 + n, "c.csv", n, "SR,D") for n in range(1, 5)] + [(300, "d.csv", 1, "t")], LINE_SCHEMA))
    counts = {r.file_path: (r.header_fields, r.kept, r.dropped) for r in rp.field_counts(df).collect()}
    assert counts["c.csv"] == (2, 0, 0) and counts["d.csv"] == (None, 0, 0)
    assert counts["a/part1/x/2020/a.csv"] == (16, 2, 1)
    assert counts["b/part1/y/2021/b.csv"] == (2, 1, 0)


def test_files_without_data_lines_count_as_zero(spark):
    df = spark.createDataFrame([(n, "reports/part1/pune/2020/r.csv", n, "SR,D") for n in range(1, 5)], LINE_SCHEMA)
    parsed = rp.parse_reports(df)
    row = rp.report_vitals_summary(parsed, df).first()
    assert (row.city, row.total_births, row.infant_per_1000_births) == ("pune", 0, None)
    assert [(r.cases, r.deaths) for r in rp.disease_burden(parsed, df).collect()] == [(0, 0)] * 5


def _number(cell):
    text = "".join(ch for ch in cell if ch != "," and not ch.isspace())
    try:
        v = float(text)
    except ValueError:
        return 0
    if "_" in text or v != v or v in (float("inf"), float("-inf")):
        return 0
    return int(v)


def _parse_in_python(frame):
    """Line-by-line parse with the csv module, as a brute-force twin."""
    import csv

    out = []
    for path, rows in frame.sort_values(["file_path", "line_no"]).groupby("file_path"):
        dept = None
        for line_no, text in zip(rows.line_no, rows.text):
            if not 5 <= line_no <= 52:
                continue
            cells = (next(csv.reader([text])) + [""] * 16)[:16]
            if cells[1].strip():
                dept = cells[1].strip()
            subject = cells[2].strip()
            if not subject:
                continue
            out.append((path, int(line_no), dept, subject, *[_number(c) for c in cells[3:16]]))
    return sorted(out)


def test_parse_matches_python_on_whole_table(spark, sf001):
    import os

    import pandas as pd

    frame = pd.read_parquet(os.path.join(sf001, "report_lines.parquet"))
    want = _parse_in_python(frame)
    got = sorted(tuple(r) for r in rp.parse_reports(spark.read.parquet(os.path.join(sf001, "report_lines.parquet")))
                 .collect())
    assert len(got) == len(want)
    assert got == want


def test_report_number_rejects_type_suffixes(spark):
    df = spark.createDataFrame([("12d",), ("7f",), ("1,234",), ("-3.9",), ("nan",), ("",), (None,)], "c string")
    assert [r.n for r in df.select(rp.report_number(F.col("c")).alias("n")).collect()] == [0, 0, 1234, -3, 0, 0, 0]
