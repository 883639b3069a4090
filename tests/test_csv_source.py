import os
import tempfile

from metrolens.sources.csv import read_csv_tolerant
from metrolens.sources.text_files import read_lines


def _write(folder, name, text, encoding):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(text.encode(encoding))


def test_bom_padding_and_latin1_fallback(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up facility lines: one UTF-8 file with a BOM and padded header
    # names, one Latin-1 file whose accented letter is not valid UTF-8.
    _write(folder, "a.csv", "﻿ id , name \n1,Alpha Clinic\n2,Beta Care\n", "utf-8")
    _write(folder, "b.csv", " id ,name\n3,Clínica Sur\n", "latin-1")
    df = read_csv_tolerant(spark, folder)
    assert sorted(c for c in df.columns if c != "source_file") == ["id", "name"]
    rows = sorted((r.id, r.name) for r in df.collect())
    assert rows == [("1", "Alpha Clinic"), ("2", "Beta Care"), ("3", "Clínica Sur")]


def test_valid_utf8_stays_as_it_is(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows with a non-ASCII letter that is valid UTF-8.
    _write(folder, "c.csv", "id,name\n1,Zoë\n", "utf-8")
    assert [r.name for r in read_csv_tolerant(spark, folder).collect()] == ["Zoë"]


def test_each_file_is_read_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up facility lines whose files order their columns differently.
    _write(folder, "a.csv", "city,beds\nPune,10\n", "utf-8")
    _write(folder, "b 1.csv", "beds,city\n20,Delhi\n", "utf-8")
    _write(folder, "c.csv", "city,ward\nAgra,W1\n", "utf-8")
    _write(folder, "d.csv", "", "utf-8")
    df = read_csv_tolerant(spark, folder)
    assert sorted(df.columns) == ["beds", "city", "source_file", "ward"]
    assert {(r.city, r.beds, r.ward) for r in df.collect()} == {("Pune", "10", None), ("Delhi", "20", None), ("Agra", None, "W1")}


def test_cells_keep_their_place(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up lines with quotes, commas, blanks, a short line, a long one and a repeated name.
    _write(folder, "a.csv", 'name,beds,name,ward\n"A ""B"", C",1,x, W \n\nD\n ,2,y,"",9\n', "utf-8")
    rows = [(r.name, r.beds, r.ward) for r in read_csv_tolerant(spark, folder).collect()]
    assert rows == [('A "B", C', "1", " W "), ("D", None, None), (" ", "2", None)]


def test_lines_are_numbered_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    os.mkdir(os.path.join(folder, "sub dir+"))
    texts = {"a.txt": [f"line {i}" * (i % 5) for i in range(700)], "sub dir+/b ü.txt": ["x" * i for i in range(90)], "empty.txt": []}
    for name, lines in texts.items():
        _write(folder, name, "".join(line + "\n" for line in lines), "utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(tuple(r) for r in got) == sorted((n, i, t) for n, lines in texts.items() for i, t in enumerate(lines, 1))
