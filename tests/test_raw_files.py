"""Loading raw files told apart by content.  All names and figures are made up for the tests."""

import os

from helpers import city_rows

from metrolens.plans.raw_files import load_raw_files

FILES = {
    "a/one.csv": "year,city,births_male,births_female,total_births,municipal_births,deaths_male,deaths_female,total_deaths,municipal_deaths\n"
                 "2011, pune ,10,11,21,20,5,6,11,10\n2012,Pune,,11,30,20,5,6,12,10\n",
    "a/two.csv": "﻿ City ,Year,births_reported,births_registered,deaths_reported,deaths_registered\nDelhi,2013.0,100,90,50,45\n",
    "three.csv": "city,year,total_births,deaths_male,deaths_female,deaths_others,total_deaths,remarks\n"
                 '"Delhi",2014,7,1,2,3,6,"late, but ""final"""\nAtlantis,2014,7,1,2,3,6,\nDelhi,2014.5,7,1,2,3,6,\n',
    "four.csv": "city,year,births_male,births_female,deaths_male,deaths_female,infant_deaths,partial_year\n"
                "Mumbai,2020,4,5,2,1,3, TRUE \nMumbai,2021,4,,2,1,,no\n",
    "five.csv": "city,year,births_male,births_female,total_births,deaths_male,deaths_female,total_deaths,infant_deaths,crude_death_rate,"
                "crude_birth_rate_per_1000,crude_death_rate_per_1000,data_source\nChennai,2019,4,5,9,2,1,3,,5.5,10.5,5.5,survey\n",
    "unknown.csv": "city,year,births_reported\nDelhi,2013,1\n",
    "reports/part000/mumbai/2021/r.csv":
        "﻿Title,,\nAnnual\nHealth\nNo.,Department,Subject,Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec,Total\n"
        + "1,Health,Infant deaths" + ",1" * 12 + ",12\n",
}


def test_each_layout_becomes_the_same_columns(spark, tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "raw" / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    got = load_raw_files(spark, str(tmp_path / "raw"), city_rows(spark), str(tmp_path / "out"))
    rows = {(r.source_file, r.line): tuple(r)[3:] for r in got.collect()}
    assert rows == {
        ("a/one.csv", 2): ("Pune", 2011, 21, 11, 10, 11, 5, 6, None, None, False, "real"),
        ("a/one.csv", 3): ("Pune", 2012, 30, 12, None, 11, 5, 6, None, None, False, "real"),
        ("a/two.csv", 2): ("Delhi", 2013, 100, 50, None, None, None, None, None, None, False, "real"),
        ("three.csv", 2): ("Delhi", 2014, 7, 6, None, None, 1, 2, 3, None, False, "real"),
        ("three.csv", 3): (None, 2014, 7, 6, None, None, 1, 2, 3, None, False, "real"),
        ("three.csv", 4): ("Delhi", None, 7, 6, None, None, 1, 2, 3, None, False, "real"),
        ("four.csv", 2): ("Mumbai", 2020, 9, 3, 4, 5, 2, 1, None, 3, True, "real"),
        ("four.csv", 3): ("Mumbai", 2021, None, 3, 4, None, 2, 1, None, 12, False, "real"),
        ("five.csv", 2): ("Chennai", 2019, 9, 3, 4, 5, 2, 1, None, None, False, "survey"),
    }
    unfit = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out/unfit_files")).collect()]
    assert unfit == [("unknown.csv", "registration", ["births_registered", "deaths_reported", "deaths_registered"])]
    rejects = {(r.source_file, r.line): r.reasons for r in spark.read.parquet(str(tmp_path / "out/unfit_lines")).collect()}
    assert rejects == {("three.csv", 3): ["unknown_city"], ("three.csv", 4): ["bad_year"]}
    assert [r.subject for r in spark.read.parquet(str(tmp_path / "out/reports")).collect()] == ["Infant deaths"]
