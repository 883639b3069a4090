import random

from pyspark.sql import functions as F

from metrolens.functions import clean_flag, indian_grouping, round_dp, split_pipe, strip_ws


def test_round_dp_matches_python_round(spark):
    rnd = random.Random(7)
    vals = [0.125, 2.675, 1.005, 0.375, -0.125, -2.675, 62.5, 0.5, 1.5, 2.5, 44.175, 42.675]
    vals += [rnd.uniform(-500, 500) for _ in range(3000)]
    vals += [rnd.randint(0, 80000) / 8 for _ in range(1000)]
    vals += [round(rnd.uniform(0, 100), 3) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    by_name = [round_dp("x", d).alias(f"r{d}") for d in (0, 1, 2, 4)]
    by_column = [round_dp(F.col("x") * 1.0, d).alias(f"c{d}") for d in (0, 1, 2, 4)]
    rows = df.select("x", *by_name, *by_column).collect()
    for r in rows:
        assert r.r0 == round(r.x) and r.r1 == round(r.x, 1) and r.r2 == round(r.x, 2) and r.r4 == round(r.x, 4), r
        assert (r.c0, r.c1, r.c2, r.c4) == (r.r0, r.r1, r.r2, r.r4), r


def test_round_dp_keeps_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert df.select(round_dp("x", 2).alias("r")).first().r is None


def test_indian_grouping(spark):
    df = spark.createDataFrame([(100000.0,), (1234567.9,), (999.0,), (0.0,), (-150000.5,), (None,)], "v double")
    got = [r.t for r in df.select(indian_grouping(F.col("v")).alias("t")).collect()]
    assert got == ["1,00,000", "12,34,567", "999", "0", "-1,50,000", None]


def test_clean_flag_accepts_only_true_words(spark):
    vals = ["true", " TRUE ", "1", "yes", "Yes\t", "y", "0", "no", "", None, "false", "True"]
    df = spark.createDataFrame([(v,) for v in vals], "f string")
    got = [r.b for r in df.select(clean_flag("f").alias("b")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, False, True]


def test_split_pipe_and_strip(spark):
    df = spark.createDataFrame([(" a | b||c ",), (None,), ("",), ("\tX\t",)], "s string")
    got = [r.p for r in df.select(split_pipe("s").alias("p")).collect()]
    assert got == [["a", "b", "c"], [], [], ["X"]]
    assert df.select(strip_ws("s").alias("t")).collect()[3].t == "X"
