import tempfile

from pyspark.sql import functions as F

from metrolens.sources.sinks import first_per_key, insert_if_absent, overlapping


def test_insert_if_absent_is_idempotent(spark):
    target = tempfile.mkdtemp(prefix="wh-") + "/t"
    batch = spark.createDataFrame([(3, "a", "late"), (1, "a", "first"), (2, "b", "only")],
                                  "ord long, k string, v string")
    assert insert_if_absent(spark, batch, target, ["k"], "ord") == (3, 2, 2)
    stored = {r.k: r.v for r in spark.read.parquet(target).collect()}
    assert stored == {"a": "first", "b": "only"}
    assert insert_if_absent(spark, batch, target, ["k"], "ord") == (3, 0, 2)
    more = spark.createDataFrame([(9, "c", "new"), (8, "a", "ignored")], "ord long, k string, v string")
    assert insert_if_absent(spark, more, target, ["k"], "ord") == (2, 1, 3)


def test_first_per_key_with_a_hot_key(spark):
    rows = [(i, "hot" if i % 3 else f"k{i}", str(i)) for i in range(3000, 0, -1)]
    df = spark.createDataFrame(rows, "ord long, k string, v string").repartition(8)
    got = {r.k: r.v for r in first_per_key(df, ["k"], "ord").collect()}
    assert got["hot"] == "1" and len(got) == 1 + 1000


def test_a_small_load_reads_only_the_keys_near_its_own(spark, tmp_path):
    stored = spark.range(1000).withColumn("v", F.lit("old"))
    batch = spark.createDataFrame([(5, "new"), (7, "new")], "id long, v string")
    near = overlapping(stored, batch, ["id"])
    assert [r.id for r in near.orderBy("id").collect()] == [5, 6, 7]
    path = str(tmp_path / "t")
    assert insert_if_absent(spark, stored, path, ["id"], "v") == (1000, 1000, 1000)
    plan = overlapping(spark.read.parquet(path), batch, ["id"])._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(id,5)" in plan and "LessThanOrEqual(id,7)" in plan
    assert insert_if_absent(spark, batch, path, ["id"], "v") == (2, 0, 1000)
