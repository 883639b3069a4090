"""The corpus pipeline stage by stage; all texts are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "rd", "st", "vel", "ma", "pi")]
DOCS = "doc_id long, text string, dropped_row string, group_size int"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def rows_of(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    home = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(1, prose(90, 30)), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{home}/benchmark.parquet")
    return str(home)


def test_a_doc_id_with_two_texts_loses_only_the_repeated_one(spark, tables):
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    docs = spark.createDataFrame([(1, a, "x", 1), (1, b, "x", 1), (2, a, "x", 1), (5, c, "x", 1), (5, c, "x", 1),
                                  (6, None, "x", 1), (7, "", "x", 1), (None, b, "x", 1)], DOCS).repartition(3)
    kept = STAGES["exact_copies"](spark, docs, tables)
    assert kept.columns == docs.columns
    assert rows_of(kept) == Counter([(1, b), (2, a), (5, c), (7, "")])


def test_near_copies_and_leaks_go_by_row(spark, tables):
    a, b = prose(4, 200), prose(5, 200)
    leak = f"{prose(6, 50)} {prose(90, 30)} {prose(7, 50)}"
    docs = spark.createDataFrame([(1, a, "x", 1), (2, a + " more", "x", 1), (2, b, "x", 1), (2, leak, "x", 1), (3, None, "x", 1)], DOCS)
    assert rows_of(STAGES["near_copies"](spark, docs, tables)) == Counter([(1, a), (2, b), (2, leak), (3, None)])
    assert rows_of(STAGES["benchmarks"](spark, docs, tables)) == Counter([(1, a), (2, a + " more"), (2, b), (3, None)])


def test_rare_toxic_text_becomes_rarer(spark, tmp_path):
    toxic = {i for i in range(600) if i % 50 == 0}
    rows = [(i, " ".join(w + "ugh" if i in toxic else w for w in prose(i, 60).split()), "x", 1) for i in range(600)]
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    mix = STAGES["mix"](spark, spark.createDataFrame(rows, DOCS), str(tmp_path)).collect()
    copies = Counter()
    for r in mix:
        copies[r.doc_id in toxic] += r.copies
    assert copies[True] < len(toxic)
    assert copies[False] > 500


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
