"""Hard negatives against all pairs; the vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def all_pairs(rows):
    out = []
    for anchor, (label, vector) in rows.items():
        if anchor % 10:
            continue
        scores = sorted((-int(v @ vector), i) for i, (_, v) in rows.items() if i != anchor)
        for p, positive in [(p, i) for p, i in scores if rows[i][0] == label][:5]:
            near = [(n, i) for n, i in scores if rows[i][0] != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("width", [3, 70])
def test_matches_all_pairs(spark, width):
    pick = np.random.default_rng(width)
    centres = pick.normal(size=(4, width))
    vectors = {i: (i % 3, (centres[i % 4] + 0.6 * pick.normal(size=width)).astype(np.float32)) for i in range(400)}
    vectors |= {401 + i: (i % 3, vectors[7][1]) for i in range(30)}  # ties
    vectors[500] = (9, vectors[7][1])  # an anchor without positives
    rows = {i: (label, np.floor(256 * v.astype(float)).astype(int)) for i, (label, v) in vectors.items()}
    table = [(i, v.tolist(), label, "x") for i, (label, v) in vectors.items()]
    table += table[10:14]
    table += [(600, None, 1, "x"), (610, [1.0] * width, None, "x"), (620, [float("nan")] * width, 1, "x"),
              (630, [None] + [1.0] * (width - 1), 1, "x"), (640, [float("inf")] * width, 1, "x"), (None, [1.0] * width, 1, "x")]
    docs = spark.createDataFrame(table, SCHEMA)
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()))
    assert got == all_pairs(rows)


def test_intervals_hold_every_score():
    pick = np.random.default_rng(2)
    vectors = np.floor(256 * pick.normal(size=(500, 65))).astype(np.int64)
    vectors[3] = 0
    turn = hard_negatives.rotation(65)
    codes, alignments, rest = hard_negatives.sign_codes(vectors @ turn)
    # Each level leaves less over.
    assert np.median(rest) < 0.2 * np.median(np.linalg.norm(vectors, axis=1))
    table = hard_negatives.pa.table({
        "vec_id": np.arange(500), "label": np.zeros(500, int),
        **{name: [r.tobytes() for r in part] for name, part in
           (("vector", vectors), ("codes", codes), ("alignments", alignments), ("rest", rest))}})
    block = hard_negatives.Block(table)
    for query in vectors[:50]:
        low, high = block.intervals(query @ turn, slice(None))
        assert (low <= vectors @ query).all() and (vectors @ query <= high).all()


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
