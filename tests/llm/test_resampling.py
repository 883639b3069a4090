"""Importance resampling against a plain version; the texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from metrolens.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def buckets(text, longest, count):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % count for r in runs]


def plain(docs, target, longest, count, least, percent):
    found = [(i, *buckets(t, longest, count)) for i, t in docs]
    s, t = Counter(b for *_, own in found for b in own), Counter(b for x in target for b in buckets(x, longest, count)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + count) / ((s[b] + 1) * (t.total() + count)))) for b in range(count)]
    rows = {}
    for i, words, own in found:
        luck = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gain[b] for b in own)
        rows[i] = [words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(luck))), None]
    able = sorted((i for i in rows if rows[i][0] >= least), key=lambda i: (-rows[i][3], i))
    for place, i in enumerate(able[:len(able) * percent // 100]):
        rows[i][4] = place + 1
    return {i: tuple(r[1:]) for i, r in rows.items()}


def test_matches_plain_version(spark):
    pick = random.Random(8)
    words = ["alpha", "Beta", "gamma", "1984", "élan", "ÉLAN", "x_y", "don't", "—", "日本", "\x00", "Z"]
    docs = [(i, " ".join(pick.choices(words, k=pick.randrange(40)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " ,;\n"), (1003, "alpha " * 5000), (1004, docs[5][1]), (1005, docs[5][1])]
    target = ["alpha beta 1984", "gamma--ÉLAN  don't", None, ""]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, words int, rank string").repartition(5)
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, count in ((1, 10_000), (3, 50)):
        got = {r.doc_id: tuple(r)[1:] for r in resampling.resample(table, aims, longest, count, 10, 30).collect()}
        assert got == plain(docs, target, longest, count, 10, 30)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert [r.n_features for r in resampling.resample(one, none).collect()] == [3, 3]
