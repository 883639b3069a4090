"""Secrets in texts: fixed credential formats, and random-looking tokens told
from ordinary identifiers by two character Markov models."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.common import stored
from metrolens.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# What the Markov models judge: unbroken runs of identifier characters.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# A token is a secret when the random model explains it better by this many nats.
MARGIN = 8.0

SCAN_SCHEMA = ("base array<struct<start:int,end:int,kind:int>>, secrets array<string>, "
               "tokens array<struct<start:int,end:int,value:string>>")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of the fixed formats, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, secrets, tokens = [], [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = base_spans(text)
            own = [re.split(r"[:=][\x20\"']*", text[s:e], maxsplit=1)[-1] if k == 0 else text[s:e]
                   for s, e, k in spans]
            rest = [m.span() for m in TOKEN.finditer(text)]
            rest = [(s, e) for s, e in rest if not any(s < y and x < e for x, y, _ in spans)]
            base.append([dict(start=s, end=e, kind=k) for s, e, k in spans])
            secrets.append(own)
            tokens.append([dict(start=s, end=e, value=text[s:e]) for s, e in rest])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"),
             pa.array(base, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))),
             pa.array(secrets, pa.list_(pa.string())),
             pa.array(tokens, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])))],
            ["doc_id", "base", "secrets", "tokens"])


def train_markov(samples: DataFrame) -> dict[str, float]:
    """Log-likelihood ratio of each pair of neighbouring characters.

    ``samples`` has value and random (true for random strings, false for
    ordinary identifiers).  Pairs are counted over all samples in Spark; at most
    two counts for each pair of the alphabet reach the driver.  Every pair
    starts from a count of one, so without samples all ratios are 0.
    """
    pairs = samples.filter("length(value) > 1").select("random", F.explode(F.expr(
        "transform(sequence(1, length(value) - 1), i -> substring(value, i, 2))")).alias("pair"))
    known = pairs.filter(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$"))
    counts = {(r.random, r.pair): r["count"] for r in known.groupBy("random", "pair").count().collect()}
    log = {}
    for model in (True, False):
        for a in ALPHABET:
            row = [1 + counts.get((model, a + b), 0) for b in ALPHABET]
            log[model, a] = dict(zip(ALPHABET, [math.log(n / sum(row)) for n in row], strict=True))
    return {a + b: log[True, a][b] - log[False, a][b] for a in ALPHABET for b in ALPHABET}


def likelihood_ratio(model: dict[str, float], token: str) -> float:
    """How much better, in nats, the random model explains ``token``."""
    return sum(model.get(token[i:i + 2], 0.0) for i in range(len(token) - 1))


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, e, k in sorted(spans, key=lambda x: (x[0], x[2])))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, margin: float = MARGIN) -> DataFrame:
    """Secrets of every document, one row each.

    Columns: doc_id, n_assign, n_access, n_hex, n_random, base_sha256 (digest of
    the fixed-format spans) and spans (every span as kind:start:end in code
    points).  The Markov models learn from ``labelled`` (value, random) or, by
    default, from the corpus: values in a fixed format are the random samples,
    tokens of letters only the ordinary ones.

    A null text counts as empty and gives zero counts and an empty list.
    Repeated doc_ids give a row each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scanned = stored(docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id {id_type}, {SCAN_SCHEMA}"), "secret-scan")
    if labelled is None:
        ordinary = scanned.select(F.explode("tokens.value").alias("value")).filter(F.col("value").rlike("^[A-Za-z]+$"))
        labelled = scanned.select(F.explode("secrets").alias("value"), F.lit(True).alias("random")).unionByName(
            ordinary.withColumn("random", F.lit(False)))
    model = train_markov(labelled)

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for base, tokens in zip(batch.column("base").to_pylist(), batch.column("tokens").to_pylist(), strict=True):
                spans = [(x["start"], x["end"], x["kind"]) for x in base]
                added = [(x["start"], x["end"], 3) for x in tokens if likelihood_ratio(model, x["value"]) > margin]
                kinds = [k for _, _, k in spans]
                rows.append([*(kinds.count(k) for k in range(3)), len(added),
                             hashlib.sha256(_listed(spans).encode()).hexdigest(), _listed(spans + added)])
            names = ["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            columns = [pa.array([r[i] for r in rows], kinds[i]) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])

    return scanned.select("doc_id", "base", "tokens").mapInArrow(
        report, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_secrets(read_table(spark, base_dir, "documents"))
