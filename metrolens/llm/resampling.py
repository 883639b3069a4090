"""Draw the documents that look most like a target corpus.

Documents are weighted by how much likelier their word n-grams are in the target
than in the corpus, and drawn without replacement by adding Gumbel noise to the
weights and keeping the highest sums.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.common import stored
from metrolens.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

# ASCII letters in lower case, digits and all bytes of other characters are kept;
# every other byte becomes a space.
WORD_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def run_patterns(longest: int) -> list[regex.Pattern]:
    """One pattern per length: so many whole words, wherever a word starts."""
    return [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % more) for more in range(longest)]


def run_buckets(text: str | None, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    line = b" ".join(words)
    crc = zlib.crc32
    return len(words), np.array([crc(found[0]) % buckets for p in patterns for found in p.finditer(line, overlapped=True)], np.int32)


def features(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``texts`` (text and any other columns) with words and buckets in place of text."""
    others = [c for c in texts.columns if c != "text"]
    schema = ", ".join([*(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in others), "words long, buckets array<int>"])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = run_patterns(longest)
        for batch in batches:
            found = [run_buckets(t.as_py(), patterns, buckets) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([b for _, b in found], pa.list_(pa.int32()))], [*others, "words", "buckets"])

    return texts.mapInArrow(scan, schema)


def bucket_totals(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket.  Each task adds up its own rows first."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("buckets").flatten(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    # At most one row per bucket reaches the driver.
    for bucket, n in found.select("buckets").mapInArrow(add_up, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-likelihood ratio of target to corpus, with one more count in each bucket."""
    of_corpus, of_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weights(found: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, words, n_features and weight (the summed gains) of every document."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("buckets")
            ends = lists.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(gains[lists.values.to_numpy()])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("words"), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(sums[ends[1:]] - sums[ends[:-1]])], ["doc_id", "words", "n_features", "weight"])

    id_type = found.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(weigh, f"doc_id {id_type}, words long, n_features long, weight long")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their place in the order, from 1.

    The rows are sorted in ranges.  A row's place is its place in its range plus
    the sizes of the ranges before, so no task sees more than one range.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), "ranked")
    placed = placed.withColumn("range", F.shiftright("at", 33))
    # One row per range.
    before = placed.groupBy("range").count().select("range", F.expr("sum(count) OVER (ORDER BY range) - count").alias("before"))
    return placed.join(before, "range").select(
        *rows.columns, (F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
             least_words: int = LEAST_WORDS, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every document for a draw towards ``target`` (text).

    Features are all runs of 1 to ``longest`` words, counted by hash bucket.
    Returns one row per document: doc_id, n_features, weight, score (weight plus
    noise that depends on seed and doc_id only) and rank.  Of the documents with
    ``least_words`` words or more, the given percent are drawn and have a rank,
    by score and then doc_id; the others have none.

    A null text has no words.  Without target texts all buckets count alike
    there.  Rows that share a doc_id are documents of their own with the same
    noise.  A row without a doc_id gets the noise of an empty one, and the last
    place among equal scores.  Other columns are ignored.
    """
    found = stored(features(docs.select("doc_id", "text"), longest, buckets), "features")
    gains = bucket_gains(bucket_totals(found, buckets), bucket_totals(features(target.select("text"), longest, buckets), buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    luck = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2 ** 32
    scored = weights(found, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(luck))))
    # Documents with too few words come last, so the drawn ones have the first places.
    placed = ranked(scored, F.col("words") < least_words, F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    drawn = found.filter(F.col("words") >= least_words).count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def corpus_resampling(spark: SparkSession, base_dir: str) -> DataFrame:
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
