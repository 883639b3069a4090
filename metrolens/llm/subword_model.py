"""Document classifier over learned subword embeddings.

A text is the average of the vectors of its hashed words, of its word pairs and
of its 3 and 4 byte n-grams; a softmax over that average gives the class probabilities.
Vectors and output weights are learned together by stochastic gradient
descent in numpy, on a labelled sample of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.common import RollingHash, text_slices, words_by_text

BUCKET_BITS = 17
DIMENSIONS = 8
# At most this many labelled rows train a model.
SAMPLE_ROWS = 3000
# Steps of gradient descent, however few labelled rows there are.
UPDATES = 36_000
LEARNING_RATE = 2.0


def subword_ids(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(bucket, text number boundaries) for n-grams of 3 and 4 bytes, words and word pairs.

    A pair's hash is the difference of its words' hashes in bits, so every
    word that follows itself lands in the same bucket, whatever the word.
    Each entry holds one bucket per feature in text order, and the index of
    each text's first feature (with the total count at the end).
    """
    out = []
    shift = np.uint32(32 - BUCKET_BITS)
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    grams = np.ndarray((len(data),), "<u4", padded, strides=(1,)).astype(np.uint32)
    lengths = np.diff(offsets)
    for n in (3, 4):
        # The last n - 1 places of a text have no whole n-gram.
        whole = np.ones(len(data), bool)
        for back in range(1, n):
            whole[(offsets[1:] - back)[lengths >= back]] = False
        ids = (grams & np.uint32(0xFFFFFF)) * np.uint32(2654435761) if n == 3 else grams * np.uint32(2246822519)
        ids = (ids ^ (ids >> np.uint32(15))) * np.uint32(3266489917)
        counts = np.maximum(lengths - n + 1, 0)
        out.append(((ids >> shift)[whole], np.concatenate([[0], np.cumsum(counts)])))
    starts, ends, owner = words_by_text(data, offsets)
    words = RollingHash(data).of(starts, ends)
    pairs = (words[1:] ^ words[:-1])[owner[1:] == owner[:-1]]
    first = np.searchsorted(owner, np.arange(len(offsets)))
    top = np.uint64(64 - BUCKET_BITS)
    out.append(((words >> top).astype(np.uint32), first))
    out.append(((pairs >> top).astype(np.uint32),
                np.concatenate([[0], np.cumsum(np.maximum(np.diff(first) - 1, 0))])))
    return out


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class SubwordModel:
    """``table``: each bucket's vector times the output weights, as scores of
    the classes; averaging commutes with that product, so a text's scores are
    the mean of its features' rows plus ``bias``."""

    table: np.ndarray
    bias: np.ndarray

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """One row of class probabilities per text; a text without any feature
        gets what the bias says."""
        parts = []
        for _, _, data, offsets in text_slices(column):
            total = np.zeros((len(offsets) - 1, len(self.bias)))
            count = np.zeros(len(offsets) - 1)
            for ids, bounds in subword_ids(data, offsets):
                for k in range(len(self.bias)):
                    total[:, k] += _sums(self.table[k][ids], bounds)
                count += np.diff(bounds)
            parts.append(total / np.maximum(count, 1)[:, None] + self.bias)
        scores = np.concatenate(parts) if parts else np.zeros((0, len(self.bias)))
        scores = np.exp(scores - scores.max(axis=1, initial=-np.inf, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels, ids, counts = batch.column("label").to_pylist(), [], []
        for _, _, data, offsets in text_slices(batch.column("text")):
            features = subword_ids(data, offsets)
            for i in range(len(offsets) - 1):
                own = np.concatenate([f[b[i]:b[i + 1]] for f, b in features])
                found, n = np.unique(own, return_counts=True)
                ids.append(found.astype(np.int32).tobytes())
                counts.append(n.astype(np.int32).tobytes())
        yield pa.RecordBatch.from_pydict({"label": pa.array(labels, pa.int32()), "ids": pa.array(ids, pa.binary()),
                                          "counts": pa.array(counts, pa.binary())})


def train_subword_model(labelled: DataFrame, classes: int, sample_rows: int = SAMPLE_ROWS) -> SubwordModel:
    """Fit on ``labelled`` (text, label from 0 to ``classes`` - 1).

    ``labelled`` must hold at most ``sample_rows`` rows (see ``label_sample``);
    only feature counts of bounded size reach the driver.  Without any row the
    model gives every class the same probability.
    """
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        _count_features, "label int, ids binary, counts binary").take(sample_rows)
    rows.sort(key=lambda r: (r.label, bytes(r.ids), bytes(r.counts)))
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, classes)).astype(np.float32)
    bias = np.zeros(classes, np.float32)
    texts = [(np.frombuffer(r.ids, np.int32), np.frombuffer(r.counts, np.int32), r.label) for r in rows]
    texts = [(ids, (n / n.sum()).astype(np.float32), label) for ids, n, label in texts if len(ids)]
    steps = 0
    while texts and steps < UPDATES:
        for i in rng.permutation(len(texts))[:UPDATES - steps]:
            ids, share, label = texts[i]
            rate = LEARNING_RATE * (1 - steps / UPDATES)
            steps += 1
            own = vectors[ids]
            mean = share @ own
            scores = mean @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            # A feature's step is scaled by its share of the text, taken
            # relative to the largest share, so long texts teach as much as short ones.
            back = output @ error
            vectors[ids] = own - (rate * share / share.max() * 0.05)[:, None] * back
            output -= 0.1 * rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
    return SubwordModel(np.ascontiguousarray((vectors @ output).T), bias.astype(np.float64))


def label_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts of up to ``sample_rows`` labelled documents (text, label), picked
    by a hash of their doc_id, so that the choice is random and repeatable."""
    known = labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.max("label").alias("label"))
    present = docs.select("doc_id").join(known, "doc_id")
    picked = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).distinct()
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
