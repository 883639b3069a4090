"""Hard negatives for contrastive training: near vectors of another label.

Vectors are turned by a random rotation and coded by their signs, one bit per
component.  What a code leaves over is coded by its signs again, LEVELS times.
With each code goes its alignment, the inner product of the coded vector and
the code's unit vector, and at the end the length of the last residual.  A query
times a code follows from popcounts.  The residual adds at most its length times
the query's (Cauchy-Schwarz), so every inner product lies in a known interval.
Only vectors whose interval reaches the wanted scores are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.llm.common import partitions, stored

LEVELS = 5
QUERY_BITS = 6  # bits per component of a query in the popcounts
POSITIVES = NEGATIVES = 5
# A negative scores at least this percentage of its positive, and at most as much.
LEAST_PERCENT = 80
# Most rows and anchors in one task.
BLOCK_ROWS = BLOCK_ANCHORS = 1 << 18
SCALE = 256



def rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def sign_codes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows, levels, words), alignments (rows, levels) and lengths of the last residuals."""
    root = np.sqrt(turned.shape[1])
    rest, codes, alignments = turned.copy(), [], []
    for _ in range(LEVELS):
        plus = rest >= 0
        codes.append(_packed(plus))
        alignments.append(np.abs(rest).sum(axis=1) / root)
        rest -= np.where(plus, 1, -1) * (alignments[-1] / root)[:, None]
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


class Block:
    """The coded vectors of one block, ordered by label; each vec_id counts once."""

    def __init__(self, table: pa.Table):
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        order = np.lexsort((labels, ids))
        order = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order][:1] - 1))]
        order = order[np.argsort(labels[order], kind="stable")]
        self.ids, self.labels = ids[order], labels[order]
        self.vectors, codes, self.alignments, self.rest = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind).reshape(len(ids), -1)[order]
            for name, kind in (("vector", np.int64), ("codes", np.uint64), ("alignments", np.float64), ("rest", np.float64)))
        # By word, level and row, so that each popcount runs over whole columns.
        self.codes = np.ascontiguousarray(codes.reshape(len(order), LEVELS, -1).transpose(2, 1, 0))
        self.alignments = np.ascontiguousarray(self.alignments.T)
        self.ones = np.bitwise_count(self.codes).sum(axis=0, dtype=np.int32)

    def intervals(self, query: np.ndarray, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of a turned query with each vector."""
        width, low = len(query), float(query.min())
        step = max(float(query.max()) - low, 1e-9) / ((1 << QUERY_BITS) - 1)
        steps = np.rint((query - low) / step).astype(np.int64)
        planes = _packed(steps >> np.arange(QUERY_BITS)[:, None] & 1)
        codes, alignments = self.codes[:, :, rows], self.alignments[:, rows]
        # Sum of the query's steps where a code has a 1.
        inside = np.zeros(alignments.shape, np.int32)
        for bit, plane in enumerate(planes):
            for word, mask in zip(codes, plane, strict=True):
                inside += np.left_shift(np.bitwise_count(word & mask), bit, dtype=np.int32)
        along = 2 * (step * inside + low * self.ones[:, rows]) - (step * int(steps.sum()) + low * width)
        middle = (along * alignments).sum(axis=0) / np.sqrt(width)
        error = np.abs(query - low - step * steps).sum() / np.sqrt(width)
        reach = np.linalg.norm(query) * self.rest[rows, 0] + error * alignments.sum(axis=0)
        reach += 1e-9 * (1 + np.abs(middle) + reach)  # rounding
        return middle - reach, middle + reach

    def positives(self, query: np.ndarray, vector: np.ndarray, own_id: int, label: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best other rows of the label."""
        rows = slice(*np.searchsorted(self.labels, [label, label + 1]))
        low, high = self.intervals(query, rows)
        other = self.ids[rows] != own_id
        if other.sum() > POSITIVES:
            high[~other] = -np.inf
            other &= high >= np.partition(low[other], -POSITIVES)[-POSITIVES]
        found = np.flatnonzero(other) + rows.start
        return self._best(found, self.vectors[found] @ vector, POSITIVES)

    def negatives(self, query: np.ndarray, vector: np.ndarray, label: int, scores: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the best rows of other labels below each positive's score."""
        low, high = self.intervals(query, slice(None))
        found = np.flatnonzero((100 * high >= LEAST_PERCENT * scores.min()) & (low <= scores.max()) & (self.labels != label))
        exact = self.vectors[found] @ vector
        near = [(LEAST_PERCENT * s <= 100 * exact) & (exact <= s) for s in scores]
        return [self._best(found[n], exact[n], NEGATIVES) for n in near]

    def _best(self, rows: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((self.ids[rows], -scores))[:most]
        return self.ids[rows[order]], scores[order]


def _anchors(table: pa.Table, turn: np.ndarray) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    seen = set()
    for batch in table.to_batches(max_chunksize=1024):
        for row in batch.to_pylist():
            if row["vec_id"] not in seen:
                seen.add(row["vec_id"])
                vector = np.frombuffer(row["vector"], np.int64)
                yield row, vector @ turn, vector


def code_vectors(vectors: DataFrame, turn: np.ndarray) -> DataFrame:
    """Integer components, codes, alignments and residual length of every vector, each as bytes."""
    width = len(turn)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            filled = np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]
            whole = np.zeros(filled.shape, np.int64)
            whole[filled] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            parts = [whole, *sign_codes(whole @ turn)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), *(pa.array([row.tobytes() for row in part], pa.binary()) for part in parts)],
                ["vec_id", "label", "vector", "codes", "alignments", "rest"])

    return vectors.mapInArrow(code, "vec_id long, label long, vector binary, codes binary, alignments binary, rest binary")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's positives.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors
    by their vec_id.  A score is the inner product of two vectors whose components
    are floor(SCALE * x).  An anchor's positives are the POSITIVES best other rows of its label.  For each
    of them, the NEGATIVES best rows of other labels are returned that score at
    most as much and at least LEAST_PERCENT of it: anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score.  Among equal
    scores the smaller vec_id comes first.

    Every row is searched.  Rows with a null vec_id or label, or with a null or
    non-finite component, take no part.  A shorter vector counts as filled up
    with zeros.  Of rows that share a vec_id, the one with the smallest label counts.  Scores
    must fit into 64 bits.  An empty table gives an empty result.

    Rows and anchors are dealt into blocks of bounded size, and each pair of
    blocks is one task's work, whatever the labels.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").dropna().filter(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))")
    size = usable.agg(F.count("*").alias("rows"), F.count(F.when(is_anchor, 1)).alias("anchors"),
                      F.max(F.size("embedding")).alias("width")).first()
    turn = rotation(max(size["width"] or 0, 1))
    coded = stored(code_vectors(usable, turn), "coded-vectors")
    row_blocks = max(-(-size["rows"] // BLOCK_ROWS), 2 * partitions(spark))
    anchor_blocks = max(-(-size["anchors"] // BLOCK_ANCHORS), 1)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in one block of its own kind, once for every block of the other kind."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("row_block", "anchor_block")

    searched = dealt(coded, "row_block", row_blocks, "anchor_block", anchor_blocks)

    def find_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        block, out = Block(rows), []
        for row, query, vector in _anchors(anchors, turn) if len(rows) else ():
            ids, scores = block.positives(query, vector, row["vec_id"], row["label"])
            out += [(row["vec_id"], i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        block, out = Block(rows), []
        for row, query, vector in _anchors(anchors, turn) if len(rows) else ():
            pairs = [(p["positive_id"], p["positive_score"]) for p in row["positives"]]
            found = block.negatives(query, vector, row["label"], np.array([s for _, s in pairs]))
            out += [(row["vec_id"], *pair, i, s) for pair, (ids, scores) in zip(pairs, found, strict=True)
                    for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    # The smallest label of a repeated vec_id counts, as in the blocks.
    anchors = coded.filter(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
    near = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(searched).applyInArrow(
        find_positives, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= POSITIVES).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = stored(anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).cogroup(searched).applyInArrow(
        find_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)
