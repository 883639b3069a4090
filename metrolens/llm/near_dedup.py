"""Near-duplicate classes of documents by banded BagMinHash signatures."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.bagminhash import BANDS, band_keys, overlap, shingles, signatures
from metrolens.llm.common import in_filter, slot_bitmaps, slot_of, stored, text_slices
from metrolens.sources.tables import read_table

# Least weighted Jaccard similarity of two linked texts.
SIMILARITY = 0.8
# Least share of the shingles of two linked texts, counted together, that both have.
OVERLAP = SIMILARITY / (1 + SIMILARITY)
SLACK = 1e-6  # for rounding
# Shingle frequencies are kept for so many hash slots (a byte each), whatever the size of the corpus.
FREQUENCY_SLOTS = 1 << 22
# Texts are told apart by size in steps of this ratio when their shingles are matched.
SIZE_STEP = 1.02


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys, sizes = [], [], []
        for _, _, data, offsets in text_slices(batch.column("text")):
            raw = data.tobytes()
            ids += [hashlib.md5(raw[a:b]).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            owner, hashes, counts = shingles(data, offsets)
            keys.append(band_keys(signatures(owner, hashes, counts, len(offsets) - 1)))
            sizes.append(np.bincount(owner, counts, len(offsets) - 1).astype(np.int64))
        flat = pa.array(np.concatenate(keys).ravel() if keys else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(ids, pa.binary()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * BANDS, pa.int32()), flat),
             pa.array(np.concatenate(sizes) if sizes else np.zeros(0, np.int64))],
            ["doc_id", "text_id", "bands", "size"])


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle multisets overlap enough."""
    for batch in batches:
        sides = []
        for name in ("hub_text", "text"):
            bags = []
            for _, _, data, offsets in text_slices(batch.column(name)):
                owner, hashes, counts = shingles(data, offsets)
                first = np.searchsorted(owner, np.arange(len(offsets)))
                bags += [(hashes[a:b], counts[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            sides.append(bags)
        same = pa.array([overlap(a, b) >= SIMILARITY for a, b in zip(*sides, strict=True)], pa.bool_())
        yield batch.select(["hub", "doc_id"]).filter(same)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (hub, doc_id) whose texts are similar enough."""
    id_type = pairs.schema["doc_id"].dataType.simpleString()
    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub")
    return both.select("hub", "doc_id", "hub_text", "text").mapInArrow(_similar, f"hub {id_type}, doc_id {id_type}")


def _with_hubs(members: DataFrame) -> DataFrame:
    """Members and the hub of their bucket: the one that shares buckets with the
    most others.  In a group of copies that is the text the others were made from."""
    buckets = members.groupBy("bucket").agg(F.max(F.struct("company", "doc_id", "size")).alias("top")).select(
        F.bitwise_not("bucket").alias("at"), F.col("top.doc_id").alias("hub"), F.col("top.size").alias("hub_size"))
    return members.withColumn("at", F.bitwise_not("bucket")).join(buckets, "at").drop("at").filter("doc_id != hub")


def _contested(members: DataFrame) -> DataFrame:
    """Members of buckets that hold several classes."""
    several = members.groupBy("bucket").agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("low != high")
    return members.withColumn("at", F.bitwise_not("bucket")).join(
        several.select(F.bitwise_not("bucket").alias("at")), "at", "left_semi").drop("at")


def _shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """How many distinct shingles of all texts fall into each hash slot, as a power of 2 (0 for one or none)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_SLOTS, np.int32)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                np.add.at(total, (shingles(data, offsets)[1] % FREQUENCY_SLOTS).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["slot", "n"])

    sums = texts.select("text").mapInArrow(count, "slot int, n int").groupBy("slot").agg(F.sum("n").alias("n"))
    found = sums.filter("n > 1").select("slot", F.ceil(F.log2("n")).cast("byte").alias("power")).toArrow()
    out = np.zeros(FREQUENCY_SLOTS, np.uint8)
    out[found["slot"].to_numpy()] = found["power"].to_numpy()
    return out


def _rare_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text, as many as can be missing from a similar one.

    Shingles are taken in one order for all texts, rare ones first.  ``before``
    counts a text's shingles that come earlier.  Let s be the first that two
    texts share.  What comes before s in either text is missing from the other.
    So both texts have at most size - before shingles in common.
    """
    frequency = _shingle_frequencies(texts)

    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column("text")):
                owner, hashes, counts = shingles(data, offsets)
                often = frequency[(hashes % FREQUENCY_SLOTS).astype(np.int64)]
                order = np.lexsort((hashes, often, owner))
                owner, hashes, counts, often = owner[order], hashes[order], counts[order], often[order]
                sizes = np.bincount(owner, counts, len(offsets) - 1).astype(np.int64)
                before = np.cumsum(counts) - counts
                before -= (np.cumsum(sizes) - sizes)[owner]
                keep = np.flatnonzero((before <= (1 - SIMILARITY) * sizes[owner] + SLACK) & (often > 0))
                rows = pa.array(owner[keep] + first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[keep].view(np.int64)), batch.column("doc_id").take(rows), batch.column("class_id").take(rows),
                     pa.array(sizes[owner[keep]]), pa.array(before[keep])], ["shingle", "doc_id", "class_id", "size", "before"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(pick, f"shingle long, doc_id {id_type}, class_id {id_type}, size long, before long")


def _pairs_across_classes(texts: DataFrame) -> DataFrame:
    """All pairs (hub, doc_id) of different classes that may be similar enough.

    Every such pair has its first common shingle among the rare ones of both
    texts.  The smaller text is filed under that shingle and its own size, the
    larger one under all sizes that its ``before`` still allows.
    """
    rare = stored(_rare_shingles(texts), "rare-shingles")

    def step(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")

    smaller = rare.filter(F.col("before") <= (1 - 2 * OVERLAP) * F.col("size") + SLACK).withColumn("step", step(F.col("size")))
    most = F.least(F.col("size"), (F.col("size") - F.col("before")) / OVERLAP - F.col("size") + SLACK)
    least = SIMILARITY * F.col("size") - SLACK
    larger = rare.filter(most >= least).withColumn("step", F.explode(F.sequence(step(least), step(most))))
    both = stored(smaller.withColumn("small", F.lit(True)).unionByName(larger.withColumn("small", F.lit(False))).withColumn(
        "key", F.xxhash64("shingle", "step")), "filed-shingles")
    # Texts of the largest class under a key needn't meet each other.
    main = both.groupBy("key", "class_id").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "class_id"))["class_id"].alias("main"), F.count("*").alias("classes")).filter("classes > 1")
    both = stored(both.join(main.select("key", "main"), "key").withColumn("main", F.col("class_id") == F.col("main")), "contested-shingles")
    small = both.filter("small").select(F.bitwise_not("key").alias("at"), *(F.col(c).alias(f"hub_{c}") for c in ("class_id", "size", "before", "main")),
                                        F.col("doc_id").alias("hub"))
    large = both.filter("NOT small").withColumn("at", F.bitwise_not("key"))
    alike = OVERLAP * (F.col("size") + F.col("hub_size")) - SLACK
    fits = (F.col("class_id") != F.col("hub_class_id")) & (F.col("hub_size") <= F.col("size")) & (
        F.col("size") - F.col("before") >= alike) & (F.col("hub_size") - F.col("hub_before") >= alike)
    pairs = large.filter("NOT main").join(small, "at").filter(fits).select("hub", "doc_id").unionAll(
        large.filter("main").join(small.filter("NOT hub_main"), "at").filter(fits).select("hub", "doc_id"))
    return pairs.select(F.least("hub", "doc_id").alias("hub"), F.greatest("hub", "doc_id").alias("doc_id")).distinct()


def connected_classes(links: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every document in ``links`` (hub, doc_id).

    The class_id is the smallest doc_id that links lead to.  Each step takes the
    smallest label among a document's neighbours and then that label's own
    label, so paths halve; the steps end when no label changes.
    """
    links = links.select("hub", "doc_id")
    edges = stored(links.unionAll(links.select("doc_id", "hub")).toDF("doc_id", "other").distinct(), "links")
    labels = stored(edges.groupBy("doc_id").agg(F.least("doc_id", F.min("other")).alias("class_id")), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("doc_id", "other"), "other").groupBy("doc_id").agg(
            F.min("class_id").alias("near"))
        lower = labels.join(near, "doc_id").select("doc_id", "class_id", F.least("class_id", "near").alias("next"))
        jump = labels.select(F.col("doc_id").alias("next"), F.col("class_id").alias("onward"))
        moved = stored(lower.join(jump, "next", "left").select(
            "doc_id", F.least("next", "onward").alias("next"), "class_id"), "labels")
        labels = moved.select("doc_id", F.col("next").alias("class_id"))
        if moved.filter("next != class_id").isEmpty():
            return labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of near-duplicate texts for every document.

    Two texts are linked when the multisets of their five-word shingles have a
    weighted Jaccard similarity of SIMILARITY or more; a class is everything
    that links lead to.  Returns one row per document: doc_id, class_id (the
    smallest doc_id of the class) and kept (whether it is that document).

    Texts that share a bucket are compared with its hub first.  Those that are
    not in one class then are matched by their rare shingles, which leaves out no
    similar pair.  So a family of successive edits is one class, also if no text
    in it resembles all others.

    Equal texts share a class and are compared once.  A null text counts as
    empty, and texts without words are all alike.  A text of fewer than five
    words equals only texts of the same words.  Rows that share a doc_id share
    its links.  A row without a doc_id gets a class only from an equal text.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        _sign, f"doc_id {id_type}, text_id binary, bands array<bigint>, size long"), "signatures")
    texts = stored(signed.groupBy("text_id").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("size").alias("size")), "texts")

    placed = texts.filter("first_id IS NOT NULL").select(F.col("first_id").alias("doc_id"), "size", F.explode("bands").alias("bucket"))
    crowded = placed.groupBy("bucket").count().filter("count > 1").select(F.bitwise_not("bucket").alias("at"), "count")
    shared = stored(placed.withColumn("at", F.bitwise_not("bucket")).join(crowded, "at").select(
        "doc_id", "size", "bucket", "count"), "buckets")
    company = shared.groupBy("doc_id").agg(F.sum("count").alias("company"))
    members = stored(_with_hubs(shared.select("doc_id", "size", "bucket").join(company, "doc_id")), "members")
    # A filter of bounded size picks the texts to compare, so the others never
    # are shuffled; the few that slip through meet no partner later.
    crowd = slot_bitmaps(company.select(slot_of(F.xxhash64("doc_id")).alias("slot")))
    wanted = stored(in_filter(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                              F.xxhash64("doc_id"), crowd), "member-texts")

    # First every text meets the hubs of its buckets, which links most copies.
    near = members.filter(F.least("size", "hub_size") >= SIMILARITY * F.greatest("size", "hub_size") - SLACK)
    found = stored(_verified(near.select("hub", "doc_id").distinct(), wanted), "found")
    classes = connected_classes(found)

    # Then the others of a bucket that aren't in one class yet.
    left = _contested(members.select("doc_id", "bucket").join(classes, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id"))).select("doc_id", "class_id").distinct()
    more = stored(_verified(_pairs_across_classes(stored(wanted.join(left, "doc_id"), "contested-texts")), wanted), "found")
    if not more.isEmpty():
        # Earlier classes go in as links to their smallest doc_id, which keeps paths short.
        classes = connected_classes(more.unionByName(classes.withColumnRenamed("class_id", "hub")))

    named = texts.select("text_id", "first_id").join(
        classes.select(F.col("doc_id").alias("first_id"), "class_id"), "first_id", "left").select(
        F.reverse(F.hex("text_id")).alias("key"), F.coalesce("class_id", "first_id").alias("class_id"))
    return signed.select("doc_id", F.reverse(F.hex("text_id")).alias("key")).join(named, "key").select(
        "doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicates(read_table(spark, base_dir, "documents"))
