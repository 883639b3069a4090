"""Exact deduplication of whole texts behind a Bloom filter of repeated hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.common import has_bit, slot_bitmaps, slot_of, stored
from metrolens.sources.tables import read_table


def _slots(sha: str = "text_sha256") -> list[Column]:
    return [slot_of(F.xxhash64(sha, F.lit(seed))) for seed in (1, 2)]


def repeated_slots(hashed: DataFrame) -> DataFrame:
    """First pass: the filter's slots that two or more rows fall into, as
    bitmaps of 32,768 slots each (``bucket``, ``bits``)."""
    slots = hashed.select(F.explode(F.array(*_slots())).alias("slot"))
    twice = slots.groupBy("slot").count().filter("count > 1")
    return slot_bitmaps(twice)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with the same text; the largest doc_id of each group stays.

    Returns one row per document: doc_id, keep_id (the document that stays),
    group_size, kept and text_sha256.  The first pass builds a Bloom filter of
    hashes that occur more than once; the second tests every row against it.
    Rows it clears are unique and pass straight through; only the others are
    shuffled and grouped.

    A null text counts as empty, and all empty texts are equal.  Rows that
    share a doc_id with their group's largest all count as kept.  A null
    doc_id never stays unless its whole group has none.  Other columns are ignored.
    """
    hashed = stored(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")),
                    "text-hashes")
    filters = F.broadcast(repeated_slots(hashed))
    tested = hashed
    for i, slot in enumerate(_slots()):
        part = filters.select(F.col("bucket").alias(f"b{i}"), F.col("bits").alias(f"bits{i}"))
        tested = tested.withColumn(f"s{i}", slot).join(part, F.bitmap_bucket_number(f"s{i}") == F.col(f"b{i}"), "left")
    hit = [F.coalesce(has_bit(F.col(f"bits{i}"), F.bitmap_bit_position(f"s{i}")), F.lit(False)) for i in range(2)]
    tested = tested.select("doc_id", "text_sha256", (hit[0] & hit[1]).alias("maybe"))

    single = tested.filter(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = tested.filter("maybe").select("doc_id", "text_sha256")
    # A key of its own gives the join a fresh exchange on both sides, so that
    # Spark can split the partition of a text with very many copies.
    groups = maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select(F.reverse("text_sha256").alias("key"), "keep_id", "group_size")
    grouped = maybe.withColumn("key", F.reverse("text_sha256")).join(groups, "key").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return single.unionByName(grouped)


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_duplicates(read_table(spark, base_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW g AS (PARTITION BY coalesce(text, ''))
"""
