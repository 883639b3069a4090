"""Turn a raw document table into a training mix, one stored stage at a time.

Every stage reads what the one before it kept:

1. quality: drop documents that the quality classifier rejects
2. exact_copies: of equal texts keep one
3. near_copies: of every class of near duplicates keep one
4. benchmarks: drop documents that repeat a benchmark item
5. mix: how often each document goes into a mix with the target domain shares

A null text counts as empty.  Rows that share a doc_id but not their text are
documents of their own, and rows that share both are one.  Empty tables give an
empty mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from metrolens.session import job_dir
from metrolens.sources.tables import read_table


# Target share of tokens by domain in the final mix.  Poor documents are gone by
# then, so only toxic ones are held down, to half of their share at most.
MIX_TARGETS = {"plain": 0.94, "toxic": 0.06}
MOST_OF_SHARE = {"toxic": 0.5}


def _row_key() -> Column:
    """Names a row by doc_id and text, in the order of doc_id: a doc_id may stand for several texts."""
    return F.concat_ws(":", F.lpad(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 20, "0"),
                       F.hex(F.xxhash64(F.coalesce("text", F.lit("")))))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key().alias("doc_id"), "text")


def _among(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The documents whose row key is the doc_id of a row in ``rows`` (left_semi) or isn't (left_anti)."""
    name = "_".join(["row", *docs.columns])  # no column of docs has this name
    return docs.join(rows.select(F.col("doc_id").alias(name)).distinct(), _row_key() == F.col(name), how)


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts.  All rows with the same text are treated alike."""
    return quality.acceptable_documents(docs, read_table(spark, base_dir, "labels"))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each text, that with the largest doc_id.  A null text counts as empty."""
    groups = exact_dedup.exact_duplicates(_keyed(docs)).filter("group_size > 1")
    # Rows that are equal in doc_id and text, too, all count as kept there.
    twice = groups.filter("kept").groupBy("doc_id").count().filter("count > 1")
    rest = _among(docs, groups.filter("NOT kept").select("doc_id").union(twice.select("doc_id")), "left_anti")
    return rest.unionByName(_among(docs, twice, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each class of near duplicates, that with the smallest doc_id."""
    return _among(docs, near_dedup.near_duplicates(_keyed(docs)).filter("NOT kept"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return _among(docs, decontamination.find_passages(_keyed(docs), read_table(spark, base_dir, "benchmark")), "left_anti")


def mix_domains(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """doc_id, rate and copies of every document that is in the mix."""
    labelled = read_table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label")).filter("label IN (0, 1)")
    return mixing.mix_to_targets(docs, labelled, MIX_TARGETS, MOST_OF_SHARE).filter("copies > 0")


STAGES = [
    ("quality", keep_good),
    ("exact_copies", keep_one_of_equal),
    ("near_copies", keep_one_of_similar),
    ("benchmarks", drop_benchmark_leaks),
    ("mix", mix_domains),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, base_dir, "documents")
    home = job_dir(spark, "llm", f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{home}/{name}")
        docs = spark.read.parquet(f"{home}/{name}")
    return docs
