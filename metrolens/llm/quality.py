"""Quality scores of documents from a subword-embedding classifier."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.subword_model import SAMPLE_ROWS, SubwordModel, label_sample, train_subword_model
from metrolens.sources.tables import read_table

# A document is acceptable from this score on.
ACCEPT_SCORE = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SubwordModel:
    """Learn quality from the texts of at most ``sample_rows`` labelled
    documents (doc_id, quality: 1 good, 0 poor) outside the held-out fifth."""
    train = labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label")).filter("label in (0, 1)")
    return train_subword_model(label_sample(docs, train, sample_rows), classes=2, sample_rows=sample_rows)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality from its text alone.

    Returns one row per document: doc_id, held_out, score (0 to 1, higher is
    better) and predicted (1 from ACCEPT_SCORE on).

    A null text counts as empty; empty texts all get the same score.  Rows
    with a null doc_id are scored too.  Without usable labels every score is 0.5.
    """
    model = fit_quality_model(docs, labels)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = model.probabilities(batch.column("text"))[:, 1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(good)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))


def acceptable_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score ACCEPT_SCORE or more, with all their columns."""
    model = fit_quality_model(docs, labels)

    def accept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.probabilities(batch.column("text"))[:, 1] >= ACCEPT_SCORE))

    return docs.mapInArrow(accept, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
