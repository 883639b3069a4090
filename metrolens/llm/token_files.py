"""Token ids of whole documents, written as compressed files and read back.

A file set is a folder of Parquet files, so writes are atomic and any store
that Spark knows will do.  Each row is one frame of ``range_coder``: the
documents in it in ascending doc_id order, the number of ids of each, the counts
of all ids, and the coded blocks with a CRC-32 each.  Only a document that is
longer than a frame goes on into the next one.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrolens.llm import range_coder
from metrolens.llm.range_coder import BLOCK_IDS, FRAME_BLOCKS
from metrolens.session import run_dir
from metrolens.sources.tables import read_table

FRAME_IDS = BLOCK_IDS * FRAME_BLOCKS
# Texts are tokenized in groups of about this many bytes, and so many words or
# texts at once: a tokenizer's results take far more memory than the ids in them.
GROUP_BYTES = 4 << 20
WORDS_AT_ONCE, TEXTS_AT_ONCE = 1 << 14, 32
KNOWN_WORDS = 1 << 20

FRAME_COLUMNS = ("part int, frame int, first_id long, first_document long, doc_ids array<{id}>, lengths array<long>, "
                 "used_ids array<int>, counts array<int>, blocks array<binary>, checks array<long>, begun boolean, open boolean")


def _ragged(values: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The values of the given rows, one after the other; row k has the next ``lengths[k]`` values."""
    sizes = lengths[rows]
    ends = np.cumsum(sizes)
    shift = (np.cumsum(lengths) - lengths)[rows] - (ends - sizes)
    return values[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(shift, sizes)]


class _Encoder:
    """A tokenizer that remembers the ids of about the first KNOWN_WORDS distinct words it was given."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.words = pa.array([], pa.large_string())
        self.ids, self.sizes = np.array([], np.int32), np.array([], np.int64)

    def encode(self, entries: list[str], at_once: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the entries in a row, and how many each entry has."""
        ids, sizes = [np.array([], np.int32)], []
        for k in range(0, len(entries), at_once):
            coded = [x.ids for x in self.tokenizer.encode_batch_fast(entries[k:k + at_once], add_special_tokens=False)]
            sizes += map(len, coded)
            ids.append(np.fromiter(itertools.chain.from_iterable(coded), np.int32))
        return np.concatenate(ids), np.array(sizes, np.int64)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and sizes of some entries, and the entry of each of the distinct words."""
        rows = pc.index_in(words, value_set=self.words)
        new = words.filter(rows.is_null())
        ids, sizes = self.encode(new.to_pylist(), WORDS_AT_ONCE)
        ids, sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        rows = pc.fill_null(rows, -1).to_numpy().astype(np.int64)
        rows[rows < 0] = np.arange(len(self.words), len(sizes))
        if len(self.words) < KNOWN_WORDS:
            self.words, self.ids, self.sizes = pa.concat_arrays([self.words, new]), ids, sizes
        return ids, sizes, rows


@functools.lru_cache(1)
def _encoder(content: str) -> _Encoder:
    """The encoder of a Python worker, which keeps it from one task to the next."""
    return _Encoder(content)


def encode_texts(texts: pa.Array, encoder: _Encoder, end_id: int, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in a row, and how many each text has with its end id.

    ``by_word`` encodes every distinct word once.  It gives the same ids if the
    tokenizer drops white space and never joins what white space parts.
    """
    if by_word:
        pieces = pc.ascii_split_whitespace(texts)
        words = pieces.flatten().dictionary_encode()
        ids, sizes, entries = encoder.encode_words(words.dictionary)
        rows, per_text = entries[words.indices.to_numpy()], pc.list_value_length(pieces).to_numpy()
    else:
        ids, sizes = encoder.encode(texts.to_pylist(), TEXTS_AT_ONCE)
        rows, per_text = np.arange(len(texts)), np.ones(len(texts), np.int64)
    # The end id is one more entry, which follows the last piece of every text.
    ids, sizes = np.append(ids, np.int32(end_id)), np.append(sizes, 1)
    ends = np.cumsum(per_text)
    rows = np.insert(rows, ends, len(sizes) - 1)
    before = np.concatenate([[0], np.cumsum(sizes[rows])])
    return _ragged(ids, sizes, rows), np.diff(before[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])])


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.Array]]:
    """(part, doc_ids, texts) of some documents at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                texts = pc.fill_null(batch.column("text")[a:b], "").cast(pa.large_string())
                yield batch.column("part")[0].as_py(), batch.column("doc_id")[a:b], texts


class _Frames:
    """Collects the documents of one part and turns them into frame rows."""

    def __init__(self, schema: pa.Schema, part: int):
        self.schema, self.part = schema, part
        self.frame = self.first_id = self.first_document = 0
        self.ids: list[np.ndarray] = []
        self.documents: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []
        self.size, self.begun = 0, False

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> Iterator[pa.RecordBatch]:
        while self.size + len(ids) > FRAME_IDS:
            ends = np.cumsum(lengths)
            whole = int(np.searchsorted(ends, FRAME_IDS - self.size, "right"))
            if whole or self.size:
                cut = int(ends[whole - 1]) if whole else 0
                self._take(doc_ids[:whole], ids[:cut], lengths[:whole])
                yield self.row(False)
                doc_ids, ids, lengths = doc_ids[whole:], ids[cut:], lengths[whole:]
            else:  # a document that no frame can hold
                self._take(doc_ids[:1], ids[:FRAME_IDS], np.array([FRAME_IDS]))
                yield self.row(True)
                ids, lengths = ids[FRAME_IDS:], np.concatenate([lengths[:1] - FRAME_IDS, lengths[1:]])
        self._take(doc_ids, ids, lengths)

    def _take(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.documents.append(doc_ids)
        self.ids.append(ids.astype(np.int32))
        self.lengths.append(lengths)
        self.size += len(ids)

    def row(self, goes_on: bool) -> pa.RecordBatch:
        lengths = np.concatenate(self.lengths)
        blocks = -(-self.size // BLOCK_IDS)
        table = np.zeros(blocks * BLOCK_IDS, np.int32)
        table[:self.size] = np.concatenate(self.ids)
        counts = np.bincount(table)
        used = np.flatnonzero(counts)
        table = table.reshape(blocks, BLOCK_IDS)
        values = [self.part, self.frame, self.first_id, self.first_document, pa.concat_arrays(self.documents).to_pylist(),
                  lengths, used, counts[used], range_coder.encode(table, counts),
                  [zlib.crc32(row.astype("<u4")) for row in table], self.begun, goes_on]
        self.frame += 1
        self.first_id += self.size
        self.first_document += len(lengths) - goes_on
        self.begun, self.size = goes_on, 0
        self.ids, self.documents, self.lengths = [], [], []
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, self.schema, strict=True)], schema=self.schema)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, by_word: bool = False) -> None:
    """Tokenize every whole text and write the ids, in ascending doc_id order, to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizers JSON file.  Every document gets
    ``end_id`` after its own ids.  A null text counts as empty and has only that
    one.  Rows that repeat a doc_id are documents of their own, next to each
    other.  A row without a doc_id comes first.  Other columns are ignored.  For
    an empty table the folder holds no frames.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = FRAME_COLUMNS.format(id=id_type)
    schema = docs.sparkSession.createDataFrame([], columns).toArrow().schema

    def frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task per core.  More threads only cost memory, which they keep.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(tokenizer)
        open_frame = None
        for part, doc_ids, texts in _groups(batches):
            open_frame = open_frame or _Frames(schema, part)
            yield from open_frame.add(doc_ids, *encode_texts(texts, encoder, end_id, by_word))
        if open_frame and open_frame.size:
            yield open_frame.row(False)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(frames, columns).write.parquet(path)


def _decoded(row: dict) -> np.ndarray:
    counts = np.zeros(max(row["used_ids"]) + 1, np.int64)
    counts[row["used_ids"]] = row["counts"]
    ids = range_coder.decode(row["blocks"], counts).astype("<u4", order="C")
    for k, (own, check) in enumerate(zip(ids, row["checks"], strict=True)):
        if zlib.crc32(own) != check:
            raise ValueError(f"token file damaged: part {row['part']}, frame {row['frame']}, block {k}")
    return ids.reshape(-1)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (unsigned 32-bit
    little-endian integers) of every document in the folder.

    A block whose checksum doesn't match ends the read with an error that names it.
    """
    frames = spark.read.parquet(path)
    id_type = frames.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                ids, lengths = _decoded(row), np.array(row["lengths"], np.int64)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                number = len(lengths)
                whole = np.ones(number, bool)
                whole[0] &= not row["begun"]
                whole[-1] &= not row["open"]
                buffers = [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * number, pa.int32()), pa.array([row["frame"]] * number, pa.int32()),
                     pa.array(row["first_document"] + np.arange(number)), batch.column("doc_ids")[k].values,
                     pa.array(row["first_id"] + ends[:-1]),
                     pa.Array.from_buffers(pa.large_binary(), number, buffers).cast(pa.binary()), pa.array(whole)],
                    ["part", "frame", "number", "doc_id", "start", "ids", "whole"])

    # Only frames that share a document have pieces to put together.
    piece = f"part int, frame int, number long, doc_id {id_type}, start long, ids binary, whole boolean"
    pieces = frames.filter("begun OR open").mapInArrow(documents, piece)
    joined = pieces.filter("NOT whole").groupBy("part", "number").agg(
        F.first("doc_id").alias("doc_id"), F.min("start").alias("start"),
        F.array_sort(F.collect_list(F.struct("frame", "ids"))).alias("pieces")).select(
        "part", "doc_id", "start", F.expr("aggregate(pieces, X'', (all, piece) -> all || piece.ids)").alias("ids"))
    whole = frames.mapInArrow(documents, piece).filter("whole").select("part", "doc_id", "start", "ids")
    # One row per part: its first id, counted over all parts.  It goes to the ids, which are far too many to be shuffled.
    totals = frames.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("n")).select(
        "part", F.expr("sum(n) OVER (ORDER BY part) - n").alias("before"))
    return whole.unionByName(joined).join(F.broadcast(totals), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "ids")


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files and describe every document as read back from them."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), 1, by_word=True)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
