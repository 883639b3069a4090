"""Removal of passages that start earlier in the corpus.

Passages are compared as UTF-8 bytes.  Every window of WINDOW bytes is filed
under its anchor, the substring of ANCHOR bytes in it with the smallest hash, so
equal windows meet under the same anchor.  Anchors that occur once are done
with.  The pieces of text around the others are brought together by anchor.
Equal pieces collapse (where an anchor has no other, a hash stands in for the
text), and a Burrows-Wheeler transform of different ones finds the windows they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.common import (
    RollingHash,
    collected_filter,
    may_hold,
    partitions,
    slot_bitmaps,
    slot_of,
    stored,
    text_slices,
)
from metrolens.llm.suffix_intervals import repeated_windows
from metrolens.sources.tables import read_table

WINDOW = 100
ANCHOR = 32
# Different pieces are indexed together up to about this many bytes.
INDEX_BYTES = 1 << 20
PLACE_BITS = 20


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text number, first window, windows, anchor hash, hash of all their bytes) of each run of windows with one anchor."""
    rolling = RollingHash(data)
    hashes = rolling.windows(ANCHOR)
    starts = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    if not starts.sum():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    # The place in the low bits makes the leftmost of equal anchors win.
    places = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~places) | (np.arange(len(hashes), dtype=np.uint64) & places)
    width, span = WINDOW - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    text = np.repeat(np.arange(len(starts)), starts)
    window = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts) + offsets[text]
    chosen = least[window]
    first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])]))
    count = np.diff(np.append(first, len(text)))
    begin = window[first]
    anchor = begin + (((chosen[first] & places).astype(np.int64) - begin) & int(places))
    whole = rolling.of(begin, begin + count + WINDOW - 1)
    return text[first], begin - offsets[text[first]], count, hashes[anchor].view(np.int64), whole.view(np.int64)


def _anchor_finder(repeated: Broadcast | None = None):
    """Rows of all runs, or of those whose anchor may be in the filter ``repeated``."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, _, data, offsets in text_slices(batch.column("text")):
                runs = anchored_runs(data, offsets)
                if repeated:
                    often = may_hold(repeated.value, runs[3].view(np.uint64))
                    runs = tuple(x[often] for x in runs)
                text, begin, count, anchor, whole = runs
                rows = pa.array(text + first_row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(whole), batch.column("doc_id").take(rows), batch.column("tag").take(rows),
                     pa.array(begin, pa.int32()), pa.array(count, pa.int32())],
                    ["anchor", "whole", "doc_id", "tag", "begin", "windows"])

    return find


def _cut_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each repeated anchor.  Of equal pieces in a batch only
    the earliest carries its text; the others are repeats whatever comes."""
    for batch in batches:
        batch = batch.filter(batch.column("runs").is_valid())
        ids, tags = batch.column("doc_id").to_pylist(), batch.column("tag").to_pylist()
        earliest: dict[bytes, int] = {}
        rows: list[list] = []
        for i, runs in enumerate(batch.column("runs")):
            text = batch.column("text")[i].as_py().encode()
            fields = runs.values
            for begin, windows, anchor, whole, alone in sorted(zip(*(fields.field(k).to_pylist() for k in range(5)), strict=True)):
                piece = whole.to_bytes(8, "little", signed=True) if alone else text[begin:begin + windows + WINDOW - 1]
                key = anchor.to_bytes(8, "little", signed=True) + piece
                rows.append([anchor, ids[i], tags[i], begin, windows, piece])
                seen = earliest.setdefault(key, len(rows) - 1)
                if seen != len(rows) - 1 and rows[seen][1:4] == rows[-1][1:4]:
                    # The same place of the same text, from another row.
                    rows.pop()
                elif seen != len(rows) - 1:
                    later = len(rows) - 1
                    if (ids[i], tags[i], begin) < tuple(rows[seen][1:4]):
                        earliest[key], later = later, seen
                    # Its own place in the exchange, away from the common anchor.
                    rows[later][0], rows[later][5] = hash((rows[later][1], begin)), None
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        types = [pa.int64(), batch.schema.field("doc_id").type, pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["anchor", "doc_id", "tag", "begin", "windows", "piece"])


def _shared_windows(groups: list[dict[bytes, tuple]]) -> list[tuple]:
    """(doc_id, tag, start, end) of bytes in each group's different pieces that start earlier in another."""
    pieces, places, owner = [], [], []
    for number, group in enumerate(groups):
        for piece, place in group.items():
            pieces.append(piece)
            places.append(place)
            owner.append(number)
    if not pieces:
        return []
    piece, offset, group = repeated_windows(pieces, WINDOW)
    texts = {t: i for i, t in enumerate(sorted({p[:2] for p in places}))}
    rank = np.array([texts[p[:2]] for p in places])[piece]
    start = np.array([p[2] for p in places])[piece] + offset
    # Windows under different anchors never are equal, so a group is one anchor's.
    time = (rank << 32) | start
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    first = np.repeat(np.minimum.reduceat(time, heads), np.diff(np.append(heads, len(group))))
    late = time > first
    piece, start = piece[late], start[late]
    order = np.lexsort((start, piece))
    piece, start = piece[order], start[order]
    cut = np.flatnonzero(np.concatenate([[True], (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1)])) if len(piece) else piece
    ends = start[np.append(cut[1:], len(piece)) - 1] + WINDOW if len(piece) else start
    return [(*places[p][:2], int(s), int(e)) for p, s, e in zip(piece[cut], start[cut], ends, strict=True)]


def _compare_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed byte ranges, from pieces sorted by anchor."""
    current, group, waiting, size = None, {}, [], 0
    id_type = None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [id_type, pa.int64(), pa.int32(), pa.int32()], strict=True)],
            ["doc_id", "tag", "start", "end"])

    for batch in batches:
        id_type = batch.schema.field("doc_id").type
        # Rows without a piece are repeats already.
        repeats = batch.filter(batch.column("piece").is_null())
        yield pa.RecordBatch.from_arrays(
            [repeats.column("doc_id"), repeats.column("tag"), repeats.column("begin"),
             pc.add(pc.add(repeats.column("begin"), repeats.column("windows")), pa.scalar(WINDOW - 1, pa.int32()))],
            ["doc_id", "tag", "start", "end"])
        batch = batch.filter(batch.column("piece").is_valid())
        found = []
        for anchor, doc_id, tag, begin, windows, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            place = (doc_id, tag, begin, windows)
            if anchor != current:
                if len(group) > 1:
                    waiting.append(group)
                    size += sum(map(len, group))
                    if size > INDEX_BYTES:
                        found += _shared_windows(waiting)
                        waiting, size = [], 0
                current, group = anchor, {}
            other = group.get(piece)
            if place == other:
                continue
            if other is None or place < other:
                group[piece], place = place, other
            if place:
                found.append((*place[:2], place[2], place[2] + place[3] + WINDOW - 1))
        yield batch_of(found)
    if id_type is not None:
        yield batch_of(_shared_windows(waiting + ([group] if len(group) > 1 else [])))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
            raw = text.as_py().encode()
            kept, at, removed, spans = hashlib.sha256(), 0, 0, 0
            runs = [] if not ranges.is_valid else sorted(zip(*(ranges.values.field(k).to_pylist() for k in (0, 1)), strict=True))
            for start, end in runs:
                # Ranges that touch make one removed run.
                spans += start > at or at == 0 and removed == 0
                kept.update(raw[at:start])
                removed += max(end - max(start, at), 0)
                at = max(at, end)
            kept.update(raw[at:])
            rows.append((len(raw), removed, spans, kept.hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True)]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """What is left of every document without passages that occur earlier.

    A byte goes if a string of WINDOW bytes over it also starts earlier: in a
    document with a smaller doc_id, or further up in the same one.  Overlaps
    count, and the input decides, not what is left of it.  Returns one row per
    document: doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256.

    A null text counts as empty.  Texts shorter than WINDOW stay whole.  Rows
    with the same doc_id and text count as one document; other texts of that
    doc_id come in the order of their hashes.  Rows without a doc_id stay whole.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tag"))
    known = texts.filter("doc_id IS NOT NULL")
    schema = f"anchor long, whole long, doc_id {id_type}, tag long, begin int, windows int"
    often = stored(known.mapInArrow(_anchor_finder(), schema).groupBy("anchor").agg(
        F.count("*").alias("count"), (F.min("whole") == F.max("whole")).alias("alone")).filter("count > 1").select(
        F.bitwise_not("anchor").alias("key"), "alone"), "anchors")
    # The second pass only sends on what a filter of bounded size lets through.
    repeated = spark.sparkContext.broadcast(collected_filter(slot_bitmaps(
        often.select(slot_of(F.bitwise_not("key")).alias("slot")))))
    marked = known.mapInArrow(_anchor_finder(repeated), schema).withColumn("key", F.bitwise_not("anchor")).drop("anchor").join(
        often, "key").groupBy("doc_id", "tag").agg(F.collect_set(F.struct(
            "begin", "windows", F.bitwise_not("key").alias("anchor"), "whole", "alone")).alias("runs"))
    pieces = texts.join(marked, ["doc_id", "tag"], "left").select("doc_id", "tag", "text", "runs").mapInArrow(
        _cut_pieces, f"anchor long, doc_id {id_type}, tag long, begin int, windows int, piece binary")
    ranges = pieces.repartition(partitions(spark), "anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare_pieces, f"doc_id {id_type}, tag long, start int, end int")
    removed = ranges.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return texts.join(removed, ["doc_id", "tag"], "left").select("doc_id", "text", "ranges").mapInArrow(
        _remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_text_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    return remove_repeated_text(read_table(spark, base_dir, "documents"))
