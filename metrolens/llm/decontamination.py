"""Benchmark passages inside documents, within an edit budget.

An alignment of an item of m characters with at most k edits keeps at least
m - q + 1 - k q of the item's q-grams, all within k + 1 neighbouring diagonals.
Shared q-grams are counted in overlapping diagonal bands; only the bands that
reach this number are aligned.

Items are looked for as a whole and in overlapping passages, each with an edit
budget of its own, so a document that quotes only a part of one is found too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.common import stored, text_slices
from metrolens.sources.tables import read_table

Q = 12
# Edits allowed as a share of an item's length.
EDIT_SHARE = 0.06
# A passage is a third of its item, within these numbers of bytes, and starts half
# a passage after the one before.  Any quote of one and a half passages holds one.
SHORTEST_PASSAGE, LONGEST_PASSAGE = 50, 200
# Items are searched for in blocks of about this many characters; each block
# is one small table in every task.
BLOCK_CHARS = 4_000_000
FILTER_BITS = 22

# Letters in lower case, all white space as a space.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[9, 10, 11, 12, 13]] = 32


def gram_keys(data: np.ndarray) -> np.ndarray:
    """A 64-bit key of the Q bytes from every place on."""
    padded = np.concatenate([data, np.zeros(Q, np.uint8)])
    head = np.ndarray((len(data),), "<u8", padded, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    tail = np.ndarray((len(data),), "<u4", padded, 8, strides=(1,)).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return head ^ (head >> np.uint64(29)) ^ tail


@dataclass
class Item:
    """An item (``part`` 0) or one of its passages."""

    number: int
    part: int
    text: np.ndarray
    budget: int
    needed: int


def passages(data: np.ndarray) -> list[np.ndarray]:
    """The whole item, then its passages."""
    size = min(max(len(data) // 3, SHORTEST_PASSAGE), LONGEST_PASSAGE)
    if len(data) < 1.5 * size:
        return [data]
    starts = range(0, len(data) - size, size // 2)
    return [data, *(data[at:at + size] for at in starts), data[-size:]]


class ItemIndex:
    """The q-grams of a block of items and their passages, with their places."""

    def __init__(self, item_ids: pa.Array, texts: list[str]):
        self.item_ids = item_ids
        self.items: list[Item] = []
        # Items without q-grams only match a line that holds nothing else.
        self.lines: dict[bytes, list[int]] = {}
        keys, items, places = [], [], []
        for number, text in enumerate(texts):
            whole = FOLD[np.frombuffer(text.strip().encode(), np.uint8)]
            if 0 < len(whole) < Q:
                self.lines.setdefault(whole.tobytes(), []).append(number)
            for part, data in enumerate(passages(whole) if len(whole) >= Q else []):
                grams = len(data) - Q + 1
                budget = min(int(EDIT_SHARE * len(data)), (grams - 1) // Q)
                keys.append(gram_keys(data)[:grams])
                items.append(np.full(grams, len(self.items)))
                places.append(np.arange(grams))
                self.items.append(Item(number, part, data, budget, grams - budget * Q))
        order = np.argsort(np.concatenate(keys), kind="stable") if keys else np.zeros(0, np.int64)
        self.keys = np.concatenate(keys)[order] if keys else np.zeros(0, np.uint64)
        self.owner = np.concatenate(items)[order] if keys else order
        self.place = np.concatenate(places)[order] if keys else order
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.step = np.array([x.budget + 1 for x in self.items], np.int64)
        self.needed = np.array([x.needed for x in self.items], np.int64)

    def regions(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """(text number, item number, first diagonal) of bands with enough shared q-grams."""
        keys = gram_keys(data)
        at = np.flatnonzero(self.seen[keys >> np.uint64(64 - FILTER_BITS)])
        low, high = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], "right")
        text = np.searchsorted(offsets, at, "right") - 1
        good = (high > low) & (at + Q <= offsets[text + 1])
        at, low, high, text = at[good], low[good], high[good], text[good]
        count = high - low
        entry = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        item = self.owner[entry]
        diagonal = np.repeat(at, count) - self.place[entry]
        text = np.repeat(text, count)
        # Bands are two steps wide and start at every step, so any run of
        # budget + 1 diagonals lies whole in one of them.
        band = np.floor_divide(diagonal, self.step[item])
        rows = np.stack([np.tile(text, 2), np.tile(item, 2), np.concatenate([band, band - 1])], axis=1)
        if not len(rows):
            return rows
        rows = rows[np.lexsort(rows.T[::-1])]
        new = np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])
        first = np.flatnonzero(new)
        enough = np.diff(np.append(first, len(rows))) >= self.needed[rows[first, 1]]
        found = rows[first[enough]]
        found[:, 2] *= self.step[found[:, 1]]
        return found


def banded_alignment(item: np.ndarray, text: np.ndarray, first: int, width: int, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best place of the whole ``item`` in ``text``
    on the ``width`` diagonals from ``first`` on, ``budget`` beyond either side
    included; None if it needs more than ``budget`` edits."""
    first, width = first - budget, width + 2 * budget
    span = np.full(len(item) + width, 0, np.uint8)
    begin, end = max(first, 0), min(first + len(span), len(text))
    if end <= begin:
        return None
    span[begin - first:end - first] = text[begin:end]
    # Costs carry the start of their path in the low bits.
    edit, column = 1 << 32, np.arange(width, dtype=np.int64)
    cost = column.copy()
    for i, letter in enumerate(item):
        cost = cost + edit * (span[i:i + width] != letter)
        up = np.append(row[1:], row[-1] + 4 * edit) + edit if i else cost
        cost = np.minimum(cost, up)
        cost = np.minimum.accumulate(cost - column * edit) + column * edit
        row = cost
    best = int(np.argmin(cost >> 32))
    edits, start = int(cost[best]) >> 32, int(cost[best]) & 0xFFFFFFFF
    if edits > budget:
        return None
    return edits, max(first + start, 0), min(first + best + len(item), len(text))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a document repeats a benchmark item or a part of it.

    Returns doc_id, item_id, start, end (code points, end exclusive) and edits.
    A place holds the whole item, with edits up to EDIT_SHARE of its length, or
    else one or more of its `passages`, each with edits up to that share; then edits is
    the highest number in one passage.  Letter case and the kind of white space
    don't matter.  Of overlapping places of a whole item the one with the fewest
    edits counts.  An item shorter than Q bytes must be a line of its own.

    Null or empty texts match nothing.  Repeated items and repeated documents each
    give rows of their own.  An empty table on either side gives an empty result.

    The benchmark goes through the driver in blocks of bounded size.  With more
    than one block, each block's places are stored before the next is read.
    """
    items = benchmark.select("item_id", "text").filter("length(text) > 0")
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    result = None
    for block in range(blocks):
        own = (items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items).toArrow()
        index = ItemIndex(own["item_id"].combine_chunks(), own["text"].to_pylist())
        found = docs.select("doc_id", "text").mapInArrow(
            _searcher(index), f"doc_id {id_type}, item_id {item_type}, start int, end int, edits int")
        found = stored(found, "passages") if blocks > 1 else found
        result = found if result is None else result.unionByName(found)
    return result


Place = tuple[int, int, int]  # edits, start and end


def _apart(place: Place, taken: Iterable[Place]) -> bool:
    return all(place[2] <= start or end <= place[1] for _, start, end in taken)


def _joined(places: list[Place]) -> list[Place]:
    """Places of passages that overlap or touch, as one."""
    out: list[Place] = []
    for edits, start, end in sorted(places, key=lambda p: p[1]):
        if out and start <= out[-1][2]:
            out[-1] = max(out[-1][0], edits), out[-1][1], max(out[-1][2], end)
        else:
            out.append((edits, start, end))
    return out


def text_places(index: ItemIndex, text: np.ndarray, regions: list[tuple[int, int]]) -> list[tuple[int, Place]]:
    """(item number, place) for the (item or passage, first diagonal) regions of one folded text."""
    whole: dict[int, list[Place]] = {}
    parts: dict[int, list[Place]] = {}
    for k, diagonal in sorted(regions, key=lambda r: (index.items[r[0]].part > 0, r)):
        item = index.items[k]
        seen = whole.get(item.number, [])
        # A passage inside a place of its whole item says nothing new.
        if item.part and any(start - item.budget <= diagonal and diagonal + len(item.text) <= end + item.budget for _, start, end in seen):
            continue
        place = banded_alignment(item.text, text, diagonal, 2 * (item.budget + 1), item.budget)
        if place:
            (parts if item.part else whole).setdefault(item.number, []).append(place)
    found = []
    for number in whole.keys() | parts.keys():
        taken: list[Place] = []
        for place in sorted(whole.get(number, [])):
            if _apart(place, taken):
                taken.append(place)
        taken += [p for p in _joined(parts.get(number, [])) if _apart(p, taken)]
        found += [(number, place) for place in taken]
    return sorted(found, key=lambda f: (f[0], f[1][1]))


def line_places(index: ItemIndex, raw: bytes, text: np.ndarray) -> Iterator[tuple[int, Place]]:
    """Places of the short items among the lines of one text."""
    start = 0
    for line in raw.split(b"\n"):
        own = text[start:start + len(line)].tobytes()
        left = start + len(own) - len(own.lstrip())
        for number in index.lines.get(own.strip(), ()):
            yield number, (0, left, left + len(own.strip()))
        start += len(line) + 1


def _searcher(index: ItemIndex):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, places = [], [], []
            for first_row, _, data, offsets in text_slices(batch.column("text")):
                folded = FOLD[data]
                regions: dict[int, list[tuple[int, int]]] = {}
                for text, item, diagonal in index.regions(folded, offsets).tolist():
                    regions.setdefault(text, []).append((item, diagonal - int(offsets[text])))
                for text in range(len(offsets) - 1) if index.lines else sorted(regions):
                    raw, own = data[offsets[text]:offsets[text + 1]], folded[offsets[text]:offsets[text + 1]]
                    found = text_places(index, own, regions.get(text, []))
                    if index.lines:
                        found += line_places(index, raw.tobytes(), own)
                    if not found:
                        continue
                    lead = np.cumsum((raw & 0xC0) != 0x80)
                    for number, (edits, start, end) in found:
                        rows.append(first_row + text)
                        numbers.append(number)
                        places.append((int(lead[start - 1]) if start else 0, int(lead[end - 1]), edits))
            columns = list(zip(*places, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), index.item_ids.take(pa.array(numbers, pa.int64())),
                 *[pa.array(c, pa.int32()) for c in columns]], ["doc_id", "item_id", "start", "end", "edits"])

    return search


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
