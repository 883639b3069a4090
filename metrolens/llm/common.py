"""Helpers shared by the corpus operators: stored intermediate tables and
numpy views of Arrow text columns."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.session import job_dir

# Text is worked on in slices of about this many bytes, so that the arrays a
# task holds stay small whatever the size of an Arrow batch.
SLICE_BYTES = 2 << 20

# Multiplier of the rolling hash (odd, so it has an inverse modulo 2**64).
HASH_BASE = 0x9E3779B97F4A7C15


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later uses read the files instead of computing the rows again, and a lost
    executor costs only the tasks that ran on it.
    """
    path = job_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Slots of a hash filter: 8 MB of bits, whatever the size of the corpus.  A
# fuller filter lets more rows through; what follows it stays exact.
FILTER_SLOTS = 1 << 26


def slot_of(hashed: Column) -> Column:
    """Filter slot of a 64-bit hash: its low bits, counted from 1."""
    return hashed.bitwiseAND(FILTER_SLOTS - 1) + 1


def slot_bitmaps(slots: DataFrame) -> DataFrame:
    """The filter of all values in the column ``slot``: at most FILTER_SLOTS /
    32768 rows (``bucket``, ``bits``) of 4 KB, so it can be broadcast at any size."""
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def has_bit(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1


def in_filter(rows: DataFrame, hashed: Column, bitmaps: DataFrame) -> DataFrame:
    """Rows whose hash may be in the filter; none that is gets lost."""
    tested = rows.withColumn("slot", slot_of(hashed))
    tested = tested.join(F.broadcast(bitmaps), F.bitmap_bucket_number("slot") == F.col("bucket"))
    return tested.filter(has_bit(F.col("bits"), F.bitmap_bit_position("slot"))).select(*rows.columns)


def collected_filter(bitmaps: DataFrame) -> np.ndarray:
    """The filter's bits as one array of bytes (8 MB)."""
    bits = np.zeros(FILTER_SLOTS // 8, np.uint8)
    for bucket, own in bitmaps.collect():
        bits[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(own, np.uint8)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of whole texts.

    A null text counts as empty.  A text longer than ``limit`` forms a slice
    of its own.  The bytes are a read-only view.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Hashes of any substrings of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.inverse = powers(pow(HASH_BASE, -1, 1 << 64), n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(HASH_BASE, n)[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of each run of ``width`` bytes, by its start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes above the ASCII space."""
    dark = np.zeros(len(data) + 2, np.int8)
    dark[1:-1] = data > 32
    edges = np.diff(dark)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def words_by_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never cross texts."""
    starts, ends = word_spans(data)
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    inside = np.unique(cuts[(data[cuts - 1] > 32) & (data[cuts] > 32)]) if len(cuts) else cuts
    if len(inside):
        starts = np.sort(np.concatenate([starts, inside]))
        ends = np.sort(np.concatenate([ends, inside]))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1
