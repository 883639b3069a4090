"""Text cleaning helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed at both ends, as Python's str.strip() does (Spark's trim
# removes spaces only).
_EDGE_WS = r"^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"

# Flag text that reads as true after trimming and lowercasing.
TRUE_WORDS = ["true", "1", "yes"]


def strip_ws(c: Column | str) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(x, _EDGE_WS, "")


def norm_key(c: Column | str) -> Column:
    """Join key for a typed name: stripped and lowercased."""
    return F.lower(strip_ws(c))


def clean_flag(c: Column | str) -> Column:
    """True only for 'true', '1' or 'yes' (any case, any padding); else false."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(strip_ws(x.cast("string"))).isin(TRUE_WORDS), F.lit(False))


def split_pipe(c: Column | str) -> Column:
    """Split pipe-delimited text into stripped, non-blank parts; null gives []."""
    x = F.col(c) if isinstance(c, str) else c
    parts = F.transform(F.split(F.coalesce(x, F.lit("")), r"\|"), lambda s: strip_ws(s))
    return F.filter(parts, lambda s: s != "")


def indian_grouping(c: Column) -> Column:
    """Whole-number text grouped the Indian way: 1,00,000 and 12,34,567.

    The value is truncated toward zero first.
    """
    v = F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("long")
    digits = F.abs(v).cast("string")
    grouped = F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    return F.when(v.isNull(), None).otherwise(
        F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), grouped)
    )
