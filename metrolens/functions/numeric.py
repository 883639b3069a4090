"""Numeric helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2^27 + 1, used to get the exact rounding error
# of a product in plain double arithmetic.
_SPLIT = 134217729.0


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so aggregates skip it as pandas does."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_dp(c: Column | str, digits: int = 2) -> Column:
    """Round a double half to even on its exact binary value.

    This is the rule of Python's built-in ``round``: 2.675 (stored as
    2.67499999...) gives 2.67 and 0.125 gives 0.12.  ``x * 10**d`` is formed
    in doubles; its exact rounding error is recovered with a Veltkamp split so
    that a product that lands exactly on ``.5`` is resolved by the true value.
    Spark's ``round`` (half up on the decimal text) and ``bround`` (half even
    on the decimal text) both differ from this at such values.

    Given a column name, the expression is built as one SQL expression,
    which keeps plan construction cheap when many columns are rounded.
    """
    if isinstance(c, str):
        return F.expr(_round_sql(c, digits))
    x = c
    scale = float(10 ** digits)
    p = x * F.lit(scale)
    big = F.lit(_SPLIT) * x
    hi = big - (big - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    fl = F.floor(p).cast("double")
    on_half = (p - fl) == F.lit(0.5)
    k = (
        F.when(on_half & (err > 0), fl + F.lit(1.0))
        .when(on_half & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    out = k / F.lit(scale)
    return F.when(x.isNull() | F.isnan(x) | (F.abs(x) >= F.lit(1e15)), x).otherwise(out)


def _round_sql(name: str, digits: int) -> str:
    """The expression of `round_dp` as SQL text over column ``name``."""
    x = "`" + name.replace("`", "``") + "`"
    s = f"{float(10 ** digits)!r}D"
    p = f"({x} * {s})"
    big = f"({_SPLIT!r}D * {x})"
    hi = f"({big} - ({big} - {x}))"
    err = f"(({hi} * {s} - {p}) + ({x} - {hi}) * {s})"
    fl = f"CAST(floor({p}) AS DOUBLE)"
    half = f"({p} - {fl} = 0.5D)"
    k = f"CASE WHEN {half} AND {err} > 0D THEN {fl} + 1.0D WHEN {half} AND {err} < 0D THEN {fl} ELSE rint({p}) END"
    return f"CASE WHEN {x} IS NULL OR isnan({x}) OR abs({x}) >= 1.0E15D THEN {x} ELSE ({k}) / {s} END"


def trunc_long(c: Column) -> Column:
    """Truncate toward zero to a long (``int()`` in Python)."""
    return F.when(c.isNull() | F.isnan(c), F.lit(None)).otherwise(
        F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))
    ).cast("long")


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives null on a zero or null denominator."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )
