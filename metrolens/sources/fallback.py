"""First usable source of a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def first_usable(spark: SparkSession, schema: StructType,
                 sources: list[tuple[str, Callable[[], DataFrame | None]]],
                 static_rows: list[tuple] | None = None) -> DataFrame:
    """Rows of the first source that exists and is not empty, conformed to
    ``schema`` (missing columns padded with nulls) and tagged with the
    source's name in ``source``.  Without any, the static rows (padded to
    the schema) are returned, tagged ``static``.

    Emptiness is checked with a one-row probe, so a large source is never
    counted whole.
    """
    for name, make in sources:
        df = make()
        if df is None or df.isEmpty():
            continue
        cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields]
        return df.select(*cols, F.lit(name).alias("source"))
    width = len(schema.fields)
    rows = [tuple(r) + (None,) * (width - len(r)) for r in (static_rows or [])]
    return spark.createDataFrame(rows, schema).withColumn("source", F.lit("static"))
