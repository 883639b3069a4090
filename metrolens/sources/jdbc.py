"""Relational tables over JDBC with projection and filter pushed into the
database query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
               where: str | None = None, properties: dict[str, str] | None = None,
               partition: tuple[str, int, int, int] | None = None) -> DataFrame:
    """Read ``table`` with only ``columns`` and rows matching ``where``.

    The projection and predicate are written into the database query, so
    only matching rows and columns cross the connection.  ``partition``
    (column, lower, upper, partitions) splits the read into parallel
    range queries.
    """
    cols = ", ".join(columns) if columns else "*"
    query = f"(SELECT {cols} FROM {table}" + (f" WHERE {where}" if where else "") + ") q"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition:
        col, lo, hi, n = partition
        reader = (reader.option("partitionColumn", col).option("lowerBound", lo)
                  .option("upperBound", hi).option("numPartitions", n))
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Write ``df`` in batches of ``batch_size`` rows per statement."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
