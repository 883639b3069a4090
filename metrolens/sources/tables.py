"""Reading the landed Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from metrolens.operators.quality import require_columns
from metrolens.sources.sinks import table_exists


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).city_master``.

    A table without its required columns fails with an error that names them.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return require_columns(read_table(self.spark, self.base_dir, name), name)

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, os.path.join(self.base_dir, f"{name}.parquet"))
