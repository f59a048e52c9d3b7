"""Reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``{root}/{name}.parquet`` with the schema its files carry."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
