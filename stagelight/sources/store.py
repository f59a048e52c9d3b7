"""Stored datasets: partitioned Parquet, typed snapshots and CSV exports.

Reads always pass a declared schema, including the partition columns, so
partition values such as ``007`` or ``19:30:00`` keep their declared type.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from stagelight.session import path_exists


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], replace: str = "dynamic",
                      together: list[str] | None = None, gathered: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    ``replace="dynamic"`` overwrites only the partitions present in ``df``;
    ``"append"`` adds files; ``"all"`` replaces the whole dataset. Rows are
    clustered by the partition columns first, by size: a small partition gets
    one file, a large one is written by several tasks.

    Where partitions are many and hold a few rows each, creating files takes the time,
    not their size. ``together`` then names the leading partition columns whose rows one task
    writes: all tasks share the files, and each task's folders are moved into place whole.

    ``gathered`` says that each partition's rows already lie in one task, which then writes them as they are.
    """
    if gathered:
        w = df.write.partitionBy(*partition_cols)
    elif together:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        w = df.repartition(tasks, *together).write.partitionBy(*partition_cols)
    else:
        w = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    # A new dataset has no partitions to replace, and replacing moves them one by one.
    if replace == "append" or (replace == "dynamic" and not path_exists(df.sparkSession, path)):
        w.mode("append").parquet(path)
    else:
        kept = "dynamic" if replace == "dynamic" else "static"
        w.mode("overwrite").option("partitionOverwriteMode", kept).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write what a stream's batch adds into its own partition ``batch_id``, from the tasks that hold the rows.

    A replayed batch replaces its own rows.
    """
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("int"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_typed(spark: SparkSession, path: str, schema: StructType, allow_empty: bool = True) -> DataFrame:
    """Read a stored dataset with its declared schema; a missing dataset reads as empty unless forbidden."""
    if not path_exists(spark, path):
        if not allow_empty:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned dataset."""
    df.write.mode("overwrite").parquet(path)


def overwrite_staged(df: DataFrame, path: str, stage: str) -> DataFrame:
    """Replace a dataset that ``df`` itself reads: write to ``stage`` first, then copy into place.

    The replacement is computed completely before ``path`` is touched, so the
    plan never reads files it is deleting. Returns the staged rows.
    """
    df.write.mode("errorifexists").parquet(stage)
    staged = df.sparkSession.read.parquet(stage)
    staged.write.mode("overwrite").parquet(path)
    return staged


def sink_table(df: DataFrame, table: str, mode: str = "append") -> None:
    """Write to a catalog table, appending or replacing it."""
    df.write.mode(mode).saveAsTable(table)


def read_json(spark: SparkSession, path: str, schema: StructType, allow_empty: bool = True) -> DataFrame:
    """Read multi-line JSON documents with a declared schema; a missing path is empty unless forbidden."""
    if not path_exists(spark, path):
        if not allow_empty:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.option("multiLine", True).schema(schema).json(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


# Timestamps keep their microseconds.
_EXACT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_SNAPSHOT = StructType(
    [StructField("name", StringType()), StructField("schema", StringType()), StructField("rows", StringType())]
)


def write_snapshots(df: DataFrame, path: str, name_col: str | None, columns: list[str]) -> None:
    """Save ``columns`` of ``df`` as one typed snapshot per value of ``name_col``.

    A snapshot is a JSON document holding its rows and the Spark schema of
    those rows, so a reader restores the exact types, nulls included. Each
    snapshot must be bounded (one performance, one reference list): its rows
    are gathered into one document.
    """
    sub = df.select(*columns)
    schema_json = sub.schema.json()
    name = F.col(name_col).cast("string") if name_col else F.lit("all")
    docs = df.groupBy(name.alias("name")).agg(F.to_json(F.collect_list(F.struct(*columns)), _EXACT).alias("rows"))
    docs = docs.select("name", F.lit(schema_json).alias("schema"), "rows")
    w = docs.write.partitionBy("name")
    if path_exists(df.sparkSession, path):
        w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    w.json(path)


def read_snapshots(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read every snapshot of a collection back as one typed table, keyed by ``snapshot`` name.

    The row schema comes from the documents themselves unless ``schema`` is
    given; only that schema text reaches the Spark driver.
    """
    docs = spark.read.schema(_SNAPSHOT).json(path)
    if schema is None:
        texts = [r[0] for r in docs.select("schema").distinct().limit(2).collect()]
        if len(texts) != 1:
            raise ValueError(f"snapshot collection {path} holds {len(texts)} schemas")
        schema = StructType.fromJson(json.loads(texts[0]))
    rows = F.from_json(F.col("rows"), ArrayType(schema), _EXACT)
    return docs.select(F.col("name").alias("snapshot"), F.inline(rows))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header row; outer spaces of values stay."""
    kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("overwrite").options(header=True, **kept).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)
