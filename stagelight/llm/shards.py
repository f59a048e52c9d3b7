"""Sharding by extendible hashing.

A directory is indexed by the leading bits of a hash of each document. Only a
shard over the byte limit splits, on one more bit, until every shard fits.

A document that is larger than the limit alone gets a shard of its own. Rows
that agree in the whole hash cannot be split by its bits; where they are too
much together they are paged by their running size. Null texts count as empty.
Repeated rows go to the same shard while it fits. An empty table gives an empty
result. Columns other than the id and the text are read only to write shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagelight.llm.corpus import read
from stagelight.session import materialize

LIMIT = 32 << 20  # bytes of text in a shard
BITS = 62


def leading(bits) -> F.Column:
    """The first ``bits`` bits of the hash, as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), bits)


def directory(rows: DataFrame, limit: int, start: int, stop: int) -> DataFrame:
    """(cell, depth, shard_bytes): how many bits name the shard of each hash prefix of ``stop`` bits.

    Prefixes in shards that are too large even with all these bits are left out.
    """
    cells = rows.groupBy(leading(F.lit(stop)).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
    depths = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(start), F.lit(stop))).alias("depth"))
    depths = depths.withColumn("prefix", F.expr("substring(cell, 1, depth)"))
    sizes = depths.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("size")).where(F.col("size") <= limit)
    fits = depths.join(sizes, ["depth", "prefix"])
    return fits.groupBy("cell").agg(F.min(F.struct("depth", "size")).alias("s")).select("cell", "s.depth", F.col("s.size").alias("shard_bytes"))


def assign_shards(docs: DataFrame, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text", whole: bool = False) -> DataFrame:
    """The shard of every document.

    Returns the id column, ``n_bytes``, ``shard`` (the bits that name it) and
    ``shard_bytes``, which is over ``limit`` only for a single document that is.
    With ``whole`` also ``row``, the document with all its columns.
    """
    row = ["row"] if whole else []
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), F.xxhash64(id_col, text).alias("hash"), *([F.struct("*").alias("row")] if whole else [])))
    alone = rows.where(F.col("n_bytes") > limit).select("id", "n_bytes", F.concat(leading(F.lit(64)), F.lit("-alone")).alias("shard"), F.col("n_bytes").alias("shard_bytes"), *row)
    rows = rows.where(F.col("n_bytes") <= limit)
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    # Four bits more than even shards would need; what is still too large goes on with all bits.
    first = min(BITS, (total // limit).bit_length() + 4)
    out = alone
    for start, stop in ((0, first), (first, BITS)):
        cells = materialize(directory(rows, limit, start, stop))
        placed = rows.withColumn("cell", leading(F.lit(stop))).join(cells, "cell", "left")
        shard = F.expr("substring(cell, 1, depth)")
        out = out.union(placed.where("depth is not null").select("id", "n_bytes", shard.alias("shard"), "shard_bytes", *row))
        rows = placed.where("depth is null").select("id", "n_bytes", "hash", *row)
        if rows.isEmpty():
            return out.withColumnRenamed("id", id_col)
    bucket = Window.partitionBy("cell")
    running = F.sum("n_bytes").over(bucket.orderBy("hash", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Two neighbours within half the limit of each other's start never exceed the limit together.
    pages = rows.withColumn("cell", leading(F.lit(BITS))).withColumn("page", F.floor((running - F.col("n_bytes")) / max(limit // 2, 1)))
    pages = pages.withColumn("big", F.col("n_bytes") > limit // 2)
    shard = F.concat_ws("-", "cell", "page", F.when(F.col("big"), F.row_number().over(bucket.orderBy("hash", "id"))))
    pages = pages.withColumn("shard", shard)
    paged = pages.select("id", "n_bytes", "shard", F.sum("n_bytes").over(Window.partitionBy("shard")).alias("shard_bytes"), *row)
    return out.union(paged).withColumnRenamed("id", id_col)


def write_shards(docs: DataFrame, path: str, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents as one folder for each shard."""
    placed = assign_shards(docs, limit, id_col, text_col, whole=True)
    placed.select("row.*", "shard").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes of text, its shard and the shard's bytes."""
    return assign_shards(read(spark, root, "documents"))
