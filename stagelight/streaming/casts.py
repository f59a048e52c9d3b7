"""The casts dataset kept current from the cast-document stream.

Everything is append-only and keyed by batch: each batch lands the cast rows
of its own newest usable document per performance, tagged with that
document's fetch instant and fingerprint, plus a narrow index of those
documents and per-document facts. Readers keep, per performance, only the
rows of its current document (newest fetch, then fingerprint) from the first
batch that landed it (a replayed document is not counted twice), so a newer
document replaces a performance's rows without rewriting anything, and a
batch costs work in proportion to its own documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight import schemas
from stagelight.config import DEFAULT_VENUE, VenueConfig
from stagelight.operators import casts as K
from stagelight.session import path_exists
from stagelight.sources import store
from stagelight.streaming.common import landed_stream, run_until_caught_up


def run_cast_stream(spark: SparkSession, root: str, out: str, venue: VenueConfig = DEFAULT_VENUE,
                    max_files: int | None = None) -> DataFrame:
    """Keep ``{out}`` current from the cast documents; return the current casts."""

    def handle(df: DataFrame, batch_id: int) -> None:
        facts = K.cast_doc_facts(df)
        store.write_batch(facts.where(~F.col("parses")).select("performance_id", "fetched_at", "body"), f"{out}/quarantine", batch_id)
        store.write_batch(facts.where("parses").select("performance_id", "fetched_at", "has_cast"), f"{out}/facts", batch_id)
        docs = K.latest_usable_docs(df)
        store.write_batch(docs.select("performance_id", "fetched_at", "version"), f"{out}/docs", batch_id)
        store.write_batch(K.cast_replacements(K.flatten_doc_rows(docs), venue), f"{out}/casts", batch_id)

    run_until_caught_up(landed_stream(spark, root, "cast_docs", max_files), handle, f"{out}/_checkpoints/casts")
    return read_casts(spark, out)


def current_docs(spark: SparkSession, out: str) -> DataFrame:
    """Each performance's current document (greatest fetch instant, then fingerprint), and the
    first batch that landed it, whose rows stand for it when the same document lands again."""
    d = spark.read.parquet(f"{out}/docs")
    return d.groupBy("performance_id").agg(
        F.max(F.struct("fetched_at", "version", (-F.col("batch_id")).alias("nb"))).alias("m")
    ).select(
        "performance_id", F.col("m.fetched_at").alias("fetched_at"), F.col("m.version").alias("version"),
        (-F.col("m.nb")).alias("batch_id"),
    )


def read_casts(spark: SparkSession, out: str) -> DataFrame:
    """Cast rows of each performance's current document."""
    if not (path_exists(spark, f"{out}/docs") and path_exists(spark, f"{out}/casts")):
        return spark.createDataFrame([], schemas.CASTS)
    rows = spark.read.parquet(f"{out}/casts")
    return rows.join(current_docs(spark, out), ["performance_id", "fetched_at", "version", "batch_id"],
                     "left_semi").select(
        *K.CAST_COLUMNS
    )


def read_missing_casts(spark: SparkSession, out: str) -> DataFrame:
    """Performances whose parseable documents never list a cast member."""
    f = spark.read.parquet(f"{out}/facts")
    g = f.groupBy("performance_id").agg(F.max("has_cast").alias("any"), F.max("fetched_at").alias("fetched_at"))
    return g.where(~F.col("any")).select("performance_id", "fetched_at")
