"""Per-poll availability counts maintained from the response stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagelight.operators.seats import availability_timeline
from stagelight.session import path_exists
from stagelight.sources import store
from stagelight.streaming.common import landed_stream, run_until_caught_up


def run_availability_stream(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> DataFrame:
    """Count each usable seats poll as it lands; return the sink table.

    A batch writes its counts into its own ``batch_id`` partition, replacing
    it on replay; the sink is read with one row per ``poll_id``, so a poll
    landing twice, late or across a restart is counted once.
    """
    def handle(df: DataFrame, batch_id: int) -> None:
        store.write_batch(availability_timeline(df), f"{out}/timeline", batch_id)

    run_until_caught_up(landed_stream(spark, root, "api_payloads", max_files), handle, f"{out}/_checkpoints/timeline")
    return read_availability_sink(spark, out)


def read_availability_sink(spark: SparkSession, out: str) -> DataFrame:
    cols = ["PerformanceId", "poll_id", "fetched_at", "seats", "available", "null_status", "sold_since_open"]
    path = f"{out}/timeline"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "PerformanceId long, poll_id long, fetched_at timestamp, seats long, "
                                         "available long, null_status long, sold_since_open long")
    return spark.read.parquet(path).select(*cols).dropDuplicates(["poll_id"])
