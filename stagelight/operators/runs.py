"""Runs of equal readings over the polls of a performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _join_neighbours(runs: DataFrame, part: list[str]) -> DataFrame:
    w = Window.partitionBy(*part).orderBy("first")
    starts = F.lag("polls").over(w).isNull() | ~F.lag("value").over(w).eqNullSafe(F.col("value"))
    runs = runs.withColumn("_starts", starts.cast("int"))
    runs = runs.withColumn("_run", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*part, "_run").agg(
        F.first("value").alias("value"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("polls").alias("polls"),
    ).drop("_run")


def value_runs(readings: DataFrame, key: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """The longest runs of consecutive readings of a key with one value; null equals null.

    ``readings`` holds one row per key and poll: the key, ``fetched_at``,
    ``poll_id`` and ``value``. Each run has the key, ``value``, its ``first`` and
    ``last`` poll as (fetched_at, poll_id), and how many ``polls`` it spans.
    Both carry the columns named in ``carry``.
    Runs are built month by month and joined across months afterwards, so that no
    task sorts all polls of a performance that is polled very often.
    """
    at = F.struct("fetched_at", "poll_id", *carry)
    runs = readings.select(
        *key, F.trunc("fetched_at", "month").alias("_month"), "value", at.alias("first"), at.alias("last"),
        F.lit(1).cast("bigint").alias("polls"),
    )
    return _join_neighbours(_join_neighbours(runs, [*key, "_month"]).drop("_month"), key)


def value_changes(readings: DataFrame, key: list[str]) -> DataFrame:
    """Every change of a key's value: the poll that shows it, the poll before, the old and the new value.

    A key is one seat or one price of a performance, so even a performance that
    is polled very often is spread over the tasks. The number of tasks is kept,
    as the rows take far more memory when sorted than when shuffled.
    """
    tasks = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = Window.partitionBy(*key).orderBy("fetched_at", "poll_id")
    known = readings.select(*key, "fetched_at", "poll_id", "value").repartition(tasks, *key).select(
        *key, "fetched_at", "poll_id", F.lag("poll_id").over(w).alias("prev_poll_id"),
        F.lag("value").over(w).alias("old_value"), F.col("value").alias("new_value"),
    )
    return known.where(F.col("prev_poll_id").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value")))
