"""Warehouse tables of the box-office responses: one row for each seat, price and zone record of every poll.

All tables are bucketed by poll, so that aggregations of a poll's rows and joins
between its kinds need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.sources.payloads import parsed_payloads

BUCKETS = 32
KINDS = ("seats", "prices", "zones")


def create_database(spark: SparkSession, name: str, path: str) -> str:
    """A catalog database whose tables lie under ``path``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{path}'")
    return name


def landing_day(api: DataFrame) -> F.Column:
    """The UTC day on which a response landed, in days since 1970."""
    return F.floor(F.unix_micros(api["landed_at"]) / 86_400_000_000)


def records(api: DataFrame, kind: str) -> DataFrame:
    """The records of every usable response of a kind, with their poll; copies count once."""
    rows = parsed_payloads(api, kind).select("poll_id", "performance_id", "fetched_at", F.explode("records").alias("r"))
    if kind == "zones":
        zone = F.col("r.Zone")
        group = zone["ZoneGroup"]
        fields = [zone["Id"].alias("ZoneId"), zone["Description"].alias("Description"), group["Id"].alias("ZoneGroupId"), group["AliasDescription"].alias("ZoneName")]
        return rows.select("poll_id", "performance_id", "fetched_at", *fields)
    return rows.select("poll_id", "performance_id", "fetched_at", "r.*")


def load(api: DataFrame, database: str, replace: bool = False, buckets: int = BUCKETS) -> None:
    """Append the records of landed responses to the tables, or replace the tables with them.

    A poll that a table already holds is left out, so loading the same
    responses again adds nothing.
    """
    spark = api.sparkSession
    for kind in KINDS:
        table, rows = f"`{database}`.{kind}", records(api, kind)
        if not replace:
            rows = rows.join(spark.table(table).select("poll_id").distinct(), "poll_id", "left_anti")
        write = rows.repartition(buckets, "poll_id").write.bucketBy(buckets, "poll_id")
        write.mode("overwrite" if replace else "append").saveAsTable(table)


def zone_report(spark: SparkSession, database: str) -> DataFrame:
    """Each zone of each seats poll: its records, free seats, name and cheapest enabled price.

    Names and prices of a poll travel as maps, so all joins are on the poll alone, as the tables lie.
    """

    def per_poll(kind: str, value: F.Column, name: str) -> DataFrame:
        rows = spark.table(f"`{database}`.{kind}").where("ZoneId is not null")
        zones = rows.groupBy("poll_id", "ZoneId").agg(F.min(value).alias("value"))
        return zones.groupBy("poll_id").agg(F.map_from_entries(F.collect_list(F.struct("ZoneId", "value"))).alias(name))

    seats = spark.table(f"`{database}`.seats").groupBy("poll_id", "ZoneId").agg(
        F.first("performance_id").alias("PerformanceId"), F.first("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("seats"), F.count_if(F.col("SeatStatusId") == 0).cast("bigint").alias("free_seats"),
    )
    found = seats.join(per_poll("zones", F.col("ZoneName"), "names"), "poll_id", "left").join(
        per_poll("prices", F.when(F.col("Enabled"), F.col("Price")), "prices"), "poll_id", "left")
    return found.select(
        "poll_id", "ZoneId", "PerformanceId", "fetched_at", F.try_element_at("names", F.col("ZoneId")).alias("ZoneName"),
        "seats", "free_seats", F.try_element_at("prices", F.col("ZoneId")).alias("min_price"),
    )
