"""What the seats of the hall earn, and which of them go first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelight import schemas
from stagelight.functions import time as T
from stagelight.operators.seats import price_records, seat_statuses_by_poll
from stagelight.session import materialize
from stagelight.sources.payloads import parsed_payloads, prune


def performance_starts(events: DataFrame) -> DataFrame:
    """The first listed start of each performance with a numeric id."""
    known = events.where(F.col("timestamp").isNotNull()).select(F.col("performanceId").try_cast("bigint").alias("PerformanceId"), "timestamp")
    return known.where(F.col("PerformanceId").isNotNull()).groupBy("PerformanceId").agg(F.min("timestamp").alias("start"))


def takings_estimate(api: DataFrame, sell_through: DataFrame, sold_ids: tuple[int, ...]) -> DataFrame:
    """Each performance's takings: sold seats at their zone's cheapest price when they were last seen free.

    A seat that was never seen free at a known price is worth its zone's first
    known price; without one it is worth nothing. ``sell_through`` names all polled performances.
    Seats are matched by performance and seat, so a performance that is polled very
    often is spread over the tasks. The number of tasks is kept there, as these rows
    take far more memory when sorted than when shuffled.
    """
    at = F.struct("fetched_at", "poll_id")
    tasks = int(api.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prices = price_records(api).where("ZoneId is not null").groupBy("poll_id", F.col("ZoneId").alias("zone")).agg(F.min("price").alias("price")).where("price is not null")
    # The last poll may list no seat at all, so it comes from the polls themselves.
    polls = materialize(parsed_payloads(api, "seats", prune(schemas.SEAT_RECORD, ["Id"]), dedupe=False).select(
        F.col("performance_id").alias("PerformanceId"), "poll_id", "fetched_at").distinct())
    last = F.broadcast(polls.groupBy("PerformanceId").agg(F.max(at).alias("last")).select("PerformanceId", "last.poll_id"))
    sold = seat_statuses_by_poll(api.join(last, "poll_id", "left_semi")).where(F.col("SeatId").isNotNull() & F.col("status").isin(list(sold_ids)))
    sold = sold.join(last, ["PerformanceId", "poll_id"], "left_semi").select("PerformanceId", "SeatId", F.col("ZoneId").alias("zone"))
    sold = sold.repartition(tasks, "PerformanceId", "SeatId")
    free = seat_statuses_by_poll(api).where("SeatId is not null and status = 0").select("PerformanceId", "SeatId", "poll_id", "fetched_at")
    free = free.repartition(tasks, "PerformanceId", "SeatId").join(sold, ["PerformanceId", "SeatId"])
    free = free.repartition(tasks, "poll_id", "zone").join(prices, ["poll_id", "zone"])
    seen = free.groupBy("PerformanceId", "SeatId").agg(F.max_by("price", at).alias("seen_price"))
    first = polls.join(prices, "poll_id").groupBy("PerformanceId", "zone").agg(F.min_by("price", at).alias("first_price"))
    # Seats of a zone that were never seen free have one price, so they are only counted.
    zones = sold.join(seen, ["PerformanceId", "SeatId"], "left").groupBy("PerformanceId", "zone").agg(
        F.count(F.lit(1)).alias("sold"), F.count("seen_price").alias("seen"), F.sum("seen_price").alias("seen_worth"))
    unseen, first_price = F.col("sold") - F.col("seen"), F.col("first_price")
    total = zones.join(first, ["PerformanceId", "zone"], "left").groupBy("PerformanceId").agg(
        F.sum("sold").alias("sold_seats"), F.sum("seen").alias("seen_free"), F.sum(F.when(first_price.isNull(), unseen)).alias("unpriced"),
        F.sum(F.coalesce("seen_worth", F.lit(0.0)) + unseen * F.coalesce(first_price, F.lit(0.0))).alias("takings"))
    none = lambda c, kind: F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)
    return sell_through.select("PerformanceId", "title").join(total, "PerformanceId", "left").select(
        "PerformanceId", "title", none("sold_seats", "bigint"), none("seen_free", "bigint"), none("unpriced", "bigint"), none("takings", "double"))


def seat_popularity(seats: DataFrame, api: DataFrame, events: DataFrame) -> DataFrame:
    """Per place of the hall: in how many performances it is taken, beside its zone's share, and how early on average.

    ``seats`` is the latest seat table. A place counts once a performance, free
    if any of its seat records is free.
    """
    polls = F.broadcast(seats.select("poll_id").distinct())  # one for each performance
    records = parsed_payloads(api.join(polls, "poll_id", "left_semi"), "seats", prune(schemas.SEAT_RECORD, ["Id", "StatusChangedAt"]))
    changed = records.select("poll_id", F.explode("records").alias("r")).groupBy("poll_id", F.col("r.Id").alias("SeatId")).agg(
        F.min(T.iso_instant(F.col("r.StatusChangedAt"))).alias("changed_at"))
    place = ["ZoneNameGeneral", "SeatRow", "SeatNumber"]
    known = seats.where("SeatStatusId is not null").join(changed, ["poll_id", "SeatId"], "left")
    per = known.groupBy("PerformanceId", *place).agg(
        (~F.bool_or("seat_available")).alias("taken"), F.min("changed_at").alias("changed_at"), F.min(F.struct("x", "y")).alias("at"))
    per = per.join(performance_starts(events), "PerformanceId", "left")
    lead = F.when(F.col("taken"), (F.unix_micros("start") - F.unix_micros("changed_at")) / 86_400_000_000)
    total = per.groupBy(*place).agg(
        F.min("at").alias("at"), F.count(F.lit(1)).alias("performances"), F.count_if("taken").alias("taken"), F.avg(lead).alias("lead_days"))
    zones = total.groupBy(F.col("ZoneNameGeneral").alias("zone")).agg((F.sum("taken") / F.sum("performances")).alias("zone_taken_share"))
    return total.join(zones, F.col("ZoneNameGeneral").eqNullSafe(F.col("zone"))).select(
        *place, "at.x", "at.y", "performances", "taken", (F.col("taken") / F.col("performances")).alias("taken_share"), "zone_taken_share", "lead_days")
