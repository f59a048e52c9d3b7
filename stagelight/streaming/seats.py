"""The seat table kept current from the box-office response stream.

Two streams run one after the other. The first lands the responses, each with
the reason why it cannot be used, if any. The second reads only the narrow
columns of what was landed. It keeps one small state for each performance, its current
poll, and rewrites the seats of the performances for which that poll changed
or became complete. A batch therefore reads neither the stored seat table nor
what earlier batches landed, but for the polls it writes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from stagelight import schemas
from stagelight.config import DEFAULT_VENUE, VenueConfig
from stagelight.operators import seats
from stagelight.plans.seat_jobs import build_seat_positions
from stagelight.session import path_exists, ship_by_value
from stagelight.sources import store
from stagelight.sources.payloads import failure_reason
from stagelight.sources.tables import Landed
from stagelight.streaming.common import append_until_caught_up, landed_stream, run_until_caught_up

ship_by_value(sys.modules[__name__])

KINDS = ("seats", "prices", "zones")
FOLDER_POLLS = 10_000  # consecutive polls whose responses share a folder
POLL_SPAN_US = 3_600_000_000  # the responses of one poll are fetched within an hour
LANDED = StructType(
    [f for f in schemas.API_PAYLOADS.fields]
    + [StructField("reason", schemas.API_PAYLOADS["error"].dataType), StructField("usable", BooleanType()), StructField("polls", LongType())]
)
# The current poll, what of it has landed, and the prices and zones of polls whose seats have not.
STATE = "fetched_us long, poll_id long, prices boolean, zones boolean, early_polls array<long>, early_kinds array<string>, early_us array<long>"
CURRENT = "PerformanceId long, poll_id long, fetched_us long, complete boolean"


def follow_polls(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Bring a performance's current poll up to date; give it out if it changed or became complete.

    The current poll is the newest with usable seats. Prices or zones may land in an earlier or a later batch.
    """
    newest, prices, zones, early = (-1, -1), False, False, set()
    if state.exists:
        fetched, poll, prices, zones, *lists = state.get
        newest, early = (fetched, poll), set(zip(*lists))
    before = (newest, prices and zones)
    landed = set()
    for rows in batches:
        for kind, poll, fetched, usable in zip(rows["kind"], rows["poll_id"].tolist(), rows["fetched_us"].tolist(), rows["usable"].tolist()):
            if kind == "seats":
                landed.add(poll)
                if usable and (fetched, poll) > newest:
                    newest, prices, zones = (fetched, poll), False, False
            elif usable:
                early.add((poll, kind, fetched))
    own = {kind for poll, kind, _ in early if poll == newest[1]}
    prices, zones = prices or "prices" in own, zones or "zones" in own
    early = sorted(e for e in early if e[0] not in landed and e[0] != newest[1] and e[2] > newest[0] - POLL_SPAN_US)
    state.update((*newest, prices, zones, *([e[i] for e in early] for i in range(3))))
    if newest[1] != -1 and before != (newest, prices and zones):
        yield pd.DataFrame([(key[0], newest[1], newest[0], prices and zones)], columns=["PerformanceId", "poll_id", "fetched_us", "complete"])


def land_responses(spark: SparkSession, root: str, out: str, max_files: int | None = None) -> None:
    """Append new responses to ``{out}/landed``, written by the tasks that read them; unusable ones lie apart."""
    reason = failure_reason(F.col("http_status"), F.col("body"))
    rows = landed_stream(spark, root, "api_payloads", max_files).withColumn("reason", reason)
    rows = rows.withColumns({"usable": F.col("reason").isNull(), "polls": F.floor(F.col("poll_id") / FOLDER_POLLS)})
    append_until_caught_up(rows, f"{out}/landed", ["usable", "polls"], f"{out}/_checkpoints/landed")


def run_seat_stream(spark: SparkSession, root: str, out: str, venue: VenueConfig = DEFAULT_VENUE,
                    max_files: int | None = None) -> DataFrame:
    """Keep ``{out}/seat_table`` current; return the visible seat table.

    A late poll never replaces a newer one. A poll whose prices or zones arrive
    in a later batch is written once complete. Readers see a performance's rows
    only for its current poll, so the final table equals the batch seat table.
    """
    t = Landed(spark, root)
    positions = build_seat_positions(spark, root, f"{out}/positions", venue)
    land_responses(spark, root, out, max_files)
    if not path_exists(spark, f"{out}/landed"):
        return read_seat_table(spark, out)

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.withColumn("fetched_at", F.timestamp_micros("fetched_us")).drop("fetched_us").checkpoint(eager=True)
        complete = changed.where("complete")
        low, high = complete.agg(F.min("poll_id"), F.max("poll_id")).first()
        if low is not None:
            folders = F.col("usable") & F.col("polls").between(low // FOLDER_POLLS, high // FOLDER_POLLS)
            landed = spark.read.schema(LANDED).parquet(f"{out}/landed").where(folders)
            rows = seats.seat_table(landed, t.seat_statuses, positions, venue, polls=complete)
            # A performance has one current poll, and the seats of a poll come from one task.
            store.write_partitioned(rows, f"{out}/seat_table", ["PerformanceId"], gathered=True)
        store.write_batch(changed, f"{out}/current_polls", batch_id)

    facts = spark.readStream.schema(LANDED)
    facts = facts.option("maxFilesPerTrigger", max_files) if max_files else facts
    facts = facts.parquet(f"{out}/landed").where(F.col("kind").isin(*KINDS)).select(
        "performance_id", "kind", "poll_id", F.unix_micros("fetched_at").alias("fetched_us"), "usable")
    polls = facts.groupBy("performance_id").applyInPandasWithState(follow_polls, CURRENT, STATE, "update", GroupStateTimeout.NoTimeout)
    run_until_caught_up(polls, handle, f"{out}/_checkpoints/seats", "update")
    return read_seat_table(spark, out)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The landed responses that cannot be used, with the reason."""
    return store.read_typed(spark, f"{out}/landed", LANDED).where("not usable").drop("usable", "polls")


def read_seat_table(spark: SparkSession, out: str) -> DataFrame:
    """Seat rows of each performance's current poll."""
    table = store.read_typed(spark, f"{out}/seat_table", schemas.SEAT_TABLE)
    cur_path = f"{out}/current_polls"
    if not path_exists(spark, cur_path):
        return table.where(F.lit(False))
    cur = spark.read.parquet(cur_path).groupBy("PerformanceId").agg(
        F.max(F.struct("fetched_at", "poll_id")).alias("c")
    ).select("PerformanceId", F.col("c.poll_id").alias("poll_id"))
    return table.join(cur, ["PerformanceId", "poll_id"], "left_semi")


STREAM_SEAT_COLUMNS = ["PerformanceId", "SeatId", "SectionId", "poll_id", "ZoneNameGeneral", "SeatName", "Price",
                       "SeatStatusStr", "seat_available", "x", "y"]
