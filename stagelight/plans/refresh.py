"""The scheduled calendar refresh: one run stores what the latest listing poll adds.

A run parses the listing with its declared schema, quarantines unusable
pages, appends the events of new productions and of unseen performances to
the events dataset, stores new productions' performances, replaces the
latest-calendar and soonest snapshots, collects casts and refreshes the seen
history. What to append is computed and checkpointed before anything is
written, so a second run on the same poll adds nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.config import DEFAULT_NOW, DEFAULT_VENUE, VenueConfig
from stagelight.operators import calendar as C
from stagelight.operators.audit import listing_page_ok
from stagelight.plans import calendar_jobs as CJ
from stagelight.plans import cast_jobs as KJ
from stagelight.session import fresh_store, materialize
from stagelight.sources import events_store, store
from stagelight.sources.tables import Landed


def refresh_calendar(spark: SparkSession, root: str, out: str, now: datetime = DEFAULT_NOW,
                     venue: VenueConfig = DEFAULT_VENUE) -> DataFrame:
    """Run one calendar refresh into the store under ``out``; return the latest calendar."""
    t = Landed(spark, root)
    listing = t.listing_pages
    bad = listing.where(~F.coalesce(listing_page_ok(F.col("body")), F.lit(False)))
    store.overwrite(bad.select("poll_id", "page", "fetched_at", "landed_at", "body"), f"{out}/quarantine_listing")

    joined = materialize(CJ.joined_events(spark, root, venue))
    cal = materialize(C.event_calendar(joined, listing, now))
    events_path = f"{out}/events"
    stored = events_store.read_events(spark, events_path)

    # New productions: none of their events is stored yet. Unseen performances:
    # a performance id not stored yet, outside the new productions.
    known_prods = stored.select("productionId").distinct()
    known_perfs = stored.select("performanceId").where(F.col("performanceId").isNotNull()).distinct()
    new_prod_ids = cal.select("productionId").distinct().join(known_prods, "productionId", "left_anti")
    of_new = cal.join(new_prod_ids, "productionId", "left_semi")
    unseen = cal.join(new_prod_ids, "productionId", "left_anti").where(F.col("performanceId").isNotNull()).join(
        known_perfs, "performanceId", "left_anti"
    )
    add = of_new.unionByName(unseen).join(stored.select(*C.EVENT_KEY), C.EVENT_KEY, "left_anti")
    # Every appended row was first stored by the latest poll.
    add = add.withColumn("first_poll_id", F.col("poll_id"))
    add = add.select(*[f.name for f in events_store.STORED_EVENTS.fields]).checkpoint(eager=True)

    acts = CJ.activities(spark, root, venue)
    prods_path = f"{out}/productions"
    stored_prods = events_store.read_productions(spark, prods_path)
    new_acts = acts.join(new_prod_ids.select(F.col("productionId").alias("production_id")), "production_id", "left_semi")
    new_acts = new_acts.join(stored_prods.select("production_id", "performance_id"),
                             ["production_id", "performance_id"], "left_anti")
    new_acts = new_acts.select(*[f.name for f in events_store.PRODUCTIONS.fields]).checkpoint(eager=True)

    events_store.write_events(add, events_path, replace="append")
    events_store.write_productions(new_acts, prods_path, replace="append")

    cal_cols = C.CALENDAR_COLUMNS
    store.overwrite(cal.select(*cal_cols), f"{out}/snapshots/calendar")
    soonest = C.soonest_performances(cal, now, 10, venue)
    store.write_snapshots(soonest, f"{out}/snapshots/soonest", None, soonest.columns)

    KJ.collect_casts(spark, root, out, venue)
    KJ.refresh_seen_history(spark, root, out, venue, events=C.stored_events(joined))
    return spark.read.parquet(f"{out}/snapshots/calendar")


def event_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The enriched latest calendar, after a full refresh into a fresh store."""
    return refresh_calendar(spark, root, fresh_store(spark, "calendar"))
