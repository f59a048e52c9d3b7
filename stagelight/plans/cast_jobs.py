"""Cast and viewer-history jobs over a folder of landed tables."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight import schemas
from stagelight.config import DEFAULT_NOW, DEFAULT_VENUE, VenueConfig
from stagelight.operators import casts as K
from stagelight.operators.seats import available_seat_count
from stagelight.plans.calendar_jobs import all_events, calendar
from stagelight.plans.seat_jobs import latest_seat_table
from stagelight.session import current_version, fresh_store, materialize, publish_version
from stagelight.sources import store
from stagelight.sources.tables import Landed

V = DEFAULT_VENUE


def flat_cast_docs(spark: SparkSession, root: str) -> DataFrame:
    return K.flatten_cast_docs(Landed(spark, root).cast_docs)


def current_casts(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    """Casts from cast documents, stand-ins resolved."""
    return K.cast_replacements(flat_cast_docs(spark, root), venue)


def historic(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    """Casts scraped from cast-sheet pages, stamped from their links."""
    pages = Landed(spark, root).cast_pages
    parsed = K.parse_cast_url(K.cast_list_links(pages))
    names = K.split_cast_names(K.cast_sheet_pairs(pages, venue))
    return K.historic_casts(parsed, names)


def backfill(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    """The full casts table, computed once per job."""
    return materialize(K.historic_cast_backfill(historic(spark, root, venue), current_casts(spark, root, venue)))


def seen(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    return K.seen_events(Landed(spark, root).attendance, all_events(spark, root, venue), venue)


def seen_cast_rows(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    """Seen casts, computed once per job (both sides of the artist self-join read it)."""
    return materialize(K.seen_casts(seen(spark, root, venue), backfill(spark, root, venue)))


def prev_seen(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    return K.previously_seen_artists(seen_cast_rows(spark, root, venue), venue)


# Registered jobs ------------------------------------------------------------------------


def flatten_cast_docs(spark: SparkSession, root: str) -> DataFrame:
    """Cast documents flattened to one row per cast entry of each performance."""
    return flat_cast_docs(spark, root)


def cast_replacements(spark: SparkSession, root: str) -> DataFrame:
    """Cast entries with stand-ins paired to the artists they replace."""
    return current_casts(spark, root)


def collect_casts(spark: SparkSession, root: str, out: str, venue: VenueConfig = V) -> DataFrame:
    """Append casts of newly covered performances to the casts dataset; record casts known to be missing.

    Unparseable documents are written to a quarantine table. The rows to
    append are checkpointed before the append, so the write cannot change
    what is appended.
    """
    t = Landed(spark, root)
    facts = K.cast_doc_facts(t.cast_docs)
    store.overwrite(facts.where(~F.col("parses")).select("performance_id", "fetched_at", "body"), f"{out}/quarantine_casts")
    casts_path = f"{out}/casts"
    stored = store.read_typed(spark, casts_path, schemas.CASTS)
    new = current_casts(spark, root, venue).join(stored.select("performance_id").distinct(), "performance_id", "left_anti")
    new = new.checkpoint(eager=True)
    new.write.mode("append").parquet(casts_path)
    store.overwrite(K.missing_cast_ids(t.cast_docs), f"{out}/missing_casts")
    return store.read_typed(spark, casts_path, schemas.CASTS)


def cast_collection(spark: SparkSession, root: str) -> DataFrame:
    """The stored casts dataset after collecting every cast document."""
    return collect_casts(spark, root, fresh_store(spark, "casts"))


def missing_cast_ids(spark: SparkSession, root: str) -> DataFrame:
    """Performances known to have no cast."""
    return K.missing_cast_ids(Landed(spark, root).cast_docs)


def cast_list_links(spark: SparkSession, root: str) -> DataFrame:
    """Cast-list links found in lists of scraped pages."""
    return K.cast_list_links(Landed(spark, root).cast_pages)


def parse_cast_url(spark: SparkSession, root: str) -> DataFrame:
    """Cast-list links split into season, slug and performance id."""
    return K.parse_cast_url(K.cast_list_links(Landed(spark, root).cast_pages))


def cast_sheet_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Role and name texts of scraped cast sheets, paired by position."""
    return K.cast_sheet_pairs(Landed(spark, root).cast_pages, V)


def split_cast_names(spark: SparkSession, root: str) -> DataFrame:
    """Scraped name cells split into one row per artist."""
    return K.split_cast_names(K.cast_sheet_pairs(Landed(spark, root).cast_pages, V))


def build_cast_tables(spark: SparkSession, root: str, out: str, venue: VenueConfig = V) -> DataFrame:
    """Write the historic, current and combined casts datasets and the uncast performances; return the combined."""
    h = historic(spark, root, venue)
    c = current_casts(spark, root, venue)
    store.overwrite(h, f"{out}/historic_casts")
    store.overwrite(c, f"{out}/current_casts")
    hs = store.read_typed(spark, f"{out}/historic_casts", schemas.CASTS)
    cs = store.read_typed(spark, f"{out}/current_casts", schemas.CASTS)
    store.overwrite(K.historic_cast_backfill(hs, cs), f"{out}/all_casts")
    store.overwrite(K.uncast_performances(all_events(spark, root, venue), hs, cs), f"{out}/uncast_performances")
    return store.read_typed(spark, f"{out}/all_casts", schemas.CASTS)


def historic_cast_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The full casts table: scraped sheets plus API casts for performances they miss."""
    return build_cast_tables(spark, root, fresh_store(spark, "backfill"))


def clean_text_fields(spark: SparkSession, root: str) -> DataFrame:
    """Cast names trimmed and long roles shortened."""
    return K.clean_text_fields(backfill(spark, root), V)


def artist_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: performances, productions and stand-in counts."""
    return K.artist_appearances(backfill(spark, root))


def artist_co_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of artists who shared performances."""
    return K.artist_co_appearances(backfill(spark, root), V)


def approx_distinct_artists(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct artists per season and production."""
    return K.approx_distinct_artists(backfill(spark, root))


def cast_backlog(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Past main-stage performances still needing a cast."""
    return K.cast_backlog(all_events(spark, root), backfill(spark, root),
                          K.missing_cast_ids(Landed(spark, root).cast_docs), now, V)


def seen_events(spark: SparkSession, root: str) -> DataFrame:
    """Viewers' attended minutes matched to main-stage performances."""
    return seen(spark, root)


def attendance_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Attended minutes that match no main-stage performance, with the likeliest start."""
    return K.attendance_gaps(Landed(spark, root).attendance, materialize(all_events(spark, root)), V)


def viewer_picks(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Upcoming performances for each viewer, by the artists they have seen before."""
    casts = backfill(spark, root)
    sc = K.seen_casts(seen(spark, root), casts)
    free = available_seat_count(latest_seat_table(spark, root))
    return K.viewer_picks(calendar(spark, root, now), casts, sc, free, now, V)


def seen_casts(spark: SparkSession, root: str) -> DataFrame:
    """Cast rows of attended performances."""
    return seen_cast_rows(spark, root)


def previously_seen_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists of each attended cast that the viewer saw at other performances."""
    return prev_seen(spark, root)


def skip_consecutive_months(spark: SparkSession, root: str) -> DataFrame:
    """Seen histories thinned to every other month within runs of consecutive months."""
    return K.skip_consecutive_months(prev_seen(spark, root), V)


def seen_history_text(spark: SparkSession, root: str) -> DataFrame:
    """One history text per viewer, performance and artist."""
    return K.seen_history_text(K.skip_consecutive_months(prev_seen(spark, root), V), V)


def cast_sheet_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Each attended cast with seen flags and histories."""
    sc = seen_cast_rows(spark, root)
    prev = materialize(K.previously_seen_artists(sc, V))
    hist = K.seen_history_text(K.skip_consecutive_months(prev, V), V)
    return K.cast_sheet_with_history(sc, prev, hist)


def refresh_seen_history(spark: SparkSession, root: str, out: str, venue: VenueConfig = V,
                         events: DataFrame | None = None, casts: DataFrame | None = None) -> DataFrame:
    """Rewrite seen events and seen casts as a new version and publish both together.

    Nothing is overwritten in place: each refresh writes a new version folder
    and a new pointer, so readers see either the old pair or the new pair.
    """
    base = f"{out}/seen_history"
    version = f"{time.time_ns():020d}"
    events = events if events is not None else all_events(spark, root, venue)
    casts = casts if casts is not None else backfill(spark, root, venue)
    se = K.seen_events(Landed(spark, root).attendance, events, venue)
    se.write.mode("errorifexists").parquet(f"{base}/{version}/seen_events")
    se_back = spark.read.parquet(f"{base}/{version}/seen_events")
    sc = K.seen_casts(se_back, casts)
    sc.write.mode("errorifexists").parquet(f"{base}/{version}/seen_casts")
    publish_version(spark, base, version)
    return read_seen_casts(spark, out)


def read_seen_casts(spark: SparkSession, out: str) -> DataFrame:
    base = f"{out}/seen_history"
    v = current_version(spark, base)
    if v is None:
        raise FileNotFoundError(f"no seen history under {base}")
    return spark.read.parquet(f"{base}/{v}/seen_casts")


def seen_history_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The refreshed seen-casts table (the seen-events table is written beside it)."""
    return refresh_seen_history(spark, root, fresh_store(spark, "seen"))


def viewer_artist_exposure(spark: SparkSession, root: str) -> DataFrame:
    """How often each viewer has seen each artist."""
    return K.viewer_artist_exposure(seen_cast_rows(spark, root), V)


def artist_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every artist of scraped sheets and cast responses with all spellings of the name."""
    return K.artist_registry(backfill(spark, root))
