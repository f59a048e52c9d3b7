"""Calendar jobs over a folder of landed tables.

The stored-events questions use the batch form of the event refresh: every
event ever listed, with the values of the earliest poll listing it. The
streaming job in ``stagelight.streaming.events`` maintains the same table
incrementally.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.config import DEFAULT_NOW, DEFAULT_VENUE, VenueConfig
from stagelight.functions import time as T
from stagelight.operators import calendar as C
from stagelight.operators import colours
from stagelight.operators.seats import availability_timeline as _timeline
from stagelight.session import fresh_store, materialize
from stagelight.sources import events_store, store
from stagelight.sources import fetch as fetching
from stagelight.sources.fetch import Fetcher
from stagelight.sources.tables import Landed

V = DEFAULT_VENUE


def flat_events(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    return C.flatten_events(Landed(spark, root).listing_pages, venue)


def deduped_events(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    return C.dedup_events(C.listed_events(Landed(spark, root).listing_pages, venue))


def activities(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    return C.production_activities(Landed(spark, root).production_pages, venue)


def joined_events(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    return C.join_event_performances(deduped_events(spark, root, venue), activities(spark, root, venue))


def all_events(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    """Every event ever listed (the stored calendar), earliest poll's values."""
    return C.first_listed_events(C.listed_items(Landed(spark, root).listing_pages), activities(spark, root, venue), venue)


def calendar(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, venue: VenueConfig = V) -> DataFrame:
    """The latest calendar; the joined events it reads twice are computed once."""
    joined = materialize(joined_events(spark, root, venue))
    return C.event_calendar(joined, Landed(spark, root).listing_pages, now)


# Registered jobs -------------------------------------------------------------------------------


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Every listing page flattened to one row per production, performance and location."""
    return flat_events(spark, root).select(*C.FLAT_COLUMNS)


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """One calendar row per poll, type, production, location and start instant."""
    return deduped_events(spark, root).select(*C.DEDUP_COLUMNS)


def extract_locations(spark: SparkSession, root: str) -> DataFrame:
    """Location ids and names listed by every parseable listing page."""
    return C.extract_locations(Landed(spark, root).listing_pages)


def production_activities(spark: SparkSession, root: str) -> DataFrame:
    """Performances embedded in production pages, with local time parts."""
    return activities(spark, root)


def local_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Activity date texts as instants with London local parts."""
    return C.local_time_parts(Landed(spark, root).production_pages, V)


def url_decode_safe(spark: SparkSession, root: str) -> DataFrame:
    """Page state decoded with the plus-keeping and the forgiving decoder."""
    return C.url_decode_safe(Landed(spark, root).production_pages)


def page_image_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct absolute image addresses of production pages."""
    return C.page_image_urls(Landed(spark, root).production_pages)


def join_event_performances(spark: SparkSession, root: str) -> DataFrame:
    """Performance ids on every de-duplicated calendar row of every poll."""
    return joined_events(spark, root).select("poll_id", *C.EVENT_KEY, "title", "performanceId")


def new_productions(spark: SparkSession, root: str) -> DataFrame:
    """Per listing poll, productions no earlier poll listed."""
    return C.new_productions(deduped_events(spark, root))


def new_performances(spark: SparkSession, root: str) -> DataFrame:
    """Per listing poll, performances no earlier poll listed."""
    return C.new_performances(deduped_events(spark, root))


def unseen_events(spark: SparkSession, root: str) -> DataFrame:
    """Per poll, events with a performance id not stored before and not of a new production."""
    d = materialize(deduped_events(spark, root))
    j = C.join_event_performances(d, activities(spark, root))
    return C.unseen_events(j, C.new_productions(d))


def classify_new_titles(spark: SparkSession, root: str) -> DataFrame:
    """Per poll, new titles labelled as new productions or new performances only."""
    d = materialize(deduped_events(spark, root))
    return C.classify_new_titles(d, C.new_productions(d), C.new_performances(d))


def production_page_targets(spark: SparkSession, root: str) -> DataFrame:
    """One production page per url to fetch."""
    return C.production_page_targets(deduped_events(spark, root))


def event_calendar_frame(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The enriched latest calendar, without storing anything."""
    return calendar(spark, root, now).select(*C.CALENDAR_COLUMNS)


def upcoming_horizons(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Calendar rows starting within the next day and week, measured from an hour ago."""
    return C.upcoming_horizons(calendar(spark, root, now), now)


def soonest_performances(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, n: int = 10) -> DataFrame:
    """The next ``n`` main-stage performances that are not rehearsals."""
    return C.soonest_performances(calendar(spark, root, now), now, n, V)


def soonest_per_production(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Per production page, its first performance at least an hour from now."""
    return C.soonest_per_production(activities(spark, root), now)


def resolve_soonest(
    spark: SparkSession, root: str, n: int = 3, use_stored: bool = True, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """A 'soonest n' request resolved into performance ids."""
    cal = calendar(spark, root, now)
    return C.resolve_soonest(
        cal, C.soonest_performances(cal, now, 10, V), C.soonest_per_production(activities(spark, root), now),
        now, n, use_stored, V,
    )


def prev_next_performance(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The previous and next performance of the same title."""
    return C.prev_next_performance(calendar(spark, root, now), now)


def timeline_bars(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, recent_only: bool = True) -> DataFrame:
    """Chart bars for main-stage events."""
    return C.timeline_bars(calendar(spark, root, now), now, recent_only, V)


def timeline_axes(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Axis data for the event timeline."""
    return C.timeline_axes(C.timeline_bars(calendar(spark, root, now), now, True, V), now, V)


def date_labels(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Display labels of each calendar event."""
    return C.date_labels(calendar(spark, root, now), V)


def build_urls(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Links of each calendar event."""
    return C.build_urls(calendar(spark, root, now), V)


def request_plan(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, mode_of_sale: int = 1) -> DataFrame:
    """Box-office requests for every upcoming performance and endpoint."""
    return C.request_plan(activities(spark, root), now, V, mode_of_sale)


def fetch_endpoints(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW, fetch: Fetcher | None = None) -> DataFrame:
    """Request every planned endpoint, land the responses with their errors, and return the landed rows.

    ``fetch`` answers a url, such as ``stagelight.sources.fetch.http_get()``.
    Without it, the newest responses that landed before answer the requests.
    """
    plan = C.request_plan(activities(spark, root), now, V)
    responses = fetching.fetch_endpoints(plan, fetch) if fetch else fetching.replay_from_archive(plan, Landed(spark, root).api_payloads)
    path = f"{fresh_store(spark, 'fetched')}/responses"
    responses.write.parquet(path)
    return spark.read.schema(fetching.RESPONSE_SCHEMA).parquet(path)


def performance_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Details of every polled performance, ordered by date and time."""
    return C.performance_lookup(Landed(spark, root).api_payloads, all_events(spark, root), V)


def performance_sell_through(spark: SparkSession, root: str) -> DataFrame:
    """Seats sold per performance between its first and last poll."""
    return C.performance_sell_through(_timeline(Landed(spark, root).api_payloads), all_events(spark, root))


def sellout_forecast(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Expected free seats at curtain time for upcoming polled performances."""
    return C.sellout_forecast(_timeline(Landed(spark, root).api_payloads), all_events(spark, root), now)


def title_colours(spark: SparkSession, root: str, venue: VenueConfig = V) -> DataFrame:
    """Colour slot per listing poll and main-stage title (all columns, with the poll sequence)."""
    t = Landed(spark, root)
    d = deduped_events(spark, root, venue).where(F.col("location") == venue.main_stage)
    presence = d.where(F.col("title").isNotNull()).select(F.col("location").alias("venue"), "poll_id", "title")
    return colours.persist_title_colours(presence, C.poll_times(t.listing_pages), venue.title_colours)


def persist_title_colours(spark: SparkSession, root: str) -> DataFrame:
    """Stable chart colours of main-stage titles across polls; the latest map is stored."""
    c = materialize(title_colours(spark, root))
    out = fresh_store(spark, "colours")
    last = c.groupBy("venue").agg(F.max("seq").alias("seq"))
    store.overwrite(c.join(last, ["venue", "seq"], "left_semi").select("venue", "title", "colour_index"),
                    f"{out}/title_colours")
    return c.select("poll_id", "title", "colour_index")


# Stored datasets ------------------------------------------------------------------------------------


def write_event_store(spark: SparkSession, root: str, out: str, partitions: list[str] = events_store.TITLE_PARTITIONS) -> str:
    """Store every listed event in the partitioned events dataset; return its path."""
    path = f"{out}/events"
    events_store.write_events(all_events(spark, root).select(*C.STORED_EVENT_COLUMNS), path, "dynamic", partitions)
    return path


def events_store_roundtrip(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Write the calendar partitioned by location, date, time and title; read it back typed."""
    out = fresh_store(spark, "roundtrip")
    cols = ["type", "productionId", "location", "timestamp", "title", "slug", "performanceType", "date", "time",
            "day", "url", "performanceId"]
    cal = calendar(spark, root, now).select(*cols)
    events_store.write_events(cal, f"{out}/events", replace="dynamic")
    back = store.read_typed(spark, f"{out}/events", events_store.STORED_EVENTS.__class__(
        [f for f in events_store.STORED_EVENTS.fields if f.name != "first_poll_id"]
    ))
    return back.select(*cols)


def partition_listing(spark: SparkSession, root: str) -> DataFrame:
    """Partitions of the stored events, listed from file paths only."""
    path = write_event_store(spark, root, fresh_store(spark, "partitions"), events_store.EVENT_PARTITIONS)
    return events_store.partition_listing(spark, path)


EVENTS_VIEW_SQL = """
SELECT type, productionId, location, timestamp, title, date,
       CASE WHEN time RLIKE '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$' THEN time END AS time,
       performanceId, url
FROM {table}
"""


def events_view(spark: SparkSession, root: str) -> DataFrame:
    """A typed catalog view over the stored events dataset."""
    path = write_event_store(spark, root, fresh_store(spark, "view"))
    events_store.read_events(spark, path).createOrReplaceTempView("stored_events")
    spark.sql(EVENTS_VIEW_SQL.format(table="stored_events")).createOrReplaceTempView("events_view")
    return spark.table("events_view")


PRODUCTIONS_VIEW_SQL = """
SELECT p.title, p.production_id, p.date, p.time, p.performance_id, p.slug, l.location,
       date_trunc('SECOND', p.timestamp) AS timestamp
FROM (SELECT title, production_id, date, time, performance_id, min(slug) AS slug, min(timestamp) AS timestamp
      FROM {productions} GROUP BY title, production_id, date, time, performance_id) p
LEFT JOIN (SELECT productionId, min(location) AS location FROM {events} GROUP BY productionId) l
  ON l.productionId = p.production_id
"""


def productions_view(spark: SparkSession, root: str) -> DataFrame:
    """A typed catalog view over stored production performances, timestamps to whole seconds."""
    out = fresh_store(spark, "productions")
    d = materialize(deduped_events(spark, root))
    acts = activities(spark, root).join(
        d.select(F.col("productionId").alias("production_id")).distinct(), "production_id", "left_semi"
    )
    events_store.write_productions(
        acts.select(*[f.name for f in events_store.PRODUCTIONS.fields]), f"{out}/productions", replace="dynamic"
    )
    events_store.read_productions(spark, f"{out}/productions").createOrReplaceTempView("stored_productions")
    d.select("productionId", "location").createOrReplaceTempView("listed_events")
    spark.sql(PRODUCTIONS_VIEW_SQL.format(productions="stored_productions", events="listed_events")) \
        .createOrReplaceTempView("productions_view")
    return spark.table("productions_view")


DEFAULT_SCAN_FILTERS = (("location", "=", "Main Hall"), ("title", "!=", "Members' Open Rehearsal"))
DEFAULT_SCAN_COLUMNS = ("performanceId", "title", "timestamp", "productionId", "location")


def scan_filter(df: DataFrame, filters, columns) -> DataFrame:
    """ANDed ``(column, op, value)`` filters (``=``, ``!=``, ``in``) and a column list.

    Values are cast to the column's own type; a null never passes (a null
    predicate fails a filter). Written as plain predicates, they reach the
    Parquet scan as pushed filters and prune partitions.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = None
    if isinstance(filters, dict):
        # {column: values} means column IN values.
        filters = [(c, "in", list(v)) for c, v in filters.items()]
    for col, op, value in filters:
        c = F.col(col)
        if op == "=":
            p = c == F.lit(value).cast(types[col])
        elif op == "!=":
            p = c != F.lit(value).cast(types[col])
        elif op == "in":
            p = c.isin([F.lit(v).cast(types[col]) for v in value])
        else:
            raise ValueError(f"unsupported filter operator {op!r}")
        cond = p if cond is None else cond & p
    return (df if cond is None else df.where(cond)).select(*columns)


def filtered_event_scan(spark: SparkSession, root: str, filters=DEFAULT_SCAN_FILTERS,
                        columns=DEFAULT_SCAN_COLUMNS) -> DataFrame:
    """Stored events filtered by ANDed column filters, projected to a column list."""
    path = write_event_store(spark, root, fresh_store(spark, "scan"))
    return scan_filter(events_store.read_events(spark, path), filters, columns)


def calendar_page_audit(spark: SparkSession, root: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Upcoming performances on which the events feed and the production pages disagree."""
    return C.calendar_page_audit(materialize(calendar(spark, root, now)), activities(spark, root), now)


def booking_curve(spark: SparkSession, root: str) -> DataFrame:
    """How fast each production fills, by days before curtain, beside the whole house."""
    return C.booking_curve(_timeline(Landed(spark, root).api_payloads), all_events(spark, root))


def calendar_history(spark: SparkSession, root: str) -> DataFrame:
    """When each event appeared in the feed, was retitled, withdrawn or came back."""
    polls = colours.number_rows(C.complete_polls(Landed(spark, root).listing_pages), ["time", "poll_id"])
    return C.calendar_history(deduped_events(spark, root), materialize(polls))


DEFAULT_STORED_ON = datetime(2026, 1, 1, 12, tzinfo=timezone.utc)


def calendar_from_store(spark: SparkSession, root: str, stored_on: datetime = DEFAULT_STORED_ON,
                        now: datetime = DEFAULT_NOW, venue: VenueConfig = V) -> DataFrame:
    """What is on by the calendar stored at ``stored_on``; by the whole feed if that calendar is empty.

    Horizons are measured from ``now`` either way. On fallback the ranking of
    the next ten performances is stored too.
    """
    out = fresh_store(spark, "stored-calendar")
    t = Landed(spark, root)
    known = F.col("fetched_at") <= T.ts_literal(stored_on)

    def stored(listing: DataFrame, pages: DataFrame, name: str) -> DataFrame:
        events = C.dedup_events(C.flatten_events(listing, venue))
        joined = materialize(C.join_event_performances(events, C.production_activities(pages, venue)))
        store.overwrite(C.event_calendar(joined, listing, now), f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    found = stored(t.listing_pages.where(known), t.production_pages.where(known), "calendar")
    from_store = not found.isEmpty()
    if not from_store:
        found = stored(t.listing_pages, t.production_pages, "feed")
        store.overwrite(C.soonest_performances(found, now, 10, venue), f"{out}/soonest")
    columns = ["title", "date", "time", "performanceId", "url", "in_next_24h", "in_next_7d"]
    return found.select(*C.EVENT_KEY, *columns, F.lit(from_store).alias("from_store"))
