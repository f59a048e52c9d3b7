"""The event calendar: listing polls flattened, de-duplicated, enriched and compared.

Poll order is ``fetched_at`` then ``poll_id``. "Earlier poll" questions are
answered by ranking each key's polls and keeping the first, so nothing joins
on an inequality. Partitioning keys always include the production or the
start instant, so one poll never lands in a single task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType
from pyspark.sql.window import Window

from stagelight import schemas
from stagelight.config import VenueConfig
from stagelight.functions import time as T
from stagelight.functions.coerce import coerce_date, coerce_time_of_day, enforce_schema, epoch_text_to_ts
from stagelight.functions.text import digits_to_long, parse_json, url_decode_keep_plus, url_decode_sql
from stagelight.functions.urls import booking_url, cast_list_url, event_url, season_of, seatmap_url
from stagelight.sources.pages import image_sources, page_states, state_text

FLAT_COLUMNS = [
    "poll_id", "page", "item_pos", "perf_pos", "location_id", "type", "productionId", "title", "slug",
    "performanceType", "location", "timestamp", "date", "time", "day", "url",
]
DEDUP_COLUMNS = [
    "poll_id", "type", "productionId", "location", "timestamp", "page", "item_pos", "perf_pos", "title", "slug",
    "performanceType", "date", "time", "day", "url",
]
EVENT_KEY = ["type", "productionId", "location", "timestamp"]


def numeric_order(c: Column) -> Column:
    """Sort key that compares digit strings as numbers (then as text for anything else)."""
    return F.struct(c.try_cast("decimal(38,0)").isNull(), c.try_cast("decimal(38,0)"), c)


# Listing feed ----------------------------------------------------------------------


def flatten_events(listing: DataFrame, venue: VenueConfig) -> DataFrame:
    """One row per production, performance and location of every parseable listing page.

    Copies of a page are dropped as narrow rows, so that no body is shuffled and
    a damaged copy does not hide a good one.
    """
    return listed_events(listing, venue).dropDuplicates(["poll_id", "page", "item_pos", "perf_pos", "location_id"])


def listed_events(listing: DataFrame, venue: VenueConfig) -> DataFrame:
    """The rows of ``flatten_events``, those of copied pages repeated, for callers that pick one row per event.

    The page's ``fetched_at`` is carried along for poll ordering.
    """
    return _performances(listed_items(listing)).select("*", *_derived(venue))


def _performances(items: DataFrame) -> DataFrame:
    """One row for each performance of listed items."""
    rest = [c for c in items.columns if c != "performances"]
    perfs = items.select(*rest, F.posexplode("performances").alias("perf_pos", "perf"))
    return perfs.select(*rest, "perf_pos", F.col("perf.performanceType").alias("performanceType"), T.iso_instant(F.col("perf.date")).alias("timestamp"))


def listed_items(listing: DataFrame) -> DataFrame:
    """One row per listed production and location with the ``performances``, those of copied pages repeated.

    Cancelled items and items without performances are dropped; ids that are
    not all digits are dropped.
    """
    pages = listing.select("poll_id", "page", "fetched_at", F.explode(parse_json(F.col("body"), schemas.LISTING_DOC)).alias("doc"))
    items = pages.select(
        "poll_id", "page", "fetched_at", "doc.included", F.posexplode("doc.data").alias("item_pos", "item"),
    )
    a = F.col("item.attributes")
    items = items.where(
        ~a["isCancelled"].eqNullSafe(F.lit(True)) & (F.coalesce(F.size(a["performances"]), F.lit(0)) > 0)
    ).withColumn("productionId", digits_to_long(F.col("item.id"))).where(F.col("productionId").isNotNull())
    # A location is looked up once for each item, not for each of its performances.
    items = items.select(
        "*",
        F.explode_outer(F.transform(F.col("item.relationships.locations.data"), lambda x: x["id"])).alias(
            "location_id"
        ),
    )
    loc = F.try_element_at(
        F.filter(F.col("included"), lambda x: (x["type"] == "locations") & (x["id"] == F.col("location_id"))),
        F.lit(1),
    )["attributes"]["title"]
    performances = F.transform(a["performances"], lambda p: F.struct(p["date"].alias("date"), p["performanceType"].alias("performanceType")))
    return items.select(
        "poll_id", "page", "fetched_at", "item_pos", "location_id", F.col("item.type").alias("type"), "productionId",
        a["title"].alias("title"), a["slug"].alias("slug"), loc.alias("location"), performances.alias("performances"),
    )


def _derived(venue: VenueConfig) -> list[Column]:
    """The columns of a listed event that follow from its start and its slug."""
    parts = T.local_parts(F.col("timestamp"), venue.tz)
    return [*[parts[c].alias(c) for c in ("date", "time", "day")], event_url(F.col("slug"), venue).alias("url")]


def extract_locations(listing: DataFrame) -> DataFrame:
    """Location ids and names from the ``included`` rows of every parseable listing page."""
    pages = listing.select("poll_id", F.explode(parse_json(F.col("body"), schemas.LISTING_DOC)).alias("doc")).where("doc.data is not null")
    inc = pages.select("poll_id", F.explode("doc.included").alias("i")).where(F.col("i.type") == "locations")
    return inc.select("poll_id", F.col("i.id").alias("locationId"), F.col("i.attributes.title").alias("location")) \
        .distinct()


def dedup_events(flat: DataFrame) -> DataFrame:
    """One row per ``(poll_id, type, productionId, location, timestamp)``.

    The kept row has the lowest page, item, performance and location id (nulls
    first); a hash aggregate with map-side combine picks it, so a repeated key
    never gathers in one task.
    """
    rest = [c for c in DEDUP_COLUMNS + ["fetched_at"] if c not in ("poll_id", *EVENT_KEY)]
    g = flat.groupBy("poll_id", *EVENT_KEY).agg(
        F.min(F.struct("page", "item_pos", "perf_pos", "location_id", F.struct(*rest).alias("row"))).alias("m")
    )
    return g.select("poll_id", *EVENT_KEY, *[F.col(f"m.row.{c}").alias(c) for c in rest])


def poll_times(listing: DataFrame) -> DataFrame:
    """``(poll_id, fetched_at)`` of every listing poll, parseable or not."""
    return listing.groupBy("poll_id").agg(F.min("fetched_at").alias("fetched_at"))


def latest_poll(listing: DataFrame) -> DataFrame:
    """The single latest listing poll: greatest ``fetched_at``, then ``poll_id``."""
    return poll_times(listing).agg(F.max(F.struct("fetched_at", "poll_id")).alias("m")).select(
        F.col("m.poll_id").alias("poll_id"), F.col("m.fetched_at").alias("poll_fetched_at")
    )


# Production pages ----------------------------------------------------------------------


def production_activities(pages: DataFrame, venue: VenueConfig) -> DataFrame:
    """Performances embedded in production pages, from each url's latest page with state."""
    st = page_states(pages)
    latest = st.groupBy("url").agg(F.max_by(F.struct("fetched_at", "state"), F.col("fetched_at")).alias("m"))
    acts = latest.select(
        "url", F.col("m.state.production").alias("prod"),
        F.posexplode(F.col("m.state.activities")).alias("pos", "a"),
    )
    ts = T.iso_instant(F.col("a.date"))
    acts = acts.select(
        "url", F.col("a.id").alias("performance_id"), digits_to_long(F.col("prod.id")).alias("production_id"),
        F.col("prod.title").alias("title"), F.col("prod.slug").alias("slug"), ts.alias("timestamp"),
        F.col("a.performanceType").alias("performanceType"), "pos",
    )
    g = acts.groupBy("url", "performance_id").agg(
        F.min(F.struct(F.col("timestamp").isNull(), "timestamp", "pos", F.struct(
            "production_id", "title", "slug", "timestamp", "performanceType"
        ).alias("row"))).alias("m")
    )
    out = g.select("url", "performance_id", "m.row.*")
    parts = T.local_parts(F.col("timestamp"), venue.tz)
    return out.select(
        "url", "performance_id", "production_id", "title", "slug", "timestamp",
        parts["date"].alias("date"), parts["time"].alias("time"), parts["day"].alias("day"), "performanceType",
    )


def local_time_parts(pages: DataFrame, venue: VenueConfig) -> DataFrame:
    """Every distinct activity date text with its instant and London local parts."""
    st = page_states(pages)
    texts = st.select(F.explode(F.col("state.activities.date")).alias("date_text")).where(
        F.col("date_text").isNotNull()
    ).distinct()
    ts = T.iso_instant(F.col("date_text"))
    parts = T.local_parts(ts, venue.tz)
    return texts.select("date_text", ts.alias("timestamp"), parts["date"].alias("date"),
                        parts["time"].alias("time"), parts["day"].alias("day"))


def url_decode_safe(pages: DataFrame) -> DataFrame:
    """Each distinct encoded page state decoded both ways."""
    enc = pages.select(state_text(F.col("html")).alias("encoded")).where(F.col("encoded").isNotNull()).distinct()
    return enc.select(
        "encoded", url_decode_keep_plus(F.col("encoded")).alias("keep_plus"),
        url_decode_sql(F.col("encoded")).alias("sql_form"),
    )


def page_image_urls(pages: DataFrame) -> DataFrame:
    """Distinct absolute image addresses in production pages, with how many pages use each."""
    imgs = pages.select("url", F.explode(image_sources(F.col("html"))).alias("image_url")).where(
        F.col("image_url").contains("http")
    )
    return imgs.groupBy("image_url").agg(F.count_distinct("url").alias("pages"))


# Performance ids --------------------------------------------------------------------------


def performance_index(activities: DataFrame) -> DataFrame:
    """Numerically smallest performance id per ``(production_id, title, date, time)``."""
    a = activities.where(
        F.col("production_id").isNotNull() & F.col("title").isNotNull() & F.col("date").isNotNull()
        & F.col("time").isNotNull() & F.col("performance_id").isNotNull()
    )
    g = a.groupBy("production_id", "title", "date", "time").agg(
        F.min(F.struct(numeric_order(F.col("performance_id")).alias("o"), F.col("performance_id").alias("id"))).alias(
            "m"
        )
    )
    return g.select(
        F.col("production_id").alias("productionId"), "title", "date", "time", F.col("m.id").alias("performanceId")
    )


def join_event_performances(dedup: DataFrame, activities: DataFrame) -> DataFrame:
    """Every de-duplicated calendar row with its performance id (null when none matches).

    The activity side is first reduced to one row per key, so the left join
    never multiplies calendar rows.
    """
    return dedup.join(performance_index(activities), ["productionId", "title", "date", "time"], "left")


def stored_events(joined: DataFrame) -> DataFrame:
    """One row per event ever listed, with the values of the earliest poll listing it."""
    rest = ["title", "slug", "performanceType", "date", "time", "day", "url", "performanceId"]
    g = joined.groupBy(*EVENT_KEY).agg(
        F.min(F.struct("fetched_at", "poll_id", F.struct(*rest).alias("row"))).alias("m")
    )
    return g.select(*EVENT_KEY, F.col("m.poll_id").alias("first_poll_id"), *[F.col(f"m.row.{c}") for c in rest])


STORED_EVENT_COLUMNS = [
    "type", "productionId", "location", "timestamp", "first_poll_id", "title", "slug", "performanceType", "date",
    "time", "day", "url", "performanceId",
]


def first_listed_events(items: DataFrame, activities: DataFrame, venue: VenueConfig) -> DataFrame:
    """The stored events straight from the listed items, repeated ones included.

    Every poll lists most productions again. Of items that agree in all but their
    place only the first listing is kept, before their performances become rows.
    Local times, links and performance ids are worked out for the first listing of each event only.
    """
    # The production comes first, as it tells most rows apart when they are sorted.
    items = items.groupBy("productionId", "type", "location", "title", "slug", "performances").agg(
        F.min(F.struct("fetched_at", "poll_id", "page", "item_pos", "location_id")).alias("at")
    )
    g = _performances(items).groupBy("productionId", "timestamp", "location", "type").agg(
        F.min(F.struct("at.fetched_at", "at.poll_id", "at.page", "at.item_pos", "perf_pos", "at.location_id",
                       F.struct("title", "slug", "performanceType").alias("row"))).alias("m")
    )
    first = g.select(*EVENT_KEY, F.col("m.poll_id").alias("first_poll_id"), "m.row.*").select("*", *_derived(venue))
    return join_event_performances(first, activities).select(*STORED_EVENT_COLUMNS)


IMPORTED_EVENTS = StructType([
    StructField("type", StringType()), StructField("productionId", LongType()), StructField("location", StringType()),
    StructField("timestamp", TimestampType()), StructField("origin", StringType()), StructField("date", DateType()),
    StructField("time", StringType()), StructField("title", StringType()), StructField("slug", StringType()),
    StructField("performanceId", StringType()),
])
# The forms in which old exports hold a column; other columns are cast to their type.
ACCEPTED_FORMS = {
    "timestamp": epoch_text_to_ts,
    "date": coerce_date,
    "time": lambda c: coerce_time_of_day(F.regexp_replace(c, r"\.[0-9]+$", "")),
}


def import_events(records: DataFrame) -> DataFrame:
    """Old event exports, all text, as one typed table.

    The form is found for each value by itself. A value in none of its column's
    forms becomes null, and so does a column that a record lacks.
    """
    return enforce_schema(records, IMPORTED_EVENTS, ACCEPTED_FORMS)


# Newness ------------------------------------------------------------------------------------


def _first_polls(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``df`` (one per poll and key) whose poll is the first listing the key."""
    rest = [c for c in df.columns if c not in (*key, "fetched_at", "poll_id")]
    first = df.groupBy(*key).agg(F.min(F.struct("fetched_at", "poll_id", *rest)).alias("_first"))
    return first.select(*key, "_first.*")


def new_productions(dedup: DataFrame) -> DataFrame:
    """Per poll, the productions no earlier poll listed, with their first start and row count."""
    per = dedup.groupBy("poll_id", "productionId").agg(
        F.min("fetched_at").alias("fetched_at"), F.min("timestamp").alias("first_timestamp"),
        F.count(F.lit(1)).alias("events"),
    )
    return _first_polls(per, ["productionId"]).select("poll_id", "productionId", "first_timestamp", "events")


def new_performances(dedup: DataFrame) -> DataFrame:
    """Per poll, the ``(productionId, date, time)`` no earlier poll listed; null parts never match."""
    per = dedup.groupBy("poll_id", "productionId", "date", "time").agg(
        F.min("fetched_at").alias("fetched_at"), F.min("title").alias("title")
    )
    key = ["productionId", "date", "time"]
    columns = ["poll_id", "productionId", "date", "time", "title"]
    nullkey = F.col("productionId").isNull() | F.col("date").isNull() | F.col("time").isNull()
    return _first_polls(per.where(~nullkey), key).select(columns).union(per.where(nullkey).select(columns))


def unseen_events(joined: DataFrame, new_prods: DataFrame) -> DataFrame:
    """Per poll, performance ids not listed before and not part of a production new in that poll."""
    per = joined.where(F.col("performanceId").isNotNull()).groupBy("poll_id", "performanceId").agg(
        F.min("fetched_at").alias("fetched_at"), F.min(F.struct("timestamp", "productionId")).alias("m")
    )
    first = _first_polls(per, ["performanceId"]).select(
        "poll_id", "performanceId", F.col("m.productionId").alias("productionId"), F.col("m.timestamp").alias("timestamp")
    )
    return first.join(new_prods.select("poll_id", "productionId"), ["poll_id", "productionId"], "left_anti").select(
        "poll_id", "performanceId", "productionId", "timestamp"
    )


def classify_new_titles(dedup: DataFrame, new_prods: DataFrame, new_perfs: DataFrame) -> DataFrame:
    """Per poll, each newly appearing title labelled a new ``production`` or only new ``performance``s."""
    p = dedup.join(new_prods.select("poll_id", "productionId"), ["poll_id", "productionId"], "left_semi").select(
        "poll_id", "title"
    ).distinct().withColumn("_p", F.lit(True))
    q = new_perfs.select("poll_id", "title").distinct()
    j = q.join(p, (q.poll_id == p.poll_id) & q.title.eqNullSafe(p.title), "left").select(q.poll_id, q.title, p._p)
    return j.select(
        "poll_id", "title", F.when(F.col("_p"), F.lit("production")).otherwise(F.lit("performance")).alias("kind")
    )


def production_page_targets(dedup: DataFrame) -> DataFrame:
    """One production page per url, from the earliest listed event of each production."""
    return dedup.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.min("productionId").alias("productionId"), F.min("timestamp").alias("first_timestamp"),
        F.count_distinct("poll_id").alias("polls"),
    )


# The latest calendar ----------------------------------------------------------------------------


def event_calendar(joined: DataFrame, listing: DataFrame, now: datetime) -> DataFrame:
    """The latest listing poll's calendar with horizons and newness.

    ``is_new`` asks whether any earlier poll held the same production, local
    date and time. The latest poll is the last poll of all, so that is the
    same as asking whether the key's first poll is the latest poll: an
    equi-join on the key against its first poll, with no inequality join.
    Rows with a null key part never match and count as new.
    """
    latest = latest_poll(listing)
    cal = joined.join(latest.select("poll_id"), "poll_id", "inner")
    key = ["productionId", "date", "time"]
    first = joined.where(F.col("productionId").isNotNull() & F.col("date").isNotNull() & F.col("time").isNotNull())
    first = first.groupBy(*key).agg(F.min(F.struct("fetched_at", "poll_id")).alias("_f")).select(
        *key, F.col("_f.poll_id").alias("_first_poll")
    )
    cal = cal.join(first, key, "left")
    now_c = T.ts_literal(now)
    t = now_c - F.expr("INTERVAL 1 HOUR")
    ts = F.col("timestamp")
    return cal.select(
        *EVENT_KEY, "title", "slug", "performanceType", "date", "time", "day", "url", "performanceId",
        "poll_id",
        ((ts > t) & (ts <= now_c + F.expr("INTERVAL 23 HOURS"))).alias("in_next_24h"),
        ((ts > t) & (ts <= t + F.expr("INTERVAL 7 DAYS"))).alias("in_next_7d"),
        (F.col("_first_poll").isNull() | (F.col("_first_poll") == F.col("poll_id"))).alias("is_new"),
    )


CALENDAR_COLUMNS = [
    "type", "productionId", "location", "timestamp", "title", "slug", "performanceType", "date", "time", "day",
    "url", "performanceId", "in_next_24h", "in_next_7d", "is_new",
]


def upcoming_horizons(calendar: DataFrame, now: datetime) -> DataFrame:
    """Calendar rows starting within a week of an hour ago, flagged when within a day."""
    t = T.ts_literal(now) - F.expr("INTERVAL 1 HOUR")
    ts = F.col("timestamp")
    return calendar.where((ts > t) & (ts <= t + F.expr("INTERVAL 7 DAYS"))).select(
        *EVENT_KEY, "title", "performanceId", (ts <= t + F.expr("INTERVAL 24 HOURS")).alias("horizon_24h")
    )


def _main_stage(df: DataFrame, venue: VenueConfig, drop_rehearsals: bool = True) -> DataFrame:
    f = df.where(F.col("location") == venue.main_stage)
    if drop_rehearsals:
        f = f.where(~F.col("title").eqNullSafe(F.lit(venue.rehearsal_title)))
    return f


def soonest_performances(calendar: DataFrame, now: datetime, n: int, venue: VenueConfig) -> DataFrame:
    """The next ``n`` main-stage performances that are not rehearsals, ranked from 0."""
    t = T.ts_literal(now) - F.expr("INTERVAL 1 HOUR")
    f = _main_stage(calendar, venue).where(F.col("performanceId").isNotNull() & (F.col("timestamp") > t))
    per = f.groupBy("performanceId").agg(F.min("timestamp").alias("timestamp"))
    top = per.orderBy("timestamp", "performanceId").limit(n)
    return top.select(
        (F.row_number().over(Window.orderBy("timestamp", "performanceId")) - 1).cast("int").alias("rank"),
        "performanceId", "timestamp",
    )


def soonest_per_production(activities: DataFrame, now: datetime) -> DataFrame:
    """Per production page, its first performance starting at least an hour from now."""
    t = T.ts_literal(now) + F.expr("INTERVAL 1 HOUR")
    f = activities.where(F.col("timestamp") >= t)
    g = f.groupBy("url").agg(
        F.min(F.struct("timestamp", numeric_order(F.col("performance_id")).alias("o"), "performance_id")).alias("m")
    )
    return g.select("url", "m.performance_id", "m.timestamp")


def resolve_soonest(
    calendar: DataFrame, soonest: DataFrame, per_production: DataFrame, now: datetime, n: int, use_stored: bool,
    venue: VenueConfig,
) -> DataFrame:
    """A 'soonest n' request as performance ids, from the stored ranking or from live pages."""
    if use_stored:
        return soonest.where(F.col("rank") < n).select(
            F.col("rank").cast("int").alias("position"), F.col("performanceId").alias("performance_id")
        )
    t = T.ts_literal(now) - F.expr("INTERVAL 1 HOUR")
    f = _main_stage(calendar, venue, drop_rehearsals=False).where(F.col("timestamp") >= t)
    order = ["timestamp", "productionId", "performanceId"]
    top = f.orderBy(*order).limit(n).select("url", *order)
    top = top.select("url", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("position"))
    return top.join(per_production.select("url", "performance_id"), "url", "inner").select("position", "performance_id")


def prev_next_performance(calendar: DataFrame, now: datetime) -> DataFrame:
    """For each performance from 48 hours ago on, the previous and next one of the same title."""
    t = T.ts_literal(now) - F.expr("INTERVAL 48 HOURS")
    d = calendar.where(F.col("performanceId").isNotNull() & (F.col("timestamp") >= t)).select(
        "title", "performanceId", "timestamp"
    ).distinct()
    w = Window.partitionBy("title").orderBy("timestamp", "performanceId")
    return d.select(
        "title", "performanceId", "timestamp",
        F.lag("performanceId").over(w).alias("prev_performanceId"), F.lag("timestamp").over(w).alias("prev_timestamp"),
        F.lead("performanceId").over(w).alias("next_performanceId"), F.lead("timestamp").over(w).alias("next_timestamp"),
    )


def calendar_page_audit(calendar: DataFrame, activities: DataFrame, now: datetime) -> DataFrame:
    """Upcoming performances that only the feed or only the production pages list, or that they title differently."""
    key = ["productionId", "date", "time"]
    coming = F.col("timestamp") >= T.ts_literal(now)
    titles = F.collect_set("title"), F.min("title")
    feed = calendar.where(coming).groupBy(*key).agg(titles[0].alias("feed_titles"), titles[1].alias("feed_title"))
    pages = activities.withColumnRenamed("production_id", "productionId").where(coming)
    pages = pages.join(calendar.select("productionId").distinct(), "productionId", "left_semi").groupBy(*key).agg(
        titles[0].alias("page_titles"), titles[1].alias("page_title"),
        F.min(F.struct(numeric_order(F.col("performance_id")), "performance_id"))["performance_id"].alias("performance_id"),
    )
    finding = (
        F.when(F.col("page_titles").isNull(), "feed only").when(F.col("feed_titles").isNull(), "page only")
        .when(~F.arrays_overlap("feed_titles", "page_titles"), "title")
    )
    both = feed.join(pages, key, "full").withColumn("finding", finding).where(F.col("finding").isNotNull())
    return both.select(*key, "finding", "feed_title", "page_title", "performance_id")


def booking_curve(timeline: DataFrame, events: DataFrame) -> DataFrame:
    """Each production's mean share of free seats by whole days before curtain, beside that of all productions.

    Each performance counts once a day, with its last poll of that day.
    """
    start = events.where(F.col("timestamp").isNotNull()).groupBy(F.col("performanceId").try_cast("bigint").alias("PerformanceId")).agg(
        F.min(F.struct("timestamp", "productionId")).alias("start")
    )
    polls = timeline.where(F.col("seats") > 0).join(start, "PerformanceId").where(F.col("fetched_at") <= F.col("start.timestamp"))
    ahead = F.unix_micros("start.timestamp") - F.unix_micros("fetched_at")
    last = polls.groupBy("PerformanceId", "start.productionId", F.floor(ahead / 86_400_000_000).cast("int").alias("lead_days")).agg(
        F.max(F.struct("fetched_at", "poll_id", (F.col("available") / F.col("seats")).alias("share"))).alias("m")
    )
    per = last.groupBy("productionId", "lead_days").agg(F.count("m").alias("performances"), F.sum("m.share").alias("total"))
    house = Window.partitionBy("lead_days")
    return per.select(
        "productionId", "lead_days", "performances", (F.col("total") / F.col("performances")).alias("free_share"),
        (F.sum("total").over(house) / F.sum("performances").over(house)).alias("house_free_share"),
    )


def complete_polls(listing: DataFrame) -> DataFrame:
    """``(poll_id, time)`` of the listing polls of which every page landed and parses."""
    doc = F.get(parse_json(F.col("body"), schemas.LISTING_EXTENT), F.lit(0))
    pages = listing.select("poll_id", "page", "fetched_at", doc["data"].isNotNull().alias("ok"), doc["meta"]["of"].alias("of"))
    polls = pages.groupBy("poll_id").agg(
        F.max("fetched_at").alias("time"), F.bool_and(F.coalesce("ok", F.lit(False))).alias("ok"), F.max("of").alias("of"),
        F.min("page").alias("first"), F.max("page").alias("last"), F.count_distinct("page").alias("pages"))
    whole = (F.col("first") == 1) & (F.col("last") == F.col("of")) & (F.col("pages") == F.col("of"))
    return polls.where(F.col("ok") & whole).select("poll_id", "time")


def calendar_history(deduped: DataFrame, polls: DataFrame) -> DataFrame:
    """Each event's versions: runs of consecutive polls that list it under one title, and how each ended.

    ``polls`` are the complete polls with their time and their place ``seq`` in the order of polls.
    """
    listed = deduped.select("poll_id", *EVENT_KEY, "title").join(polls.select("poll_id", "seq"), "poll_id")
    event = Window.partitionBy(*EVENT_KEY).orderBy("seq")
    same = (F.lag("seq").over(event) == F.col("seq") - 1) & F.lag("title").over(event).eqNullSafe(F.col("title"))
    listed = listed.withColumn("new", F.coalesce(~same, F.lit(True)).cast("int"))
    listed = listed.withColumn("version", F.sum("new").over(event).cast("int"))
    runs = listed.groupBy(*EVENT_KEY, "version").agg(
        F.first("title").alias("title"), F.count(F.lit(1)).alias("polls"), F.min("seq").alias("first"), F.max("seq").alias("last"))
    versions = Window.partitionBy(*EVENT_KEY).orderBy("version")
    runs = runs.withColumn("retitled", F.coalesce(F.lead("first").over(versions) == F.col("last") + 1, F.lit(False)))
    starts = polls.select(F.col("seq").alias("first"), F.col("time").alias("listed_from"))
    ends = polls.select((F.col("seq") - 1).alias("last"), F.col("time").alias("listed_to"))
    runs = runs.join(starts, "first").join(ends, "last", "left")
    ended = F.when(F.col("retitled"), "retitled").when(F.col("listed_to") >= F.col("timestamp"), "past").otherwise("withdrawn")
    return runs.select(*EVENT_KEY, "version", "title", "polls", "listed_from", "listed_to", F.when(F.col("listed_to").isNotNull(), ended).alias("ended"))


# Chart data ----------------------------------------------------------------------------------------


def timeline_bars(calendar: DataFrame, now: datetime, recent_only: bool, venue: VenueConfig) -> DataFrame:
    """One bar per main-stage event covering its local day, 1 hour in from each midnight."""
    f = calendar.where(F.col("location") == venue.main_stage)
    if recent_only:
        f = f.where(F.col("timestamp") >= T.ts_literal(now) - F.expr("INTERVAL 48 HOURS"))
    d = T.local_date(F.col("timestamp"), venue.tz)
    start = T.local_midnight(d, venue.tz) + F.expr("INTERVAL 1 HOUR")
    end = T.local_midnight(F.date_add(d, 1), venue.tz) - F.expr("INTERVAL 1 HOUR")
    return f.select(*EVENT_KEY, "title", start.alias("bar_start"), end.alias("bar_end"))


def timeline_axes(bars: DataFrame, now: datetime, venue: VenueConfig) -> DataFrame:
    """Axis data in one row: distinct start times, titles by first appearance, the time range.

    The bars come from one poll's calendar, so the single output row gathers a
    bounded list of titles and times of day. Titles are first reduced to one
    row each, then one global aggregation builds the row.
    """
    per_title = bars.groupBy("title").agg(
        F.min("timestamp").alias("first"),
        F.collect_set(T.local_hhmm(F.col("timestamp"), venue.tz)).alias("times"),
        F.max("bar_end").alias("last"),
    )
    row = per_title.agg(
        F.array_sort(F.collect_list(F.struct("first", "title"))).alias("t"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("times")))).alias("start_times"),
        F.max("last").alias("_last"),
    )
    return row.select(
        F.coalesce("start_times", F.array().cast("array<string>")).alias("start_times"),
        F.coalesce(F.transform("t", lambda x: x["title"]), F.array().cast("array<string>")).alias("titles"),
        (T.ts_literal(now) - F.expr("INTERVAL 6 HOURS")).alias("range_start"),
        (F.col("_last") + F.expr("INTERVAL 1 DAY")).alias("range_end"),
    )


def date_labels(calendar: DataFrame, venue: VenueConfig) -> DataFrame:
    """Display labels for each calendar event's date and start time."""
    ts = F.col("timestamp")
    return calendar.select(*EVENT_KEY, T.day_label(ts, venue.tz).alias("day_label"),
                           T.time_label(ts, venue.tz).alias("time_label"))


def build_urls(calendar: DataFrame, venue: VenueConfig) -> DataFrame:
    """Event, cast-list, booking and seat-map links for every calendar event."""
    pid = F.col("performanceId")
    season = season_of(F.col("date"))
    return calendar.select(
        *EVENT_KEY, event_url(F.col("slug"), venue).alias("event_url"),
        cast_list_url(season, F.col("slug"), pid, venue).alias("cast_url"),
        booking_url(pid, venue).alias("booking_url"), seatmap_url(pid, venue).alias("seatmap_url"),
    )


def request_plan(activities: DataFrame, now: datetime, venue: VenueConfig, mode_of_sale: int | None = None) -> DataFrame:
    """Box-office requests to make: one per upcoming performance and endpoint."""
    m = venue.mode_of_sale if mode_of_sale is None else mode_of_sale
    up = activities.where(F.col("timestamp") > T.ts_literal(now)).select(
        digits_to_long(F.col("performance_id")).alias("performance_id"),
        (F.col("performanceType") == venue.rehearsal_type).alias("_reh"),
    ).where(F.col("performance_id").isNotNull())
    per = up.groupBy("performance_id").agg(F.max(F.coalesce("_reh", F.lit(False))).alias("_reh"))
    mode = F.when(F.col("_reh"), F.lit(venue.rehearsal_mode_of_sale)).otherwise(F.lit(m)).cast("int")
    ep = F.explode(F.array(*[F.lit(k) for k in ("seats", "prices", "zones", "price_types")]))
    r = per.select("performance_id", ep.alias("endpoint"), mode.alias("mode_of_sale_id"))
    url = F.format_string(
        f"{venue.api_site}/performances/%d/%s?modeOfSaleId=%d", F.col("performance_id"), F.col("endpoint"),
        F.col("mode_of_sale_id"),
    )
    return r.select("performance_id", "endpoint", "mode_of_sale_id", url.alias("url"))


def performance_lookup(api: DataFrame, events: DataFrame, venue: VenueConfig) -> DataFrame:
    """Details of every polled performance, one row per location, ordered by date and time."""
    ids = api.select("performance_id").where(F.col("performance_id").isNotNull()).distinct()
    ev = events.select(
        F.col("performanceId").try_cast("bigint").alias("performance_id"), "location", "title", "timestamp"
    ).where(F.col("performance_id").isNotNull())
    j = ev.join(ids, "performance_id", "left_semi")
    g = j.groupBy("performance_id", "location").agg(F.min(F.struct("timestamp", "title")).alias("m"))
    parts = T.local_parts(F.col("m.timestamp"), venue.tz)
    out = g.select(
        "performance_id", "location", F.col("m.title").alias("title"), F.col("m.timestamp").alias("timestamp"),
        parts["date"].alias("date"), parts["time"].alias("time"),
    )
    return out.orderBy("date", "time", "performance_id")


def performance_sell_through(timeline: DataFrame, events: DataFrame) -> DataFrame:
    """Seats sold per performance between its first and last poll, with its title."""
    g = timeline.groupBy("PerformanceId").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min(F.struct("fetched_at", "poll_id", "available")).alias("f"),
        F.max(F.struct("fetched_at", "poll_id", "available")).alias("l"),
    )
    titles = events.select(F.col("performanceId").try_cast("bigint").alias("PerformanceId"), "title").where(
        F.col("PerformanceId").isNotNull() & F.col("title").isNotNull()
    ).groupBy("PerformanceId").agg(F.min("title").alias("title"))
    j = g.join(titles, "PerformanceId", "left")
    return j.select(
        "PerformanceId", "title", "polls", F.col("f.fetched_at").alias("first_fetched_at"),
        F.col("l.fetched_at").alias("last_fetched_at"), F.col("f.available").alias("available_first"),
        F.col("l.available").alias("available_last"),
        (F.col("f.available") - F.col("l.available")).alias("sold_between"),
    )


def sellout_forecast(timeline: DataFrame, events: DataFrame, now: datetime) -> DataFrame:
    """Free seats expected at curtain time for each upcoming polled performance.

    A least-squares line of free seats against hours before curtain is fitted
    per performance from its polls so far (``regr_slope``/``regr_intercept``,
    computed with a map-side combine), evaluated at curtain, and clipped to
    ``[0, seats]``. A performance with one poll forecasts its last count.
    """
    starts = events.select(F.col("performanceId").try_cast("bigint").alias("PerformanceId"), "timestamp").where(
        F.col("PerformanceId").isNotNull()
    ).groupBy("PerformanceId").agg(F.min("timestamp").alias("curtain"))
    up = starts.where(F.col("curtain") > T.ts_literal(now))
    tl = timeline.where(F.col("fetched_at") <= T.ts_literal(now)).join(up, "PerformanceId", "inner")
    hours = (F.unix_micros("curtain") - F.unix_micros("fetched_at")) / F.lit(3.6e9)
    tl = tl.withColumn("h", hours)
    g = tl.groupBy("PerformanceId", "curtain").agg(
        F.count(F.lit(1)).alias("polls"),
        F.regr_slope(F.col("available").cast("double"), F.col("h")).alias("slope"),
        F.regr_intercept(F.col("available").cast("double"), F.col("h")).alias("intercept"),
        F.max(F.struct("fetched_at", "available", "seats")).alias("last"),
    )
    raw = F.coalesce(F.col("intercept"), F.col("last.available").cast("double"))
    pred = F.greatest(F.lit(0.0), F.least(F.col("last.seats").cast("double"), raw))
    return g.select(
        "PerformanceId", "curtain", "polls", F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("last.available").alias("available_now"), F.col("slope").alias("seats_per_hour_before"),
        pred.alias("forecast_available_at_curtain"),
    )
