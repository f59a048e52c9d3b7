"""Casts: who performed, who stood in for whom, and what each viewer has seen.

Cast documents and scraped cast sheets are flattened into one casts table.
Viewer questions join attendance to the stored calendar and the casts. Every
grouping here is per performance, per viewer or per artist; none gathers the
whole table, and the house ensembles (in every cast) are removed before any
join on artist names so they cannot form a hot key.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagelight import schemas
from stagelight.config import VenueConfig
from stagelight.functions import time as T
from stagelight.functions.text import is_json, shorten, trim_unicode
from stagelight.functions.urls import cast_api_url
from stagelight.session import materialize, ship_by_value
from stagelight.sources import markup

ship_by_value(sys.modules[__name__])

CAST_COLUMNS = ["season_id", "performance_id", "slug", "role", "name", "replaced_name", "is_replacing", "url"]


# Cast documents -----------------------------------------------------------------------


def cast_doc_facts(docs: DataFrame) -> DataFrame:
    """Per landed cast document: does it parse, list anything, and list any cast member."""
    doc = F.from_json(F.col("body"), schemas.CAST_DOC)
    parses = is_json(F.col("body"))
    has_data = parses & F.coalesce(F.size(doc["data"]) > 0, F.lit(False))
    has_cast = has_data & F.coalesce(F.exists(doc["included"], lambda x: x["type"] == "accountCast"), F.lit(False))
    return docs.select("performance_id", "fetched_at", "body", parses.alias("parses"), has_data.alias("has_data"),
                       has_cast.alias("has_cast"))


def doc_version(body) -> F.Column:
    """A fingerprint of a document body; with ``fetched_at`` it orders documents with no ties left open."""
    return F.sha2(body, 256)


def latest_usable_docs(docs: DataFrame) -> DataFrame:
    """Each performance's newest cast document that lists anything: greatest ``fetched_at``, then fingerprint."""
    f = cast_doc_facts(docs).where("has_data")
    latest = f.groupBy("performance_id").agg(
        F.max(F.struct("fetched_at", doc_version(F.col("body")).alias("version"), "body")).alias("m")
    )
    return latest.select("performance_id", "m.fetched_at", "m.version", "m.body")


def flatten_doc_rows(docs: DataFrame) -> DataFrame:
    """Cast entries of the given documents (one per performance), keeping the document's version."""
    doc = F.from_json(F.col("body"), schemas.CAST_DOC)
    d = docs.select("performance_id", "fetched_at", "version", doc["included"].alias("inc"))
    first_event = F.try_element_at(F.filter("inc", lambda x: x["type"] == "accountEvent"), F.lit(1))["attributes"]["slug"]
    d = d.select("performance_id", "fetched_at", "version", first_event.alias("event_slug"),
                 F.explode(F.filter("inc", lambda x: x["type"] == "accountCast")).alias("c"))
    return d.select(
        "performance_id", F.col("c.id").alias("cast_id"), trim_unicode(F.col("c.attributes.name")).alias("name"),
        F.col("c.attributes.role").alias("role"), "event_slug", "fetched_at", "version",
    )


def flatten_cast_docs(docs: DataFrame) -> DataFrame:
    """One row per listed cast entry from each performance's latest usable cast document."""
    return flatten_doc_rows(latest_usable_docs(docs)).drop("version")


def cast_replacements(flat: DataFrame, venue: VenueConfig) -> DataFrame:
    """Pair each outgoing artist with the stand-in for the same role.

    Outgoing ids contain ``replaced``; stand-in ids contain ``-replacement`` and
    their role carries ``R `` marks. Unmatched outgoing artists keep one row
    with a null name; stand-ins never appear on their own.
    """
    cid = F.col("cast_id")
    out_c = cid.contains("replaced")
    in_c = cid.contains("-replacement")
    # Rows from versioned documents (the cast stream) keep the document they came from.
    extra = ["fetched_at", "version"] if "version" in flat.columns else []
    plain = flat.where(~out_c & ~in_c).select(
        "performance_id", "event_slug", "role", "name", F.lit(None).cast("string").alias("replaced_name"),
        F.lit(False).alias("is_replacing"), *extra,
    )
    outgoing = flat.where(out_c).select("performance_id", "event_slug", "role", F.col("name").alias("out_name"),
                                        *extra)
    standins = flat.where(in_c).select(
        "performance_id", F.regexp_replace("role", "R ", "").alias("role"), F.col("name").alias("in_name")
    )
    pairs = outgoing.join(standins, ["performance_id", "role"], "left").select(
        "performance_id", "event_slug", "role", F.col("in_name").alias("name"),
        F.col("out_name").alias("replaced_name"), F.lit(True).alias("is_replacing"), *extra,
    )
    both = plain.unionByName(pairs)
    return both.select(
        F.lit(None).cast("string").alias("season_id"), "performance_id", F.col("event_slug").alias("slug"), "role",
        "name", "replaced_name", "is_replacing", cast_api_url(F.col("performance_id"), venue).alias("url"), *extra,
    )


def missing_cast_ids(docs: DataFrame) -> DataFrame:
    """Performances whose parseable cast documents never list a cast member."""
    f = cast_doc_facts(docs).where("parses")
    g = f.groupBy("performance_id").agg(F.max("has_cast").alias("any_cast"), F.max("fetched_at").alias("fetched_at"))
    return g.where(~F.col("any_cast")).select("performance_id", "fetched_at")


# Scraped cast pages ------------------------------------------------------------------------


def cast_list_links(pages: DataFrame) -> DataFrame:
    """Distinct cast-list links inside lists of every scraped page."""
    links = markup.list_links(pages)
    return links.where(F.col("href").contains("/cast-list/") & F.col("href").contains("/tickets-and-events/")).distinct()


def parse_cast_url(links: DataFrame) -> DataFrame:
    """Cast-list links split into season, production slug and performance id; malformed ones dropped."""
    h = links.select("href").distinct()
    marker = "/tickets-and-events/"
    found = F.col("href").contains(marker)
    # Everything after the first marker.
    after = F.expr(f"substring(href, instr(href, '{marker}') + {len(marker)})")
    season = F.substring_index(after, "/", 1)
    has_slash = F.instr(after, "/") > 0
    rest = F.expr("substring(_after, instr(_after, '/') + 1)")
    h = h.where(found).select("href", after.alias("_after"))
    h = h.select("href", "_after", season.alias("season_id"), has_slash.alias("_slash"), rest.alias("_rest"))
    once = (F.size(F.split("_rest", "/cast-list/")) == 2)
    return h.where(F.col("_slash") & once).select(
        "href", "season_id", F.substring_index("_rest", "/cast-list/", 1).alias("slug"),
        F.substring_index("_rest", "/cast-list/", -1).alias("performance_id"),
    )


def latest_sheets(pages: DataFrame) -> DataFrame:
    """Each cast-sheet url's latest fetch."""
    s = pages.where(F.col("url").contains("/cast-list/"))
    return s.groupBy("url").agg(F.max_by("html", "fetched_at").alias("html"))


def cast_sheet_pairs(pages: DataFrame, venue: VenueConfig) -> DataFrame:
    """Role and name texts of each cast block, paired by position."""
    return markup.cast_sheet_pairs(latest_sheets(pages), venue)


def split_cast_names(pairs: DataFrame) -> DataFrame:
    """Name cells to one row per artist: ``X replaces Y`` and lists joined by ``, `` and `` and ``."""
    parts = F.split(F.col("name_text"), " replaces ")
    two = F.size(parts) == 2
    x = F.when(two, parts.getItem(0)).otherwise(F.col("name_text"))
    pieces = F.flatten(F.transform(F.split(x, " and "), lambda p: F.split(p, ", ")))
    s = pairs.select(
        "url", "block", "pos", "role",
        F.when(two, parts.getItem(1)).alias("replaced_name"), F.coalesce(two, F.lit(False)).alias("is_replacing"),
        F.posexplode(pieces).alias("name_pos", "piece"),
    )
    return s.select("url", "block", "pos", F.col("name_pos").cast("int").alias("name_pos"), "role",
                    trim_unicode(F.col("piece")).alias("name"), "replaced_name", "is_replacing")


def historic_casts(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """Scraped sheet rows stamped with their link's season, slug and performance id."""
    j = parsed.join(names, parsed.href == names.url, "inner")
    return j.select("season_id", "performance_id", "slug", "role", "name", "replaced_name", "is_replacing",
                    F.col("href").alias("url"))


def historic_cast_backfill(historic: DataFrame, current: DataFrame) -> DataFrame:
    """Scraped historic casts plus API casts for the performances the sheets miss."""
    extra = current.join(historic.select("performance_id").distinct(), "performance_id", "left_anti")
    return historic.select(*CAST_COLUMNS).unionByName(extra.select(*CAST_COLUMNS))


def clean_text_fields(casts: DataFrame, venue: VenueConfig) -> DataFrame:
    """Names trimmed of Unicode white space, long roles shortened for display."""
    return casts.select("performance_id", "name", "role", trim_unicode(F.col("name")).alias("name_clean"),
                        shorten(F.col("role"), venue.role_display_chars).alias("role_short"))


def _no_ensembles(df: DataFrame, venue: VenueConfig, col: str = "name") -> DataFrame:
    return df.where(~F.col(col).isin(list(venue.ensembles)))


def artist_appearances(casts: DataFrame) -> DataFrame:
    """Per artist: performances, productions, stand-in appearances and times replaced."""
    named = casts.where(F.col("name").isNotNull())
    a = named.groupBy("name").agg(
        F.count_distinct("performance_id").alias("performances"),
        F.count_distinct("slug").alias("productions"),
        F.count_distinct(F.when(F.col("is_replacing"), F.col("performance_id"))).alias("replacing"),
    )
    r = casts.where(F.col("replaced_name").isNotNull()).groupBy(F.col("replaced_name").alias("name")).agg(
        F.count_distinct("performance_id").alias("replaced")
    )
    return a.join(r, "name", "left").select(
        "name", "performances", "productions", "replacing", F.coalesce("replaced", F.lit(0)).cast("bigint").alias("replaced")
    )


def artist_co_appearances(casts: DataFrame, venue: VenueConfig) -> DataFrame:
    """Unordered pairs of artists sharing performances, with how many.

    Names are made distinct per performance and the ensembles removed first;
    the self-join on ``performance_id`` then emits only the pairs the answer
    consists of, and a map-side combine counts them.
    """
    d = _no_ensembles(casts.where(F.col("name").isNotNull()), venue).select("performance_id", "name").distinct()
    a = d.select("performance_id", F.col("name").alias("name_a"))
    b = d.select("performance_id", F.col("name").alias("name_b"))
    pairs = a.join(b, "performance_id").where(F.col("name_a") < F.col("name_b"))
    return pairs.groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("shared"))


def approx_distinct_artists(casts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct artists per season and production, with exact row counts."""
    c = casts.where(F.col("name").isNotNull() & F.col("slug").isNotNull())
    return c.groupBy("season_id", "slug").agg(
        F.approx_count_distinct("name", rsd).alias("artists"), F.count(F.lit(1)).alias("rows")
    )


def cast_backlog(events: DataFrame, backfill: DataFrame, missing: DataFrame, now: datetime,
                 venue: VenueConfig) -> DataFrame:
    """Past main-stage performances (over two days old) with no cast stored and none known missing."""
    cutoff = T.ts_literal(now) - F.expr("INTERVAL 2 DAYS")
    e = events.where(
        (F.col("location") == venue.main_stage) & ~F.col("title").eqNullSafe(F.lit(venue.rehearsal_title))
        & (F.col("timestamp") < cutoff) & F.col("performanceId").isNotNull()
    )
    known = backfill.select(F.col("performance_id").alias("performanceId")).unionByName(
        missing.select(F.col("performance_id").alias("performanceId"))
    ).distinct()
    e = e.join(known, "performanceId", "left_anti")
    return e.groupBy("performanceId").agg(F.min("title").alias("title"), F.min("timestamp").alias("timestamp"))


def uncast_performances(events: DataFrame, historic: DataFrame, current: DataFrame) -> DataFrame:
    """Stored event performance ids present in neither cast set."""
    ids = events.select(F.col("performanceId").alias("performance_id")).where(F.col("performance_id").isNotNull())
    ids = ids.distinct().join(historic.select("performance_id"), "performance_id", "left_anti")
    return ids.join(current.select("performance_id"), "performance_id", "left_anti")


# Viewers ------------------------------------------------------------------------------------


def seen_events(attendance: DataFrame, events: DataFrame, venue: VenueConfig) -> DataFrame:
    """Each viewer's attended start minutes matched to main-stage performances.

    One performance per viewer and minute (the numerically largest id), then
    rehearsals dropped; one row per viewer and performance.
    """
    e = events.where((F.col("location") == venue.main_stage) & F.col("performanceId").isNotNull()).select(
        T.local_minute_text(F.col("timestamp"), venue.tz).alias("timestamp_str"), "performanceId", "title", "timestamp"
    )
    a = attendance.select("viewer_id", "timestamp_str").distinct()
    j = a.join(e, "timestamp_str", "inner")
    pid = F.col("performanceId")
    largest = F.struct(pid.try_cast("decimal(38,0)").isNotNull(), pid.try_cast("decimal(38,0)"), pid)
    per_minute = j.groupBy("viewer_id", "timestamp_str").agg(
        F.max(F.struct(largest.alias("o"), pid.alias("pid"),
                       F.struct(F.col("title").isNull(), "title", "timestamp").alias("t"))).alias("m")
    ).select("viewer_id", "timestamp_str", F.col("m.pid").alias("performanceId"), F.col("m.t.title").alias("title"),
             F.col("m.t.timestamp").alias("timestamp"))
    kept = per_minute.where(~F.col("title").eqNullSafe(F.lit(venue.rehearsal_title)))
    g = kept.groupBy("viewer_id", "performanceId").agg(F.min(F.struct("timestamp_str", "title", "timestamp")).alias("m"))
    return g.select("viewer_id", "performanceId", "m.timestamp_str", "m.title", "m.timestamp")


def attendance_gaps(attendance: DataFrame, events: DataFrame, venue: VenueConfig) -> DataFrame:
    """Attended minutes at which no main-stage performance starts, with the nearest start of that day."""
    e = events.where((F.col("location") == venue.main_stage) & F.col("performanceId").isNotNull())
    minutes = e.select(T.local_minute_text(F.col("timestamp"), venue.tz).alias("timestamp_str")).distinct()
    notes = attendance.groupBy("viewer_id", "timestamp_str").agg(F.min("noted_at").alias("first_noted_at"))
    gaps = notes.join(minutes, "timestamp_str", "left_anti")

    def clock(minute: Column) -> Column:
        return F.substring(minute, 12, 2).cast("int") * 60 + F.substring(minute, 15, 2).cast("int")

    days = minutes.groupBy(F.substring("timestamp_str", 1, 10).alias("day")).agg(F.collect_list("timestamp_str").alias("starts"))
    note = trim_unicode(F.col("timestamp_str"))
    valid = note.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]$")
    gaps = gaps.withColumn("note", F.when(valid, note)).withColumn("day", F.substring("note", 1, 10)).join(days, "day", "left")
    near = F.array_min(F.transform("starts", lambda s: F.struct(F.abs(clock(s) - clock(F.col("note"))).alias("off"), s.alias("start"))))
    return gaps.select("viewer_id", "timestamp_str", "first_noted_at", near["start"].alias("nearest_start"))


def viewer_picks(calendar: DataFrame, casts: DataFrame, sc: DataFrame, free: DataFrame, now: datetime,
                 venue: VenueConfig) -> DataFrame:
    """Upcoming main-stage performances of productions with artists a viewer has seen, with free seats and price.

    Artists are matched to productions first, so viewers are never paired with
    single performances of an artist. ``free`` is the count of free seats per performance.
    """
    e = calendar.where(
        (F.col("location") == venue.main_stage) & F.col("performanceId").isNotNull() & F.col("slug").isNotNull()
        & (F.col("timestamp") > T.ts_literal(now) - F.expr("INTERVAL 1 HOUR"))
        & ~F.col("title").eqNullSafe(F.lit(venue.rehearsal_title))
    )
    e = e.groupBy("performanceId").agg(F.min(F.struct("timestamp", "productionId", "type", "title", "slug")).alias("e"))
    e = e.select("performanceId", "e.title", "e.timestamp", "e.slug")
    artists = _no_ensembles(casts.where(F.col("name").isNotNull()), venue).select("slug", "name").distinct()
    artists = artists.join(e.select("slug").distinct(), "slug", "left_semi")
    known = sc.select("viewer_id", "name").distinct().join(artists, "name").groupBy("viewer_id", "slug").agg(
        F.count(F.lit(1)).alias("known_artists")
    )
    free = free.select(F.col("PerformanceId").alias("number"), "available_seats", "cheapest_available_price")
    e = e.withColumn("number", F.col("performanceId").try_cast("bigint")).join(free, "number", "left")
    return known.join(e, "slug").select(
        "viewer_id", "performanceId", "title", "timestamp", "known_artists", "available_seats", "cheapest_available_price"
    )


def seen_casts(seen: DataFrame, casts: DataFrame) -> DataFrame:
    """Cast rows of the performances each viewer attended, with title and start time."""
    c = casts.select("performance_id", "role", "name", "replaced_name", "is_replacing")
    s = seen.select("viewer_id", F.col("performanceId").alias("performance_id"), "title", "timestamp")
    j = s.join(c, "performance_id", "inner")
    return j.select("viewer_id", "performance_id", "role", "name", "replaced_name", "is_replacing", "title",
                    "timestamp").dropDuplicates(
        ["viewer_id", "performance_id", "role", "name", "replaced_name", "is_replacing"]
    )


def previously_seen_artists(sc: DataFrame, venue: VenueConfig) -> DataFrame:
    """For each attended performance's cast, the same artists at the viewer's other attended performances."""
    base = _no_ensembles(sc.where(F.col("name").isNotNull()), venue)
    cur = base.select("viewer_id", "performance_id", "name").distinct()
    seen = base.select(
        "viewer_id", "name", F.col("performance_id").alias("seen_performance_id"), F.col("role").alias("role_seen"),
        F.col("is_replacing").alias("is_replacing_seen"), "title", "timestamp",
    )
    j = cur.join(seen, ["viewer_id", "name"], "inner").where(F.col("performance_id") != F.col("seen_performance_id"))
    return j.select("viewer_id", "performance_id", "name", "seen_performance_id", "role_seen", "is_replacing_seen",
                    "title", "timestamp").dropDuplicates(
        ["viewer_id", "performance_id", "name", "seen_performance_id", "role_seen", "is_replacing_seen"]
    )


def skip_consecutive_months(prev: DataFrame, venue: VenueConfig) -> DataFrame:
    """Thin each seen history: within a run of consecutive months, newest first, keep every other month.

    Scanning newest to oldest and dropping a month exactly one below the last
    kept month keeps the 1st, 3rd, 5th... month of each run of consecutive
    months, so the scan becomes gaps-and-islands over distinct months.
    """
    g = ["viewer_id", "performance_id", "name", "title", "role_seen"]
    r = prev.select(
        "viewer_id", "performance_id", "name", "title",
        shorten(F.col("role_seen"), venue.role_display_chars).alias("role_seen"), "seen_performance_id", "timestamp",
    ).withColumn("month", T.local_month_index(F.col("timestamp"), venue.tz))
    months = r.select(*g, "month").distinct()
    w = Window.partitionBy(*g).orderBy(F.desc("month"))
    months = months.withColumn("island", F.col("month") + F.row_number().over(w))
    wi = Window.partitionBy(*g, "island").orderBy(F.desc("month"))
    months = months.withColumn("k", F.row_number().over(wi)).where(F.col("k") % 2 == 1).select(*g, "month")
    ra, ma = r.alias("r"), months.alias("m")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"m.{c}")) for c in g] + [F.col("r.month") == F.col("m.month")]
    kept = ra.join(ma, cond, "left_semi")
    return kept.select("viewer_id", "performance_id", "name", "title", "role_seen", "seen_performance_id", "timestamp")


def seen_history_text(skipped: DataFrame, venue: VenueConfig) -> DataFrame:
    """One newline-joined history per viewer, performance and artist, newest line first."""
    ym = F.date_format(T.local_date(F.col("timestamp"), venue.tz), "yyyy/MM")
    line = F.concat(F.col("title"), F.lit(" ("), F.col("role_seen"), F.lit(") ("), ym, F.lit(")"))
    s = skipped.select("viewer_id", "performance_id", "name",
                       F.struct((-F.unix_micros("timestamp")).alias("o"), line.alias("line")).alias("e"))
    g = s.groupBy("viewer_id", "performance_id", "name").agg(F.array_sort(F.collect_list("e")).alias("es"))
    return g.select("viewer_id", "performance_id", "name",
                    F.array_join(F.array_distinct(F.transform("es", lambda e: e["line"])), "\n").alias("history"))


def cast_sheet_with_history(sc: DataFrame, prev: DataFrame, history: DataFrame) -> DataFrame:
    """Each attended performance's cast with every artist's seen flag and seen history."""
    base = sc.select("viewer_id", "performance_id", "role", "name").distinct()
    seen = prev.select("viewer_id", "performance_id", "name").distinct().withColumn("seen", F.lit(True))
    j = base.join(seen, ["viewer_id", "performance_id", "name"], "left").join(
        history, ["viewer_id", "performance_id", "name"], "left"
    )
    s = F.coalesce(F.col("seen"), F.lit(False))
    return j.select("viewer_id", "performance_id", "role", "name", s.alias("seen"),
                    F.when(s, F.col("history")).alias("history"))


def viewer_artist_exposure(sc: DataFrame, venue: VenueConfig) -> DataFrame:
    """How often each viewer has seen each artist, in which roles, first and last."""
    s = _no_ensembles(sc.where(F.col("name").isNotNull()), venue)
    return s.groupBy("viewer_id", "name").agg(
        F.count_distinct("performance_id").alias("performances"), F.count_distinct("title").alias("titles"),
        F.array_sort(F.collect_set("role")).alias("roles"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


# Artists ---------------------------------------------------------------------------------


def _name_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add what is left of a name without accents, case, spaces and punctuation."""
    for b in batches:
        letters = lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
        yield b.assign(artist=[letters(name).lower() for name in b["name"]])


def artist_registry(casts: DataFrame) -> DataFrame:
    """One row per artist with all spellings of the name, the commonest first, and the performances that name them.

    Names are reduced to distinct spellings before they leave the JVM.
    """
    names = F.explode(F.array("name", "replaced_name")).alias("name")
    mentions = casts.select("performance_id", names).where("name is not null").distinct()
    keys = mentions.select("name").distinct().mapInPandas(_name_keys, "name string, artist string").where("artist != ''")
    mentions = materialize(mentions.join(keys, "name"))
    spellings = mentions.groupBy("artist", "name").agg(F.count("performance_id").alias("n"))
    entries = spellings.groupBy("artist").agg(F.min(F.struct(-F.col("n"), "name")).alias("top"), F.array_sort(F.collect_list("name")).alias("spellings"))
    counts = mentions.groupBy("artist").agg(F.count_distinct("performance_id").alias("performances"))
    return entries.join(counts, "artist").select("top.name", "spellings", "performances")
