"""Cast jobs: documents, stand-ins, scraped sheets, seen histories."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from stagelight import schemas
from stagelight.config import DEFAULT_VENUE as V
from stagelight.operators import casts as K
from stagelight.plans import cast_jobs
from stagelight.session import fresh_store
from tests.conftest import data_dir, rows_of

T0 = dt.datetime(2026, 1, 1)


def cast_doc(pid, members, event_slug="show", data=True):
    inc = [{"type": "accountEvent", "id": f"ev-{pid}", "attributes": {"slug": event_slug, "title": "Show"}}]
    inc += [{"type": "accountCast", "id": cid, "attributes": {"name": n, "role": r, "slug": "x"}} for cid, n, r in members]
    return json.dumps({"data": [{"id": pid, "type": "accountActivities"}] if data else [], "included": inc})


def test_flatten_and_replacements(spark):
    # Names and roles below are made up for the test.
    docs = spark.createDataFrame([
        ("1", T0, cast_doc("1", [("c1-1", "Old Name", "Lead")])),
        ("1", T0 + dt.timedelta(days=1), cast_doc("1", [
            ("c1-1-replaced", "Ann", "Lead"), ("c1-1-replacement", " Bo\t", "R Lead"),
            ("c1-2", "Cy ", "Chorus"), ("c1-3-replaced", "Di", "Solo")])),
        ("1", T0 + dt.timedelta(days=2), "<html>error</html>"),
        ("2", T0, cast_doc("2", [], data=False)),
        ("3", T0, cast_doc("3", [], data=True)),
    ], schemas.CAST_DOCS)
    flat = K.flatten_cast_docs(docs)
    assert sorted((r.cast_id, r.name) for r in flat.collect()) == [
        ("c1-1-replaced", "Ann"), ("c1-1-replacement", "Bo"), ("c1-2", "Cy"), ("c1-3-replaced", "Di")]
    rep = sorted((r.role, r.name, r.replaced_name, r.is_replacing, r.slug, r.url)
                 for r in K.cast_replacements(flat, V).collect())
    url = "https://www.house.example/api/account-activities?ids=1"
    assert rep == [("Chorus", "Cy", None, False, "show", url), ("Lead", "Bo", "Ann", True, "show", url),
                   ("Solo", None, "Di", True, "show", url)]
    missing = sorted((r.performance_id, r.fetched_at) for r in K.missing_cast_ids(docs).collect())
    assert missing == [("2", T0), ("3", T0)]


def sheet(blocks):
    body = "".join(
        '<div class="cast-block">' + "".join(f'<div class="cast-role">{r}</div>' for r in roles)
        + "".join(f'<div class="cast-name">{n}</div>' for n in names) + "</div>" for roles, names in blocks)
    return f"<html><body><h1>T</h1>{body}</body></html>"


def test_scraped_sheets(spark):
    base = "https://www.house.example/tickets-and-events"
    index = (f'<ul><li><a href="{base}/2025-26/show-1/cast-list/77">A</a></li>'
             f'<li><a href="{base}/2025-26/cast-list/78">no slug</a></li>'
             f'<li><a href="{base}/archive">x</a></li></ul><p><a href="{base}/2025-26/s/cast-list/79">outside</a></p>')
    pages = spark.createDataFrame([
        (f"{base}/past-casts?page=1", T0, index),
        (f"{base}/2025-26/show-1/cast-list/77", T0, sheet([(["Old"], ["Gone"])])),
        (f"{base}/2025-26/show-1/cast-list/77", T0 + dt.timedelta(days=1),
         sheet([(["Lead", "Chorus", "Extra"], ["Ann, Bo and Cy replaces Di", " Ed &amp; Flo "]), (["Solo"], ["Gil"])])),
    ], schemas.CAST_PAGES)
    links = sorted(r.href for r in K.cast_list_links(pages).collect())
    assert links == [f"{base}/2025-26/cast-list/78", f"{base}/2025-26/show-1/cast-list/77"]
    parsed = [(r.season_id, r.slug, r.performance_id) for r in K.parse_cast_url(K.cast_list_links(pages)).collect()]
    assert parsed == [("2025-26", "show-1", "77")]
    pairs = sorted((r.block, r.pos, r.role, r.name_text) for r in K.cast_sheet_pairs(pages, V).collect())
    assert pairs == [(0, 0, "Lead", "Ann, Bo and Cy replaces Di"), (0, 1, "Chorus", " Ed & Flo "), (1, 0, "Solo", "Gil")]
    names = sorted((r.block, r.pos, r.name_pos, r.name, r.replaced_name, r.is_replacing)
                   for r in K.split_cast_names(K.cast_sheet_pairs(pages, V)).collect())
    assert names == [(0, 0, 0, "Ann", "Di", True), (0, 0, 1, "Bo", "Di", True), (0, 0, 2, "Cy", "Di", True),
                     (0, 1, 0, "Ed & Flo", None, False), (1, 0, 0, "Gil", None, False)]


def brute_skip(months: list[int]) -> list[int]:
    """The thinning rule replayed newest to oldest."""
    kept, last = [], None
    for m in sorted(months, reverse=True):
        if last is None or m != last - 1:
            kept.append(m)
            last = m
    return kept


def month_rows(months):
    return [(1, "P", "Ann", "T", "Role", f"s{i}", dt.datetime(2020 + (m - 1) // 12, (m - 1) % 12 + 1, 15, 12))
            for i, m in enumerate(months)]


PREV = "viewer_id long, performance_id string, name string, title string, role_seen string, " \
       "seen_performance_id string, timestamp timestamp"


def test_skip_consecutive_months_example(spark):
    df = spark.createDataFrame(month_rows([10, 9, 9, 8, 7, 7, 3]), PREV)
    got = sorted((r.timestamp.month for r in K.skip_consecutive_months(df, V).collect()), reverse=True)
    assert got == [10, 8, 3]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=30), min_size=1, max_size=12))
def test_skip_consecutive_months_matches_replay(spark, months):
    df = spark.createDataFrame(month_rows(months), PREV)
    got = sorted(((r.timestamp.year - 2020) * 12 + r.timestamp.month for r in K.skip_consecutive_months(df, V).collect()),
                 reverse=True)
    keep = set(brute_skip(months))
    assert got == sorted((m for m in months if m in keep), reverse=True)


def test_history_text_orders_and_dedupes(spark):
    rows = [(1, "P", "Ann", "Tosca", "Lead", "a", dt.datetime(2025, 11, 1, 19)),
            (1, "P", "Ann", "Tosca", "Lead", "b", dt.datetime(2025, 11, 20, 19)),
            (1, "P", "Ann", "Aida", "Lead", "c", dt.datetime(2025, 12, 5, 19))]
    df = spark.createDataFrame(rows, PREV)
    got = K.seen_history_text(df, V).first().history
    assert got == "Aida (Lead) (2025/12)\nTosca (Lead) (2025/11)"


def test_seen_events_and_casts(spark):
    events = spark.createDataFrame([
        ("Main Hall", dt.datetime(2025, 10, 4, 17, 45), "9", "Show"),
        ("Main Hall", dt.datetime(2025, 10, 4, 17, 45), "10", "Show"),
        ("Main Hall", dt.datetime(2025, 10, 5, 17, 45), "11", V.rehearsal_title),
        ("Studio", dt.datetime(2025, 10, 6, 17, 45), "12", "Other"),
    ], "location string, timestamp timestamp, performanceId string, title string")
    att = spark.createDataFrame([(1, "2025-10-04 18:45", T0), (1, "2025-10-04 18:45", T0), (1, " 2025-10-04 18:45", T0),
                                 (1, "2025-10-05 18:45", T0), (2, "2025-10-06 18:45", T0)], schemas.ATTENDANCE)
    seen = [(r.viewer_id, r.performanceId) for r in K.seen_events(att, events, V).collect()]
    assert seen == [(1, "10")]


CASTS = "season_id string, performance_id string, slug string, role string, name string, replaced_name string, is_replacing boolean, url string"


def test_backfill_takes_current_casts_only_where_sheets_lack_the_performance(spark):
    historic = spark.createDataFrame([("s", "1", "a", "Lead", "Ann", None, False, "h"), ("s", None, "a", "Lead", "Bo", None, False, "h")], CASTS)
    current = spark.createDataFrame([(None, "1", "a", "Lead", "Cy", None, False, "c"), (None, "2", "b", "Lead", "Di", "Ed", True, "c"),
                                     (None, "2", "b", "Lead", "Di", "Ed", True, "c")], CASTS)
    got = K.historic_cast_backfill(historic, current)
    assert got.columns == K.CAST_COLUMNS
    assert sorted((str(r.performance_id), r.name, r.url) for r in got.collect()) == [("1", "Ann", "h"), ("2", "Di", "c"), ("2", "Di", "c"), ("None", "Bo", "h")]


def test_seen_casts_and_previously_seen_artists(spark):
    casts = spark.createDataFrame([
        ("s", "1", "a", "Lead", "Ann", None, False, "u"), ("s", "1", "a", "Lead", "Ann", None, False, "u"), ("s", "1", "a", "Choir", V.ensembles[0], None, False, "u"),
        ("s", "2", "b", "Maid", "Ann", "Bo", True, "u"), ("s", "2", "b", "Choir", V.ensembles[0], None, False, "u"), ("s", "2", "b", "Page", None, None, False, "u"),
        ("s", "3", "c", "Lead", "Ann", None, False, "u"),
    ], CASTS)
    seen = spark.createDataFrame([(7, "1", "A", T0), (7, "2", "B", T0), (8, "2", "B", T0), (8, "4", "D", T0)],
                                 "viewer_id long, performanceId string, title string, timestamp timestamp")
    sc = K.seen_casts(seen, casts)
    got = sorted((r.viewer_id, r.performance_id, r.role, r.name or "", r.title) for r in sc.collect())
    two = [("2", "Choir", V.ensembles[0], "B"), ("2", "Maid", "Ann", "B"), ("2", "Page", "", "B")]
    assert got == [(7, "1", "Choir", V.ensembles[0], "A"), (7, "1", "Lead", "Ann", "A"), *((7, *r) for r in two), *((8, *r) for r in two)]
    # Only viewer 7 saw Ann twice; house ensembles and empty names do not count as artists.
    before = {(r.viewer_id, r.performance_id, r.name, r.seen_performance_id, r.role_seen, r.is_replacing_seen, r.title)
              for r in K.previously_seen_artists(sc, V).collect()}
    assert before == {(7, "1", "Ann", "2", "Maid", True, "B"), (7, "2", "Ann", "1", "Lead", False, "A")}


def test_artist_counts(spark):
    house = V.ensembles[0]
    rows = [("1", "a", "Ann", None, False), ("1", "a", "Ann", None, False), ("1", "a", "Bo", "Cy", True), ("2", "a", "Ann", "Bo", True),
            ("2", "a", "Bo", None, False), ("3", "b", "Ann", None, False), ("3", "b", house, None, False), ("3", "b", None, "Bo", True)]
    casts = spark.createDataFrame([("s", p, slug, "Lead", name, out, r, "u") for p, slug, name, out, r in rows], CASTS)
    got = {r.name: (r.performances, r.productions, r.replacing, r.replaced) for r in K.artist_appearances(casts).collect()}
    assert got == {"Ann": (3, 2, 1, 0), "Bo": (2, 1, 1, 2), house: (1, 1, 0, 0)}
    assert [tuple(r) for r in K.artist_co_appearances(casts, V).collect()] == [("Ann", "Bo", 2)]
    assert {(r.slug, r.artists, r.rows) for r in K.approx_distinct_artists(casts).select("slug", "artists", "rows").collect()} == {("a", 2, 5), ("b", 2, 2)}


def test_cast_backlog(spark):
    now = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
    old, new = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 9)
    events = spark.createDataFrame([
        ("Main Hall", old, "1", "T"), ("Main Hall", old, "1", "T"), ("Main Hall", old, "2", "T"), ("Main Hall", old, "3", None), ("Main Hall", new, "4", "T"),
        ("Studio", old, "5", "T"), ("Main Hall", old, "6", V.rehearsal_title), ("Main Hall", old, None, "T"), ("Main Hall", old, "7", "T"),
    ], "location string, timestamp timestamp, performanceId string, title string")
    stored = spark.createDataFrame([("2",), (None,)], "performance_id string")
    missing = spark.createDataFrame([("7",)], "performance_id string")
    got = sorted((r.performanceId, r.title) for r in K.cast_backlog(events, stored, missing, now, V).collect())
    assert got == [("1", "T"), ("3", None)]


def test_exposure_and_sheets_with_history(spark):
    later = T0 + dt.timedelta(days=40)
    sc = spark.createDataFrame([(7, "1", "Lead", "Ann", "A", T0), (7, "2", "Maid", "Ann", "B", later), (7, "2", "Maid", "Ann", "B", later),
                                (7, "2", "Lead", "Bo", "B", later), (7, "2", "Choir", V.ensembles[0], "B", later), (7, "2", "Page", None, "B", later)],
                               "viewer_id long, performance_id string, role string, name string, title string, timestamp timestamp")
    got = {r.name: (r.performances, r.titles, r.roles, r.first_seen, r.last_seen) for r in K.viewer_artist_exposure(sc, V).collect()}
    assert got == {"Ann": (2, 2, ["Lead", "Maid"], T0, later), "Bo": (1, 1, ["Lead"], later, later)}
    prev = K.previously_seen_artists(sc.withColumn("is_replacing", F.lit(False)), V)
    sheets = K.cast_sheet_with_history(sc, prev, K.seen_history_text(prev, V))
    found = {(r.performance_id, r.name): (r.seen, r.history) for r in sheets.collect()}
    first, second = (f"{title} ({role}) ({at:%Y/%m})" for title, role, at in (("A", "Lead", T0), ("B", "Maid", later)))
    assert found == {("1", "Ann"): (True, second), ("2", "Ann"): (True, first), ("2", "Bo"): (False, None),
                     ("2", V.ensembles[0]): (False, None), ("2", None): (False, None)}


def test_artist_registry(spark):
    rows = [("1", "José Núñez", None), ("2", "Jose Nunez", "O\u2019Hara, Ann"), ("2", "Jose Nunez", None), ("3", "Jose\u0301 Nu\u0301n\u0303ez", "OHARA ANN"),
            ("3", "Jose Nunez", None), ("4", "Nunez Jose", "\u2014"), ("5", "Søren", None), ("6", "Soren", None), (None, "søren", None)]
    found = K.artist_registry(spark.createDataFrame(rows, "performance_id string, name string, replaced_name string")).collect()
    assert {(r.name, tuple(r.spellings), r.performances) for r in found} == {
        ("Jose Nunez", ("Jose Nunez", "Jose\u0301 Nu\u0301n\u0303ez", "José Núñez"), 3), ("OHARA ANN", ("OHARA ANN", "O\u2019Hara, Ann"), 2),
        ("Nunez Jose", ("Nunez Jose",), 1), ("Søren", ("Søren", "søren"), 1), ("Soren", ("Soren",), 1)}


def test_refreshed_seen_history_replaces_the_old(spark):
    root = data_dir("odd")
    out = fresh_store(spark, "t-seen")
    casts = spark.createDataFrame([(None, "1", None, "r", "n", None, False, None)], schemas.CASTS)
    assert cast_jobs.refresh_seen_history(spark, root, out, casts=casts.limit(0)).count() == 0
    want = rows_of(cast_jobs.seen_casts(spark, root))
    for _ in range(2):
        assert rows_of(cast_jobs.refresh_seen_history(spark, root, out)) == want != []
