"""Calendar jobs on small hand-built listing polls and production pages."""

from __future__ import annotations

import datetime as dt
import json
from unittest import mock
from urllib.parse import quote

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from stagelight import schemas
from stagelight.config import DEFAULT_VENUE as V
from stagelight.operators import calendar as C
from stagelight.operators import colours
from stagelight.plans import calendar_jobs
from tests.conftest import rows_of

NOW = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def item(pid, title, perfs, locs=("11",), cancelled=False, slug=None):
    attrs = {"title": title, "slug": slug or f"s-{pid}", "performances": [
        {"date": d, "performanceType": "Performance", "endDate": None} for d in perfs]}
    if cancelled is not None:
        attrs["isCancelled"] = cancelled
    rel = {"locations": {"data": [{"id": i, "type": "locations"} for i in locs]}} if locs is not None else {}
    return {"type": "events", "id": pid, "attributes": attrs, "relationships": rel}


INCLUDED = [{"type": "locations", "id": "11", "attributes": {"title": "Main Hall"}},
            {"type": "locations", "id": "12", "attributes": {"title": "Studio"}},
            {"type": "tags", "id": "11", "attributes": {"title": "Not a place"}}]


def page(poll, pg, minutes, items):
    t = dt.datetime(2026, 2, 1) + dt.timedelta(minutes=minutes)
    body = json.dumps({"data": items, "included": INCLUDED, "meta": {"page": pg, "of": 1}})
    return (poll, pg, t, t, body)


@pytest.fixture(scope="module")
def listing(spark):
    # Listing pages made up for the test; poll 2's second page is cut short on purpose.
    p1 = [item("100", "Così fan tutte", ["2026-03-01T19:30:00Z", "2026-03-02T11:00:00+00:00"], locs=("11", "12"),
               cancelled=None),
          item("101", "Gone", ["2026-03-05T19:30:00Z"], cancelled=True),
          item("102", "Empty", []),
          item("12a", "Bad id", ["2026-03-05T19:30:00Z"]),
          item("103", "Nowhere", ["2026-03-06T19:30:00.000Z"], locs=None)]
    p2 = [item("100", "Così fan tutte", ["2026-03-01T19:30:00Z", "2026-03-09T19:30:00Z"]),
          item("104", "Fresh", ["2026-03-02T10:59:00Z"])]
    rows = [page(1, 1, 0, p1), page(1, 1, 0, p1), page(2, 1, 60, p2),
            (2, 2, dt.datetime(2026, 2, 1, 1, 0), dt.datetime(2026, 2, 1, 1, 0), '{"data": [{"type": "ev')]
    # Poll 0 has the greatest id but was fetched first.
    rows.append(page(9, 1, -60, [item("100", "Così fan tutte", ["2026-03-01T19:30:00Z"])]))
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)


def state_page(url, minutes, prod, acts, status=200, script=True):
    state = {"production": prod, "activities": acts}
    enc = quote(json.dumps(state), safe="")
    html = f'<html><script>var x=1</script><script>window.__INITIAL_STATE__="{enc}"</script><img src="http://i/a.jpg"></html>'
    if not script:
        html = "<html><p>no state</p></html>"
    return (url, dt.datetime(2026, 2, 1) + dt.timedelta(minutes=minutes), status, html)


@pytest.fixture(scope="module")
def pages(spark):
    # Production pages made up for the test.
    url = "https://www.house.example/tickets-and-events/s-100-dates"
    prod = {"id": "100", "title": "Così fan tutte", "slug": "s-100"}
    acts = [{"id": "5001", "date": "2026-03-01T19:30:00Z", "title": "x", "performanceType": "Performance"},
            {"id": "0500", "date": "2026-03-01T19:30:00+00:00", "title": "x", "performanceType": "Rehearsal"},
            {"id": "5002", "date": "2026-03-09T19:30:00.000Z", "title": "x", "performanceType": "Performance"},
            {"id": "5002", "date": "2026-03-08T19:30:00Z", "title": "x", "performanceType": "Performance"}]
    rows = [state_page(url, 0, prod, acts[:1]), state_page(url, 10, prod, acts, status=503),
            state_page(url, 20, prod, [], script=False)]
    return spark.createDataFrame(rows, schemas.PRODUCTION_PAGES)


def test_flatten_events(listing):
    flat = C.flatten_events(listing, V)
    got = sorted((r.poll_id, r.productionId, r.location_id, r.location, r.time, r.day)
                 for r in flat.where("poll_id = 1").collect())
    assert got == [(1, 100, "11", "Main Hall", "11:00:00", "Monday"), (1, 100, "11", "Main Hall", "19:30:00", "Sunday"),
                   (1, 100, "12", "Studio", "11:00:00", "Monday"), (1, 100, "12", "Studio", "19:30:00", "Sunday"),
                   (1, 103, None, None, "19:30:00", "Friday")]
    assert flat.where("poll_id = 2 and page = 2").count() == 0
    r = flat.where("productionId = 100 and location_id = '11'").first()
    assert r.url == "https://www.house.example/tickets-and-events/s-100-dates"


def test_dedup_keeps_first_page_item_performance(spark):
    base = dict(type="events", productionId=1, location="Main Hall", timestamp=dt.datetime(2026, 3, 1, 19, 30),
                slug="s", performanceType="P", date=dt.date(2026, 3, 1), time="19:30:00", day="Sunday", url="u",
                fetched_at=dt.datetime(2026, 2, 1))
    rows = [dict(base, poll_id=1, page=2, item_pos=0, perf_pos=0, location_id="11", title="b"),
            dict(base, poll_id=1, page=1, item_pos=3, perf_pos=1, location_id="11", title="a"),
            dict(base, poll_id=1, page=1, item_pos=3, perf_pos=1, location_id=None, title="n")]
    got = C.dedup_events(spark.createDataFrame(rows)).collect()
    assert [(r.page, r.item_pos, r.title) for r in got] == [(1, 3, "n")]


def test_production_activities(pages):
    acts = {r.performance_id: r for r in C.production_activities(pages, V).collect()}
    # The latest fetch with state is used even though its status was 503.
    assert set(acts) == {"5001", "0500", "5002"}
    assert acts["5002"].timestamp == dt.datetime(2026, 3, 8, 19, 30)
    assert acts["5001"].title == "Così fan tutte" and acts["5001"].production_id == 100
    assert acts["0500"].time == "19:30:00" and acts["0500"].day == "Sunday"


def test_performance_ids_and_newness(listing, pages):
    d = C.dedup_events(C.flatten_events(listing, V))
    j = C.join_event_performances(d, C.production_activities(pages, V))
    ids = {(r.poll_id, r.location, r.timestamp): r.performanceId for r in j.collect()}
    # Two activities share the instant: the numerically smallest id wins ("0500" is 500).
    assert ids[(1, "Main Hall", dt.datetime(2026, 3, 1, 19, 30))] == "0500"
    assert ids[(2, "Main Hall", dt.datetime(2026, 3, 9, 19, 30))] is None
    new_prods = sorted((r.poll_id, r.productionId, r.events) for r in C.new_productions(d).collect())
    assert new_prods == [(1, 103, 1), (2, 104, 1), (9, 100, 1)]
    new_perfs = sorted((r.poll_id, r.productionId, str(r.date), r.time) for r in C.new_performances(d).collect())
    assert new_perfs == [(1, 100, "2026-03-02", "11:00:00"), (1, 103, "2026-03-06", "19:30:00"),
                         (2, 100, "2026-03-09", "19:30:00"), (2, 104, "2026-03-02", "10:59:00"),
                         (9, 100, "2026-03-01", "19:30:00")]
    kinds = sorted((r.poll_id, r.title, r.kind) for r in C.classify_new_titles(d, C.new_productions(d),
                                                                               C.new_performances(d)).collect())
    assert kinds == [(1, "Così fan tutte", "performance"), (1, "Nowhere", "production"),
                     (2, "Così fan tutte", "performance"), (2, "Fresh", "production"),
                     (9, "Così fan tutte", "production")]
    unseen = [(r.poll_id, r.performanceId) for r in C.unseen_events(j, C.new_productions(d)).collect()]
    assert unseen == []


def test_event_calendar_horizons_and_newness(listing, pages):
    d = C.dedup_events(C.flatten_events(listing, V))
    j = C.join_event_performances(d, C.production_activities(pages, V))
    cal = {(r.productionId, r.timestamp): r for r in C.event_calendar(j, listing, NOW).collect()}
    assert set(cal) == {(100, dt.datetime(2026, 3, 1, 19, 30)), (100, dt.datetime(2026, 3, 9, 19, 30)),
                        (104, dt.datetime(2026, 3, 2, 10, 59))}
    r = cal[(100, dt.datetime(2026, 3, 1, 19, 30))]
    assert (r.is_new, r.in_next_24h, r.in_next_7d) == (False, True, True)
    assert cal[(100, dt.datetime(2026, 3, 9, 19, 30))].is_new is True
    assert cal[(100, dt.datetime(2026, 3, 9, 19, 30))].in_next_7d is False
    # 10:59 next day is inside now + 23 h; the 24-hour horizon is measured from an hour ago.
    assert cal[(104, dt.datetime(2026, 3, 2, 10, 59))].in_next_24h is True


def test_upcoming_horizon_edges(spark):
    t = dt.datetime(2026, 3, 1, 11, 0)
    rows = [(t,), (t + dt.timedelta(hours=24),), (t + dt.timedelta(days=7),), (t + dt.timedelta(days=7, seconds=1),)]
    cal = spark.createDataFrame(rows, "timestamp timestamp").select(
        F.lit("events").alias("type"), F.lit(1).alias("productionId"), F.lit("Main Hall").alias("location"),
        "timestamp", F.lit("x").alias("title"), F.lit(None).cast("string").alias("performanceId"))
    got = sorted((r.timestamp, r.horizon_24h) for r in C.upcoming_horizons(cal, NOW).collect())
    assert got == [(t + dt.timedelta(hours=24), True), (t + dt.timedelta(days=7), False)]


def test_timeline_bars_end_on_their_own_day(spark):
    rows = [(dt.datetime(2026, 3, 29, 18, 0),), (dt.datetime(2025, 10, 26, 18, 0),), (dt.datetime(2026, 3, 28, 23, 30),)]
    cal = spark.createDataFrame(rows, "timestamp timestamp").select(
        F.lit("events").alias("type"), F.lit(1).alias("productionId"), F.lit("Main Hall").alias("location"),
        "timestamp", F.lit("x").alias("title"))
    got = {r.timestamp: (r.bar_start, r.bar_end) for r in C.timeline_bars(cal, NOW, False, V).collect()}
    assert got[dt.datetime(2026, 3, 29, 18, 0)] == (dt.datetime(2026, 3, 29, 1, 0), dt.datetime(2026, 3, 29, 22, 0))
    assert got[dt.datetime(2025, 10, 26, 18, 0)] == (dt.datetime(2025, 10, 26, 0, 0), dt.datetime(2025, 10, 26, 23, 0))
    # 23:30 UTC on 28 March is still 28 March in London (GMT until the 29th).
    assert got[dt.datetime(2026, 3, 28, 23, 30)] == (dt.datetime(2026, 3, 28, 1, 0), dt.datetime(2026, 3, 28, 23, 0))


def brute_colours(polls: list[list[str]], slots: int) -> list[dict[str, int | None]]:
    """The colour rule replayed poll by poll."""
    held: dict[str, int] = {}
    out = []
    for titles in polls:
        present = set(titles)
        for t in list(held):
            if t not in present:
                del held[t]
        free = sorted(set(range(1, slots + 1)) - set(held.values()))
        for t in sorted(present - set(held)):
            if free:
                held[t] = free.pop(0)
        out.append({t: held.get(t) for t in present})
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(list("ABCDEFG")), max_size=6), min_size=1, max_size=8),
       st.integers(min_value=1, max_value=4), st.sampled_from([1, 3, 100]))
def test_title_colours_match_replay(spark, polls, slots, range_polls):
    presence = [("Main Hall", i, t) for i, ts in enumerate(polls) for t in set(ts)]
    p = spark.createDataFrame(presence or [("Main Hall", 0, "A")], "venue string, poll_id long, title string")
    if not presence:
        p = p.limit(0)
    times = spark.createDataFrame([(i, dt.datetime(2026, 1, 1) + dt.timedelta(days=i)) for i in range(len(polls))],
                                  "poll_id long, fetched_at timestamp")
    with mock.patch.object(colours, "RANGE_POLLS", range_polls):
        found = colours.persist_title_colours(p, times, slots).collect()
    got = {(r.poll_id, r.title): r.colour_index for r in found}
    want = {(i, t): c for i, m in enumerate(brute_colours(polls, slots)) for t, c in m.items()}
    assert got == want


def test_soonest_and_neighbours(spark):
    rows = [("events", 1, "Main Hall", dt.datetime(2026, 3, 1, 11, 30), "A", "7"),
            ("events", 1, "Main Hall", dt.datetime(2026, 3, 1, 10, 59), "A", "6"),
            ("events", 2, "Main Hall", dt.datetime(2026, 3, 2, 19, 0), V.rehearsal_title, "8"),
            ("events", 3, "Main Hall", dt.datetime(2026, 3, 3, 19, 0), None, "9"),
            ("events", 4, "Studio", dt.datetime(2026, 3, 3, 19, 0), "B", "10"),
            ("events", 1, "Main Hall", dt.datetime(2026, 3, 4, 19, 0), "A", "11")]
    cal = spark.createDataFrame(rows, "type string, productionId long, location string, timestamp timestamp, "
                                      "title string, performanceId string")
    got = [(r["rank"], r.performanceId) for r in C.soonest_performances(cal, NOW, 10, V).orderBy("rank").collect()]
    assert got == [(0, "7"), (1, "9"), (2, "11")]
    nb = {r.performanceId: (r.prev_performanceId, r.next_performanceId)
          for r in C.prev_next_performance(cal, NOW).collect() if r.title == "A"}
    assert nb == {"6": (None, "7"), "7": ("6", "11"), "11": ("7", None)}


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v")).repartition(7)
    got = colours.number_rows(df, ["k"]).collect()
    assert sorted((r.k, r.seq) for r in got) == [(i, i) for i in range(5000)]


def test_stored_events_of_a_title_share_a_file(spark, listing, pages, tmp_path):
    listing.write.parquet(f"{tmp_path}/listing_pages.parquet")
    pages.write.parquet(f"{tmp_path}/production_pages.parquet")
    want = C.stored_events(C.join_event_performances(C.dedup_events(C.flatten_events(listing, V)), C.production_activities(pages, V)))
    columns = ["performanceId", "title", "timestamp", "productionId", "location"]
    got = calendar_jobs.filtered_event_scan(spark, str(tmp_path), (), columns)
    assert rows_of(got) == rows_of(want.select(columns))
    assert len(got.inputFiles()) == want.select("location", "title").distinct().count() < want.count()


def test_events_view_reads_a_file_for_each_title(spark, listing, pages, tmp_path):
    listing.write.parquet(f"{tmp_path}/listing_pages.parquet")
    pages.write.parquet(f"{tmp_path}/production_pages.parquet")
    view = calendar_jobs.events_view(spark, str(tmp_path))
    assert len(view.inputFiles()) == view.select("location", "title").distinct().count() < view.count()
