"""Histories over polls and questions that join them to events and viewers, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from stagelight import schemas
from stagelight.config import DEFAULT_VENUE as V
from stagelight.operators import calendar as C
from stagelight.operators import casts as K
from stagelight.operators import seats as S
from stagelight.operators.runs import value_changes
from stagelight.plans import calendar_jobs, seat_jobs
from stagelight.session import fresh_store
from tests.conftest import data_dir, rows_of
from tests.test_calendar import NOW, item, page, state_page
from tests.test_seats import ZONES, payload, price, seat

DAY = 24 * 60


@pytest.fixture(scope="module")
def api(spark):
    rows = []
    # Minutes, the status and zone of seat 1, the status of seat 2 (None: not listed), and the price of zone 0.
    polls = [(0, 0, 0, 3, 10.0), (10, 0, 0, 3, 10.0), (DAY, 0, 1, None, None), (DAY + 10, 3, 1, 3, 10.0),
             (3 * DAY, None, 1, None, 12.0)]
    for i, (minutes, one, zone, two, p) in enumerate(polls):
        seats = [seat(1, "A", "1", zone, one), seat(1, "A", "1", 9, 7)] + ([seat(2, "A", "2", 0, two)] if two is not None else [])
        prices = [price(0, 1, p, True), price(0, 2, 1.0, False), price(None, 1, 2.0, True)]
        rows += [payload(i, "seats", 1, minutes, seats), payload(i, "prices", 1, minutes, prices)]
    return spark.createDataFrame(rows + rows[:2], schemas.API_PAYLOADS)


def test_seat_hold_durations(api):
    got = {(r.ZoneId, r.SeatStatusId): (r.runs, r.ended_runs, r.held_s, r.mean_ended_s) for r in S.seat_hold_durations(api).collect()}
    assert got == {
        (0, 0): (1, 1, (DAY + 10) * 60.0, (DAY + 10) * 60.0), (1, 3): (1, 1, (2 * DAY - 10) * 60.0, (2 * DAY - 10) * 60.0),
        (1, None): (1, 0, 0.0, None), (0, 3): (1, 0, (DAY + 10) * 60.0, None),
    }


def test_changes_across_days(api):
    got = [(r.SeatId, r.poll_id, r.prev_poll_id, r.from_status, r.to_status) for r in S.seat_status_transitions(api).collect()]
    assert sorted(got) == [(1, 3, 2, 0, 3), (1, 4, 3, 3, None)]


def test_price_ladder_history(api):
    got = sorted((r.step, r.price, r.polls, r.held_s) for r in S.price_ladder_history(api).collect())
    assert got == [(1, 10.0, 2, DAY * 60.0), (2, None, 1, 600.0), (3, 10.0, 1, (2 * DAY - 10) * 60.0), (4, 12.0, 1, 0.0)]


def test_seats_together(spark):
    rows = [("A", "1", 5.0, True), ("A", "2", 9.0, True), ("A", "2", 4.0, True), ("A", "3", 6.0, True), ("A", "4", 1.0, False),
            ("A", "5", 1.0, True), ("A", "6", None, True), ("Box 1", "0", 1.0, True), ("A", "x", 1.0, True), ("B", "9", 1.0, True),
            ("B", "10", 2.0, True)]
    table = spark.createDataFrame([(1, "Parterre", *r) for r in rows],
                                  "PerformanceId long, ZoneNameGeneral string, SeatRow string, SeatNumber string, Price double, seat_available boolean")
    got = {(r.SeatRow, r.first_seat, r.last_seat, r.seats, r.party_price) for r in S.seats_together(table, 2).collect()}
    assert got == {("A", 1, 3, 3, 9.0), ("B", 9, 10, 2, 3.0)}
    assert [r.party_price for r in S.seats_together(table, 3).collect()] == [15.0]


EVENTS = "type string, productionId long, location string, timestamp timestamp, title string, slug string, date date, time string, performanceId string"


def event(pid, hours, perf, title="T", location="Main Hall", slug="s"):
    at = NOW + dt.timedelta(hours=hours)
    return ("events", pid, location, at, title, slug, at.date(), at.strftime("%H:%M:%S"), perf)


def test_attendance_gaps(spark):
    e = spark.createDataFrame([event(1, 0, "1"), event(1, 4, "2"), event(2, 2, "3", location="Studio"), event(2, 3, None)], EVENTS)
    noted = dt.datetime(2026, 3, 3)
    notes = ["2026-03-01 12:00", " 2026-03-01 12:00", "2026-03-01 14:00", "2026-03-01 14:01", "2026-03-02 12:00", "soon", None]
    a = spark.createDataFrame([(1, n, noted) for n in notes + notes], "viewer_id long, timestamp_str string, noted_at timestamp")
    got = {r.timestamp_str: r.nearest_start for r in K.attendance_gaps(a, e, V).collect()}
    assert got == {" 2026-03-01 12:00": "2026-03-01 12:00", "2026-03-01 14:00": "2026-03-01 12:00",
                   "2026-03-01 14:01": "2026-03-01 16:00", "2026-03-02 12:00": None, "soon": None, None: None}


def test_viewer_picks(spark):
    cal = spark.createDataFrame([event(1, 5, "007", slug="a"), event(1, 9, "007", slug="b"), event(2, -2, "8", slug="a"),
                                 event(3, 5, "9", None, slug="b"), event(4, 5, "10", V.rehearsal_title, slug="a")], EVENTS)
    casts = spark.createDataFrame([("a", "Ann"), ("a", "Ann"), ("a", "Bo"), ("b", "Cy"), ("a", V.ensembles[0]), ("a", None)], "slug string, name string")
    sc = spark.createDataFrame([(1, "Ann"), (1, "Bo"), (1, V.ensembles[0]), (2, "Cy"), (3, "Di"), (2, None)], "viewer_id long, name string")
    free = spark.createDataFrame([(7, 12, 5.0)], "PerformanceId long, available_seats long, cheapest_available_price double")
    got = {(r.viewer_id, r.performanceId, r.title, r.known_artists, r.available_seats) for r in K.viewer_picks(cal, casts, sc, free, NOW, V).collect()}
    assert got == {(1, "007", "T", 2, 12), (2, "9", None, 1, None)}


def test_calendar_page_audit(spark):
    cal = spark.createDataFrame([event(1, 1, "1", "A"), event(1, 2, "2", "A"), event(1, 2, "2", "B", "Studio"), event(1, 3, "3", None),
                                 event(1, -1, "0", "A")], EVENTS)
    pages = [event(1, 2, "12", "B"), event(1, 3, "9", None), event(1, 3, "10", None), event(1, 4, "4", "a"), event(2, 4, "5", "a")]
    acts = spark.createDataFrame(pages, EVENTS).withColumnsRenamed({"productionId": "production_id", "performanceId": "performance_id"})
    got = {(r.time, r.finding, r.feed_title, r.page_title, r.performance_id) for r in C.calendar_page_audit(cal, acts, NOW).collect()}
    assert got == {("13:00:00", "feed only", "A", None, None), ("15:00:00", "title", None, None, "9"), ("16:00:00", "page only", None, "a", "4")}


def test_booking_curve(spark):
    e = spark.createDataFrame([event(1, 0, "1"), event(1, 0, "2"), event(2, 0, "3"), event(3, 0, "x")], EVENTS)
    polls = [(1, 1, -23, 10, 5), (1, 2, -1, 10, 4), (1, 3, 1, 10, 0), (2, 4, -2, 10, 2), (3, 5, -3, 10, 9), (3, 6, -24, 10, 10), (3, 7, -2, 0, 0)]
    timeline = spark.createDataFrame([(p, i, NOW + dt.timedelta(hours=h), n, a) for p, i, h, n, a in polls],
                                     "PerformanceId long, poll_id long, fetched_at timestamp, seats long, available long")
    got = {(r.productionId, r.lead_days): (r.performances, round(r.free_share, 9), round(r.house_free_share, 9))
           for r in C.booking_curve(timeline, e).collect()}
    assert got == {(1, 0): (2, 0.3, 0.5), (2, 0): (1, 0.9, 0.5), (2, 1): (1, 1.0, 1.0)}


def test_import_events(spark):
    rows = [("7", "1772393400123456000", "2026-03-01", "19:30:00.000000", "007"), ("8", "1772393400123", "1772323200000", "19:30:00", None),
            ("x", "late", "late", "late", "1"), (None,) * 5]
    got = C.import_events(spark.createDataFrame(rows, "productionId string, timestamp string, date string, time string, performanceId string"))
    day, at = dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 19, 30)
    values = [(r.productionId, r.us, r.date, r.time, r.performanceId, r.slug) for r in got.withColumn("us", F.unix_micros("timestamp")).collect()]
    us = int(at.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert values == [(7, us + 123456, day, "19:30:00", "007", None), (8, us + 123000, day, "19:30:00", None, None),
                      (None, None, None, None, "1", None), (None,) * 6]


def test_stored_seat_table_keeps_the_newest_poll(spark):
    src, root = data_dir("sf0.01"), tempfile.mkdtemp(prefix="stagelight-landing-")
    for name in ("hall_maps", "seat_statuses", "listing_pages", "cast_docs"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), root)
    api = spark.read.schema(schemas.API_PAYLOADS).parquet(os.path.join(src, "api_payloads.parquet"))
    out = fresh_store(spark, "t-newest")
    want = rows_of(seat_jobs.build_seat_table(spark, src, out))
    middle = api.where("kind = 'seats'").selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    api.where(F.col("fetched_at") < middle).write.parquet(f"{root}/api_payloads.parquet")
    assert rows_of(seat_jobs.build_seat_table(spark, root, out)) == want
    # A later poll of one performance without prices: the performance has no rows, the others stay.
    perf = want[0][-1]
    later = api.where(F.col("performance_id") == perf).withColumn("fetched_at", F.expr("fetched_at + INTERVAL 1 YEAR"))
    later = later.withColumn("poll_id", F.col("poll_id") + 10**12).withColumn("body", F.when(F.col("kind") != "prices", F.col("body")))
    later.write.mode("overwrite").parquet(f"{root}/api_payloads.parquet")
    for folder in (root, src):
        assert rows_of(seat_jobs.build_seat_table(spark, folder, out)) == [r for r in want if r[-1] != perf]


def test_calendar_from_store_falls_back_to_the_feed(spark):
    root = data_dir("sf0.001")
    before_any_poll = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    got = calendar_jobs.calendar_from_store(spark, root, before_any_poll)
    want = calendar_jobs.calendar(spark, root)
    columns = [c for c in got.columns if c != "from_store"]
    assert rows_of(got, columns) == rows_of(want, columns) != []
    assert {r.from_store for r in got.collect()} == {False}
    assert {r.from_store for r in calendar_jobs.calendar_from_store(spark, root).collect()} == {True}


def test_damaged_copies_of_a_page_do_not_hide_it(spark):
    good = page(1, 1, 0, [item("100", "T", ["2026-03-01T19:30:00Z"])])
    bad = (*good[:4], good[4][:40])  # cut short on purpose
    listing = spark.createDataFrame([bad, good, bad, good], schemas.LISTING_PAGES)
    assert [(r.title, r.location) for r in C.flatten_events(listing, V).collect()] == [("T", "Main Hall")]
    places = sorted((r.poll_id, r.locationId, r.location) for r in C.extract_locations(listing).collect())
    assert places == [(1, "11", "Main Hall"), (1, "12", "Studio")]


def test_request_plan(spark):
    acts = [event(1, 1, "0500"), event(1, 2, "500"), event(1, -1, "7"), event(1, 1, "x"), event(1, 1, None)]
    a = spark.createDataFrame(acts, EVENTS).withColumnRenamed("performanceId", "performance_id")
    a = a.withColumn("performanceType", F.when(F.col("performance_id") == "0500", V.rehearsal_type))
    got = sorted((r.performance_id, r.endpoint, r.mode_of_sale_id, r.url) for r in C.request_plan(a, NOW, V).collect())
    mode = V.rehearsal_mode_of_sale
    assert got == [(500, e, mode, f"{V.api_site}/performances/500/{e}?modeOfSaleId={mode}") for e in ("price_types", "prices", "seats", "zones")]


def test_sellout_forecast(spark):
    e = spark.createDataFrame([event(1, 10, "1"), event(1, 10, "2"), event(1, 1, "3"), event(1, -1, "4")], EVENTS)
    # Performance, hours from now, seats, free seats.
    polls = [(1, -10, 100, 60), (1, 0, 100, 40), (1, 5, 100, 0), (2, -2, 100, 7), (3, -1, 50, 50), (3, 0, 50, 10), (4, -3, 9, 9)]
    timeline = spark.createDataFrame([(p, NOW + dt.timedelta(hours=h), n, a) for p, h, n, a in polls],
                                     "PerformanceId long, fetched_at timestamp, seats long, available long")
    got = {r.PerformanceId: (r.polls, r.available_now, round(r.forecast_available_at_curtain, 6)) for r in C.sellout_forecast(timeline, e, NOW).collect()}
    assert got == {1: (2, 40, 20.0), 2: (1, 7, 7.0), 3: (2, 10, 0.0)}


def test_flatten_zones(spark):
    api = spark.createDataFrame([payload(1, "zones", 5, 0, ZONES), payload(1, "zones", 5, 0, ZONES), payload(2, "zones", 5, 9, None, 500)], schemas.API_PAYLOADS)
    got = sorted((r.poll_id, r.ZoneId, r.ZoneGroupId, r.ZoneName) for r in S.flatten_zones(api, V).collect())
    assert got == [(1, 0, 100, "Parterre"), (1, 1, 101, "Grand Circle Boxes"), (1, 2, 102, "Staff Hold"), (1, 3, 103, None)]


def test_price_quantiles_by_zone(spark):
    prices = [price(0, 1, float(p), True) for p in range(1, 12)] + [price(0, 1, 99.0, False), price(1, 1, None, True), price(2, 1, 5.0, True)]
    api = spark.createDataFrame([payload(1, "prices", 5, 0, prices)] * 2, schemas.API_PAYLOADS)
    got = {r[0]: tuple(r)[1:] for r in S.price_quantiles_by_zone(api).collect()}
    assert got == {0: (11, 2.0, 6.0, 10.0), 2: (1, 5.0, 5.0, 5.0)}


def test_productions_view_has_one_row_per_performance(spark):
    # Two pages of one production, made up for the test, list the same performance.
    root, at = tempfile.mkdtemp(prefix="stagelight-landing-"), "2026-03-01T19:30:00.750Z"
    production = {"id": "100", "title": "T", "slug": "s-100"}
    acts = [{"id": "007", "date": at, "title": "x", "performanceType": "Performance"}]
    rows = [state_page(f"https://www.house.example/tickets-and-events/{s}-dates", 0, production, acts) for s in ("s-100", "old-100")]
    spark.createDataFrame(rows, schemas.PRODUCTION_PAGES).write.parquet(f"{root}/production_pages.parquet")
    spark.createDataFrame([page(1, 1, 0, [item("100", "T", [at])])], schemas.LISTING_PAGES).write.parquet(f"{root}/listing_pages.parquet")
    got = calendar_jobs.productions_view(spark, root).withColumn("us", F.unix_micros("timestamp")).collect()
    seconds = dt.datetime(2026, 3, 1, 19, 30, tzinfo=dt.timezone.utc).timestamp()
    assert [(r.production_id, r.performance_id, r.time, r.location, r.us) for r in got] == [(100, "007", "19:30:00", "Main Hall", seconds * 1e6)]


def test_changes_keep_the_number_of_tasks(spark):
    readings = spark.range(40).selectExpr("id % 20 as seat", "timestamp_seconds(id) as fetched_at", "id as poll_id", "id as value")
    changes = value_changes(readings, ["seat"])
    assert changes.count() == 20
    assert changes.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
