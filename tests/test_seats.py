"""Seat jobs on small hand-built box-office responses, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stagelight import schemas
from stagelight.config import DEFAULT_VENUE as V
from stagelight.operators import seats as S
from tests.conftest import rows_of

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def seat(i, row, num, zone, status, changed=None):
    return {"Id": i, "SeatRow": row, "SeatNumber": num, "ScreenId": 1, "SectionId": 200, "ZoneId": zone,
            "SeatStatusId": status, "StatusChangedAt": changed}


def price(zone, ptype, p, enabled):
    return {"ZoneId": zone, "PriceTypeId": ptype, "Price": p, "Enabled": enabled}


ZONES = [
    {"Zone": {"Id": 0, "Description": "P", "ZoneGroup": {"Id": 100, "AliasDescription": "Parterre"}}},
    {"Zone": {"Id": 1, "Description": "B", "ZoneGroup": {"Id": 101, "AliasDescription": "Grand Circle Boxes"}}},
    {"Zone": {"Id": 2, "Description": "S", "ZoneGroup": {"Id": 102, "AliasDescription": "Staff Hold"}}},
    {"Zone": {"Id": 3, "Description": "N", "ZoneGroup": {"Id": 103, "AliasDescription": None}}},
]
PRICES = [price(0, 1, 80.0, True), price(0, 2, 45.0, True), price(0, 3, None, True), price(1, 1, 60.0, False),
          price(1, 2, 50.0, None), price(2, 1, 10.0, True), price(3, 1, 10.0, True)]
SEATS_OLD = [seat(1, "A", "1", 0, 3), seat(2, "A", "2", 0, 0), seat(5, "Box 1", "1", 1, 0)]
SEATS_NEW = [seat(1, "A", "1", 0, 0, "2026-01-02T10:00:00Z"), seat(2, "A", "2", 0, None), seat(3, "A", "3", 0, 0),
             seat(4, "A", "4", 0, 592), seat(5, "Box 1", "1", 1, 0), seat(6, "S", "1", 2, 0), seat(7, "N", "1", 3, 0),
             seat(1, "A", "1", 0, 4)]


def payload(poll, kind, perf, minutes, body, status=200):
    t = T0 + dt.timedelta(minutes=minutes)
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (poll, kind, perf, t, t + dt.timedelta(seconds=5), status, text, None if status == 200 else "failed")


@pytest.fixture(scope="module")
def api(spark):
    # Responses made up for the test; poll 12's seats body is cut short on purpose.
    rows = []
    # Performance 1: an older poll, a newer poll landed twice, and a newest poll whose seats body is truncated.
    for poll, minutes, seats_body in ((10, 0, SEATS_OLD), (11, 60, SEATS_NEW)):
        rows += [payload(poll, "seats", 1, minutes, seats_body), payload(poll, "prices", 1, minutes, PRICES),
                 payload(poll, "zones", 1, minutes, ZONES)]
    rows += [payload(11, "seats", 1, 60, SEATS_NEW), payload(11, "prices", 1, 60, PRICES)]
    rows += [payload(12, "seats", 1, 120, json.dumps(SEATS_NEW)[:50]), payload(12, "prices", 1, 120, PRICES),
             payload(12, "zones", 1, 120, ZONES)]
    # Performance 2: the newest poll has an empty prices array, so it gives no rows.
    rows += [payload(20, "seats", 2, 60, SEATS_OLD), payload(20, "prices", 2, 60, []), payload(20, "zones", 2, 60, ZONES)]
    rows += [payload(21, "seats", 2, 0, SEATS_OLD), payload(21, "prices", 2, 0, PRICES), payload(21, "zones", 2, 0, ZONES)]
    # Performance 3: the newest poll's zones request failed.
    rows += [payload(30, "seats", 3, 0, SEATS_OLD), payload(30, "prices", 3, 0, PRICES),
             payload(30, "zones", 3, 0, None, status=503)]
    return spark.createDataFrame(rows, schemas.API_PAYLOADS)


@pytest.fixture(scope="module")
def statuses(spark):
    return spark.createDataFrame([(0, "A", "Available"), (3, "S", "Sold"), (4, "H", "House")], schemas.SEAT_STATUSES)


@pytest.fixture(scope="module")
def positions(spark):
    rows = [("A1", "Parterre", 1.0, 2.0), ("A2", "Parterre", 3.0, 2.0), ("A4", "Parterre", 7.0, 2.0),
            ("Box 11", "Grand Circle", 9.0, 9.0), ("S1", "Staff Hold", 0.0, 0.0)]
    return spark.createDataFrame(rows, schemas.SEAT_POSITIONS)


@pytest.fixture(scope="module")
def table(api, statuses, positions):
    return S.seat_table(api, statuses, positions, V)


def test_seat_table_rows(table):
    got = {(r.PerformanceId, r.SeatId): r for r in table.collect()}
    # Performance 1 uses poll 11 (the truncated poll 12 is not usable); 2 and 3 give nothing.
    assert set(got) == {(1, 1), (1, 2), (1, 4), (1, 5)}
    a1 = got[(1, 1)]
    # Seat 1 is listed twice in the poll; the first record (status 0) wins on equal price.
    assert (a1.poll_id, a1.Price, a1.PriceTypeId, a1.SeatStatusId, a1.SeatStatusStr, a1.seat_available) == (
        11, 45.0, 2, 0, "0 (A)", True)
    a2 = got[(1, 2)]
    assert (a2.SeatStatusId, a2.SeatStatusStr, a2.seat_available) == (None, None, False)
    a4 = got[(1, 4)]
    assert (a4.SeatStatusStr, a4.seat_available) == (None, False)
    box = got[(1, 5)]
    assert (box.ZoneName, box.ZoneNameGeneral, box.SeatName, box.Price, box.PriceTypeId) == (
        "Grand Circle Boxes", "Grand Circle", "Box 11", None, 1)
    assert (box.SeatStatusStr, box.seat_available, box.x, box.y) == ("Not enabled", True, 9.0, 9.0)


def test_a_repeated_seat_counts_where_the_drawing_has_it(spark, statuses, positions):
    # Responses made up for the test: the dearer record of seat 1 is the only one with a place in the drawing.
    listed = [seat(1, "Z", "9", 0, 0), seat(1, "Box 1", "1", 1, 3), seat(1, None, "1", 0, 0), seat(None, "A", "1", 0, 0), seat(None, "A", "2", 0, 3)]
    rows = [payload(40, "seats", 4, 0, listed), payload(40, "prices", 4, 0, [price(0, 1, 5.0, True), price(1, 1, 60.0, True)]), payload(40, "zones", 4, 0, ZONES)]
    got = S.seat_table(spark.createDataFrame(rows, schemas.API_PAYLOADS), statuses, positions, V)
    assert rows_of(got, ["SeatId", "SeatName", "Price"]) == [(1, "Box 11", 60.0), (None, "A1", 5.0)]


def test_summaries(table):
    c = S.available_seat_count(table).collect()
    assert [(r.PerformanceId, r.seats, r.available_seats, r.priced_available_seats, r.cheapest_available_price)
            for r in c] == [(1, 4, 2, 1, 45.0)]
    z = {r.ZoneNameGeneral: (r.seats, r.available, r.min_price, r.max_price)
         for r in S.zone_availability_summary(table).collect()}
    assert z == {"Parterre": (3, 1, 45.0, 45.0), "Grand Circle": (1, 1, None, None)}


def test_cheapest_price_per_seat(api):
    got = {(r.poll_id, r.SeatId): (r.Price, r.PriceTypeId, r.ZoneId) for r in S.cheapest_price_per_seat(api).collect()}
    assert got[(11, 1)] == (45.0, 2, 0)
    assert got[(11, 5)] == (None, 1, 1)
    # No whitelist here: the staff zone and the unnamed zone keep their seats.
    assert got[(11, 6)] == (10.0, 1, 2) and got[(11, 7)] == (10.0, 1, 3)
    assert not any(p == 20 for p, _ in got)
    assert len([k for k in got if k[0] == 11]) == 7


def test_timeline_counts_copies_once(api):
    got = {r.poll_id: (r.seats, r.available, r.null_status, r.sold_since_open)
           for r in S.availability_timeline(api).collect()}
    assert got == {10: (3, 2, 0, 0), 11: (8, 5, 1, 1), 20: (3, 2, 0, 0), 21: (3, 2, 0, 0), 30: (3, 2, 0, 0)}


def test_status_transitions(api):
    got = sorted((r.PerformanceId, r.SeatId, r.poll_id, r.prev_poll_id, r.from_status, r.to_status)
                 for r in S.seat_status_transitions(api).collect())
    assert got == [(1, 1, 11, 10, 3, 0), (1, 2, 11, 10, 0, None)]


def test_unpriced_and_price_changes(spark, api):
    u = [(r.poll_id, r.reason) for r in S.unpriced_performances(api).collect()]
    assert u == [(20, "empty")]
    more = spark.createDataFrame([payload(13, "prices", 1, 180, [price(0, 1, 85.0, True), price(0, 1, 82.0, True),
                                                                 price(1, 1, 60.0, True)])], schemas.API_PAYLOADS)
    log = sorted((r.poll_id, r.ZoneId, r.PriceTypeId, r.old_price, r.new_price)
                 for r in S.price_change_log(api.unionByName(more)).collect())
    assert log == [(13, 0, 1, 80.0, 82.0), (13, 1, 1, None, 60.0)]


def test_price_bands_share_the_cheapest_slot(spark):
    rows = [(1, 99.5), (1, 99.0), (1, 40.0), (1, 40.0), (2, 10.0)]
    seats = spark.createDataFrame(rows, "PerformanceId long, Price double")
    got = sorted((r.PerformanceId, r.Price, r.price_rank, r.label, r.colour_index)
                 for r in S.price_band_rank(seats, V).collect())
    assert got == [(1, 40.0, 3, "£40", 3), (1, 99.0, 2, "£99", 2), (1, 99.5, 1, "£99", 2), (2, 10.0, 1, "£10", 1)]


def test_bands_past_the_palette_get_no_slot(spark):
    seats = spark.createDataFrame([(1, float(p)) for p in range(1, 21)], "PerformanceId long, Price double")
    got = {r.Price: r.colour_index for r in S.price_band_rank(seats, V).collect()}
    assert got[20.0] == 1 and got[3.0] == 18 and got[2.0] is None and got[1.0] is None


def test_hall_chart_rows(table):
    bands = S.price_band_rank(table, V)
    got = {r.SeatId: (r.shown_price, r.label, r.symbol, r.colour_index)
           for r in S.hall_chart_rows(table, bands).collect()}
    assert got[1] == (45.0, "£45", "circle-open", 1)
    assert got[5] == (None, "Not available", "circle", None)


def test_stage_geometry(spark):
    rows = [(1, "Parterre", "A1", 10.0, 100.0), (1, "Parterre", "A24", 30.0, 102.0), (1, "Gallery", "A1", 0.0, 0.0),
            (2, "Parterre", "B1", 0.0, 0.0)]
    seats = spark.createDataFrame(rows, "PerformanceId long, ZoneNameGeneral string, SeatName string, x double, y double")
    got = [tuple(r) for r in S.stage_geometry(seats, V).collect()]
    assert got == [(1, 10.0, 30.0, 20.0, 101.0, 161.0, 221.0)]


def test_status_filter_counts(spark, table):
    filters = spark.createDataFrame([(7, "0", T0), (7, "0", T0), (8, "-0", T0), (9, None, T0), (9, "-3", T0)],
                                    schemas.VIEWER_FILTERS)
    got = {(r.viewer_id, r.filter_text): (r.status_ids, r.matching_seats)
           for r in S.status_filter_seats(filters, table, V).collect()}
    assert got[(7, "0")] == ([0], 2)
    assert got[(8, "-0")] == ([0], 2)
    assert got[(9, None)] == ([0, 4], 2)
    assert got[(9, "-3")][1] == 2


def test_results_survive_repartitioning(spark, api, statuses, positions):
    from tests.conftest import rows_of

    shuffled = api.repartition(5, "kind")
    for job in (S.cheapest_price_per_seat, S.availability_timeline, S.seat_status_transitions):
        assert rows_of(job(shuffled)) == rows_of(job(api))
    assert rows_of(S.seat_table(shuffled, statuses, positions, V)) == rows_of(S.seat_table(api, statuses, positions, V))
