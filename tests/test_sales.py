"""Takings and popular places, on seat records made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from stagelight import schemas
from stagelight.operators import sales

START = dt.datetime(2026, 1, 11, 12)


def response(poll, kind, performance, hour, records):
    at = dt.datetime(2026, 1, 1, hour)
    return poll, kind, performance, at, at, 200, json.dumps(records), None


def seat(i, zone, status, changed=None):
    return {"Id": i, "ZoneId": zone, "SeatStatusId": status, "StatusChangedAt": changed}


def price(zone, amount, enabled=True):
    return {"ZoneId": zone, "PriceTypeId": 1, "Price": amount, "Enabled": enabled}


def test_takings(spark):
    rows = [
        response(1, "seats", 7, 1, [seat(1, 5, 0), seat(2, 5, 3), seat(3, 6, 0), seat(4, 5, 0)]), response(1, "prices", 7, 1, [price(5, 10.0), price(5, 8.0, False)]),
        response(2, "seats", 7, 2, [seat(1, 5, 0), seat(1, 5, 3), seat(2, 5, 3), seat(4, 5, 3)]), response(2, "prices", 7, 2, [price(5, 12.5), price(5, 20.0)]),
        response(3, "seats", 7, 3, [seat(1, 5, 3), seat(2, 5, 13), seat(3, 6, 3), seat(4, 5, 4), seat(None, 5, 3)]),
        response(4, "seats", 8, 3, []),
    ]
    titles = spark.createDataFrame([(7, "A"), (8, None)], "PerformanceId long, title string")
    found = sales.takings_estimate(spark.createDataFrame(rows, schemas.API_PAYLOADS), titles, (3, 13)).collect()
    # Seat 1 was last free at 12.50, seat 2 never: the zone's first price; seat 3's zone has no price.
    assert {tuple(r) for r in found} == {(7, "A", 3, 1, 1, 22.5), (8, None, 0, 0, 0, 0.0)}


def test_popular_places(spark):
    changed = "2026-01-0{}T12:00:00Z".format
    api = [response(1, "seats", 7, 1, [seat(1, 5, 3, changed(1)), seat(2, 5, 0), seat(3, 5, 3, changed(9))]), response(2, "seats", 8, 1, [seat(1, 5, 3, changed(6)), seat(2, 5, 3, None)])]
    table = [(7, 1, 1, "Stalls", "A", "1", 3, False, 1.0, 2.0), (7, 1, 2, "Stalls", "A", "2", 0, True, 3.0, 2.0), (7, 1, 3, "Stalls", "A", "2", 3, False, 3.0, 2.0),
             (8, 2, 1, "Stalls", "A", "1", 3, False, 1.0, 2.0), (8, 2, 2, "Stalls", "A", "2", 3, False, 3.0, 2.0), (8, 2, 9, "Stalls", "B", "1", None, False, 0.0, 0.0)]
    seats = spark.createDataFrame(table, "PerformanceId long, poll_id long, SeatId long, ZoneNameGeneral string, SeatRow string, SeatNumber string, SeatStatusId int, seat_available boolean, x double, y double")
    events = spark.createDataFrame([("7", START), ("7", START + dt.timedelta(1)), ("8", START), ("x", START)], "performanceId string, timestamp timestamp")
    found = sales.seat_popularity(seats, spark.createDataFrame(api, schemas.API_PAYLOADS), events).collect()
    # Place A2 is free in performance 7, as one of its records is; when it was taken in 8 is not known.
    assert sorted(tuple(r)[2:] for r in found) == [("1", 1.0, 2.0, 2, 2, 1.0, 0.75, 7.5), ("2", 3.0, 2.0, 2, 1, 0.5, 0.75, None)]


def test_takings_keep_the_number_of_tasks(spark):
    api = spark.createDataFrame([response(1, "seats", 7, 1, [seat(1, 5, 3)]), response(1, "prices", 7, 1, [price(5, 10.0)])], schemas.API_PAYLOADS)
    names = spark.createDataFrame([(7, "T")], "PerformanceId long, title string")
    takings = sales.takings_estimate(api, names, (3,))
    assert takings._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") >= 3
    assert [tuple(r) for r in takings.collect()] == [(7, "T", 1, 0, 0, 10.0)]
