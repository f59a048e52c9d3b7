"""Stored datasets: awkward partition values, partition listing, snapshots, refresh reruns."""

from __future__ import annotations

import datetime as dt

from stagelight.operators import calendar as C
from stagelight.plans import refresh
from stagelight.session import fresh_store
from stagelight.sources import store
from tests.conftest import rows_of

# Titles made up for the test, chosen for characters that need escaping in paths.
TITLES = ["Così fan tutte", "Orpheus / Eurydice", "Salt + Pepper", "100% Opera", "Trailing ", "Plain"]


def events_frame(spark):
    rows = []
    for i, title in enumerate(TITLES):
        rows.append(("events", i, None if i == 2 else "Main Hall", dt.datetime(2026, 3, 1 + i, 19, 30), title, "s",
                     "Performance", dt.date(2026, 3, 1 + i), "19:30:00", "Sunday", "u", "007" if i == 0 else None, 5))
    schema = ("type string, productionId long, location string, timestamp timestamp, title string, slug string, "
              "performanceType string, date date, time string, day string, url string, performanceId string, "
              "first_poll_id long")
    return spark.createDataFrame(rows, schema).select(*C.STORED_EVENT_COLUMNS)


def writing_tasks(spark, path):
    """The tasks that wrote the files of a dataset, by the numbers in the files' names."""
    return {f.rsplit("/", 1)[1].split("-")[1] for f in spark.read.parquet(path).inputFiles()}


def test_snapshots_keep_types_and_nulls(spark):
    df = spark.createDataFrame([(1, 2, 3.5, "0 (A)", True), (1, 3, None, None, False), (2, 4, 1e-9, "x", None)],
                               "PerformanceId long, SeatId long, Price double, SeatStatusStr string, seat_available boolean")
    path = fresh_store(spark, "t-snap")
    store.write_snapshots(df, path, "PerformanceId", df.columns)
    back = store.read_snapshots(spark, path)
    assert sorted(r.snapshot for r in back.select("snapshot").distinct().collect()) == ["1", "2"]
    back = back.drop("snapshot")
    assert back.schema == df.schema
    assert rows_of(back) == rows_of(df)
