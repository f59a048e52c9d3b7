"""Values that must come through jobs unchanged, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from stagelight.config import DEFAULT_VENUE
from stagelight.functions.text import is_json
from stagelight.operators import calendar, seats
from stagelight.sources import store


def test_snapshot_keeps_microseconds_and_csv_keeps_spaces(spark, tmp_path):
    at = dt.datetime(2026, 1, 2, 19, 30, 0, 123456)
    df = spark.createDataFrame([("A1 ", at), (" A1", None)], "name string, at timestamp")
    store.write_snapshots(df, f"{tmp_path}/s", None, ["name", "at"])
    back = store.read_snapshots(spark, f"{tmp_path}/s").select("name", "at").collect()
    assert {tuple(r) for r in back} == {("A1 ", at), (" A1", None)}
    store.write_csv(df.select("name"), f"{tmp_path}/c")
    assert {r.name for r in store.read_csv(spark, f"{tmp_path}/c", df.select("name").schema).collect()} == {"A1 ", " A1"}


def test_status_filter_trims_tabs(spark):
    df = spark.createDataFrame([("\t4",)], "t string").select(seats.filter_status_ids(F.col("t"), DEFAULT_VENUE).alias("ids"))
    assert df.first().ids == [4]


def test_repeated_keys_are_json(spark):
    texts = ['{"a": 1, "a": 2}', '{"a": 1', "<html>", None, "[]", "null"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json(F.col("t")).alias("ok"))
    assert [r.ok for r in df.collect()] == [True, False, False, False, True, True]
