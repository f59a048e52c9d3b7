"""Warehouse tables, JSON documents, price legends and rebalanced writes, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stagelight import schemas
from stagelight.config import DEFAULT_VENUE
from stagelight.functions.coerce import hex_to_rgb
from stagelight.operators import seats
from stagelight.session import fresh_store
from stagelight.sources import store, warehouse


def response(poll, kind, day, records):
    at = dt.datetime(2026, 1, day, 9)
    return poll, kind, 70 + poll, at, at, 200, records if isinstance(records, str) else json.dumps(records), None


RESPONSES = [
    response(1, "seats", 1, [{"ZoneId": 5, "SeatStatusId": 0}, {"ZoneId": 5, "SeatStatusId": 4}, {"ZoneId": None, "SeatStatusId": 0}]),
    response(1, "prices", 1, [{"ZoneId": 5, "Price": 9.5, "Enabled": False}, {"ZoneId": 5, "Price": 12.0, "Enabled": True}, {"ZoneId": None, "Price": 1.0, "Enabled": True}]),
    response(1, "zones", 2, [{"Zone": {"Id": 5, "ZoneGroup": {"AliasDescription": "Stalls"}}}]),
    response(2, "seats", 2, [{"ZoneId": 5, "SeatStatusId": 0}]),
    response(2, "prices", 2, "[] <html>"),
    response(1, "seats", 3, [{"ZoneId": 5, "SeatStatusId": 0}, {"ZoneId": 5, "SeatStatusId": 4}, {"ZoneId": None, "SeatStatusId": 0}]),
]


@pytest.fixture(scope="module")
def loaded(spark):
    api = spark.createDataFrame(RESPONSES, "poll_id long, kind string, performance_id long, fetched_at timestamp, landed_at timestamp, http_status int, body string, error string")
    out = fresh_store(spark, "t_warehouse")
    database = warehouse.create_database(spark, out.rsplit("/", 1)[1].replace("-", "_"), out)
    day = warehouse.landing_day(api)
    days = sorted(r[0] for r in api.select(day).distinct().collect())
    for i, d in enumerate([*days, days[0], days[1]]):  # two days are loaded again
        warehouse.load(api.where(day == d), database, replace=i == 0, buckets=4)
    return database


def test_loading_a_day_again_adds_nothing(spark, loaded):
    assert {k: spark.table(f"{loaded}.{k}").count() for k in warehouse.KINDS} == {"seats": 4, "prices": 3, "zones": 1}
    found = {(r.poll_id, r.ZoneId): tuple(r)[4:] for r in warehouse.zone_report(spark, loaded).collect()}
    assert found == {(1, 5): ("Stalls", 2, 1, 12.0), (1, None): (None, 1, 1, None), (2, 5): (None, 1, 1, None)}


def test_report_needs_no_shuffle(spark, loaded):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = warehouse.zone_report(spark, loaded)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_price_legend(spark):
    rows = [(1, "£90", 1), (1, "£90", 1), (1, "£5", 18), (1, "£4", None), (1, "Not available", None), (2, "£90", 11)]
    legend = seats.price_legend(spark.createDataFrame(rows, "PerformanceId long, label string, colour_index int"), DEFAULT_VENUE)
    assert {tuple(r) for r in legend.collect()} == {
        (1, "£90", 2, "rgb(250,53,38)", "#fa3526"), (1, "£5", 1, "rgb(85,35,229)", "#5523e5"), (1, "£4", 1, None, None),
        (1, "Not available", 1, "rgb(191,191,191)", "#bfbfbf"), (2, "£90", 1, "rgb(0,68,136)", "#004488")}
    back = legend.select("rgb", hex_to_rgb(F.col("hex"), ",").alias("lower"), hex_to_rgb(F.upper("hex"), ",").alias("upper")).collect()
    assert all(r.rgb == r.lower == r.upper for r in back)


def test_large_partitions_are_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    df = spark.range(0, 40_000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text"), F.when(F.col("id") < 39_990, 1).otherwise(F.col("id")).alias("part"))
    spark.conf.set(size, "300k")
    try:
        store.write_partitioned(df, str(tmp_path / "t"), ["part"])
    finally:
        spark.conf.set(size, before)
    files = [f.rsplit("/", 2)[1] for f in spark.read.parquet(str(tmp_path / "t")).inputFiles()]
    assert files.count("part=1") > 3 and len(files) - files.count("part=1") == 10
    assert spark.read.parquet(str(tmp_path / "t")).count() == 40_000


def test_gathered_partitions_are_written_where_they_lie(spark, tmp_path):
    df = spark.range(0, 8, 1, 2).withColumn("part", F.col("id") % 2)
    store.write_partitioned(df, str(tmp_path / "t"), ["part"], gathered=True)
    assert len(list((tmp_path / "t").glob("part=*/*.parquet"))) == 4
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [(i, i % 2) for i in range(8)]
