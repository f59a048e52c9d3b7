"""Per-column coercion rules, time formats, epochs, colours, and the small sinks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from stagelight.functions import coerce as X
from stagelight.session import fresh_store
from stagelight.sources import store


def test_enforce_schema_rules_and_missing_columns(spark):
    df = spark.createDataFrame([("7", "yes", " x "), ("bad", "no", None), (None, "maybe", "y")], "a string, b string, c string")
    schema = StructType([StructField("a", LongType()), StructField("b", IntegerType()), StructField("c", StringType()),
                         StructField("d", StringType())])
    out = X.enforce_schema(df, schema, {"b": {"yes": 1, "no": 0}, "c": lambda c: F.trim(c)})
    assert out.schema == schema
    assert [tuple(r) for r in out.collect()] == [(7, 1, "x", None), (None, 0, None, None), (None, None, "y", None)]


def test_coerce_timestamp_first_format_that_works(spark):
    df = spark.createDataFrame([("2025-10-01T18:30:00Z",), ("01/10/2025 19:30",), ("1759343400000",), ("junk",)], "s string")
    got = [r[0] for r in df.select(X.coerce_timestamp(F.col("s"), ["dd/MM/yyyy HH:mm"])).collect()]
    assert got[0] == dt.datetime(2025, 10, 1, 18, 30) and got[2] == dt.datetime(2025, 10, 1, 18, 30)
    assert got[1] == dt.datetime(2025, 10, 1, 19, 30) and got[3] is None
    times = spark.createDataFrame([("19:30",), ("19:30:05",), ("25:00:00",), ("7:30",)], "s string")
    assert [r[0] for r in times.select(X.coerce_time_of_day(F.col("s"))).collect()] == ["19:30:00", "19:30:05", None, None]


def test_epochs_and_colours(spark):
    df = spark.createDataFrame([(1759343400123456789, "rgb(255, 8, 0)", "#ff0800")], "n long, r string, h string")
    r = df.select(X.epoch_nanos_to_ts(F.col("n")).alias("t"), X.rgb_to_hex(F.col("r")).alias("h"),
                  X.hex_to_rgb(F.col("h")).alias("r")).first()
    assert r.t == dt.datetime(2025, 10, 1, 18, 30, 0, 123456)
    assert (r.h, r.r) == ("#ff0800", "rgb(255, 8, 0)")


def test_json_roundtrip_and_staged_overwrite(spark):
    base = fresh_store(spark, "t-json")
    schema = StructType([StructField("k", LongType()), StructField("v", StringType())])
    assert store.read_json(spark, f"{base}/missing", schema).count() == 0
    df = spark.createDataFrame([(1, "a"), (2, None)], schema)
    store.write_json(df, f"{base}/j")
    assert sorted(tuple(r) for r in store.read_json(spark, f"{base}/j", schema).collect()) == [(1, "a"), (2, None)]
    store.overwrite(df, f"{base}/t")
    grown = spark.read.parquet(f"{base}/t").withColumn("k", F.col("k") + 10)
    store.overwrite_staged(grown, f"{base}/t", f"{base}/t-stage")
    assert sorted(r.k for r in spark.read.parquet(f"{base}/t").collect()) == [11, 12]


def test_table_sink_appends(spark):
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    store.sink_table(df, "sink_probe", mode="overwrite")
    store.sink_table(df, "sink_probe", mode="append")
    assert spark.table("sink_probe").count() == 2
