"""Column helpers: time-zone parts, labels, decoders, trimming and filters."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import functions as F

from stagelight.config import DEFAULT_VENUE as V
from stagelight.functions import text, time as T, urls
from stagelight.operators.seats import filter_status_ids, price_label


def one(spark, col, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first()["r"]


def test_local_parts_cross_midnight_and_dst(spark):
    rows = [("2024-06-01T23:30:00Z",), ("2026-03-29T00:30:00Z",), ("2026-03-29T01:30:00Z",),
            ("2025-10-26T00:30:00Z",), ("2025-10-26T01:30:00Z",), ("2025-10-06T19:30:00+01:00",),
            ("2025-10-01T18:30:00.000Z",), ("not a date",)]
    df = spark.createDataFrame(rows, "s string")
    ts = T.iso_instant(F.col("s"))
    p = T.local_parts(ts, V.tz)
    got = {r["s"]: (r["date"], r["time"], r["day"]) for r in df.select("s", p["date"].alias("date"),
                                                                       p["time"].alias("time"), p["day"].alias("day")).collect()}
    assert got["2024-06-01T23:30:00Z"] == (dt.date(2024, 6, 2), "00:30:00", "Sunday")
    # Clocks go forward at 01:00 UTC on 2026-03-29.
    assert got["2026-03-29T00:30:00Z"] == (dt.date(2026, 3, 29), "00:30:00", "Sunday")
    assert got["2026-03-29T01:30:00Z"] == (dt.date(2026, 3, 29), "02:30:00", "Sunday")
    # Clocks go back at 01:00 UTC on 2025-10-26.
    assert got["2025-10-26T00:30:00Z"] == (dt.date(2025, 10, 26), "01:30:00", "Sunday")
    assert got["2025-10-26T01:30:00Z"] == (dt.date(2025, 10, 26), "01:30:00", "Sunday")
    assert got["2025-10-06T19:30:00+01:00"] == (dt.date(2025, 10, 6), "19:30:00", "Monday")
    assert got["2025-10-01T18:30:00.000Z"] == (dt.date(2025, 10, 1), "19:30:00", "Wednesday")
    assert got["not a date"] == (None, None, None)


def test_local_parts_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-06-01T23:30:00Z",)], "s string")
        ts = T.iso_instant(F.col("s"))
        r = df.select(T.local_date(ts, V.tz).alias("d"), T.local_time(ts, V.tz).alias("t"),
                      T.day_label(ts, V.tz).alias("l")).first()
        assert (r["d"], r["t"], r["l"]) == (dt.date(2024, 6, 2), "00:30:00", "Sunday, Jun 2, 2024")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_labels(spark):
    df = spark.createDataFrame([("2026-03-07T19:30:00Z",), ("2026-07-01T11:05:00Z",), ("2026-01-02T00:15:00Z",)], "s string")
    ts = T.iso_instant(F.col("s"))
    got = [(r[0], r[1]) for r in df.select(T.day_label(ts, V.tz), T.time_label(ts, V.tz)).collect()]
    assert got == [("Saturday, Mar 7, 2026", "Sat March 7, 7:30PM"),
                   ("Wednesday, Jul 1, 2026", "Wed July 1, 12:05PM"),
                   ("Friday, Jan 2, 2026", "Fri January 2, 12:15AM")]


def test_local_midnight_on_clock_change_days(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 29),), (dt.date(2025, 10, 26),)], "d date")
    r = df.select(T.local_midnight(F.col("d"), V.tz).alias("m"),
                  T.local_midnight(F.date_add("d", 1), V.tz).alias("n")).collect()
    # Spring forward: the local day lasts 23 hours; autumn: 25 hours.
    assert (r[0]["n"] - r[0]["m"]) == dt.timedelta(hours=23)
    assert (r[1]["n"] - r[1]["m"]) == dt.timedelta(hours=25)


def test_url_decoders(spark):
    cases = ["a+b%20c", "100%", "%C3%28", "Cos%C3%AC", "%E2%82", "plain", "%zz%41"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = {r["s"]: (r["k"], r["q"]) for r in df.select(
        "s", text.url_decode_keep_plus(F.col("s")).alias("k"), text.url_decode_sql(F.col("s")).alias("q")
    ).collect()}
    for c in cases:
        assert got[c][0] == unquote(c, errors="replace"), c
    assert got["a+b%20c"] == ("a+b c", "a b c")
    assert got["100%"][1] == "100%"
    assert got["%C3%28"][1] == "%C3%28"
    assert got["Cos%C3%AC"][1] == "Così"
    assert got["%zz%41"][1] == "%zz%41"


def test_trim_and_shorten(spark):
    assert one(spark, text.trim_unicode(F.col("s")), " \t Aune Elsel \t") == "Aune Elsel"
    assert one(spark, text.trim_unicode(F.col("s")), None) is None
    odd = "\u00a0\u2003\x1f Ann B\u00a0\u3000\x85"
    assert one(spark, text.trim_unicode(F.col("s")), odd) == odd.strip()
    assert one(spark, text.shorten(F.col("s"), 20), "The Widow of the Northern Marsh") == "The Widow of the Nor..."
    assert one(spark, text.shorten(F.col("s"), 20), "Exactly twenty chars") == "Exactly twenty chars"


def test_digits_to_long(spark):
    df = spark.createDataFrame([("12",), ("-1",), ("12a",), (" 12",), ("007",), (None,)], "s string")
    got = [r[0] for r in df.select(text.digits_to_long(F.col("s"))).collect()]
    assert got == [12, None, None, None, 7, None]


def test_status_filter_lists(spark):
    rows = [("0, x, 4",), ("",), (None,), ("-3, 4",), ("+4,-0",), ("4,4,0",), ("12,13,abc",), ("  ",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(filter_status_ids(F.col("s"), V)).collect()]
    everything = list(range(20))
    assert got[0] == [0, 4]
    assert got[1] == [0, 4] and got[2] == [0, 4] and got[7] == [0, 4]
    assert got[3] == [i for i in everything if i not in (3, 4)]
    assert got[4] == [4, 0]
    assert got[5] == [4, 4, 0]
    assert got[6] == [12, 13]


def test_season_and_links(spark):
    df = spark.createDataFrame([(dt.date(2025, 8, 1),), (dt.date(2026, 7, 31),), (dt.date(2099, 12, 1),)], "d date")
    assert [r[0] for r in df.select(urls.season_of(F.col("d"))).collect()] == ["2025-26", "2025-26", "2099-00"]
    row = spark.createDataFrame([("2", "Box 3", 1)], "n string, r string, s long").select(
        urls.seat_view_url(F.col("n"), F.col("r"), F.col("s"), V)).first()[0]
    assert row == "https://static.house.example/view-from-seat/seat-2-Box_3-1.jpg"


def test_price_label_truncates(spark):
    df = spark.createDataFrame([(12.99,), (99.5,), (0.0,), (None,)], "p double")
    assert [r[0] for r in df.select(price_label(F.col("p"))).collect()] == ["£12", "£99", "£0", None]
