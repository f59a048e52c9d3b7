"""Streaming jobs end equal to the batch jobs, across batches, restarts and replays."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from stagelight.config import DEFAULT_VENUE as V
from stagelight.operators import casts as K
from stagelight.operators import seats as S
from stagelight.plans import seat_jobs
from stagelight.session import fresh_store
from stagelight.sources.payloads import failure_reason
from stagelight.sources.tables import Landed
from stagelight.streaming import availability, casts, seats as seat_stream
from tests.conftest import data_dir, rows_of

STATIC = ["hall_maps", "seat_statuses", "production_pages", "attendance", "viewer_filters", "cast_pages"]


def split_by(name: str, src: str, order: str, parts: int) -> list:
    """The rows of one landed table in ``order``, cut into ``parts`` Arrow tables."""
    t = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by(order)
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts) if bounds[i + 1] > bounds[i]]


class Landing:
    """A folder laid out like the landed tables, where streamed tables arrive file by file."""

    def __init__(self, src: str):
        self.src = src
        self.root = tempfile.mkdtemp(prefix="stagelight-landing-")
        self.n = 0
        for name in STATIC:
            shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(self.root, f"{name}.parquet"))

    def land(self, name: str, table) -> None:
        d = os.path.join(self.root, f"{name}.parquet")
        os.makedirs(d, exist_ok=True)
        path = os.path.join(d, f"part-{self.n:05d}.parquet")
        pq.write_table(table, path)
        stamp = time.time() - 10_000 + self.n
        os.utime(path, (stamp, stamp))
        self.n += 1


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request):
    return data_dir(request.param)


def test_availability_stream_with_restart_and_replay(spark, src):
    chunks = split_by("api_payloads", src, "landed_at", 4)
    lz = Landing(src)
    out = fresh_store(spark, "t-avail")
    for c in chunks[:2]:
        lz.land("api_payloads", c)
    availability.run_availability_stream(spark, lz.root, out, max_files=1)
    for c in chunks[2:] + chunks[:1]:
        lz.land("api_payloads", c)
    got = availability.run_availability_stream(spark, lz.root, out, max_files=1)
    want = S.availability_timeline(Landed(spark, src).api_payloads)
    assert rows_of(got) == rows_of(want)


def test_seat_stream_equals_batch(spark, src):
    lz = Landing(src)
    chunks = split_by("api_payloads", src, "landed_at", 5)
    out = fresh_store(spark, "t-seats")
    for c in chunks[:3]:
        lz.land("api_payloads", c)
    seat_stream.run_seat_stream(spark, lz.root, out, V, max_files=2)
    for c in chunks[3:] + chunks[1:2]:
        lz.land("api_payloads", c)
    got = seat_stream.run_seat_stream(spark, lz.root, out, V, max_files=2)
    want = seat_jobs.build_seat_table(spark, src, fresh_store(spark, "t-seats-batch"))
    cols = seat_stream.STREAM_SEAT_COLUMNS
    assert rows_of(got, cols) == rows_of(want, cols)


def test_cast_stream_equals_batch(spark, src):
    lz = Landing(src)
    chunks = split_by("cast_docs", src, "fetched_at", 3)
    out = fresh_store(spark, "t-casts")
    lz.land("cast_docs", chunks[0])
    casts.run_cast_stream(spark, lz.root, out, V, max_files=1)
    for c in chunks[1:] + chunks[:1]:
        lz.land("cast_docs", c)
    got = casts.run_cast_stream(spark, lz.root, out, V, max_files=1)
    want = K.cast_replacements(K.flatten_cast_docs(Landed(spark, src).cast_docs), V)
    assert rows_of(got, K.CAST_COLUMNS) == rows_of(want, K.CAST_COLUMNS)


def test_responses_of_one_batch_are_written_by_many_tasks(spark):
    src = data_dir("sf0.01")
    lz, out = Landing(src), fresh_store(spark, "t-landed")
    for c in split_by("api_payloads", src, "landed_at", 8):
        lz.land("api_payloads", c)
    seat_stream.land_responses(spark, lz.root, out)
    files = spark.read.schema(seat_stream.LANDED).parquet(f"{out}/landed").inputFiles()
    assert len([f for f in files if "usable=true" in f]) >= 4
    bad = seat_stream.read_quarantine(spark, out)
    assert bad.count() == Landed(spark, src).api_payloads.where(failure_reason(F.col("http_status"), F.col("body")).isNotNull()).count() > 0


class FakeState:
    """Stands in for the state that Spark keeps for a key."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


@given(st.data())
@settings(max_examples=60, deadline=None)
def test_current_poll_follows_any_order_of_arrival(data):
    polls = data.draw(st.lists(st.tuples(st.integers(0, 3), *[st.sampled_from(["ok", "bad", "never"])] * 3), min_size=1, max_size=6))
    rows = [(kind, i, at * 60_000_000 + k, how == "ok") for i, (at, *hows) in enumerate(polls) for k, (kind, how) in enumerate(zip(seat_stream.KINDS, hows)) if how != "never"]
    rows = data.draw(st.permutations(rows + rows[:2]))
    state, current = FakeState(), None
    while rows:
        n = data.draw(st.integers(1, len(rows)))
        batch, rows = pd.DataFrame(rows[:n], columns=["kind", "poll_id", "fetched_us", "usable"]), rows[n:]
        for out in seat_stream.follow_polls((1,), iter([batch]), state):
            (current,) = out[["poll_id", "complete"]].itertuples(index=False, name=None)
    best = max(((at, i) for i, (at, how, *_) in enumerate(polls) if how == "ok"), default=None)
    assert current == (best and (best[1], polls[best[1]][2:] == ("ok", "ok")))
