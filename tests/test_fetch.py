"""Fetching planned requests on executors, with failures landed as rows."""

from __future__ import annotations

from stagelight.plans import calendar_jobs
from stagelight.sources.fetch import fetch_endpoints, replay_from_archive
from tests.conftest import data_dir


def fake_fetch(url: str):
    """Made-up responses for the test: one url fails, one raises, the rest answer."""
    if url.endswith("/zones"):
        return 503, None, "upstream unavailable"
    if url.endswith("/boom"):
        raise RuntimeError("connection reset")
    return 200, f'["{url}"]', None


def test_fetch_lands_every_request(spark):
    reqs = spark.createDataFrame([(1, "seats", "http://x/1/seats"), (1, "zones", "http://x/1/zones"),
                                  (2, "prices", "http://x/2/boom")], "performance_id long, endpoint string, url string")
    got = {(r.performance_id, r.kind): (r.http_status, r.body, r.error) for r in fetch_endpoints(reqs, fake_fetch, 2).collect()}
    assert got[(1, "seats")] == (200, '["http://x/1/seats"]', None)
    assert got[(1, "zones")] == (503, None, "upstream unavailable")
    assert got[(2, "prices")][0] is None and "connection reset" in got[(2, "prices")][2]


def test_replay_from_archive(spark):
    import datetime as dt

    from stagelight import schemas

    t = dt.datetime(2026, 1, 1)
    landed = spark.createDataFrame([
        (1, "seats", 1, t, t, 200, "[]", None), (2, "seats", 1, t + dt.timedelta(hours=1), t, 200, "[1]", None),
    ], schemas.API_PAYLOADS)
    reqs = spark.createDataFrame([(1, "seats", "u1"), (1, "zones", "u2")], "performance_id long, endpoint string, url string")
    got = {r.kind: (r.body, r.error) for r in replay_from_archive(reqs, landed).collect()}
    assert got == {"seats": ("[1]", None), "zones": (None, "no landed response")}


def test_job_lands_an_answer_for_every_planned_request(spark):
    root = data_dir("sf0.001")
    want = {(r.performance_id, r.endpoint, r.url) for r in calendar_jobs.request_plan(spark, root).collect()}
    got = calendar_jobs.fetch_endpoints(spark, root, fetch=lambda url: (200, url[::-1], None))
    assert got.inputFiles()
    rows = got.collect()
    assert {(r.performance_id, r.kind, r.url) for r in rows} == want != set()
    assert all((r.http_status, r.body, r.error) == (200, r.url[::-1], None) for r in rows)
    replayed = calendar_jobs.fetch_endpoints(spark, root).collect()
    assert {(r.performance_id, r.kind, r.url) for r in replayed} == want and len(replayed) == len(rows)


def test_replay_takes_the_newest_poll_once(spark):
    import datetime as dt

    from stagelight import schemas

    t, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [(3, "seats", 1, t, t, 200, "[3]", None), (1, "seats", 1, later, t, 200, "[1]", None), (2, "seats", 1, later, t, 500, None, "down"),
            (2, "seats", 1, later, t, 500, None, "down"), (9, "seats", 2, None, t, 200, "[9]", None)]
    reqs = spark.createDataFrame([(1, "seats", "u1"), (2, "seats", "u2")], "performance_id long, endpoint string, url string")
    got = sorted((r.url, r.http_status, r.body, r.error) for r in replay_from_archive(reqs, spark.createDataFrame(rows, schemas.API_PAYLOADS)).collect())
    assert got == [("u1", 500, None, "down"), ("u2", 200, "[9]", None)]
