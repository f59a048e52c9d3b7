"""Fetching box-office endpoints for planned requests, landing raw responses with errors.

The service is read as a data source: Spark plans one partition for each group of
requests, and a task calls the fetch function for its group. It gives
``(performance_id, kind, url, fetched_at, http_status, body, error)``. A failed
request becomes an error row and the others continue. The number of groups caps the
concurrency against the remote service. The output must be written (landed)
before use, since Spark may run a task twice.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from stagelight.session import ship_by_value

ship_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = ("performance_id long, kind string, url string, fetched_at timestamp, http_status int, "
                   "body string, error string")

Fetcher = Callable[[str], "tuple[int | None, str | None, str | None]"]


def http_get(timeout: float = 30.0) -> Fetcher:
    """A fetcher doing one HTTP GET per url; any failure is returned, never raised."""

    def get(url: str):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as e:
            return e.code, None, f"http {e.code}"
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"

    return get


class ResponseReader(DataSourceReader):
    """Reads the answers to groups of ``(performance_id, endpoint, url)`` requests."""

    def __init__(self, groups: list[list[tuple]], fetch: Fetcher):
        self.groups, self.fetch = groups, fetch

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(group) for group in self.groups]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for performance, endpoint, url in partition.value or ():
            at = dt.datetime.now(dt.timezone.utc)
            try:
                status, body, error = self.fetch(url)
            except Exception as e:
                status, body, error = None, None, f"{type(e).__name__}: {e}"
            yield performance, endpoint, url, at, status, body, error


def fetch_endpoints(requests: DataFrame, fetch: Fetcher, concurrency: int = 4) -> DataFrame:
    """Call ``fetch`` for every ``(performance_id, endpoint, url)`` request, in ``concurrency`` groups.

    The requests themselves go through the planner: a few for each upcoming
    performance, never one for each stored row.
    """
    planned = [tuple(r) for r in requests.select("performance_id", "endpoint", "url").collect()]
    groups = [planned[i::concurrency] for i in range(min(concurrency, len(planned)) or 1)]

    class BoxOffice(DataSource):
        @classmethod
        def name(cls) -> str:
            return "box_office"

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return ResponseReader(groups, fetch)

    spark = requests.sparkSession
    spark.dataSource.register(BoxOffice)
    return spark.read.format("box_office").load()


def replay_from_archive(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Answer planned requests from already-landed responses: the newest one per performance and kind.

    Re-processing and back-fills use this instead of the remote service; a
    request with no landed response gets an error row.
    """
    # The newest poll is found from narrow columns; only its rows are read with their bodies.
    key, poll = ["performance_id", "kind"], F.struct("fetched_at", "poll_id")
    last = landed.groupBy(*key).agg(F.max(poll).alias("last"))
    newest = landed.join(last, key).where(poll == F.col("last")).groupBy(*key).agg(
        F.max(F.struct("fetched_at", "http_status", "body", "error")).alias("r")
    ).select(*key, "r.*")
    r = requests.select("performance_id", F.col("endpoint").alias("kind"), "url")
    j = r.join(newest, ["performance_id", "kind"], "left")
    return j.select(
        "performance_id", "kind", "url", "fetched_at", "http_status", "body",
        F.when(F.col("http_status").isNull() & F.col("error").isNull(), F.lit("no landed response"))
        .otherwise(F.col("error")).alias("error"),
    )
