"""Physical plans: filters reach the scan, and Python appears only where markup is walked."""

from __future__ import annotations

from stagelight.config import DEFAULT_VENUE as V
from stagelight.operators import sales
from stagelight.operators import seats as S
from stagelight.plans import calendar_jobs, seat_jobs
from stagelight.sources.tables import Landed
from tests.conftest import data_dir


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_seat_table_runs_without_python(spark):
    t = Landed(spark, data_dir("sf0.01"))
    positions = spark.createDataFrame([("A1", "Parterre", 1.0, 1.0)], "SeatName string, ZoneName string, x double, y double")
    plan = executed(S.seat_table(t.api_payloads, t.seat_statuses, positions, V))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
    timeline = executed(S.availability_timeline(t.api_payloads))
    assert "Python" not in timeline
    # The body is read once with only the columns the counts need.
    assert "ReadSchema: struct<poll_id:bigint,kind:string,performance_id:bigint,fetched_at:timestamp," in timeline


def planned(df) -> str:
    """The plan before Spark adapts it to what it has shuffled already."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_seat_table_does_not_shuffle_response_bodies(spark):
    t = Landed(spark, data_dir("sf0.01"))
    positions = spark.createDataFrame([("A1", "Parterre", 1.0, 1.0)], "SeatName string, ZoneName string, x double, y double")
    chosen = [line for line in planned(S.seat_table(t.api_payloads, t.seat_statuses, positions, V)).splitlines() if "LeftSemi" in line]
    assert len(chosen) == 3 and all("BroadcastHashJoin" in line for line in chosen)


def test_seat_table_sorts_no_seats_as_rows(spark):
    t = Landed(spark, data_dir("sf0.01"))
    positions = spark.createDataFrame([("A1", "Parterre", 1.0, 1.0)], "SeatName string, ZoneName string, x double, y double")
    plan = planned(S.seat_table(t.api_payloads, t.seat_statuses, positions, V))
    after_explode = plan[:plan.index("Generate ")]
    assert "Aggregate" not in after_explode and "Sort" not in after_explode and "hashpartitioning" not in after_explode


def test_local_times_are_worked_out_for_first_listings_only(spark):
    plan = planned(calendar_jobs.all_events(spark, data_dir("sf0.01")))
    scan = plan.index("FileScan parquet [poll_id")
    assert "from_utc_timestamp" not in plan[plan.rindex("partial_min", 0, scan):scan]


def test_price_legend_reads_a_stored_seat_table(spark):
    files = seat_jobs.colour_convert(spark, data_dir("sf0.01")).inputFiles()
    assert files and not [f for f in files if "api_payloads" in f]


def test_seat_popularity_does_not_shuffle_response_bodies(spark):
    schema = ("PerformanceId long, poll_id long, SeatId long, ZoneNameGeneral string, SeatRow string, SeatNumber string, "
              "SeatStatusId int, seat_available boolean, x double, y double")
    events = spark.createDataFrame([], "performanceId string, timestamp timestamp")
    plan = planned(sales.seat_popularity(spark.createDataFrame([], schema), Landed(spark, data_dir("sf0.01")).api_payloads, events))
    chosen = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert len(chosen) == 1 and "BroadcastHashJoin" in chosen[0]
