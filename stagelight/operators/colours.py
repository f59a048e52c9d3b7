"""Stable chart colours for titles across listing polls.

A title keeps its colour slot while it stays in consecutive polls, frees it
when it leaves, and new titles take the smallest free slots in code-point
order. Spark does the heavy part: polls are numbered in a distributed way
(range partitions plus per-partition offsets), each title's presence is cut into runs of consecutive polls
(gaps and islands), and the sequential slot assignment sees only these runs, range
by range of polls. From one range to the next it carries the titles that hold a slot.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stagelight.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])


def number_rows(df: DataFrame, order: list[str], name: str = "seq") -> DataFrame:
    """Add a 0-based consecutive ``name`` in ``order`` without moving all rows into one task.

    Rows are range-partitioned and sorted within each partition; a row's
    place inside its partition comes from ``monotonically_increasing_id``,
    and each partition's offset from a table with one row per partition.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    )
    ranged = materialize(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a global running sum over this small table is cheap.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = ranged.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.coalesce(F.col("_off"), F.lit(0)) + local).cast("long").alias(name)
    )
    return out


RANGE_POLLS = 10_000  # consecutive polls whose runs are assigned together
_RUN_SCHEMA = "venue string, title string, run long, slot int, assigned_from long, holds boolean"


def _assign(slots: int, begin: int, end: int):
    """Assign slots to the runs of one venue in the polls from ``begin`` to ``end``, given who held one before."""

    def assign(runs: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        before = dict(zip(held["title"], held["slot"].tolist()))
        rows = list(zip(runs["title"], runs["run"].tolist(), runs["run_start"].tolist(), runs["run_end"].tolist()))
        holder = {i: before[title] for i, (title, _, start, _) in enumerate(rows) if start == begin and title in before}
        since = dict.fromkeys(holder, begin)
        free = sorted(set(range(1, slots + 1)) - set(holder.values()))
        starts: dict[int, list[int]] = {}
        ends: dict[int, list[int]] = {}
        for i, (_, _, start, last) in enumerate(rows):
            if i not in holder:
                starts.setdefault(start, []).append(i)
            if last < end:
                ends.setdefault(last + 1, []).append(i)
        waiting: set[int] = set()
        slot = dict(holder)
        for poll in sorted(set(starts) | set(ends)):
            for i in ends.get(poll, []):
                waiting.discard(i)
                if i in holder:
                    free.append(holder.pop(i))
            free.sort()
            waiting.update(starts.get(poll, []))
            for i in sorted(waiting, key=lambda i: (rows[i][0] is not None, rows[i][0] or ""))[: len(free)]:
                holder[i] = slot[i] = free.pop(0)
                since[i] = poll
                waiting.discard(i)
        venue = runs["venue"].iloc[0] if len(runs) else None
        out = [(venue, rows[i][0], rows[i][1], slot[i], since[i], i in holder) for i in slot]
        return pd.DataFrame(out, columns=["venue", "title", "run", "slot", "assigned_from", "holds"])

    return assign


def persist_title_colours(presence: DataFrame, polls: DataFrame, slots: int) -> DataFrame:
    """Colour slot per ``(poll_id, title)``.

    ``presence`` holds ``(venue, poll_id, title)``, one row per title present
    in a poll; ``polls`` holds ``(poll_id, fetched_at)`` of every poll, in which
    order they are processed.
    """
    seq = materialize(number_rows(polls.select("poll_id", "fetched_at"), ["fetched_at", "poll_id"]))
    p = presence.distinct().join(seq.select("poll_id", "seq"), "poll_id", "inner")
    w = Window.partitionBy("venue", "title").orderBy("seq")
    # A run that crosses from one range of polls to the next is cut in two.
    p = p.withColumn("run", F.col("seq") - F.row_number().over(w)).withColumn("part", F.floor(F.col("seq") / RANGE_POLLS))
    p = materialize(p)
    runs = p.groupBy("venue", "title", "part", "run").agg(F.min("seq").alias("run_start"), F.max("seq").alias("run_end"))
    held = assigned = p.sparkSession.createDataFrame([], _RUN_SCHEMA + ", part long")
    last = seq.agg(F.max("seq")).first()[0]
    for part in range(0 if last is None else last // RANGE_POLLS + 1):
        begin = part * RANGE_POLLS
        own = runs.where(F.col("part") == part).groupBy("venue").cogroup(held.groupBy("venue"))
        held = materialize(own.applyInPandas(_assign(slots, begin, begin + RANGE_POLLS - 1), _RUN_SCHEMA).withColumn("part", F.lit(part).cast("long")))
        assigned = assigned.union(held)
        held = held.where("holds")
    j = p.join(assigned, ["venue", "title", "part", "run"], "left")
    colour = F.when(F.col("seq") >= F.col("assigned_from"), F.col("slot")).cast("int")
    return j.select("venue", "poll_id", "title", colour.alias("colour_index"), "seq")
