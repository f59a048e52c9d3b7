"""Runs of repetition: stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words in which words a period apart are equal.
It covers at least two periods and ``LEAST`` words, and no neighbouring word
continues it. Its period is the smallest that fits.

Periods are searched octave by octave. For each octave a document is laid out in
tiles that grow with the period, each crossed by boundaries half a period apart.
A run always matches itself, one period on, over a whole stretch between two
boundaries. From there the Z-values of the boundaries (how far the words go on
matching those one period later, ahead and behind) give the run as far
as the tile reaches. Only these fragments are shuffled, by document and period,
and stitched where they touch.

Null and empty texts have no words and no runs. Rows that are equal in id and
text get the same runs each. An empty table gives an empty result.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagelight.session import ship_by_value

ship_by_value(sys.modules[__name__])

LEAST = 12  # words in a run
TILE_CELLS = 1 << 22  # pairs of boundary and period compared at once
GROUP_WORDS = 500_000  # words of documents searched together
FRAGMENT = "owner long, digest string, period long, start long, end long"
RUNS = "array<struct<start:long,period:long,length:long>>"


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs of numbers."""
    z = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(31)))
    z ^= z >> np.uint64(29)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    return z ^ (z >> np.uint64(32))


def fragments(texts: list[bytes]):
    """(document, period, start, end) of all runs, in pieces where they cross tiles."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    total = int(sizes.sum())
    at = np.fromiter((numbers[w] for own in words for w in own), np.uint64, total)
    doc = np.repeat(np.arange(len(texts)), sizes)
    stop = np.cumsum(sizes)
    begin, stop = (stop - sizes)[doc], stop[doc]
    hashes = [mixed(at, at)]  # hashes[j][i] stands for the 2**j words from i on
    longest, octave = int(sizes.max(initial=0)), 1
    while longest >= max(LEAST, 2 * octave):
        # The shortest stretch that a run of this octave matches; it holds a whole block between two boundaries.
        matched = min(max(LEAST - p, p) for p in (octave, 2 * octave - 1, min(max(octave, LEAST // 2), 2 * octave - 1)))
        level = ((matched + 1) // 2).bit_length() - 1
        block = 1 << level
        while len(hashes) <= level:
            half = 1 << (len(hashes) - 1)
            hashes.append(mixed(hashes[-1][:-half], hashes[-1][half:]))
        marks = np.arange(0, total, block)
        marks = marks[(stop[marks] - marks >= octave + block) & (stop[marks] - begin[marks] >= max(LEAST, 2 * octave))]
        later = np.lib.stride_tricks.sliding_window_view(np.concatenate([hashes[level], np.zeros(2 * octave + block, np.uint64)]), octave)
        step = max(1, TILE_CELLS // octave)
        for tile in (marks[i : i + step] for i in range(0, len(marks), step)):
            row, shift = np.nonzero(later[tile + octave] == hashes[level][tile][:, None])
            mark, period = tile[row], shift + octave
            inside = mark + period + block <= stop[mark]
            mark, period = mark[inside], period[inside]
            order = np.lexsort((mark, period))
            mark, period = mark[order], period[order]
            joined = (np.diff(mark) == block) & (np.diff(period) == 0) & (begin[mark[1:]] == begin[mark[:-1]])
            first, last = np.concatenate([[True], ~joined])[: len(mark)], np.concatenate([~joined, [True]])[: len(mark)]
            low, high, period = mark[first], mark[last] + block, period[first]
            cut = (low == tile[0]) | (high == tile[-1] + block)
            least, most = begin[low], stop[low] - period
            for j in reversed(range(level)):
                own, size = hashes[j], 1 << j
                back = np.maximum(low - size, 0)
                low = np.where((low - size >= least) & (own[back] == own[back + period]), low - size, low)
                ahead = np.where(high + size <= most, high, 0)
                high = np.where((high + size <= most) & (own[ahead] == own[ahead + period]), high + size, high)
            keep = cut | (high - low >= np.maximum(LEAST - period, period))
            low, high, period = low[keep], high[keep], period[keep]
            yield doc[low], period, low - begin[low], high + period - begin[low]
        octave *= 2


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text that has any, by ``owner`` and ``digest`` (see ``keyed``), sorted by start, then period."""

    def search(batches):
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // (GROUP_WORDS * 6)
            for i in np.unique(ends):
                (own,) = np.nonzero(ends == i)
                group = batch.slice(own[0], len(own))
                for doc, *found in fragments(texts.slice(own[0], len(own)).to_pylist()):
                    yield pa.RecordBatch.from_arrays([group.column(0).take(pa.array(doc)), group.column(1).take(pa.array(doc)), *map(pa.array, found)], names=["owner", "digest", "period", "start", "end"])

    found = keyed(docs, id_col, text_col).select("owner", "digest", "text").mapInArrow(search, FRAGMENT)
    # Fragments of one run match over touching stretches, each a period shorter than the fragment.
    earlier = Window.partitionBy("owner", "digest", "period").orderBy("start", "end")
    reach = F.max(F.col("end") - F.col("period")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.when(F.col("start") <= F.col("reach"), 0).otherwise(1)).over(earlier)
    stitched = found.withColumn("reach", reach).withColumn("run", number).groupBy("owner", "digest", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    long = stitched.where(F.col("end") - F.col("start") >= F.greatest(F.lit(LEAST), 2 * F.col("period")))
    # A stretch with a period also has its multiples.
    runs = long.groupBy("owner", "digest", "start", "end").agg(F.min("period").alias("period"))
    run = F.struct("start", "period", (F.col("end") - F.col("start")).alias("length"))
    return runs.groupBy("owner", "digest").agg(F.array_sort(F.collect_list(run)).alias("runs"))


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id and text of each row, with two columns that are never null and tell texts apart."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(id_col).alias("owner"), F.md5(text).alias("digest"))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its runs and its text without their repetitions.

    Returns the id, ``n_words``, ``runs`` (start, period and length in words) and
    ``collapsed``: the words, joined by single spaces, that stay when each run
    keeps its first period only.
    """

    def collapse(batches):
        for batch in batches:
            sizes, kept = [], []
            for text, runs in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                words = text.split()
                sizes.append(len(words))
                if runs:
                    change = np.zeros(len(words) + 1, np.int64)
                    for r in runs:
                        change[r["start"] + r["period"]] += 1
                        change[r["start"] + r["length"]] -= 1
                    words = [words[i] for i in np.nonzero(np.cumsum(change[:-1]) == 0)[0]]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), batch.column(2), pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])

    rows = keyed(docs, id_col, text_col).join(find_runs(docs, id_col, text_col), ["owner", "digest"], "left")
    rows = rows.select("id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"))
    return rows.mapInArrow(collapse, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of its runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("least"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("top", longest)
    start, period = -F.col("top.before"), -F.col("top.least")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        F.col("top.length").alias("length"),
        period.alias("period"),
        F.floor(F.expr("1000 * top.length div -top.least")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
