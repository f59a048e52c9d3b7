"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes
of the text's word shingles. Equal fingerprints are collapsed first. The
distinct ones are dealt out by a vantage-point tree: each inner node splits by
the Hamming distance to a vantage fingerprint, and by the triangle inequality
only fingerprints just inside the boundary can have partners beyond it, so only
they are copied across. Within a shard the tree goes on until few fingerprints
are left to compare pair by pair. No pair within the distance is lost.

Null and empty texts have no words and the fingerprint zero, which is linked
like any other. Repeated rows fall together. An empty table gives an empty
result. Columns other than the id and the text are not read.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.llm import components
from stagelight.llm.components import connected_components, forest
from stagelight.llm.corpus import read
from stagelight.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])
ship_by_value(components)

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SAMPLE = 100_000  # distinct fingerprints that the tree is fitted on, at most
SHARD = 4_000  # distinct fingerprints aimed at in a shard
PAIRWISE = 400  # fingerprints compared pair by pair


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of one text over shingles of so many words, lower-cased in ASCII."""
    from xxhash import xxh64_intdigest

    words = text.encode().translate(LOWER).split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], ">u8")
    counts = sum(
        np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), 65536)
    )
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fingerprint as a signed long) of every whole text."""

    def hashed(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long").withColumnRenamed("id", id_col)


def distance(a: np.ndarray, b) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def choose(prints: np.ndarray, reach: int) -> tuple[np.uint64, int] | None:
    """A vantage fingerprint and radius that split well and leave few at the boundary."""
    best = None
    for vantage in prints[:: max(1, len(prints) // 8)][:8]:
        counts = np.bincount(distance(prints, vantage), minlength=65)
        inside = np.cumsum(counts)
        for radius in range(reach, 64):
            share = inside[radius] / len(prints)
            if 0.25 <= share <= 0.75:
                copied = counts[radius - reach + 1 : radius + 1].sum() / len(prints)
                if best is None or copied < best[0]:
                    best = (copied, vantage, radius)
    return best and best[1:]


def split(prints: np.ndarray, rows: np.ndarray, vantage, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows inside the radius, and rows beyond it with those close enough to the boundary to have partners there."""
    d = distance(prints[rows], vantage)
    return rows[d <= radius], rows[d > radius - reach]


def grow(prints: np.ndarray, reach: int, leaf: float) -> list[tuple | None]:
    """A tree as a list of nodes: (vantage, radius, inner child, outer child), or None for a shard."""
    nodes: list[tuple | None] = []

    def add(rows: np.ndarray) -> int:
        at = len(nodes)
        nodes.append(None)
        if len(rows) > leaf and (how := choose(prints[rows], reach)):
            inner, outer = split(prints, rows, *how, reach)
            if len(outer) < len(rows):
                nodes[at] = (*how, add(inner), add(outer))
        return at

    add(np.arange(len(prints)))
    return nodes


def deal(prints: np.ndarray, nodes: list, reach: int):
    """(shard, rows) for every shard that gets any of the fingerprints."""
    todo = [(0, np.arange(len(prints)))]
    while todo:
        at, rows = todo.pop()
        if not len(rows):
            continue
        if nodes[at] is None:
            yield at, rows
        else:
            vantage, radius, inner, outer = nodes[at]
            todo += zip((inner, outer), split(prints, rows, vantage, radius, reach))


def close_pairs(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows at most ``reach`` bits apart, some of them more than once."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for _, rows in deal(prints, grow(prints, reach, PAIRWISE), reach):
        own = prints[rows]
        for i in range(0, len(rows), PAIRWISE):
            a, b = np.nonzero(distance(own[i : i + PAIRWISE, None], own[None, i:]) <= reach)
            later = b > a
            found.append((rows[i + a[later]], rows[i + b[later]]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def close_links(prints: DataFrame, reach: int, sample: int = SAMPLE, shard: int = SHARD) -> DataFrame:
    """Links (a, b) that join the nodes of distinct fingerprints (fingerprint, node) at most ``reach`` bits apart.

    The tree is fitted on at most ``sample`` of them, and on a quarter at most;
    every fingerprint is dealt out and compared.
    """
    total = prints.count()
    if not total:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b"))
    one_in = max(4, -(-total // sample))
    drawn = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(one_in)) == 0).select("fingerprint").limit(sample).toPandas()
    drawn = np.sort(drawn["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    nodes = grow(drawn, reach, max(50, shard * len(drawn) / total))

    def dealt(batches):
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for at, rows in deal(own, nodes, reach):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), at, np.int32)), *(c.take(pa.array(rows)) for c in batch.columns)], names=["shard", "fingerprint", "node"])

    def linked(table: pa.Table) -> pa.Table:
        a, b = forest(len(table), *close_pairs(table["fingerprint"].to_numpy().view(np.uint64), reach))
        return pa.table({"a": table["node"].take(pa.array(a)), "b": table["node"].take(pa.array(b))})

    kind = prints.schema["node"].dataType.simpleString()
    return (
        prints.select("fingerprint", "node").mapInArrow(dealt, f"shard int, fingerprint long, node {kind}")
        .groupBy("shard").applyInArrow(linked, f"a {kind}, b {kind}")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, reach: int = 2) -> DataFrame:
    """Each document's fingerprint and the group it belongs to.

    Returns the id column, ``fingerprint`` (signed long) and ``component_id``:
    the smallest id reachable over fingerprints at most ``reach`` bits apart.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")))
    groups = connected_components(close_links(distinct, reach))
    distinct = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(distinct, "fingerprint").select(id_col, "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal digits and the smallest document of its group."""
    out = near_duplicates(read(spark, root, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
