"""Near-duplicate vectors by product quantisation.

Vectors are scaled to length one and dealt to coarse inverted lists. A list
holds each vector as codes: its difference from the list's centre, cut into
subspaces, with the nearest of 256 code words in each. A vector visits its own
list and every list in whose region a partner can be expected. There a table of
distances to all code words gives the distance to each coded vector; its known
coding error bounds how far off that can be. What remains is compared by exact
cosine in double precision, so no link is added. One can be lost where two
linked vectors differ far more in the direction between two list centres than
vectors of the table do: the lists visited cover four standard deviations of a
difference that is spread over the directions as the table's vectors are, and no
less than four of one in random direction. A visitor meets only the vectors of a
list that lie close enough to the border it came across.

Vectors of each length are compared among themselves. Those that are null or
zero, or hold null or non-finite components, link with nothing. Equal vectors are compared once.
Repeated rows count as copies. An empty table gives an empty result.
"""

from __future__ import annotations

import sys
from functools import reduce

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

SAMPLE = 10_000  # vectors that the index is fitted on, at most
PER_LIST = 500  # vectors aimed at in a coarse list
LISTS = 2_048  # coarse lists, at most
BLOCK = 4_000  # vectors of a list compared in one task
SUBSPACES, CODES = 8, 256
SPREAD = 4  # standard deviations of a partner's place that the lists visited cover
ACROSS = 1.25  # how much more of a difference than that two vectors on both sides of a border may span


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two arrays."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def centres(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means, begun from rows spread over the sample."""
    out = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        own = squared(rows, out).argmin(1)
        counts = np.bincount(own, minlength=len(out))
        sums = np.zeros_like(out)
        np.add.at(sums, own, rows)
        out[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return out


class Quantiser:
    """Coarse centres and code words for the differences from them."""

    def __init__(self, rows: np.ndarray, lists: int):
        self.coarse = centres(rows, lists)
        rest = rows - self.coarse[squared(rows, self.coarse).argmin(1)]
        self.cuts = [c for c in np.array_split(np.arange(rows.shape[1]), SUBSPACES) if len(c)]
        self.words = [centres(rest[:, c], CODES) for c in self.cuts]
        self.apart = np.sqrt(squared(self.coarse, self.coarse))
        self.margin = self.margins(rows)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """For each two centres, the part of a difference between partners that can lie along the line between them."""
        around = rows - rows.mean(0)
        values, axes = np.linalg.eigh(around.T @ around)
        values = np.maximum(values, 0)
        scaled = self.coarse @ (axes * np.sqrt(values / max(values.sum(), 1e-300)))
        along = np.sqrt(squared(scaled, scaled)) / np.maximum(self.apart, 1e-12)
        return np.minimum(1, SPREAD * np.maximum(along, 1 / np.sqrt(rows.shape[1])))

    def beyond(self, rows: np.ndarray, own: np.ndarray) -> np.ndarray:
        """How far each row lies from the plane halfway between its own centre and each other one."""
        d = squared(rows, self.coarse)
        with np.errstate(divide="ignore", invalid="ignore"):
            return (d - d[np.arange(len(rows)), own][:, None]) / (2 * self.apart[own])

    def lists(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's own list, and (row, list) for the later lists in which it can have partners.

        A partner in another list lies beyond the plane halfway between the two
        centres. Of a difference as long as ``reach``, at most the margin of the
        two centres is taken to lie towards that plane.
        """
        own = squared(rows, self.coarse).argmin(1)
        plane = self.beyond(rows, own)
        near = (plane <= reach * self.margin[own] + 1e-6) & (np.arange(len(self.coarse)) > own[:, None])
        return own, *np.nonzero(near)

    def encode(self, rows: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in a list, and how far each is from what its codes say."""
        rest = rows - self.coarse[at]
        codes = np.stack([squared(rest[:, c], w).argmin(1) for c, w in zip(self.cuts, self.words)], 1)
        off = sum(((rest[:, c] - w[codes[:, i]]) ** 2).sum(1) for i, (c, w) in enumerate(zip(self.cuts, self.words)))
        return codes, np.sqrt(off)

    def distances(self, queries: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Distances from queries to coded vectors of a list, by table lookup."""
        rest = queries - self.coarse[at]
        total = np.zeros((len(codes), len(queries))) + (rest * rest).sum(1)
        for i, (c, w) in enumerate(zip(self.cuts, self.words)):
            total += ((w * w).sum(1)[:, None] - 2 * w @ rest[:, c].T)[codes[:, i]]  # a row of the table for each coded vector
        return np.sqrt(np.maximum(total, 0)).T


def unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, without nulls, scaled to length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    largest = np.abs(rows).max(1, keepdims=True) if len(rows) else 1
    return rows / np.linalg.norm(rows / largest, axis=1, keepdims=True) / largest


def vector_links(vectors: DataFrame, least: float, sample: int = SAMPLE) -> DataFrame:
    """Links among distinct vectors (node, vector, copies).

    Returns (a, b, linked): with b null, ``linked`` counts vectors linked with
    a; the other rows are links that join what is connected.
    """
    total = vectors.count()
    kind = vectors.schema["node"].dataType.simpleString()
    schema = f"a {kind}, b {kind}, linked long"
    drawn = vectors.orderBy(F.xxhash64("node")).select("vector").limit(min(sample, max(1, total // 2))).toArrow()["vector"]
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    model = Quantiser(unit(drawn), int(np.clip(total // PER_LIST, 1, min(LISTS, len(drawn) // 8 + 1))))
    reach = float(np.sqrt(2 - 2 * least))
    shared = vectors.sparkSession.sparkContext.broadcast((model.coarse, model.cuts, model.words, model.apart, model.margin))

    def fitted() -> Quantiser:
        own = Quantiser.__new__(Quantiser)
        own.coarse, own.cuts, own.words, own.apart, own.margin = shared.value
        return own

    def dealt(batches):
        quantiser = fitted()
        for batch in batches:
            own, row, other = quantiser.lists(unit(batch.column("vector")), reach)
            row = np.concatenate([np.arange(len(own)), row])
            guest = np.arange(len(row)) >= len(own)
            rows = [c.take(pa.array(row)) for c in batch.columns]
            places = [pa.array(np.concatenate([own, other]), pa.int32()), pa.array(own[row], pa.int32()), pa.array(guest)]
            yield pa.RecordBatch.from_arrays([*rows, *places], names=["node", "vector", "copies", "list", "home", "guest"])

    placed = vectors.select("node", "vector", "copies").mapInArrow(dealt, f"node {kind}, vector array<float>, copies long, list int, home int, guest boolean")
    # A list with many vectors is cut into blocks; each pair of blocks is compared in a task of its own.
    placed = materialize(placed)
    blocks = {r["list"]: -(-r["count"] // BLOCK) for r in placed.where("not guest").groupBy("list").count().where(f"count > {BLOCK}").collect()}
    width = F.coalesce(F.create_map(*(F.lit(x) for kv in blocks.items() for x in kv))[F.col("list")], F.lit(1)) if blocks else F.lit(1)
    placed = placed.withColumn("width", width).withColumn("block", F.pmod(F.xxhash64("node"), F.col("width")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("other")
    placed = placed.select("*", other).select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def linked(key, table):
        at, low, high = (k.as_py() for k in key)
        quantiser, rows = fitted(), unit(table["vector"])
        guest, home, block, copies = (table[c].to_numpy() for c in ("guest", "home", "block", "copies"))
        hosts = np.nonzero(~guest)[0]
        codes, off = quantiser.encode(rows[hosts], at)
        border = quantiser.beyond(rows[hosts], np.full(len(hosts), at))
        counts, found = np.zeros(len(rows), np.int64), []
        for origin in np.unique(home):
            # Visitors from one list meet the hosts near its border; hosts meet later hosts.
            asks_all, meets = np.nonzero(home == origin)[0], np.arange(len(hosts))
            room = reach * min(1, ACROSS * quantiser.margin[at, origin]) + 1e-6
            if origin != at:
                across = quantiser.beyond(rows[asks_all], np.full(len(asks_all), origin))[:, at]
                meets = np.nonzero(border[:, origin] + across.min() <= room)[0]
            for i in range(0, len(asks_all) if len(meets) else 0, 256):
                asks = asks_all[i : i + 256]
                near = quantiser.distances(rows[asks], at, codes[meets]) <= reach + off[meets] + 1e-6
                near &= across[i : i + 256, None] + border[meets, origin] <= room if origin != at else asks[:, None] < hosts[meets]
                if low != high:  # between two blocks only across
                    near &= block[asks][:, None] != block[hosts[meets]]
                a, b = np.nonzero(near)
                a, b = asks[a], hosts[meets[b]]
                for j in range(0, len(a), 100_000):
                    own, theirs = a[j : j + 100_000], b[j : j + 100_000]
                    close = np.einsum("ij,ij->i", rows[own], rows[theirs]) >= least
                    own, theirs = own[close], theirs[close]
                    np.add.at(counts, own, copies[theirs])
                    np.add.at(counts, theirs, copies[own])
                    found.append(np.stack(forest(len(rows), own, theirs)))
        a, b = forest(len(rows), *np.concatenate([np.empty((2, 0), np.int64), *found], 1))
        (some,) = np.nonzero(counts)
        node = table["node"].combine_chunks()
        ends = pa.concat_arrays([pa.nulls(len(some), node.type), node.take(pa.array(b))])
        return pa.table({"a": node.take(pa.array(np.concatenate([some, a]))), "b": ends, "linked": np.concatenate([counts[some], np.zeros(len(a), np.int64)])})

    return placed.groupBy("list", "low", "high").applyInArrow(linked, schema)


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95) -> DataFrame:
    """Each vector's number of direct links and its group.

    Returns the id column, ``n_links`` and ``component_id``: the smallest id
    reachable over links with a cosine of ``least`` or more.
    """
    finite = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = finite & F.exists(F.col("v"), lambda x: x != 0)
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("v"))
    rows = rows.select("id", F.when(sound, F.col("v")).alias("vector"))
    distinct = materialize(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))
    sizes = sorted(r["size"] for r in distinct.select(F.size("vector").alias("size")).distinct().collect())
    links = materialize(reduce(DataFrame.union, [vector_links(distinct.where(F.size("vector") == n), least) for n in sizes or [0]]))
    groups = connected_components(links.where("b is not null").select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("linked").alias("linked"))
    known = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    out = rows.join(known, "vector", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per vector: its links, its group and whether it is the one to keep."""
    out = near_duplicate_vectors(read(spark, root, "embeddings"))
    return out.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
