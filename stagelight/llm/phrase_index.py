"""Benchmark passages in a corpus, found with a distributed positional inverted index.

The index holds, for blocks of documents, the positions of every word. A search
looks at windows of consecutive benchmark words. In each block it starts from
the positions of a window's rarest word and keeps those at which the lists of
the other words, shifted by their offsets, agree. It can also find the places
where all words of a window stand close together in any order.

Words are runs of digits, letters and non-ASCII characters, lower-cased in
ASCII. Null and empty texts have no words; as items they match nothing. An item
shorter than a window is one window. Repeated documents are searched each for
itself, repeated items count once. Empty tables give no matches.
"""

from __future__ import annotations

import sys
import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.llm.corpus import read
from stagelight.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])

WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
BLOCK_WORDS = 1_000_000
BLOCK_DOCS = 5_000
ITEM_CHARS = 4_000_000  # benchmark text searched for at once; more is searched in several passes
INDEX = "block string, ids array<{id}>, ends array<int>, words string, list_ends array<int>, positions array<int>"
FOUND = "id {id}, n_words int, spans array<struct<start:int,end:int>>, items array<string>, near array<string>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each block of documents: a unique id of the block, the documents' ids, where their words end, the block's
    distinct words (joined by spaces), and each word's positions in the block."""

    def block(ids: list, words: list[list[bytes]]) -> pa.RecordBatch:
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        ends = np.cumsum([len(w) for w in words], dtype=np.int32)
        at = np.fromiter((numbers[w] for own in words for w in own), np.int32, int(ends[-1]))
        lists = np.cumsum(np.bincount(at, minlength=len(numbers)), dtype=np.int32)
        one = lambda a: pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a)
        text = pa.array([b" ".join(numbers).decode()], pa.string())
        places = pa.array(np.argsort(at, kind="stable").astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex], pa.string()), one(pa.array(ids, kind)), one(pa.array(ends)), text, one(pa.array(lists, pa.int32())), one(places)],
            names=["block", "ids", "ends", "words", "list_ends", "positions"],
        )

    def indexed(batches):
        ids, words, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1)):
                ids.append(i.as_py())
                words.append(words_of(text.as_py()))
                size += len(words[-1])
                if size >= BLOCK_WORDS or len(ids) >= BLOCK_DOCS:
                    yield block(ids, words)
                    ids, words, size = [], [], 0
        if ids:
            yield block(ids, words)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(rows.schema["id"].dataType)
    return rows.mapInArrow(indexed, INDEX.format(id=rows.schema["id"].dataType.simpleString()))


class Windows:
    """Distinct windows of benchmark items, as numbers of their distinct words."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int):
        numbers: defaultdict = defaultdict()
        numbers.default_factory = numbers.__len__
        owners: dict[tuple, set] = {}
        for item, text in items:
            own = [numbers[w] for w in words_of(text)]
            for i in range(max(1, len(own) - length + 1)):
                if own:
                    owners.setdefault(tuple(own[i : i + length]), set()).add(item)
        self.words = [w.decode() for w in numbers]
        self.owners = [sorted(o - {None}) for o in owners.values()]
        self.sizes = np.array([len(w) for w in owners], np.int64)
        self.table = np.full((len(owners), length), -1, np.int64)
        for i, w in enumerate(owners):
            self.table[i, : len(w)] = w


class Postings:
    """One block of the index."""

    def __init__(self, row: dict):
        self.ids, self.ends = row["ids"], np.array(row["ends"], np.int64)
        self.numbers = {w: i for i, w in enumerate(row["words"].split(" "))} if row["words"] else {}
        self.list_ends = np.array(row["list_ends"], np.int64)
        self.counts = np.diff(self.list_ends, prepend=0)
        self.positions = np.array(row["positions"], np.int64)
        # All lists as one sorted array of (word, position), for looking up many places at once.
        self.keys = (np.repeat(np.arange(len(self.counts)), self.counts) << 32) + self.positions

    def holds(self, word: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Whether each word's list has the position."""
        at = np.searchsorted(self.keys, wanted := (word << 32) + position)
        return (position >= 0) & (self.keys[np.minimum(at, len(self.keys) - 1)] == wanted)

    def nearest(self, word: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The distance from each position to the closest one in the word's list."""
        at = np.searchsorted(self.keys, wanted := (word << 32) + position)
        sides = [np.abs(self.keys[np.clip(at - k, 0, len(self.keys) - 1)] - wanted) for k in (0, 1)]
        return np.minimum(*sides)  # another word's positions are 2**32 away

    def starts_from_rarest(self, windows: Windows):
        """(window, place of its rarest word), the windows' words by rarity, and their offsets."""
        local = np.fromiter((self.numbers.get(w, -1) for w in windows.words), np.int64, len(windows.words))
        table = np.where(windows.table >= 0, local[windows.table], -2)
        alive = np.nonzero((table != -1).all(axis=1))[0]
        table = table[alive]
        order = np.argsort(np.where(table >= 0, self.counts[table], np.iinfo(np.int64).max), axis=1, kind="stable")
        table = np.take_along_axis(table, order, axis=1)
        counts = self.counts[table[:, 0]]
        row = np.repeat(np.arange(len(alive)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = self.positions[(self.list_ends[table[:, 0]] - counts)[row] + within]
        return alive, row, place, table, order

    def search(self, windows: Windows, slop: int | None):
        """Exact places (window, start), and pairs (window, place) of words close together."""
        alive, row, place, table, order = self.starts_from_rarest(windows)
        size = windows.sizes[alive]
        doc = np.searchsorted(self.ends, place, "right")
        begin = np.concatenate([[0], self.ends])
        first = place - order[row, 0]
        inside = (first >= begin[doc]) & (first + size[row] <= begin[doc + 1])
        exact_row, exact = row[inside], first[inside]
        for k in range(1, table.shape[1]):
            word = table[exact_row, k]
            keep = (word < 0) | self.holds(word, exact + order[exact_row, k])
            exact_row, exact = exact_row[keep], exact[keep]
        near_row, near = row[:0], place[:0]
        if slop is not None:
            near_row, near = row, place
            for k in range(1, table.shape[1]):
                word = table[near_row, k]
                keep = (word < 0) | (self.nearest(np.maximum(word, 0), near) < size[near_row] + slop)
                near_row, near = near_row[keep], near[keep]
            close = [self.close(np.unique(table[r][table[r] >= 0]), p, int(size[r]) + slop) for r, p in zip(near_row, near)]
            near_row, near = near_row[np.array(close, bool)], near[np.array(close, bool)]
        return alive[exact_row], exact, alive[near_row], near

    def close(self, words: np.ndarray, place: int, reach: int) -> bool:
        """Whether one stretch of ``reach`` words of a document holds the place and all the words."""
        doc = np.searchsorted(self.ends, place, "right")
        low, high = max(place - reach + 1, self.ends[doc - 1] if doc else 0), min(place + reach, self.ends[doc])
        spots = []
        for w in words:
            own = self.positions[self.list_ends[w] - self.counts[w] : self.list_ends[w]]
            spots.append(own[np.searchsorted(own, low) : np.searchsorted(own, high)])
        for start in range(low, place + 1):
            stop = min(start + reach, high)
            if all(np.searchsorted(s, start) < np.searchsorted(s, stop) for s in spots):
                return True
        return False


def search(index: DataFrame, items: DataFrame, length: int = 10, slop: int | None = None, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every document of the index with what it shares with the benchmark items.

    Returns ``id``, ``n_words``, ``spans`` (word ranges of exact matches, the end
    exclusive), ``items`` (ids of items with an exact match, as
    sorted strings) and ``near`` (ids of items with a window whose words all
    stand within ``slop`` more words than the window has; empty without slop).
    Items are sent to the tasks in parts of bounded size, each a pass over the index.
    The index must be stored, so that its blocks keep their ids from pass to pass.
    """
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where("text is not null").distinct()
    passes = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    kind = index.schema["ids"].dataType.elementType.simpleString()
    found = None
    for i in range(passes):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i) if passes > 1 else rows
        shared = index.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])
        own = index.mapInArrow(lambda batches, shared=shared: searched(batches, Windows(shared.value, length), slop), FOUND.format(id=kind) + ", place string")
        found = own if found is None else found.union(own)
    if passes > 1:
        lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near")]
        found = found.groupBy("place").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), *lists)
    return found.select("id", "n_words", *(F.array_sort(F.array_distinct(c)).alias(c) for c in ("spans", "items", "near")))


def searched(batches, windows: Windows, slop: int | None):
    """Rows of FOUND, with the place of each document in the index."""
    for batch in batches:
        for row in batch.to_pylist():
            postings = Postings(row)
            n = len(postings.ids)
            spans, items, near = [[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)]
            if len(postings.keys) and len(windows.sizes):
                window, start, near_window, place = postings.search(windows, slop)
                for w, s, d in zip(window, start, np.searchsorted(postings.ends, start, "right")):
                    begin = postings.ends[d - 1] if d else 0
                    spans[d].append({"start": s - begin, "end": s - begin + windows.sizes[w]})
                    items[d].update(windows.owners[w])
                for w, d in zip(near_window, np.searchsorted(postings.ends, place, "right")):
                    near[d].update(windows.owners[w])
            kinds = [batch.schema.field("ids").type.value_type, pa.int32(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string()), pa.list_(pa.string()), pa.string()]
            columns = [postings.ids, np.diff(postings.ends, prepend=0), spans, map(list, items), map(list, near), (f"{row['block']}:{i}" for i in range(n))]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=["id", "n_words", "spans", "items", "near", "place"])


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", length: int = 10, slop: int | None = 2) -> DataFrame:
    """Every document with its exact and near benchmark passages; the index is stored before the search."""
    return search(materialize(build_index(docs, id_col)), items, length, slop).withColumnRenamed("id", id_col)


def decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside exact benchmark passages, and the items these come from."""
    found = benchmark_overlap(read(spark, root, "documents"), read(spark, root, "benchmark"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.size("near").cast("long").alias("n_near_items"),
    )
