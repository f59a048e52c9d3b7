"""Removal of passages that repeat earlier text, by seed and extend.

A passage repeats if at least ``length`` consecutive words of it also start
earlier: in a document with a smaller id, or earlier in the same one.

Seeds: every window of ``length`` words names the least of its word groups'
hashes, so equal windows name equal seeds. Neighbouring windows that name one
seed form its reach, the furthest that a match around it extends both ways.
Seeds of the corpus are joined on their hash. Where the whole reach has been
seen earlier, the match is maximal and all its windows repeat. Where reaches of
one seed differ, the match ends somewhere inside, and its windows are compared
one by one. Rows grow with the words that repeat, never with pairs of copies,
and copies within a batch are settled before the shuffle, so that a passage in
a third of all documents does not gather in one task.

Null and empty texts have no words. Rows that repeat a whole document, id
included, count as one document and are all returned. Different texts under one
id are documents of their own, in the order of a hash (``twin``). Documents without an id
are returned whole and not compared. An empty table gives an empty result.
"""

from __future__ import annotations

import sys
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagelight.llm.corpus import read
from stagelight.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])

LENGTH, SEED = 20, 6
KEY = ("id", "twin")
PART = 500  # documents handled at once
COVERED, CHECK, OPEN, SHARED = 1, 2, 0, 3
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that they have inverses modulo 2**64


class Words:
    """The words of some texts in one row, as hashes, with sums that give the hash of any stretch."""

    def __init__(self, texts: list[str | None]):
        from xxhash import xxh64_intdigest

        self.texts = [t.encode().split() if t else [] for t in texts]
        self.ends = np.cumsum([len(t) for t in self.texts])
        self.begins = np.concatenate([[0], self.ends[:-1]])
        n = int(self.ends[-1]) if len(self.ends) else 0
        hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(self.texts)), np.uint64, n)
        self.sums, self.back = [], []
        for base in BASES:
            powers = np.cumprod(np.full(n + 1, base, np.uint64)) * np.uint64(pow(base, -1, 2**64))
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:n])]))
            self.back.append(np.cumprod(np.full(n + 1, pow(base, -1, 2**64), np.uint64)) * np.uint64(base))

    def hash(self, start: np.ndarray, stop: np.ndarray, which: int = 0) -> np.ndarray:
        """One number for each stretch of words, equal for equal stretches."""
        sums = self.sums[which]
        out = (sums[stop] - sums[start]) * self.back[which][start]
        out ^= out >> np.uint64(32)
        return (out * np.uint64(BASES[1])).view(np.int64)

    def starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The starts of all windows within one text, and the text of each."""
        counts = np.maximum(self.ends - self.begins - length + 1, 0)
        doc = np.repeat(np.arange(len(counts)), counts)
        return np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + self.begins[doc], doc


def owners(part: pa.RecordBatch) -> np.ndarray:
    """A number for each row, in the order of id and twin, equal for rows that are one document."""
    ids = np.unique(part.column("id").to_numpy(zero_copy_only=False), return_inverse=True)[1]
    return np.unique(ids * 2**32 + part.column("twin").to_numpy(), return_inverse=True)[1]


def first_of(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of rows by keys, and where in that order the first key and all keys but the last begin anew."""
    order = np.lexsort(keys[::-1])
    new = [np.concatenate([[True], np.diff(k[order]) != 0])[: len(order)] for k in keys[:-1]]
    return order, new[0], np.logical_or.reduce(new)


def seeds(words: Words, owner: np.ndarray, length: int, seed: int) -> dict[str, np.ndarray]:
    """A row for each seed: its hash, that of its reach, and its windows (text, first start, how many).

    ``owner`` is equal for rows that are one document.
    """
    start, doc = words.starts(length)
    if not len(start):
        return {}
    at = np.arange(int(words.ends[-1]) - seed + 1)
    groups = words.hash(at, at + seed)
    least = start + np.lib.stride_tricks.sliding_window_view(groups, length - seed + 1)[start].argmin(axis=1)
    new = np.nonzero(np.concatenate([[True], (np.diff(least) != 0) | (np.diff(doc) != 0)]))[0]
    size = np.diff(np.append(new, len(start)))
    start, doc = start[new], doc[new]
    key, reach = groups[least[new]], words.hash(start, start + size + length - 1)
    # Settle what this batch shows already: later copies of a reach, and seeds with more than one reach.
    order, new_key, new_reach = first_of(key, reach, np.arange(len(key)))
    state = np.full(len(key), OPEN)
    number = np.cumsum(new_key) - 1
    several = (np.bincount(number, new_reach) > 1)[number]
    state[order] = np.where(~new_reach, COVERED, np.where(several, np.where(new_key, SHARED, CHECK), OPEN))
    same = np.zeros(len(key), bool)  # copies with the id and place of the first are that document itself
    lead = np.maximum.accumulate(np.where(new_reach, np.arange(len(order)), 0))
    same[order] = (owner[doc[order]] == owner[doc[order[lead]]]) & ((start - words.begins[doc])[order] == (start - words.begins[doc])[order[lead]])
    state[same & (state == COVERED)] = OPEN
    return {"key": key, "reach": reach, "doc": doc, "start": start - words.begins[doc], "size": size, "state": state}


def find_seeds(rows: DataFrame, length: int, seed: int) -> DataFrame:
    """(id, twin, marks): per document the windows known to repeat, and those to compare one by one."""
    kind = rows.schema["id"].dataType.simpleString()

    def found(batches):
        for batch in batches:
            for part in (batch.slice(i, PART) for i in range(0, batch.num_rows, PART)):
                part = part.sort_by([("id", "ascending"), ("twin", "ascending")])
                own = seeds(Words(part.column("text").to_pylist()), owners(part), length, seed)
                if own:
                    settled = (own["state"] == COVERED) | (own["state"] == CHECK)
                    # Settled rows need no partner: spread them evenly.
                    own["key"] = np.where(settled, own["reach"] ^ (own["start"] * 7919 + own["doc"]), own["key"])
                    doc = pa.array(own.pop("doc"))
                    columns = [*(part.column(c).take(doc) for c in KEY), *(pa.array(v, k) for v, k in zip(own.values(), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())))]
                    yield pa.RecordBatch.from_arrays(columns, names=[*KEY, *own])

    kept = rows.where("id is not null").mapInArrow(found, f"id {kind}, twin int, key long, reach long, start int, size int, state int")
    settled = F.col("state").isin(COVERED, CHECK)
    by_key = Window.partitionBy("key")
    shared = (F.max("state").over(by_key) == SHARED) | (F.min("reach").over(by_key) < F.max("reach").over(by_key))
    earlier = F.rank().over(Window.partitionBy("key", "reach").orderBy(*KEY, "start")) > 1
    state = F.when(settled, F.col("state")).when(earlier, COVERED).when(shared, CHECK)
    marks = kept.select(*KEY, "start", "size", state.alias("state")).where("state is not null")
    return marks.groupBy(*KEY).agg(F.collect_list(F.struct("start", "size", "state")).alias("marks"))


def windows_of(marks, state: int) -> np.ndarray:
    own = [(m["start"], m["size"]) for m in marks or () if m["state"] == state]
    return np.unique(np.concatenate([np.arange(a, a + n) for a, n in own])) if own else np.empty(0, np.int64)


def compare_windows(joined: DataFrame, length: int) -> DataFrame:
    """(id, twin, repeats): starts of windows found earlier, among those to compare one by one."""
    kind = joined.schema["id"].dataType.simpleString()

    def hashed(batches):
        for batch in batches:
            for part in (batch.slice(i, PART) for i in range(0, batch.num_rows, PART)):
                starts = [windows_of(m, CHECK) for m in part.column("marks").to_pylist()]
                use = np.nonzero([len(s) > 0 for s in starts])[0]
                part = part.take(pa.array(use))
                if not len(use):
                    continue
                words = Words(part.column("text").to_pylist())
                doc = np.repeat(np.arange(len(use)), [len(starts[i]) for i in use])
                start = np.concatenate([starts[i] for i in use])
                at = start + words.begins[doc]
                key, other = words.hash(at, at + length), words.hash(at, at + length, 1)
                rank = owners(part)[doc]
                order, _, new = first_of(key, other, rank * 2**32 + start)
                lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
                seen = np.zeros(len(key), bool)
                seen[order] = (rank[order] != rank[lead]) | (start[order] != start[lead])
                key = np.where(seen, key ^ (start * 7919 + rank), key)
                ids = [part.column(c).take(pa.array(doc)) for c in KEY]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(key), pa.array(other), pa.array(start, pa.int32()), pa.array(seen)], names=[*KEY, "key", "other", "start", "seen"])

    rows = joined.select(*KEY, "text", "marks").mapInArrow(hashed, f"id {kind}, twin int, key long, other long, start int, seen boolean")
    earlier = F.rank().over(Window.partitionBy("key", "other").orderBy(*KEY, "start")) > 1
    rows = rows.select(*KEY, "start", (F.col("seen") | earlier).alias("seen")).where("seen")
    return rows.groupBy(*KEY).agg(F.collect_list("start").alias("repeats"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Every document without the words that repeat earlier text.

    Returns the id column, ``n_words``, ``n_removed`` and ``kept``: the words
    left, joined by one space. Words are runs of anything but ASCII white space.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("twin"), F.col(text_col).alias("text"))
    marks = materialize(find_seeds(rows, length, seed))
    joined = rows.join(marks, list(KEY), "left")

    def kept(batches):
        for batch in batches:
            for part in (batch.slice(i, PART) for i in range(0, batch.num_rows, PART)):
                counts, removed, texts = [], [], []
                for text, own, more in zip(*(part.column(c).to_pylist() for c in ("text", "marks", "repeats"))):
                    words = text.encode().split() if text else []
                    gone = np.zeros(len(words) + 1, np.int64)
                    for start in (windows_of(own, COVERED), np.unique(np.array(more or (), np.int64))):
                        np.add.at(gone, start, 1)
                        np.add.at(gone, start + length, -1)
                    gone = np.cumsum(gone)[:-1] > 0
                    counts.append(len(words))
                    removed.append(int(gone.sum()))
                    texts.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words).decode())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], names=["id", "n_words", "n_removed", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    whole = joined.join(compare_windows(joined, length), list(KEY), "left")
    return whole.select("id", "text", "marks", "repeats").mapInArrow(kept, f"id {kind}, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier passage of 20 words or more, and a digest of the rest."""
    out = remove_repeats(read(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
