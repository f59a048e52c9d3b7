"""N-gram language model of a corpus, and the log-probability it gives to every document.

The model counts the n-grams of all training documents. An n-gram seen c times
after a context h has the probability (c + m * p) / (c(h) + m). Here p is its
probability after the context without its first word, and m = ``SPREAD`` *
sqrt(c(h)) follows the number of different words that tend to come after h.
Single words have (c + 1) / (N + V + 1), for N tokens and V different ones,
which leaves room for one unknown word. All probabilities after a context sum to 1.

The same model is an automaton. States are the contexts seen in training. A word
with an arc leads on to the state of the longest context that now ends the text.
A word without one takes the failure arc first, to the state without the
first word, at a price. A document is scored in one walk from left to right.

The model can be far larger than the memory of a task. So documents are packed
into blocks, and each block asks only for the counts of the n-grams it
holds. Requests meet by ranges of n-gram hashes, where the counts of all blocks
are added up and sent back. A block then builds the part of the automaton that
its own documents visit.

Texts are lower-cased in ASCII and split at white space; each ends with an end
token. Null and empty texts have the end token only. Repeated rows count, and
are scored, each for itself. Rows whose ``train`` is null are not learned from.
An empty table gives an empty result; without training documents every
token is unknown.
"""

from __future__ import annotations

import sys
import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.llm.corpus import read
from stagelight.session import materialize, ship_by_value

ship_by_value(sys.modules[__name__])

BLOCK_TOKENS = 2_000_000
RANGE_GRAMS = 4_000_000  # n-grams, of all blocks together, added up in one group
SPREAD = 2.0
END = b"\n"  # no word holds a line end
TRAINED, SINGLE = np.uint64(1), np.uint64(2)  # the lowest bits of a hash: seen in training, a single word
BLOCK = "block string, ids array<{id}>, trained array<boolean>, ends array<int>, n_tokens long, n_trained long, tokens binary, vocabulary binary"
SCORES = "id {id}, trained boolean, n_tokens long, n_known long, base_score double, score double"


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones."""
    size = numbers.dtype.itemsize
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, size).T.tobytes()
    return len(numbers).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], n * size, "zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, n).T).view(kind).ravel()


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs of hashes."""
    z = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(31)))
    z ^= z >> np.uint64(29)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    return z ^ (z >> np.uint64(32))


def numbering() -> defaultdict:
    """Gives each new key the next number."""
    numbers: defaultdict = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def build_blocks(docs: DataFrame) -> DataFrame:
    """Documents (id, text, trained) packed into rows of BLOCK."""
    from pyspark.sql.pandas.types import to_arrow_type

    kind = to_arrow_type(docs.schema["id"].dataType)

    def block(ids: list, trained: list, sizes: list, tokens: list, numbers: dict) -> pa.RecordBatch:
        import xxhash

        lists = [pa.array([ids], pa.list_(kind)), pa.array([trained], pa.list_(pa.bool_())), pa.array([np.cumsum(sizes)], pa.list_(pa.int32()))]
        learned = sum(n for n, t in zip(sizes, trained) if t)
        vocabulary = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in numbers), np.uint64, len(numbers))
        data = [pa.array([pack(a)], pa.binary()) for a in (np.concatenate(tokens), vocabulary)]
        return pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), *lists, pa.array([sum(sizes)], pa.int64()), pa.array([learned], pa.int64()), *data],
            names=["block", "ids", "trained", "ends", "n_tokens", "n_trained", "tokens", "vocabulary"],
        )

    def packed(batches):
        ids, trained, sizes, tokens, numbers, total = [], [], [], [], numbering(), 0
        for batch in batches:
            for i, text, t in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)):
                words = text.as_py().lower().split()
                words.append(END)
                ids.append(i.as_py())
                trained.append(t.as_py())
                sizes.append(len(words))
                tokens.append(np.fromiter((numbers[w] for w in words), np.int32, len(words)))
                total += len(words)
                if total >= BLOCK_TOKENS:
                    yield block(ids, trained, sizes, tokens, numbers)
                    ids, trained, sizes, tokens, numbers, total = [], [], [], [], numbering(), 0
        if ids:
            yield block(ids, trained, sizes, tokens, numbers)

    return docs.mapInArrow(packed, BLOCK.format(id=docs.schema["id"].dataType.simpleString()))


class Grams:
    """The n-grams of one block, up to a length."""

    def __init__(self, row: dict, order: int):
        self.ends = np.array(row["ends"], np.int64)
        sizes = np.diff(self.ends, prepend=0)
        self.place = np.arange(self.ends[-1]) - np.repeat(self.ends - sizes, sizes)
        words = unpack(row["vocabulary"], np.uint64)[unpack(row["tokens"], np.int32)]
        learned = np.repeat(np.array(row["trained"], bool), sizes).astype(np.uint64)
        keys, grams = [(words & ~(SINGLE | TRAINED)) | SINGLE | learned], words
        for n in range(1, order):
            grams = np.concatenate([grams[:1], mixed(grams[:-1], words[1:])])
            keys.append(((grams & ~(SINGLE | TRAINED)) | learned)[self.place >= n])
        self.cuts = np.cumsum([len(k) for k in keys])[:-1]
        self.keys = np.concatenate(keys)

    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """The different n-grams, sorted, and how often each occurs in this block's training documents."""
        keys = np.sort(self.keys)
        first = np.flatnonzero(np.concatenate([[True], (keys[1:] ^ keys[:-1]) > TRAINED]))
        return keys[first] & ~TRAINED, np.add.reduceat(keys & TRAINED, first).astype(np.uint32)

    def spread(self, counts: np.ndarray) -> list[np.ndarray]:
        """For each length, the count of the n-gram that ends at each token; 0 where the text is too short."""
        order = np.argsort(self.keys)
        keys = self.keys[order]
        found = np.empty(len(keys), np.int64)
        found[order] = counts[np.cumsum(np.concatenate([[False], (keys[1:] ^ keys[:-1]) > TRAINED]))]
        out = []
        for n, own in enumerate(np.split(found, self.cuts)):
            out.append(np.zeros(len(self.place), np.int64))
            out[-1][self.place >= n] = own
        return out


def requests(blocks: DataFrame, order: int, ranges: int) -> DataFrame:
    """Each block's n-grams with its own counts, in rows by range of hashes."""

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                grams, counts = Grams(row, order).counted()
                at = ((grams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
                cuts = np.searchsorted(at, np.arange(1, ranges, dtype=np.uint64))
                for i, (own, seen) in enumerate(zip(np.split(grams, cuts), np.split(counts, cuts))):
                    if len(own):
                        gaps = pack(np.diff(own, prepend=np.uint64(0)))
                        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([row["block"]]), pa.array([gaps], pa.binary()), pa.array([pack(seen)], pa.binary())], names=["part", "block", "grams", "counts"])

    return blocks.mapInArrow(ask, "part int, block string, grams binary, counts binary")


def add_up(table: pa.Table) -> pa.Table:
    """Answers to all requests for one range: the counts of all blocks together.

    ``known`` is the number of different training words in the range, on one of the rows.
    """
    grams = [np.cumsum(unpack(g.as_py(), np.uint64), dtype=np.uint64) for g in table["grams"]]
    counts = np.concatenate([unpack(c.as_py(), np.uint32) for c in table["counts"]])
    keys = np.concatenate(grams)
    order = np.argsort(keys, kind="stable")  # merges the sorted lists
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sums = np.add.reduceat(counts[order].astype(np.int64), first)
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(sums, np.diff(first, append=len(keys)))
    answers = [pack(t) for t in np.split(totals, np.cumsum([len(g) for g in grams])[:-1])]
    known = [int(((keys[first] & SINGLE > 0) & (sums > 0)).sum())] + [0] * (len(grams) - 1)
    return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array(answers, pa.binary()), "known": pa.array(known, pa.int64())})


def walk(arcs: list, leave: list, ends: np.ndarray) -> list[float]:
    """The log-probability of each document.

    ``arcs[k]`` holds, for each token, the weight of its arc from the state of the k
    tokens before it (nan if there is none). ``leave[k]`` is the price of the failure arc
    from that state.
    """
    scores, begin, top = [], 0, len(arcs) - 1
    for end in ends.tolist():
        state, score = 0, 0.0
        for i in range(begin, end, 1 << 16):  # lists of bounded length, however long the text
            part = slice(i, min(end, i + (1 << 16)))
            for arc, price in zip(zip(*(a[part].tolist() for a in arcs)), zip(*(p[part].tolist() for p in leave))):
                while arc[state] != arc[state]:
                    score += price[state]
                    state -= 1
                score += arc[state]
                state = min(state + 1, top)
        scores.append(score)
        begin = end
    return scores


def score_documents(docs: DataFrame, train: Column, order: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its log10 probability after a model of the documents for which ``train`` holds.

    Returns the id, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (by counts of single words), ``score`` and ``train_tokens``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(train, F.lit(False)).alias("trained"))
    blocks = materialize(build_blocks(rows))
    n_tokens, n_trained = (n or 0 for n in blocks.agg(F.sum("n_tokens"), F.sum("n_trained")).first())
    asked = requests(blocks, order, 1 + n_tokens * order // RANGE_GRAMS)
    answers = materialize(asked.groupBy("part").applyInArrow(add_up, "block string, part int, totals binary, known long"))
    size = n_trained + (answers.agg(F.sum("known")).first()[0] or 0) + 1
    kind = blocks.schema["ids"].dataType.elementType.simpleString()

    def score(batches):
        for batch in batches:
            for row in batch.to_pylist():
                grams = Grams(row, order)
                counts = grams.spread(np.concatenate([unpack(a["totals"], np.int64) for a in row["answers"]]))
                p = (counts[0] + 1) / size
                base, arcs, leave = np.log10(p), [np.log10(p)], [np.zeros(len(p))]
                for context, seen in zip(counts, counts[1:]):
                    before = np.concatenate([[0], context[:-1]])
                    spare = SPREAD * np.sqrt(before)
                    with np.errstate(divide="ignore", invalid="ignore"):
                        p = np.where(seen > 0, (seen + spare * p) / (before + spare), p)
                        arcs.append(np.where(seen > 0, np.log10(p), np.nan))
                        leave.append(np.where(before > 0, np.log10(spare / (before + spare)), 0.0))
                begin = np.concatenate([[0], grams.ends[:-1]])
                columns = [np.diff(grams.ends, prepend=0), np.add.reduceat((counts[0] > 0).astype(np.int64), begin), np.add.reduceat(base, begin), walk(arcs, leave, grams.ends)]
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
                own = [pa.array(row["ids"], batch.schema.field("ids").type.value_type), pa.array(row["trained"], pa.bool_())]
                yield pa.RecordBatch.from_arrays(own + [pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "trained", "n_tokens", "n_known", "base_score", "score"])

    lists = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("answers"))
    found = blocks.join(lists, "block").mapInArrow(score, SCORES.format(id=kind))
    return found.withColumnRenamed("id", id_col).withColumn("train_tokens", F.lit(n_trained).cast("long"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; one in seven is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = score_documents(read(spark, root, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
