"""Encoding and decoding with a merge-type sentencepiece vocabulary.

A text is cut into stretches that no vocabulary piece can span. Each distinct
stretch is encoded once in a task: an agenda holds its adjacent symbol pairs, best score
first and leftmost among equals, and the top pair is merged until none is left.
Every newly encoded stretch is checked against the sentencepiece library,
one call per Arrow batch part. Stretches are independent of each other, so the
ids of a text are those of its stretches in order.

Null texts count as empty: they get the end id alone and decode to an empty
text. Repeated rows are encoded each for itself; an empty table gives an empty
result. Columns other than the id and the text are not read.
"""

from __future__ import annotations

import codecs
import re
import sys
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.llm.corpus import read
from stagelight.session import ship_by_value

ship_by_value(sys.modules[__name__])

SPACE = "▁"
# From fine to coarse. The finest one that cuts no vocabulary piece is used.
# Raised digits count as letters in a regular expression; pieces join them with what follows.
LETTERS, OTHERS = r"[^\W\d_¹²³]", rf"(?:[\d_¹²³]|[^\w{SPACE}])"
STRETCHES = (
    rf"{SPACE}*{LETTERS}+|{SPACE}*{OTHERS}+|{SPACE}+",
    rf"{SPACE}*{OTHERS}*{LETTERS}+|{SPACE}*{OTHERS}+|{SPACE}+",
    rf"{SPACE}*[^{SPACE}]+|{SPACE}+",
    r".+",
)
WORDS = re.compile(rf"{SPACE}+[^{SPACE}]*")
SHORT, NEVER = 48, float("inf")
CACHED = 400_000


class PieceCodec:
    """Encoder and decoder for one model file, given as its bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        if any(sp.is_unused(i) for i in ids):
            raise ValueError("vocabularies with unused pieces are not supported")
        text = [sp.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self.ids = {text[i]: i for i in plain}
        self.cost = {text[i]: -sp.get_score(i) for i in plain}
        self.bytes = {int(text[i][1:-1], 16): i for i in ids if sp.is_byte(i)}
        self.unknown, self.end = sp.unk_id(), sp.eos_id()
        self.surface = [text[i].replace(SPACE, " ").encode() for i in ids]
        for i in ids:
            if sp.is_control(i):
                self.surface[i] = b""
            elif sp.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        patterns = [re.compile(p, re.DOTALL) for p in STRETCHES]
        self.stretches = next(p for p in patterns if all(p.match(t)[0] == t for t in self.ids))
        self.by_word = all(WORDS.match(SPACE + t.lstrip(SPACE))[0] == SPACE + t.lstrip(SPACE) for t in self.ids)
        self.surface = Lists(np.uint8, self.surface)
        self.forget()
        codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))

    def merge(self, stretch: str) -> tuple[int, ...]:
        """The ids of one stretch, by merging its best-scored adjacent pair again and again."""
        symbols = self.merge_short(stretch) if len(stretch) <= SHORT else self.merge_long(stretch)
        try:
            return tuple([self.ids[s] for s in symbols])
        except KeyError:  # characters without a piece: their bytes, or the unknown id
            spelled = lambda s: [self.bytes[b] for b in s.encode()] if self.bytes else [self.unknown]
            return tuple(chain.from_iterable([self.ids[s]] if s in self.ids else spelled(s) for s in symbols))

    def merge_short(self, stretch: str) -> list[str]:
        """The agenda is a plain list beside the symbols: costs[i] is that of joining symbols i and i + 1."""
        cost, symbols = self.cost.get, list(stretch)
        costs = [cost(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while costs and (best := min(costs)) < NEVER:
            i = costs.index(best)
            joined = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del costs[i]
            if i:
                costs[i - 1] = cost(symbols[i - 1] + joined, NEVER)
            if i < len(costs):
                costs[i] = cost(joined + symbols[i + 1], NEVER)
        return symbols

    def merge_long(self, stretch: str) -> list[str]:
        """The agenda is a heap, and merged symbols are unlinked, so that length costs little."""
        cost, symbols = self.cost.get, list(stretch)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(c, i, i + 1, 2) for i in range(n - 1) if (c := cost(symbols[i] + symbols[i + 1], NEVER)) < NEVER]
        heapify(agenda)
        while agenda:
            _, i, j, size = heappop(agenda)
            if not symbols[i] or not symbols[j] or len(symbols[i]) + len(symbols[j]) != size:
                continue  # one side has been merged otherwise since
            symbols[i] += symbols[j]
            symbols[j] = ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (c := cost(symbols[a] + symbols[b], NEVER)) < NEVER:
                    heappush(agenda, (c, a, b, len(symbols[a]) + len(symbols[b])))
        return [s for s in symbols if s]

    def checked(self, new: list[str]) -> list[tuple[int, ...]]:
        """The ids of distinct stretches, each compared with the library's own."""
        found = [self.merge(s) for s in new]
        # The library puts one space before a text. A stretch that has none is
        # encoded behind a line feed, which no piece joins with what follows.
        lead = self.library.encode("\n")
        opens = [s[0] == SPACE and len(s) > 1 for s in new]
        own = [s[1:] if first else "\n" + s for s, first in zip(new, opens)]
        for s, first, ids, theirs in zip(new, opens, found, self.library.encode(own, num_threads=1)):
            if list(ids) != (theirs if first else theirs[len(lead):]):
                raise ValueError(f"the library encodes {s[:80]!r} otherwise")
        return found

    def learn(self) -> None:
        """Encode the words met for the first time, by way of their distinct stretches."""
        cut = [self.stretches.findall(SPACE + w) for w in self.words.fresh]
        new = [s for s in dict.fromkeys(chain.from_iterable(cut)) if s not in self.known]
        self.known.update(zip(new, self.checked(new)))
        get = self.known.__getitem__
        self.lists.extend([tuple(chain.from_iterable(map(get, c))) for c in cut])
        self.words.fresh.clear()

    def split(self, text: str) -> list[str]:
        """Words that each stand for themselves behind one space mark."""
        if SPACE in text or text[:1] == " " or "  " in text or not self.by_word:
            text = SPACE + text.replace(" ", SPACE)
            return [w[1:] for w in WORDS.findall(text)] if self.by_word else [text[1:]]
        return text.split(" ")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some whole texts, each text closed by the end id, and where each text's ids end."""
        if len(self.words) > CACHED or len(self.known) > CACHED:
            self.forget()
        cut = [self.split(t) if t else [] for t in texts]
        at = np.fromiter(map(self.words.__getitem__, chain.from_iterable(cut)), np.int64)
        self.learn()
        ids, ends = self.lists.gather(at)
        ends = np.concatenate([[0], ends])[np.cumsum([len(c) for c in cut], dtype=np.int64)]
        return np.insert(ids, ends, self.end).astype(np.int32), ends + np.arange(1, len(texts) + 1)

    def forget(self) -> None:
        self.known: dict[str, tuple[int, ...]] = {}
        self.words, self.lists = Numbered(), Lists(np.int32)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The texts of some lists of ids, without the space that encoding puts first."""
        data, at = self.surface.gather(ids)
        starts = np.concatenate([[0], ends])
        at = np.concatenate([[0], at])[starts]
        begins = np.concatenate([ids, [self.unknown]])[starts[:-1]]
        first = at[:-1][(at[1:] > at[:-1]) & (begins != self.unknown)]
        first = first[data[first] == 32]
        data = np.delete(data, first).tobytes()
        at = at - np.searchsorted(first, at)
        return pa.array([data[i:j].decode("utf-8", "each-byte") for i, j in zip(at[:-1], at[1:])], pa.string())


class Numbered(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self):
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        i = self[word] = len(self)
        self.fresh.append(word)
        return i


class Lists:
    """Many short lists in one array, read by their numbers."""

    def __init__(self, dtype, lists=()):
        self.flat, self.starts, self.sizes = np.empty(0, dtype), np.empty(0, np.int64), np.empty(0, np.int64)
        self.extend(lists)

    def extend(self, lists) -> None:
        sizes = np.fromiter(map(len, lists), np.int64)
        new = np.fromiter(chain.from_iterable(lists), self.flat.dtype, int(sizes.sum()))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, new])

    def gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists of these numbers, one after another, and where each ends."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(sizes.sum())], ends


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, with an end id only, and the text decoded from them.

    Returns the id column, ``ids`` (array of int) and ``decoded`` (string), a
    row for each row of ``docs``. The model file is read where this is called.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encoded(batches):
        codec = PieceCodec(model.value)
        for batch in batches:
            for part in parts(batch):
                ids, ends = codec.encode(part.column(1).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, codec.decode(ids, ends)], names=["id", "ids", "decoded"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def parts(batch: pa.RecordBatch, rows: int = 500):
    """Slices of a batch, so that what is made from it stays small."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def piece_digests(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Per document: the number of its token ids and digests of the ids and of the text decoded from them.

    The model is ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR
    unless a path is given.
    """
    import os

    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = encode_documents(read(spark, root, "documents"), path)
    return out.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
