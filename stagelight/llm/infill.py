"""Fill-in-the-middle training texts.

A document is cut twice between units (lines, sentences or words) and its parts
are put in another order, with a mark before each, so that a model learns to
write the middle from what stands around it.

The cuts are found with a wavelet matrix over classes of characters. It answers
how many characters of a class stand before a position. Sums of such ranks over
the classes that end a unit number the units, and bisection on them finds where
the k-th unit ends, for all documents of a batch at once.

Null texts count as empty. Empty texts, and texts that hold a mark already, stay
as they are ("plain"), so every text can be restored exactly. The draws depend on
the seed and the id alone: repeated rows come out alike, and null ids share
one draw. An empty table gives an empty result.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.llm.corpus import read
from stagelight.session import ship_by_value

ship_by_value(sys.modules[__name__])

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
OTHER, BLANK, STOP, NEWLINE = range(4)
CLASSES = np.zeros(256, np.uint8)
CLASSES[[9, 11, 12, 13, 32]] = BLANK
CLASSES[[ord(c) for c in ".!?"]] = STOP
CLASSES[10] = NEWLINE
UNIT_ENDS = {"line": (NEWLINE,), "sentence": (STOP, NEWLINE), "word": (BLANK, NEWLINE)}


class WaveletMatrix:
    """Ranks in a sequence of small numbers, stored as one row of bits for each binary digit.

    Each row sorts the sequence by the digit before the next one is stored,
    zeros first, so a number's rank follows from one bit count a row.
    """

    def __init__(self, values: np.ndarray, digits: int = 2):
        self.size, self.rows = len(values), []
        for digit in reversed(range(digits)):
            bits = (values >> digit) & 1
            packed = np.zeros(len(values) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: (len(values) + 7) // 8] = np.packbits(bits, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            ones = bits.astype(bool)
            self.rows.append((digit, packed, before, len(values) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, end: np.ndarray) -> np.ndarray:
        """How often the value stands before each of the positions."""
        begin = np.zeros_like(end)
        for digit, packed, before, zeros in self.rows:
            low, high = (before[at >> 6] + np.bitwise_count(packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))) for at in (begin, end))
            begin, end = (low + zeros, high + zeros) if value >> digit & 1 else (begin - low, end - high)
        return end - begin


def locate(texts: pa.StringArray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, pa.StringArray]:
    """Each text's number of units, and its three parts.

    ``draws`` holds two numbers a text. Modulo the number of units and one they say after
    how many units the text is cut.
    """
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    start, stop = edges[:-1], edges[1:]
    codes = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
    matrix = WaveletMatrix(CLASSES[codes])
    ends = lambda at: sum(matrix.rank(c, at - edges[0]) for c in UNIT_ENDS[unit])
    before = ends(start)
    last = np.maximum(stop - 1, start)
    closed = ends(stop) - before
    count = closed + ((stop > start) & (ends(stop) == ends(last)))  # text after the last end is a unit too
    wanted = np.sort(draws % (count + 1)[:, None], axis=1)
    cuts = []
    for k in wanted.T:
        low, high = start.copy(), stop.copy()  # the first position with k unit ends before it
        while (low < high).any():
            middle = (low + high) // 2
            enough = ends(middle) - before >= k
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        cuts.append(np.where(k > closed, stop, low))
    parts = np.append(np.stack([start, *cuts], axis=1).ravel(), edges[-1]).astype(np.int32)
    return count, pa.StringArray.from_buffers(3 * len(texts), pa.py_buffer(parts), data or pa.py_buffer(b""))


def cut_documents(docs: DataFrame, seed: int = 0, unit: str = "line", rate: int = 100, suffix_first: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the text to train on.

    ``rate`` percent of the documents are cut; of these, ``suffix_first`` percent
    start with the suffix ("spm"), the others with the prefix ("psm").
    Returns the id, ``n_units``, ``form``, ``parts`` (prefix, middle and suffix)
    and ``output``.
    """

    def cut(batches):
        for batch in batches:
            draws = np.stack([batch.column(i).to_numpy() for i in (2, 3)], axis=1)
            count, parts = locate(batch.column(1).cast(pa.string()), draws, unit)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(parts) + 1, 3), pa.int32()), parts)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count, pa.int64()), lists, batch.column(4)], names=["id", "n_units", "parts", "form"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("null"))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = (text == "") | (draw(2) % 100 >= rate)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), draw(0).alias("a"), draw(1).alias("b"), form.alias("form"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(cut, f"id {kind}, n_units long, parts array<string>, form string")
    prefix, middle, suffix = (F.get("parts", F.lit(i)) for i in range(3))
    output = (
        F.when(F.col("form") == "plain", F.concat(prefix, middle, suffix))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    return found.select(F.col("id").alias(id_col), "n_units", "form", "parts", output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text of an output."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # what stands before the first mark is empty
    psm = F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))
    spm = F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def infill_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, the form of its training text, the lengths of prefix and middle, and digests of the
    training text and of the text restored from it."""
    found = cut_documents(read(spark, root, "documents"), seed=7)
    length = lambda i: F.when(F.col("form") != "plain", F.length(F.get("parts", F.lit(i))).cast("long"))
    return found.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        length(0).alias("prefix_chars"),
        length(1).alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
