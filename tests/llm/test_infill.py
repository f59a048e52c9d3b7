"""Fill-in-the-middle texts against a cut by regular expressions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagelight.llm import infill

TEXTS = [None, "", "\n", "one", "a\nb", "a\n\n\nb\n", "é. \U0001F600! x y?\nz", "has <M> in it\n", "w " * 500 + "\n" * 70, "  lead\r\ntrail  "]
UNITS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^.!?\n]*[.!?\n]|[^.!?\n]+", "word": r"[^\x20\x09-\x0D]*[\x20\x09-\x0D]|[^\x20\x09-\x0D]+"}


@pytest.mark.parametrize("unit", UNITS)
def test_cuts(spark, unit):
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, parts int").repartition(3)
    found = infill.cut_documents(docs, seed=3, unit=unit, rate=80).withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = rows[r.doc_id][1] or ""
        units = re.findall(UNITS[unit], text)
        digest = hashlib.sha256(f"3:{r.doc_id}".encode()).hexdigest()
        draw = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(d % (len(units) + 1) for d in draw[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        plain = not text or "<M>" in text or draw[2] % 100 >= 80
        form = "plain" if plain else "spm" if draw[3] % 100 < 50 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (r.n_units, r.parts, r.form, r.output, r.back) == (len(units), [prefix, middle, suffix], form, output, text)


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb\nc"), (None, "a\nb\nc")], "doc_id long, text string")
    assert len({r.output for r in infill.cut_documents(docs).collect()}) == 1
    assert infill.cut_documents(docs.limit(0)).count() == 0


def test_ranks():
    values = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix = infill.WaveletMatrix(values)
    at = np.arange(1001)
    for v in range(4):
        assert (matrix.rank(v, at) == np.concatenate([[0], np.cumsum(values == v)])).all()
    assert infill.WaveletMatrix(values[:0]).rank(1, np.array([0])) == [0]
