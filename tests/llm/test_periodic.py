"""Runs of repetition against a search of every period, on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stagelight.llm import periodic


def all_runs(words):
    """(start, period, length) of every run, by comparing the text with itself at every period."""
    numbers: dict = {}
    at = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    found: dict = {}
    for p in range(1, len(words) // 2 + 1):
        change = np.diff(np.concatenate([[0], at[:-p] == at[p:], [0]]).astype(int))
        for start, end in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1) + p):
            if end - start >= max(12, 2 * p):
                found.setdefault((int(start), int(end)), p)
    return sorted((s, p, e - s) for (s, e), p in found.items())


def collapsed(words, runs):
    gone = {i for s, p, n in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    out = [None, "", " \n", "a " * 11, "a " * 12, "x " + "la la di " * 90 + "y", "a b" * 7]
    fibonacci, thue = ["a", "ab"], "0"
    while len(thue) < 1024:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
        thue += thue.translate(str.maketrans("01", "10"))
    out += [" ".join(fibonacci[-1]), "\t".join(thue)]
    for _ in range(60):
        words = r.choices([f"w{i}" for i in range(r.choice([1, 2, 3, 40]))], k=r.randint(1, 300))
        start = r.randrange(len(words))
        period = r.randint(1, max(1, (len(words) - start) // 2))
        out.append(" ".join(words[:start] + [words[start + (i - start) % period] for i in range(start, len(words))]))
    return out


@pytest.mark.parametrize("cells", [7, 1 << 22])
def test_runs_equal_a_search_of_every_period(spark, texts, cells, monkeypatch):
    monkeypatch.setattr(periodic, "TILE_CELLS", cells)  # small tiles cut most runs into fragments
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string, period int, start int").repartition(3)
    found = {r.doc_id: r for r in periodic.collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert (found[i].n_words, found[i].collapsed) == (len(words), collapsed(words, runs))
    assert any(found[i].runs for i in found)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "a " * 20), (1, "a " * 20), (1, "b c"), (None, "a b " * 10), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.collapsed) for r in periodic.collapse_runs(docs).collect())
    assert found == [(0, ""), (0, "a b"), (1, "a"), (1, "a"), (1, "b c")]
    assert periodic.collapse_runs(docs.limit(0)).count() == 0
