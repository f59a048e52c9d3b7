"""The language model against one that counts all n-grams in a dictionary, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stagelight.llm import language_model as lm


def tokens_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]


def counts_of(texts, order):
    counts = [Counter() for _ in range(order)]
    for tokens in map(tokens_of, texts):
        for n in range(order):
            counts[n].update(tuple(tokens[i : i + n + 1]) for i in range(len(tokens) - n))
    return counts


def probability(counts, history, word):
    """By interpolation, from single words to the longest context."""
    p = (counts[0][(word,)] + 1) / (sum(counts[0].values()) + len(counts[0]) + 1)
    for n in range(1, min(len(counts), len(history) + 1)):
        context = tuple(history[-n:])
        if seen := counts[n - 1][context]:
            spare = lm.SPREAD * math.sqrt(seen)
            p = (counts[n][(*context, word)] + spare * p) / (seen + spare)
    return p


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    words = [f"w{i}" for i in range(30)] + ["The", "É", "x,y"]
    chain = {w: r.choices(words, k=3) for w in words}
    out = [None, "", " \n\t", "never seen elsewhere", "w1 " * 2000]
    for _ in range(80):
        text = [r.choice(words)]
        while r.random() < 0.97:
            text.append(r.choice(chain[text[-1]]))
        out.append(" ".join(text))
    return out + out[10:14]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores(spark, texts, order, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_TOKENS", 500)
    monkeypatch.setattr(lm, "RANGE_GRAMS", 700)
    rows = [(i, t, i % 3 > 0 and i != 3, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trained boolean, block string").repartition(3)
    found = {r.doc_id: r for r in lm.score_documents(docs, F.col("trained"), order).collect()}
    counts = counts_of([t for _, t, trained, _ in rows if trained], order)
    assert len(found) == len(texts)
    for i, text, trained, _ in rows:
        tokens, r = tokens_of(text), found[i]
        assert (r.trained, r.n_tokens, r.train_tokens) == (trained, len(tokens), sum(counts[0].values()))
        assert r.n_known == sum(counts[0][(t,)] > 0 for t in tokens)
        assert r.base_score == pytest.approx(sum(math.log10(probability(counts[:1], [], t)) for t in tokens))
        assert r.score == pytest.approx(sum(math.log10(probability(counts, tokens[:k], t)) for k, t in enumerate(tokens)))
    if order > 1:
        unseen = [r for r in found.values() if not r.trained]
        assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) * 0.8


def test_probabilities_sum_to_one(texts):
    counts = counts_of(texts, 3)
    words = [w for (w,) in counts[0]]
    for history in ([], ["w1"], ["w1", "w1"], ["the", "never"], ["unknown"]):
        assert sum(probability(counts, history, w) for w in [*words, "unknown"]) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert {(r.n_tokens, r.n_known, r.score) for r in lm.score_documents(docs, F.lit(None).cast("boolean")).collect()} == {(3, 0, 0.0), (1, 0, 0.0)}
    assert lm.score_documents(docs.limit(0), F.lit(True)).count() == 0
