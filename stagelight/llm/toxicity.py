"""Toxicity categories predicted by a chain of linear classifiers.

The categories have an order. The model of each sees the words of a text and
the probabilities of the categories before it. For training, these come from
models that have not seen the row (out-of-fold predictions), so that later
models learn how far earlier ones can be trusted on new texts.

Null and empty texts have no words and get what the intercepts say. A category
without labelled rows of both kinds gets its share of positive labels as the
probability, or zero without labels. Repeated rows and extra columns stay.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.llm.corpus import read
from stagelight.session import ship_by_value

ship_by_value(sys.modules[__name__])

SAMPLE = 10_000  # labelled documents that the chain is fitted on, at most
SAMPLE_CHARS = 20_000  # labelled documents longer than this are not used for fitting
FOLDS = 3
WORDS = 1_000  # words that one model weighs, at most
SEEN_IN = 3  # labelled documents that must hold a word

# The label table names two categories. Junk comes first: what it says about a text helps to judge the tone.
CATEGORIES = {"junk": "1 - quality", "toxic": "toxic"}

# ASCII letters and all bytes of other characters stay; the rest of ASCII separates words.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def words_of(text: str | None) -> set[bytes]:
    return set(text.lower().encode().translate(LETTERS).split()) if text else set()


@dataclass
class Linear:
    """A logistic model over words and earlier categories' probabilities."""

    base: float
    words: dict[bytes, float] = field(default_factory=dict)
    earlier: tuple[float, ...] = ()

    def predict(self, found: set[bytes], before: list[float]) -> float:
        total = self.base + sum(w * p for w, p in zip(self.earlier, before))
        total += sum([self.words[w] for w in found & self.words.keys()])
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def constant(share: float) -> Linear:
    share = min(max(share, 1e-9), 1 - 1e-9)
    return Linear(float(np.log(share / (1 - share))))


def fit_linear(found: list[np.ndarray], words: list[bytes], before: np.ndarray, y: np.ndarray, lasso: float = 0.002, steps: int = 150) -> Linear:
    """Fit by accelerated proximal gradient steps on the words that differ most between the two kinds of rows.

    ``found`` holds the words of each row as places in ``words``.
    """
    if not len(y) or y.min() == y.max():
        return constant(float(y.mean()) if len(y) else 0.0)
    count = lambda rows: np.bincount(np.concatenate([np.empty(0, np.int32), *rows]), minlength=len(words))
    seen, positive = count(found), count([row for row, label in zip(found, y) if label])
    n, share = len(y), y.mean()
    # A word's correlation with the label; words of the same correlation are taken in byte order.
    (often,) = np.nonzero((seen >= SEEN_IN) & (seen < n))
    weight = np.abs(positive[often] - seen[often] * share) / np.sqrt(seen[often] * (n - seen[often]))
    chosen = [i for _, _, i in sorted(zip(-weight, (words[i] for i in often), often))[:WORDS]]
    at = np.full(len(words), -1)
    at[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen) + before.shape[1]), np.float32)
    for i, row in enumerate(found):
        own = at[row]
        x[i, own[own >= 0]] = 1
    x[:, len(chosen):] = before
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-3)
    x -= mean
    x /= scale
    top = np.ones(x.shape[1], np.float32)
    for _ in range(15):  # the largest curvature, by power iteration
        top = x.T @ (x @ (top / np.linalg.norm(top)))
    step = 4 * n / (1.1 * np.linalg.norm(top) + n)
    w, base, ahead, base_ahead, t = np.zeros_like(mean), np.log(share / (1 - share)), np.zeros_like(mean), 0.0, 1.0
    base_ahead = base
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead + base_ahead, -30, 30))) - y
        new = ahead - step * (x.T @ error.astype(np.float32) / n)
        new = np.sign(new) * np.maximum(np.abs(new) - step * lasso, 0)
        new_base = base_ahead - step * error.mean()
        t, old = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, base_ahead = new + (old - 1) / t * (new - w), new_base + (old - 1) / t * (new_base - base)
        w, base = new, new_base
    w = w / scale
    known = {words[i]: float(v) for i, v in zip(chosen, w) if v}
    return Linear(float(base - w @ mean), known, tuple(map(float, w[len(chosen):])))


@dataclass
class ToxicityChain:
    """Fitted models of the categories, in order."""

    names: list[str]
    models: list[Linear]

    def predict(self, text: str | None) -> list[float]:
        found, out = words_of(text), []
        for model in self.models:
            out.append(model.predict(found, out))
        return out

    def probabilities(self, text: Column) -> Column:
        """An array with the probability of each category."""

        @F.pandas_udf("array<double>")
        def scored(texts: pd.Series) -> pd.Series:
            return texts.map(self.predict, na_action=None)

        return scored(text)


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: dict[str, str], id_col: str = "doc_id", text_col: str = "text",
    sample: int = SAMPLE, folds: int = FOLDS,
) -> ToxicityChain:
    """Fit the chain on at most ``sample`` labelled documents, drawn by a hash of their ids.

    ``categories`` gives each category's label (1, 0 or null) as SQL over the
    columns of ``labels``. The sample is bounded, so it is fitted in the calling process.
    """
    names = list(categories)
    drawn = labels.select(F.col(id_col).alias("id"), *(F.expr(c).cast("double").alias(f"is_{n}") for n, c in categories.items()))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
    drawn = drawn.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = texts.join(F.broadcast(drawn), "id").dropDuplicates(["id"]).toPandas().sort_values("id", ignore_index=True)
    numbers: dict[bytes, int] = {}
    found = [np.array([numbers.setdefault(w, len(numbers)) for w in words_of(t)], np.int32) for t in rows.pop("text")]
    words = list(numbers)
    fold = np.arange(len(rows)) % folds
    before, models = np.zeros((len(rows), 0), np.float32), []
    for name in names:
        y = rows[f"is_{name}"].to_numpy(float)

        def fitted(use: np.ndarray) -> Linear:
            at = np.nonzero(use & ~np.isnan(y))[0]
            return fit_linear([found[i] for i in at], words, before[at], y[at])

        models.append(fitted(fold >= 0))
        if name != names[-1]:
            own = np.zeros((len(rows), 1), np.float32)
            for k in range(folds):
                model = fitted(fold != k)
                for i in np.nonzero(fold == k)[0]:
                    own[i] = model.predict({words[j] for j in found[i]}, before[i].tolist())
            before = np.hstack([before, own])
    return ToxicityChain(names, models)


def score_corpus(docs: DataFrame, spark: SparkSession, root: str) -> Column:
    """Category probabilities for the texts of ``docs``, by a chain fitted on the labelled documents in ``root``."""
    chain = fit_chain(read(spark, root, "documents"), read(spark, root, "labels"), CATEGORIES)
    return chain.probabilities(docs["text"])


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the probability of each category, and whether the text is toxic."""
    docs = read(spark, root, "documents")
    out = docs.select("doc_id", score_corpus(docs, spark, root).alias("p"))
    return out.select("doc_id", F.col("p")[0].alias("p_junk"), F.col("p")[1].alias("p_toxic"), (F.col("p")[1] >= 0.5).alias("toxic"))
