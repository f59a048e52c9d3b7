"""Token counts under a unigram model, without writing tokens.

The distinct words of the texts are inserted in a trie. Each node holds the
best score of any way to cut the text up to it into vocabulary pieces, and that
way's number of pieces. It is computed once for all words that share the prefix;
the node where a word ends gives the word's count.

A merge-type vocabulary has ranks instead of probabilities. A piece of rank r
is taken to occur in proportion to 1 / (r + 1). Characters that no piece covers
cost more than any piece and count one token for each byte. Of equally good
ways the one with the longer last piece counts. Null and empty texts have no
tokens. Repeated rows are counted each for itself; an empty table gives an
empty result.
"""

from __future__ import annotations

import sys
from itertools import chain
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.llm import pieces
from stagelight.llm.corpus import read
from stagelight.llm.pieces import SPACE, WORDS, Numbered, parts
from stagelight.session import ship_by_value

ship_by_value(sys.modules[__name__])
ship_by_value(pieces)

NODES = 600_000  # trie nodes kept in a task
SHARED = 40  # prefixes up to this length are shared; the rest of longer words is computed apart


def unigram_scores(model: bytes) -> dict[str, float]:
    """A log-probability for each piece of a vocabulary, from its rank."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
    return {sp.id_to_piece(i): -log(r + 1) for r, i in enumerate(sorted(plain, key=lambda i: (-sp.get_score(i), i)), 1)}


class ForwardTrie:
    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # By their last two characters, the lengths of longer pieces, longest first.
        sizes: dict[str, set[int]] = {}
        for piece in scores:
            if len(piece) > 1:
                sizes.setdefault(piece[-2:], set()).add(len(piece))
        self.sizes = {k: sorted(v, reverse=True) for k, v in sizes.items()}
        self.uncovered = min(scores.values(), default=0.0) - 10
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in scores)
        self.forget()

    def forget(self) -> None:
        self.next: dict[int, int] = {}
        self.best, self.pieces = [0.0], [0]
        self.words, self.counts = Numbered(), np.empty(0, np.int64)

    def step(self, text: str, end: int, best: list[float], count: list[int]) -> tuple[float, int]:
        """Score and pieces of the best way to cut ``text[:end]``, given those of all its shorter prefixes."""
        top, n = -inf, 0
        for size in self.sizes.get(text[end - 2 : end], ()) if end > 1 else ():
            if size <= end and (score := self.scores.get(text[end - size : end])) is not None and (total := best[end - size] + score) > top:
                top, n = total, count[end - size] + 1
        last = text[end - 1]
        score = self.scores.get(last)
        total, more = best[end - 1] + (self.uncovered if score is None else score), 1 if score is not None else len(last.encode())
        return (total, count[end - 1] + more) if total > top else (top, n)

    def insert(self, word: str) -> int:
        """The number of pieces of a word."""
        node, best, count = 0, [0.0], [0]
        for end, c in enumerate(word, 1):
            key = (node << 21) + ord(c)
            node = self.next.get(key, -1) if end <= SHARED else -1
            if node < 0:
                top, n = self.step(word, end, best, count)
                if end <= SHARED:
                    node = self.next[key] = len(self.best)
                    self.best.append(top)
                    self.pieces.append(n)
                else:
                    node = 0
            else:
                top, n = self.best[node], self.pieces[node]
            best.append(top)
            count.append(n)
        return count[-1]

    def split(self, text: str) -> list[str]:
        text = SPACE + text.replace(" ", SPACE)
        return WORDS.findall(text) if self.by_word else [text]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text."""
        if len(self.best) > NODES:
            self.forget()
        cut = [self.split(t) if t else [] for t in texts]
        at = np.fromiter(map(self.words.__getitem__, chain.from_iterable(cut)), np.int64)
        new = [self.insert(w) for w in self.words.fresh]
        self.words.fresh.clear()
        self.counts = np.concatenate([self.counts, np.array(new, np.int64)])
        ends = np.concatenate([[0], np.cumsum(self.counts[at])])
        return np.diff(ends[np.cumsum([0, *map(len, cut)])])


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``n_tokens`` of every whole text. The model file is read where this is called."""
    with open(model_path, "rb") as f:
        scores = docs.sparkSession.sparkContext.broadcast(unigram_scores(f.read()))

    def counted(batches):
        trie = ForwardTrie(scores.value)
        for batch in batches:
            for part in parts(batch):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(trie.count(part.column(1).to_pylist()))], names=["id", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(counted, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long").withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Per document: its tokens under the unigram model of ``piece_bpe_32k.model`` in TOKENIZER_DIR, or of the given file."""
    import os

    return count_tokens(read(spark, root, "documents"), model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
