"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagelight.llm import licences, phrase_index, pieces, quantised_vectors, repeats, secret_ledger, shards, simhash, token_counts, toxicity
from stagelight.llm.components import connected_components

SCHEMA = "doc_id long, text string, id string, words int, shard string"


def table(spark, texts, partitions=3):
    """Documents with extra columns whose names operators use inside."""
    rows = [(i, t, None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


@pytest.fixture(scope="module")
def texts():
    """Invented words with nulls, empty texts, copies, near copies, shared passages and one long text."""
    r = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["the", "Of", "é", "\U0001F600", "x,y"]
    prose = lambda n: " ".join(r.choices(vocabulary, k=n))
    passage = prose(30)
    out = [None, "", "  \n ", "one", prose(3000)]
    out += [prose(r.randint(1, 80)) for _ in range(30)]
    out += [f"{prose(r.randint(0, 15))}\n{passage}\t{prose(r.randint(0, 15))}" for _ in range(10)]
    out += out[5:12] + [out[20] + " " + out[20], "a" * 3000]
    return out


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (5, 4), (6, 5), (6, 6), (1, 2), (None, 9), (10, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {2: 1, 3: 1, 10: 1, 5: 4, 6: 4}
    assert connected_components(edges.limit(0)).count() == 0


def test_pieces_equal_the_library(spark, texts):
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=model_path())
    odd = ["▁ a▁▁b", "  two  spaces ", "<s> </s> <0x41>", "\x00\t\n\r", "½²³ 12.5", "http://a.b/c_d?e=1", "中文 テスト 벨"]
    docs = texts + odd
    for r in pieces.encode_documents(table(spark, docs), model_path()).collect():
        own = sp.encode(docs[r.doc_id] or "", add_eos=True)
        assert (r.ids, r.decoded) == (own, sp.decode(own))
    assert pieces.encode_documents(table(spark, docs).limit(0), model_path()).count() == 0


def test_repeats(spark, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert any(n for _, n, _ in expected.values())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(table(spark, texts)).collect()}
    assert found == expected
    assert repeats.remove_repeats(table(spark, texts).limit(0)).count() == 0


def test_repeated_rows_count_as_one_document(spark, texts):
    docs = table(spark, texts[4:8])
    found = repeats.remove_repeats(docs.union(docs)).collect()
    assert len(found) == 8 and not any(r.n_removed for r in found)


def test_different_texts_under_one_id(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    words = [" ".join(f"{c}{i}" for i in range(40)) for c in "abcd"]
    rows = [(1, f"{words[0]} {passage}"), (1, words[1]), (1, f"{passage} {words[2]}"), (2, f"{words[3]} {passage}"), (None, passage), (2, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(r.n_removed for r in found) == [0, 0, 0, 0, 30, 30]
    assert {r.kept for r in found if r.doc_id == 2} == {words[3], ""}
    assert {r.n_removed for r in found if r.kept.startswith("b0")} == {0}


def test_phrase_search(spark, texts):
    own = phrase_index.words_of
    long = " ".join(w.decode() for w in own(texts[4])[100:125])
    near = own(texts[4])[200:210]
    items = [("a", long), ("b", "W3, w4"), ("c", None), ("d", "..."), ("a", long), ("e", b" ".join(reversed(near)).decode())]
    found = phrase_index.benchmark_overlap(table(spark, texts), spark.createDataFrame(items, "item_id string, text string"))
    result = {r.doc_id: r for r in found.collect()}
    assert len(result) == len(texts)
    for i, text in enumerate(texts):
        words, hit, held = own(text), set(), set()
        for item, phrase in items:
            p = own(phrase)
            for k in range(max(1, len(p) - 9)):
                w = p[k : k + 10]
                at = [s for s in range(len(words) - len(w) + 1) if w and words[s : s + len(w)] == w]
                hit |= {x for s in at for x in range(s, s + len(w))}
                held |= {item} if at else set()
        assert {x for a, b in result[i].spans for x in range(a, b)} == hit
        assert result[i].n_words == len(words) and result[i]["items"] == sorted(held)
    assert "e" in result[4].near and "e" not in result[4]["items"]
    assert not any(r.spans for r in phrase_index.benchmark_overlap(table(spark, texts), spark.createDataFrame([], "item_id string, text string")).collect())


def test_phrase_search_in_passes_keeps_equal_blocks(spark, texts, monkeypatch):
    docs = table(spark, texts[5:9], 1)
    items = spark.createDataFrame([("a", texts[5]), ("b", texts[6])], "item_id string, text string")
    once = phrase_index.benchmark_overlap(docs.union(docs), items).collect()
    monkeypatch.setattr(phrase_index, "ITEM_CHARS", 50)
    monkeypatch.setattr(phrase_index, "BLOCK_DOCS", 4)
    assert len(once) == 8 and sorted(phrase_index.benchmark_overlap(docs.union(docs).coalesce(1), items).collect()) == sorted(once)


def test_simhash_groups(spark, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = np.array([found[i].fingerprint for i in range(len(texts))]).view(np.uint64)
    assert prints[0] == prints[1] == prints[2] == 0
    close = np.bitwise_count(prints[:, None] ^ prints) <= 2
    group = np.arange(len(texts))
    while True:
        new = np.where(close, group, len(texts)).min(1)
        if (new == group).all():
            break
        group = new
    assert [found[i].component_id for i in range(len(texts))] == group.tolist()
    assert simhash.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_close_pairs_of_many_fingerprints():
    r = np.random.default_rng(3)
    prints = r.integers(0, 2**63, 3000, dtype=np.uint64)
    prints[1500:] = prints[:1500] ^ (np.uint64(1) << r.integers(0, 64, 1500, dtype=np.uint64)) ^ (np.uint64(1) << r.integers(0, 64, 1500, dtype=np.uint64))
    a, b = simhash.close_pairs(prints, 2)
    i, j = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 2, 1))
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist())} == {frozenset(p) for p in zip(i.tolist(), j.tolist())}


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0, 0.0]), (4, [1.0, 0.01]), (5, [2.0]), (6, [3.0]), (7, [-1.0]), (8, [1.0, 0.001, 0.0])]
    found = quantised_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (1, 5), 7: (0, 7), 8: (1, 1)}


def test_vectors(spark):
    r = np.random.default_rng(1)
    base = r.normal(size=(40, 16))
    rows = np.concatenate([base, base[:20] + r.normal(size=(20, 16)) * 0.1, base[:5], base[:5] * 3]).astype(np.float32)
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], []]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist() + odd)], "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in quantised_vectors.near_duplicate_vectors(table).collect()}
    x = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(1) - 1
    assert links.max() > 1
    assert [found[i].n_links for i in range(len(rows))] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(len(rows), len(rows) + len(odd)))
    assert quantised_vectors.near_duplicate_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("width", [64, 384, 768])
def test_partners_share_a_list_where_variances_differ(width):
    r = np.random.default_rng(2)
    spread = 1 / np.arange(1, width + 1)
    scaled = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = scaled(r.normal(size=(4000, width)) * spread)
    partners = scaled(rows + 0.3 * scaled(r.normal(size=rows.shape) * spread))
    model = quantised_vectors.Quantiser(rows, 100)

    def visited(x):
        own, row, other = model.lists(x, np.sqrt(0.1))
        out = np.zeros((len(x), len(model.coarse)), bool)
        out[np.arange(len(x)), own] = out[row, other] = True
        return own, out

    (a, to_a), (b, to_b) = visited(rows), visited(partners)
    each = np.arange(len(rows))
    linked = (rows * partners).sum(1) >= 0.95
    assert linked.sum() > 1000 and (to_a[each, b] | to_b[each, a])[linked].mean() >= 0.99


def test_secret_ledger(spark):
    # Credentials made up for this test.
    texts = ["é password = hunter2hunter2", "token: short secret=abcdefgh1", None, "AKIA" + "B" * 12 + " AKIAshort", "f" * 32 + " " + "0" * 31]
    docs = table(spark, texts + texts[:1])
    ledger = secret_ledger.scan_unseen(docs)
    found = {r.doc_id: r for r in secret_ledger.find_secrets(docs, ledger).withColumn("clean", secret_ledger.redacted(F.col("text"), F.col("secret_spans"))).collect()}
    spans = {i: [tuple(s) for s in r.secret_spans] for i, r in found.items()}
    assert spans == {0: [(2, 0, 27)], 1: [(13, 0, 29)], 2: [], 3: [(0, 1, 16)], 4: [(0, 2, 32)], 5: [(2, 0, 27)]}
    assert found[0].clean == "é [secret]" and found[2].clean is None
    assert ledger.count() == 5 and secret_ledger.scan_unseen(docs, ledger).count() == 0
    newer = (*secret_ledger.RULES[:2], secret_ledger.Rule("hex", 2, "[0-9a-f]{31,}"))
    again = secret_ledger.scan_unseen(docs, ledger, rules=newer).collect()
    assert {tuple(r.rules) for r in again} == {("hex:2",)}


def test_kept_ledger(spark, tmp_path):
    # Credentials made up for this test.
    path = str(tmp_path / "ledger")
    texts = ["secret=abcdefgh1", "nothing", "f" * 32, None]
    spans = lambda found: {r.doc_id: [tuple(s) for s in r.secret_spans] for r in found.collect()}
    first = {0: [(0, 0, 16)], 1: [], 2: [(0, 2, 32)], 3: []}
    assert spans(secret_ledger.scan_with_ledger(table(spark, texts), path)) == first
    assert spans(secret_ledger.scan_with_ledger(table(spark, texts + ["0" * 40]), path)) == first | {4: [(0, 2, 40)]}
    assert sorted(len(r.rules) for r in spark.read.parquet(path).collect()) == [3] * 5  # each text once
    longer = (*secret_ledger.RULES[:2], secret_ledger.Rule("hex", 2, "[0-9a-f]{36,}"))
    assert spans(secret_ledger.scan_with_ledger(table(spark, texts), path, rules=longer)) == first | {2: []}
    assert secret_ledger.scan_with_ledger(table(spark, texts).limit(0), path).count() == 0


def test_many_secrets_in_one_text(spark):
    text = " ".join("é" + f"{i:032x}" for i in range(30_000))
    (row,) = secret_ledger.scan_unseen(table(spark, [text])).collect()
    assert [tuple(s) for s in row.spans] == [(34 * i + 1, 2, 34 * i + 33) for i in range(30_000)]


def test_shards_fit(spark, texts):
    found = shards.assign_shards(table(spark, texts * 3), 2000).collect()
    assert len(found) == 3 * len(texts)
    sizes: dict[str, int] = {}
    for r in found:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
    assert all(sizes[r.shard] == r.shard_bytes and (r.shard_bytes <= 2000 or r.n_bytes == r.shard_bytes) for r in found)
    same = spark.createDataFrame([(1, "a" * 60)] * 10 + [(1, "b" * 10)] * 9, "doc_id long, text string")
    assert max(r.shard_bytes for r in shards.assign_shards(same, 100).collect()) <= 100
    assert shards.assign_shards(same.limit(0)).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = [(None, "a" * 40, 1), (None, "b" * 40, 2), (1, "c" * 40, 3), (1, "d" * 40, 4), (1, "d" * 40, 4), (2, None, 5), (3, "e" * 200, 6)]
    shards.write_shards(spark.createDataFrame(rows, "doc_id long, text string, n int"), str(tmp_path / "out"), 100)
    found = spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text", "n").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(rows, key=repr)


def test_licences(spark):
    texts = ["Prose.\nReleased under the MIT  license\nMore", "licensed under CC BY-NC 4.0", "Licensed by nobody at all", None, "", "MIT"]
    found = table(spark, texts).select("doc_id", licences.find_licences(F.col("text")).licence.alias("l")).collect()
    assert {r.doc_id: r.l for r in found} == {0: ["MIT"], 1: ["CC-BY-NC-4.0"], 2: [], 3: [], 4: [], 5: []}


def licences_in(spark, texts):
    found = table(spark, texts).select("doc_id", F.array_sort(F.array_distinct(licences.find_licences(F.col("text")).licence)).alias("l")).collect()
    return [r.l for r in sorted(found)]


def test_licence_texts_and_versions(spark):
    header = licences.GNU.format("program", ":", "General Public License", ",", "{}")
    full = licences.licence_texts()
    texts = [header.format(2), header.format(3), header.format(7), *full.values(), "Words before. " * 50 + full["BSD-2-Clause"] + "and after. " * 50]
    assert {"ISC", "Unlicense", "EPL-2.0", "AGPL-3.0", "LGPL-2.1", "GPL-2.0", "GPL-3.0"} <= set(full)
    assert licences_in(spark, texts) == [["GPL-2.0"], ["GPL-3.0"], [], *([name] for name in full), ["BSD-2-Clause"]]


def test_long_licences_count_by_dice(spark):
    """The score is the best Dice coefficient of any stretch of the text, here searched for from every tenth word."""
    words = licences.words_of(licences.licence_texts()["MPL-2.0"])
    noise = [f"noise{i % 700}" for i in range(900)]
    changed = [w if i % 40 else "changed" for i, w in enumerate(words)]
    texts = [noise + words + noise, noise + changed, words[: len(words) * 7 // 10], changed[:1000] + noise[:50] + changed[1000:]]
    known = set(licences.pairs(" ".join(words)))
    found = table(spark, [" ".join(t) for t in texts]).select("doc_id", licences.find_licences(F.col("text")).alias("f")).collect()
    scores = {r.doc_id: {f.licence: f.score for f in r.f if f.passage is None} for r in found}
    for i, text in enumerate(texts):
        own = [f"{a} {b}" for a, b in zip(text, text[1:])]
        best = 0
        for a in range(0, len(own), 10):
            inside, both = set(), 0
            for b in range(a, len(own)):
                both += own[b] in known and own[b] not in inside
                inside.add(own[b])
                best = max(best, 2 * both / (len(inside) + len(known)))
        assert (best >= 0.9) == ("MPL-2.0" in scores[i])
        assert best < 0.9 or scores[i]["MPL-2.0"] == pytest.approx(best, abs=0.01)
    assert [bool(s) for _, s in sorted(scores.items())] == [True, True, False, True]


def test_licence_notices_anywhere(spark):
    header = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License."""
    texts = [header, header.replace("# ", ""), header.split("\n")[0], "This project is released under the MIT License.", "We note that it is, since May, licensed under CC BY-SA 4.0 and so is the rest of it."]
    assert licences_in(spark, texts) == [["Apache-2.0"]] * 3 + [["MIT"], ["CC-BY-SA-4.0"]]


def test_token_counts(spark, texts):
    with open(model_path(), "rb") as f:
        scores = token_counts.unigram_scores(f.read())
    worst = min(scores.values()) - 10

    def count(text):
        text = "▁" + text.replace(" ", "▁")
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            ways = [(best[s][0] + scores[text[s:end]], s - end, best[s][1] + 1) for s in range(max(0, end - 50), end) if text[s:end] in scores]
            ways = ways or [(best[-1][0] + worst, -1, best[-1][1] + len(text[end - 1].encode()))]
            top = max(w[0] for w in ways)
            best.append(min(((-1, w[1], w[2], w[0]) for w in ways if w[0] == top))[3:1:-1])
        return best[-1][1]

    docs = [t for t in texts if not t or len(t) < 2000] + ["\U0001F600\U00010123 x", "  a  "]
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table(spark, docs), model_path()).collect()}
    assert found == {i: count(t) if t else 0 for i, t in enumerate(docs)}


def test_toxicity_on_texts_not_seen(spark):
    """Insults here are made up, and half of the texts are held out."""
    r = random.Random(2)
    rows = []
    for i in range(400):
        toxic, junk = i % 4 == 0, i % 4 == 1
        words = r.choices([f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)], k=r.randint(5, 60))
        words += r.choices(["blorg", "snarf", "grotz"], k=2) * toxic + ["!!"] * junk + ["spamspam"] * junk
        r.shuffle(words)
        rows.append((i, " ".join(words), int(not junk), int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "", 1, None)], "doc_id long, text string, quality int, toxic int")
    labels = docs.select("doc_id", "quality", "toxic")
    chain = toxicity.fit_chain(docs, labels.where("doc_id < 200 or doc_id >= 900"), toxicity.CATEGORIES)
    found = {x.doc_id: x.p for x in docs.select("doc_id", chain.probabilities(F.col("text")).alias("p")).collect()}
    held_out = [(found[i][1] >= 0.5) == bool(toxic) for i, _, _, toxic in rows[200:]]
    assert np.mean(held_out) >= 0.95 and found[900][1] < 0.5
    assert toxicity.fit_chain(docs, labels.limit(0), toxicity.CATEGORIES).predict("a b")[1] < 0.01
