"""Licences that texts name or hold.

Texts are normalised (lower case, words of letters and digits) and compared
with licence notices and short licence texts by the Dice coefficient of their
sets of word pairs. Windows of about a notice's length are compared, wherever
they lie, so a notice counts in the middle of a sentence or across comment
lines. A coefficient bounds how many pairs must be shared and how long a window
can be; only windows within these bounds are compared. For a long licence text
this is the one stretch of a text that agrees with it most, found in one pass, if
it also holds the word pairs that tell the licence from related ones.

Notices of two versions can differ by one word. A window must therefore hold
the names and numbers of the notice it is taken for. Each text is handled within
its row; nothing is shuffled.

Null and empty texts hold no licence. Repeated rows get the same result each.
An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from functools import cache
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.llm.corpus import read

LEAST = 0.9
LONG = 400  # distinct word pairs from which a licence text is compared with one stretch of a text only

GNU = "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version."

# What licences are called, after "under the" or "terms of the".
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License, v. 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "Eclipse Public License v. 1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License 2.0"],
}

# Notices by which texts and files state their licence.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    # Both texts name the other licence in this sentence.
    "GPL-3.0": ["permission to link or combine any covered work with a work licensed under version 3 of the GNU Affero General Public License into a single combined work"],
    "AGPL-3.0": ["permission to link or combine any covered work with a work licensed under version 3 of the GNU General Public License into a single combined work"],
    # Opens the texts of all BSD licences; where more of a text is there, that decides.
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0.", "Licensed under CC0 1.0", "Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"],
}

# Words that notices of different licences differ by, and those that set a notice apart from a mention: the window must hold those of its notice.
TELLING = re.compile(r"under|terms|\d+|v\d+|gplv\d+|mit|expat|apache|bsd|simplified|new|modified|zero|isc|zlib|boost|unlicense|mozilla|eclipse|gnu|gpl|lgpl|agpl|affero|lesser|library|cc0?|by|sa|nc|nd|attribution|sharealike|noncommercial|noderivatives|noderivs")
# Words that make another licence of one if the notice lacks them.
CHANGING = ["affero", "lesser", "sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives", "noderivs"]
# Every notice and text holds one of these, in more word pairs than a window may lack.
HINT = r"licen[cs]|software|public\W+domain|creative\W+commons|gpl|cc0|redistribution"


def words_of(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower().replace("licence", "license"))


def pairs(text: str) -> list[str]:
    """The distinct word pairs of a notice."""
    words = words_of(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


@cache
def licence_texts() -> dict[str, str]:
    """Full licence texts by name."""
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files("stagelight.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}


@cache
def known_notices() -> list[tuple[str, str]]:
    """(licence, notice) for all notices, those built from names and versions included."""
    out = [(name, n) for name, own in NOTICES.items() for n in own]
    out += [(name, f"{start} the {n}") for name, own in NAMES.items() for n in own for start in ("under", "terms of")]
    for short, full, word, versions in (
        ("GPL", "General Public License", "program", ("1", "2", "3")),
        ("LGPL", "Lesser General Public License", "library", ("2.1", "3")),
        ("LGPL", "Library General Public License", "library", ("2",)),
        ("AGPL", "Affero General Public License", "program", ("3",)),
    ):
        for v in versions:
            name = f"{short}-{v if '.' in v else v + '.0'}"
            out += [(name, GNU.format(word, ":", full, ",", v)), (name, f"under version {v} of the GNU {full}"), (name, f"terms of version {v} of the GNU {full}")]
            out += [(name, f"{start} the GNU {full}{end}") for start in ("under", "terms of") for end in (f", version {v}", f" v{v}", f" {v}")]
            out += [(name, f"{start} {short}{end}") for start in ("under the", "under the GNU", "licensed under", "released under") for end in (f"v{v}", f" v{v}", f"-{v}", f" version {v}")]
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives"}
    kinds |= {"BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    for short, full in kinds.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{short}-{v}"
            out += [(name, f"licensed under CC {short} {v}"), (name, f"licensed under a CC {short} {v}"), (name, f"Creative Commons {full} {v}")]
    names = {name for name, _ in out} | set(licence_texts())
    return out + [(name, f"SPDX-License-Identifier: {name}") for name in sorted(names - {"BSD"})]


def strings(values: list[str]) -> Column:
    """An array of words or word pairs as one constant."""
    return F.split(F.lit("|".join(values)), r"\|") if values else F.array().cast("array<string>")


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def find_licences(text: Column, least: float = LEAST) -> Column:
    """An array of (licence, score, passage): the notices and licence texts in a text.

    Of overlapping passages the one that agrees in most counts. A passage is
    given in normalised words; it is null for a long licence text.
    """
    share = least / (2 - least)  # of a notice's pairs that a window must hold at least
    full = {name: pairs(t) for name, t in licence_texts().items()}
    short = [(name, pairs(n), sorted({w for w in words_of(n) if TELLING.fullmatch(w)}), len(words_of(n)) - 1) for name, n in known_notices()]
    short += [(name, p, [], len(words_of(licence_texts()[name])) - 1) for name, p in full.items() if len(p) < LONG]
    long = {name: p for name, p in full.items() if len(p) >= LONG}

    # As SQL text, since thousands of separate constants take long to build.
    listed = lambda values: f"split('{'|'.join(values)}', '[|]')" if values else "cast(array() as array<string>)"
    notices = F.expr("array(" + ", ".join(
        f"named_struct('licence', '{name}', 'pairs', {listed(p)}, 'telling', {listed(telling)}, 'named', {bool(telling)}, 'length', {length},"
        f" 'need', {math.ceil(share * len(p) - 1e-9)}, 'span', {int(length / share)})"
        for name, p, telling, length in short
    ) + ")")
    vocabulary = sorted({p for _, own, _, _ in short for p in own})
    kind = "array<struct<licence:string,score:double,passage:string,gain:double,a:int,b:int>>"

    def windows(words: Column, own: Column, notice: Column) -> Column:
        """Windows that begin and end with a pair of the notice; for each beginning the end that agrees most."""
        at = F.filter(F.transform(own, lambda p, i: F.when(F.array_contains(notice["pairs"], p), i)), lambda i: i.isNotNull())

        def of(at: Column) -> Column:
            def ending(a: Column, k: Column) -> Column:
                ends = F.filter(F.slice(at, k + 1, notice["span"]), lambda e: e - a < notice["span"])
                best = F.array_max(F.transform(ends, lambda e, j: F.struct(((j + 1) * (2 / least) - (e - a + 1)).alias("gain"), e.alias("b"))))
                return F.struct(a.alias("a"), best["b"].alias("b"), best["gain"].alias("gain"))

            begins = F.filter(F.transform(at, lambda a, k: F.struct(a.alias("a"), k.alias("k"))), lambda x: F.get(at, x["k"] + notice["need"] - 1) - x["a"] < notice["span"])
            likely = F.filter(F.transform(begins, lambda x: ending(x["a"], x["k"])), lambda w: w["gain"] >= F.size(notice["pairs"]) - 1e-6)

            def scored(w: Column) -> Column:
                inside = F.array_distinct(F.slice(own, w["a"] + 1, w["b"] - w["a"] + 1))
                both = F.size(F.array_intersect(inside, notice["pairs"]))
                return let(F.struct(F.size(inside).alias("n"), both.alias("both")), lambda s: F.struct(
                    notice["licence"].alias("licence"),
                    (2 * s["both"] / (s["n"] + F.size(notice["pairs"]))).alias("score"),
                    F.array_join(F.slice(words, w["a"] + 1, w["b"] - w["a"] + 2), " ").alias("passage"),
                    (3 * s["both"] - s["n"] - F.size(notice["pairs"])).cast("double").alias("gain"),
                    w["a"].alias("a"), w["b"].alias("b"),
                ))

            def fits(w: Column) -> Column:
                held = F.split(w["passage"], " ")
                named = (F.size(F.array_except(notice["telling"], held)) == 0) & (F.size(F.array_except(F.array_intersect(held, strings(CHANGING)), notice["telling"])) == 0)
                return (w["score"] >= least) & (~notice["named"] | named)

            return F.filter(F.transform(likely, scored), fits)

        return let(at, of)

    def apart(found: Column) -> Column:
        """The best of passages that overlap."""
        ranked = F.array_sort(found, lambda x, y: F.when(x["gain"] > y["gain"], -1).when(x["gain"] < y["gain"], 1).when(x["a"] != y["a"], x["a"] - y["a"]).when(x["licence"] < y["licence"], -1).when(x["licence"] > y["licence"], 1).otherwise(0))
        return F.reduce(ranked, F.array().cast(kind), lambda kept, w: F.when(F.exists(kept, lambda k: (k["a"] <= w["b"]) & (w["a"] <= k["b"])), kept).otherwise(F.concat(kept, F.array(w))))

    def stretch(own: Column, pairs: Column) -> Column:
        """The stretch in which pairs of a licence outweigh others the most; a pair of the licence weighs 2 / least - 1, another -1."""
        at = F.filter(F.transform(own, lambda p, i: F.when(F.array_contains(pairs, p), i)), lambda i: i.isNotNull())

        def extend(s: Column, i: Column) -> Column:
            before = s["gain"] - (i - s["last"] - 1)
            gain = F.greatest(before, F.lit(0.0)) + (2 / least - 1)
            begin = F.when(before > 0, s["begin"]).otherwise(i)
            best = gain > s["best"]
            return F.struct(
                F.greatest(s["best"], gain).alias("best"), F.when(best, begin).otherwise(s["a"]).alias("a"), F.when(best, i).otherwise(s["b"]).alias("b"),
                gain.alias("gain"), begin.alias("begin"), i.alias("last"))

        zero, none = F.lit(0.0), F.lit(-1)
        start = F.struct(zero.alias("best"), F.lit(0).alias("a"), none.alias("b"), zero.alias("gain"), F.lit(0).alias("begin"), none.alias("last"))
        return F.aggregate(at, start, extend, lambda s: F.array_distinct(F.slice(own, s["a"] + 1, s["b"] - s["a"] + 1)))

    def whole(own: Column, distinct: Column) -> Column:
        """Long licence texts that a text holds."""
        def one(name: str) -> Column:
            held = lambda p: F.size(F.array_intersect(distinct, strings(p))) / len(p)
            others = [sorted(set(long[name]) - set(p)) for other, p in long.items() if other != name and len(set(long[name]) & set(p)) > len(long[name]) / 3]
            likely = (F.size(distinct) >= share * len(long[name])) & (held(long[name]) >= share)
            for p in others:
                likely = likely & (held(p) >= 0.5)
            pairs = strings(long[name])
            score = let(stretch(own, pairs), lambda inside: 2.0 * F.size(F.array_intersect(inside, pairs)) / (F.size(inside) + len(long[name])))
            return F.when(likely, let(score, lambda s: F.when(s >= least, F.struct(F.lit(name).alias("licence"), s.alias("score"), F.lit(None).cast("string").alias("passage")))))

        return F.filter(F.array(*map(one, long)), lambda x: x.isNotNull())

    def search(words: Column) -> Column:
        own = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))

        def in_pairs(own: Column) -> Column:
            def likely(held: Column) -> Column:
                return F.filter(notices, lambda n: (F.size(held) >= n["need"]) & (F.size(F.array_intersect(held, n["pairs"])) >= n["need"]))

            close = let(F.array_intersect(own, strings(vocabulary)), likely)
            found = apart(F.flatten(F.transform(close, lambda n: windows(words, own, n))).cast(kind))
            found = F.transform(found, lambda w: F.struct(w["licence"].alias("licence"), w["score"].alias("score"), w["passage"].alias("passage")))
            return F.concat(found, let(F.array_distinct(own), lambda distinct: whole(own, distinct)))

        return let(own, in_pairs)

    normal = F.replace(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), F.lit("licence"), F.lit("license"))
    hinted = F.lower(text).rlike(HINT) & F.contains(F.trim(text), F.lit(" "))
    found = F.when(hinted, let(F.split(normal, " "), search))
    return F.coalesce(found, F.array().cast("array<struct<licence:string,score:double,passage:string>>"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the licences it names, how many passages name one, and the best score."""
    found = read(spark, root, "documents").select("doc_id", find_licences(F.col("text")).alias("found"))
    names = F.array_sort(F.array_distinct("found.licence"))
    return found.select("doc_id", names.alias("licences"), F.size("found").alias("n_notices"), F.array_max("found.score").alias("best_score"))
