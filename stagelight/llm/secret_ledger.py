"""Secret scans over a ledger of text contents.

Every version of a document is addressed by the digest of its text. The ledger
records which rules, in which version, have seen which text, and what they
found. A run scans only the pairs of text and rule version that are new, once
for all copies, and joins the findings back to every document that has the
text. Positions are code points, the end exclusive.

Null texts count as empty and hold nothing. Repeated rows get the same findings
each. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagelight.llm.corpus import read
from stagelight.session import fresh_store, path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if the named group has enough characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


# A word for a secret with a value of 8 or more characters, cloud access keys of
# 16 or more characters, and hexadecimal strings of 32 or more digits.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}"),
)
SPANS = "array<struct<start:int,rank:int,end:int>>"
MATCHES = "array<struct<rank:int,gap:int,size:int,counts:boolean>>"
SPLIT = 16  # parts in which the copies of one text are joined with its findings
LEDGER = f"blob string, rules array<string>, spans {SPANS}"


def matches(text: Column, rule: Rule, rank: int) -> Column:
    """A rule's matches from left to right, and the end of the text: rank, the characters before each match and in it, and
    whether it counts."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    sizes = lambda m: F.struct(
        F.lit(rank).alias("rank"), F.length(m["gap"]).alias("gap"), F.length(m["all"]).alias("size"), (F.length(m["value"]) >= rule.least).alias("counts")
    )
    return F.when(text.rlike(rule.pattern), F.transform(found, sizes)).otherwise(F.array().cast(MATCHES))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows (blob, rules, spans) for the pairs of text and rule version that ``ledger`` lacks.

    Append them to the ledger. Each distinct text is scanned once however many
    documents hold it. Positions are running sums over its matches, so the work
    grows with their number.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    seen = F.array().cast("array<string>")
    if ledger is not None:
        known = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        blobs = blobs.join(known, "blob", "left")
        seen = F.coalesce("seen", seen)
    new = F.array_except(F.array(*(F.lit(r.key) for r in rules)), seen)
    blobs = blobs.select("blob", "text", new.alias("rules")).where(F.size("rules") > 0)
    none = F.array().cast(MATCHES)
    found = F.concat(*(F.when(F.array_contains("rules", r.key), matches(F.col("text"), r, i)).otherwise(none) for i, r in enumerate(rules)))
    rows = blobs.select("blob", "rules", F.posexplode_outer(found).alias("place", "m")).select("blob", "rules", "place", "m.*")
    before = Window.partitionBy("blob", "rank").orderBy("place")
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(before).cast("int")
    span = F.when(F.col("counts"), F.struct((F.col("end") - F.col("size")).alias("start"), "rank", "end"))
    return rows.withColumn("end", end).groupBy("blob").agg(F.first("rules").alias("rules"), F.array_sort(F.collect_list(span)).alias("spans"))


def find_secrets(docs: DataFrame, ledger: DataFrame, text_col: str = "text", spans_col: str = "secret_spans") -> DataFrame:
    """``docs`` with a column ``spans_col``: start, rank of the rule and end, by start, then rank.

    A column of that name in ``docs`` is replaced. Findings are repeated for ``SPLIT`` parts of
    the documents, so that the copies of one text do not meet in one task.
    """
    found = ledger.where(F.size("spans") > 0).groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    found = found.select("*", F.explode(F.sequence(F.lit(0), F.lit(SPLIT - 1))).alias("part"))
    docs = docs.drop(spans_col)
    part = F.pmod(F.spark_partition_id(), F.lit(SPLIT))
    rows = docs.select(F.struct("*").alias("row"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("blob"), part.alias("part"))
    spans = F.coalesce("spans", F.array().cast(SPANS))
    return rows.join(found, ["blob", "part"], "left").select("row.*", spans.alias(spans_col))


def scan_with_ledger(docs: DataFrame, path: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with their secrets, by the ledger stored at ``path``; what it lacks is scanned and added first."""
    spark = docs.sparkSession
    stored = lambda: spark.read.schema(LEDGER).parquet(path)
    scan_unseen(docs, stored() if path_exists(spark, path) else None, text_col, rules).write.mode("append").parquet(path)
    # Findings of a rule's older versions stay in the ledger but no longer count.
    keys = F.array(*(F.lit(r.key) for r in rules))
    current = F.filter("spans", lambda s: F.array_contains("rules", F.get(keys, s["rank"])))
    return find_secrets(docs, stored().withColumn("spans", current), text_col)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch covered by spans (sorted by start) replaced by a mark."""

    def cut(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], kept, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def secret_scan(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Per document: how many secrets of each kind it holds, a digest of their spans, and the spans.

    ``ledger`` names a folder that is kept from run to run, so that only texts it lacks are
    scanned. Without it a run fills a ledger of its own and scans every text.
    """
    found = scan_with_ledger(read(spark, root, "documents").select("doc_id", "text"), ledger or fresh_store(spark, "secret-ledger"))
    names = F.array(*(F.lit(r.kind) for r in RULES))
    spans = F.array_join(F.transform("secret_spans", lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
    number = lambda rank: F.size(F.filter("secret_spans", lambda s: s["rank"] == rank)).cast("long")
    counts = [number(i).alias(f"n_{r.kind}") for i, r in enumerate(RULES)]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
