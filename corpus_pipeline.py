"""Prepares a document corpus for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept. All but the last
return the columns of the document table. Documents without words are near
copies of each other, so one of them stays. Rows with equal ids count as one document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelight.llm.corpus import read
from stagelight.llm.phrase_index import benchmark_overlap
from stagelight.llm.pieces import encode_documents
from stagelight.llm.secret_ledger import redacted, scan_with_ledger
from stagelight.llm.simhash import near_duplicates
from stagelight.llm.toxicity import score_corpus
from stagelight.session import fresh_store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    return docs.where(score_corpus(docs, spark, sf_dir)[1] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates(docs, shingle=3, reach=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    found = benchmark_overlap(docs, read(spark, sf_dir, "benchmark"), slop=None)
    return docs.join(found.where(F.size("spans") > 0).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and the like by a mark; all documents stay."""
    found = scan_with_ledger(docs, fresh_store(spark, "secret-ledger")).withColumn("text", redacted(F.col("text"), F.col("secret_spans")))
    if "n_chars" in docs.columns:
        changed = F.size("secret_spans") > 0
        found = found.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return found.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, closed by the end id."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, model).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each written to the shared folder and read again."""
    store = fresh_store(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{store}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
