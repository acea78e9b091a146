"""Clean a document collection and pack it for training, stage by stage.

Each stage takes (spark, docs, data_dir) and gets everything its predecessor
kept.  Toxic documents go, one document of each near-duplicate group stays,
documents that hold benchmark items go, secrets are masked, and what is left is
packed into token windows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import credential_formats, near_duplicates, string_tiling, toxic_passages, window_packing
from tastemap.llm.common import stored
from tastemap.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents with a toxicity score of 0.7 or more."""
    model = toxic_passages.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    rejected = toxic_passages.toxic_passages(docs, model).where("score >= 0.7").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by a similarity of 0.8 or more."""
    copies = near_duplicates.near_duplicate_groups(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    leaks = string_tiling.benchmark_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the text; every document stays, also repeated ones and those without an id."""
    digest = F.sha2(F.col("text").cast("binary"), 256)
    texts = docs.select(digest.alias("digest"), "text")
    found = credential_formats.find_secrets(texts, "digest").where(F.size("covered") > 0).select("digest", "covered")
    both = docs.withColumn("digest", digest).join(stored(found.dropDuplicates(["digest"]), "secrets"), "digest", "left")
    text = F.when(F.col("covered").isNull(), F.col("text")).otherwise(credential_formats.masked(F.col("text"), F.col("covered")))
    size = F.when(F.col("covered").isNull(), F.col("n_chars")).otherwise(F.length(text).cast("long"))
    return both.withColumns({"text": text, "n_chars": size}).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all remaining documents into 2048-token windows with their token ids."""
    return window_packing.pack_windows(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
