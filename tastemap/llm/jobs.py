"""Jobs over a data folder: each function reads whole tables and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.llm import (
    credential_formats,
    exact_duplicates,
    filter_audit,
    histogram_sharding,
    language_models,
    license_templates,
    near_duplicates,
    ranked_search,
    spot_signatures,
    string_tiling,
    toxic_passages,
    warc_index,
    window_packing,
)
from tastemap.llm.common import fold
from tastemap.sources.tables import read_table


def document_languages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    train = docs.where(~held_out)
    models = language_models.fit_language_models(train)
    models = language_models.calibrate_rejection(models, train)
    found = language_models.identify_language(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_char", "rejected")


def document_toxicity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out of training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    model = toxic_passages.fit_toxicity(docs, labels.where(~held_out))
    found = toxic_passages.toxic_passages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def packed_windows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into 2048-token windows beside lexical neighbours."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = window_packing.pack_windows(read_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_groups_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def contaminated_documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item found."""
    return string_tiling.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def _listed(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document as kind:start:end, with counts of the fixed patterns."""
    found = credential_formats.find_secrets(read_table(spark, data_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in credential_formats.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def document_shards_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = histogram_sharding.shard_by_bytes(read_table(spark, data_dir, "documents"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return placed.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return spot_signatures.fingerprints_with_edits(read_table(spark, data_dir, "documents"))


def document_licenses_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names."""
    found = license_templates.find_licenses(read_table(spark, data_dir, "documents"))
    starts, named = F.transform("places", lambda p: p.start), F.transform("places", lambda p: p.label)
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def page_captures_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it comes back from WARC archives through their index."""
    return warc_index.archive_round_trip(spark, read_table(spark, data_dir, "pages"))


def document_copies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of equal texts stays, for every document."""
    found = exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("text_digest", "text_sha256")


def filter_interactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes per source, in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_neighbours_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranked_search.ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
