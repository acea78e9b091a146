"""Exact duplicates among whole texts, in DataFrame operations only.

Copies are combined in three steps, so that no text is too common for one task:
every task first merges the equal texts of its own part of the table, a few salted
groups per text then merge what the tasks found, and one group per text merges the
salted winners.  Each step groups by the text itself, not by its digest alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.common import stored, text_rows

#: Groups that the copies of one text are spread over before the last merge.
SALTS = 32
#: A text with more than one in this many of all rows is common; there are fewer such texts than this.
COMMON = 1000


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, lower))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Per row: id, keep_id, group_size, kept, text_digest.

    Texts are equal when they are identical after lower-casing A to Z; a null text
    equals an empty one.  Of equal texts the row with the greatest id stays.  Rows that
    repeat an id share its decision, and each counts in ``group_size``.  A row without
    an id counts too, but never stays; where no copy has an id, ``keep_id`` is null.
    An empty table gives an empty result; other columns are not read.
    """
    rows = text_rows(docs, id_col, text_col).select("id", ascii_lower(F.col("text")).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    merged = [F.max("keep_id").alias("keep_id"), F.sum("n").alias("n")]
    local = rows.withColumn("salt", F.spark_partition_id() % salts).groupBy("salt", "digest", "text")
    salted = local.agg(F.max("id").alias("keep_id"), F.count("*").alias("n"))
    winners = salted.groupBy("digest", "text").agg(*merged)
    by_digest = winners.groupBy("digest").agg(*merged, F.count("*").alias("n_texts"))
    groups = stored(by_digest, "text-groups")
    seen = groups.agg(F.sum("n").alias("rows"), F.max("n_texts").alias("texts")).first()

    # A common text has a share of all rows, so there are few and they are broadcast.
    # Its rows then take a key of their own, which spreads them over the tasks of the next join.
    alone = groups.where("n_texts = 1").select("digest", "keep_id", "n")
    common = alone.where(F.col("n") * COMMON > F.lit(seen.rows or 0))
    others = alone.select(F.col("digest").alias("key"), F.col("keep_id").alias("other_keep"), F.col("n").alias("other_n"))
    members = rows.select("id", "digest").join(F.broadcast(common), "digest", "left")
    spread = F.concat(F.lit("common "), F.monotonically_increasing_id().cast("string"))
    members = members.withColumn("key", F.when(F.col("n").isNull(), F.col("digest")).otherwise(spread))
    found = members.join(others, "key", "left").select(
        "id", "digest", F.coalesce("keep_id", "other_keep").alias("keep_id"), F.coalesce("n", "other_n").alias("n"))
    if (seen.texts or 0) > 1:
        # Different texts share a digest: their rows are told apart by the texts.
        shared = groups.where("n_texts > 1").select("digest")
        rivals = winners.join(shared, "digest", "left_semi")
        found = found.where("n is not null").unionByName(rows.join(rivals, ["digest", "text"]).select("id", "digest", "keep_id", "n"))
    kept = F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False))
    return found.select(F.col("id").alias(id_col), "keep_id", F.col("n").alias("group_size"), kept.alias("kept"), F.col("digest").alias("text_digest"))
