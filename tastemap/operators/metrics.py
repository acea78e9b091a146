"""Top-k truth sets and ranking metrics (precision, AP, NDCG at k) as DataFrame jobs.

For one user, with ranked list R cut at k, truth set G and hit(i) = 1 when
R[i] is in G (positions from 1):

* precision@k = sum(hit) / k   (k even when R is shorter)
* AP@k        = sum(hit(i) * hits_up_to(i) / i) / min(|G|, k)
* NDCG@k      = sum(hit(i) / log2(i + 1)) / sum(1 / log2(j + 1), j = 1..min(|G|, k))

Relevance is binary and a user without hits scores 0 and stays in the mean.
Metrics are computed from *hit rows* only (a join of lists with truth on the
item), so nothing scales with users x list length beyond the lists themselves
and each per-user window holds at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.ranking import top_k_per_group


def user_top_k(heldout: DataFrame, k: int = 100, group: tuple[str, ...] = ("split", "user_id")) -> DataFrame:
    """Each held-out user's k best-rated rows (rating desc, item_id asc), numbered ``pos``."""
    ranked = top_k_per_group(heldout, list(group), [F.desc("rating"), F.asc("item_id")], k)
    return ranked.select(*group, "pos", "item_id", "rating")


def user_truth_sets(truth_rows: DataFrame, group: tuple[str, ...] = ("split", "user_id")) -> DataFrame:
    """One row per user: ascending distinct ``items`` and their number ``n_items``."""
    return truth_rows.groupBy(*group).agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    ).withColumn("n_items", F.size("items").cast("int"))


def truth_items(truth_rows: DataFrame, group: tuple[str, ...] = ("split", "user_id")) -> DataFrame:
    """Distinct (group..., item_id) rows of the truth."""
    return truth_rows.select(*group, "item_id").distinct()


def truth_sizes(truth_rows: DataFrame, group: tuple[str, ...] = ("split", "user_id")) -> DataFrame:
    return truth_rows.groupBy(*group).agg(F.countDistinct("item_id").cast("int").alias("n_truth"))


def ideal_dcg(m: Column) -> Column:
    """sum over j = 1..m of 1/log2(j + 1), as a built-in array aggregate."""
    return F.aggregate(
        F.sequence(F.lit(1), m), F.lit(0.0), lambda acc, j: acc + F.lit(1.0) / F.log2(j + F.lit(1))
    )


def per_user_scores(
    hits: DataFrame, users: DataFrame, k: int = 100, group: tuple[str, ...] = ("split", "user_id")
) -> DataFrame:
    """Precision, AP and NDCG per user.

    ``hits`` holds (group..., pos) for every list position 1..k whose item is in
    the user's truth set; ``users`` holds (group..., n_truth) for every scored
    user.  Users missing from ``hits`` score 0.
    """
    g = list(group)
    w = Window.partitionBy(*g).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    terms = (
        hits.where(F.col("pos") <= k)
        .withColumn("_upto", F.count(F.lit(1)).over(w))
        .groupBy(*g)
        .agg(
            F.count(F.lit(1)).alias("_hits"),
            F.sum(F.col("_upto") / F.col("pos")).alias("_ap"),
            F.sum(F.lit(1.0) / F.log2(F.col("pos") + F.lit(1))).alias("_dcg"),
        )
    )
    m = F.least(F.col("n_truth"), F.lit(k))
    return (
        users.join(terms, on=g, how="left")
        .select(
            *g,
            F.col("n_truth").cast("int").alias("n_truth"),
            F.coalesce(F.col("_hits"), F.lit(0)).cast("int").alias("n_hits"),
            (F.coalesce(F.col("_hits"), F.lit(0)) / F.lit(float(k))).alias("precision"),
            (F.coalesce(F.col("_ap"), F.lit(0.0)) / m).alias("ap"),
            (F.coalesce(F.col("_dcg"), F.lit(0.0)) / ideal_dcg(m)).alias("ndcg"),
        )
    )


def mean_scores(per_user: DataFrame, by: list[str]) -> DataFrame:
    """Unweighted means over users: n_users, precision, map, ndcg."""
    return per_user.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("precision").alias("precision"),
        F.avg("ap").alias("map"),
        F.avg("ndcg").alias("ndcg"),
    )


def list_hits(recs: DataFrame, truth_rows: DataFrame, k: int = 100,
              group: tuple[str, ...] = ("split", "user_id")) -> DataFrame:
    """Hit rows of per-user lists: recs (user_id, pos, item_id) against truth items."""
    t = truth_items(truth_rows, group)
    return recs.where(F.col("pos") <= k).select("user_id", "pos", "item_id").join(
        t, on=["user_id", "item_id"], how="inner"
    ).select(*group, "pos")


def score_lists(recs: DataFrame, truth_rows: DataFrame, known: DataFrame, k: int = 100,
                group: tuple[str, ...] = ("split", "user_id")) -> DataFrame:
    """Per-user scores of per-user lists, over the users with truth whom the model knows.

    ``known`` holds those users' ids; taking them from the lists would compute the lists twice.
    """
    users = truth_sizes(truth_rows, group).join(known.select("user_id"), on="user_id", how="left_semi")
    return per_user_scores(list_hits(recs, truth_rows, k, group), users, k, group)


def rmse(pred: DataFrame, by: list[str], prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """Root mean squared error per group, with the row count."""
    err = F.col(prediction) - F.col(label).cast("double")
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(err * err)).alias("rmse")
    )
