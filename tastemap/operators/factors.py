"""Recommendations and predictions from latent factor tables.

Factor tables hold ``(id, features ARRAY<FLOAT>)``; a user's score for an item
is the dot product of the two vectors, computed in double precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.vectors import dot
from tastemap.operators import metrics as M
from tastemap.operators.ranking import balanced_row_number
from tastemap.operators.scoring import top_k_scores


def factor_top_k(user_vectors: DataFrame, item_vectors: DataFrame, k: int = 100) -> DataFrame:
    """Top k items per user by dot product (ties to smaller item_id); seen items stay in."""
    return top_k_scores(user_vectors, item_vectors, k)


def exclude_seen_top_k(
    user_vectors: DataFrame, item_vectors: DataFrame, train: DataFrame, k: int = 100
) -> DataFrame:
    """Top k items per user after removing the items the user has train rows for."""
    seen = train.select("user_id", "item_id").distinct()
    return top_k_scores(user_vectors, item_vectors, k, seen=seen)


def recommendation_arrays(recs: DataFrame) -> DataFrame:
    """Per user: ordered (item_id, score) structs and the plain ordered item ids."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", "item_id", "score")))
    return recs.groupBy("user_id").agg(ordered.alias("_r")).select(
        "user_id",
        F.transform("_r", lambda s: F.struct(s["item_id"].alias("item_id"), s["score"].alias("score"))).alias(
            "recommendations"
        ),
        F.transform("_r", lambda s: s["item_id"]).alias("item_ids"),
    )


def predict_pairs(pairs: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Dot-product prediction for each pair whose user and item both have vectors."""
    u = user_vectors.select("user_id", F.col("features").alias("_u"))
    i = item_vectors.select("item_id", F.col("features").alias("_i"))
    return pairs.join(u, "user_id").join(i, "item_id").withColumn("prediction", dot(F.col("_u"), F.col("_i"))).drop(
        "_u", "_i"
    )


def heldout_predictions(heldout: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """One prediction per distinct held-out (user, item) pair with both vectors."""
    pairs = heldout.select("split", "user_id", "item_id").distinct()
    return predict_pairs(pairs, user_vectors, item_vectors).select("split", "user_id", "item_id", "prediction")


def heldout_rmse(heldout: DataFrame, predictions: DataFrame) -> DataFrame:
    """RMSE per split over held-out rows (repeats count) that have a prediction."""
    joined = heldout.join(predictions.drop("split"), on=["user_id", "item_id"], how="inner")
    return M.rmse(joined, ["split"]).select("split", "n_rows", "rmse")


def pair_lists_with_truth(recs: DataFrame, truth_sets: DataFrame) -> DataFrame:
    """Inner pairing of each user's ordered list with the user's truth set."""
    lists = recommendation_arrays(recs).select("user_id", F.col("item_ids").alias("recs"))
    return lists.join(truth_sets.select("user_id", F.col("items").alias("truth")), on="user_id", how="inner")


def id_index(train: DataFrame) -> DataFrame:
    """Dense 0-based indices for train users and items, in ascending id order.

    Ids are numbered with a range-partitioned row number, so no single task
    sees all ids.
    """
    def number(col, kind):
        ids = train.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()
        n = balanced_row_number(ids, [], ["id"], "_rn")
        return n.select(F.lit(kind).alias("kind"), "id", (F.col("_rn") - 1).cast("int").alias("idx"))

    return number("user_id", "user").unionByName(number("item_id", "item"))


def implicit_interactions(train: DataFrame, index: DataFrame) -> DataFrame:
    """Every distinct train pair as a positive of value 1.0, in index space."""
    pairs = train.select("user_id", "item_id").distinct()
    return _to_index(pairs, index).select("user_idx", "item_idx", F.lit(1.0).alias("value"))


def _to_index(rows: DataFrame, index: DataFrame) -> DataFrame:
    users = index.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    items = index.where(F.col("kind") == "item").select(F.col("id").alias("item_id"), F.col("idx").alias("item_idx"))
    return rows.join(users, "user_id").join(items, "item_id")


def relevant_interactions(heldout: DataFrame, index: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Held-out ratings >= threshold with indexed ids, summed per (split, user_idx, item_idx)."""
    kept = _to_index(heldout.where(F.col("rating") >= threshold), index)
    return kept.groupBy("split", "user_idx", "item_idx").agg(
        F.sum(F.col("rating").cast("double")).alias("value")
    )


def relevant_items(relevant: DataFrame, index: DataFrame) -> DataFrame:
    """Relevant (split, user_id, item_id) rows, mapped back from index space."""
    users = index.where(F.col("kind") == "user").select(F.col("idx").alias("user_idx"), F.col("id").alias("user_id"))
    items = index.where(F.col("kind") == "item").select(F.col("idx").alias("item_idx"), F.col("id").alias("item_id"))
    return relevant.join(users, "user_idx").join(items, "item_idx").select("split", "user_id", "item_id")


def precision_unseen(lists: DataFrame, relevant: DataFrame, users_with_vectors: DataFrame, k: int = 100) -> DataFrame:
    """Mean precision at k per split of unseen-item lists against relevant sets.

    Users with an empty relevant set or outside ``users_with_vectors`` are left out.
    """
    rel = relevant.select("split", "user_id", "item_id").distinct().join(
        users_with_vectors.select("user_id"), "user_id", "left_semi"
    )
    hits = lists.where(F.col("pos") <= k).select("user_id", "item_id").join(rel, ["user_id", "item_id"])
    per_user = rel.select("split", "user_id").distinct().join(
        hits.groupBy("split", "user_id").agg(F.count(F.lit(1)).alias("_h")), ["split", "user_id"], "left"
    ).select("split", "user_id", (F.coalesce(F.col("_h"), F.lit(0)) / F.lit(float(k))).alias("precision"))
    return per_user.groupBy("split").agg(F.count(F.lit(1)).alias("n_users"), F.avg("precision").alias("precision"))


def popularity_unseen_top_k(users: DataFrame, ranking: DataFrame, train: DataFrame, k: int = 100) -> DataFrame:
    """The popularity ranking minus each user's train items, cut at k.

    The ranking is scored as a one-dimensional catalogue (feature = mean score),
    so the order is score descending, then item_id ascending.
    """
    q = users.select("user_id", F.array(F.lit(1.0).cast("float")).alias("features"))
    cat = ranking.select("item_id", F.array(F.col("score")).alias("features"))
    seen = train.select("user_id", "item_id").distinct()
    return top_k_scores(q, cat, k, seen=seen)
