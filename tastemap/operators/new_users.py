"""Recommendations for users whom a fitted model has never seen, without fitting it again.

The item vectors stay as they are.  A new user's vector is the one that predicts the
user's own ratings best, under the regularisation that the model was fitted with: the
same small system of equations that a fit solves for each user in every sweep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.models import half_step
from tastemap.operators.scoring import top_k_scores
from tastemap.sources.releases import stored


def fold_in_users(ratings: DataFrame, item_vectors: DataFrame, reg: float = 0.01) -> DataFrame:
    """Vector (user_id, features) of every user of ``ratings``, given the items' vectors.

    A user's vector x minimises the sum of (rating - x . y)^2 over the user's n rated
    rows plus reg * n * |x|^2, where y is the item's vector.  Repeated rows count again.
    Rows without a rating or whose item has no vector are left out, and so are users
    who have no other rows.
    """
    items = item_vectors.select(F.col("item_id").alias("id"), F.col("features").cast("array<double>").alias("features")).dropna()
    dims = items.select(F.max(F.size("features"))).first()[0] or 0
    rated = ratings.select("user_id", "item_id", "rating").dropna()
    return half_step(rated, "user_id", items, "item_id", dims, reg).select(F.col("id").alias("user_id"), "features")


def recommend_new_users(ratings: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame, k: int = 100, reg: float = 0.01) -> DataFrame:
    """Top k unseen items (user_id, pos, item_id, score) for users without a vector.

    An item counts as seen if the user has any row for it, also one without a rating.
    """
    theirs = ratings.join(user_vectors.select("user_id"), "user_id", "left_anti")
    vectors = stored(fold_in_users(theirs, item_vectors, reg), "new-user-vectors")
    seen = theirs.select("user_id", "item_id").where("item_id is not null").distinct()
    return top_k_scores(vectors, item_vectors, k, seen=seen)
