"""Profiles of a ratings table: sizes, per-user and per-item counts and means, skew.

Everything is a grouped aggregation with map-side partial aggregation, so a
user or item that holds a large share of the rows costs one partial row per
map task, not one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per user: rows with a non-null item_id (0 when none)."""
    return ratings.groupBy("user_id").agg(F.count("item_id").alias("n_ratings"))


def item_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per non-null item: all its rows, null ratings included."""
    return ratings.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings")
    )


def user_mean_rating(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.count("rating").alias("n_rated"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )


def item_mean_rating(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count("rating").alias("n_rated"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )


def above(counts: DataFrame, threshold: int, col: str = "n_ratings") -> DataFrame:
    """Rows whose count is strictly greater than ``threshold``."""
    return counts.where(F.col(col) > threshold)


def distinct_ids(ratings: DataFrame) -> DataFrame:
    return ratings.agg(
        F.countDistinct("user_id").alias("n_users"), F.countDistinct("item_id").alias("n_items")
    )


def approx_distinct_ids(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates (duplicate-insensitive) of distinct users and items."""
    return ratings.agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users"),
        F.approx_count_distinct("item_id", rsd).cast("bigint").alias("n_items"),
    )


def _median(col: str):
    # value at position ceil(n/2) of the sorted values; kept as a value->count map, so
    # memory is bounded by the number of distinct counts
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})").cast("bigint")


def _spread(counts: DataFrame, prefix: str, threshold: int, label: str) -> DataFrame:
    return counts.agg(
        F.min("n").cast("bigint").alias(f"{prefix}_min"),
        _median("n").alias(f"{prefix}_median"),
        F.max("n").cast("bigint").alias(f"{prefix}_max"),
        F.count(F.when(F.col("n") > threshold, 1)).alias(label),
        F.lit(1).alias("_one"),
    )


def ratings_profile(ratings: DataFrame, active_over: int = 20, frequent_over: int = 10) -> DataFrame:
    """One row: size, distinct ids, missing ratings, mean rating and count skew."""
    base = ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("item_id").alias("n_items"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("n_null_ratings"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.lit(1).alias("_one"),
    )
    users = _spread(
        user_rating_counts(ratings).withColumnRenamed("n_ratings", "n"), "user", active_over, "n_active_users"
    )
    items = _spread(
        item_rating_counts(ratings).withColumnRenamed("n_ratings", "n"), "item", frequent_over, "n_frequent_items"
    )
    # three one-row aggregates side by side
    return base.join(users, "_one").join(items, "_one").select(
        "n_rows", "n_users", "n_items", "n_null_ratings", "mean_rating",
        "user_min", "user_median", "user_max", "item_min", "item_median", "item_max",
        "n_active_users", "n_frequent_items",
    )


def rating_density(ratings: DataFrame, bins: int = 20) -> DataFrame:
    """Counts by (user-id bin, rating) with both marginals and the grand total (a cube).

    Bins are equal-width over [min user_id, max user_id]; the maximum falls in
    the last bin.  The bin edges are two scalars computed first.
    """
    rated = ratings.where(F.col("rating").isNotNull())
    edges = rated.agg(F.min("user_id").alias("lo"), F.max("user_id").alias("hi")).first()
    if edges is None or edges.lo is None:
        return rated.select(F.lit(None).cast("int").alias("user_bin"), "rating", F.lit(0).cast("bigint").alias("n")).limit(0)
    lo, hi = edges.lo, edges.hi
    if hi == lo:
        b = F.lit(0)
    else:
        raw = F.floor(F.lit(bins) * (F.col("user_id") - F.lit(lo)) / F.lit(float(hi - lo)))
        b = F.least(raw, F.lit(bins - 1))
    binned = rated.select(b.cast("int").alias("user_bin"), "rating")
    return binned.cube("user_bin", "rating").agg(F.count(F.lit(1)).alias("n"))


def activity_quantiles(counts: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-user counts; each value is one of the counts."""
    arr = F.percentile_approx("n_ratings", list(qs), accuracy)
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return counts.agg(F.arrays_zip(q_arr.alias("q"), arr.alias("value")).alias("z")).select(
        F.explode("z").alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value"))


def matrix_shape(train: DataFrame) -> DataFrame:
    return train.agg(
        F.countDistinct("user_id").alias("n_users"), F.countDistinct("item_id").alias("n_items")
    )
