"""Reproducible train / validation / test splits of a ratings table.

The split follows a fixed recipe:

1. support filters: keep rows of items with more than ``min_item`` non-null
   ratings, then (one pass, counts not recomputed) rows of users with more
   than ``min_user`` non-null ratings among those rows;
2. sample a ``fraction`` of users by a salted id hash, and assign each sampled
   eligible user to a cohort 60/20/20 by a second salted hash;
3. take *all* rated rows of the chosen users, rare items included;
4. for validation and test users, number their rows by item id and move the
   even-numbered rows to train (so every held-out user has history);
5. drop held-out rows whose item never occurs in the final train set.

Hashes replace random sampling, so the split is the same on every run, after a
restart and under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.hashing import DEFAULT_SEED, hash01
from tastemap.operators.ranking import balanced_row_number

RATING_COLS = ["user_id", "item_id", "rating", "ts"]


def drop_null_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that carry a rating; everything else unchanged."""
    return ratings.where(F.col("rating").isNotNull())


def supported_items(ratings: DataFrame, min_item: int = 20) -> DataFrame:
    """Items with more than ``min_item`` non-null ratings (repeats count)."""
    return (
        ratings.where(F.col("rating").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > min_item)
        .select("item_id")
    )


def item_support_filter(ratings: DataFrame, min_item: int = 20) -> DataFrame:
    """Rows of the items that :func:`supported_items` lists."""
    return ratings.join(supported_items(ratings, min_item), on="item_id", how="left_semi").select(*ratings.columns)


def user_support_filter(rows: DataFrame, min_user: int = 20) -> DataFrame:
    """Rows of users with more than ``min_user`` non-null ratings in ``rows``."""
    counts = (
        rows.where(F.col("rating").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > min_user)
        .select("user_id")
    )
    return rows.join(counts, on="user_id", how="left_semi").select(*rows.columns)


def sample_users(ratings: DataFrame, fraction: float = 0.5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Distinct users whose salted hash falls below ``fraction``."""
    return (
        ratings.select("user_id")
        .where(hash01("sample", "user_id", seed) < fraction)
        .distinct()
    )


def sampled_user_ratings(
    ratings: DataFrame,
    min_item: int = 20,
    min_user: int = 20,
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rated rows of sampled users that survive both support filters."""
    eligible = user_support_filter(item_support_filter(ratings, min_item), min_user)
    return eligible.where(
        F.col("rating").isNotNull() & (hash01("sample", "user_id", seed) < fraction)
    ).select(*RATING_COLS)


def eligible_users(
    ratings: DataFrame,
    min_item: int = 20,
    min_user: int = 20,
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The users of :func:`sampled_user_ratings`, from counts alone: their rows are not read back."""
    sampled = ratings.where(F.col("rating").isNotNull() & (hash01("sample", "user_id", seed) < fraction))
    supported = supported_items(ratings, min_item)
    counts = sampled.join(supported, on="item_id", how="left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > min_user).select("user_id")


def split_users(
    users: DataFrame,
    weights: tuple[float, float, float] = (0.6, 0.2, 0.2),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each user of ``users`` (rows may repeat) to 'train', 'validation' or 'test'."""
    train_cut = weights[0] / sum(weights)
    val_cut = (weights[0] + weights[1]) / sum(weights)
    h = hash01("cohort", "user_id", seed)
    return (
        users.select("user_id")
        .distinct()
        .select(
            "user_id",
            F.when(h < train_cut, "train").when(h < val_cut, "validation").otherwise("test").alias("cohort"),
        )
    )


def cohort_ratings(ratings: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Every raw row of each cohort's users, with the cohort; rare items return."""
    return ratings.select(*RATING_COLS).join(cohorts, on="user_id", how="inner").select(
        *RATING_COLS, "cohort"
    )


def _usable(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("rating").isNotNull() & F.col("item_id").isNotNull())


def user_row_number(cohort_rows: DataFrame) -> DataFrame:
    """Number each held-out user's usable rows by item_id, ts, rating (from 1)."""
    held = _usable(cohort_rows).where(F.col("cohort").isin("validation", "test"))
    numbered = balanced_row_number(held, ["user_id"], ["item_id", "ts", "rating"], "row_num")
    return numbered.select("user_id", "row_num", "item_id", "rating", "ts", "cohort")


def parity_holdout(numbered: DataFrame) -> DataFrame:
    """Even-numbered rows go to train; odd ones stay in the user's cohort."""
    return numbered.withColumn(
        "split", F.when(F.col("row_num") % 2 == 0, F.lit("train")).otherwise(F.col("cohort"))
    ).select("user_id", "row_num", "item_id", "rating", "ts", "split")


def merge_train(cohort_rows: DataFrame, holdout: DataFrame) -> DataFrame:
    """Train cohort's usable rows plus the held-out users' even rows (UNION ALL)."""
    base = _usable(cohort_rows).where(F.col("cohort") == "train").select(*RATING_COLS)
    moved = holdout.where(F.col("split") == "train").select(*RATING_COLS)
    return base.unionByName(moved)


def warm_item_filter(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Held-out rows whose item occurs in ``train``."""
    kept = holdout.where(F.col("split") != "train")
    items = train.select("item_id").distinct()
    return kept.join(items, on="item_id", how="left_semi").select(*RATING_COLS, "split")


def split_ratings(
    ratings: DataFrame,
    min_item: int = 20,
    min_user: int = 20,
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
    weights: tuple[float, float, float] = (0.6, 0.2, 0.2),
) -> DataFrame:
    """All split rows with a ``split`` column ('train', 'validation', 'test')."""
    return split_cohort_rows(chosen_user_rows(ratings, min_item, min_user, fraction, seed, weights))


def chosen_user_rows(
    ratings: DataFrame,
    min_item: int = 20,
    min_user: int = 20,
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
    weights: tuple[float, float, float] = (0.6, 0.2, 0.2),
) -> DataFrame:
    """All raw rows of the chosen users, with their cohort (steps 1-3 of the recipe)."""
    ratings = ratings.select(*RATING_COLS)
    cohorts = split_users(eligible_users(ratings, min_item, min_user, fraction, seed), weights, seed)
    return cohort_ratings(ratings, cohorts)


def split_cohort_rows(rows: DataFrame) -> DataFrame:
    """Steps 4-5 of the recipe over the chosen users' rows (read twice: persist them first)."""
    holdout = parity_holdout(user_row_number(rows))
    train = merge_train(rows, holdout)
    heldout = warm_item_filter(holdout, train)
    return train.withColumn("split", F.lit("train")).unionByName(heldout)
