"""Profiling queries over the ``ratings`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import profile as PR
from tastemap.plans.splitting import SPLIT_STAGES_SQL, prepared_split
from tastemap.sources.tables import read_ratings, table_path


def _ratings(spark, data_dir):
    return read_ratings(spark, table_path(data_dir, "ratings"))


def ratings_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.ratings_profile(_ratings(spark, data_dir))


def distinct_ids_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.distinct_ids(_ratings(spark, data_dir))


def approx_distinct_ids_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.approx_distinct_ids(_ratings(spark, data_dir))


def user_rating_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.user_rating_counts(_ratings(spark, data_dir))


def item_rating_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.item_rating_counts(_ratings(spark, data_dir))


def user_mean_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.user_mean_rating(_ratings(spark, data_dir))


def item_mean_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.item_mean_rating(_ratings(spark, data_dir))


def active_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.above(PR.user_rating_counts(_ratings(spark, data_dir)), 20)


def frequent_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.above(PR.item_rating_counts(_ratings(spark, data_dir)), 10)


def rating_density_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.rating_density(_ratings(spark, data_dir))


def user_activity_quantiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.activity_quantiles(PR.user_rating_counts(_ratings(spark, data_dir)))


def matrix_shape_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.matrix_shape(prepared_split(spark, data_dir).where(F.col("split") == "train"))


USER_RATING_COUNTS_SQL = "SELECT user_id, count(item_id) AS n_ratings FROM ratings GROUP BY user_id"
ITEM_RATING_COUNTS_SQL = (
    "SELECT item_id, count(*) AS n_ratings FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id"
)
USER_MEAN_RATING_SQL = (
    "SELECT user_id, count(rating) AS n_rated, avg(CAST(rating AS DOUBLE)) AS mean_rating "
    "FROM ratings GROUP BY user_id"
)
ITEM_MEAN_RATING_SQL = (
    "SELECT item_id, count(rating) AS n_rated, avg(CAST(rating AS DOUBLE)) AS mean_rating "
    "FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id"
)
ACTIVE_USERS_SQL = f"SELECT * FROM ({USER_RATING_COUNTS_SQL}) WHERE n_ratings > 20"
FREQUENT_ITEMS_SQL = f"SELECT * FROM ({ITEM_RATING_COUNTS_SQL}) WHERE n_ratings > 10"
DISTINCT_IDS_SQL = "SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM ratings"
MATRIX_SHAPE_SQL = SPLIT_STAGES_SQL + (
    "SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM train"
)
RATINGS_PROFILE_SQL = f"""
WITH uc AS ({USER_RATING_COUNTS_SQL}), ic AS ({ITEM_RATING_COUNTS_SQL}),
us AS (SELECT min(n_ratings) AS user_min, quantile_disc(n_ratings, 0.5) AS user_median,
              max(n_ratings) AS user_max, count(*) FILTER (WHERE n_ratings > 20) AS n_active_users FROM uc),
its AS (SELECT min(n_ratings) AS item_min, quantile_disc(n_ratings, 0.5) AS item_median,
               max(n_ratings) AS item_max, count(*) FILTER (WHERE n_ratings > 10) AS n_frequent_items FROM ic),
base AS (SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
                count(*) FILTER (WHERE rating IS NULL) AS n_null_ratings,
                avg(CAST(rating AS DOUBLE)) AS mean_rating FROM ratings)
SELECT n_rows, n_users, n_items, n_null_ratings, mean_rating, user_min, user_median, user_max,
       item_min, item_median, item_max, n_active_users, n_frequent_items FROM base, us, its
"""
RATING_DENSITY_SQL = """
WITH rated AS (SELECT user_id, rating FROM ratings WHERE rating IS NOT NULL),
e AS (SELECT min(user_id) AS lo, max(user_id) AS hi FROM rated),
b AS (SELECT CAST(CASE WHEN e.hi = e.lo THEN 0
                       ELSE least(floor(20 * (user_id - e.lo) / CAST(e.hi - e.lo AS DOUBLE)), 19) END AS INTEGER)
             AS user_bin, rating FROM rated, e)
SELECT user_bin, rating, count(*) AS n FROM b GROUP BY CUBE (user_bin, rating)
"""
