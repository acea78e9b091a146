"""Popularity baseline evaluation and its stages as queries over a data folder.

The baseline recommends every held-out user the same 100 best-rated train
items (seen items kept); truth is each user's 100 best-rated held-out items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import metrics as M
from tastemap.operators import popularity as PO
from tastemap.plans.splitting import SPLIT_STAGES_SQL, prepared_split, prepared_split_path, read_split
from tastemap.sources.tables import overwrite_parquet

K = 100


def run_popularity_eval(spark: SparkSession, split_path: str, out_path: str | None = None, k: int = K) -> DataFrame:
    """Score the popularity list on validation and test of a written split.

    Returns (split, n_users, precision, map, ndcg); when ``out_path`` is given the
    metrics are also written there as Parquet.
    """
    train = read_split(spark, split_path, "train")
    heldout = read_split(spark, split_path).where(F.col("split") != "train")
    top = PO.popularity_top_k(train, k)
    truth_rows = M.user_top_k(heldout, k)
    result = M.mean_scores(PO.global_list_scores(top, truth_rows, k), ["split"])
    if out_path:
        overwrite_parquet(result, out_path)
        result = spark.read.parquet(out_path)
    return result.select("split", "n_users", "precision", "map", "ndcg")


def _train(spark, data_dir):
    return prepared_split(spark, data_dir).where(F.col("split") == "train")


def _heldout(spark, data_dir):
    return prepared_split(spark, data_dir).where(F.col("split") != "train")


def popularity_eval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_popularity_eval(spark, prepared_split_path(spark, data_dir))


def popularity_top_k_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PO.popularity_top_k(_train(spark, data_dir), K)


def global_item_list_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return PO.global_item_list(popularity_top_k_table(spark, data_dir))


def user_top_k_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.user_top_k(_heldout(spark, data_dir), K)


def user_truth_sets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.user_truth_sets(user_top_k_table(spark, data_dir)).select("split", "user_id", "items", "n_items")


def attach_global_list_table(spark: SparkSession, data_dir: str) -> DataFrame:
    users = user_top_k_table(spark, data_dir).select("split", "user_id").distinct()
    out = PO.attach_global_list(users, popularity_top_k_table(spark, data_dir))
    return out.select("split", "user_id", "pos", "item_id")


def per_user_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    top = popularity_top_k_table(spark, data_dir)
    scores = PO.global_list_scores(top, user_top_k_table(spark, data_dir), K)
    return scores.select("split", "user_id", "n_truth", "n_hits", "precision", "ap", "ndcg")


def _validation_means(spark, data_dir):
    per_user = per_user_metrics_table(spark, data_dir).where(F.col("split") == "validation")
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.avg("precision"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.avg("ap"), F.lit(0.0)).alias("map"),
        F.coalesce(F.avg("ndcg"), F.lit(0.0)).alias("ndcg"),
    )


def precision_at_k_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validation_means(spark, data_dir).select("n_users", "precision")


def map_at_k_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validation_means(spark, data_dir).select("n_users", "map")


def ndcg_at_k_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validation_means(spark, data_dir).select("n_users", "ndcg")


#: DuckDB statement of the popularity list, truth and per-user metrics, after the split stages.
POPULARITY_STAGES_SQL = SPLIT_STAGES_SQL + """,
item_means AS (
  SELECT item_id, avg(CAST(rating AS DOUBLE)) AS score, count(*) AS n_ratings
  FROM split_rows WHERE split = 'train' GROUP BY item_id),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS pos, item_id, score, n_ratings
  FROM item_means QUALIFY pos <= 100),
truth_rows AS (
  SELECT split, user_id,
         CAST(row_number() OVER (PARTITION BY split, user_id ORDER BY rating DESC, item_id) AS INTEGER) AS pos,
         item_id, rating
  FROM split_rows WHERE split <> 'train' QUALIFY pos <= 100),
truth AS (
  SELECT split, user_id, list(DISTINCT item_id ORDER BY item_id) AS items,
         CAST(count(DISTINCT item_id) AS INTEGER) AS n_items
  FROM truth_rows GROUP BY split, user_id),
truth_items AS (SELECT DISTINCT split, user_id, item_id FROM truth_rows),
ideal AS (
  SELECT j AS m, sum(1 / log2(j + 1)) OVER (ORDER BY j ROWS UNBOUNDED PRECEDING) AS idcg
  FROM range(1, 101) r(j)),
pop_hits AS (SELECT t.split, t.user_id, p.pos FROM truth_items t JOIN top p USING (item_id)),
pop_terms AS (
  SELECT split, user_id, pos, row_number() OVER (PARTITION BY split, user_id ORDER BY pos) AS upto FROM pop_hits),
pop_user AS (
  SELECT split, user_id, count(*) AS n_hits, sum(upto / pos) AS ap_sum, sum(1 / log2(pos + 1)) AS dcg
  FROM pop_terms GROUP BY split, user_id),
per_user AS (
  SELECT t.split, t.user_id, t.n_items AS n_truth, CAST(coalesce(h.n_hits, 0) AS INTEGER) AS n_hits,
         coalesce(h.n_hits, 0) / 100.0 AS precision,
         coalesce(h.ap_sum, 0) / least(t.n_items, 100) AS ap,
         coalesce(h.dcg, 0) / i.idcg AS ndcg
  FROM truth t LEFT JOIN pop_user h USING (split, user_id)
  JOIN ideal i ON i.m = least(t.n_items, 100))
"""

POPULARITY_EVAL_SQL = POPULARITY_STAGES_SQL + """
SELECT split, count(*) AS n_users, avg(precision) AS precision, avg(ap) AS map, avg(ndcg) AS ndcg
FROM per_user GROUP BY split"""
POPULARITY_TOP_K_SQL = POPULARITY_STAGES_SQL + "SELECT * FROM top"
GLOBAL_ITEM_LIST_SQL = POPULARITY_STAGES_SQL + "SELECT list(item_id ORDER BY pos) AS items FROM top"
USER_TOP_K_SQL = POPULARITY_STAGES_SQL + "SELECT * FROM truth_rows"
USER_TRUTH_SETS_SQL = POPULARITY_STAGES_SQL + "SELECT * FROM truth"
ATTACH_GLOBAL_LIST_SQL = POPULARITY_STAGES_SQL + """
SELECT t.split, t.user_id, p.pos, p.item_id FROM truth t, top p"""
PER_USER_METRICS_SQL = POPULARITY_STAGES_SQL + "SELECT * FROM per_user"
PRECISION_AT_K_SQL = POPULARITY_STAGES_SQL + """
SELECT count(*) AS n_users, coalesce(avg(precision), 0) AS precision FROM per_user WHERE split = 'validation'"""
MAP_AT_K_SQL = POPULARITY_STAGES_SQL + """
SELECT count(*) AS n_users, coalesce(avg(ap), 0) AS map FROM per_user WHERE split = 'validation'"""
NDCG_AT_K_SQL = POPULARITY_STAGES_SQL + """
SELECT count(*) AS n_users, coalesce(avg(ndcg), 0) AS ndcg FROM per_user WHERE split = 'validation'"""
