"""Queries over exported factor tables (``user_vectors``, ``item_vectors``) and the split.

They answer: what would the factor model recommend, how good are those lists
under the explicit protocol (seen items kept, top-100 truth) and the implicit
protocol (seen items removed, truth = held-out ratings >= 2), and how close are
its rating predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import factors as FA
from tastemap.operators import metrics as M
from tastemap.operators import popularity as PO
from tastemap.plans.popularity_jobs import POPULARITY_STAGES_SQL
from tastemap.plans.splitting import prepared_split
from tastemap.sources.tables import read_table

K = 100


def _vectors(spark, data_dir):
    return read_table(spark, data_dir, "user_vectors"), read_table(spark, data_dir, "item_vectors")


def _split(spark, data_dir):
    s = prepared_split(spark, data_dir)
    return s.where(F.col("split") == "train"), s.where(F.col("split") != "train")


def _judged(users: DataFrame, truth: DataFrame) -> DataFrame:
    """Vectors of the users who have truth: nobody else needs a list in an evaluation."""
    return users.join(truth.select("user_id"), "user_id", "left_semi")


def factor_top_k_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u, i = _vectors(spark, data_dir)
    return FA.factor_top_k(u, i, K)


def rec_item_ids_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return FA.recommendation_arrays(factor_top_k_table(spark, data_dir))


def exclude_seen_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u, i = _vectors(spark, data_dir)
    train, _ = _split(spark, data_dir)
    return FA.exclude_seen_top_k(u, i, train, K)


def als_predict_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u, i = _vectors(spark, data_dir)
    _, heldout = _split(spark, data_dir)
    return FA.heldout_predictions(heldout, u, i)


def rmse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u, i = _vectors(spark, data_dir)
    _, heldout = _split(spark, data_dir)
    return FA.heldout_rmse(heldout, FA.heldout_predictions(heldout, u, i))


def factor_recs_eval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u, i = _vectors(spark, data_dir)
    _, heldout = _split(spark, data_dir)
    truth = M.user_top_k(heldout, K)
    per_user = M.score_lists(FA.factor_top_k(_judged(u, heldout), i, K), truth, u, K)
    return M.mean_scores(per_user, ["split"]).select("split", "n_users", "precision", "map", "ndcg")


def pair_recs_with_truth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u, i = _vectors(spark, data_dir)
    _, heldout = _split(spark, data_dir)
    truth = M.user_truth_sets(M.user_top_k(heldout, K)).where(F.col("split") == "validation")
    judged = _judged(u, heldout.where(F.col("split") == "validation"))
    return FA.pair_lists_with_truth(FA.factor_top_k(judged, i, K), truth)


def id_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _split(spark, data_dir)
    return FA.id_index(train)


def implicit_interactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _split(spark, data_dir)
    return FA.implicit_interactions(train, FA.id_index(train))


def relevant_interactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    train, heldout = _split(spark, data_dir)
    return FA.relevant_interactions(heldout, FA.id_index(train)).select("split", "user_idx", "item_idx", "value")


def precision_at_k_unseen_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u, i = _vectors(spark, data_dir)
    train, heldout = _split(spark, data_dir)
    index = FA.id_index(train)
    relevant = FA.relevant_items(FA.relevant_interactions(heldout, index), index)
    lists = FA.exclude_seen_top_k(_judged(u, heldout), i, train, K)
    return FA.precision_unseen(lists, relevant, u, K).select("split", "n_users", "precision")


def compare_recommenders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    u, i = _vectors(spark, data_dir)
    train, heldout = _split(spark, data_dir)
    truth = M.user_top_k(heldout, K)
    users = M.truth_sizes(truth).join(u.select("user_id"), "user_id", "left_semi")
    factor_lists = FA.exclude_seen_top_k(_judged(u, heldout), i, train, K)
    pop_lists = FA.popularity_unseen_top_k(users.select("user_id").distinct(), PO.item_scores(train), train, K)
    out = None
    for name, lists in (("factors", factor_lists), ("popularity", pop_lists)):
        per_user = M.per_user_scores(M.list_hits(lists, truth, K), users, K)
        scored = M.mean_scores(per_user, ["split"]).withColumn("model", F.lit(name))
        out = scored if out is None else out.unionByName(scored)
    return out.select("split", "model", "n_users", "precision", "map", "ndcg")


def _list_metrics_sql(name: str, lst: str, user_filter: str) -> str:
    return f""",
{name}_hits AS (
  SELECT t.split, t.user_id, l.pos FROM truth_items t JOIN {lst} l ON l.user_id = t.user_id AND l.item_id = t.item_id),
{name}_terms AS (
  SELECT split, user_id, pos, row_number() OVER (PARTITION BY split, user_id ORDER BY pos) AS upto FROM {name}_hits),
{name}_agg AS (
  SELECT split, user_id, count(*) AS n_hits, sum(upto / pos) AS ap_sum, sum(1 / log2(pos + 1)) AS dcg
  FROM {name}_terms GROUP BY split, user_id),
{name}_user AS (
  SELECT t.split, t.user_id, coalesce(h.n_hits, 0) / 100.0 AS precision,
         coalesce(h.ap_sum, 0) / least(t.n_items, 100) AS ap, coalesce(h.dcg, 0) / i.idcg AS ndcg
  FROM truth t LEFT JOIN {name}_agg h USING (split, user_id) JOIN ideal i ON i.m = least(t.n_items, 100)
  WHERE t.user_id IN ({user_filter}))"""


#: DuckDB statement of factor scores, lists with and without seen items, and index maps.
FACTOR_STAGES_SQL = POPULARITY_STAGES_SQL + """,
scores AS (
  SELECT u.user_id, i.item_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
  FROM user_vectors u CROSS JOIN item_vectors i),
ftop AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS pos,
         item_id, score FROM scores QUALIFY pos <= 100),
seen AS (SELECT DISTINCT user_id, item_id FROM train),
unseen AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS pos,
         item_id, score FROM scores s
  WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = s.user_id AND x.item_id = s.item_id)
  QUALIFY pos <= 100),
uidx AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
         FROM (SELECT DISTINCT user_id FROM train)),
iidx AS (SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS idx
         FROM (SELECT DISTINCT item_id FROM train)),
heldout_pairs AS (SELECT DISTINCT split, user_id, item_id FROM split_rows WHERE split <> 'train'),
preds AS (
  SELECT p.split, p.user_id, p.item_id,
         list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS prediction
  FROM heldout_pairs p JOIN user_vectors u USING (user_id) JOIN item_vectors i USING (item_id)),
relevant AS (
  SELECT s.split, u.idx AS user_idx, i.idx AS item_idx, sum(CAST(s.rating AS DOUBLE)) AS value,
         s.user_id, s.item_id
  FROM split_rows s JOIN uidx u USING (user_id) JOIN iidx i USING (item_id)
  WHERE s.split <> 'train' AND s.rating >= 2
  GROUP BY s.split, u.idx, i.idx, s.user_id, s.item_id)"""

FACTOR_TOP_K_SQL = FACTOR_STAGES_SQL + "\nSELECT * FROM ftop"
EXCLUDE_SEEN_SQL = FACTOR_STAGES_SQL + "\nSELECT * FROM unseen"
REC_ITEM_IDS_SQL = FACTOR_STAGES_SQL + """
SELECT user_id,
       list({'item_id': item_id, 'score': score} ORDER BY pos) AS recommendations,
       list(item_id ORDER BY pos) AS item_ids
FROM ftop GROUP BY user_id"""
ALS_PREDICT_SQL = FACTOR_STAGES_SQL + "\nSELECT * FROM preds"
RMSE_SQL = FACTOR_STAGES_SQL + """
SELECT s.split, count(*) AS n_rows, sqrt(avg((p.prediction - s.rating) * (p.prediction - s.rating))) AS rmse
FROM split_rows s JOIN preds p ON p.user_id = s.user_id AND p.item_id = s.item_id
WHERE s.split <> 'train' GROUP BY s.split"""
FACTOR_RECS_EVAL_SQL = FACTOR_STAGES_SQL + _list_metrics_sql("f", "ftop", "SELECT user_id FROM ftop") + """
SELECT split, count(*) AS n_users, avg(precision) AS precision, avg(ap) AS map, avg(ndcg) AS ndcg
FROM f_user GROUP BY split"""
PAIR_RECS_WITH_TRUTH_SQL = FACTOR_STAGES_SQL + """
SELECT l.user_id, l.recs, t.items AS truth
FROM (SELECT user_id, list(item_id ORDER BY pos) AS recs FROM ftop GROUP BY user_id) l
JOIN truth t ON t.user_id = l.user_id AND t.split = 'validation'"""
ID_INDEX_SQL = FACTOR_STAGES_SQL + """
SELECT 'user' AS kind, user_id AS id, idx FROM uidx UNION ALL SELECT 'item', item_id, idx FROM iidx"""
IMPLICIT_INTERACTIONS_SQL = FACTOR_STAGES_SQL + """
SELECT u.idx AS user_idx, i.idx AS item_idx, 1.0::DOUBLE AS value
FROM seen s JOIN uidx u USING (user_id) JOIN iidx i USING (item_id)"""
RELEVANT_INTERACTIONS_SQL = FACTOR_STAGES_SQL + """
SELECT split, user_idx, item_idx, sum(value) AS value FROM relevant GROUP BY split, user_idx, item_idx"""
PRECISION_AT_K_UNSEEN_SQL = FACTOR_STAGES_SQL + """,
rel AS (SELECT DISTINCT split, user_id, item_id FROM relevant
        WHERE user_id IN (SELECT user_id FROM user_vectors)),
pu AS (SELECT r.split, r.user_id, count(l.item_id) / 100.0 AS precision
       FROM rel r LEFT JOIN unseen l ON l.user_id = r.user_id AND l.item_id = r.item_id
       GROUP BY r.split, r.user_id)
SELECT split, count(*) AS n_users, avg(precision) AS precision FROM pu GROUP BY split"""
COMPARE_RECOMMENDERS_SQL = FACTOR_STAGES_SQL + """,
pop_unseen AS (
  SELECT u.user_id, CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY m.score DESC, m.item_id) AS INTEGER) AS pos,
         m.item_id
  FROM (SELECT DISTINCT user_id FROM truth WHERE user_id IN (SELECT user_id FROM user_vectors)) u
  CROSS JOIN item_means m
  WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = u.user_id AND x.item_id = m.item_id)
  QUALIFY pos <= 100)""" + _list_metrics_sql("fa", "unseen", "SELECT user_id FROM user_vectors") + _list_metrics_sql(
    "po", "pop_unseen", "SELECT user_id FROM user_vectors") + """
SELECT split, 'factors' AS model, count(*) AS n_users, avg(precision) AS precision, avg(ap) AS map, avg(ndcg) AS ndcg
FROM fa_user GROUP BY split
UNION ALL
SELECT split, 'popularity', count(*), avg(precision), avg(ap), avg(ndcg) FROM po_user GROUP BY split"""
