"""Split job and the split's intermediate tables as queries over a data folder.

Each ``*_table(spark, data_dir)`` function reads the ``ratings`` table of
``data_dir`` and returns one stage of the split recipe with the default
parameters (item > 20, user > 20, fraction 0.5, seed 1004).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap import session as S
from tastemap.functions.hashing import DEFAULT_SEED
from tastemap.operators import split as SP
from tastemap.sources.releases import Releases
from tastemap.sources.tables import overwrite_parquet, read_ratings, table_path

SPLIT_DEFAULTS = dict(min_item=20, min_user=20, fraction=0.5, seed=DEFAULT_SEED)


def run_split_job(
    spark: SparkSession,
    ratings_path: str,
    out_path: str,
    min_item: int = 20,
    min_user: int = 20,
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write train/validation/test as one Parquet dataset partitioned by split.

    Earlier output at ``out_path`` is replaced.  The split is a pure function of
    the input rows and parameters, so a rerun or a restart writes the same sets.
    Returns the written dataset, read back.
    """
    S.ensure_checkpoint_dir(spark)
    chosen = SP.chosen_user_rows(read_ratings(spark, ratings_path), min_item, min_user, fraction, seed)
    chosen = chosen.where(chosen.rating.isNotNull() & chosen.item_id.isNotNull()).persist()
    try:
        overwrite_parquet(SP.split_cohort_rows(chosen), out_path, partition_by=["split"])
    finally:
        chosen.unpersist()
    return read_split(spark, out_path)


def read_split(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Read a split dataset; ``split`` selects one partition (pruned at the scan)."""
    df = spark.read.parquet(path).select("user_id", "item_id", "rating", "ts", "split")
    return df if split is None else df.where(df.split == split)


def prepared_split_path(spark: SparkSession, data_dir: str, **params) -> str:
    """Folder of the split of ``data_dir``'s ratings, written once and reused by later jobs.

    The folder's parent is named by a digest of the input files and parameters
    (see :func:`split_name`), so a changed input or parameter gets its own folder and
    a finished split is never recomputed.
    """
    opts = {**SPLIT_DEFAULTS, **params}
    return Releases(spark, _split_folder(spark, data_dir, opts)).current() or _publish_split(spark, data_dir, opts)


def split_name(path: str) -> str:
    """Name of a prepared split's input and parameters, the same for every rerun."""
    return path.rstrip("/").rsplit("/", 2)[-2]


def _publish_split(spark: SparkSession, data_dir: str, opts: dict) -> str:
    def write(folder: str) -> None:
        run_split_job(spark, table_path(data_dir, "ratings"), folder, **opts)

    return Releases(spark, _split_folder(spark, data_dir, opts)).publish(write)


def _split_folder(spark: SparkSession, data_dir: str, opts: dict) -> str:
    src = table_path(data_dir, "ratings")
    tag = S.input_fingerprint(spark, src) + "-" + "-".join(f"{k}{v}" for k, v in sorted(opts.items()))
    return S.work_dir(spark, "splits", tag)


def prepared_split(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The split rows of ``data_dir`` (see :func:`prepared_split_path`)."""
    return read_split(spark, prepared_split_path(spark, data_dir, **params))


def _ratings(spark, data_dir):
    return read_ratings(spark, table_path(data_dir, "ratings"))


def split_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split job on ``data_dir`` and return the written rows.

    Later jobs reuse this split; tables read from an earlier run stay readable.
    """
    return read_split(spark, _publish_split(spark, data_dir, SPLIT_DEFAULTS))


def drop_null_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.drop_null_ratings(_ratings(spark, data_dir))


def item_support_filter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.item_support_filter(_ratings(spark, data_dir), 20)


def user_support_filter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.user_support_filter(SP.item_support_filter(_ratings(spark, data_dir), 20), 20)


def sample_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.sample_users(_ratings(spark, data_dir), 0.5)


def sampled_user_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.sampled_user_ratings(_ratings(spark, data_dir))


def _cohorts(ratings: DataFrame) -> DataFrame:
    return SP.split_users(SP.eligible_users(ratings))


def split_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohorts(_ratings(spark, data_dir))


def cohort_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = _ratings(spark, data_dir)
    return SP.cohort_ratings(ratings, _cohorts(ratings))


def user_row_number_table(spark: SparkSession, data_dir: str) -> DataFrame:
    S.ensure_checkpoint_dir(spark)
    rows = cohort_ratings_table(spark, data_dir)
    return SP.user_row_number(rows).drop("cohort")


def parity_holdout_table(spark: SparkSession, data_dir: str) -> DataFrame:
    S.ensure_checkpoint_dir(spark)
    return SP.parity_holdout(SP.user_row_number(cohort_ratings_table(spark, data_dir)))


def merge_train_table(spark: SparkSession, data_dir: str) -> DataFrame:
    S.ensure_checkpoint_dir(spark)
    rows = cohort_ratings_table(spark, data_dir)
    return SP.merge_train(rows, SP.parity_holdout(SP.user_row_number(rows)))


def warm_item_filter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    S.ensure_checkpoint_dir(spark)
    rows = cohort_ratings_table(spark, data_dir)
    holdout = SP.parity_holdout(SP.user_row_number(rows))
    return SP.warm_item_filter(holdout, SP.merge_train(rows, holdout))


def _h(salt: str) -> str:
    return (
        f"CAST('0x' || substr(md5('{salt}:1004:' || CAST(user_id AS VARCHAR)), 1, 8) AS BIGINT)"
        " / 4294967296.0"
    )


#: DuckDB statement of the split recipe, as common table expressions over ``ratings``.
SPLIT_STAGES_SQL = f"""
WITH item_ok AS (
  SELECT item_id FROM ratings WHERE rating IS NOT NULL AND item_id IS NOT NULL
  GROUP BY item_id HAVING count(*) > 20),
after_items AS (SELECT * FROM ratings WHERE item_id IN (SELECT item_id FROM item_ok)),
user_ok AS (
  SELECT user_id FROM after_items WHERE rating IS NOT NULL GROUP BY user_id HAVING count(*) > 20),
after_users AS (SELECT * FROM after_items WHERE user_id IN (SELECT user_id FROM user_ok)),
sampled AS (SELECT DISTINCT user_id FROM ratings WHERE {_h('sample')} < 0.5),
sur AS (
  SELECT user_id, item_id, rating, ts FROM after_users
  WHERE rating IS NOT NULL AND user_id IN (SELECT user_id FROM sampled)),
cohorts AS (
  SELECT user_id, CASE WHEN h < 0.6 THEN 'train' WHEN h < 0.8 THEN 'validation' ELSE 'test' END AS cohort
  FROM (SELECT DISTINCT user_id, {_h('cohort')} AS h FROM sur)),
cohort_rows AS (
  SELECT r.user_id, r.item_id, r.rating, r.ts, c.cohort FROM ratings r JOIN cohorts c USING (user_id)),
numbered AS (
  SELECT user_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY item_id, ts NULLS FIRST, rating) AS INTEGER) AS row_num,
         item_id, rating, ts, cohort
  FROM cohort_rows
  WHERE cohort <> 'train' AND rating IS NOT NULL AND item_id IS NOT NULL),
parity AS (
  SELECT user_id, row_num, item_id, rating, ts,
         CASE WHEN row_num % 2 = 0 THEN 'train' ELSE cohort END AS split
  FROM numbered),
train AS (
  SELECT user_id, item_id, rating, ts FROM cohort_rows
  WHERE cohort = 'train' AND rating IS NOT NULL AND item_id IS NOT NULL
  UNION ALL
  SELECT user_id, item_id, rating, ts FROM parity WHERE split = 'train'),
heldout AS (
  SELECT user_id, item_id, rating, ts, split FROM parity
  WHERE split <> 'train' AND item_id IN (SELECT item_id FROM train)),
split_rows AS (
  SELECT user_id, item_id, rating, ts, 'train' AS split FROM train
  UNION ALL SELECT * FROM heldout)
"""

SPLIT_RATINGS_SQL = SPLIT_STAGES_SQL + "SELECT * FROM split_rows"
DROP_NULL_RATINGS_SQL = "SELECT * FROM ratings WHERE rating IS NOT NULL"
ITEM_SUPPORT_FILTER_SQL = SPLIT_STAGES_SQL + "SELECT * FROM after_items"
USER_SUPPORT_FILTER_SQL = SPLIT_STAGES_SQL + "SELECT * FROM after_users"
SAMPLE_USERS_SQL = SPLIT_STAGES_SQL + "SELECT * FROM sampled"
SAMPLED_USER_RATINGS_SQL = SPLIT_STAGES_SQL + "SELECT * FROM sur"
SPLIT_USERS_SQL = SPLIT_STAGES_SQL + "SELECT * FROM cohorts"
COHORT_RATINGS_SQL = SPLIT_STAGES_SQL + "SELECT * FROM cohort_rows"
USER_ROW_NUMBER_SQL = SPLIT_STAGES_SQL + "SELECT user_id, row_num, item_id, rating, ts FROM numbered"
PARITY_HOLDOUT_SQL = SPLIT_STAGES_SQL + "SELECT * FROM parity"
MERGE_TRAIN_SQL = SPLIT_STAGES_SQL + "SELECT * FROM train"
WARM_ITEM_FILTER_SQL = SPLIT_STAGES_SQL + "SELECT * FROM heldout"
