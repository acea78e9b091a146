"""Item map job and its stages: where do items sit in factor space, and does
that space separate well-rated from poorly rated items?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.operators import item_map as IM
from tastemap.operators import profile as PR
from tastemap.operators.models import fit_explicit
from tastemap.plans.splitting import prepared_split_path, read_split, split_name
from tastemap.sources.releases import Releases, stored
from tastemap.sources.tables import read_ratings, read_table, table_path


def _fwr(spark, data_dir):
    means = PR.item_mean_rating(read_ratings(spark, table_path(data_dir, "ratings")))
    return IM.factors_with_rating(read_table(spark, data_dir, "item_vectors"), means)


def _mapped_items(spark, data_dir):
    """The same rows, written once: a job that goes over them several times reads the ratings once."""
    return stored(_fwr(spark, data_dir), "factors-with-rating")


def factors_with_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fwr(spark, data_dir)


def round_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return IM.round_rating(_fwr(spark, data_dir))


def factor_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return IM.factor_columns(read_table(spark, data_dir, "item_vectors"), 10)


def standardize_factors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return IM.standardize(_mapped_items(spark, data_dir))


def pca_project_table(spark: SparkSession, data_dir: str) -> DataFrame:
    proj, _ = IM.pca_project(IM.standardize(_mapped_items(spark, data_dir)))
    return proj


def pca_explained_variance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _, ratios = IM.pca_project(IM.standardize(_mapped_items(spark, data_dir)))
    return IM.explained_variance(spark, ratios)


def map_items(factors: DataFrame):
    """Item map of (item_id, features, mean_rating) rows, and the two components' variance shares.

    Adds rating_class, pc1 and pc2.  The rows are read several times: store them first.
    """
    z = IM.standardize(factors).checkpoint()
    proj, ratios = IM.pca_project(z)
    classes = IM.round_rating(factors).drop("mean_rating")
    return factors.join(classes, "item_id").join(proj, "item_id"), ratios


def run_item_map(spark: SparkSession, item_vectors_path: str, ratings_path: str, out_dir: str) -> DataFrame:
    """Release the item map (``items``) and variance shares (``explained_variance``) below ``out_dir``.

    Returns the written item map: item_id, mean_rating, rating_class, pc1, pc2.
    """
    means = PR.item_mean_rating(read_ratings(spark, ratings_path))
    items, ratios = map_items(stored(IM.factors_with_rating(spark.read.parquet(item_vectors_path), means), "factors-with-rating"))
    return _release_map(spark, items.drop("features"), ratios, out_dir)


def _release_map(spark: SparkSession, items: DataFrame, ratios, out_dir: str) -> DataFrame:
    tables = {"items": items, "explained_variance": IM.explained_variance(spark, ratios)}
    return spark.read.parquet(Releases(spark, out_dir).publish_tables(tables) + "/items")


def item_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    S.ensure_checkpoint_dir(spark)
    out = S.work_dir(spark, "item_map", S.input_fingerprint(spark, table_path(data_dir, "item_vectors")))
    return run_item_map(spark, table_path(data_dir, "item_vectors"), table_path(data_dir, "ratings"), out)


def run_fitted_item_map(spark: SparkSession, train: DataFrame, out_dir: str, rank: int = 5, reg: float = 1e-5, iterations: int = 30) -> DataFrame:
    """Fit the explicit model on train rows and map its items; released like :func:`run_item_map`.

    Returns item_id, features, mean_rating, rating_class, pc1, pc2, one row per train item.
    """
    S.ensure_checkpoint_dir(spark)
    model = fit_explicit(train, rank, reg, iterations)
    factors = stored(IM.factors_with_rating(model.items(), PR.item_mean_rating(train)), "fitted-item-factors")
    model.factors.unpersist()
    return _release_map(spark, *map_items(factors), out_dir)


def fitted_item_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map of the items of a model fitted on the training ratings."""
    split = prepared_split_path(spark, data_dir)
    return run_fitted_item_map(spark, read_split(spark, split, "train"), S.work_dir(spark, "fitted_item_map", split_name(split)))


def factor_neighbors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    fwr = _mapped_items(spark, data_dir)
    return IM.nearest_neighbors(IM.standardize(fwr), IM.round_rating(fwr), 10)


def approx_factor_neighbors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return IM.approx_neighbors(IM.standardize(_mapped_items(spark, data_dir)), 10)


_FWR_SQL = """
WITH means AS (
  SELECT item_id, count(rating) AS n_rated, avg(CAST(rating AS DOUBLE)) AS mean_rating
  FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id),
fwr AS (SELECT v.item_id, v.features, m.mean_rating FROM item_vectors v JOIN means m USING (item_id)
        WHERE m.n_rated >= 1),
dims AS (SELECT d, avg(CAST(features[d] AS DOUBLE)) AS m, stddev_pop(CAST(features[d] AS DOUBLE)) AS s
         FROM fwr, range(1, 11) r(d) GROUP BY d),
zs AS (SELECT item_id,
              list(CASE WHEN s = 0 THEN 0.0 ELSE (CAST(features[d] AS DOUBLE) - m) / s END ORDER BY d) AS z
       FROM fwr, dims GROUP BY item_id),
cls AS (SELECT item_id, mean_rating, CAST(round_even(mean_rating, 0) AS INTEGER) AS rating_class FROM fwr)
"""

FACTORS_WITH_RATING_SQL = _FWR_SQL + "SELECT item_id, features, mean_rating FROM fwr"
ROUND_RATING_SQL = _FWR_SQL + "SELECT * FROM cls"
FACTOR_COLUMNS_SQL = "SELECT item_id, " + ", ".join(
    f"features[{d + 1}] AS f{d}" for d in range(10)
) + " FROM item_vectors"
STANDARDIZE_FACTORS_SQL = _FWR_SQL + "SELECT * FROM zs"
FACTOR_NEIGHBORS_SQL = _FWR_SQL + """,
pairs AS (
  SELECT a.item_id, b.item_id AS neighbor_id,
         list_distance(a.z, b.z) AS distance
  FROM zs a JOIN zs b ON a.item_id <> b.item_id),
ranked AS (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY distance, neighbor_id) AS INTEGER) AS pos,
         neighbor_id, distance FROM pairs QUALIFY pos <= 10)
SELECT r.item_id, r.pos, r.neighbor_id, r.distance, c1.rating_class = c2.rating_class AS same_class
FROM ranked r JOIN cls c1 ON c1.item_id = r.item_id JOIN cls c2 ON c2.item_id = r.neighbor_id
"""


def tsne_layout_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D neighbour-preserving layout (tsne1, tsne2) of the mapped items with their rating class."""
    from tastemap.operators.layout import layout

    S.ensure_checkpoint_dir(spark)
    fwr = _mapped_items(spark, data_dir)
    z = IM.standardize(fwr).checkpoint()
    proj, _ = IM.pca_project(z)
    near = IM.nearest_neighbors(z, IM.round_rating(fwr), 10).select("item_id", "neighbor_id", "distance")
    coords = layout(proj.select("item_id", F.col("pc1").alias("x"), F.col("pc2").alias("y")), near.checkpoint())
    return IM.round_rating(fwr).join(coords, "item_id").select(
        "item_id", "rating_class", F.col("x").alias("tsne1"), F.col("y").alias("tsne2")
    )
