"""Matrix-factorisation models on Spark ML ALS, with 64-bit ids and exact top-k.

Spark ML's ALS needs 32-bit integer ids, so train ids are first mapped to dense
indices (:func:`tastemap.operators.factors.id_index`) and factors are mapped
back.  Recommendations are scored from the exported factors with the
blockwise top-k scorer, so every listed score equals the double-precision
dot product and ties go to the smaller item id.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.operators.factors import id_index
from tastemap.operators.scoring import top_k_scores
from tastemap.sources.releases import stored

FACTORS_SCHEMA = "kind STRING, id BIGINT, features ARRAY<FLOAT>"

#: Observations of a block of users or items in a fit, at most about; there are ``LEAST_BLOCKS`` or more.
#: In every pass a vector is sent to each block that needs it, so more blocks mean more to send.
BLOCK_OBSERVATIONS, LEAST_BLOCKS = 30_000_000, 8


@dataclass
class FactorModel:
    """Fitted factors keyed by original ids: ``factors`` is (kind, id, features)."""

    factors: DataFrame
    rank: int
    reg: float
    fit_seconds: float

    def users(self) -> DataFrame:
        return self.factors.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), "features")

    def items(self) -> DataFrame:
        return self.factors.where(F.col("kind") == "item").select(F.col("id").alias("item_id"), "features")


def indexed_ratings(train: DataFrame, index: DataFrame) -> DataFrame:
    """Train rows in index space (user_idx, item_idx, rating): what every explicit fit on them reads."""
    rows = _indexed(train.select("user_id", "item_id", F.col("rating").cast("float").alias("rating")), index)
    return rows.select("user_idx", "item_idx", "rating")


def _indexed(rows: DataFrame, index: DataFrame) -> DataFrame:
    users = index.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    items = index.where(F.col("kind") == "item").select(F.col("id").alias("item_id"), F.col("idx").alias("item_idx"))
    return rows.join(users, "user_id").join(items, "item_id")


def _export(model, index: DataFrame) -> DataFrame:
    def back(factors: DataFrame, kind: str) -> DataFrame:
        ids = index.where(F.col("kind") == kind).select("id", F.col("idx").alias("_idx"))
        return factors.join(ids, factors["id"] == ids["_idx"]).select(
            F.lit(kind).alias("kind"), ids["id"].alias("id"), F.col("features").cast("array<float>").alias("features")
        )

    return back(model.userFactors, "user").unionByName(back(model.itemFactors, "item"))


def _blocks(blocks: int | None, observations: int) -> int:
    return blocks or max(LEAST_BLOCKS, -(-observations // BLOCK_OBSERVATIONS))


def _als(rank, reg, iterations, seed, implicit, blocks, rating_col):
    return ALS(
        rank=rank, regParam=reg, maxIter=iterations, seed=seed, implicitPrefs=implicit,
        userCol="user_idx", itemCol="item_idx", ratingCol=rating_col,
        numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=10, coldStartStrategy="drop",
    )


def fit_explicit(
    train: DataFrame, rank: int = 10, reg: float = 0.01, iterations: int = 30, seed: int = 1004,
    blocks: int | None = None, index: DataFrame | None = None, indexed: DataFrame | None = None,
) -> FactorModel:
    """Explicit-feedback ALS on squared rating error; every train row is one observation.

    Several fits on one train set share its ``index`` and, persisted by the caller, its
    ``indexed`` rows (:func:`indexed_ratings`).

    The returned factors are materialised (persisted) so their timing covers
    the fit alone and later jobs do not refit.  The number of blocks follows the
    number of observations unless ``blocks`` sets it.
    """
    index = (index if index is not None else id_index(train)).persist()
    rows = indexed if indexed is not None else indexed_ratings(train, index).persist()
    blocks = _blocks(blocks, rows.count())
    start = time.time()
    model = _als(rank, reg, iterations, seed, False, blocks, "rating").fit(rows)
    seconds = time.time() - start
    factors = _export(model, index).persist()
    factors.count()
    if indexed is None:
        rows.unpersist()
    return FactorModel(factors, rank, reg, seconds)


def fit_implicit(
    interactions: DataFrame, index: DataFrame, rank: int = 10, reg: float = 0.01, iterations: int = 10,
    seed: int = 1004, blocks: int | None = None, alpha: float = 1.0,
) -> FactorModel:
    """Implicit-feedback ALS (confidence-weighted) on (user_idx, item_idx, value) positives."""
    rows = interactions.select("user_idx", "item_idx", F.col("value").cast("float").alias("value")).persist()
    blocks = _blocks(blocks, rows.count())
    start = time.time()
    est = _als(rank, reg, iterations, seed, True, blocks, "value").setAlpha(alpha)
    model = est.fit(rows)
    seconds = time.time() - start
    factors = _export(model, index).persist()
    factors.count()
    rows.unpersist()
    return FactorModel(factors, rank, reg, seconds)


def recommend(model: FactorModel, users: DataFrame, k: int = 100, exclude: DataFrame | None = None) -> DataFrame:
    """Top k items per user in ``users`` known to the model; ``exclude`` rows are removed first."""
    known = model.users().join(users.select("user_id").distinct(), "user_id", "left_semi")
    seen = None if exclude is None else exclude.select("user_id", "item_id").distinct()
    return top_k_scores(known, model.items(), k, seen=seen)


def _solve_rows(d: int, lam: float):
    cells = [(a, b) for a in range(d) for b in range(a, d)]

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            n = len(pdf)
            a = np.zeros((n, d, d))
            for j, (p, q) in enumerate(cells):
                v = pdf[f"c{j}"].to_numpy(dtype=np.float64)
                a[:, p, q] = v
                a[:, q, p] = v
            cnt = pdf["n"].to_numpy(dtype=np.float64)
            a += (lam * cnt)[:, None, None] * np.eye(d)[None, :, :]
            b = np.stack([pdf[f"b{j}"].to_numpy(dtype=np.float64) for j in range(d)], axis=1)
            x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
            yield pd.DataFrame({"id": pdf["id"].to_numpy(dtype=np.int64), "features": list(x)})

    return run


def half_step(obs: DataFrame, key: str, other: DataFrame, other_key: str, d: int, lam: float, part: str | None = None) -> DataFrame:
    """Solve every ``key`` vector given fixed ``other`` vectors (one ALS half-sweep).

    Per key the normal equations sum_i y_i y_i^T + lam * n * I and sum_i r y_i
    are accumulated as d(d+1)/2 + d column sums (partial aggregation, so a hot
    key costs one partial row per task), then solved in batches with numpy.
    With ``part``, ``other`` has a row for each part of its id and is joined on both.
    """
    S.ship_package(obs.sparkSession)
    y = F.col("_y")
    on = [other_key, part] if part else [other_key]
    joined = obs.join(other.select(F.col("id").alias(other_key), *on[1:], F.col("features").alias("_y")), on)
    cells = [(a, b) for a in range(d) for b in range(a, d)]
    aggs = [F.sum(y[a] * y[b]).alias(f"c{j}") for j, (a, b) in enumerate(cells)]
    aggs += [F.sum(F.col("rating").cast("double") * y[j]).alias(f"b{j}") for j in range(d)]
    sums = joined.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n"), *aggs)
    return sums.mapInPandas(_solve_rows(d, lam), "id BIGINT, features ARRAY<DOUBLE>")


class BucketedRatings:
    """Observations written twice, in buckets of users and in buckets of items.

    Every half-sweep joins all of them with the vectors of one side.  From its side's
    buckets it does so without shuffling the observations; only the vectors move.

    An id with more than one in ``HOT`` of all observations is split into parts of about
    that size, which fall into different buckets, so that a very active user is no single
    long task.  There are fewer than ``HOT`` such ids.
    """

    HOT = 1000

    def __init__(self, obs: DataFrame, buckets: int | None = None):
        self.spark, self._names, self._parts = obs.sparkSession, [], {}
        obs = stored(obs, "observations")
        n = obs.count()
        self.buckets = _blocks(buckets, n)
        for key, other in (("user_id", "item_id"), ("item_id", "user_id")):
            parts = F.ceil(F.col("n") * self.HOT / F.lit(max(n, 1))).cast("int").alias("parts")
            hot = obs.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") * self.HOT > n).select(key, parts)
            hot = F.broadcast(stored(hot, f"hot-{key}"))
            part = F.coalesce(F.pmod(F.xxhash64(other, "rating"), F.col("parts")), F.lit(0)).cast("int")
            name = f"ratings_by_{key}_{uuid.uuid4().hex}"
            rows = obs.join(hot, key, "left").withColumn("part", part).drop("parts").repartition(self.buckets, key, "part")
            rows.write.bucketBy(self.buckets, key, "part").option("path", S.fresh_dir(self.spark, name)).saveAsTable(name)
            self._names.append(name)
            self._parts[key] = hot, self.spark.table(name)

    def solve(self, key: str, other_key: str, vectors: DataFrame, d: int, lam: float) -> DataFrame:
        """New vectors of ``key`` from those (id, features) of ``other_key``."""
        hot, rows = self._parts[other_key]
        each = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
        vectors = vectors.join(hot.withColumnRenamed(other_key, "id"), "id", "left").select("id", "features", each)
        return half_step(rows, key, vectors.repartition(self.buckets, "id", "part"), other_key, d, lam, "part")

    def forget(self) -> None:
        """Drop the tables' names; their files stay readable."""
        for name in self._names:
            self.spark.sql(f"DROP TABLE {name}")


def als_from_start(train: DataFrame, item_vectors: DataFrame, lam: float = 0.01, sweeps: int = 5) -> DataFrame:
    """Deterministic ALS sweeps started from given item factors.

    Uses the train rows whose item has a starting vector; each sweep solves all
    user vectors, then all item vectors, with weighted regularisation
    lam * (row count).  Factor tables are written to a folder of the run after
    every half-sweep to keep the lineage short.  Output: (kind, id, features ARRAY<DOUBLE>).
    """
    start = item_vectors.select(F.col("item_id").alias("id"), F.col("features").cast("array<double>").alias("features"))
    obs = train.select("user_id", "item_id", "rating").join(start.select(F.col("id").alias("item_id")), "item_id", "left_semi")
    row = start.select(F.max(F.size("features")).alias("d")).first()
    d = int(row.d or 0)
    ratings = BucketedRatings(obs)
    items = start
    for _ in range(sweeps):
        users = stored(ratings.solve("user_id", "item_id", items, d, lam), "user-sweep")
        items = stored(ratings.solve("item_id", "user_id", users, d, lam), "item-sweep")
    ratings.forget()
    return users.select(F.lit("user").alias("kind"), "id", "features").unionByName(
        items.select(F.lit("item").alias("kind"), "id", "features")
    )
