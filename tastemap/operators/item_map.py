"""Item factor analysis: rating classes, standardisation, PCA and neighbours.

Statistics over the item population (means, deviations, the dim x dim
second-moment matrix) are single-pass aggregations; only dim-sized results
reach the driver, where the small eigen-decomposition runs.  Per-item values
are then computed JVM-side with array higher-order functions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.functions.vectors import dot_const
from tastemap.operators.ranking import top_k_per_group
from tastemap.operators.scoring import CHUNK_CELLS, best_cells, pair_scores, top_k_scores
from tastemap.sources.releases import stored


def factors_with_rating(item_vectors: DataFrame, item_means: DataFrame) -> DataFrame:
    """Items with a vector and at least one rating: features and mean_rating, matched by id."""
    means = item_means.where(F.col("n_rated") >= 1).select("item_id", "mean_rating")
    return item_vectors.select("item_id", "features").join(means, on="item_id", how="inner")


def round_rating(fwr: DataFrame) -> DataFrame:
    """Whole-star class of the mean rating, exact halves to the even neighbour."""
    return fwr.select("item_id", "mean_rating", F.bround("mean_rating", 0).cast("int").alias("rating_class"))


def factor_columns(item_vectors: DataFrame, dims: int = 10) -> DataFrame:
    """One column f0..f{dims-1} per factor dimension."""
    return item_vectors.select(
        "item_id", *[F.col("features")[d].alias(f"f{d}") for d in range(dims)]
    )


def _dims(df: DataFrame, col: str) -> int:
    row = df.select(F.max(F.size(col)).alias("d")).first()
    return int(row.d or 0)


def standardize(fwr: DataFrame, col: str = "features") -> DataFrame:
    """z-score every dimension over the population (population deviation; 0 where it is 0)."""
    d = _dims(fwr, col)
    stats = fwr.agg(
        *[F.avg(F.col(col)[i].cast("double")).alias(f"m{i}") for i in range(d)],
        *[F.stddev_pop(F.col(col)[i].cast("double")).alias(f"s{i}") for i in range(d)],
    ).first()
    means = [float(stats[f"m{i}"] or 0.0) for i in range(d)]
    sds = [float(stats[f"s{i}"] or 0.0) for i in range(d)]
    m_arr = F.array(*[F.lit(v) for v in means])
    s_arr = F.array(*[F.lit(v) for v in sds])
    z = F.transform(
        F.col(col),
        lambda x, i: F.when(s_arr[i] == 0, F.lit(0.0)).otherwise((x.cast("double") - m_arr[i]) / s_arr[i]),
    )
    return fwr.select("item_id", z.alias("z"))


def second_moments(z: DataFrame) -> np.ndarray:
    """C[a][b] = mean over rows of z_a * z_b, aggregated in one pass."""
    d = _dims(z, "z")
    cells = [(a, b) for a in range(d) for b in range(a, d)]
    row = z.agg(*[F.avg(F.col("z")[a] * F.col("z")[b]).alias(f"c{a}_{b}") for a, b in cells]).first()
    c = np.zeros((d, d))
    for a, b in cells:
        v = row[f"c{a}_{b}"]
        c[a, b] = c[b, a] = 0.0 if v is None else float(v)
    return c


def principal_axes(c: np.ndarray, n_components: int = 2):
    """Leading unit eigenvectors (largest-magnitude element positive) and variance shares."""
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1][:n_components]
    axes = []
    for j in order:
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append(v)
    total = float(np.sum(vals))
    ratios = [None if total <= 0 else float(vals[j] / total) for j in order]
    return axes, ratios


def pca_project(z: DataFrame, n_components: int = 2):
    """(projection DataFrame item_id, pc1, pc2; explained-variance shares)."""
    axes, ratios = principal_axes(second_moments(z), n_components)
    cols = [dot_const(F.col("z"), list(map(float, ax))).alias(f"pc{i + 1}") for i, ax in enumerate(axes)]
    return z.select("item_id", *cols), ratios


def explained_variance(spark, ratios) -> DataFrame:
    rows = [(i + 1, r) for i, r in enumerate(ratios)]
    return spark.createDataFrame(rows, "component INT, ratio DOUBLE")


def nearest_neighbors(z: DataFrame, classes: DataFrame, k: int = 10) -> DataFrame:
    """Exact k nearest items (Euclidean on z, ties by id), with same-class flags.

    Batches of items are compared with blocks of the catalogue, and only the k
    nearest of each block leave the task; no pair table is built.
    """
    feats = z.select("item_id", F.col("z").alias("features"))
    near = top_k_scores(
        feats.withColumnRenamed("item_id", "user_id"), feats, k, metric="l2", exclude_self=True
    ).select(F.col("user_id").alias("item_id"), "pos", F.col("item_id").alias("neighbor_id"), F.col("score").alias("distance"))
    mine = classes.select("item_id", F.col("rating_class").alias("_c1"))
    theirs = classes.select(F.col("item_id").alias("neighbor_id"), F.col("rating_class").alias("_c2"))
    return near.join(mine, "item_id").join(theirs, "neighbor_id").select(
        "item_id", "pos", "neighbor_id", "distance", (F.col("_c1") == F.col("_c2")).alias("same_class")
    )


def approx_neighbors(
    z: DataFrame,
    k: int = 10,
    n_clusters: int | None = None,
    probes: int | None = None,
    chunk: int = 2000,
    seed: int = 1004,
) -> DataFrame:
    """Approximate k nearest items by an inverted-file search.

    Items are clustered with k-means; every item is compared exactly with the
    members of its ``probes`` nearest clusters (by default 8, or as many as the root of
    their number if that is more).  Work is grouped by
    (cluster, member chunk, probe chunk), each side holding at most ``chunk``
    items, so a crowded cluster becomes several bounded groups instead of one
    oversized task.  Returned distances are exact.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = z.sparkSession
    S.ship_package(spark)
    n = z.count()
    c = n_clusters or max(1, int(math.sqrt(n)))
    vec = z.select("item_id", "z", array_to_vector("z").alias("v"))
    probes = min(c, probes or max(8, math.isqrt(c)))
    model = KMeans(k=c, seed=seed, maxIter=20, featuresCol="v").fit(vec)
    centers = spark.createDataFrame(
        [(i, [float(x) for x in ctr]) for i, ctr in enumerate(model.clusterCenters())],
        "item_id BIGINT, features ARRAY<DOUBLE>",
    )
    feats = z.select(F.col("item_id").alias("user_id"), F.col("z").alias("features"))
    near = stored(top_k_scores(feats, centers, probes, metric="l2").select(
        F.col("user_id").alias("item_id"), F.col("item_id").alias("cluster"), "pos"
    ), "near-clusters")
    members = near.where(F.col("pos") == 1).select("item_id", "cluster")
    m_sizes = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("m_chunks"))
    p_sizes = near.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("p_chunks"))
    sizes = m_sizes.join(p_sizes, "cluster")
    zz = z.select("item_id", "z")
    mem = (
        members.join(sizes, "cluster").join(zz, "item_id")
        .withColumn("m_chunk", F.pmod(F.xxhash64("item_id"), F.col("m_chunks")).cast("int"))
        .withColumn("p_chunk", F.explode(F.sequence(F.lit(0), F.col("p_chunks") - 1)))
        .select("cluster", "m_chunk", "p_chunk", F.lit(0).alias("role"), "item_id", "z")
    )
    prb = (
        near.select("item_id", "cluster").join(sizes, "cluster").join(zz, "item_id")
        .withColumn("p_chunk", F.pmod(F.xxhash64("item_id", F.lit(7)), F.col("p_chunks")).cast("int"))
        .withColumn("m_chunk", F.explode(F.sequence(F.lit(0), F.col("m_chunks") - 1)))
        .select("cluster", "m_chunk", "p_chunk", F.lit(1).alias("role"), "item_id", "z")
    )

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        m, p = pdf[pdf.role == 0].sort_values("item_id"), pdf[pdf.role == 1]
        found = [pd.DataFrame({"item_id": [], "neighbor_id": [], "distance": []})]
        if len(m) and len(p):
            mid, pid = m.item_id.to_numpy(dtype=np.int64), p.item_id.to_numpy(dtype=np.int64)
            mz, pz = np.array(m.z.tolist(), dtype=np.float64), np.array(p.z.tolist(), dtype=np.float64)
            step = max(1, CHUNK_CELLS // len(mid))
            for lo in range(0, len(pid), step):
                distance = pair_scores(pz[lo : lo + step], mz, "l2")
                distance[pid[lo : lo + step, None] == mid[None, :]] = np.inf
                row, col = best_cells(distance, k, False)
                found.append(pd.DataFrame({"item_id": pid[lo + row], "neighbor_id": mid[col], "distance": distance[row, col]}))
        return pd.concat(found)

    cand = mem.unionByName(prb).groupBy("cluster", "m_chunk", "p_chunk").applyInPandas(
        search, "item_id BIGINT, neighbor_id BIGINT, distance DOUBLE"
    )
    best = top_k_per_group(cand, ["item_id"], [F.asc("distance"), F.asc("neighbor_id")], k)
    return best.select("item_id", "neighbor_id", "distance")


def factor_array(columns: DataFrame, dims: int = 10, prefix: str = "f") -> DataFrame:
    """Gather f0..f{dims-1} back into one ``features`` array (inverse of :func:`factor_columns`)."""
    return columns.select("item_id", F.array(*[F.col(f"{prefix}{d}") for d in range(dims)]).alias("features"))
