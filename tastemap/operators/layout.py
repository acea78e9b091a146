"""Non-linear 2-D layout of items (t-SNE style) as distributed gradient steps.

Affinities come from each item's k nearest neighbours in standardised factor
space (Gaussian kernel scaled by the distance to the k-th neighbour,
normalised per item and symmetrised).  Starting from the PCA coordinates,
every iteration moves each item towards its neighbours (attraction weighted by
affinity and the Student-t kernel) and away from a few items drawn by a
salted hash (negative sampling stands in for t-SNE's all-pairs repulsion).
Coordinates stay distributed: an iteration is a handful of joins and one
grouped sum, and every iteration's coordinates are written to a folder of
the run and read back, which keeps each iteration's plan small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.operators.ranking import balanced_row_number


def neighbour_affinities(neighbors: DataFrame) -> DataFrame:
    """Symmetric affinities p_ij from (item_id, neighbor_id, distance) rows."""
    scale = neighbors.groupBy("item_id").agg(F.max("distance").alias("_s"))
    raw = neighbors.join(scale, "item_id").withColumn(
        "_p", F.exp(-F.pow(F.col("distance") / F.greatest(F.col("_s"), F.lit(1e-12)), 2))
    )
    norm = raw.groupBy("item_id").agg(F.sum("_p").alias("_z"))
    cond = raw.join(norm, "item_id").select("item_id", "neighbor_id", (F.col("_p") / F.col("_z")).alias("p"))
    both = cond.unionByName(cond.select(F.col("neighbor_id").alias("item_id"), F.col("item_id").alias("neighbor_id"), "p"))
    return both.groupBy("item_id", "neighbor_id").agg((F.sum("p") / F.lit(2.0)).alias("w"))


def _q(dx, dy):
    return F.lit(1.0) / (F.lit(1.0) + dx * dx + dy * dy)


def _clip(c):
    return F.greatest(F.least(c, F.lit(4.0)), F.lit(-4.0))


def layout(
    start: DataFrame,
    neighbors: DataFrame,
    iterations: int = 30,
    negatives: int = 5,
    learning_rate: float = 1.0,
    repulsion: float = 1.0,
    seed: int = 1004,
) -> DataFrame:
    """Refine (item_id, x, y) start coordinates into a neighbour-preserving layout."""
    spark = start.sparkSession
    root = S.fresh_dir(spark, "layout")
    edges = neighbour_affinities(neighbors)
    numbered = balanced_row_number(start.select("item_id"), [], ["item_id"], "_idx")
    index = numbered.select("item_id", (F.col("_idx") - 1).alias("idx"))
    n = index.count()
    start.select("item_id", "x", "y").write.mode("overwrite").parquet(f"{root}/start")
    cur = spark.read.parquet(f"{root}/start")
    for t in range(iterations):
        lr = learning_rate * (1.0 - t / max(1, iterations))
        me = cur.select("item_id", F.col("x").alias("xi"), F.col("y").alias("yi"))
        other = cur.select(F.col("item_id").alias("neighbor_id"), F.col("x").alias("xj"), F.col("y").alias("yj"))
        pull = edges.join(other, "neighbor_id").join(me, "item_id")
        dx, dy = F.col("xj") - F.col("xi"), F.col("yj") - F.col("yi")
        pull = pull.select("item_id", (F.lit(4.0) * F.col("w") * _q(dx, dy) * dx).alias("gx"),
                           (F.lit(4.0) * F.col("w") * _q(dx, dy) * dy).alias("gy"))
        draws = index.select("item_id", F.explode(F.sequence(F.lit(0), F.lit(negatives - 1))).alias("m")).withColumn(
            "idx", F.pmod(F.xxhash64(F.col("item_id"), F.lit(seed), F.lit(t), F.col("m")), F.lit(n))
        )
        push = draws.join(index.withColumnRenamed("item_id", "neighbor_id"), "idx").join(other, "neighbor_id").join(me, "item_id")
        push = push.where(F.col("neighbor_id") != F.col("item_id"))
        rx, ry = F.col("xi") - F.col("xj"), F.col("yi") - F.col("yj")
        coef = F.lit(2.0 * repulsion / negatives) * _q(rx, ry) / (F.lit(0.1) + rx * rx + ry * ry)
        push = push.select("item_id", (coef * rx).alias("gx"), (coef * ry).alias("gy"))
        grad = pull.unionByName(push).groupBy("item_id").agg(F.sum("gx").alias("gx"), F.sum("gy").alias("gy"))
        cur = cur.join(grad, "item_id", "left").select(
            "item_id",
            (F.col("x") + F.lit(lr) * _clip(F.coalesce(F.col("gx"), F.lit(0.0)))).alias("x"),
            (F.col("y") + F.lit(lr) * _clip(F.coalesce(F.col("gy"), F.lit(0.0)))).alias("y"),
        )
        # the next iteration reads these coordinates five times: write them and read them
        # back, which also starts the next plan fresh (no inherited constraints)
        path = f"{root}/iteration-{t:05d}"
        cur.write.mode("overwrite").parquet(path)
        cur = spark.read.parquet(path)
    return cur
