"""Groups of users with similar factors, and what each group rates more than others do."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.operators.ranking import top_k_per_group

SUMS_SCHEMA = "segment int, n long, sums array<double>, far double, point array<double>"
#: Users whose distances a task computes at a time.
CHUNK = 4096


def _nearest(batches, centres: np.ndarray):
    """(batch, vectors, nearest centre, squared distance); of equally near centres the first."""
    for batch in batches:
        for lo in range(0, batch.num_rows, CHUNK):
            part = batch.slice(lo, CHUNK)
            vectors = part.column("features").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            distance = ((vectors[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
            yield part, vectors, distance.argmin(axis=1), distance.min(axis=1)


def _sum_segments(centres: np.ndarray):
    """Per task and segment: users, sum of their vectors, and the user farthest from the centre."""

    def run(batches):
        n, sums = np.zeros(len(centres), np.int64), np.zeros_like(centres)
        far, point = np.full(len(centres), -1.0), np.zeros_like(centres)
        for _, vectors, segment, distance in _nearest(batches, centres):
            n += np.bincount(segment, minlength=len(centres))
            np.add.at(sums, segment, vectors)
            order = np.lexsort((*vectors.T[::-1], distance))[::-1]
            held, first = np.unique(segment[order], return_index=True)
            for s, i in zip(held, order[first], strict=True):
                if (distance[i], *vectors[i]) > (far[s], *point[s]):
                    far[s], point[s] = distance[i], vectors[i]
        yield pa.RecordBatch.from_pydict({
            "segment": np.arange(len(centres), dtype=np.int32), "n": n, "sums": list(sums), "far": far, "point": list(point)})

    return run


def _label(centres: np.ndarray):
    def run(batches):
        for part, _, segment, _ in _nearest(batches, centres):
            yield pa.RecordBatch.from_pydict({"user_id": part.column("user_id"), "segment": segment.astype(np.int32)})

    return run


def fit_segments(user_vectors: DataFrame, k: int = 10, tolerance: float = 0.005) -> np.ndarray:
    """Centres of k segments, or of as many as there are distinct vectors if fewer.

    The first centres lie far apart: each is the vector farthest from those before it.
    They then move to the mean of their users until none moves by more than
    ``tolerance``.  A segment that loses all users starts again at the vector farthest
    from its centre, so none stays empty.  Nothing depends on chance or on how the rows
    are partitioned.  Each pass sends one row per task and segment.
    """
    S.ship_package(user_vectors.sparkSession)
    vectors = user_vectors.select("user_id", F.col("features").cast("array<double>").alias("features")).dropna().persist()
    first = vectors.select(F.max(F.struct(F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x), "features"))).first()[0]
    if first is None:
        vectors.unpersist()
        return np.zeros((0, 0))
    centres = np.array([first[1]])
    dims = centres.shape[1]

    def measured():
        parts = vectors.mapInArrow(_sum_segments(centres), SUMS_SCHEMA).groupBy("segment").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[d]) for d in range(dims))).alias("sums"),
            F.max(F.struct("far", "point")).alias("far"))
        rows = sorted(parts.collect())
        far = max((r.far.far, r.far.point) for r in rows)
        return np.array([r.n for r in rows]), np.array([r.sums for r in rows]), far

    while len(centres) < k:
        distance, point = measured()[2]
        if distance <= 0:
            break
        centres = np.vstack([centres, point])
    while True:
        n, sums, (_, point) = measured()
        if (n == 0).any():
            centres[np.flatnonzero(n == 0)[0]] = point
            continue
        means = sums / n[:, None]
        if np.linalg.norm(means - centres, axis=1).max() <= tolerance:
            vectors.unpersist()
            return centres
        centres = means


def assign_segments(user_vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """(user_id, segment) by the nearest centre, ties to the lowest number."""
    vectors = user_vectors.select("user_id", F.col("features").cast("array<double>").alias("features")).dropna()
    return vectors.mapInArrow(_label(centres), "user_id bigint, segment int")


def over_represented(pairs: DataFrame, sizes: DataFrame, k: int = 10) -> DataFrame:
    """Per segment, the k items whose share of raters exceeds their share among all users most.

    ``pairs`` holds (segment, user_id, item_id) once per user and item, ``sizes``
    (segment, n_users).  Only positive excesses count; ties go to the smaller item id.
    """
    raters = pairs.groupBy("segment", "item_id").agg(F.count("*").alias("n"))
    overall = raters.groupBy("item_id").agg(F.sum("n").alias("n_all"))
    total = sizes.select(F.sum("n_users").alias("users"))
    # n / n_users - n_all / users, times n_users * users: whole numbers compare exactly.
    excess = F.col("n") * F.col("users") - F.col("n_all") * F.col("n_users")
    scored = raters.join(overall, "item_id").join(F.broadcast(sizes.crossJoin(total)), "segment").withColumn("excess", excess)
    best = top_k_per_group(scored.where("excess > 0"), ["segment"], [F.desc("excess"), F.asc("item_id")], k)
    ordered = F.array_sort(F.collect_list(F.struct("pos", "item_id")))
    return best.groupBy("segment").agg(F.transform(ordered, lambda s: s["item_id"]).alias("top_items"))


def user_segments(user_vectors: DataFrame, ratings: DataFrame, k: int = 10, n_items: int = 10) -> DataFrame:
    """One row per segment: centre, users, ratings, mean rating, over-represented items."""
    spark = user_vectors.sparkSession
    centres = fit_segments(user_vectors, k)
    known = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "segment int, centre array<double>")
    if not len(centres):
        return known.select("segment", "centre", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("n_users", "bigint"), ("n_ratings", "bigint"), ("mean_rating", "double"), ("top_items", "array<bigint>"))))
    users = assign_segments(user_vectors, centres)
    sizes = users.groupBy("segment").agg(F.count("*").alias("n_users"))
    # One row per user and item first, so that a user with many repeated ratings is no hot key in the join.
    rated = ratings.select("user_id", "item_id", "rating").dropna().groupBy("user_id", "item_id").agg(
        F.count("*").alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
    pairs = users.join(rated, "user_id")
    means = pairs.groupBy("segment").agg(F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating"))
    out = known.join(sizes, "segment").join(means, "segment", "left").join(over_represented(pairs, sizes, n_items), "segment", "left")
    none = F.array().cast("array<bigint>")
    return out.select("segment", "centre", "n_users", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "mean_rating", F.coalesce("top_items", none).alias("top_items"))
