import datetime
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.plans import item_map_jobs, model_jobs
from tastemap.plans.splitting import prepared_split
from tastemap.sources.releases import stored

MODELS = ["als", "implicit", "popularity"]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def by_hand(split_rows):
    """(relevant items, train items, popularity lists) of every judged user, from plain rows."""
    ratings, seen, relevant = {}, {}, {}
    for user, item, rating, split in split_rows:
        if split == "train":
            ratings.setdefault(item, []).append(rating)
            seen.setdefault(user, set()).add(item)
        elif rating >= 2:
            relevant.setdefault((split, user), set()).add(item)
    order = sorted(ratings, key=lambda i: (-np.mean(ratings[i], dtype=float), i))
    lists = {u: [i for i in order if i not in seen.get(u, ())][:100] for _, u in relevant}
    return relevant, seen, ratings, lists


def scores(items, truth):
    hits = [n for n, i in enumerate(items, 1) if i in truth]
    most = min(len(truth), 100)
    ideal = sum(1 / math.log2(j + 1) for j in range(1, most + 1))
    return len(hits) / 100, sum(n / p for n, p in enumerate(hits, 1)) / most, sum(1 / math.log2(p + 1) for p in hits) / ideal


def plain(spark, data_dir, **options):
    return by_hand([(r.user_id, r.item_id, r.rating, r.split) for r in prepared_split(spark, data_dir, **options).collect()])


def stored_lists(spark):
    """Lists in a small file, and the relevant items and train rows of their users."""
    lists = stored(spark.createDataFrame([("als", 1, 1, 7)], "model string, user_id long, pos int, item_id long"), "lists-test")
    relevant = spark.createDataFrame([("test", 1, 7)], "split string, user_id long, item_id long")
    return lists, relevant, spark.createDataFrame([(1, 7, 4.0)], "user_id long, item_id long, rating double")


def test_fitted_item_map_can_be_recomputed(spark, odd):
    rows = item_map_jobs.fitted_item_map_table(spark, odd).orderBy("item_id").collect()
    train = prepared_split(spark, odd).where("split = 'train'")
    means = train.groupBy("item_id").agg(F.avg(F.col("rating").cast("double")).alias("m")).orderBy("item_id").collect()
    assert [r.item_id for r in rows] == [m.item_id for m in means]
    assert np.allclose([r.mean_rating for r in rows], [m.m for m in means])
    assert all(r.rating_class == round(r.mean_rating) for r in rows)
    x = np.array([r.features for r in rows], dtype=float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    values, vectors = np.linalg.eigh(z.T @ z / len(z))
    for n, name in ((-1, "pc1"), (-2, "pc2")):
        axis = vectors[:, n] * np.sign(vectors[np.argmax(np.abs(vectors[:, n])), n])
        assert np.allclose([r[name] for r in rows], z @ axis, atol=1e-6)
    shares = spark.read.parquet(item_map_jobs.Releases(spark, S.work_dir(spark, "fitted_item_map", item_map_jobs.split_name(
        item_map_jobs.prepared_split_path(spark, odd)))).current() + "/explained_variance").orderBy("component").collect()
    assert np.allclose([r.ratio for r in shares], values[::-1][:2] / values.sum())


def test_factor_jobs_read_the_ratings_once(spark, odd):
    for job in (item_map_jobs.standardize_factors_table, item_map_jobs.pca_project_table, item_map_jobs.factor_neighbors_table):
        assert not any("ratings.parquet" in f for f in job(spark, odd).inputFiles())


def tuning(spark, split_path, out, **options):
    paths = [f"{split_path}/split={s}" for s in ("train", "validation", "test")]
    return model_jobs.ExplicitTuning(spark, *paths, out, **{"ranks": [2, 3], "regs": [0.01, 0.1], "iterations": 2, "k": 10} | options)


def test_trials_side_by_side_give_the_same_grid(spark, odd):
    path = model_jobs.prepared_split_path(spark, odd)
    grids = [tuning(spark, path, S.fresh_dir(spark, "side-by-side"), parallel=n).grid().drop("fit_seconds").orderBy("rank", "reg").collect() for n in (1, 3)]
    for one, other in zip(*grids, strict=True):
        assert one.is_best == other.is_best and np.allclose(one[:7], other[:7])


def test_records_belong_to_their_inputs_and_settings(spark, odd):
    out, path = S.fresh_dir(spark, "records"), model_jobs.prepared_split_path(spark, odd)
    first = tuning(spark, path, out, ranks=[2], regs=[0.1])
    first.test_score()
    other_split = model_jobs.prepared_split_path(spark, odd, min_user=5)
    for changed in (tuning(spark, other_split, out), tuning(spark, path, out, iterations=3), tuning(spark, path, out, k=5)):
        assert changed.records != first.records and not changed.log.done(2, 0.1)
    wider = tuning(spark, path, out)
    assert wider.log.done(2, 0.1)
    for cell in wider.cells[1:]:  # a new cell wins
        wider.log.record(*cell, {"n_users": 1, "precision": 1.0, "map": 1.0, "ndcg": float(cell == (3, 0.1)), "fit_seconds": 1.0})
    assert (wider.test_score()["rank"], wider.test_score()["reg"]) == (3, 0.1)


def test_tables_read_before_a_rerun_stay_readable(spark, odd):
    split = prepared_split(spark, odd)
    model = model_jobs.als_fit_table(spark, odd)
    from tastemap.plans.splitting import split_ratings_table
    again = split_ratings_table(spark, odd)
    model_jobs.als_fit_table(spark, odd)
    assert split.count() == again.count() and model.count() > 0
