import os

import numpy as np
import pytest

from conftest import assert_same, duck
from tastemap.operators import item_map as IM
from tastemap.plans import item_map_jobs as P

CASES = [
    ("factors_with_rating_table", "FACTORS_WITH_RATING_SQL"),
    ("round_rating_table", "ROUND_RATING_SQL"),
    ("factor_columns_table", "FACTOR_COLUMNS_SQL"),
    ("standardize_factors_table", "STANDARDIZE_FACTORS_SQL"),
    ("factor_neighbors_table", "FACTOR_NEIGHBORS_SQL"),
]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("fn,sql", CASES)
def test_item_map_matches_sql(spark, odd, fn, sql):
    assert_same(getattr(P, fn)(spark, odd), duck(odd), getattr(P, sql))


def test_rounding_and_scaling_hand_cases(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0.5, 1.5, 2.5, 3.5, 4.5])], "item_id BIGINT, mean_rating DOUBLE")
    got = [r.rating_class for r in IM.round_rating(df).orderBy("item_id").collect()]
    assert got == [0, 2, 2, 4, 4]
    f = spark.createDataFrame([(1, [1.0, 7.0]), (2, [2.0, 7.0]), (3, [3.0, 7.0])], "item_id BIGINT, features ARRAY<FLOAT>")
    z = {r.item_id: r.z for r in IM.standardize(f).collect()}
    assert np.allclose([z[1][0], z[2][0], z[3][0]], [-1.224745, 0, 1.224745], atol=1e-6)
    assert [z[i][1] for i in (1, 2, 3)] == [0.0, 0.0, 0.0]


def test_pca_matches_numpy(spark, odd):
    zdf = P.standardize_factors_table(spark, odd)
    rows = zdf.collect()
    ids = [r.item_id for r in rows]
    z = np.array([r.z for r in rows])
    c = z.T @ z / len(z)
    vals, vecs = np.linalg.eigh(c)
    e = [vecs[:, -1], vecs[:, -2]]
    e = [v if v[np.argmax(np.abs(v))] > 0 else -v for v in e]
    proj = {r.item_id: (r.pc1, r.pc2) for r in P.pca_project_table(spark, odd).collect()}
    want = z @ np.stack(e, axis=1)
    got = np.array([proj[i] for i in ids])
    assert np.allclose(got, want, atol=1e-8)
    ratios = {r.component: r.ratio for r in P.pca_explained_variance_table(spark, odd).collect()}
    assert abs(ratios[1] - vals[-1] / vals.sum()) < 1e-9 and abs(ratios[2] - vals[-2] / vals.sum()) < 1e-9


def test_item_map_written_and_complete(spark, odd):
    m = P.item_map_table(spark, odd)
    n = duck(odd).execute(P.FACTORS_WITH_RATING_SQL).fetchall()
    assert m.count() == len(n)
    assert m.select("item_id").distinct().count() == len(n)


def test_approx_neighbors_recall(spark, odd):
    exact = duck(odd).execute(P.FACTOR_NEIGHBORS_SQL).fetchall()
    kth = {}
    for item, pos, nb, dist, _ in exact:
        kth[item] = max(kth.get(item, 0.0), dist)
    want = {}
    for item, pos, nb, dist, _ in exact:
        want[item] = want.get(item, 0) + 1
    got = P.approx_factor_neighbors_table(spark, odd).collect()
    pairs = [(r.item_id, r.neighbor_id) for r in got]
    assert len(pairs) == len(set(pairs))
    assert all(a != b for a, b in pairs)
    correct = sum(1 for r in got if r.distance <= kth[r.item_id] + 1e-12)
    assert correct / sum(want.values()) >= 0.9


def test_layout_keeps_neighbours_better_than_pca(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = P.tsne_layout_table(spark, d).collect()
    truth = {}
    for r in P.factor_neighbors_table(spark, d).collect():
        truth.setdefault(r.item_id, set()).add(r.neighbor_id)
    pca = {r.item_id: (r.pc1, r.pc2) for r in P.pca_project_table(spark, d).collect()}

    def kept(emb):
        ids = list(emb)
        m = np.array([emb[i] for i in ids], dtype=float)
        hits = 0
        for a, i in enumerate(ids):
            d2 = ((m - m[a]) ** 2).sum(1)
            d2[a] = np.inf
            hits += len({ids[j] for j in np.argsort(d2)[:10]} & truth[i])
        return hits / (10 * len(ids))

    layout = {r.item_id: (r.tsne1, r.tsne2) for r in rows}
    assert set(layout) == set(pca)
    assert all(np.isfinite(v).all() for v in layout.values())
    assert kept(layout) > kept(pca)


def test_factor_columns_round_trip(spark, odd):
    from tastemap.sources.tables import read_table
    vec = read_table(spark, odd, "item_vectors")
    back = IM.factor_array(IM.factor_columns(vec, 10), 10)
    assert back.exceptAll(vec.select("item_id", "features")).count() == 0
    assert vec.select("item_id", "features").exceptAll(back).count() == 0
