import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.plans.model_jobs import TrialLog
from tastemap.operators import factors as FA
from tastemap.operators import models as MO
from tastemap.plans import model_jobs as MJ
from tastemap.plans.splitting import prepared_split_path, read_split

SCHEMA = "user_id BIGINT, item_id BIGINT, rating FLOAT"


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _planted(spark):
    # made-up preferences: rating 5 inside a user's taste group (user % 4 == item % 4), else 1
    rows = []
    for u in range(200):
        for i in range(120):
            h = int(hashlib.md5(f"obs:{u}:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32
            if h < 0.4:
                rows.append((u + 2 ** 33, i, 5.0 if u % 4 == i % 4 else 1.0))
    return spark.createDataFrame(rows, SCHEMA)


def _group_share(recs):
    top = recs.where("pos <= 5").collect()
    good = sum(1 for r in top if (r.user_id - 2 ** 33) % 4 == r.item_id % 4)
    return good / len(top)


def test_planted_structure_is_learned(spark):
    train = _planted(spark)
    assert train.count() > 9000
    model = MO.fit_explicit(train, rank=4, reg=0.01, iterations=10, blocks=4)
    recs = MO.recommend(model, train.select("user_id").distinct(), 5, exclude=train)
    assert _group_share(recs) >= 0.9
    pos = train.where("rating = 5")
    index = FA.id_index(pos)
    imp = MO.fit_implicit(FA.implicit_interactions(pos, index), index, rank=4, reg=0.01, iterations=10, blocks=4)
    recs = MO.recommend(imp, pos.select("user_id").distinct(), 5, exclude=pos)
    assert _group_share(recs) >= 0.9


def test_als_fit_laws(spark, small):
    S.ensure_checkpoint_dir(spark)
    train = read_split(spark, prepared_split_path(spark, small), "train")
    m1 = MO.fit_explicit(train, 10, 0.01, 30)
    m2 = MO.fit_explicit(train, 10, 0.01, 30)
    f1 = {(r.kind, r.id): np.array(r.features) for r in m1.factors.collect()}
    f2 = {(r.kind, r.id): np.array(r.features) for r in m2.factors.collect()}
    assert f1.keys() == f2.keys()
    assert all(np.allclose(f1[k], f2[k], atol=1e-4) for k in f1)
    assert all(np.all(np.isfinite(v)) and len(v) == 10 for v in f1.values())
    n_users = train.select("user_id").distinct().count()
    n_items = train.select("item_id").distinct().count()
    assert len(f1) == n_users + n_items
    rows = train.collect()
    means = {}
    for r in rows:
        means.setdefault(r.item_id, []).append(r.rating)
    base = np.sqrt(np.mean([(r.rating - np.mean(means[r.item_id])) ** 2 for r in rows]))
    model = np.sqrt(np.mean([(r.rating - f1[("user", r.user_id)] @ f1[("item", r.item_id)]) ** 2 for r in rows]))
    assert model < base


def test_recommend_laws(spark, small):
    model = MJ._saved_explicit(spark, small)
    recs = MJ.als_recommend_table(spark, small).collect()
    items = {r.item_id: np.array(r.features, dtype=np.float64) for r in model.items().collect()}
    users = {r.user_id: np.array(r.features, dtype=np.float64) for r in model.users().collect()}
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    for u, lst in by_user.items():
        lst.sort(key=lambda r: r.pos)
        assert [r.pos for r in lst] == list(range(1, len(lst) + 1))
        assert len(lst) == min(100, len(items)) and len({r.item_id for r in lst}) == len(lst)
        scores = [r.score for r in lst]
        assert all(a >= b for a, b in zip(scores, scores[1:]))
        for r in lst:
            assert abs(r.score - users[u] @ items[r.item_id]) < 1e-9
        listed = {r.item_id for r in lst}
        assert all(users[u] @ v <= scores[-1] + 1e-12 for i, v in items.items() if i not in listed)


def test_implicit_ranks_positives_higher(spark, small):
    fac = MJ.implicit_fit_table(spark, small).collect()
    users = {r.id: np.array(r.features) for r in fac if r.kind == "user"}
    items = {r.id: np.array(r.features) for r in fac if r.kind == "item"}
    train = read_split(spark, prepared_split_path(spark, small), "train").select("user_id", "item_id").distinct().collect()
    pos = {}
    for r in train:
        pos.setdefault(r.user_id, set()).add(r.item_id)
    shares = []
    ids = list(items)
    for u, p in pos.items():
        neg = [i for i in ids if i not in p]
        if not neg:
            continue
        sp = np.array([users[u] @ items[i] for i in p])
        sn = np.array([users[u] @ items[i] for i in neg])
        shares.append(np.mean(sp[:, None] > sn[None, :]))
    assert np.mean(shares) > 0.7


def test_als_from_start_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = [(int(u), int(i), float(rng.integers(1, 11)) / 2) for u in range(30) for i in range(25) if rng.random() < 0.3]
    rows += [rows[0], rows[1]]  # repeated observations count twice
    train = spark.createDataFrame(rows, SCHEMA)
    start = {i: rng.normal(size=3) for i in range(25)}
    iv = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in start.items() if i != 3],
                               "item_id BIGINT, features ARRAY<FLOAT>")
    got = {(r.kind, r.id): np.array(r.features) for r in MO.als_from_start(train, iv, 0.01, 5).collect()}
    y = {i: np.array([np.float32(x) for x in v], dtype=np.float64) for i, v in start.items() if i != 3}
    obs = [(u, i, r) for u, i, r in rows if i in y]
    x = {}
    for _ in range(5):
        for u in {o[0] for o in obs}:
            mine = [(i, r) for uu, i, r in obs if uu == u]
            a = sum(np.outer(y[i], y[i]) for i, _ in mine) + 0.01 * len(mine) * np.eye(3)
            b = sum(r * y[i] for i, r in mine)
            x[u] = np.linalg.solve(a, b)
        for i in {o[1] for o in obs}:
            mine = [(u, r) for u, ii, r in obs if ii == i]
            a = sum(np.outer(x[u], x[u]) for u, _ in mine) + 0.01 * len(mine) * np.eye(3)
            b = sum(r * x[u] for u, r in mine)
            y[i] = np.linalg.solve(a, b)
    assert set(got) == {("user", u) for u in x} | {("item", i) for i in {o[1] for o in obs}}
    for (kind, key), v in got.items():
        want = x[key] if kind == "user" else y[key]
        assert np.allclose(v, want, atol=1e-8)


def test_a_very_active_user_is_split(spark):
    rng = np.random.default_rng(9)
    rows = [(0, int(i), 3.0) for i in rng.integers(0, 400, 3000)] + [(int(u), int(i), 4.0) for u, i in rng.integers(1, 400, (6000, 2))]
    ratings = MO.BucketedRatings(spark.createDataFrame(rows, SCHEMA), buckets=16)
    hot, by_user = ratings._parts["user_id"]
    assert {r.user_id: r.parts for r in hot.collect()}[0] == 334
    bucket = F.pmod(F.hash("user_id", "part"), F.lit(16))  # how tables are bucketed
    sizes = [r.n for r in by_user.groupBy(bucket).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 3000 / 3
    users = spark.createDataFrame([(u, [1.0, float(u % 3)]) for u in range(400)], "id BIGINT, features ARRAY<DOUBLE>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        solved = ratings.solve("item_id", "user_id", users, 2, 0.1)
        plan = solved._jdf.queryExecution().executedPlan().toString()
        got = {r.id: r.features for r in solved.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    side = plan[plan.index("SortMergeJoin"):]
    assert side.index("FileScan") < side.index("Exchange")  # the ratings are joined from their buckets as they lie
    for item in (0, 5, 399):
        mine = [(np.array([1.0, u % 3]), r) for u, i, r in rows if i == item]
        a = sum(np.outer(y, y) for y, _ in mine) + 0.1 * len(mine) * np.eye(2)
        assert np.allclose(got[item], np.linalg.solve(a, sum(r * y for y, r in mine)))
    ratings.forget()


def test_grid_resumes_and_picks_one_best(spark, small):
    root = prepared_split_path(spark, small)
    out = S.fresh_dir(spark, "grid-test")
    args = (spark, f"{root}/split=train", f"{root}/split=validation", f"{root}/split=test", out)
    t = MJ.ExplicitTuning(*args, ranks=[2, 3], regs=[0.01, 0.1], iterations=3)
    g = t.grid().collect()
    assert len(g) == 4 and sum(r.is_best for r in g) == 1
    assert len({r.n_users for r in g}) == 1
    assert all(0 <= r.precision <= 1 and 0 <= r.map <= 1 and 0 <= r.ndcg <= 1 for r in g)
    t2 = MJ.ExplicitTuning(*args, ranks=[2, 3], regs=[0.01, 0.1], iterations=3)
    t2.trial = None  # a resumed grid must not fit again
    assert sorted(r.fit_seconds for r in t2.grid().collect()) == sorted(r.fit_seconds for r in g)
    rep = t.report().collect()
    assert len(rep) == 5 and sum(r.split == "test" for r in rep) == 1
    it = MJ.ImplicitTuning(*args[:-1], S.fresh_dir(spark, "grid-test-imp"), ranks=[2], regs=[0.01, 0.1], iterations=3)
    ig = it.grid().collect()
    assert len(ig) == 2 and sum(r.is_best for r in ig) == 1
    assert it.test_score()["rank"] == 2
    _ = F


def test_trials_of_close_settings_are_kept_apart():
    log = TrialLog(None, "runs")
    assert len({log.path(10, reg) for reg in (0.01, 0.012, 0.014)}) == 3


def test_fit_timing_covers_both_grids(spark, small, monkeypatch):
    # the tuning jobs read recorded trials, so a grid of one cell stands for the whole one
    monkeypatch.setattr(MJ.ExplicitTuning.__init__, "__defaults__", ([2], [0.01], 2, 10, 1))
    monkeypatch.setattr(MJ.ImplicitTuning.__init__, "__defaults__", ([2], [0.01], 2, 10, 1))
    rows = MJ.fit_timing_table(spark, small).collect()
    assert [r.model for r in rows] == ["als", "implicit"] and all(r.fit_seconds > 0 for r in rows)
    assert rows[0].map is not None and rows[1].map is None


def test_larger_fits_do_not_send_vectors_to_more_blocks():
    assert MO._blocks(None, 1000) == MO._blocks(None, 100_000_000) == 8
    assert MO._blocks(None, 3_000_000_000) == 100
