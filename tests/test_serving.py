import os

import numpy as np
import pyarrow as pa
import pytest
from tastemap.operators import  new_users, segments
from tastemap.sources.releases import Releases

VECTORS = "{} BIGINT, features ARRAY<FLOAT>"


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def vectors(spark, name, rows, first=0):
    return spark.createDataFrame([(i + first, [float(x) for x in v]) for i, v in enumerate(rows)], VECTORS.format(name))


def recall(lists, users, items, k):
    """Share of returned items that reach the user's exact k-th best score, checking the lists on the way."""
    scores = users.astype(np.float32).astype(float) @ items.astype(np.float32).astype(float).T
    wanted = min(k, len(items))
    limits = np.sort(scores, axis=1)[:, -wanted]
    by_user = {}
    for r in lists.collect():
        assert abs(r.score - scores[r.user_id, r.item_id]) < 1e-9
        by_user.setdefault(r.user_id, []).append((r.pos, -r.score, r.item_id))
    for rows in by_user.values():
        rows.sort()
        assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1)) and len(rows) == wanted
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows) and len({i for _, _, i in rows}) == len(rows)
    correct = sum(-s >= limits[u] - 1e-9 for u, rows in by_user.items() for _, s, _ in rows)
    return correct / (wanted * len(users))


def test_new_users_get_the_vectors_that_numpy_solves(spark):
    rng = np.random.default_rng(5)
    items = rng.normal(size=(30, 4)).astype(np.float32)
    items[7] = items[3]
    rows = [(u, int(i), float(rng.integers(1, 11)) / 2) for u in range(1, 6) for i in rng.choice(28, 6, replace=False)]
    rows += [rows[0], rows[0], (1, 28, None), (2, 999, 4.0), (6, 999, 5.0), (7, 2, None), (3, None, 2.0)]
    ratings = spark.createDataFrame([(u + 2**33, i, r) for u, i, r in rows], "user_id BIGINT, item_id BIGINT, rating FLOAT")
    known = vectors(spark, "user_id", rng.normal(size=(1, 4)), 5 + 2**33)
    found = new_users.recommend_new_users(ratings, known, vectors(spark, "item_id", items), k=25).collect()
    want = []
    for user in (1, 2, 3, 4):  # 5 is known, 6 has no item with a vector, 7 no rating
        mine = [(i, r) for u, i, r in rows if u == user and r is not None and i is not None and i < 30]
        y, r = items[[i for i, _ in mine]].astype(float), np.array([r for _, r in mine])
        x = np.linalg.solve(y.T @ y + 0.01 * len(mine) * np.eye(4), y.T @ r)
        seen = {i for u, i, _ in rows if u == user}
        scores = items.astype(float) @ x
        scores[7] = scores[3]
        best = sorted((i for i in range(30) if i not in seen), key=lambda i: (-scores[i], i))[:25]
        want += [(user + 2**33, n, i, scores[i]) for n, i in enumerate(best, 1)]
    found = sorted(map(tuple, found))
    assert [f[:3] for f in found] == [w[:3] for w in want]
    assert np.allclose([f[3] for f in found], [w[3] for w in want])


def check_segments(found, users):
    centres = np.array([r.centre for r in found])
    nearest = ((users[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    for n, row in enumerate(found):
        assert row.segment == n and row.n_users == (nearest == n).sum() > 0
        assert np.linalg.norm(users[nearest == n].mean(axis=0) - centres[n]) <= 0.01
    return nearest


def test_segments_keep_their_laws(spark):
    rng = np.random.default_rng(2)
    users = np.vstack([rng.normal(size=(500, 3)), np.full((40, 3), 9.0), [[50.0, 0, 0]]]).astype(np.float32).astype(float)
    table = vectors(spark, "user_id", users)
    rows = [(int(u), int(i), float(i % 5 + 1)) for u in rng.integers(0, 560, 3000) for i in [rng.integers(0, 30)]]
    rows += [(500, 3, 5.0)] * 50 + [(1, 2, None), (1, None, 3.0)]
    ratings = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating FLOAT")
    found = sorted(segments.user_segments(table, ratings, k=6).collect())
    nearest = check_segments(found, users)
    assert len(found) == 6
    usable = [(u, i, r) for u, i, r in rows if u < len(users) and i is not None and r is not None]
    for row in found:
        mine = [r for r in usable if nearest[r[0]] == row.segment]
        assert row.n_ratings == len(mine)
        assert row.mean_rating is None if not mine else abs(row.mean_rating - np.mean([r for _, _, r in mine])) < 1e-9
        excess = {}
        for item in range(30):
            raters = {u for u, i, _ in usable if i == item}
            here = sum(nearest[u] == row.segment for u in raters)
            excess[item] = here * len(users) - len(raters) * row.n_users
        assert row.top_items == sorted((i for i in excess if excess[i] > 0), key=lambda i: (-excess[i], i))[:10]
    again = sorted(segments.user_segments(table.repartition(5), ratings, k=6).collect())
    assert np.allclose([r.centre for r in again], [r.centre for r in found]) and [r[2:] for r in again] == [r[2:] for r in found]


def test_fewer_vectors_than_segments(spark):
    table = vectors(spark, "user_id", [[1, 1], [1, 1], [2, 2], [0, 0]])
    ratings = spark.createDataFrame([], "user_id BIGINT, item_id BIGINT, rating FLOAT")
    found = sorted(segments.user_segments(table, ratings).collect())
    assert sorted(r.n_users for r in found) == [1, 1, 2] and all(r.top_items == [] and r.mean_rating is None for r in found)
    assert segments.user_segments(table.limit(0), ratings).count() == 0


def shared_raters(rows, k=10):
    """Plain version over (user, item, rating) rows."""
    raters = {}
    for user, item, rating in rows:
        if item is not None and rating is not None:
            raters.setdefault(item, set()).add(user)
    raters = {i: users for i, users in raters.items() if len(users) > 10}
    out = []
    for item, users in raters.items():
        both = {other: len(users & theirs) for other, theirs in raters.items() if other != item and users & theirs}
        likeness = {other: n / (len(users) + len(raters[other]) - n) for other, n in both.items()}
        out += [(item, other, both[other], likeness[other]) for other in sorted(both, key=lambda o: (-likeness[o], o))[:k]]
    return sorted(out)
