import os

import numpy as np
import pyarrow as pa
import pytest

from conftest import assert_same, duck
from tastemap.operators import scoring as SC
from tastemap.plans import factor_jobs as P

CASES = [
    ("factor_top_k_table", "FACTOR_TOP_K_SQL"),
    ("exclude_seen_table", "EXCLUDE_SEEN_SQL"),
    ("rec_item_ids_table", "REC_ITEM_IDS_SQL"),
    ("als_predict_table", "ALS_PREDICT_SQL"),
    ("rmse_table", "RMSE_SQL"),
    ("factor_recs_eval_table", "FACTOR_RECS_EVAL_SQL"),
    ("pair_recs_with_truth_table", "PAIR_RECS_WITH_TRUTH_SQL"),
    ("id_index_table", "ID_INDEX_SQL"),
    ("implicit_interactions_table", "IMPLICIT_INTERACTIONS_SQL"),
    ("relevant_interactions_table", "RELEVANT_INTERACTIONS_SQL"),
    ("precision_at_k_unseen_table", "PRECISION_AT_K_UNSEEN_SQL"),
    ("compare_recommenders_table", "COMPARE_RECOMMENDERS_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_factor_queries_match_sql(spark, fn, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(getattr(P, fn)(spark, d), duck(d), getattr(P, sql))


def _lists(rows):
    return sorted((r.user_id, r.pos, r.item_id, r.score) for r in rows.collect())


def test_lists_do_not_depend_on_the_blocks(spark):
    users = spark.createDataFrame([(u, [float(u % 3), 1.0]) for u in range(20)], "user_id BIGINT, features ARRAY<FLOAT>")
    items = spark.createDataFrame([(i, [float(i % 5), float(i % 2)]) for i in range(40)], "item_id BIGINT, features ARRAY<FLOAT>")
    seen = spark.createDataFrame([(u, u) for u in range(20)], "user_id BIGINT, item_id BIGINT")
    whole = _lists(SC.top_k_scores(users, items, 7, seen=seen))
    assert whole == _lists(SC.top_k_scores(users, items, 7, seen=seen, batch_rows=3, block_rows=5))
    score = lambda u, i: float((u % 3) * (i % 5) + i % 2)
    wanted = []
    for u in range(20):
        best = sorted((i for i in range(40) if i != u), key=lambda i: (-score(u, i), i))[:7]
        wanted += [(u, n, i, score(u, i)) for n, i in enumerate(best, 1)]
    assert whole == wanted


def test_equal_vectors_stay_in_id_order(spark):
    rng = np.random.default_rng(4)
    twin = rng.normal(size=10).tolist()
    rows = [(i, twin if i in (3, 501, 998) else rng.normal(size=10).tolist()) for i in range(1000)]
    items = spark.createDataFrame(rows, "item_id BIGINT, features ARRAY<DOUBLE>")
    users = spark.createDataFrame([(u, rng.normal(size=10).tolist()) for u in range(700)], "user_id BIGINT, features ARRAY<DOUBLE>")
    found = SC.top_k_scores(users, items, 1000, block_rows=300).where("item_id in (3, 501, 998)")
    places: dict[int, list[int]] = {}
    for user, _, item, _ in _lists(found):
        places.setdefault(user, []).append(item)
    assert len(places) == 700 and all(p == [3, 501, 998] for p in places.values())


def test_scorer_without_users_or_items(spark):
    none = spark.createDataFrame([], "user_id BIGINT, item_id BIGINT, features ARRAY<FLOAT>")
    one = spark.createDataFrame([(1, 1, [1.0]), (2, 2, None)], "user_id BIGINT, item_id BIGINT, features ARRAY<FLOAT>")
    assert SC.top_k_scores(none, one, 3).count() == 0
    assert SC.top_k_scores(one, none, 3).count() == 0
    assert _lists(SC.top_k_scores(one, one, 3)) == [(1, 1, 1, 1.0)]


def test_only_final_lists_leave_a_batch():
    rng = np.random.default_rng(5)
    kind = pa.list_(pa.struct([("id", pa.int64()), ("features", pa.list_(pa.float64()))]))
    pack = lambda ids: [{"id": i, "features": rng.normal(size=4).tolist()} for i in ids]
    rows = [(pack(range(90)), None)] + [(None, pack(range(lo, lo + 50))) for lo in range(0, 1000, 50)]
    users, items = (pa.array(side, kind) for side in zip(*rows, strict=True))
    removed = pa.nulls(len(rows), pa.list_(pa.struct([("user", pa.int64()), ("item", pa.int64())])))
    part = pa.RecordBatch.from_pydict({"users": users, "items": items, "removed": removed})
    found = list(SC.score_batches(5, "dot", False)(iter([part])))
    assert sum(lists.num_rows for lists in found) == 90 * 5


@pytest.mark.parametrize("metric", ["dot", "l2"])
def test_lists_are_exact_for_long_and_short_vectors(spark, metric):
    rng = np.random.default_rng(6)
    left, right = (rng.normal(size=(n, 6)) * 10.0 ** rng.integers(-6, 6, (n, 1)) for n in (40, 300))
    users = spark.createDataFrame([(u, v.tolist()) for u, v in enumerate(left)], "user_id BIGINT, features ARRAY<DOUBLE>")
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(right)], "item_id BIGINT, features ARRAY<DOUBLE>")
    scores = SC.pair_scores(left, right, metric)
    wanted = []
    for u, row in enumerate(scores):
        best = np.lexsort((np.arange(300), -row if metric == "dot" else row))[:20]
        wanted += [(u, n, int(i), float(row[i])) for n, i in enumerate(best, 1)]
    assert _lists(SC.top_k_scores(users, items, 20, metric=metric, block_rows=30)) == wanted


def test_removed_items_in_many_blocks_make_room_for_others(spark):
    users = spark.createDataFrame([(u, [1.0]) for u in range(70)], "user_id BIGINT, features ARRAY<FLOAT>")
    items = spark.createDataFrame([(i, [float(i)]) for i in range(200)], "item_id BIGINT, features ARRAY<FLOAT>")
    seen = spark.createDataFrame([(u, i) for u in range(70) for i in range(200) if (i + u) % 3 == 0], "user_id BIGINT, item_id BIGINT")
    wanted = [(u, n, i, float(i)) for u in range(70) for n, i in enumerate([i for i in range(199, -1, -1) if (i + u) % 3][:50], 1)]
    for batch_rows in (5, 1000):
        assert _lists(SC.top_k_scores(users, items, 50, seen=seen, batch_rows=batch_rows, block_rows=9)) == wanted
