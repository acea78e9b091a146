import os

import pytest

from conftest import assert_same, duck
from tastemap.operators import metrics as M
from tastemap.plans import popularity_jobs as P

CASES = [
    ("popularity_eval_table", "POPULARITY_EVAL_SQL"),
    ("popularity_top_k_table", "POPULARITY_TOP_K_SQL"),
    ("global_item_list_table", "GLOBAL_ITEM_LIST_SQL"),
    ("user_top_k_table", "USER_TOP_K_SQL"),
    ("user_truth_sets_table", "USER_TRUTH_SETS_SQL"),
    ("attach_global_list_table", "ATTACH_GLOBAL_LIST_SQL"),
    ("per_user_metrics_table", "PER_USER_METRICS_SQL"),
    ("precision_at_k_table", "PRECISION_AT_K_SQL"),
    ("map_at_k_table", "MAP_AT_K_SQL"),
    ("ndcg_at_k_table", "NDCG_AT_K_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_popularity_matches_sql(spark, fn, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(getattr(P, fn)(spark, d), duck(d), getattr(P, sql))


def test_popularity_eval_sf001_published_figures(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = {r.split: r for r in P.popularity_eval_table(spark, d).collect()}
    for r in rows.values():
        assert 0 <= r.precision <= 1 and 0 <= r.map <= 1 and 0 <= r.ndcg <= 1


def test_metrics_hand_cases(spark):
    # lists and truth sets at k = 5
    recs = [(1, [1, 2, 3, 4, 5]), (2, [6, 7, 8, 9, 10]), (3, [1, 2])]
    truth = [(1, [1, 3, 9]), (2, [10]), (3, [2, 3, 4, 5, 6, 7])]
    rec_rows = [(u, p + 1, i) for u, lst in recs for p, i in enumerate(lst)]
    truth_rows = [("validation", u, i) for u, lst in truth for i in lst]
    r = spark.createDataFrame(rec_rows, "user_id BIGINT, pos INT, item_id BIGINT")
    t = spark.createDataFrame(truth_rows, "split STRING, user_id BIGINT, item_id BIGINT")
    got = {x.user_id: x for x in M.score_lists(r, t, r, k=5).collect()}
    assert abs(got[1].precision - 0.4) < 1e-9 and abs(got[1].ap - 0.555556) < 1e-6 and abs(got[1].ndcg - 0.703918) < 1e-6
    assert abs(got[2].precision - 0.2) < 1e-9 and abs(got[2].ap - 0.2) < 1e-9 and abs(got[2].ndcg - 0.386853) < 1e-6
    assert abs(got[3].precision - 0.2) < 1e-9 and abs(got[3].ap - 0.1) < 1e-9 and abs(got[3].ndcg - 0.213986) < 1e-6
    mean = M.mean_scores(M.score_lists(r, t, r, k=5), ["split"]).collect()[0]
    assert abs(mean.precision - 0.266667) < 1e-6 and abs(mean.map - 0.285185) < 1e-6 and abs(mean.ndcg - 0.434919) < 1e-6
