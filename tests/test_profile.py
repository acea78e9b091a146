import os

import pytest

from conftest import assert_same, duck
from tastemap.plans import profile_jobs as P

CASES = [
    ("user_rating_counts_table", "USER_RATING_COUNTS_SQL"),
    ("item_rating_counts_table", "ITEM_RATING_COUNTS_SQL"),
    ("user_mean_rating_table", "USER_MEAN_RATING_SQL"),
    ("item_mean_rating_table", "ITEM_MEAN_RATING_SQL"),
    ("active_users_table", "ACTIVE_USERS_SQL"),
    ("frequent_items_table", "FREQUENT_ITEMS_SQL"),
    ("distinct_ids_table", "DISTINCT_IDS_SQL"),
    ("matrix_shape_table", "MATRIX_SHAPE_SQL"),
    ("ratings_profile_table", "RATINGS_PROFILE_SQL"),
    ("rating_density_table", "RATING_DENSITY_SQL"),
]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("fn,sql", CASES)
def test_profile_matches_sql(spark, odd, fn, sql):
    assert_same(getattr(P, fn)(spark, odd), duck(odd), getattr(P, sql))


def test_approx_distinct_within_five_percent(spark, odd):
    est = P.approx_distinct_ids_table(spark, odd).collect()[0]
    exact = duck(odd).execute(P.DISTINCT_IDS_SQL).fetchall()[0]
    assert abs(est.n_users - exact[0]) <= 0.05 * exact[0]
    assert abs(est.n_items - exact[1]) <= 0.05 * exact[1]


def test_activity_quantiles_bracket_rank(spark, odd):
    counts = sorted(r[1] for r in duck(odd).execute(P.USER_RATING_COUNTS_SQL).fetchall())
    n = len(counts)
    for r in P.user_activity_quantiles_table(spark, odd).collect():
        assert r.value in counts
        at_or_below = sum(1 for c in counts if c <= r.value)
        below = sum(1 for c in counts if c < r.value)
        target = r.q * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n
