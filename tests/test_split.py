import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from tastemap.operators import split as SP
from tastemap.plans import splitting as P

SCHEMA = "user_id BIGINT, item_id BIGINT, rating FLOAT, ts BIGINT"

CASES = [
    ("drop_null_ratings_table", "DROP_NULL_RATINGS_SQL"),
    ("item_support_filter_table", "ITEM_SUPPORT_FILTER_SQL"),
    ("user_support_filter_table", "USER_SUPPORT_FILTER_SQL"),
    ("sample_users_table", "SAMPLE_USERS_SQL"),
    ("sampled_user_ratings_table", "SAMPLED_USER_RATINGS_SQL"),
    ("split_users_table", "SPLIT_USERS_SQL"),
    ("cohort_ratings_table", "COHORT_RATINGS_SQL"),
    ("user_row_number_table", "USER_ROW_NUMBER_SQL"),
    ("parity_holdout_table", "PARITY_HOLDOUT_SQL"),
    ("merge_train_table", "MERGE_TRAIN_SQL"),
    ("warm_item_filter_table", "WARM_ITEM_FILTER_SQL"),
    ("split_ratings_table", "SPLIT_RATINGS_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_split_stages_match_sql_on_odd_rows(spark, fn, sql):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(getattr(P, fn)(spark, d), duck(d), getattr(P, sql))


def test_support_filters_hand_case(spark):
    pairs = [(1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (2, 50), (3, 10), (3, 40), (4, 50)]
    df = spark.createDataFrame([(u, i, 4.0, 0) for u, i in pairs], SCHEMA)
    items = SP.item_support_filter(df, 1)
    assert sorted(r.item_id for r in items.select("item_id").distinct().collect()) == [10, 20, 50]
    assert items.count() == 7
    users = SP.user_support_filter(items, 1)
    assert users.count() == 5
    assert sorted(r.user_id for r in users.select("user_id").distinct().collect()) == [1, 2]
    cohort = spark.createDataFrame([(1, "train"), (2, "train")], "user_id BIGINT, cohort STRING")
    assert SP.cohort_ratings(df, cohort).count() == 6


def test_holdout_hand_case(spark):
    rows = [
        (1, 10, 4.0, 1, "train"), (1, 20, 4.0, 1, "train"), (1, 30, 4.0, 1, "train"),
        (2, 10, 4.0, 1, "validation"), (2, 20, 4.0, 1, "validation"), (2, 40, 4.0, 1, "validation"),
        (2, 50, 4.0, 1, "validation"), (2, 60, 4.0, 1, "validation"),
        (3, 20, 4.0, 1, "test"), (3, 25, None, 1, "test"), (3, 30, 4.0, 1, "test"), (3, 50, 4.0, 1, "test"),
    ]
    df = spark.createDataFrame(rows, SCHEMA + ", cohort STRING")
    hold = SP.parity_holdout(SP.user_row_number(df))
    train = SP.merge_train(df, hold)
    got_train = sorted((r.user_id, r.item_id) for r in train.collect())
    assert got_train == [(1, 10), (1, 20), (1, 30), (2, 20), (2, 50), (3, 30)]
    kept = SP.warm_item_filter(hold, train)
    assert sorted((r.user_id, r.item_id) for r in kept.collect()) == [(2, 10), (3, 20), (3, 50)]


def test_row_number_spreads_a_hot_user(spark):
    # one user owns most rows, with repeated identical rows
    rows = [(0, i % 50, float(i % 5), i % 7) for i in range(3000)] + [(u, 1, 3.0, 5) for u in range(1, 40)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("cohort", F.lit("test"))
    out = SP.user_row_number(df).where("user_id = 0")
    nums = sorted(r.row_num for r in out.collect())
    assert nums == list(range(1, 3001))
    keyed = out.select("row_num", "item_id", "ts", "rating").orderBy("row_num").collect()
    keys = [(r.item_id, r.ts, r.rating) for r in keyed]
    assert keys == sorted(keys)


def test_split_is_disjoint_and_warm(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    s = P.prepared_split(spark, d)
    users = s.groupBy("user_id").agg(F.countDistinct(F.when(F.col("split") != "train", F.col("split"))).alias("n"))
    assert users.where("n > 1").count() == 0
    train_items = s.where("split = 'train'").select("item_id").distinct()
    assert s.where("split <> 'train'").join(train_items, "item_id", "left_anti").count() == 0


def test_split_is_the_same_under_any_partitioning(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    ratings = spark.read.parquet(os.path.join(d, "ratings.parquet"))
    a = SP.split_ratings(ratings.repartition(3)).exceptAll(SP.split_ratings(ratings.repartition(13, "item_id")))
    b = SP.split_ratings(ratings.repartition(13, "item_id")).exceptAll(SP.split_ratings(ratings.repartition(3)))
    assert a.count() == 0 and b.count() == 0
