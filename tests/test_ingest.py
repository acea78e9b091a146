import datetime
import os

import pytest
from tastemap import session as S
from tastemap.sources.batches import RatingBatches

CASES = [
    ("ingest_rating_files_table", "INGEST_RATING_FILES_SQL"),
    ("rating_line_rejects_table", "RATING_LINE_REJECTS_SQL"),
    ("csv_scan_table", "CSV_SCAN_SQL"),
    ("parquet_write_table", "PARQUET_WRITE_SQL"),
    ("dedupe_ratings_table", "DEDUPE_RATINGS_SQL"),
    ("upsert_ratings_table", "UPSERT_RATINGS_SQL"),
    ("commit_rating_batches_table", "COMMIT_RATING_BATCHES_SQL"),
]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


LINE_SCHEMA = "file_name STRING, line_no INT, line STRING, arrived_at TIMESTAMP"


def landed(*files):
    """Made-up deliveries: (name, day of July, number of valid lines), each with one bad line."""
    rows = []
    for name, day, n in files:
        lines = ["userId,movieId,rating,timestamp", "x,1,2.0,5", *(f"{i},7,4.5,{1000 * day + i}" for i in range(n))]
        rows += [(name, i, line, datetime.datetime(2026, 7, day, 23, 30)) for i, line in enumerate(lines, 1)]
    return rows


def entries_of(batches):
    return sorted((r.batch_day.day, *r[1:]) for r in batches.entries().collect())


def rows_in(df):
    return sorted(map(tuple, df.collect()))


def test_batches_are_seen_whole_or_not_at_all(spark, monkeypatch):
    batches = RatingBatches(spark, S.fresh_dir(spark, "batches"))
    assert entries_of(batches) == [] and batches.rows().count() == 0
    first = landed(("a", 1, 3), ("b", 1, 0), ("c", 2, 2))
    # "a" arrives again on a day of its own, which gets no batch
    later = first + landed(("a", 3, 3), ("d", 4, 1), ("e", 5, 0))
    batches.commit(spark.createDataFrame(first, LINE_SCHEMA), before=datetime.date(2026, 7, 2))
    assert entries_of(batches) == [(1, 2, 3, 2, 1000, 1002)]
    batches.commit(spark.createDataFrame(first, LINE_SCHEMA))
    seen = batches.rows()
    rows = rows_in(seen)
    assert len(rows) == 5

    def stopped(self, entries):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(RatingBatches, "_register", stopped)
        for change in (lambda: batches.commit(spark.createDataFrame(later, LINE_SCHEMA)), batches.merge_small):
            with pytest.raises(KeyboardInterrupt):
                change()
    assert rows_in(batches.rows()) == rows and len(entries_of(batches)) == 2

    batches.commit(spark.createDataFrame(later, LINE_SCHEMA))
    want = [(1, 2, 3, 2, 1000, 1002), (2, 1, 2, 1, 2000, 2001), (4, 1, 1, 1, 4000, 4000), (5, 1, 0, 1, None, None)]
    assert entries_of(batches) == want
    all_rows = rows_in(batches.rows())
    assert len(all_rows) == 6 and batches.merge_small() == 3 and batches.merge_small() == 0
    assert entries_of(batches) == want and rows_in(batches.rows()) == all_rows and rows_in(seen) == rows
    # repeated deliveries are known as such even when the first ones have left the landing area
    batches.commit(spark.createDataFrame(landed(("a", 9, 3)), LINE_SCHEMA))
    assert entries_of(batches) == want
