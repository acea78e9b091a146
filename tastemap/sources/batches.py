"""A ratings store that grows by daily batches, which readers see whole or not at all.

The rows of one or more batches lie in a folder of their own.  The registry says which
folder holds a batch, and every change of it is a new release: a batch becomes visible
with the release that lists it.  A load that stops half-way leaves a folder that no
release names, and the next run loads its days again.

Small batches can be merged into larger files at any time.  The registry then points to
the merged folder; whoever reads the former folders goes on reading them.  There is one
writer at a time, and any number of readers.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.sources import landing as LD
from tastemap.sources.releases import Releases

ENTRY = "batch_day DATE, n_files BIGINT, n_rows BIGINT, n_rejects BIGINT, first_ts BIGINT, last_ts BIGINT"
ROWS = "batch_day DATE, file_name STRING, line_no INT, user_id BIGINT, item_id BIGINT, rating FLOAT, ts BIGINT"
#: Days that one job loads when many are waiting; rows of a merged file, about.
DAYS_PER_LOAD, ROWS_PER_FILE = 60, 10_000_000


def utc_day(time: Column) -> Column:
    """Day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


class RatingBatches:
    """The batches below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._registry = Releases(spark, f"{self.root}/registry")

    def _entries(self) -> DataFrame:
        path = self._registry.current()
        schema = f"{ENTRY}, folder STRING"
        return self.spark.read.schema(schema).parquet(path) if path else self.spark.createDataFrame([], schema)

    def _register(self, entries: DataFrame) -> None:
        self._registry.publish(entries.coalesce(1).write.parquet)

    def _new_folder(self) -> str:
        return f"{self.root}/batches/{uuid.uuid4().hex}"

    def _read(self, table: str, schema: str) -> DataFrame:
        folders = [r.folder for r in self._entries().select("folder").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{f}/{table}" for f in sorted(folders)))

    def entries(self) -> DataFrame:
        """One row per committed batch: day, files, valid and invalid lines, range of the rating times."""
        return self._entries().drop("folder")

    def rows(self) -> DataFrame:
        """Valid rows of the committed batches."""
        return self._read("rows", ROWS)

    def commit(self, lines: DataFrame, before: datetime.date | None = None) -> None:
        """Load landed lines of days that have no batch yet, oldest first.

        A batch holds the files that arrived first on its day.  A file counts once, by its
        earliest delivery; a day with repeated deliveries alone gets no batch.  A committed
        day is closed: while files still arrive, pass today as ``before``.
        """
        counted = LD.earliest_deliveries(lines).join(self._read("files", "file_name STRING"), "file_name", "left_anti")
        counted = counted.withColumn("batch_day", utc_day(F.col("arrived_at")))
        closed = {r.batch_day for r in self._entries().collect()}
        days = sorted({r.batch_day for r in counted.select("batch_day").distinct().collect()} - closed)
        days = [d for d in days if before is None or d < before]
        for lo in range(0, len(days), DAYS_PER_LOAD):
            self._load(counted.where(F.col("batch_day").isin(days[lo : lo + DAYS_PER_LOAD])))

    def _load(self, part: DataFrame) -> None:
        folder = self._new_folder()
        checked = LD.validate_lines(LD.spread_lines(part)).withColumn("batch_day", utc_day(F.col("arrived_at"))).persist()
        files = part.select("file_name", "batch_day").distinct()
        files.write.parquet(f"{folder}/files")
        valid = F.col("reason").isNull()
        checked.where(valid).select("batch_day", "file_name", "line_no", "user_id", "item_id", "rating", "ts").write.parquet(f"{folder}/rows")
        times = F.when(valid, F.col("ts"))
        stats = checked.groupBy("batch_day").agg(
            F.count_if(valid).alias("n_rows"), F.count_if(~valid).alias("n_rejects"), F.min(times).alias("first_ts"), F.max(times).alias("last_ts"))
        entries = files.groupBy("batch_day").agg(F.count("*").alias("n_files")).join(stats, "batch_day", "left").fillna(0, ["n_rows", "n_rejects"])
        self._register(self._entries().unionByName(entries.withColumn("folder", F.lit(folder))))
        checked.unpersist()

    def merge_small(self, small_rows: int = ROWS_PER_FILE) -> int:
        """Put the folders with fewer rows than ``small_rows`` into one; returns how many were merged."""
        entries = self._entries()
        small = entries.groupBy("folder").agg(F.sum("n_rows").alias("n")).where(F.col("n") < small_rows).collect()
        if len(small) < 2:
            return 0
        folder, old = self._new_folder(), [r.folder for r in small]
        n_files = max(1, sum(r.n for r in small) // ROWS_PER_FILE)
        for table in ("rows", "files"):
            self.spark.read.parquet(*(f"{f}/{table}" for f in old)).repartition(n_files).write.parquet(f"{folder}/{table}")
        moved = F.when(F.col("folder").isin(old), F.lit(folder)).otherwise(F.col("folder"))
        self._register(entries.withColumn("folder", moved))
        return len(old)
