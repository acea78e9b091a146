"""Named Parquet tables in one folder, and ratings writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Column layout of the ratings store.
RATINGS_DDL = "user_id BIGINT, item_id BIGINT, rating FLOAT, ts BIGINT"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings dataset (user_id, item_id, rating, ts) from Parquet."""
    return spark.read.parquet(path).select("user_id", "item_id", "rating", "ts")


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace whatever ``path`` holds with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
