"""Per-group numbering and top-k that stay balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names):
    return [F.col(n) if isinstance(n, str) else n for n in names]


def balanced_row_number(
    df: DataFrame,
    group: list[str],
    order: list[str],
    name: str = "row_num",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number each group's rows 1, 2, ... in ``order`` (ascending, nulls first).

    ``row_number().over(partitionBy(group))`` sends a whole group to one task,
    which fails when one key holds a large share of the rows.  Instead the rows
    are range-partitioned on ``group + order`` (so a hot group is spread over
    many partitions), numbered within each partition, and each partition's
    per-group offset is added from a small table of per-partition counts.
    The range-partitioned rows are checkpointed so both uses read the same
    materialised order, also after an executor is lost.  Rows equal in every
    ordering column are interchangeable, so their relative order is irrelevant.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _cols(group + order)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    spans = ranged.groupBy(*group, "_part").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ranged.join(spans, on=group + ["_part"], how="inner")
    return numbered.withColumn(
        name, (F.col("_seq") - F.col("_first") + F.col("_before") + F.lit(1)).cast("int")
    ).drop("_part", "_seq", "_first", "_n", "_before")


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, pos: str = "pos"
) -> DataFrame:
    """Keep each group's first ``k`` rows in ``order``, numbered ``pos`` 1..k.

    Filtering ``row_number() <= k`` lets Spark insert a partial per-partition
    group limit before the shuffle, so a hot group ships at most k rows from
    every map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= k)
