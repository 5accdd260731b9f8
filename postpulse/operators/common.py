"""Small shared helpers: configuration lists and ranked top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def listed_values(df: DataFrame, column: str) -> list:
    """Distinct values of a column of a configuration table, such as a stop list."""
    return [r[0] for r in df.select(column).distinct().collect()]


def rank_top(df: DataFrame, k: int, order: list[Column], by: tuple | list = (),
             rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows in ``order`` (per group when ``by`` is given) and number them 1..k.

    This is a ``row_number`` window filtered to ``<= k``; Spark cuts each map
    task's rows to ``k`` per group before the shuffle, so a hot group cannot
    flood one task. ``k`` is a depth that one task can sort; to number all
    rows of a table, use ``running_offsets``.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def running_offsets(df: DataFrame, order: list[Column], weight: Column) -> DataFrame:
    """Add ``_before``: the sum of ``weight`` over all rows that come earlier in ``order``.

    A distributed prefix sum: the frame is range-partitioned on ``order``
    (checkpointed so partition membership is fixed), each partition sums
    locally, and the per-partition totals (one row per partition, so a bounded
    broadcast) give each partition's offset.  ``order`` must be a total order.
    """
    from postpulse.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    ranged = (df.withColumn("_w", weight).repartitionByRange(*order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(earlier), F.lit(0)))
    sizes = ranged.groupBy("_part").agg(F.sum("_w").alias("_n"))
    before_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before_part), F.lit(0)).alias("_off"))
    joined = local.join(F.broadcast(offsets), "_part")
    return joined.withColumn("_before", F.col("_off") + F.col("_local")).drop("_w", "_part", "_local", "_off")
