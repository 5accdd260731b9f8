"""First deliveries of posts in a stream, for jobs that must act once per post.

The posts already handled are looked up in the job's own output, not in
streaming state: output is stored by UTC day of ``ts``, and a batch reads only
the days it brings posts for. No record of old posts has to be kept in memory
or carried from checkpoint to checkpoint, and however late a copy comes, it is
recognised. Rows are stored under their batch id, so a replayed batch ignores
and then overwrites what its first attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import time as tm
from postpulse.sources.store import _list

NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for posts without a time
KEYS = T.StructType([T.StructField("day", T.StringType()), T.StructField("batch_id", T.LongType())])


def create_store(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make sure that ``path`` can be read before the first batch has written to it."""
    append(spark.createDataFrame([], T.StructType(schema.fields + KEYS.fields)), path, "append")


def append(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows under their ``day`` and ``batch_id``, replacing only those of the same day and batch."""
    # Few files per day, though a hot day is still written by several tasks.
    rows.hint("rebalance", "day").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path)


def new_posts(batch: DataFrame, batch_id: int, handled: str, carry: dict[str, Column]) -> DataFrame:
    """post_id, received_at, ts, ``carry``, day, batch_id: posts of a batch that no earlier batch stored in ``handled``.

    Copies within the batch are merged column by column, with the earliest ``received_at``.
    """
    posts = (batch.select("post_id", "received_at", "ts", *[c.alias(n) for n, c in carry.items()])
             .groupBy("post_id").agg(F.min("received_at").alias("received_at"),
                                     *[F.any_value(n, True).alias(n) for n in ["ts", *carry]])
             .withColumns({"day": F.date_format(tm.utc_day("ts"), "yyyy-MM-dd"), "batch_id": F.lit(batch_id).cast("long")}))
    days = {f"day={r[0] or NO_DAY}" for r in batch.select(F.date_format(tm.utc_day("ts"), "yyyy-MM-dd")).distinct().collect()}
    # Named one by one, so that Spark lists the batches of these days and of no others.
    folders = [f"{handled}/{day}" for day in sorted(days.intersection(_list(batch.sparkSession, handled)))]
    if not folders:
        return posts
    schema = T.StructType([T.StructField("post_id", T.LongType()), *KEYS.fields])
    earlier = (batch.sparkSession.read.schema(schema).option("basePath", handled).parquet(*folders)
               .filter(F.col("batch_id") != batch_id).select("post_id"))
    return posts.join(earlier, "post_id", "left_anti")
