"""The first hashtags of every minute of the live feed, for an operator who watches what arrives.

A preview shows deliveries, not posts: redelivered and repeated rows count again.
Each micro-batch keeps, for every minute, the first ten distinct rows that have
hashtags, with the number of their copies. That is all a later micro-batch needs
to complete the preview of a minute that it shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.operators.common import rank_top
from postpulse.session import run_folder
from postpulse.streaming import runner

SHOWN = 10
MINUTE = 60
ROWS = "batch_start timestamp, received_at timestamp, post_id long, location string, tags array<string>, copies long"


def first_rows(batch: DataFrame) -> DataFrame:
    """The first rows with hashtags of every minute, equal rows folded into one with their number."""
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / MINUTE) * MINUTE)
    rows = (batch.select(minute.alias("batch_start"), "received_at", "post_id", "location",
                         F.slice(tx.hashtags("text"), 1, SHOWN).alias("tags"))
            .filter(F.size("tags") > 0)
            .groupBy("batch_start", "received_at", "post_id", "location", "tags").agg(F.count("*").alias("copies")))
    return rank_top(rows, SHOWN, [F.asc(c) for c in ("received_at", "post_id", "location", "tags")], by=("batch_start",)).drop("rank")


def previews(rows: DataFrame) -> DataFrame:
    """batch_start, position, location, tag: the first ten hashtags of every minute."""
    order = ["received_at", "post_id", "location", "tags"]
    copies = F.sequence(F.lit(1), F.least("copies", F.lit(SHOWN)).cast("int"))
    tags = (rows.groupBy("batch_start", *order).agg(F.sum("copies").alias("copies"))
            .select("batch_start", *order, F.explode(copies).alias("copy"))
            .select("batch_start", *order, "copy", F.posexplode("tags").alias("place", "tag")))
    ranked = rank_top(tags, SHOWN, [F.asc(c) for c in (*order, "copy", "place")], by=("batch_start",), rank_col="position")
    return ranked.select("batch_start", F.col("position").cast("int"), "location", "tag")


def writer_for(out: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = first_rows(batch).persist()
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))
        previews(rows).orderBy(F.desc("batch_start"), "position").show(SHOWN, truncate=False)
        rows.unpersist()

    return write_batch


def start_preview(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, once: bool = False,
                  trigger: str = runner.DEFAULT_TRIGGER):
    """Print the newest minute's preview after every micro-batch and store what the previews need in ``out``."""
    # Readable from the start, also while no batch has brought a hashtag.
    spark.createDataFrame([], f"{ROWS}, batch_id long").write.mode("append").partitionBy("batch_id").parquet(out)
    return runner.run(stream.writeStream.foreachBatch(writer_for(out)), checkpoint, once, trigger)


def previews_once(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "preview")
    start_preview(spark, runner.open_feed(spark, source), f"{work}/rows", f"{work}/checkpoint", once=True)
    return previews(spark.read.schema(ROWS).parquet(f"{work}/rows"))
