"""Hourly hashtag counts per location by event time, with late posts reported.

A post counts in the UTC hour window of its ``ts`` when its first delivery
arrived at most two hours after the window ended; otherwise it counts nowhere
and goes to a side table of late posts. Every micro-batch appends its
per-window increments and the ids of the posts it handled, both under its batch
id so a replay overwrites its own rows, and the result is the increments' sum.
The stream therefore keeps no state: closed windows and old posts cost nothing
until a late copy asks for their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import text as tx
from postpulse.functions import time as tm
from postpulse.session import run_folder
from postpulse.streaming import runner
from postpulse.streaming.first_delivery import append, create_store, new_posts

WINDOW_SECONDS = 3600
ALLOWED_LATENESS_SECONDS = 2 * 3600


def window_start(ts) -> F.Column:
    return tm.utc_hour_start(ts)


def classify(posts: DataFrame) -> DataFrame:
    start = window_start("ts")
    deadline = F.timestamp_seconds(F.unix_seconds(start) + WINDOW_SECONDS + ALLOWED_LATENESS_SECONDS)
    return posts.withColumn("window_start", start).withColumn("late", F.col("received_at") > deadline)


def writer_for(out: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        carry = {"location": F.col("location"), "tags": tx.hashtags("text")}
        fresh = classify(new_posts(batch, batch_id, f"{out}/handled", carry)).persist()
        append(fresh.filter("late").select("post_id", "ts", "received_at", "day", "batch_id"), f"{out}/late_posts")
        append(fresh.filter(~F.col("late"))
               .select("location", "window_start", "day", "batch_id", F.explode("tags").alias("tag"))
               .groupBy("location", "window_start", "tag", "day", "batch_id").agg(F.count("*").alias("tag_count")),
               f"{out}/increments")
        append(fresh.select("post_id", "day", "batch_id"), f"{out}/handled")
        fresh.unpersist()

    return write_batch


INCREMENTS = "location string, window_start timestamp, tag string, tag_count long"
LATE_POSTS = "post_id long, ts timestamp, received_at timestamp"


def start_windowed_counts(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                          once: bool = False, trigger: str = runner.DEFAULT_TRIGGER):
    for name, schema in (("handled", "post_id long"), ("increments", INCREMENTS), ("late_posts", LATE_POSTS)):
        create_store(spark, f"{out}/{name}", T.StructType.fromDDL(schema))
    return runner.run(stream.writeStream.foreachBatch(writer_for(out)), checkpoint, once, trigger)


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    inc = spark.read.schema(INCREMENTS).parquet(f"{out}/increments")
    total = inc.groupBy("location", "window_start", "tag").agg(F.sum("tag_count").cast("long").alias("tag_count"))
    return total.select("location", "window_start",
                        F.timestamp_seconds(F.unix_seconds("window_start") + WINDOW_SECONDS).alias("window_end"),
                        "tag", "tag_count")


def read_late_posts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(LATE_POSTS).parquet(f"{out}/late_posts").select("post_id", "ts", "received_at")


def windowed_counts_once(spark: SparkSession, source: str, file_name: str | None = None,
                         work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "windowed")
    stream = runner.open_feed(spark, source, file_name)
    start_windowed_counts(spark, stream, f"{work}/out", f"{work}/checkpoint", once=True)
    return read_window_counts(spark, f"{work}/out")
