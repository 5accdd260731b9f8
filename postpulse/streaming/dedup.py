"""A post table that holds each post once, fed from the live stream.

Each micro-batch appends the posts it delivers for the first time, with their
earliest ``received_at``. The table itself tells which posts are known, so the
stream keeps no state and a restart or replay writes no post twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import run_folder
from postpulse.sources.tables import FEED_POSTS
from postpulse.streaming import runner
from postpulse.streaming.first_delivery import append, create_store, new_posts

POST_COLUMNS = ["post_id", "user_id", "user_handle", "ts", "received_at", "location", "lang", "lon", "lat", "text"]
CARRIED = ["user_id", "user_handle", "location", "lang", "lon", "lat", "text"]


def writer_for(out: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append(new_posts(batch, batch_id, out, {c: F.col(c) for c in CARRIED}), out)

    return write_batch


def start_dedup(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str, once: bool = False,
                trigger: str = runner.DEFAULT_TRIGGER):
    create_store(spark, out, FEED_POSTS)
    return runner.run(stream.writeStream.foreachBatch(writer_for(out)), checkpoint, once, trigger)


def read_posts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(FEED_POSTS).parquet(out).select(*POST_COLUMNS)


def dedup_once(spark: SparkSession, source: str, file_name: str | None = None, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "dedup")
    stream = runner.open_feed(spark, source, file_name)
    start_dedup(spark, stream, f"{work}/posts", f"{work}/checkpoint", once=True)
    return read_posts(spark, f"{work}/posts")
