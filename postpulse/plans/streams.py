"""Streaming jobs run over the stored feed: the table is read as a stream until exhausted.

``root`` is the folder holding ``feed_posts.parquet``, which may be one file or a
folder of part files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.plans.dashboard import stored_charts
from postpulse.plans.inputs import counting_stop
from postpulse.session import run_folder
from postpulse.sources.tables import SCHEMAS, read_table
from postpulse.streaming import batch_log, batch_preview, dedup, label_charts, live, runner, windowed


def feed_source(root: str) -> str:
    """A pattern that matches the feed only; a stream can open a single file by pattern, but not by name."""
    return f"{root}/feed_posts.parque[t]"


def live_hashtag_trends(spark: SparkSession, root: str) -> DataFrame:
    snap = live.trends_once(spark, feed_source(root), ("tag",), [])["tag"]
    return snap.select("location", "rank", F.col("term").alias("tag"), F.col("term_count").alias("tag_count"))


def live_word_trends(spark: SparkSession, root: str) -> DataFrame:
    snap = live.trends_once(spark, feed_source(root), ("word",), counting_stop(spark, root))["word"]
    return snap.select("location", "rank", F.col("term").alias("word"), F.col("term_count").alias("word_count"))


def live_trends_combined(spark: SparkSession, root: str) -> DataFrame:
    snaps = live.trends_once(spark, feed_source(root), ("tag", "word"), counting_stop(spark, root))
    return live.all_trends(snaps)


def windowed_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return windowed.windowed_counts_once(spark, feed_source(root))


def stream_dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedup_once(spark, feed_source(root))


def live_dashboard(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the live trends over the feed and draw every place's charts from what they published.

    With the same ``work`` folder, a later run goes on where the last one stopped.
    """
    work = work or run_folder(spark, "live_dashboard")
    stream = runner.open_feed(spark, feed_source(root))
    live.start_trends(spark, stream, f"{work}/snapshots", f"{work}/checkpoint", stop_words=counting_stop(spark, root), once=True)
    return stored_charts(spark, root, f"{work}/snapshots")


def live_label_charts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every place's sentiment and category charts, kept while posts and labels are read as two streams.

    With the same ``work`` folder, a later run goes on where the last one stopped.
    """
    work = work or run_folder(spark, "live_label_charts")
    posts = runner.open_feed(spark, feed_source(root))
    labels = spark.readStream.schema(SCHEMAS["post_labels"]).parquet(f"{root}/post_labels.parque[t]")
    label_charts.start_label_charts(spark, posts, labels, f"{work}/snapshots", f"{work}/checkpoint", once=True)
    return label_charts.read_label_charts(spark, f"{work}/snapshots", read_table(spark, root, "feed_places"))


def refresh_log(spark: SparkSession, root: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Run the live trends over the feed and tell how long each batch took and whether it missed the refresh."""
    work, name = work or run_folder(spark, "refresh_log"), f"trends-{uuid.uuid4().hex[:12]}"
    stream = runner.open_feed(spark, feed_source(root), max_files_per_trigger=files_per_batch)
    with batch_log.logged(spark, f"{work}/log", name):
        live.start_trends(spark, stream, f"{work}/snapshots", f"{work}/checkpoint", stop_words=counting_stop(spark, root), once=True, name=name)
    return batch_log.read_log(spark, f"{work}/log")


def feed_batch_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten hashtags of every minute of the feed, also printed while the stream runs."""
    return batch_preview.previews_once(spark, feed_source(root))
