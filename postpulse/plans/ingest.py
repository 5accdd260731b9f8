"""Loading jobs: clean feed table, current labels, parsed search pages and batch upserts.

Each job writes its output (and a quarantine of rejected input with reasons)
under an output folder and returns the written table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import text as tx
from postpulse.functions import time as tm
from postpulse.operators import labels as lb
from postpulse.operators.posts import first_deliveries, unique_posts
from postpulse.plans.inputs import feed
from postpulse.session import run_folder
from postpulse.sources import search_pages as sp
from postpulse.sources.store import SnapshotStore
from postpulse.sources.tables import FEED_POSTS, read_table, table_path

CLEAN_POST_COLUMNS = ["post_id", "user_id", "user_handle", "ts", "received_at", "location", "lang",
                      "lon", "lat", "text", "day"]


def feed_row_problem() -> F.Column:
    """Why a raw feed row is rejected, or null when it is good."""
    stripped = F.regexp_replace(F.col("text"), "^[" + tx.WS + "]+|[" + tx.WS + "]+$", "")
    lon, lat = F.col("lon"), F.col("lat")
    return (F.when(F.col("text").isNull(), F.lit("null text"))
            .when(stripped == "", F.lit("empty text"))
            .when(lon.isNull() != lat.isNull(), F.lit("only one coordinate"))
            .when((lon < -180) | (lon > 180), F.lit("longitude out of range"))
            .when((lat < -90) | (lat > 90), F.lit("latitude out of range")))


def feed_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One clean row per post, partitioned by location and UTC day; bad rows quarantined."""
    out = out or run_folder(spark, "feed_ingest")
    raw = feed(spark, root).withColumn("problem", feed_row_problem())
    (raw.filter(F.col("problem").isNotNull())
     .select("post_id", F.col("problem").alias("reason"))
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    good = first_deliveries(raw.filter(F.col("problem").isNull()))
    clean = good.withColumn("day", tm.utc_day("ts")).select(*CLEAN_POST_COLUMNS)
    # Rebalance on the partition columns: few files per (location, day) folder,
    # while adaptive execution splits a hot location-day across several tasks.
    (clean.hint("rebalance", "location", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("location", "day").parquet(f"{out}/posts"))
    schema = T.StructType([f for f in FEED_POSTS.fields if f.name != "location"]
                          + [T.StructField("location", T.StringType()), T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(f"{out}/posts").select(*CLEAN_POST_COLUMNS)


def label_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each post's latest valid label; out-of-domain or null labels quarantined with a reason."""
    out = out or run_folder(spark, "label_ingest")
    labels = read_table(spark, root, "post_labels").withColumn("problem", lb.label_problem())
    (labels.filter(F.col("problem").isNotNull())
     .select("label_id", F.col("problem").alias("reason"))
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    current = lb.latest_rows(labels.filter(F.col("problem").isNull()))
    cols = ["post_id", "label_id", "labelled_at", "labeller", "sentiment", "category"]
    current.select(*cols).write.mode("overwrite").parquet(f"{out}/current_labels")
    return spark.read.parquet(f"{out}/current_labels").select(*cols)


def search_page_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per returned status of every valid stored page; invalid pages quarantined."""
    out = out or run_folder(spark, "search_ingest")
    statuses, quarantine = sp.parse_pages(read_table(spark, root, "search_pages"))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    statuses.drop("retweet_count").write.mode("overwrite").parquet(f"{out}/statuses")
    return spark.read.parquet(f"{out}/statuses")


UPSERT_ROW = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("first_received_at", T.TimestampType()),
    T.StructField("last_received_at", T.TimestampType()),
    T.StructField("deliveries", T.LongType()),
])
UPSERT_COLUMNS = [f.name for f in UPSERT_ROW.fields]
LOADED_FILE = "path string, modificationTime timestamp, length long, load string"


def merge_batch(store: SnapshotStore, batch: DataFrame, batch_id: str) -> bool:
    """Merge one batch of feed rows into the post table; a batch already merged is skipped.

    The table is partitioned by the UTC day of ``ts``; only the days the batch
    touches are read, merged and written as a new committed version whose
    marker names the batch, so a replay (even after a failure between write
    and marker) can neither lose nor double-count deliveries.
    """
    if batch_id in store.committed_tags():
        return False
    agg = batch.groupBy("post_id").agg(
        F.any_value("user_id", True).alias("user_id"), F.any_value("ts", True).alias("ts"),
        F.any_value("location", True).alias("location"), F.any_value("lang", True).alias("lang"),
        F.any_value("text", True).alias("text"), F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"), F.count("*").alias("deliveries"),
    ).withColumn("day", F.date_format(tm.utc_day("ts"), "yyyy-MM-dd")).cache()
    days = [r[0] for r in agg.select("day").distinct().collect()]
    old = store.read(days).select(*UPSERT_COLUMNS, "day")
    merged = old.unionByName(agg.select(*UPSERT_COLUMNS, "day")).groupBy("post_id").agg(
        F.any_value("user_id", True).alias("user_id"), F.any_value("ts", True).alias("ts"),
        F.any_value("location", True).alias("location"), F.any_value("lang", True).alias("lang"),
        F.any_value("text", True).alias("text"), F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("deliveries").cast("long").alias("deliveries"), F.any_value("day", True).alias("day"))
    store.write(merged, tag=batch_id)
    agg.unpersist()
    return True


def merge_new_files(spark: SparkSession, source: str, out: str) -> int:
    """Merge all files of ``source`` that no earlier load has read, in one go; returns their number.

    The files are told apart by path, time and size, and their names are kept
    under ``<out>/loads``. A load counts once its merge is committed, so one that
    failed halfway is done again. Files of earlier loads are listed, not read.
    """
    store = SnapshotStore(spark, out, "posts", UPSERT_ROW, key="day")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source).drop("content")
    done = sorted(store.committed_tags())
    if done:
        loaded = spark.read.schema(LOADED_FILE).parquet(f"{out}/loads").filter(F.col("load").isin(done))
        files = files.join(loaded, files.columns, "left_anti")
    new = files.collect()
    if new:
        load = uuid.uuid4().hex
        (spark.createDataFrame(new, files.schema).coalesce(1).withColumn("load", F.lit(load))
         .write.mode("append").partitionBy("load").parquet(f"{out}/loads"))
        merge_batch(store, spark.read.schema(FEED_POSTS).parquet(*[f.path for f in new]), load)
    return len(new)


def posts_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The post table after merging the feed files that arrived since the last load.

    The load is run twice, as a scheduler would after a doubtful failure. The
    second run finds no new file and changes nothing.
    """
    out = out or run_folder(spark, "posts_upsert")
    for _ in range(2):
        merge_new_files(spark, table_path(root, "feed_posts"), out)
    return SnapshotStore(spark, out, "posts", UPSERT_ROW, key="day").read().select(*UPSERT_COLUMNS)


def search_page_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per post found by stored searches, reconciled over all pages that returned it."""
    return sp.found_posts(read_table(spark, root, "search_pages"))


def most_retweeted(spark: SparkSession, root: str) -> DataFrame:
    """The most retweeted posts of every stored search term, and how fast they spread."""
    return sp.most_retweeted(read_table(spark, root, "search_pages"))


def unified_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One table of all posts from the feed and from stored searches; the feed's values go first."""
    out = out or run_folder(spark, "unified_posts")
    fed = unique_posts(feed(spark, root), "user_id", "user_handle", "ts", "location", "lang", "lon", "lat", "text",
                       F.lit(True).alias("in_feed")).alias("f")
    found = search_page_dedup(spark, root).withColumn("in_search", F.lit(True)).alias("s")
    either = {"user_id": "user_id", "user_handle": "screen_name", "ts": "created_at", "lang": "lang", "text": "text"}
    columns = {c: F.coalesce(f"f.{c}", f"s.{either[c]}") if c in either else F.col(f"f.{c}")
               for c in ("user_id", "user_handle", "ts", "location", "lang", "lon", "lat", "text")}
    both = fed.join(found, "post_id", "full").select(
        "post_id", *[c.alias(n) for n, c in columns.items()],
        *[F.coalesce(n, F.lit(False)).alias(n) for n in ("in_feed", "in_search")])
    both.write.mode("overwrite").parquet(f"{out}/posts")
    return spark.read.schema(both.schema).parquet(f"{out}/posts")
