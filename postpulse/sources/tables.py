"""Declared schemas for the input tables and a reader that never infers them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_handle", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("text", T.StringType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("query_term", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("since_day", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

POST_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("labelled_at", T.TimestampType()),
    T.StructField("labeller", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("category", T.StringType()),
])

FREQ_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

_THUMB = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
])

VIDEO_CATALOG = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("channel_title", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("thumbnails", T.StructType([T.StructField("high", _THUMB)])),
    ])),
    T.StructField("content_details", T.StructType([T.StructField("duration", T.StringType())])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("view_count", T.LongType()),
])

VIDEO_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("action", T.StringType()),
])

STOP_TERMS = T.StructType([
    T.StructField("entry_no", T.IntegerType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("term", T.StringType()),
])

FEED_PLACES = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("langs", T.ArrayType(T.StringType())),
    T.StructField("track", T.ArrayType(T.StringType())),
])

TRACKED_TERMS = T.StructType([
    T.StructField("term_id", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("since_day", T.DateType()),
    T.StructField("location", T.StringType()),
    T.StructField("max_posts", T.IntegerType()),
])

SCHEMAS = {
    "feed_posts": FEED_POSTS,
    "search_pages": SEARCH_PAGES,
    "post_labels": POST_LABELS,
    "freq_lines": FREQ_LINES,
    "video_catalog": VIDEO_CATALOG,
    "video_queries": VIDEO_QUERIES,
    "stop_terms": STOP_TERMS,
    "feed_places": FEED_PLACES,
    "tracked_terms": TRACKED_TERMS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     file_name: str | None = None) -> DataFrame:
    """Open a folder of feed-post Parquet files as a stream with the declared schema.

    ``file_name`` restricts the stream to files of that name inside the folder,
    which lets a folder of several tables feed one of them.
    """
    reader = spark.readStream.schema(FEED_POSTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path)
