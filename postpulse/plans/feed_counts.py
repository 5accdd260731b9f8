"""Batch jobs over the feed: tokens, hashtags, content words and their totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.operators import hashtags as ht
from postpulse.operators import words as wd
from postpulse.operators.posts import unique_posts
from postpulse.plans.inputs import counting_stop, feed


def split_tokens(spark: SparkSession, root: str) -> DataFrame:
    return ht.split_tokens(feed(spark, root))


def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return ht.extract_hashtags(feed(spark, root))


def payload_text(spark: SparkSession, root: str) -> DataFrame:
    """post_id, line_no, payload: each line's text after its last '%#%'."""
    posts = unique_posts(feed(spark, root), "text").filter(F.col("text").isNotNull())
    lines = posts.select("post_id", F.posexplode(tx.lines("text")).alias("i", "line"))
    return lines.select("post_id", (F.col("i") + 1).cast("int").alias("line_no"),
                        tx.line_payload("line").alias("payload"))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return ht.hashtag_counts(feed(spark, root))


def top_hashtags(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return ht.top_hashtags(ht.hashtag_counts(feed(spark, root)), k)


def top_hashtags_by_location(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    counts = ht.hashtag_counts(feed(spark, root), by=("location",))
    return ht.top_hashtags(counts, k, by=("location",))


def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    return wd.tokenize_posts(feed(spark, root))


def content_words(spark: SparkSession, root: str) -> DataFrame:
    return wd.post_content_words(feed(spark, root), counting_stop(spark, root))


def drop_stop_words(spark: SparkSession, root: str) -> DataFrame:
    stop = counting_stop(spark, root)
    return wd.filter_tokens(feed(spark, root), lambda t: ~t.isin(stop))


def drop_url_tokens(spark: SparkSession, root: str) -> DataFrame:
    return wd.filter_tokens(feed(spark, root), lambda t: ~tx.is_url_piece(t))


def drop_punctuation(spark: SparkSession, root: str) -> DataFrame:
    return wd.filter_tokens(feed(spark, root), lambda t: ~tx.is_punctuation(t))


def join_tokens(spark: SparkSession, root: str) -> DataFrame:
    return wd.join_tokens(content_words(spark, root))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    return wd.word_counts(feed(spark, root), counting_stop(spark, root))


def top_words_by_location(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return wd.top_words(wd.word_counts(feed(spark, root), counting_stop(spark, root)), k)


def drop_noise_terms(spark: SparkSession, root: str) -> DataFrame:
    return wd.drop_noise_terms(wd.kept_token_counts(feed(spark, root), counting_stop(spark, root)))


def exclude_terms(spark: SparkSession, root: str) -> DataFrame:
    from postpulse.plans.inputs import serving_stop

    counts = wd.word_counts(feed(spark, root), counting_stop(spark, root))
    return wd.exclude_terms(counts, "word", serving_stop(spark, root))
