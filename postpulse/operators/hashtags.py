"""Hashtags exactly as written: tokens containing '#', counted by occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.operators.common import rank_top
from postpulse.operators.posts import unique_posts


def split_tokens(feed: DataFrame) -> DataFrame:
    """post_id, line_no, pos, token: every line of every post split at single spaces."""
    posts = unique_posts(feed, "text").filter(F.col("text").isNotNull())
    by_line = posts.select("post_id", F.posexplode(tx.lines("text")).alias("line_idx", "line"))
    return by_line.select(
        "post_id",
        (F.col("line_idx") + 1).cast("int").alias("line_no"),
        F.posexplode(tx.space_tokens("line")).alias("tok_idx", "token"),
    ).select("post_id", "line_no", (F.col("tok_idx") + 1).cast("int").alias("pos"), "token")


def extract_hashtags(feed: DataFrame) -> DataFrame:
    """post_id, line_no, pos, tag: every hashtag occurrence with its position."""
    return (split_tokens(feed).filter(tx.is_hashtag("token"))
            .select("post_id", "line_no", "pos", F.col("token").alias("tag")))


def post_hashtags(feed: DataFrame, *columns: str) -> DataFrame:
    """One row per post_id with ``tags``, the post's hashtags in order (and ``columns``).

    Hashtags are extracted before de-duplication so the shuffle carries short
    tag arrays rather than post text.
    """
    return unique_posts(feed, *columns, tx.hashtags("text").alias("tags"))


def hashtag_occurrences(feed: DataFrame, *by: str) -> DataFrame:
    """One row per hashtag occurrence of each distinct post, with the ``by`` columns."""
    return post_hashtags(feed, *by).select(*by, F.explode("tags").alias("tag"))


def hashtag_counts(feed: DataFrame, by: tuple = ()) -> DataFrame:
    """tag, tag_count (occurrences), optionally per ``by`` columns; map-side partial counts."""
    return hashtag_occurrences(feed, *by).groupBy(*by, "tag").agg(F.count("*").alias("tag_count"))


def top_hashtags(counts: DataFrame, k: int = 50, by: tuple = ()) -> DataFrame:
    """The ``k`` largest totals, ties by tag in code-point order, ranked 1..k (per ``by``)."""
    ranked = rank_top(counts, k, [F.desc("tag_count"), F.asc("tag")], by)
    return ranked.select(*by, F.col("rank").cast("int").alias("rank"), "tag", "tag_count")
