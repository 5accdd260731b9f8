"""Top content of a topic: the commonest words in the newest posts that carry a term.

Words come from ``clean_text`` (ASCII letters, digits and single spaces),
lower-cased, minus the counting stop list.  Ties between equally common words
go to the word seen first when posts are read newest first and words left to
right, so every occurrence gets a global sequence number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.operators.common import rank_top, running_offsets


def clean_posts(feed: DataFrame) -> DataFrame:
    from postpulse.operators.posts import unique_posts

    return unique_posts(feed, tx.clean_text("text").alias("clean")).filter(F.col("clean").isNotNull())


def simple_word_rows(feed: DataFrame) -> DataFrame:
    """post_id, pos, word: one row per word of each post's cleaned, lower-cased text."""
    return (clean_posts(feed)
            .select("post_id", F.posexplode(tx.simple_words("clean")).alias("i", "word"))
            .select("post_id", (F.col("i") + 1).cast("int").alias("pos"), "word"))


def post_words(posts: DataFrame, stop_words: list[str], text_col: str = "text") -> DataFrame:
    """Adds ``words``: cleaned, lower-cased words of ``text_col`` minus ``stop_words``."""
    stop = sorted(set(stop_words))
    words = F.filter(tx.simple_words(tx.clean_text(text_col)), lambda w: ~w.isin(stop))
    return posts.withColumn("words", words)


def numbered_words(ranked: DataFrame, stop_words: list[str], by: tuple = (), bounded: bool = True,
                   text_col: str = "text") -> DataFrame:
    """by..., word, seq: every counted word with its reading-order number (from 1) within ``by``.

    ``ranked`` has ``rank`` (newest first from 1) and ``text_col``.  When the
    ranked posts are bounded by a depth, offsets are a window per group;
    otherwise a distributed prefix sum numbers them.
    """
    withw = post_words(ranked, stop_words, text_col).withColumn("n", F.size("words"))
    if bounded:
        earlier = Window.partitionBy(*by).orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
        offs = withw.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    else:
        if by:
            raise ValueError("unbounded numbering is global; group keys are not supported")
        offs = running_offsets(withw, [F.asc("rank")], F.col("n"))
    occ = offs.select(*by, "_before", F.posexplode("words").alias("i", "word"))
    return occ.select(*by, "word", (F.col("_before") + F.col("i") + 1).cast("long").alias("seq"))


def word_tally(numbered: DataFrame, by: tuple = ()) -> DataFrame:
    """by..., content, content_count, first_seen."""
    return (numbered.groupBy(*by, F.col("word").alias("content"))
            .agg(F.count("*").alias("content_count"), F.min("seq").alias("first_seen")))


def top_content(tally: DataFrame, k: int = 30, by: tuple = ()) -> DataFrame:
    """by..., rank, content, content_count: the ``k`` commonest words, ties to the first seen."""
    ranked = rank_top(tally, k, [F.desc("content_count"), F.asc("first_seen")], by)
    return ranked.select(*by, F.col("rank").cast("int"), "content", "content_count")


def ascending(top: DataFrame) -> DataFrame:
    """asc_rank, content, content_count: a top list re-ordered from least to most frequent."""
    w = Window.orderBy(F.asc("content_count"), F.asc("content"))
    return top.select(F.row_number().over(w).cast("int").alias("asc_rank"), "content", "content_count")
