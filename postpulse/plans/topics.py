"""Topic jobs: post selection, newest-first search and the top content of tracked terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators import selection as sel
from postpulse.operators import topics as tp
from postpulse.plans.inputs import counting_stop, feed
from postpulse.session import run_folder
from postpulse.sources.store import CONTENT_SNAPSHOT, SnapshotStore
from postpulse.sources.tables import read_table

# Top-content rows of one tracked term (a new schema; StructType.add would
# change the shared one in place).
TERM_CONTENT_SNAPSHOT = T.StructType(CONTENT_SNAPSHOT.fields + [T.StructField("location", T.StringType())])

TOPIC_TERM = "#COVID19"
TOPIC_LANG = "en"
TOPIC_SINCE = "2026-02-07"
TOPIC_DEPTH = 1000


def filter_language(spark: SparkSession, root: str, codes=("en",)) -> DataFrame:
    return sel.filter_language(feed(spark, root), list(codes))


def filter_box(spark: SparkSession, root: str, box=sel.NEWYORK_BOX) -> DataFrame:
    return sel.filter_box(feed(spark, root), box)


def filter_terms(spark: SparkSession, root: str, terms=(TOPIC_TERM,)) -> DataFrame:
    return sel.filter_terms(feed(spark, root), list(terms))


def filter_feed(spark: SparkSession, root: str) -> DataFrame:
    return sel.filter_feed(feed(spark, root), read_table(spark, root, "feed_places"))


def search_posts(spark: SparkSession, root: str, term: str = TOPIC_TERM, lang: str | None = TOPIC_LANG,
                 since: str = TOPIC_SINCE, limit: int | None = TOPIC_DEPTH) -> DataFrame:
    return sel.search_posts(feed(spark, root), term, lang, since, limit)


def recent_posts(spark: SparkSession, root: str) -> DataFrame:
    return sel.recent_posts(feed(spark, root))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return tp.clean_posts(feed(spark, root))


def simple_words(spark: SparkSession, root: str) -> DataFrame:
    return tp.simple_word_rows(feed(spark, root))


def topic_word_counts(spark: SparkSession, root: str, term: str = TOPIC_TERM, lang: str | None = TOPIC_LANG,
                      since: str = TOPIC_SINCE, limit: int | None = TOPIC_DEPTH) -> DataFrame:
    ranked = search_posts(spark, root, term, lang, since, limit)
    numbered = tp.numbered_words(ranked, counting_stop(spark, root), bounded=limit is not None)
    return tp.word_tally(numbered)


def topic_top_content_rows(spark: SparkSession, root: str, term: str = TOPIC_TERM,
                           lang: str | None = TOPIC_LANG, since: str = TOPIC_SINCE,
                           limit: int | None = TOPIC_DEPTH, location: str = "Newyork",
                           k: int = 30) -> DataFrame:
    """location, rank, content, content_count for one term (no snapshot write)."""
    top = tp.top_content(topic_word_counts(spark, root, term, lang, since, limit), k)
    return top.select(F.lit(location).alias("location"), "rank", "content", "content_count")


def topic_top_content(spark: SparkSession, root: str, store_root: str | None = None, **params) -> DataFrame:
    """The topic's top 30 words, stored as the location's top-content snapshot and read back."""
    rows = topic_top_content_rows(spark, root, **params)
    store = SnapshotStore(spark, store_root or run_folder(spark, "snapshots"), "top_content", CONTENT_SNAPSHOT)
    store.write(rows)
    location = params.get("location", "Newyork")
    return store.read_location(location).select("location", "rank", "content", "content_count")


def top_content_ascending(spark: SparkSession, root: str) -> DataFrame:
    return tp.ascending(topic_top_content_rows(spark, root))


def tracked_terms_top_content(spark: SparkSession, root: str, store_root: str | None = None,
                              k: int = 30) -> DataFrame:
    """term_id, location, rank, content, content_count for every tracked term in one pass over the feed.

    The newest ``max_posts`` posts of each term count. The largest such depth
    bounds what a map task sends on for a term.
    """
    from postpulse.operators.common import rank_top

    terms = read_table(spark, root, "tracked_terms").withColumnRenamed("location", "place")
    depth = terms.agg(F.max("max_posts")).first()[0] or 0
    hits = sel.tracked_posts(feed(spark, root), terms, "text")
    ranked = (rank_top(hits, depth, sel.newest_first(), by=("term_id",))
              .filter(F.col("rank") <= F.col("max_posts")).withColumnRenamed("place", "location"))
    numbered = tp.numbered_words(ranked, counting_stop(spark, root), by=("term_id", "location"))
    top = tp.top_content(tp.word_tally(numbered, by=("term_id", "location")), k, by=("term_id", "location"))
    # One write replaces every term's snapshot: the store is keyed by term, and
    # each term's rows carry the location that files them.
    store = SnapshotStore(spark, store_root or run_folder(spark, "snapshots"), "top_content_by_term",
                          TERM_CONTENT_SNAPSHOT, key="term_id")
    store.write(top.withColumn("term_id", F.col("term_id").cast("string")))
    return store.read().select(F.col("term_id").cast("int"), "location", "rank", "content", "content_count")


def search_top_content(spark: SparkSession, root: str, term: str = TOPIC_TERM, limit: int | None = TOPIC_DEPTH,
                       k: int = 30, location: str = "Newyork", store_root: str | None = None) -> DataFrame:
    """Top words of the newest posts returned by stored searches for ``term``."""
    from postpulse.sources.search_pages import parse_pages

    pages = read_table(spark, root, "search_pages").filter(F.col("query_term") == term)
    statuses, _ = parse_pages(pages)
    posts = (statuses.filter(F.col("post_id").isNotNull())
             .groupBy("post_id").agg(F.max("created_at").alias("ts"), F.max("text").alias("text"))
             .filter(F.col("text").isNotNull()))
    order = [F.desc("ts"), F.desc("post_id")]
    if limit is None:
        ranked = sel.number_in_order(posts, order)
    else:
        from postpulse.operators.common import rank_top

        ranked = rank_top(posts, limit, order)
    numbered = tp.numbered_words(ranked, counting_stop(spark, root), bounded=limit is not None)
    top = tp.top_content(tp.word_tally(numbered), k)
    rows = top.select(F.lit(location).alias("location"), "rank", "content", "content_count")
    store = SnapshotStore(spark, store_root or run_folder(spark, "snapshots"), "top_content", CONTENT_SNAPSHOT)
    store.write(rows)
    return store.read_location(location).select("location", "rank", "content", "content_count")
