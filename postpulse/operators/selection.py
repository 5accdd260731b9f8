"""Post selection: language, bounding box, tracked terms, live subscriptions and newest-first search."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.operators.common import listed_values, rank_top, running_offsets
from postpulse.operators.posts import unique_posts, unknown_passes

# The New York feed's bounding box (west, south, east, north).
NEWYORK_BOX = (-74.1687, 40.5722, -73.8062, 40.9467)
# The box used for the recent-posts sample.
SAMPLE_BOX = (-74.0, 40.0, -73.0, 41.0)


def in_languages(codes: list[str]) -> Column:
    return F.coalesce(F.col("lang").isin(codes), F.lit(False))


def in_box(west: float, south: float, east: float, north: float,
           lon: str | Column = "lon", lat: str | Column = "lat") -> Column:
    """Edges count; a null coordinate never matches (pushed to Parquet as range filters)."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    cond = (lon >= west) & (lon <= east) & (lat >= south) & (lat <= north)
    return F.coalesce(cond, F.lit(False))


def lang_or_unknown(codes: list[str]) -> Column:
    return F.col("lang").isin(codes) | F.col("lang").isNull()


def box_or_unknown(west: float, south: float, east: float, north: float) -> Column:
    lon, lat = F.col("lon"), F.col("lat")
    return (((lon >= west) & (lon <= east)) | lon.isNull()) & (((lat >= south) & (lat <= north)) | lat.isNull())


def filter_language(feed: DataFrame, codes: list[str] = ("en",)) -> DataFrame:
    codes = list(codes)
    kept = feed.filter(lang_or_unknown(codes))
    return unique_posts(kept, "location", "ts", "lang", "text").filter(in_languages(codes))


def filter_box(feed: DataFrame, box: tuple = NEWYORK_BOX) -> DataFrame:
    kept = feed.filter(box_or_unknown(*box))
    return unique_posts(kept, "location", "ts", "lang", "text", "lon", "lat").filter(in_box(*box))


def filter_terms(feed: DataFrame, terms: list[str] = ("#COVID19",)) -> DataFrame:
    match = tx.matches_any_term("text", list(terms))
    kept = feed.filter(unknown_passes(tx.matches_any_term_or_null("text", list(terms))))
    return unique_posts(kept, "location", "ts", "lang", "text").filter(match)


def filter_feed(feed: DataFrame, places: DataFrame) -> DataFrame:
    """post_id, location, in_box, has_term: posts passing their own location's subscription.

    The subscription table has one row per feed (Spark broadcasts it while it is
    small). Terms are tested where the rows are read, each by a literal pattern
    and once per row. Only rows that may still pass are merged into posts, and
    their text stays behind.
    """
    subs = places.select("location", "west", "south", "east", "north", "langs", "track")
    terms = sorted(listed_values(places.select(F.explode("track").alias("t")), "t"))
    carried = F.array_compact(F.array(*[F.when(tx.matches_term("text", t), F.lit(t)) for t in terms]).cast("array<string>"))
    box = in_box(F.col("west"), F.col("south"), F.col("east"), F.col("north"))
    lang_ok = F.array_contains("langs", F.col("lang"))
    rows = (feed.select("post_id", "location", "lang", "lon", "lat", F.when(F.col("text").isNotNull(), carried).alias("terms"))
            .join(subs, "location").withColumn("has_term", F.arrays_overlap("terms", "track")))
    # Another delivery may hold what this one lacks, so a row goes only if it fails for certain.
    may_pass = unknown_passes(lang_ok) & (unknown_passes(F.col("has_term")) | box | F.col("lon").isNull() | F.col("lat").isNull())
    posts = unique_posts(rows.filter(may_pass), "location", "lang", "lon", "lat", "has_term").join(subs, "location")
    flagged = posts.select("post_id", "location", lang_ok.alias("lang_ok"), box.alias("in_box"),
                           F.coalesce("has_term", F.lit(False)).alias("has_term"))
    return flagged.filter(F.col("lang_ok") & (F.col("in_box") | F.col("has_term"))).select("post_id", "location", "in_box", "has_term")


def tracked_posts(feed: DataFrame, terms: DataFrame, *columns: str) -> DataFrame:
    """Columns of ``terms``, post_id, ts and ``columns``, for every post that belongs to a tracked term.

    A post belongs to a term if its text carries it, its language is the term's
    (a term without one takes all) and it is not older than the term's first
    day. Terms are indexed by a word that a text must hold to match. Every text
    is searched once for indexed words where it is read, and only rows with
    some are merged into posts and compared with the terms behind them, so the
    cost of a post does not grow with the number of terms.
    """
    listed = terms.filter(F.col("term").isNotNull()).select("term", "since_day").distinct().collect()
    if not listed:
        return terms.join(feed.select("post_id", "ts", *columns), F.lit(False))
    index = terms.sparkSession.createDataFrame(sorted({(t.term, tx.term_key(t.term), tx.term_pattern(t.term)) for t in listed}),
                                               "term string, term_key string, pattern string")
    keys = sorted({tx.term_key(t.term) for t in listed})
    # As the output of explode, keys are computed once; a filter would repeat what withColumn computes.
    rows = (feed.filter(F.col("ts") >= since_start(min(t.since_day for t in listed)))
            .select("*", F.explode(F.array(tx.term_keys_in("text", keys))).alias("keys")).filter(F.col("keys").isNull() | (F.size("keys") > 0)))
    posts = unique_posts(rows, "ts", F.col("lang").alias("post_lang"), "keys", F.lower("text").alias("lowered"), *columns)
    # A join that deals posts by term would send all posts of a popular one to a single task.
    return (posts.withColumn("term_key", F.explode("keys")).join(F.broadcast(terms.join(index, "term")), "term_key").filter(F.rlike("lowered", "pattern"))
            .filter((F.col("lang").isNull() | (F.col("lang") == F.col("post_lang"))) & (F.col("ts") >= since_start(F.col("since_day"))))
            .drop("term_key", "keys", "post_lang", "lowered", "pattern"))


def since_start(day) -> Column:
    """Midnight UTC of ``day`` (a date, ISO string or date column) as a timestamp."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    if isinstance(day, dt.date):
        return F.make_timestamp(F.lit(day.year), F.lit(day.month), F.lit(day.day),
                                F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def newest_first() -> list[Column]:
    return [F.desc("ts"), F.desc("post_id")]


def search_posts(feed: DataFrame, term: str = "#COVID19", lang: str | None = "en",
                 since="2026-02-07", limit: int | None = 1000) -> DataFrame:
    """rank, post_id, location, ts, lang, text: newest posts carrying ``term``.

    Filters on language and time reach the Parquet scan; the term regex runs on
    the surviving rows.  With a limit, Spark keeps ``limit`` rows per map task
    before the final merge (TakeOrderedAndProject).
    """
    cond = F.coalesce(tx.matches_term("text", term), F.lit(False)) & (F.col("ts") >= since_start(since))
    loose = unknown_passes(tx.matches_term("text", term)) & (F.col("ts") >= since_start(since))
    if lang is not None:
        cond = cond & (F.col("lang") == lang)
        loose = loose & lang_or_unknown([lang])
    posts = unique_posts(feed.filter(loose), "location", "ts", "lang", "text").filter(cond)
    if limit is None:
        return number_in_order(posts, newest_first())
    return rank_top(posts, limit, newest_first()).select(
        F.col("rank").cast("int"), "post_id", "location", "ts", "lang", "text")


def number_in_order(df: DataFrame, order: list[Column]) -> DataFrame:
    """rank 1..n over the whole frame in ``order`` without gathering it in one task."""
    numbered = running_offsets(df, order, F.lit(1))
    return numbered.select((F.col("_before") + 1).cast("int").alias("rank"), *df.columns)


def recent_posts(feed: DataFrame, box: tuple = SAMPLE_BOX, lang: str = "en", k: int = 10) -> DataFrame:
    """rank, post_id, ts, user_handle, text: the ``k`` newest posts in ``lang`` inside ``box``."""
    kept = feed.filter(lang_or_unknown([lang]) & box_or_unknown(*box))
    posts = (unique_posts(kept, "ts", "user_handle", "lang", "lon", "lat", "text")
             .filter((F.col("lang") == lang) & in_box(*box)))
    return rank_top(posts, k, newest_first()).select(
        F.col("rank").cast("int"), "post_id", "ts", "user_handle", "text")
