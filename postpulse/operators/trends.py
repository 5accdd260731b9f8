"""Trend reports over time: growth per day, co-occurrence with a topic, late arrivals, history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import time as tm
from postpulse.functions import text as tx
from postpulse.operators.common import rank_top
from postpulse.operators.labels import SENTIMENT_DOMAIN
from postpulse.operators.posts import unique_posts
from postpulse.operators.selection import tracked_posts

LATE_AFTER_SECONDS = 600
USERS_LG_K = 12  # user sketches of 2^12 registers are off by 1.6 % on average


def daily_tag_counts(feed: DataFrame) -> DataFrame:
    """location, day, tag, tag_count: hashtag occurrences per UTC day of ``ts``."""
    posts = unique_posts(feed, "location", tm.utc_day("ts").alias("day"), tx.hashtags("text").alias("tags"))
    occ = posts.select("location", "day", F.explode("tags").alias("tag"))
    return occ.groupBy("location", "day", "tag").agg(F.count("*").alias("tag_count"))


def emerging_hashtags(feed: DataFrame, k: int = 10) -> DataFrame:
    """Per location and day (after its first day with posts): the ``k`` tags whose use grew most.

    The previous day's count comes from a ``lag`` over each (location, tag)'s
    days, so the daily counts are computed once and never self-joined.
    """
    daily = daily_tag_counts(feed)
    # First day with posts per location: a scan of two narrow columns with a
    # partial min, one row per location.
    first_day = (feed.select("location", tm.utc_day("ts").alias("day"))
                 .groupBy("location").agg(F.min("day").alias("first_day")))
    by_tag = Window.partitionBy("location", "tag").orderBy("day")
    prev = F.when(F.lag("day").over(by_tag) == F.date_sub("day", 1), F.lag("tag_count").over(by_tag))
    grown = (daily.filter(F.col("tag").isNotNull())
             .withColumn("prev_count", F.coalesce(prev, F.lit(0)).cast("long"))
             .join(first_day, "location")
             .filter((F.col("day") > F.col("first_day")) & (F.col("tag_count") > F.col("prev_count"))))
    ranked = rank_top(grown.withColumn("growth", F.col("tag_count") - F.col("prev_count")), k,
                      [F.desc("growth"), F.asc("tag")], by=("location", "day"))
    return ranked.select("location", "day", F.col("rank").cast("int"), "tag", "tag_count", "prev_count")


def hashtag_cooccurrence(feed: DataFrame, topic: str = "#COVID19") -> DataFrame:
    """tag, posts, share: other hashtags in posts that carry ``topic`` (exact match).

    One aggregation counts topic posts per distinct tag; the topic's own row is
    the number of topic posts, read back as a scalar subquery of that result.
    """
    posts = unique_posts(feed, tx.hashtags("text").alias("tags"))
    topical = posts.filter(F.array_contains("tags", topic))
    counted = (topical.select(F.explode(F.array_distinct("tags")).alias("tag"))
               .groupBy("tag").agg(F.count("*").alias("posts")))
    total = counted.filter(F.col("tag") == topic).select("posts").scalar()
    return counted.filter(F.col("tag") != topic).select("tag", "posts", (F.col("posts") / total).alias("share"))


def late_arrival_report(feed: DataFrame) -> DataFrame:
    """location, day, posts, late_posts, max_delay_s, redelivered_posts per UTC day of ``ts``."""
    per_post = feed.groupBy("post_id").agg(
        F.any_value("location", True).alias("location"), F.any_value("ts", True).alias("ts"),
        F.min("received_at").alias("received_at"), F.count("*").alias("deliveries"))
    delayed = per_post.select("location", tm.utc_day("ts").alias("day"), "deliveries",
                              tm.seconds_between("received_at", "ts").alias("delay"))
    return delayed.groupBy("location", "day").agg(
        F.count("*").alias("posts"),
        F.count(F.when(F.col("delay") > LATE_AFTER_SECONDS, 1)).alias("late_posts"),
        F.max("delay").alias("max_delay_s"),
        F.count(F.when(F.col("deliveries") > 1, 1)).alias("redelivered_posts"))


def top_running_totals(counts: DataFrame, first_day: dt.date, last_day: dt.date, k: int = 50) -> DataFrame:
    """day, time, location, tag, count: each location's top ``k`` all-time totals at the end of every day from first to last.

    ``counts`` are daily counts. Totals of the time before may stand in for the
    counts of all earlier days, as if everything had happened on one of them.

    Only days on which a tag was used change its total, and totals only grow,
    so a tag can be in a day's top ``k`` only if it was in the top ``k`` of the
    tags updated on its last day of use.  Those candidates (at most ``k`` per
    location and day of use) are carried forward to the days on which their
    total is current and ranked there; no tag-by-day grid is built.
    """
    by_tag = Window.partitionBy("location", "tag").orderBy("day")
    running = counts.select(
        "location", "tag", "day",
        F.sum("tag_count").over(by_tag.rowsBetween(Window.unboundedPreceding, 0)).alias("count"),
        F.lead("day").over(by_tag).alias("next_day"))
    candidates = rank_top(running, k, [F.desc("count"), F.asc("tag")], by=("location", "day"))
    first = F.greatest(F.col("day"), F.lit(first_day))
    until = F.least(F.coalesce(F.date_sub("next_day", 1), F.lit(last_day)), F.lit(last_day))
    spread = candidates.filter(first <= until).select(
        "location", "tag", "count", F.explode(F.sequence(first, until)).alias("d"))
    ranked = rank_top(spread, k, [F.desc("count"), F.asc("tag")], by=("location", "d"))
    return ranked.select(F.date_format("d", "yyyy-MM-dd").alias("day"),
                         tm.utc_midnight(F.date_add("d", 1)).alias("time"),
                         "location", "tag", F.col("count").cast("long"))


TAG_DAYS = "location string, day date, tag string, tag_count long, users binary"


def tag_days(feed: DataFrame) -> DataFrame:
    """location, day, tag, tag_count, users: one row per hashtag and UTC day, with a sketch of its users.

    Sketches of several days merge without counting anybody twice. They start small,
    so that rare hashtags take little room.
    """
    posts = unique_posts(feed, "location", "user_id", tm.utc_day("ts").alias("day"), tx.hashtags("text").alias("tags"))
    return (posts.select("location", "day", "user_id", F.explode("tags").alias("tag")).groupBy("location", "day", "tag")
            .agg(F.count("*").alias("tag_count"), F.hll_sketch_agg("user_id", USERS_LG_K).alias("users")))


def period_tops(days: DataFrame, k: int = 50) -> DataFrame:
    """location, period, period_start, rank, tag, tag_count, users_est: the top ``k`` hashtags per day, week and month.

    Counts decide first, so that only the winners' sketches are merged.
    """
    period = F.explode(F.create_map(F.lit("day"), F.col("day"), F.lit("week"), F.trunc("day", "week"), F.lit("month"), F.trunc("day", "month")))
    keys = ["location", "period", "period_start"]
    rows = days.select("location", "tag", "tag_count", "users", period.alias("period", "period_start"))
    top = rank_top(rows.groupBy(*keys, "tag").agg(F.sum("tag_count").alias("total")), k, [F.desc("total"), F.asc("tag")], by=keys)
    return (rows.join(top, [*keys, "tag"]).groupBy(*keys, F.col("rank").cast("int").alias("rank"), "tag", F.col("total").alias("tag_count"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users_est")))


def trend_episodes(counts: DataFrame, k: int = 10) -> DataFrame:
    """Runs of consecutive days on which a hashtag was among its location's top ``k``, with their length and peak."""
    trending = rank_top(counts, k, [F.desc("tag_count"), F.asc("tag")], by=("location", "day")).drop("rank")
    # Within a run of consecutive days, the day less its number in the sequence stays the same.
    number = F.row_number().over(Window.partitionBy("location", "tag").orderBy("day"))
    runs = trending.withColumn("number", number).withColumn("run", F.date_sub("day", F.col("number")))
    peak = F.max_by(F.struct("day", "tag_count"), F.struct("tag_count", -F.unix_date("day")))
    return (runs.groupBy("location", "tag", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"),
                 F.sum("tag_count").alias("tag_count"), peak.alias("peak"))
            .select("location", "tag", "first_day", "last_day", "days", "tag_count", F.col("peak.day").alias("peak_day"),
                    F.col("peak.tag_count").alias("peak_count")))


def activity_totals(feed: DataFrame) -> DataFrame:
    """level, location, day, posts, deliveries, authors, hashtags: overall, per location, per day and per both.

    Posts are first added up per author, place and day. Grouping sets then keep
    the author in every set, so that distinct authors are plain row counts.
    """
    per_post = feed.groupBy("post_id").agg(
        F.any_value("location", True).alias("location"), F.any_value("ts", True).alias("ts"), F.any_value("user_id", True).alias("user_id"),
        F.max(F.size(tx.hashtags("text"))).alias("hashtags"), F.count("*").alias("deliveries"))
    sums = [F.sum(c).cast("long").alias(c) for c in ("posts", "deliveries", "hashtags")]
    per_author = (per_post.groupBy("location", tm.utc_day("ts").alias("day"), "user_id")
                  .agg(F.count("*").alias("posts"), F.sum("deliveries").alias("deliveries"), F.sum(F.greatest("hashtags", F.lit(0))).alias("hashtags")))
    levels = {0: "location_day", 2: "location", 4: "day", 6: "all"}  # bits of the columns that are left out
    location, day, user = (F.col(c) for c in ("location", "day", "user_id"))
    grouped = per_author.groupingSets([(location, day, user), (location, user), (day, user), (user,)], location, day, user).agg(
        F.grouping_id().alias("level"), *sums)
    return (grouped.groupBy("level", "location", "day").agg(*sums, F.count("user_id").alias("authors"))
            .select(F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), F.col("level").cast("int")).alias("level"),
                    "location", "day", "posts", "deliveries", "authors", "hashtags"))


def mention_counts(feed: DataFrame, k: int = 10) -> DataFrame:
    """location, day, rank, handle, mentions, posts: the ``k`` most mentioned handles per UTC day.

    mentions counts every '@handle' occurrence (handles lower-cased); posts
    counts the distinct posts mentioning the handle.  Ties go to the handle in
    code-point order.
    """
    posts = unique_posts(feed, "location", tm.utc_day("ts").alias("day"), tx.mentions("text").alias("m"))
    occ = posts.select("post_id", "location", "day", F.explode("m").alias("handle"))
    per_post = occ.groupBy("location", "day", "handle", "post_id").agg(F.count("*").alias("n"))
    counts = per_post.groupBy("location", "day", "handle").agg(
        F.sum("n").cast("long").alias("mentions"), F.count("*").alias("posts"))
    ranked = rank_top(counts, k, [F.desc("mentions"), F.asc("handle")], by=("location", "day"))
    return ranked.select("location", "day", F.col("rank").cast("int"), "handle", "mentions", "posts")


def tracked_term_report(feed: DataFrame, terms: DataFrame, current_labels: DataFrame) -> DataFrame:
    """term_id, day, term, posts, authors and posts per sentiment, for every tracked term and UTC day.

    Days run from the term's first day to the last with any post, with zeros
    where nothing matched. Posts are counted per author first, so that a day
    with very many posts is spread over its authors.
    """
    moods = current_labels.select("post_id", "sentiment")
    posts = tracked_posts(feed, terms.select("term_id", "term", "lang", "since_day"), "user_id").join(moods, "post_id", "left")
    sums = {"posts": F.count("*"), **{mood: F.count(F.when(F.col("sentiment") == mood, 1)) for mood in SENTIMENT_DOMAIN}}
    per_author = (posts.groupBy("term_id", tm.utc_day("ts").alias("day"), "user_id")
                  .agg(*[c.alias(n) for n, c in sums.items()]))
    counted = per_author.groupBy("term_id", "day").agg(F.count("user_id").alias("authors"), *[F.sum(n).alias(n) for n in sums])
    last_day = feed.select(F.max(tm.utc_day("ts"))).scalar()
    days = terms.filter(F.col("since_day") <= last_day).select("term_id", "term", F.explode(F.sequence("since_day", last_day)).alias("day"))
    return days.join(counted, ["term_id", "day"], "left").select(
        "term_id", "day", "term", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("posts", "authors", *SENTIMENT_DOMAIN)])
