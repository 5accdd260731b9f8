"""Trend jobs over the feed: daily growth, co-occurrence, late arrivals, history and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import time as tm
from postpulse.operators import hashtags as ht
from postpulse.operators import trends as tr
from postpulse.operators.labels import charts_by_day, daily_labels, latest_rows
from postpulse.plans.inputs import feed
from postpulse.session import run_folder
from postpulse.sources.daily import DailyLoads
from postpulse.sources.store import TAG_SNAPSHOT, HistoryTable, SnapshotStore
from postpulse.sources.tables import read_table


def emerging_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return tr.emerging_hashtags(feed(spark, root))


def hashtag_cooccurrence(spark: SparkSession, root: str, topic: str = "#COVID19") -> DataFrame:
    return tr.hashtag_cooccurrence(feed(spark, root), topic)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return tr.late_arrival_report(feed(spark, root))


def history_append(spark: SparkSession, root: str, history_path: str | None = None,
                   start_day: str = "2026-02-01") -> DataFrame:
    """Append each location's end-of-day top-50 running totals to the history and return it.

    The totals at the end of the last day are stored beside the history. The next
    run builds on them and reads only the posts of later days.
    """
    path = history_path or run_folder(spark, "history")
    history, totals = HistoryTable(spark, path), DailyLoads(spark, f"{path}-totals")
    covered = totals.covered_until()
    posts, last_day = totals.unseen(feed(spark, root))
    if last_day:
        before = totals.read("location string, tag string, tag_count long", latest_only=True).withColumn("day", F.lit(covered).cast("date"))
        counts = tr.daily_tag_counts(posts).unionByName(before).persist()
        first_day = max(dt.date.fromisoformat(start_day), covered + dt.timedelta(days=1) if covered else dt.date.min)
        rows = tr.top_running_totals(counts, first_day, last_day).persist()
        history.append(rows, sorted(r[0] for r in rows.select("day").distinct().collect()))
        totals.write(counts.groupBy("location", "tag").agg(F.sum("tag_count").alias("tag_count")), last_day)
        rows.unpersist()
        counts.unpersist()
    return history.read()


def stored_tag_days(spark: SparkSession, root: str, path: str | None) -> DataFrame:
    """Summaries of every day's hashtags; days not stored yet are added first."""
    loads = DailyLoads(spark, path or run_folder(spark, "tag_days"))
    loads.add(feed(spark, root), tr.tag_days)
    return loads.read(tr.TAG_DAYS)


def trend_periods(spark: SparkSession, root: str, summaries: str | None = None) -> DataFrame:
    """Top hashtags and their users per location and day, week and month, from stored daily summaries."""
    return tr.period_tops(stored_tag_days(spark, root, summaries))


def trend_episodes(spark: SparkSession, root: str) -> DataFrame:
    """How long each hashtag trended in a location, when it peaked and when it came back."""
    return tr.trend_episodes(tr.daily_tag_counts(feed(spark, root)))


LABEL_DAYS = ("day date, kind string, name string, value long, post_id long, "
              "latest struct<labelled_at: timestamp, label_id: long, sentiment: string, category: string>")


def label_chart_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The sentiment and category charts as they stood at the end of every day.

    Each load stores its days' charts together with every post's latest label. The next load
    builds on these and reads only labels of later days, so stored days never change.
    """
    loads = DailyLoads(spark, path or run_folder(spark, "label_days"))
    covered = loads.covered_until()
    labels, last_day = loads.unseen(read_table(spark, root, "post_labels"), "labelled_at")
    if last_day:
        stored = loads.read(LABEL_DAYS, latest_only=True).filter("post_id is not null").select("post_id", F.lit(covered).cast("date").alias("day"), "latest")
        daily = daily_labels(labels).unionByName(stored).persist()
        charts = charts_by_day(daily, last_day).filter(F.col("day") > covered if covered else F.lit(True))
        current = daily.groupBy("post_id").agg(F.max("latest").alias("latest"))
        loads.write(charts.unionByName(current, allowMissingColumns=True), last_day)
        daily.unpersist()
    return loads.read(LABEL_DAYS).filter("post_id is null").select("day", "kind", "name", "value")


def activity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Posts, deliveries, authors and hashtags overall, per location, per day and per both."""
    return tr.activity_totals(feed(spark, root))


def snapshot_replace(spark: SparkSession, root: str, store_root: str | None = None,
                     cutoff: str = "2026-02-15") -> DataFrame:
    """Three snapshot writes: all locations before ``cutoff``, then two locations, then nothing."""
    store = SnapshotStore(spark, store_root or run_folder(spark, "snapshots"), "hashtags", TAG_SNAPSHOT)
    posts = feed(spark, root)

    def top(frame):
        return ht.top_hashtags(ht.hashtag_counts(frame, by=("location",)), 50, by=("location",))

    early = posts.filter(F.col("ts") < tm.utc_midnight(F.to_date(F.lit(cutoff))))
    store.write(top(early))
    store.write(top(posts.filter(F.col("location").isin("Newyork", "LA24"))))
    store.write(top(posts.filter(F.lit(False))))
    return store.read().select("location", "rank", "tag", "tag_count")


def mention_counts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most mentioned handles per location and UTC day."""
    return tr.mention_counts(feed(spark, root), k)


def tracked_term_report(spark: SparkSession, root: str) -> DataFrame:
    """Posts, authors and moods per tracked term and UTC day."""
    labels = latest_rows(read_table(spark, root, "post_labels"))
    return tr.tracked_term_report(feed(spark, root), read_table(spark, root, "tracked_terms"), labels)
