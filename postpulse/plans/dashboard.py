"""Dashboard jobs: displayable top terms, chart rows, label charts and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import dashboard as db
from postpulse.operators import hashtags as ht
from postpulse.operators import labels as lb
from postpulse.operators import words as wd
from postpulse.plans.inputs import counting_stop, feed, serving_stop
from postpulse.sources.tables import read_table


def displayable_tags(spark: SparkSession, root: str) -> DataFrame:
    top = ht.top_hashtags(ht.hashtag_counts(feed(spark, root), by=("location",)), 50, by=("location",))
    return db.displayable_tags(top, serving_stop(spark, root)).select("location", "rank", "tag", "value")


def displayable_words(spark: SparkSession, root: str) -> DataFrame:
    top = wd.top_words(wd.word_counts(feed(spark, root), counting_stop(spark, root)), 50)
    return db.displayable_words(top, serving_stop(spark, root)).select("location", "rank", "word", "value")


def _location_feed(spark: SparkSession, root: str, location: str) -> DataFrame:
    # The location filter reaches the Parquet scan, so one chart reads one feed.
    return feed(spark, root).filter(F.col("location") == location)


def metric_trending(spark: SparkSession, root: str, location: str = "Newyork",
                    title: str = db.TRENDING_TITLE) -> DataFrame:
    counts = ht.hashtag_counts(_location_feed(spark, root, location), by=("location",))
    shown = db.displayable_tags(ht.top_hashtags(counts, 50, by=("location",)), serving_stop(spark, root))
    return db.chart_rows(shown, "tag", title)


def metric_bubble(spark: SparkSession, root: str, location: str = "Newyork") -> DataFrame:
    return metric_trending(spark, root, location, db.BUBBLE_TITLE)


def flag_labelled(spark: SparkSession, root: str, location: str = "Newyork") -> DataFrame:
    return db.flag_labelled(metric_bubble(spark, root, location))


def metric_hot_words(spark: SparkSession, root: str, location: str = "Newyork") -> DataFrame:
    counts = wd.word_counts(_location_feed(spark, root, location), counting_stop(spark, root))
    shown = db.displayable_words(wd.top_words(counts, 50), serving_stop(spark, root))
    return db.chart_rows(shown, "word", db.HOT_WORDS_TITLE)


def metric_top_content(spark: SparkSession, root: str, location: str = "Newyork") -> DataFrame:
    from postpulse.plans.topics import topic_top_content_rows

    top = topic_top_content_rows(spark, root, location=location)
    shown = db.displayable_words(top, serving_stop(spark, root), "content", "content_count")
    return db.chart_rows(shown, "content", db.TOP_CONTENT_TITLE)


def current_labels(spark: SparkSession, root: str) -> DataFrame:
    return lb.latest_rows(read_table(spark, root, "post_labels"))


def sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    return lb.domain_counts(current_labels(spark, root), "sentiment", lb.SENTIMENT_DOMAIN)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    return lb.domain_counts(current_labels(spark, root), "category", lb.CATEGORY_DOMAIN)


def _label_chart(counts: DataFrame, title: str, location: str) -> DataFrame:
    return counts.select(F.lit(location).alias("location"), F.lit(title + location).alias("graph_title"),
                         "position", "name", "value")


def metric_sentiment(spark: SparkSession, root: str, location: str = "Newyork") -> DataFrame:
    return _label_chart(sentiment_counts(spark, root), db.SENTIMENT_TITLE, location)


def metric_category(spark: SparkSession, root: str, location: str = "Newyork") -> DataFrame:
    return _label_chart(category_counts(spark, root), db.CATEGORY_TITLE, location)


def label_share(spark: SparkSession, root: str) -> DataFrame:
    current = current_labels(spark, root)
    s = lb.domain_counts(current, "sentiment", lb.SENTIMENT_DOMAIN).withColumn("kind", F.lit("sentiment"))
    c = lb.domain_counts(current, "category", lb.CATEGORY_DOMAIN).withColumn("kind", F.lit("category"))
    shared = db.with_share(s.unionByName(c), by=("kind",))
    return shared.select("kind", "name", "value", "share")


def sentiment_by_location(spark: SparkSession, root: str) -> DataFrame:
    posts = feed(spark, root).select("post_id", "location").dropDuplicates(["post_id"])
    places = read_table(spark, root, "feed_places")
    return lb.sentiment_by_location(current_labels(spark, root), posts, places)


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """location, posts (distinct post_id), rows (deliveries including repeats).

    Two-level count: rows per (location, post_id) first, so the distinct count
    needs no second pass over the raw rows.
    """
    per_post = feed(spark, root).groupBy("location", "post_id").agg(F.count("*").alias("n"))
    return per_post.groupBy("location").agg(F.count("*").alias("posts"), F.sum("n").cast("long").alias("rows"))


def trending_rows_all_locations(spark: SparkSession, root: str) -> DataFrame:
    counts = ht.hashtag_counts(feed(spark, root), by=("location",))
    shown = db.displayable_tags(ht.top_hashtags(counts, 50, by=("location",)), serving_stop(spark, root))
    return db.chart_rows(shown, "tag", db.TRENDING_TITLE)


def to_series(spark: SparkSession, root: str) -> DataFrame:
    locations = feed(spark, root).select("location").distinct()
    return db.to_series(trending_rows_all_locations(spark, root), locations, db.TRENDING_TITLE)


def from_series(spark: SparkSession, root: str) -> DataFrame:
    return db.from_series(to_series(spark, root))


def to_documents(spark: SparkSession, root: str) -> DataFrame:
    from postpulse.plans.feed_counts import top_hashtags_by_location

    return db.to_documents(top_hashtags_by_location(spark, root))


METRICS = ["Trending", "Bubble", "HotWords", "Topcontent", "Sentiment", "Category"]


def publish_snapshots(spark: SparkSession, root: str, store_root: str) -> None:
    """Fill a snapshot folder the way the running jobs do: hashtags, words and top content."""
    from postpulse.plans.feed_counts import top_hashtags_by_location, top_words_by_location
    from postpulse.plans.topics import topic_top_content
    from postpulse.sources.store import TAG_SNAPSHOT, WORD_SNAPSHOT, SnapshotStore

    SnapshotStore(spark, store_root, "hashtags", TAG_SNAPSHOT).write(top_hashtags_by_location(spark, root))
    SnapshotStore(spark, store_root, "words", WORD_SNAPSHOT).write(top_words_by_location(spark, root))
    topic_top_content(spark, root, store_root=store_root)


def dashboard_metric(spark: SparkSession, root: str, metric: str = "Trending", location: str = "Newyork",
                     store_root: str | None = None) -> DataFrame:
    """metric, location, document: one chart document answered from stored snapshots.

    Without ``store_root`` a fresh snapshot folder is published first.  Snapshots
    are read with their declared schemas; a missing one reads as empty.
    """
    from postpulse.session import run_folder
    from postpulse.sources.store import CONTENT_SNAPSHOT, TAG_SNAPSHOT, WORD_SNAPSHOT, SnapshotStore

    if store_root is None:
        store_root = run_folder(spark, "dashboard")
        publish_snapshots(spark, root, store_root)
    answered = metric if metric in METRICS else "Trending"
    stop = serving_stop(spark, root)
    if answered in ("Trending", "Bubble"):
        snap = SnapshotStore(spark, store_root, "hashtags", TAG_SNAPSHOT).read_location(location)
        rows = db.displayable_tags(snap, stop).withColumnRenamed("tag", "name")
        if answered == "Trending":
            doc = db.axis_document(rows, location, db.TRENDING_TITLE, "Topics")
        else:
            doc = db.point_document(rows, location, db.BUBBLE_TITLE, "rank", "double")
    elif answered == "HotWords":
        snap = SnapshotStore(spark, store_root, "words", WORD_SNAPSHOT).read_location(location)
        rows = db.displayable_words(snap, stop).withColumnRenamed("word", "name")
        doc = db.axis_document(rows, location, db.HOT_WORDS_TITLE, "HotWords")
    elif answered == "Topcontent":
        snap = SnapshotStore(spark, store_root, "top_content", CONTENT_SNAPSHOT).read_location(location)
        rows = db.displayable_words(snap, stop, "content", "content_count").withColumnRenamed("content", "name")
        doc = db.axis_document(rows, location, db.TOP_CONTENT_TITLE, "HotWords")
    elif answered == "Sentiment":
        doc = db.point_document(sentiment_counts(spark, root), location, db.SENTIMENT_TITLE, "position", "long")
    else:
        doc = db.point_document(category_counts(spark, root), location, db.CATEGORY_TITLE, "position", "long")
    return doc.select(F.lit(answered).alias("metric"), F.lit(location).alias("location"), "document")


def hashtag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """How the current sentiment labels of each hashtag's posts split, per location."""
    post_tags = ht.post_hashtags(feed(spark, root), "location")
    return lb.tag_sentiment(post_tags, current_labels(spark, root))


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far the model's labels agree with the reviewers', for every pair of values."""
    return lb.label_agreement(read_table(spark, root, "post_labels"))


def stored_charts(spark: SparkSession, root: str, store_root: str) -> DataFrame:
    """location, metric, graph_title, names, values: the live charts of every place, from stored snapshots alone."""
    from postpulse.sources.store import TAG_SNAPSHOT, WORD_SNAPSHOT, SnapshotStore

    stop, places = serving_stop(spark, root), read_table(spark, root, "feed_places").select("location")
    tags = db.displayable_tags(SnapshotStore(spark, store_root, "hashtags", TAG_SNAPSHOT).read(), stop)
    words = db.displayable_words(SnapshotStore(spark, store_root, "words", WORD_SNAPSHOT).read(), stop)
    charts = [db.to_series(db.chart_rows(shown, term, title), places, title).select(
                  "location", F.lit(metric).alias("metric"), "graph_title",
                  F.col("x_axis_labels").alias("names"), F.col("y_axis_values").alias("values"))
              for metric, title, shown, term in (("Trending", db.TRENDING_TITLE, tags, "tag"), ("Bubble", db.BUBBLE_TITLE, tags, "tag"),
                                                 ("HotWords", db.HOT_WORDS_TITLE, words, "word"))]
    return charts[0].unionByName(charts[1]).unionByName(charts[2])
