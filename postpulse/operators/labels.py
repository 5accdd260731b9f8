"""Sentiment and category labels: current label per post and counts over fixed domains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import time as tm

# Fixed label domains in display order ('postive' is the stored spelling).
SENTIMENT_DOMAIN = ["postive", "negative", "neutral"]
CATEGORY_DOMAIN = ["tech", "sports", "TVshow", "business", "politics", "entertainment"]

LABEL_FIELDS = ["label_id", "labelled_at", "labeller", "sentiment", "category"]


def latest_rows(labels: DataFrame) -> DataFrame:
    """One row per post_id: its latest label row (largest labelled_at, then label_id).

    ``max`` over a struct led by the ordering keys is a partial aggregate, so a
    post labelled many times never gathers its rows in one place.
    """
    latest = F.max(F.struct("labelled_at", "label_id", "labeller", "sentiment", "category"))
    return (labels.groupBy("post_id").agg(latest.alias("l"))
            .select("post_id", *[F.col(f"l.{c}").alias(c) for c in LABEL_FIELDS]))


def domain_table(spark, domain: list[str], name_col: str = "name"):
    """A fixed domain as rows (name, position from 1)."""
    return spark.createDataFrame([(v, i + 1) for i, v in enumerate(domain)], f"{name_col} string, position int")


def chart_positions() -> Column:
    """All values of the sentiment and category charts as structs (kind, name, position from 1)."""
    return F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"), F.lit(i + 1).alias("position"))
                     for kind, domain in (("sentiment", SENTIMENT_DOMAIN), ("category", CATEGORY_DOMAIN)) for i, name in enumerate(domain)])


def domain_counts(current: DataFrame, column: str, domain: list[str]) -> DataFrame:
    """name, position, value: posts whose current ``column`` equals each domain value, zeros kept."""
    spark = current.sparkSession
    counts = (current.filter(F.col(column).isin(domain))
              .groupBy(F.col(column).alias("name")).agg(F.count("*").alias("value")))
    dom = domain_table(spark, domain)
    return (dom.join(counts, "name", "left")
            .select("name", "position", F.coalesce("value", F.lit(0)).cast("long").alias("value")))


def valid_label(domain_s: list[str] = SENTIMENT_DOMAIN, domain_c: list[str] = CATEGORY_DOMAIN):
    return F.col("sentiment").isin(domain_s) & F.col("category").isin(domain_c)


def label_problem() -> F.Column:
    """Why a label row is rejected, or null when it is valid."""
    s, c = F.col("sentiment"), F.col("category")
    return (F.when(s.isNull(), F.lit("null sentiment"))
            .when(~s.isin(SENTIMENT_DOMAIN), F.lit("sentiment outside domain"))
            .when(c.isNull(), F.lit("null category"))
            .when(~c.isin(CATEGORY_DOMAIN), F.lit("category outside domain")))


def sentiment_by_location(current: DataFrame, post_locations: DataFrame, places: DataFrame) -> DataFrame:
    """location, sentiment, position, value for every place and domain value (zeros kept)."""
    counted = (current.filter(F.col("sentiment").isin(SENTIMENT_DOMAIN))
               .join(post_locations, "post_id")
               .groupBy("location", "sentiment").agg(F.count("*").alias("value")))
    domain = F.array(*[F.struct(F.lit(v).alias("sentiment"), F.lit(i + 1).alias("position"))
                       for i, v in enumerate(SENTIMENT_DOMAIN)])
    grid = places.select("location", F.explode(domain).alias("d")).select(
        "location", "d.sentiment", "d.position")
    return (grid.join(counted, ["location", "sentiment"], "left")
            .select("location", "sentiment", F.col("position").cast("int"),
                    F.coalesce("value", F.lit(0)).cast("long").alias("value")))


def daily_labels(labels: DataFrame) -> DataFrame:
    """post_id, day, latest: each post's last label of every UTC day on which it was labelled."""
    latest = F.max(F.struct("labelled_at", "label_id", "sentiment", "category"))
    return (labels.filter("post_id is not null and labelled_at is not null")
            .groupBy("post_id", tm.utc_day("labelled_at").alias("day")).agg(latest.alias("latest")))


def charts_by_day(daily: DataFrame, last_day: dt.date) -> DataFrame:
    """day, kind, name, value: the label charts at the end of every day from the first in ``daily`` through ``last_day``.

    A relabelled post takes one from its old value and adds one to the new value on
    that day. The charts are running sums of these changes.
    """
    old = F.lag("latest").over(Window.partitionBy("post_id").orderBy("day"))
    changes = [F.struct(F.lit(kind).alias("kind"), label[kind].alias("name"), F.lit(change).alias("change"))
               for kind in ("sentiment", "category") for label, change in ((F.col("latest"), 1), (F.col("old"), -1))]
    sums = (daily.withColumn("old", old).select("day", F.inline(F.array(*changes)))
            .groupBy("day", "kind", "name").agg(F.sum("change").alias("change")))
    days = daily.agg(F.min("day").alias("first")).select(F.explode(F.sequence("first", F.lit(last_day))).alias("day"))
    until = Window.partitionBy("kind", "name").orderBy("day")
    return (days.select("day", F.inline(chart_positions())).join(sums, ["day", "kind", "name"], "left")
            .select("day", "kind", "name", F.coalesce(F.sum("change").over(until), F.lit(0)).cast("long").alias("value")))


def tag_sentiment(post_tags: DataFrame, current: DataFrame) -> DataFrame:
    """location, tag, sentiment, posts, share: current sentiment of the posts using each hashtag.

    ``post_tags`` has one row per post (post_id, location, tags); a post counts
    once per distinct tag.  share is the fraction of the tag's labelled posts
    in that location carrying the sentiment.
    """
    labelled = current.filter(F.col("sentiment").isin(SENTIMENT_DOMAIN)).select("post_id", "sentiment")
    occ = (post_tags.join(labelled, "post_id")
           .select("location", "sentiment", F.explode(F.array_distinct("tags")).alias("tag")))
    counts = occ.groupBy("location", "tag", "sentiment").agg(F.count("*").alias("posts"))
    # At most three rows per (location, tag), so the window partitions stay tiny.
    total = F.sum("posts").over(Window.partitionBy("location", "tag"))
    return counts.select("location", "tag", "sentiment", "posts", (F.col("posts") / total).alias("share"))


def label_agreement(labels: DataFrame) -> DataFrame:
    """kind, model_value, reviewer_value, posts, share: how reviewers label what the model labels.

    Each labeller's latest valid value of a kind counts. Posts that only one of
    them labelled are left out. All pairs of values have a row; ``share`` is
    the part of the posts with that model value, null if there are none.
    """
    domains = {"sentiment": SENTIMENT_DOMAIN, "category": CATEGORY_DOMAIN}
    latest = {f"{kind}_{labeller}": F.max_by(kind, F.when((F.col("labeller") == labeller) & F.col(kind).isin(domain),
                                                          F.struct("labelled_at", "label_id")))
              for kind, domain in domains.items() for labeller in ("model", "reviewer")}
    posts = labels.groupBy("post_id").agg(*[c.alias(n) for n, c in latest.items()])
    pairs = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_model").alias("model_value"),
                                        F.col(f"{kind}_reviewer").alias("reviewer_value")) for kind in domains]))
    key = ["kind", "model_value", "reviewer_value"]
    counted = posts.select(pairs).dropna().groupBy(*key).agg(F.count("*").alias("posts"))
    grid = labels.sparkSession.createDataFrame(
        [(kind, a, b) for kind, domain in domains.items() for a in domain for b in domain], ", ".join(f"{k} string" for k in key))
    of_model_value = F.sum("posts").over(Window.partitionBy("kind", "model_value"))
    return (grid.join(counted, key, "left").withColumn("posts", F.coalesce("posts", F.lit(0)).cast("long"))
            .withColumn("share", F.try_divide("posts", of_model_value)))
