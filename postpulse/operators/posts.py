"""One row per post: feed rows repeat when a post is delivered again.

Redeliveries of a post should agree in every column but ``received_at``, yet a
delivery can miss values (null text, language or coordinates) that another one
carries.  A post is therefore the column-wise merge of its deliveries: each
column takes a non-null value when any delivery has one.  The merge is an
aggregation keyed by post_id with map-side partial aggregation.

Filters on posts follow the same rule: rows are first pre-filtered with the
predicate treated as passing when it is unknown (null), which still reaches the
Parquet scan, then merged, then filtered strictly on the merged row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_posts(feed: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per post_id carrying ``columns``, merged across deliveries.

    Compute compact derived columns (token arrays, hashtags) before calling
    this: the merge shuffle then moves those instead of the post text.
    """
    projected = feed.select("post_id", *columns)
    names = [c for c in projected.columns if c != "post_id"]
    return projected.groupBy("post_id").agg(*[F.any_value(c, True).alias(c) for c in names])


def unknown_passes(predicate: Column) -> Column:
    """A pre-filter that keeps rows whose predicate is true or unknown."""
    return F.coalesce(predicate, F.lit(True))


POST_COLUMNS = ["user_id", "user_handle", "ts", "location", "lang", "lon", "lat", "text"]


def first_deliveries(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per post_id with its earliest ``received_at`` and the post's merged columns."""
    columns = POST_COLUMNS if columns is None else columns
    return (feed.groupBy("post_id")
            .agg(*[F.any_value(c, True).alias(c) for c in columns],
                 F.min("received_at").alias("received_at")))
