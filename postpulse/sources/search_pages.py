"""Stored keyword-search responses: validate each page and unpack its statuses.

A page is valid when its body parses as a JSON object whose ``statuses`` is an
array.  Valid pages are parsed with a declared schema and exploded to one row
per status; the others are returned separately with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.common import rank_top

STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ])),
    T.StructField("retweet_count", T.LongType()),
])

RESPONSE = T.StructType([T.StructField("statuses", T.ArrayType(STATUS))])

# Creation times look like 'Wed Feb 25 08:32:25 +0000 2026'; the weekday (first
# four characters) is redundant and skipped before parsing the rest.
CREATED_AT_FORMAT = "MMM d HH:mm:ss Z yyyy"


def page_problem(body) -> F.Column:
    """Why a page is rejected, or null when it is a valid response."""
    keys = F.json_object_keys(body)
    statuses_len = F.json_array_length(F.get_json_object(body, "$.statuses"))
    return (F.when(body.isNull(), F.lit("null body"))
            # The JSON functions ignore what follows an object; as a list, the body must have one element.
            .when(keys.isNull() | ~F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))).eqNullSafe(1),
                  F.lit("not a JSON object"))
            .when(~F.array_contains(keys, "statuses"), F.lit("no statuses field"))
            .when(statuses_len.isNull(), F.lit("statuses is not an array")))


def parse_pages(pages: DataFrame, *kept: str) -> tuple[DataFrame, DataFrame]:
    """(statuses, quarantine) for a frame of search pages; statuses carry the ``kept`` page columns."""
    checked = pages.withColumn("problem", page_problem(F.col("body")))
    quarantine = checked.filter(F.col("problem").isNotNull()).select("page_id", F.col("problem").alias("reason"))
    valid = checked.filter(F.col("problem").isNull())
    parsed = valid.select("page_id", "query_term", *kept, F.from_json("body", RESPONSE).alias("r"))
    rows = parsed.select("page_id", "query_term", *kept, F.posexplode("r.statuses").alias("i", "s"))
    statuses = rows.select(
        "page_id", (F.col("i") + 1).cast("int").alias("status_pos"), "query_term",
        F.col("s.id").alias("post_id"),
        F.try_to_timestamp(F.substring(F.col("s.created_at"), 5, 64), F.lit(CREATED_AT_FORMAT)).alias("created_at"),
        F.col("s.text").alias("text"), F.col("s.lang").alias("lang"),
        F.col("s.user.id").alias("user_id"), F.col("s.user.screen_name").alias("screen_name"), F.col("s.retweet_count").alias("retweet_count"), *kept)
    return statuses, quarantine


PAGE_ORDER = ("fetched_at", "page_id", "status_pos")


def first_values(*columns: str) -> list[F.Column]:
    """Each column's first value that is not null, in the order in which pages were fetched."""
    return [F.min_by(c, F.when(F.col(c).isNotNull(), F.struct(*PAGE_ORDER))).alias(c) for c in columns]


def most_retweeted(pages: DataFrame, k: int = 20) -> DataFrame:
    """query_term, rank, post_id, retweets, gained, screen_name, text: the most retweeted posts of every search term.

    A post is counted once however many pages returned it: ``retweets`` is the
    last count that is known, over the pages of all terms, and ``gained`` its growth
    since the first one. Posts without a known count are left out.
    """
    statuses, _ = parse_pages(pages, "fetched_at")
    counted = F.when(F.col("retweet_count").isNotNull(), F.struct(*PAGE_ORDER))
    last, first = F.max_by("retweet_count", counted), F.min_by("retweet_count", counted)
    # Terms come from a short list of searches, so a post's set of them is small.
    posts = (statuses.filter("post_id is not null").groupBy("post_id")
             .agg(last.alias("retweets"), (last - first).alias("gained"), *first_values("screen_name", "text"), F.collect_set("query_term").alias("terms"))
             .filter("retweets is not null").withColumn("query_term", F.explode("terms")))
    top = rank_top(posts, k, [F.desc("retweets"), F.desc("post_id")], by=("query_term",))
    return top.select("query_term", "rank", "post_id", "retweets", "gained", "screen_name", "text")


def found_posts(pages: DataFrame) -> DataFrame:
    """One row per post that any page returned, with the first and last page that did.

    Pages are in the order of fetched_at and page_id. Every other column takes
    its first value that is not null in that order, since one page may lack
    what another has. Statuses without an id are left out.
    """
    statuses, _ = parse_pages(pages, "fetched_at")
    order, firsts = F.struct(*PAGE_ORDER), first_values("created_at", "text", "lang", "user_id", "screen_name")
    return (statuses.filter(F.col("post_id").isNotNull()).groupBy("post_id")
            .agg(*firsts, F.min(order).alias("first"), F.max(order).alias("last"))
            .select("post_id", "created_at", "text", "lang", "user_id", "screen_name",
                    F.col("first.page_id").alias("first_page_id"), F.col("first.fetched_at").alias("first_fetched_at"),
                    F.col("last.page_id").alias("last_page_id"), F.col("last.fetched_at").alias("last_fetched_at")))
