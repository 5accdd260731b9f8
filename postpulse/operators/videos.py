"""Video catalogue: display cards and phrase search ranked by shared title words.

A title that shares two words with a phrase holds a combination of two phrase
words, and only the first few videos of each combination can be among the
phrase's hits. So every title is filed under those of its word combinations
that some phrase has, each combination keeps its first videos, and a phrase
merges the short lists of its own combinations. The work grows with the
titles plus the phrases, not with the number of matches between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import video as vf
from postpulse.operators.common import rank_top
from postpulse.session import run_folder

COMBINED = 8  # words of the longest phrase that is looked up by combinations


def catalog_videos(catalog: DataFrame) -> DataFrame:
    """One row per video_id of kind 'video' (repeated catalogue rows are identical)."""
    return catalog.filter(F.col("kind") == "video").dropDuplicates(["video_id"])


def video_cards(catalog: DataFrame) -> DataFrame:
    videos = catalog_videos(catalog)
    return videos.select(
        "video_id",
        F.col("snippet.title").alias("title"),
        vf.watch_url("video_id").alias("url"),
        vf.duration_minutes(F.col("content_details.duration")).alias("duration_minutes"),
        F.col("snippet.thumbnails.high.url").alias("thumbnail"))


def duration_table(catalog: DataFrame) -> DataFrame:
    videos = catalog_videos(catalog)
    d = F.col("content_details.duration")
    return videos.select("video_id", d.alias("duration"), vf.duration_minutes(d).alias("minutes"))


def combinations(words: Column) -> Column:
    """Every non-empty combination of ``words``, in their order and joined by spaces."""
    return F.aggregate(words, F.array().cast("array<string>"),
                       lambda found, w: F.concat(found, F.array(w), F.transform(found, lambda c: F.concat_ws(" ", c, w))))


def first_videos(titles: DataFrame, wanted: DataFrame, longest: int, k: int) -> DataFrame:
    """combination, size, videos: the ``k`` smallest ids among the ``titles`` that hold each ``wanted`` combination.

    Combinations grow word by word, and only those that are wanted grow on: the
    beginning of a wanted combination is wanted too. Each size is written once,
    as both the lists and the next size read it.
    """
    spark, folder = titles.sparkSession, run_folder(titles.sparkSession, "title-words")
    grown = titles.select("video_id", F.lit(None).cast("string").alias("combination"), F.col("title_words").alias("rest"))
    for size in range(1, longest + 1):
        longer = F.transform("rest", lambda w, i: F.struct(F.concat_ws(" ", "combination", w).alias("combination"), F.slice("rest", i + 2, F.size("rest")).alias("rest")))
        grown = grown.filter(F.size("rest") > 0).select("video_id", F.inline(longer))
        grown = grown.join(wanted.filter(F.col("size") == size).select("combination"), "combination", "left_semi")
        grown.write.parquet(f"{folder}/size={size}")
        grown = spark.read.schema(grown.schema).parquet(f"{folder}/size={size}")
    filed = spark.read.schema("combination string, video_id string, size int").parquet(folder)
    return (rank_top(filed, k, [F.asc("video_id")], by=("combination", "size"))
            .groupBy("combination", "size").agg(F.collect_list("video_id").alias("videos")))


def merged_hits(phrases: DataFrame, titles: DataFrame, longest: int, k: int) -> DataFrame:
    """phrase, rank, video_id, score from the first videos of each phrase's word combinations."""
    parts = phrases.select("phrase", F.explode(combinations(F.col("words"))).alias("combination"))
    wanted = parts.select("combination").distinct().withColumn("size", F.size(F.split("combination", " ")))
    found = parts.join(first_videos(titles, wanted, longest, k), "combination").groupBy("phrase").agg(F.collect_list(F.struct("size", "videos")).alias("lists"))
    # A video stands first in the list of the largest combination that it holds; its size is the score.
    ordered = F.array_sort(F.flatten(F.transform("lists", lambda c: F.transform(c.videos, lambda v: F.struct((-c.size).alias("order"), v.alias("video_id"))))))
    best = found.select("phrase", ordered.alias("all")).select("phrase", "all", F.posexplode(F.slice(F.array_distinct("all.video_id"), 1, k)).alias("place", "video_id"))
    score = -F.element_at("all.order", F.array_position("all.video_id", F.col("video_id")).cast("int"))
    return best.select("phrase", (F.col("place") + 1).alias("rank"), "video_id", score.alias("score"))


def counted_hits(phrases: DataFrame, titles: DataFrame, k: int) -> DataFrame:
    """phrase, rank, video_id, score by counting the shared words of every phrase and title that have any.

    Titles that hold the same phrase words score alike for every phrase. So
    they are scored as one, and of each such group only the ``k`` smallest ids
    can be among the hits.
    """
    words = phrases.select("phrase", F.explode("words").alias("word"))
    titles = (titles.select("video_id", F.explode("title_words").alias("word")).join(words.select("word").distinct(), "word", "left_semi")
              .groupBy("video_id").agg(F.array_sort(F.collect_set("word")).alias("title_words")))
    firsts = rank_top(titles, k, [F.asc("video_id")], by=("title_words",)).drop("rank")
    title_words = titles.select("title_words").distinct().select("title_words", F.explode("title_words").alias("word"))
    scores = words.join(title_words, "word").groupBy("phrase", "title_words").agg(F.count("*").cast("int").alias("score"))
    ranked = rank_top(scores.join(firsts, "title_words"), k, [F.desc("score"), F.asc("video_id")], by=("phrase",))
    return ranked.select("phrase", "rank", "video_id", "score")


def search_hits(queries: DataFrame, catalog: DataFrame, k: int = 9) -> DataFrame:
    """query_id, rank, video_id, score for the ``k`` best-scoring titles of each phrase.

    Requests with the same words get the same hits, so each distinct set of
    phrase words is looked up once. The combinations of a phrase double with
    every word, so phrases of more than ``COMBINED`` words are compared with
    each title that shares a word.
    """
    requests = (queries.select("query_id", F.array_sort(vf.words(F.col("phrase"))).alias("words"))
                .filter(F.size("words") > 0).withColumn("phrase", F.array_join("words", " ")))
    phrases = requests.select("phrase", "words").distinct()
    # As the output of explode, a title's words are computed once, however often later steps name them.
    titles = (catalog_videos(catalog).filter(F.col("snippet.title").isNotNull())
              .select("video_id", F.explode(F.array(F.array_sort(vf.words(F.col("snippet.title"))))).alias("title_words")))
    longest = requests.agg(F.max(F.size("words"))).first()[0] or 1
    ranked = merged_hits(phrases.filter(F.size("words") <= COMBINED), titles, min(longest, COMBINED), k)
    if longest > COMBINED:
        ranked = ranked.unionAll(counted_hits(phrases.filter(F.size("words") > COMBINED), titles, k))
    hits = requests.select("query_id", "phrase").join(ranked, "phrase")
    return hits.select("query_id", F.col("rank").cast("int"), "video_id", F.col("score").cast("int"))


def search_cards(queries: DataFrame, catalog: DataFrame, k: int = 9) -> DataFrame:
    hits = search_hits(queries, catalog, k)
    return hits.join(video_cards(catalog), "video_id").select(
        "query_id", "rank", "video_id", "score", "title", "url", "duration_minutes", "thumbnail")


def lucky(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    hits = search_hits(queries, catalog, 1)
    return hits.select("query_id", "video_id", vf.watch_url("video_id").alias("url"))
