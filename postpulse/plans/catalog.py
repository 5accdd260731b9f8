"""Video catalogue jobs and word-frequency exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.operators import videos as vd
from postpulse.operators.common import rank_top
from postpulse.sources import freq_csv
from postpulse.sources.tables import read_table

# The word cloud shows at most this many words.
CLOUD_WORDS = 1628


def duration_minutes(spark: SparkSession, root: str) -> DataFrame:
    return vd.duration_table(read_table(spark, root, "video_catalog"))


def video_cards(spark: SparkSession, root: str) -> DataFrame:
    return vd.video_cards(read_table(spark, root, "video_catalog"))


def search_videos(spark: SparkSession, root: str) -> DataFrame:
    return vd.search_hits(read_table(spark, root, "video_queries"), read_table(spark, root, "video_catalog"))


def video_search(spark: SparkSession, root: str) -> DataFrame:
    q = read_table(spark, root, "video_queries").filter(F.col("action") == "search")
    return vd.search_cards(q, read_table(spark, root, "video_catalog"))


def video_lucky(spark: SparkSession, root: str) -> DataFrame:
    q = read_table(spark, root, "video_queries").filter(F.col("action") == "lucky")
    return vd.lucky(q, read_table(spark, root, "video_catalog"))


def frequency_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid (line_id, word, freq) rows; malformed lines are written to ``<out>/quarantine``."""
    from postpulse.session import run_folder

    valid, quarantine = freq_csv.parse_lines(read_table(spark, root, "freq_lines"))
    quarantine.write.mode("overwrite").parquet(f"{out or run_folder(spark, 'frequencies')}/quarantine")
    return valid


def latest_frequencies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return freq_csv.latest_frequencies(frequency_lines(spark, root, out))


def word_cloud_weights(spark: SparkSession, root: str, max_words: int = CLOUD_WORDS,
                       out: str | None = None) -> DataFrame:
    """rank, word, freq, weight = freq / largest freq, for the most frequent words."""
    top = rank_top(latest_frequencies(spark, root, out), max_words, [F.desc("freq"), F.asc("word")])
    largest = F.max("freq").over(Window.partitionBy())
    return top.select(F.col("rank").cast("int"), "word", "freq",
                      F.try_divide(F.col("freq").cast("double"), largest).alias("weight"))
