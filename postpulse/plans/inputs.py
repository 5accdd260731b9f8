"""Loading the input tables and the small configuration lists derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.common import listed_values
from postpulse.sources.tables import read_table


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed table.

    A table of a few large row groups is read by as many tasks. The session
    setting ``spark.postpulse.feedPartitions`` deals its rows to more of them.
    """
    rows = read_table(spark, root, "feed_posts")
    partitions = spark.conf.get("spark.postpulse.feedPartitions", None)
    return rows.repartition(int(partitions)) if partitions else rows


def stop_list(spark: SparkSession, root: str, list_name: str) -> list[str]:
    """Distinct terms of one stop list (the list is a fixed, bounded table)."""
    terms = read_table(spark, root, "stop_terms").filter(F.col("list_name") == list_name)
    return sorted(listed_values(terms, "term"))


def counting_stop(spark: SparkSession, root: str) -> list[str]:
    return stop_list(spark, root, "counting")


def serving_stop(spark: SparkSession, root: str) -> list[str]:
    return stop_list(spark, root, "serving")
