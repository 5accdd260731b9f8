"""Newest-first numbering without a depth limit runs distributed and matches a plain sort."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.operators.common import running_offsets
from postpulse.plans import topics


def test_running_offsets_equal_window_sums(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 7).alias("w")).repartition(7)
    got = {r.id: r["_before"] for r in running_offsets(df, [F.asc("id")], F.col("w")).collect()}
    want = {r.id: r.b for r in df.select("id", F.coalesce(F.sum("w").over(
        Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("b")).collect()}
    assert got == want


def test_search_without_limit_ranks_every_match(spark, sf_small):
    unbounded = topics.search_posts(spark, sf_small, limit=None)
    bounded = topics.search_posts(spark, sf_small, limit=1000)
    assert bounded.count() < 1000
    cols = ["rank", "post_id", "ts"]
    assert sorted(tuple(r[c] for c in cols) for r in unbounded.collect()) == sorted(
        tuple(r[c] for c in cols) for r in bounded.collect())


def test_topic_counts_without_limit_match_bounded(spark, sf_small):
    a = topics.topic_word_counts(spark, sf_small, limit=None)
    b = topics.topic_word_counts(spark, sf_small, limit=1000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_huge_limit_changes_nothing(spark, sf_small):
    huge = topics.search_posts(spark, sf_small, limit=10 ** 9)
    small = topics.search_posts(spark, sf_small, limit=1000)
    assert huge.exceptAll(small).count() == 0 and small.exceptAll(huge).count() == 0


def test_per_group_top_k_matches_plain_ranking(spark):
    from postpulse.operators import common

    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1000).alias("v"), "id")
    order = [F.desc("v"), F.asc("id")]
    got = sorted(map(tuple, common.rank_top(df, 700, order, by=("g",)).collect()))
    groups = [sorted((r for r in df.collect() if r.g == g), key=lambda r: (-r.v, r.id))[:700] for g in range(3)]
    assert got == sorted((*r, n) for rows in groups for n, r in enumerate(rows, 1)) and len(got) == 2100
