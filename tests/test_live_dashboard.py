"""The live path from a feed of several files to the dashboard, and loads that arrive in parts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from feeds import feed_frame, post
from postpulse.functions.video import duration_minutes
from postpulse.plans import dashboard, feed_counts, ingest, streams
from postpulse.sources import freq_csv, search_pages
from postpulse.streaming import live, runner


@pytest.fixture(scope="module")
def parted(spark, sf_small):
    """The small feed stored as three part files, beside the other tables the jobs need."""
    root = tempfile.mkdtemp(prefix="parted-")
    spark.read.parquet(f"{sf_small}/feed_posts.parquet").repartition(3).write.parquet(f"{root}/feed_posts.parquet")
    for table in ("stop_terms", "post_labels"):
        spark.read.parquet(f"{sf_small}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    return root


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_streams_read_all_part_files(spark, parted, sf_small):
    assert rows(streams.live_hashtag_trends(spark, parted)) == rows(feed_counts.top_hashtags_by_location(spark, sf_small))
    assert rows(streams.windowed_hashtag_counts(spark, parted)) == rows(streams.windowed_hashtag_counts(spark, sf_small))
    assert streams.stream_dedup_posts(spark, parted).count() == spark.read.parquet(f"{parted}/feed_posts.parquet").select("post_id").distinct().count()


def test_dashboard_shows_what_the_live_job_published(spark, parted):
    work = tempfile.mkdtemp(prefix="live-")
    stream = runner.open_feed(spark, streams.feed_source(parted))
    live.start_trends(spark, stream, f"{work}/snapshots", f"{work}/checkpoint", stop_words=streams.counting_stop(spark, parted), once=True)
    for metric in ("Trending", "HotWords"):
        shown = dashboard.dashboard_metric(spark, parted, metric, store_root=f"{work}/snapshots").first()
        assert shown == dashboard.dashboard_metric(spark, parted, metric).first() and len(shown.document) > 200


def test_totals_of_a_place_with_a_quote_in_its_name(spark):
    work = tempfile.mkdtemp(prefix="quote-")
    for n, text in enumerate(("#a #a #a", "#b")):
        feed_frame(spark, [post(n, text, location="St. John's")]).write.mode("append").parquet(f"{work}/feed")
        live.start_trends(spark, runner.open_feed(spark, f"{work}/feed"), f"{work}/snapshots", f"{work}/checkpoint", ("tag",), once=True)
    assert rows(live.read_trends(spark, f"{work}/snapshots", "tag").select("location", "term", "term_count")) == [("St. John's", "#a", 3), ("St. John's", "#b", 1)]


def test_every_line_of_a_text_feed_counts(spark):
    work = tempfile.mkdtemp(prefix="lines-")
    for text in ("#a one\n#a two\n#b", "#a again"):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(f"{work}/lines")
        stream = runner.read_post_stream(spark, "text", f"{work}/lines", location="X")
        query = live.start_trends(spark, stream, f"{work}/snapshots", f"{work}/checkpoint", ("tag",), once=True, with_ids=False)
    assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]  # no memory of lines
    assert rows(live.read_trends(spark, f"{work}/snapshots", "tag").select("term", "term_count")) == [("#a", 3), ("#b", 1)]


def test_second_load_adds_new_posts_without_reading_old_files(spark):
    root, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="posts-")
    for n in (1, 2):
        feed_frame(spark, [post(n, f"text {n}"), post(9, "copy")]).coalesce(1).write.mode("overwrite").parquet(f"{root}/feed_posts.parquet")
        for _ in range(2):  # the files of the first load are gone by the second, but their posts stay
            assert rows(ingest.posts_upsert(spark, root, out).select("post_id", "deliveries")) == [*((k + 1, 1) for k in range(n)), (9, n)]


def test_one_bad_value_does_not_stop_a_job(spark):
    lines = [(1, "word,99999999999999999999"), (2, '5" pipe,3'), (3, "a,1"), (4, '"a,1')]
    valid, quarantine = freq_csv.parse_lines(spark.createDataFrame(lines, "line_id long, line string"))
    assert rows(valid) == [(2, '5" pipe', 3), (3, "a", 1)] and {r.line_id for r in quarantine.collect()} == {1, 4}
    long = spark.createDataFrame([("P99999999999999W",), ("P99999999999999999999D",), ("PT90S",)], "d string")
    assert [r[0] for r in long.select(duration_minutes("d")).collect()] == [None, None, 1]
    pages = spark.createDataFrame([('{"statuses":[]} junk',), ('{"statuses":[]}, {}',), (' {"statuses":[]} ',)], "body string")
    assert [r[0] for r in pages.select(search_pages.page_problem(F.col("body"))).collect()] == ["not a JSON object"] * 2 + [None]
