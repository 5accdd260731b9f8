"""Streams equal batch results, survive a restart from their checkpoint and leave snapshots alone when idle.

Every feed row here is made up for the tests.
"""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from feeds import post
from postpulse.operators import hashtags as ht
from postpulse.sources.tables import FEED_POSTS
from postpulse.streaming import dedup, live, runner, windowed


def write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, FEED_POSTS).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_running_hashtag_totals_resume_after_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    write_part(spark, src, "p1", [post(1, "#a #a #a #b #b #c")])
    stream = runner.open_feed(spark, src + "/*", max_files_per_trigger=1)
    live.start_trends(spark, stream, f"{work}/snap", f"{work}/ck", ("tag",), once=True, k=2)
    first = rows_of(live.read_trends(spark, f"{work}/snap", "tag"), ["rank", "term", "term_count"])
    assert first == [(1, "#a", 3), (2, "#b", 2)]
    # A redelivery of post 1 and a new post arrive after the restart.
    write_part(spark, src, "p2", [post(1, "#a #a #a #b #b #c", received_after_s=60), post(2, "#c #c #c", minutes=5)])
    stream = runner.open_feed(spark, src + "/*", max_files_per_trigger=1)
    live.start_trends(spark, stream, f"{work}/snap", f"{work}/ck", ("tag",), once=True, k=2)
    second = rows_of(live.read_trends(spark, f"{work}/snap", "tag"), ["rank", "term", "term_count"])
    assert second == [(1, "#c", 4), (2, "#a", 3)]


def test_idle_batches_leave_snapshots(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    write_part(spark, src, "p1", [post(1, "#a")])
    stream = runner.open_feed(spark, src + "/*")
    live.start_trends(spark, stream, f"{work}/snap", f"{work}/ck", ("tag",), once=True)
    write_part(spark, src, "p2", [post(2, "no tags here")])
    stream = runner.open_feed(spark, src + "/*")
    live.start_trends(spark, stream, f"{work}/snap", f"{work}/ck", ("tag",), once=True)
    assert rows_of(live.read_trends(spark, f"{work}/snap", "tag"), ["term", "term_count"]) == [("#a", 1)]


def test_windowed_counts_drop_late_posts(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    on_time = post(1, "#a #b", minutes=10, received_after_s=60)
    late = post(2, "#a", minutes=20, received_after_s=3 * 3600 + 60)
    redelivered_late_copy = post(1, "#a #b", minutes=10, received_after_s=4 * 3600)
    write_part(spark, src, "p1", [on_time, late])
    write_part(spark, src, "p2", [redelivered_late_copy])
    stream = runner.open_feed(spark, src + "/*", max_files_per_trigger=1)
    windowed.start_windowed_counts(spark, stream, f"{work}/out", f"{work}/ck", once=True)
    counts = rows_of(windowed.read_window_counts(spark, f"{work}/out"), ["tag", "tag_count"])
    assert counts == [("#a", 1), ("#b", 1)]
    assert [r.post_id for r in windowed.read_late_posts(spark, f"{work}/out").collect()] == [2]


def test_dedup_stream_keeps_earliest_delivery_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    write_part(spark, src, "p1", [post(1, "x", received_after_s=5), post(1, "x", received_after_s=2)])
    write_part(spark, src, "p2", [post(1, "x", received_after_s=50), post(2, "y")])
    stream = runner.open_feed(spark, src + "/*", max_files_per_trigger=1)
    dedup.start_dedup(spark, stream, f"{work}/posts", f"{work}/ck", once=True)
    # Restarting with nothing new must not write anything twice.
    stream = runner.open_feed(spark, src + "/*", max_files_per_trigger=1)
    dedup.start_dedup(spark, stream, f"{work}/posts", f"{work}/ck", once=True)
    got = dedup.read_posts(spark, f"{work}/posts").collect()
    assert sorted(r.post_id for r in got) == [1, 2]
    first = [r for r in got if r.post_id == 1][0]
    assert (first.received_at - first.ts).total_seconds() == 2


def test_windowed_counts_resume_after_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    write_part(spark, src, "p1", [post(1, "#a", minutes=5, received_after_s=10), post(2, "#b", minutes=70)])
    stream = runner.open_feed(spark, src + "/*")
    windowed.start_windowed_counts(spark, stream, f"{work}/out", f"{work}/ck", once=True)
    # After the restart: a redelivery of post 1 past its deadline, and a post first delivered late.
    write_part(spark, src, "p2", [post(1, "#a", minutes=5, received_after_s=5 * 3600),
                                  post(3, "#a", minutes=6, received_after_s=4 * 3600)])
    stream = runner.open_feed(spark, src + "/*")
    windowed.start_windowed_counts(spark, stream, f"{work}/out", f"{work}/ck", once=True)
    counts = rows_of(windowed.read_window_counts(spark, f"{work}/out"), ["tag", "tag_count"])
    assert counts == [("#a", 1), ("#b", 1)]
    assert [r.post_id for r in windowed.read_late_posts(spark, f"{work}/out").collect()] == [3]


def test_bounded_dedup_horizon_keeps_totals(spark, sf_small):
    from postpulse.plans.inputs import feed

    work = tempfile.mkdtemp(prefix="stream-")
    posts = feed(spark, sf_small)
    # Deliveries written in arrival order, in three files, so the watermark advances between batches.
    bounds = posts.select(F.percentile_approx("received_at", [0.33, 0.66]).alias("q")).first().q
    cuts = [F.col("received_at") <= bounds[0], (F.col("received_at") > bounds[0]) & (F.col("received_at") <= bounds[1]),
            F.col("received_at") > bounds[1]]
    for i, cond in enumerate(cuts):
        posts.filter(cond).coalesce(1).write.parquet(f"{work}/src/part{i}")
    stream = runner.open_feed(spark, f"{work}/src/*", max_files_per_trigger=1)
    live.start_trends(spark, stream, f"{work}/snap", f"{work}/ck", ("tag",), once=True, redelivery_horizon="7 days")
    got = rows_of(live.read_trends(spark, f"{work}/snap", "tag"), ["location", "rank", "term", "term_count"])
    want = rows_of(ht.top_hashtags(ht.hashtag_counts(posts, by=("location",)), 50, by=("location",)),
                   ["location", "rank", "tag", "tag_count"])
    assert got == want


def test_copy_after_a_pause_counts_once_and_old_ids_leave(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def run(name, *deliveries):
        """One file per batch, received so many seconds after the start of the feed."""
        rows = [(*post(i, text)[:4], start + dt.timedelta(seconds=s), *post(i, text)[5:]) for i, text, s in deliveries]
        write_part(spark, src, name, rows)
        query = live.start_trends(spark, runner.open_feed(spark, src + "/*", max_files_per_trigger=1), f"{work}/snap", f"{work}/ck",
                                  ("tag",), once=True, redelivery_horizon="2 seconds")
        return query.recentProgress[-1]["stateOperators"]

    run("p1", (1, "#a", -1), (2, "#b", -1))
    time.sleep(5)
    # The stream was down for longer than the horizon, but the feed's clock stood still.
    run("p2", (1, "#a", 0))
    run("p3", (1, "#a", 0.5), (3, "#c", 0.5))
    assert rows_of(live.read_trends(spark, f"{work}/snap", "tag"), ["term", "term_count"]) == [("#a", 1), ("#b", 1), ("#c", 1)]
    # Once the feed itself has moved on, the first ids are forgotten.
    time.sleep(15)
    seconds = (dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - start).total_seconds()
    run("p4", (4, "#d", seconds))
    state = run("p5", (5, "#e", seconds))
    seen = [s["numRowsTotal"] for s in state if s["operatorName"] == "dedupeWithinWatermark"]
    assert seen and seen[0] <= 2
    assert dict(rows_of(live.read_trends(spark, f"{work}/snap", "tag"), ["term", "term_count"])) == dict.fromkeys(["#a", "#b", "#c", "#d", "#e"], 1)


def test_files_that_each_span_the_whole_feed_lose_no_post(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    for part in range(3):
        rows = [post(10 * day + copy % 2, "#a", minutes=day * 1440 + copy) for day in range(20) for copy in range(part, 6, 3)]
        write_part(spark, f"{work}/src", f"p{part}", rows)
    live.start_trends(spark, runner.open_feed(spark, f"{work}/src/*", max_files_per_trigger=1), f"{work}/snap", f"{work}/ck", ("tag",),
                      once=True, redelivery_horizon="1 hour")
    assert rows_of(live.read_trends(spark, f"{work}/snap", "tag"), ["term", "term_count"]) == [("#a", 40)]
