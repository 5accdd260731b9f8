"""Posts reconciled over search pages and the feed, and what operators see of the live feed.

All posts and pages here are made up for the tests.
"""

import datetime as dt
import json
import tempfile
import time

from pyspark.sql import functions as F

from feeds import feed_frame, post, stop_rows, write_table
from postpulse.plans import dashboard, ingest, streams
from postpulse.streaming import batch_preview, live, runner

DAY = dt.datetime(2026, 2, 20)


def status(post_id, text, lang, name="ann"):
    return {"id": post_id, "created_at": "Fri Feb 20 08:00:00 +0000 2026", "text": text, "lang": lang, "user": {"id": 5, "screen_name": name}}


def page(page_id, hour, *statuses):
    return {"page_id": page_id, "query_term": "#a", "since_day": DAY.date(), "fetched_at": DAY.replace(hour=hour),
            "body": json.dumps({"statuses": statuses})}


def pages_and_feed(spark):
    root = tempfile.mkdtemp(prefix="found-")
    pages = [page(3, 9, status(1, None, "en"), status(None, "no id", "en")), page(1, 10, status(1, "", None), status(2, "two", "fr")),
             page(2, 10, status(1, "late", "de"))]
    write_table(spark, root, "search_pages", pages)
    write_table(spark, root, "feed_posts", [post(1, None, handle="bob", lang=None), post(3, "three")])
    return root


def test_search_posts_take_their_first_values(spark):
    found = {r.post_id: r for r in ingest.search_page_dedup(spark, pages_and_feed(spark)).collect()}
    assert set(found) == {1, 2}
    assert (found[1].text, found[1].lang, found[1].first_page_id, found[1].last_page_id) == ("", "en", 3, 2)
    assert found[1].first_fetched_at.hour == 9 and found[2].first_page_id == found[2].last_page_id == 1


def test_the_feed_goes_before_search_results(spark):
    rows = {r.post_id: r for r in ingest.unified_posts(spark, pages_and_feed(spark)).collect()}
    assert {k: (r.in_feed, r.in_search) for k, r in rows.items()} == {1: (True, True), 2: (False, True), 3: (True, False)}
    assert (rows[1].user_handle, rows[1].text, rows[1].lang, rows[2].user_handle, rows[2].location) == ("bob", "", "en", "ann", None)


def test_live_charts_of_every_place(spark, sf_small):
    charts = {(r.location, r.metric): r for r in streams.live_dashboard(spark, sf_small).collect()}
    for metric, chart in (("Trending", dashboard.metric_trending), ("Bubble", dashboard.metric_bubble), ("HotWords", dashboard.metric_hot_words)):
        want = sorted(chart(spark, sf_small).collect(), key=lambda r: r.rank)
        got = charts["Newyork", metric]
        assert (got.names, got.values, got.graph_title) == ([r.name for r in want], [r.value for r in want], want[0].graph_title)


def test_live_charts_over_a_stop_and_odd_names(spark):
    root, work = tempfile.mkdtemp(prefix="places-"), tempfile.mkdtemp(prefix="work-")
    write_table(spark, root, "stop_terms", stop_rows())
    write_table(spark, root, "feed_places", [{"location": n, "west": 0.0, "south": 0.0, "east": 0.0, "north": 0.0, "langs": ["en"], "track": ["#a"]}
                                             for n in ("A/B", "St. John's", "Quiet")])
    for n, text in enumerate(("#alpha #alpha #beta", "#beta")):
        feed_frame(spark, [post(10 * n + k, text, location=p) for k, p in enumerate(("A/B", "St. John's"))]).write.mode("append").parquet(f"{root}/feed_posts.parquet")
        charts = streams.live_dashboard(spark, root, work)
    shown = {(r.location, tuple(r.names), tuple(r["values"])) for r in charts.filter("metric = 'Trending'").collect()}
    assert shown == {("A/B", ("#alpha", "#beta"), (2.0, 2.0)), ("St. John's", ("#alpha", "#beta"), (2.0, 2.0)), ("Quiet", (), ())}
    assert charts.count() == 9


def test_preview_of_a_minute_shared_by_two_batches(spark):
    work = tempfile.mkdtemp(prefix="preview-")
    first = [post(2, "#c #d"), post(1, "#a #b"), post(1, "#a #b"), post(4, None), post(5, "none"), post(6, "#x", minutes=1)]
    later = [post(1, "#a #b"), post(3, " ".join(f"#{n}" for n in range(20)))]
    for rows in (first, later):
        feed_frame(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/feed")
        batch_preview.start_preview(spark, runner.open_feed(spark, f"{work}/feed"), f"{work}/rows", f"{work}/checkpoint", once=True)
    got = batch_preview.previews(spark.read.schema(batch_preview.ROWS).parquet(f"{work}/rows")).orderBy("batch_start", "position").collect()
    assert [r.tag for r in got] == ["#a", "#b"] * 3 + ["#c", "#d", "#0", "#1"] + ["#x"]
    assert [r.position for r in got] == [*range(1, 11), 1]


def test_post_ids_leave_the_state_after_the_horizon(spark):
    work = tempfile.mkdtemp(prefix="state-")
    for n in range(3):
        # A live feed: ids leave by its own clock, which would stand still if all posts had the same time.
        live_posts = feed_frame(spark, [post(100 * n + k, "#a") for k in range(20)]).withColumn("received_at", F.current_timestamp())
        live_posts.write.mode("append").parquet(f"{work}/feed")
        query = live.start_trends(spark, runner.open_feed(spark, f"{work}/feed"), f"{work}/snapshots", f"{work}/checkpoint", ("tag",),
                                  once=True, redelivery_horizon="1 second")
        time.sleep(2)
    known = [op["numRowsTotal"] for op in query.lastProgress["stateOperators"] if op["operatorName"] == "dedupeWithinWatermark"]
    assert known and known[0] <= 20
    assert live.read_trends(spark, f"{work}/snapshots", "tag").select(F.max("term_count")).first()[0] == 60


def test_retweets_with_odd_counts(spark):
    root = tempfile.mkdtemp(prefix="retweets-")
    counts = [{"retweet_count": n} for n in ("7", 2.5, None, True)] + [{}]
    odd = [status(10 + i, "odd", "en") | count for i, count in enumerate(counts)]
    write_table(spark, root, "search_pages", [
        page(1, 8, status(1, "one", "en") | {"retweet_count": 9}, *odd),
        page(2, 9, status(1, "one again", "en") | {"retweet_count": 4}, status(2, "two", "en") | {"retweet_count": 4}),
        page(3, 10, status(1, "one", "en") | {"retweet_count": "5"})])
    top = [(r["rank"], r.post_id, r.retweets, r.gained, r.text) for r in ingest.most_retweeted(spark, root).collect()]
    assert sorted(top) == [(1, 2, 4, 0, "two"), (2, 1, 4, -5, "one")]
    assert ingest.search_page_ingest(spark, root).filter("text is not null and post_id is not null and screen_name = 'ann'").count() == 9
