"""Label charts kept from two streams, and the log of a stream's batches. All rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from feeds import BASE, feed_frame, post
from postpulse.plans import streams
from postpulse.sources.tables import POST_LABELS
from postpulse.streaming import label_charts


def label(label_id, post_id, minutes, sentiment, category="tech"):
    return (label_id, post_id, BASE + dt.timedelta(minutes=minutes), "model", sentiment, category)


@pytest.fixture
def feeds(spark):
    """Adds posts and labels to two growing feeds, runs the stream and returns the values above zero."""
    work = tempfile.mkdtemp(prefix="labels-")
    for name, schema in (("posts", feed_frame(spark, []).schema), ("labels", POST_LABELS)):
        spark.createDataFrame([], schema).write.parquet(f"{work}/{name}")

    def step(posts=(), labels=()):
        for name, rows, schema in (("posts", posts, feed_frame(spark, []).schema), ("labels", labels, POST_LABELS)):
            if rows:
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/{name}")
        streams_of = [spark.readStream.schema(spark.read.parquet(f"{work}/{name}").schema).parquet(f"{work}/{name}") for name in ("posts", "labels")]
        label_charts.start_label_charts(spark, *streams_of, f"{work}/charts", f"{work}/checkpoint", once=True)
        places = spark.createDataFrame([("Newyork",), ("LA24",)], "location string")
        rows = label_charts.read_label_charts(spark, f"{work}/charts", places).collect()
        assert len(rows) == 18
        return {(r.location, r.name): r.value for r in rows if r.value}

    return step


def test_charts_follow_posts_and_labels_in_any_order(feeds):
    assert feeds(labels=[label(1, 1, 5, "postive"), label(2, 9, 5, "neutral")]) == {}  # their posts are still missing
    assert feeds(posts=[post(1, "a"), post(2, "b", "LA24")]) == {("Newyork", "postive"): 1, ("Newyork", "tech"): 1}
    # Post 1 is delivered again; post 2 gets two labels at one time, of which the larger id counts.
    now = feeds(posts=[post(1, "a", received_after_s=60)], labels=[label(4, 2, 7, "negative", "sports"), label(3, 2, 7, "neutral", None)])
    assert now == {("Newyork", "postive"): 1, ("Newyork", "tech"): 1, ("LA24", "negative"): 1, ("LA24", "sports"): 1}
    # An older label changes nothing; a newer one outside the domain takes the post out of the chart.
    assert feeds(labels=[label(5, 1, 1, "negative"), label(6, 2, 8, "Negative", "tech")]) == {
        ("Newyork", "postive"): 1, ("Newyork", "tech"): 1, ("LA24", "tech"): 1}
    assert len(feeds()) == 3  # nothing new


def test_replayed_batch_changes_nothing(spark):
    store = tempfile.mkdtemp(prefix="charts-")
    changes = [spark.createDataFrame([("X", "sentiment", "neutral", n)], label_charts.CHANGES) for n in (2, 3)]
    places = spark.createDataFrame([("X",)], "location string")
    for batch_id in (0, 0, 1, 1):
        label_charts.publisher(spark, store)(changes[batch_id], batch_id)
    assert label_charts.read_label_charts(spark, store, places).filter("value > 0").first().value == 5


def test_every_batch_is_logged(spark, sf_small):
    root = tempfile.mkdtemp(prefix="log-")
    spark.read.parquet(f"{sf_small}/stop_terms.parquet").write.parquet(f"{root}/stop_terms.parquet")
    for n in range(3):
        feed_frame(spark, [post(10 * n + k, "#a b") for k in range(n + 1)]).coalesce(1).write.mode("append").parquet(f"{root}/feed_posts.parquet")
    rows = sorted(streams.refresh_log(spark, root, files_per_batch=1).collect(), key=lambda r: r.batch_id)
    with_input = [r for r in rows if r.input_rows]
    assert [r.input_rows for r in with_input] == [1, 2, 3]
    assert len({r.batch_id for r in rows}) == len(rows) and len({r.run_id for r in rows}) == 1
    assert all(0 < r.seconds < 600 and r.missed == (r.seconds > 60) and r.state_rows > 0 for r in rows)


def test_no_single_task_adds_up_the_charts(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(label_charts.SnapshotStore, "write", lambda self, rows: rows.explain())
    changes = spark.createDataFrame([("Newyork", "sentiment", "neutral", 1)], label_charts.CHANGES)
    label_charts.publisher(spark, str(tmp_path))(changes, 0)
    plan = capsys.readouterr().out
    assert "Join" in plan and "Coalesce 1" not in plan
