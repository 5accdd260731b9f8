"""Chart documents answered from stored snapshots carry the same rows as the chart jobs."""

import json
import tempfile

import pytest

from postpulse.plans import dashboard as dash


@pytest.fixture(scope="module")
def store(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="dash-")
    dash.publish_snapshots(spark, sf_small, folder)
    return folder


def doc(spark, root, store, metric, location="Newyork"):
    row = dash.dashboard_metric(spark, root, metric, location, store_root=store).first()
    return row.metric, json.loads(row.document)


@pytest.mark.parametrize("metric,job,x_title", [
    ("Trending", dash.metric_trending, "Topics"), ("HotWords", dash.metric_hot_words, "HotWords"),
    ("Topcontent", dash.metric_top_content, "HotWords")])
def test_axis_documents(spark, sf_small, store, metric, job, x_title):
    answered, d = doc(spark, sf_small, store, metric)
    rows = sorted(job(spark, sf_small).collect(), key=lambda r: r.rank)
    assert answered == metric and d["country"] == "Newyork" and d["xAxisTitle"] == x_title
    assert d["yAxisTitle"] == "Value" and d["graphTitle"] == rows[0].graph_title
    assert d["xAxisLabels"] == [r.name for r in rows] and d["yAxisValues"] == [r.value for r in rows]


@pytest.mark.parametrize("metric,job", [("Bubble", dash.metric_bubble), ("Sentiment", dash.metric_sentiment),
                                        ("Category", dash.metric_category)])
def test_point_documents(spark, sf_small, store, metric, job):
    _, d = doc(spark, sf_small, store, metric)
    order = "rank" if metric == "Bubble" else "position"
    rows = sorted(job(spark, sf_small).collect(), key=lambda r: r[order])
    assert d["graphTitle"] == rows[0].graph_title and d["location"] == "Newyork"
    assert d["name"] == [r.name for r in rows] and d["value"] == [r.value for r in rows]


def test_unknown_metric_answers_trending(spark, sf_small, store):
    answered, d = doc(spark, sf_small, store, "Nope")
    assert answered == "Trending" and d["xAxisTitle"] == "Topics"


def test_missing_snapshot_gives_empty_chart(spark, sf_small):
    _, d = doc(spark, sf_small, tempfile.mkdtemp(prefix="empty-"), "HotWords", "Nowhere")
    assert d["xAxisLabels"] == [] and d["yAxisValues"] == []


def test_documents_round_trip_to_snapshot_rows(spark, sf_small):
    from postpulse.jobs import JOBS

    docs = {(r.location, r.rank): json.loads(r.document) for r in JOBS["to_documents"](spark, sf_small).collect()}
    rows = {(r.location, r.rank): {"tag": r.tag, "tag_count": r.tag_count}
            for r in JOBS["top_hashtags_by_location"](spark, sf_small).collect()}
    assert docs == rows
