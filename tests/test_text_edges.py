"""Edge cases of the text, label, CSV and duration functions on rows built here (made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from feeds import feed_frame, post
from postpulse.functions import text as tx
from postpulse.functions import video as vf
from postpulse.operators import dashboard as db
from postpulse.operators import hashtags as ht
from postpulse.operators import labels as lb
from postpulse.operators import topics as tp
from postpulse.sources import freq_csv


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def test_space_tokens_keep_empty_tokens(spark):
    assert one(spark, tx.space_tokens, "a  b ") == ["a", "", "b", ""]


@pytest.mark.parametrize("line,payload", [("a%#%b%#%c", "c"), ("a%#%#%b", "#%b"), ("plain", "plain"), ("a%#%", "")])
def test_line_payload(spark, line, payload):
    assert one(spark, tx.line_payload, line) == payload
    assert one(spark, tx.strip_relay_prefixes, line) == payload


def test_relay_prefixes_per_line(spark):
    assert one(spark, tx.strip_relay_prefixes, "x%#%a\nb%#%c\r\nplain") == "a\nc\r\nplain"


@pytest.mark.parametrize("text,tokens", [
    ("RT @bob: I don't like #Rain https://t.co/x1",
     ["rt", "@", "bob", ":", "i", "do", "n't", "like", "#", "rain", "https", ":", "//t.co/x1"]),
    ("It's covid-19... ok", ["it", "'s", "covid-19", "...", "ok"]),
])
def test_word_tokens(spark, text, tokens):
    assert one(spark, tx.word_tokens, text) == tokens


@pytest.mark.parametrize("text,clean", [
    ("RT @a_b: Stay home! https://t.co/x1 #COVID19", "RT ab Stay home COVID19"),
    ("don't\nstop", "dontstop"),
    ("café &amp; tea", "caf amp tea"),
    ("see:https://t.co/x next", "see next"),
    ("see:https://t.co/x next", "seenext"),
])
def test_clean_text(spark, text, clean):
    assert one(spark, tx.clean_text, text) == clean
    assert one(spark, lambda c: tx.clean_text(tx.clean_text(c)), text) == clean


@pytest.mark.parametrize("iso,minutes", [
    ("PT4M13S", 4), ("PT59S", 0), ("PT1H2M3S", 62), ("P1DT1S", 1440), ("P1W", 10080), ("P0D", 0),
    ("PT119.9S", 1), ("PT3M4.5S", 3), ("junk", None), ("P", None), ("PT", None), ("4:13", None),
    ("P1Y2M", None), ("", None), (None, None),
])
def test_duration_minutes(spark, iso, minutes):
    assert one(spark, vf.duration_minutes, iso) == minutes


def test_displayable_words_and_tags(spark):
    words = spark.createDataFrame([(1, w, 5) for w in ["abc", "'abc", "a#abc", "a-b-c", "#ab"]] + [(2, "xyz", None)],
                                  "rank int, word string, word_count long")
    kept = {r.word for r in db.displayable_words(words, []).collect()}
    assert kept == {"abc", "'abc", "a#abc"}
    tags = spark.createDataFrame([(1, t, 5) for t in ["#abc", "#abc,", "#ab", "a#abc", "#a_bc", "#été"]],
                                 "rank int, tag string, tag_count long")
    assert {r.tag for r in db.displayable_tags(tags, []).collect()} == {"#abc", "#abc,"}


def test_hashtags_are_not_normalised(spark):
    feed = feed_frame(spark, [post(1, "#NYC #nyc #nyc, a#b #NYC")])
    got = {r.tag: r.tag_count for r in ht.hashtag_counts(feed).collect()}
    assert got == {"#NYC": 2, "#nyc": 1, "#nyc,": 1, "a#b": 1}


def test_hashtag_regex_equals_token_split(spark, sf_mid):
    from postpulse.plans.inputs import feed

    posts = feed(spark, sf_mid)
    by_regex = ht.hashtag_counts(posts)
    by_split = ht.extract_hashtags(posts).groupBy("tag").agg(F.count("*").alias("tag_count"))
    assert by_regex.exceptAll(by_split).count() == 0 and by_split.exceptAll(by_regex).count() == 0


def test_domain_counts_keep_zeros_and_order(spark):
    current = spark.createDataFrame([(1, "postive"), (2, "postive"), (3, "neutral"), (4, "positive"), (5, None)],
                                    "post_id long, sentiment string")
    rows = lb.domain_counts(current, "sentiment", lb.SENTIMENT_DOMAIN).orderBy("position").collect()
    assert [(r.name, r.value) for r in rows] == [("postive", 2), ("negative", 0), ("neutral", 1)]
    empty = spark.createDataFrame([], "post_id long, category string")
    assert [r.value for r in lb.domain_counts(empty, "category", lb.CATEGORY_DOMAIN).collect()] == [0] * 6


def test_latest_label_wins(spark):
    import datetime as dt

    t = dt.datetime(2026, 2, 1)
    labels = spark.createDataFrame([(1, 7, t, "model", "postive", "tech"), (2, 7, t, "model", "negative", "tech"),
                                    (3, 7, t - dt.timedelta(days=1), "model", "neutral", "tech")],
                                   "label_id long, post_id long, labelled_at timestamp, labeller string, "
                                   "sentiment string, category string")
    assert lb.latest_rows(labels).first()["sentiment"] == "negative"


def test_csv_last_valid_line_wins(spark):
    lines = spark.createDataFrame([(1, "f", 1, "a,1"), (2, "f", 2, "a,2"), (3, "f", 3, "a,many"), (4, "f", 4, ""),
                                   (5, "f", 5, '"x, y",3'), (6, "f", 6, "b,b,4"), (7, "f", 7, ",5"),
                                   (8, "f", 8, "A,9"), (9, "f", 9, "c,12.5")],
                                  "line_id long, file_name string, line_no int, line string")
    valid, quarantine = freq_csv.parse_lines(lines)
    got = {r.word: r.freq for r in freq_csv.latest_frequencies(valid).collect()}
    assert got == {"a": 2, "x, y": 3, "": 5, "A": 9}
    assert {r.line_id for r in quarantine.collect()} == {3, 4, 6, 9}


def test_top_content_ties_go_to_first_seen(spark):
    ranked = spark.createDataFrame([(1, "zoo ant zoo ant")], "rank int, text string")
    top = tp.top_content(tp.word_tally(tp.numbered_words(ranked, [])), k=1).collect()
    assert [(r.content, r.content_count) for r in top] == [("zoo", 2)]


def test_series_round_trip(spark):
    rows = spark.createDataFrame([("L", 2, "#b", 3.0), ("L", 1, "#a", 5.0)], "location string, rank int, name string, value double")
    locations = spark.createDataFrame([("L",), ("M",)], "location string")
    series = {r.location: r for r in db.to_series(rows, locations, "T ").collect()}
    assert series["L"].x_axis_labels == ["#a", "#b"] and series["L"].y_axis_values == [5.0, 3.0]
    assert series["M"].x_axis_labels == [] and series["M"].y_axis_values == []
    points = [(r.position, r.name, r.value) for r in db.from_series(db.to_series(rows, locations, "T ")).orderBy("position").collect()]
    assert points == [(1, "#a", 5.0), (2, "#b", 3.0)]


def test_share_is_null_for_zero_total(spark):
    counts = spark.createDataFrame([("k", "a", 0), ("k", "b", 0), ("j", "a", 1), ("j", "b", 7)], "kind string, name string, value long")
    got = {(r.kind, r.name): r.share for r in db.with_share(counts, by=("kind",)).collect()}
    assert got[("k", "a")] is None and got[("j", "a")] == 12.5 and got[("j", "b")] == 87.5
