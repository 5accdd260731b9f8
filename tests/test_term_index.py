"""Many tracked terms at once: the same posts as testing every term on every text."""

import datetime as dt
import re

from feeds import feed_frame, post

from postpulse.operators.selection import tracked_posts
from postpulse.plans.inputs import feed

TERMS = "term_id int, term string, lang string, since_day date"
START = dt.date(2026, 2, 1)


def matches(term, text):
    if term == "#":
        return "#" in text
    return re.search(r"(?<!\w)" + re.escape(term.lower()) + r"(?!\w)", text.lower()) is not None


def found(posts, terms):
    return sorted((r.term_id, r.post_id) for r in tracked_posts(posts, terms).collect())


def test_thousand_terms_match_plain_search(spark, sf_small):
    posts = feed(spark, sf_small)
    texts = {r.post_id: r.text for r in posts.select("post_id", "text").dropna().distinct().collect()}
    words = sorted({w for t in texts.values() for w in t.split()})
    # Single words, hashtags, pairs of words and terms that occur nowhere.
    terms = words[::max(1, len(words) // 700)][:700] + [" ".join(t.split()[:2]) for t in list(texts.values())[:280]] + [f"#none{i}" for i in range(40)]
    rows = [(i, t, None, START) for i, t in enumerate(terms)]
    want = sorted((i, p) for i, t, *_ in rows for p, text in texts.items() if matches(t, text))
    assert len(rows) > 900 and len(want) > 1000
    assert found(posts, spark.createDataFrame(rows, TERMS)) == want


def test_odd_terms(spark):
    # All posts are made up for the test.
    texts = ["#c-dev", "c#dev now", "New  York", "new york!", "#", "a # b", "...", "so...", "snake_case", "Été chaud", None, ""]
    posts = feed_frame(spark, [post(i, t) for i, t in enumerate(texts)])
    terms = ["#c", "c#dev", "new york", "#", "...", "snake", "été", "York", None]
    rows = [(i, t, None, START) for i, t in enumerate(terms)] + [(20, "york", "fr", START), (21, "york", "en", dt.date(2026, 3, 1)), (22, "YORK", "en", START)]
    want = sorted((i, p) for i, t in enumerate(terms) for p, text in enumerate(texts) if t and text and matches(t, text))
    assert found(posts, spark.createDataFrame(rows, TERMS)) == want + [(22, 2), (22, 3)]
    assert found(posts, spark.createDataFrame([], TERMS)) == []


def test_posts_are_not_gathered_by_term(spark, sf_small, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the tables were large
    try:
        tracked_posts(feed(spark, sf_small), spark.createDataFrame([(1, "the", None, START)], TERMS)).explain()
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    assert "hashpartitioning(post_id" in plan and "hashpartitioning(term_key" not in plan
