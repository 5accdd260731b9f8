"""Video search against plain counting of shared words; titles and phrases are made up for the tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.operators import videos as vd
from postpulse.sources.tables import SCHEMAS

WORDS = "the a live news rain über match goal city park show team".split()


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    titles = {f"v{n:03}": " ".join(rng.choices(WORDS, k=rng.randint(1, 11))) for n in range(400)} | {"none": None, "empty": ""}
    phrases = {n: " ".join(rng.choices(WORDS, k=rng.choice([1, 2, 3, 4, 20]))).upper() for n in range(60)} | {60: None, 61: "?!", 62: "unheard"}
    catalog = spark.createDataFrame(list(titles.items()), "video_id string, title string").withColumn("kind", F.lit("video"))
    snippet = F.from_json(F.to_json(F.struct("title")), SCHEMAS["video_catalog"]["snippet"].dataType)
    details = F.from_json(F.lit('{"duration": "PT3M"}'), SCHEMAS["video_catalog"]["content_details"].dataType)
    catalog = catalog.withColumns({"snippet": snippet, "content_details": details}).drop("title")
    return titles, phrases, catalog, spark.createDataFrame(list(phrases.items()), "query_id long, phrase string")


def plain_hits(titles, phrases, k):
    hits = set()
    for query, phrase in phrases.items():
        scores = [(-len(set((phrase or "").lower().split()) & set((title or "").split())), video) for video, title in titles.items()]
        hits |= {(query, rank, video, -score) for rank, (score, video) in enumerate(sorted(scores)[:k], 1) if score}
    return hits


def test_hits_are_those_of_plain_counting(tables):
    titles, phrases, catalog, queries = tables
    rows = vd.search_hits(queries, catalog).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == plain_hits(titles, phrases, 9)


def test_each_combination_keeps_its_first_videos_only(spark, tables):
    """What a phrase merges doesn't grow with the number of titles that share its words."""
    titles = spark.createDataFrame([(v, sorted(set(t.split()))) for v, t in tables[0].items() if t], "video_id string, title_words array<string>")
    wanted = spark.createDataFrame([("live", 1), ("the", 1), ("live the", 2)], "combination string, size int")
    want = defaultdict(list)
    for video, title in sorted(tables[0].items()):
        for combination in ("live", "the", "live the"):
            if set(combination.split()) <= set((title or "").split()):
                want[combination].append(video)
    assert {r.combination: sorted(r.videos) for r in vd.first_videos(titles, wanted, 2, 9).collect()} == {c: v[:9] for c, v in want.items()}


def test_cards_show_every_hit(tables):
    titles, phrases, catalog, queries = tables
    rows = vd.search_cards(queries, catalog).collect()
    assert {(r.query_id, r.rank, r.video_id, r.score) for r in rows} == plain_hits(titles, phrases, 9)
    assert all(r.title == titles[r.video_id] and r.url.endswith(r.video_id) and r.duration_minutes == 3 for r in rows)


def test_lucky_gives_the_best_hit(tables):
    titles, phrases, catalog, queries = tables
    assert {(r.query_id, r.video_id) for r in vd.lucky(queries, catalog).collect()} == {(q, v) for q, _, v, _ in plain_hits(titles, phrases, 1)}
