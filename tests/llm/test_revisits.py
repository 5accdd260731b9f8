"""Revisits against a plain search through earlier captures."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from postpulse.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, payload string"


def test_canonical_urls(spark):
    same = ["http://Www.A.test/x/?b=2&a=1#top", "https://a.test:443/x?a=1&b=2&utm_source=f", "a.test/x?b=2&a=1"]
    other = ["http://a.test/X?a=1&b=2", "http://a.test/x", "http://b.test/x?a=1&b=2", "", None]
    urls = [r[0] for r in spark.createDataFrame([(u,) for u in same + other], "url string").select(canonical_url("url")).collect()]
    assert set(urls[:3]) == {"a.test/x?a=1&b=2"} and len(set(urls[2:])) == 6 and urls[-1] is None


def test_latest_earlier_response(spark):
    rng, start = random.Random(2), datetime(2026, 1, 1)
    rows = [(i, f"http://h.test/{rng.choice('aaab')}", start + timedelta(hours=rng.randrange(200)), rng.choice(["response", "revisit"]),
             {"etag": rng.choice("xxxy"), "date": str(i), "content-length": str(i)}, f"page {i}") for i in range(300)]
    rows += [(900, None, start, "revisit", None, None), (901, "http://h.test/a", None, "revisit", {}, None), (902, "", start, "revisit", None, None)]
    got = {r.revisit_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA).withColumn("page", F.lit(1))).collect()}
    assert len(got) == sum(r[3] == "revisit" for r in rows)
    for i, url, at, kind, headers, _ in rows:
        if kind == "revisit":
            earlier = [r for r in rows if at and r[3] == "response" and r[1] == url and r[2] < at]
            last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            want = "missing" if not last else "resolved" if last[4]["etag"] == headers["etag"] else "changed"
            assert (got[i].outcome, got[i].response_id) == (want, last and last[0])
            if want == "resolved":
                assert got[i].payload == last[5] and got[i].headers == {**headers, "content-length": last[4]["content-length"]}
            else:
                assert got[i].payload is None
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_of_captures_give_a_row_each(spark):
    at = datetime(2026, 1, 1)
    rows = [(1, "h.test", at, "response", {}, "page"), (2, "h.test", at + timedelta(days=3), "revisit", {}, None)]
    resolved = resolve_revisits(spark.createDataFrame(rows * 2, SCHEMA))
    assert [r.payload for r in resolved.collect()] == ["page"] * 4
