"""Fingerprints: equal for equal texts, close after few edits, far apart otherwise."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from postpulse.llm.fingerprints import alike_earlier, fingerprint_texts, likeness, with_fingerprints


def share(a, b):
    return sum(x == y for x, y in zip(a, b, strict=True)) / len(a)


def test_edits_change_few_digits():
    rng = random.Random(5)
    letters = "etaoin shrdlucmfwyp"
    for n in (300, 5000, 30_000):
        text = "".join(rng.choices(letters, k=n))
        edited = text[:n // 3] + "xyz" + text[n // 3:n // 2] + text[n // 2 + 2:]
        other = "".join(rng.choices(letters, k=n))
        a, b, c, again = fingerprint_texts(pa.array([text, edited, other, text]))
        assert a == again == fingerprint_texts(pa.array([text]))[0]
        assert share(a, b) > 0.75 and share(a, c) < 0.35


def test_columns_matches_and_odd_rows(frame):
    text = " ".join(f"word{i * i}" for i in range(400))
    docs = frame([(1, text), (2, text + "!"), (3, None), (4, ""), (5, "é"), (5, "é")]).withColumn("band", F.lit(0))
    prints = with_fingerprints(docs, {"text": "fingerprint"})
    rows = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert prints.count() == 6 and rows[3] == rows[4] != rows[5]
    near = prints.alias("x").join(prints.alias("y"), F.expr("x.doc_id = 1 and y.doc_id = 2")).select(likeness("x.fingerprint", "y.fingerprint")).first()[0]
    assert 0.75 < near <= 1
    assert {tuple(r) for r in alike_earlier(prints).collect()} == {(2, 1), (4, 3)}
    assert with_fingerprints(frame([]), {"text": "fingerprint"}).count() == 0


def test_unlike_documents_do_not_hide_the_match(spark):
    rng = random.Random(3)

    def changed(digits, n):
        """The digits with n of them replaced by others."""
        at = set(rng.sample(range(128), n))
        return "".join(rng.choice("0123456789abcdef".replace(d, "")) if i in at else d for i, d in enumerate(digits))

    rows = []
    for family in range(40):
        base = "".join(rng.choices("0123456789abcdef", k=128))
        rows += [(family * 100 + i, changed(base, 40)) for i in range(20)]       # share bands with the rest, but are not alike
        rows += [(family * 100 + 50 + i, changed(base, n)) for i, n in enumerate((0, 30, 30, 15, 0))]
    want = {}
    for a, x in rows:
        same = [b for b, y in rows if b < a and b // 100 == a // 100 and share(x, y) >= 0.75 * 15 / 16 + 1 / 16]
        want |= {a: min(same)} if same else {}
    found = alike_earlier(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()
    assert len(want) >= 160 and {tuple(r) for r in found} == set(want.items())


def test_words_in_front_leave_long_texts_alike(spark, sf_large):
    docs = spark.read.parquet(f"{sf_large}/documents.parquet")
    texts = [r.text for r in docs.filter(F.length("text") > 8192).orderBy("doc_id").limit(200).collect()]
    front = "Seen first on our front page, with pictures, on Tuesday at 9: "
    plain, longer = (fingerprint_texts(pa.array(t)) for t in (texts, [front + t for t in texts]))
    near = [share(a, b) >= 0.75 * 15 / 16 + 1 / 16 for a, b in zip(plain, longer, strict=True)]
    assert len(near) > 100 and sum(near) >= 0.9 * len(near)


def test_long_texts_without_places_to_cut():
    texts = ["a" * 4097, "a" * 50_000, "ab" * 40_000, "", None, "a" * 4096]
    together = fingerprint_texts(pa.array(texts))
    assert together == [fingerprint_texts(pa.array([t], pa.string()))[0] for t in texts]
