"""Rearranged texts: cuts against a plain reading of the definition, and exact restoration."""

import hashlib
import re

from pyspark.sql import functions as F

from postpulse.llm.fill_in_middle import corpus_middles, fill_in_middle, original

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text = text or ""
    ends = [0] + [m.end() for m in UNIT.finditer(text)]
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    n = len(ends) - 1
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:ends[a]], text[ends[a]:ends[b]], text[ends[b]:]
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), "<S>" + suffix + "<P>" + prefix + "<M>" + middle
    return n, "psm", len(prefix), len(middle), "<P>" + prefix + "<S>" + suffix + "<M>" + middle


def test_matches_plain_version_on_odd_texts(frame):
    texts = [None, "", " ", "a", " a ", "é ü x y\n\n", "\t\x0b\x0c\r\n", "has <S> inside", "<P", "a<\nS> <M b>", "x" * 5000,
             "\n" * 3000, "wörd 語 " * 40_000, "one two  three\n" * 37, "𝄞 𝄞𝄞 "]
    rows = [(i, t) for i, t in enumerate(texts * 12)] + [(3, "a"), (3, "a")]
    docs = frame(rows).withColumn("form", F.lit(1)).withColumn("n", F.lit("x"))
    got = fill_in_middle(docs).withColumn("back", original()).collect()
    assert len(got) == len(rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    key = lambda r: (r[0], r[1] or "")
    for row, (doc_id, text) in zip(sorted(got, key=lambda r: (r.doc_id, r.back)), sorted(rows, key=key), strict=True):
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.text) == plain_version(doc_id, text), (doc_id, text[:50])
        assert row.back == (text or "")
    assert fill_in_middle(frame([])).count() == 0


def test_corpus_digests(spark, corpus, sf_small):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    texts = {r.doc_id: r.text for r in corpus.collect()}
    rows = corpus_middles(spark, sf_small).collect()
    assert len(rows) == corpus.count()
    for r in rows:
        n, form, prefix, middle, text = plain_version(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, sha(text), sha(texts[r.doc_id] or ""))
