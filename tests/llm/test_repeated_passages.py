"""Repeated passages against a look at every window of 100 bytes."""

import hashlib
import random

from postpulse.llm.repeated_passages import corpus_repeats, repeated_passages


def brute_force(texts):
    seen, out = set(), {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 99):
            window = hashlib.md5(raw[p:p + 100]).digest()
            if window in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(window)
        out[i] = (len(raw), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest())
    return out


def test_corpus_matches_every_window(spark, corpus, sf_small):
    texts = dict(map(tuple, corpus.select("doc_id", "text").collect()))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in corpus_repeats(spark, sf_small).collect()}
    assert got == brute_force(texts)


def test_edits_overlaps_and_odd_rows(frame):
    rng = random.Random(8)
    base = "".join(rng.choices("abcde é", k=900))
    texts = {i: base[:k] + "#" + base[k + i % 3:] for i, k in enumerate(rng.sample(range(900), 40))}
    texts |= {50: None, 51: "", 52: base[200:299], 53: base[200:300], 54: "ab" * 300, 55: "ab" * 300, 56: "x" * 99, 57: "x" * 130, 58: base * 3, 59: "\n" * 70_000}
    want = {i: (n, spans, sha) for i, (_, n, spans, sha) in brute_force(texts).items() if n}
    got = repeated_passages(frame(texts.items())).collect()
    assert {r.doc_id: (sum(s.end - s.start for s in r.spans), len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in got} == want
    assert repeated_passages(frame([])).count() == 0
