"""Line labels and document verdicts: counts, best paths and held-out accuracy."""

import re

import numpy as np
from pyspark.sql import functions as F

from postpulse.llm.line_quality import LEAST_CONTENT, Model, best_labels, corpus_quality, fit, line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = text.split("\n")
    dup = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = {}
    for w in windows:
        times[w] = times.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed


def test_corpus_counts_and_held_out_verdicts(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in corpus_quality(spark, sf_mid).collect():
        assert tuple(r)[1:7] == plain_counts(texts[r.doc_id]), r.doc_id
        assert r.kept == (not r.base_failed and r.content_share >= LEAST_CONTENT)
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, labels.filter(~held_out))
    rows = line_quality(docs, model).join(labels.filter(held_out), "doc_id").filter("n_words >= 10").collect()
    right = [(r.content_share >= LEAST_CONTENT) == (r.quality == 1) for r in rows]
    assert len(rows) > 50 and sum(right) / len(right) > 0.95


def test_labels_are_the_best_path():
    rng = np.random.default_rng(5)
    lengths, transitions = [3, 0, 5, 1, 4], rng.normal(size=(2, 2))
    per_text = np.concatenate([[0], np.cumsum(lengths)])
    scores = rng.normal(size=(per_text[-1], 2))
    found = best_labels(scores, per_text, transitions)
    for a, b in zip(per_text[:-1], per_text[1:]):
        worth = lambda p: sum(scores[a + t, y] for t, y in enumerate(p)) + sum(transitions[x, y] for x, y in zip(p, p[1:]))
        assert tuple(found[a:b]) == max(np.ndindex(*[2] * (b - a)), key=worth)


def test_odd_texts(spark, frame, corpus, sf_small):
    model = fit(corpus, spark.read.parquet(f"{sf_small}/labels.parquet"))
    good = "This is a plain line of words that people write, and it goes on."
    junk = "###&&& $$$%%% ***||| <<<>>> &&&### %%%$$$ ***### |||<<<"
    texts = [None, "", "\n\n", " \t\n a", "a\na\n a\na", good, "\n".join([good, junk, "And here is one more line of it, with some other words."]),
             "\n".join([junk, junk + "*", "and five words of text"]), "w " * 50_000, "é\n" * 3000, "one two three four five six seven eight nine ten\r\n\n"]
    docs = frame([(i, t) for i, t in enumerate(texts)] + [(5, good)]).withColumn("kept", F.lit(3))
    rows = line_quality(docs, model).orderBy("doc_id").collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_counts(r.text), r.doc_id
    by_id = {r.doc_id: r for r in rows}
    assert by_id[5].kept and by_id[6].kept and by_id[6].boilerplate_lines == [1]
    assert not by_id[7].kept and by_id[7].boilerplate_lines[:2] == [0, 1]
    untrained = fit(frame([]), spark.read.parquet(f"{sf_small}/labels.parquet"))
    assert isinstance(untrained, Model) and line_quality(docs, untrained).filter("size(boilerplate_lines) > 0").count() == 0
    assert line_quality(frame([]), model).count() == 0
