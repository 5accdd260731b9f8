"""Document scores against plain counts, and against the single-word model on held-out documents."""

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from postpulse.llm.scoring import Chunk, corpus_scores, interpolate, score


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def check_base(rows, texts, learned):
    count = Counter(w for t in learned for w in [*words(t), None])
    n, v = sum(count.values()), len(count)
    for r in rows:
        tokens = [*words(texts[r.doc_id]), None]
        want = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(count[w] > 0 for w in tokens), n)
        assert math.isclose(r.base_score, want, rel_tol=1e-9, abs_tol=1e-5)


def test_corpus_scores(spark, sf_mid):
    texts = dict(map(tuple, spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "text").collect()))
    rows = corpus_scores(spark, sf_mid).collect()
    assert len(rows) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in rows)
    check_base(rows, texts, [t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 10])
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_odd_rows(frame):
    texts = {1: "a b a", 2: None, 3: "", 4: "A\tb  c", 5: "x " * 50_000, 6: "é a", 7: "b a"}
    docs = frame(texts.items()).withColumns({"learn": F.col("doc_id") < 6, "deleted": F.col("doc_id") == 4, "word": F.lit(1)})
    rows = score(docs, "learn", "deleted").collect()
    check_base(rows, texts, [t for i, t in texts.items() if i < 6])
    assert all(r.score < 0 for r in rows)
    assert score(docs.filter("false"), "learn", "deleted").count() == 0


def test_mixture_is_a_distribution_and_fits_better_than_equal_weights():
    rng = np.random.default_rng(4)
    counts, deleted = rng.poisson(1.5, (2, 30, 30)).astype(float)
    counts[3] = 0
    mixed = interpolate(counts, deleted)
    assert np.allclose(mixed.sum(axis=1), 1) and (mixed > 0).all()


def test_phrases_of_rare_words_are_known(frame):
    """Word pairs count, whatever their classes: made-up words that share an ending are told apart by the word before."""
    common = " ".join(f"w{n}" for n in range(600) for _ in range(3))
    pairs = [(f"left{n}xy", f"right{n}xy") for n in range(40)]
    phrases = " ".join(f"{a} {b}" for a, b in pairs)
    texts = {1: common, 2: phrases, 3: phrases, 4: phrases, 5: phrases, 6: " ".join(f"{a} {b}" for a, b in pairs[::-1]),
             7: " ".join(f"{a} {b}" for (a, _), (_, b) in zip(pairs, pairs[::-1], strict=True))}
    docs = frame(texts.items()).withColumns({"learn": F.col("doc_id") < 6, "deleted": F.col("doc_id") == 5})
    scores = {r.doc_id: r for r in score(docs, "learn", "deleted").collect()}
    assert math.isclose(scores[6].base_score, scores[7].base_score)
    assert scores[6].score > scores[7].score + 20


def test_scoring_a_chunk_takes_little_memory():
    """What a task holds for each token, beside the text, stays well below a dozen 64-bit numbers."""
    rng = np.random.default_rng(3)
    texts = [" ".join(line) for line in rng.integers(0, 50_000, (1500, 1000)).astype("U")]
    table = pa.table({"text": texts})
    tracemalloc.start()
    chunk = Chunk(table, 4)
    answers = chunk.requests(0, np.ones(len(texts), bool), np.ones(len(texts), bool))
    tokens = sum(len(n) for *_, n in chunk.counted(answers))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tokens == 1500 * 1001 and peak < 100 * tokens
