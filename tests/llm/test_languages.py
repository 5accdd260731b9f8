"""Language labels: held-out accuracy, code-switched text, odd rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from postpulse.llm.languages import corpus_languages, fit, forward_backward, identify, label_words, text_languages


def test_held_out_accuracy(spark, sf_mid):
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    rows = corpus_languages(spark, sf_mid).join(truth, "doc_id").filter("held_out").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_chain_probabilities_match_enumeration():
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(4, 1, 3)), rng.normal(size=(3, 3))
    want, pairs = np.zeros((4, 3)), np.zeros((3, 3))
    total = 0
    for path in np.ndindex(3, 3, 3, 3):
        p = np.exp(sum(scores[t, 0, y] for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        total += p
        for t, y in enumerate(path):
            want[t, y] += p
        for a, b in zip(path, path[1:]):
            pairs[a, b] += p
    labels, found = forward_backward(scores, transitions)
    assert np.allclose(labels[:, 0], want / total) and np.allclose(found, pairs / total)


def test_short_texts_and_switched_languages(spark, frame):
    """Invented texts of eight words in two languages; the model has seen nothing longer."""
    words = {"en": "the river house with green and window of morning they think nothing should".split(),
             "de": "der Fluss Haus mit und Fenster von Morgen sie denken nichts sollte zwischen".split()}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[lang], k=8)), lang) for i, lang in enumerate(["en", "de"] * 100)]
    model = fit(frame(rows[:150]))
    assert all(r.lang_pred == r.lang and r.score > 0.8 for r in identify(frame(rows[150:]), model).collect())
    switched = [(1, "they think the house 12 der Fluss mit Fenster green morning window and"), (2, None), (3, " ")]
    got = {r.doc_id: r.word_langs for r in label_words(frame(switched), model).collect()}
    assert got == {1: ["en"] * 4 + ["und"] + ["de"] * 4 + ["en"] * 4, 2: [], 3: []}
    assert label_words(frame([(1, "a 1")]), fit(frame([]))).first().word_langs == ["und", "und"]


def test_odd_rows_and_repeatable_texts(corpus, frame):
    model = fit(corpus)
    docs = frame([(1, None), (2, ""), (3, "12 ### !"), (4, "the of and that with " * 20_000), (4, "é"), (5, " \n ")]).withColumn("score", F.lit("x"))
    rows = identify(docs, model).collect()
    assert len(rows) == 6
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1, 2, 3, 5}
    assert [r.lang_pred for r in rows if r.text and len(r.text) > 9999] == ["en"]
    # A text's result doesn't depend on its neighbours.
    alone = text_languages(model, pa.array(["der die und"]))
    assert np.allclose([x[1] for x in text_languages(model, pa.array(["the", "der die und", "la"]))], [x[0] for x in alone], atol=1e-6)
    assert identify(frame([]), model).count() == 0
    assert {r.lang_pred for r in identify(docs, fit(frame([]))).collect()} == {"und"}
