"""Content or boilerplate: every line is labelled in its context, and texts without enough content go."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import kernels as kn
from postpulse.llm.languages import forward_backward

CONTENT, BOILERPLATE = 0, 1
LEAST_CONTENT = 0.5          # share of a text's word characters in content lines
SAMPLE_DOCUMENTS = 2000      # training documents of each quality at most
SAMPLE_CHARACTERS = 1 << 16  # longer texts are judged, but not trained on
CHAIN_LINES = 16             # lines of one training chain, across documents
ROUNDS, RATE = 60, 0.3
LEVELS = 16                  # steps into which each measure of a line is cut
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER, DIGIT = ((np.arange(256) >= a) & (np.arange(256) <= b) for a, b in ((65, 90), (48, 57)))
MARK = np.isin(np.arange(256), list(b"!?.,;:()[]{}=_/\\@^~+-\"'`"))
CLOSING = np.isin(np.arange(256), list(b".!?:\"')"))
WINDOW = 5                   # words of a repeated passage
LEAST_WORDS, REPEATED_PERCENT = 10, 20
RESULT = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    boilerplate_lines array<int>, content_share double, kept boolean"""


class Model(NamedTuple):
    weights: np.ndarray      # by measure and level, for each label
    transitions: np.ndarray  # from the previous line's label


class Lines(NamedTuple):
    """Lines with a word in them, of many texts."""
    number: np.ndarray    # place in the text, from 0
    features: np.ndarray  # a row of Model.weights for each measure
    size: np.ndarray      # characters of words
    repeats: np.ndarray   # whether the text has had the same line before
    per_text: np.ndarray  # lines before each text, and the total


def counter(mask: np.ndarray):
    """Counts marked bytes between two places."""
    total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return lambda starts, ends: total[ends] - total[starts]


def repeated_lines(text: bytes) -> list[bool]:
    seen, found = set(), []
    for line in text.split(b"\n"):
        found.append(line in seen)
        seen.add(line)
    return found


def text_lines(data: np.ndarray, bounds: np.ndarray) -> Lines:
    starts, ends, text = kn.line_spans(data, bounds)
    number = np.arange(len(starts)) - np.searchsorted(text, text)
    repeats = np.array([r for a, b in zip(bounds[:-1], bounds[1:], strict=True) for r in repeated_lines(data[a:b].tobytes())], bool)

    spaces = kn.SPACE[data]
    firsts, _ = kn.word_spans(data, bounds)
    first = np.zeros(len(data), bool)
    first[firsts] = True
    words, size = counter(first)(starts, ends), counter(~spaces & ((data & 0xC0) != 0x80))(starts, ends)
    some = words > 0
    starts, ends, words, size = starts[some], ends[some], words[some], size[some]
    share = lambda table: np.ceil(counter(table[data])(starts, ends) * (LEVELS - 1) / size).astype(np.int64)
    # The last byte of a line's last word.
    last = np.flatnonzero(~spaces)
    last = last[np.searchsorted(last, ends) - 1]
    measures = [np.log2(words).astype(np.int64), share(SYMBOLS), share(UPPER), share(DIGIT), share(MARK), size // words,
                CLOSING[data[last]], repeats[some], np.zeros(len(words), np.int64)]
    levels = np.stack([np.minimum(m, LEVELS - 1) + k * LEVELS for k, m in enumerate(measures)], axis=1)
    return Lines(number[some], levels, size, repeats[some], np.searchsorted(text[some], np.arange(len(bounds))))


MEASURES = 9


def train(texts: list[str], good: list[bool]) -> Model:
    """Fit weights by gradient ascent on the likelihood of the lines' labels.

    Lines of good documents are content, those of bad ones boilerplate. Chains
    run on from one document to the next, so that every line takes part and
    changes of label are learned too.
    """
    model = Model(np.zeros((MEASURES * LEVELS, 2)), np.zeros((2, 2)))
    if len(set(good)) < 2:
        return model
    lines = text_lines(*kn.text_bytes(pa.array(texts, pa.string())))
    label = np.repeat([CONTENT if g else BOILERPLATE for g in good], np.diff(lines.per_text))
    if not len(label):
        return model
    chains = np.resize(np.arange(len(label)), (-(-len(label) // CHAIN_LINES), CHAIN_LINES)).T
    truth, features = np.eye(2)[label][chains], lines.features[chains]
    seen = np.einsum("tni,tnj->ij", truth[:-1], truth[1:])
    squares = [np.full_like(w, 1e-3) for w in model]
    for _ in range(ROUNDS):
        labels, pairs = forward_backward(model.weights[features].sum(axis=2), model.transitions)
        error = np.repeat((truth - labels).reshape(-1, 2), MEASURES, axis=0)
        gradients = np.stack([np.bincount(features.ravel(), e, MEASURES * LEVELS) for e in error.T], axis=1), seen - pairs
        for weights, square, gradient in zip(model, squares, gradients, strict=True):
            gradient = gradient / chains.shape[1]
            square += gradient ** 2
            weights += RATE * gradient / np.sqrt(square)
    return model


def best_labels(scores: np.ndarray, per_text: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The likeliest labels of each text's lines (Viterbi), for all texts in step; the first label wins ties."""
    lengths = np.diff(per_text)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = per_text[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")  # texts with more than t lines
    came_from = np.zeros(scores.shape, np.int8)
    best = scores.copy()
    for t in range(1, len(active)):
        at = first[:active[t]] + t
        ways = best[at - 1][:, :, None] + transitions
        came_from[at] = ways.argmax(axis=1)
        best[at] += ways.max(axis=1)
    labels = np.zeros(len(scores), np.int8)
    some = lengths > 0
    ends = first[some] + lengths[some] - 1
    labels[ends] = best[ends].argmax(axis=1)
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        labels[at - 1] = came_from[at, labels[at]]
    return labels


def repeated_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those in passages of WINDOW words that the text has twice or more."""
    starts, per_text = kn.word_spans(data, bounds)
    windows = kn.shingle_hashes(kn.word_hashes(data, starts), WINDOW)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(per_text))
    whole = np.flatnonzero(text[:len(windows)] == text[WINDOW - 1:]) if len(windows) else np.empty(0, np.int64)
    keys = windows[whole] ^ kn.mix(text[whole].astype(np.uint64) + np.uint64(1))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = whole[times[which] > 1]
    edges = np.zeros(len(starts) + WINDOW, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    covered = counter(np.cumsum(edges)[:len(starts)] > 0)
    return np.diff(per_text), covered(per_text[:-1], per_text[1:])


def judge(texts: pa.Array, model: Model) -> list[pa.Array]:
    """The columns of RESULT for each text."""
    data, bounds = kn.text_bytes(texts)
    span = bounds[:-1], bounds[1:]
    n_words, n_repeat = repeated_words(data, bounds)
    lines = text_lines(data, bounds)
    sizes = lambda chosen: np.bincount(np.repeat(np.arange(len(texts)), np.diff(lines.per_text)), lines.size * chosen, len(texts))
    labels = best_labels(model.weights[lines.features].sum(axis=1), lines.per_text, model.transitions)
    word_chars = sizes(True)
    content = np.divide(sizes(labels == CONTENT), word_chars, out=np.zeros(len(texts)), where=word_chars > 0)
    failed = (n_words < LEAST_WORDS) | (100 * n_repeat > REPEATED_PERCENT * n_words)
    marked = counter(labels == BOILERPLATE)
    offsets = np.append(marked(np.zeros_like(lines.per_text), lines.per_text), []).astype(np.int32)
    return [pa.array(n_words), pa.array(word_chars.astype(np.int64)), pa.array(counter(SYMBOLS[data])(*span)),
            pa.array(counter(lines.repeats)(lines.per_text[:-1], lines.per_text[1:])), pa.array(n_repeat), pa.array(failed),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(lines.number[labels == BOILERPLATE].astype(np.int32))),
            pa.array(content), pa.array(~failed & (content >= LEAST_CONTENT))]


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", quality: str = "quality") -> Model:
    """A model from at most SAMPLE_DOCUMENTS documents of each ``quality`` (1 good, 0 bad), chosen by a hash of their id."""
    graded = labels.select(F.col(doc_id).alias("id"), F.col(quality).alias("grade")).distinct()
    usable = graded.filter("id is not null and grade in (0, 1)")
    sample = [r.id for grade in (0, 1) for r in usable.filter(F.col("grade") == grade).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS).collect()]
    texts = docs.filter(F.col(doc_id).isin(sample) & (F.length(text) <= SAMPLE_CHARACTERS)).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = texts.join(usable, "id").select(F.xxhash64("id").alias("order"), "id", "text", "grade").collect() if sample else []
    rows.sort()
    return train([r.text for r in rows], [r.grade == 1 for r in rows])


def line_quality(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with counts, the numbers of boilerplate lines, the content's share and a verdict.

    Lines with a word in them form a chain that is labelled as a whole. A text is
    kept if at least half of its word characters lie in content lines, unless
    it fails the plain rules: fewer than ten words, or over a fifth of them in
    passages of five words that it has more than once.

    A null text counts as empty and isn't kept. Rows are judged one by one, so
    repeated rows get equal verdicts. An untrained model takes all lines for
    content. Columns named like a result are replaced.
    """
    schema = docs.sparkSession.createDataFrame([], RESULT).schema
    kept = docs.drop(*schema.names)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kn.slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, *judge(part.column(text), shared.value)], [*part.schema.names, *schema.names])

    return kept.mapInArrow(run, type(schema)(kept.schema.fields + schema.fields))


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts for ``documents``, with a model learned from those that ``labels`` grades."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    judged = line_quality(docs, fit(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")
