"""Language of documents from word labels of a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm import kernels as kn

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 250       # training documents of each language at most
SAMPLE_CHARACTERS = 1 << 16  # longer texts are labelled, but not trained on
CHAIN_WORDS = 256            # a text is labelled in chains of this many words
PIECE_WORDS = 24             # two pieces of random documents form one training chain
ROUNDS = 25
RATE = 0.5
NGRAMS, AFFIXES, LEXICON = 1 << 16, 1 << 15, 1 << 17  # rows of weights; features are hashed to them


class Model(NamedTuple):
    languages: list[str]
    ngrams: np.ndarray       # weights of letter trigrams, by language
    affixes: np.ndarray      # of the first and the last three bytes of a word
    lexicon: np.ndarray      # of whole words
    transitions: np.ndarray  # from the previous word's language


class Words(NamedTuple):
    starts: np.ndarray     # where words start in the bytes of their features
    ngrams: np.ndarray     # rows of Model.ngrams, one for each byte
    affixes: np.ndarray    # rows of Model.affixes, two for each word
    lexicon: np.ndarray    # a row of Model.lexicon for each word
    letters: np.ndarray    # whether the word has a letter
    per_text: np.ndarray   # words before each text, and the total


def hashed(*columns: np.ndarray, size: int) -> np.ndarray:
    code = columns[0].astype(np.uint32)
    for c in columns[1:]:
        code = code * np.uint32(0x9E3779B1) + c + np.uint32(1)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return (code ^ (code >> np.uint32(13))) & np.uint32(size - 1)


def word_features(texts: pa.Array) -> Words:
    data, bounds = kn.text_bytes(texts)
    data = kn.LOWER[data]
    starts, per_text = kn.word_spans(data, bounds)
    if not len(starts):
        none = np.empty(0, np.int64)
        return Words(none, none, none.reshape(0, 2), none, none.astype(bool), per_text)
    before, after = np.roll(data, 1), np.roll(data, -1)
    inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    before[0] = after[-1] = before[inner] = after[inner - 1] = 32
    ngrams = hashed(before, data, after, size=NGRAMS)
    ngrams[kn.SPACE[data]] = 0  # this row stays zero
    last = np.append(starts[1:], len(data)) - 1
    while (gap := kn.SPACE[data[last]]).any():
        last[gap] -= 1
    affixes = np.stack([hashed(data[starts], after[starts], data[np.minimum(starts + 2, last)], size=AFFIXES),
                        hashed(data[last], before[last], data[np.maximum(last - 2, starts)], np.ones(len(last), np.uint8), size=AFFIXES)], axis=1)
    lexicon = (kn.word_hashes(data, starts) & np.uint64(LEXICON - 1)).astype(np.int64)
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    return Words(starts, ngrams, affixes, lexicon, np.logical_or.reduceat(letter, starts), per_text)


def emissions(model: Model, words: Words) -> np.ndarray:
    """A score for each word and language from the word alone."""
    if not len(words.starts):
        return np.empty((0, len(model.languages)), np.float32)
    return np.add.reduceat(model.ngrams[words.ngrams], words.starts) + model.affixes[words.affixes].sum(axis=1) + model.lexicon[words.lexicon]


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chains (step, chain, language): each word's label probabilities; expected transition counts."""
    step = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, len(local)):
        x = ahead[t - 1] @ step * local[t]
        ahead[t] = x / x.sum(axis=1, keepdims=True)
    pairs = np.zeros_like(step)
    for t in range(len(local) - 2, -1, -1):
        x = local[t + 1] * back[t + 1]
        both = ahead[t][:, :, None] * step * x[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        x = x @ step.T
        back[t] = x / x.sum(axis=1, keepdims=True)
    labels = ahead * back
    return labels / labels.sum(axis=2, keepdims=True), pairs


def train(texts: list[str], languages: list[str]) -> Model:
    """Fit all weights by gradient ascent on the likelihood of the labels.

    Every training chain joins pieces of two random documents, so transitions
    are learned from text that changes its language. A text too short for a piece
    fills one by repeating its words.
    """
    names = sorted(set(languages))
    model = Model(names, *(np.zeros((n, len(names)), np.float32) for n in (NGRAMS, AFFIXES, LEXICON, len(names))))
    words = word_features(pa.array(texts, pa.string()))
    label = np.repeat([names.index(x) for x in languages], np.diff(words.per_text))
    place = np.arange(PIECE_WORDS)
    pieces = np.array([start + place % (end - first) for first, end in zip(words.per_text[:-1], words.per_text[1:], strict=True)
                       for start in range(first, max(end - PIECE_WORDS, first) + 1, PIECE_WORDS) if end > first], np.int64)
    if len(pieces) < 2 or len(names) < 2:
        return model
    pieces = np.random.Generator(np.random.PCG64(3)).permutation(pieces)[:len(pieces) // 2 * 2]
    chains = pieces.reshape(-1, 2 * PIECE_WORDS).T  # (step, chain)
    truth = np.eye(len(names), dtype=np.float32)[label]
    seen = np.einsum("tni,tnj->ij", truth[chains[:-1]], truth[chains[1:]])
    byte_word = np.repeat(np.arange(len(words.starts)), np.diff(words.starts, append=len(words.ngrams)))
    ngrams = words.ngrams[words.starts[0]:]
    add_up = lambda at, errors, size: np.stack([np.bincount(at, e, size) for e in errors.T], axis=1)
    squares = [np.full_like(w, 1e-3) for w in model[1:]]
    for _ in range(ROUNDS):
        labels, pairs = forward_backward(emissions(model, words)[chains], model.transitions)
        error = add_up(chains.ravel(), (truth[chains] - labels).reshape(-1, len(names)), len(truth))
        steps = [add_up(ngrams, error[byte_word], NGRAMS), add_up(words.affixes.ravel(), np.repeat(error, 2, axis=0), AFFIXES),
                 add_up(words.lexicon, error, LEXICON), seen - pairs]
        steps[0][0] = 0
        for weights, square, gradient in zip(model[1:], squares, steps, strict=True):
            gradient = gradient / len(chains.T)
            square += gradient ** 2
            weights += (RATE * gradient / np.sqrt(square)).astype(np.float32)
    return model


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id") -> Model:
    """A model from at most SAMPLE_DOCUMENTS rows for each language, chosen by a hash of their id."""
    usable = docs.filter(F.col(lang).isNotNull() & (F.length(text) <= SAMPLE_CHARACTERS))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang")).withColumn("n", F.row_number().over(order))
              .filter(F.col("n") <= SAMPLE_DOCUMENTS).select("doc_id").distinct().collect())
    rows = usable.filter(F.col(doc_id).isin([r.doc_id for r in chosen])).select(text, lang).collect() if chosen else []
    rows.sort()
    return train([r[0] for r in rows], [r[1] for r in rows])


def word_labels(model: Model, words: Words) -> np.ndarray:
    """The probability of each language for each word, given the words around it."""
    counts = np.diff(words.per_text)
    chains = np.repeat(np.cumsum(-(-counts // CHAIN_WORDS)) - -(-counts // CHAIN_WORDS), counts)  # first chain of the word's text
    place = np.arange(len(words.starts)) - np.repeat(words.per_text[:-1], counts)
    chain, step = chains + place // CHAIN_WORDS, place % CHAIN_WORDS
    scores = np.zeros((min(CHAIN_WORDS, int(step.max(initial=0)) + 1), int(chain.max(initial=0)) + 1, len(model.languages)), np.float32)
    scores[step, chain] = emissions(model, words)
    return forward_backward(scores, model.transitions)[0][step, chain]


def text_languages(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the row number of its language in ``model`` and the mean probability of its words for it."""
    words = word_features(texts)
    counts = np.diff(words.per_text)
    labels = word_labels(model, words) * words.letters[:, None]
    total = np.zeros((len(counts), len(model.languages)))
    text = np.repeat(np.arange(len(counts)), counts)
    for k in range(len(model.languages)):
        total[:, k] = np.bincount(text, labels[:, k], len(counts))
    return total.argmax(axis=1), total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-9)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), from the text alone.

    The words' label probabilities are averaged over the whole text. Words
    without letters don't count. A null text or one without any letter is
    ``und`` with score 0, as is everything if the model has seen no language.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.sparkSession.createDataFrame([], "lang_pred string, score double").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value.languages, pa.string())
        for batch in batches:
            for part in kn.slices(batch, text):
                best, score = text_languages(shared.value, part.column(text))
                yield pa.RecordBatch.from_arrays([*part.columns, names.take(pa.array(best)), pa.array(score)], [*part.schema.names, "lang_pred", "score"])

    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    labelled = kept.mapInArrow(run, type(schema)(kept.schema.fields + schema.fields))
    return labelled.withColumns({"score": F.when(known, F.col("score")).otherwise(0.0),
                                 "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED)})


def label_words(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with word_langs: the language of every word, for texts that switch between languages.

    A word without letters is ``und``, as is every word if the model has seen no
    language. A null text or one without words has an empty list.
    """
    kept = docs.drop("word_langs")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shared.value.languages, UNDETERMINED], pa.string())
        for batch in batches:
            for part in kn.slices(batch, text):
                words = word_features(part.column(text))
                best = word_labels(shared.value, words).argmax(axis=1) if shared.value.languages else 0
                labels = names.take(pa.array(np.where(words.letters, best, len(names) - 1)))
                lists = pa.ListArray.from_arrays(pa.array(words.per_text, pa.int32()), labels)
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "word_langs"])

    added = T.StructField("word_langs", T.ArrayType(T.StringType()))
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, added]))


def held_out(doc_id: str | Column, parts: int) -> Column:
    """True for one document in ``parts``, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages of the ``documents`` table; a fifth of it is never learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("held_out", held_out("doc_id", 5))
    model = fit(docs.filter(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")
