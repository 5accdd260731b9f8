"""Language-model scores of documents by deleted interpolation of n-gram estimates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import kernels as kn
from postpulse.llm.languages import held_out
from postpulse.llm.storage import stored

ADDED = 0.1         # added to every count of a word
COMMON = 1 << 16    # most frequent words, whose counts every task has at hand; all others are joined
OWN_CLASS = 511     # most frequent words, each a class of its own; class 0 is the end of a text
ENDINGS = 512       # classes of the other words, by their last two bytes
CLASSES = 1 + OWN_CLASS + ENDINGS
ROUNDS = 30
CHUNK = 1 << 24     # bytes of text that ask together for the counts of their words and word pairs
LEVELS = 64         # buckets of contexts by the logarithm of their frequency
BLOCK = 1 << 17     # tokens whose estimates are worked out at a time, to bound working memory
RATIOS = 1024       # steps of an eighth of a doubling, by which word pair and class estimates are compared
END = np.uint64(0xA24BAED4963EE407)      # stands for the end of a text among word hashes
CONTEXT = np.uint64(0x5851F42D4C957F2D)  # tells the count of a word as a context from that of the word


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each lower-cased word, class by its ending, words before each text and the total)."""
    data, bounds = kn.text_bytes(texts)
    data = kn.LOWER[data]
    starts, per_text = kn.word_spans(data, bounds)
    hashes = kn.word_hashes(data, starts)
    last = np.flatnonzero(~kn.SPACE[data] & np.append(kn.SPACE[data[1:]], True)[:len(data)]) if len(data) else starts
    if len(last) != len(starts):  # a text that starts right behind the last word of another
        ends = np.zeros(len(data), bool)
        ends[last] = True
        ends[starts[1:] - 1] |= ~kn.SPACE[data[starts[1:] - 1]]
        last = np.flatnonzero(ends)
    before = np.where(last > starts, data[np.maximum(last - 1, 0)], 0) if len(data) else last
    ending = (data[last].astype(np.int64) * 31 + before.astype(np.int64) * 257) % ENDINGS if len(data) else last
    return hashes, 1 + OWN_CLASS + ending, per_text


def word_counts(docs: DataFrame) -> DataFrame:
    """word, class, n: how often each word occurs in ``docs`` (text), added up within tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_words(part.column("text")) for part in kn.slices(batch)]
            if parts:
                words, first, n = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
                classes = np.concatenate([p[1] for p in parts])[first]
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(classes.astype(np.int32)), pa.array(n)], ["word", "class", "n"])

    counts = docs.select("text").mapInArrow(run, "word long, class int, n long")
    return counts.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


class Vocabulary:
    """The COMMON most frequent words with their counts, sorted by hash, and their classes."""

    def __init__(self, rows: list) -> None:
        rank = {r.word: k for k, r in enumerate(rows)}
        rows = sorted(rows, key=lambda r: r.word)
        self.words = np.array([r.word for r in rows] or [0], np.int64)
        self.counts = np.array([r.n for r in rows] or [0], np.int64)
        self.classes = np.array([1 + rank[r.word] if rank[r.word] < OWN_CLASS else r["class"] for r in rows] or [CLASSES - 1], np.int64)

    def look_up(self, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, or -1 for a word that isn't common; class)."""
        hashes = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.counts[at], -1), np.where(known, self.classes[at], classes)


def with_ends(classes: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (class, next class) as one number each, from the start to the end of every text; the pairs before each text."""
    ids = np.insert(np.concatenate([[0], classes]), 1 + per_text[1:], 0)
    return ids[:-1] * CLASSES + ids[1:], per_text + np.arange(len(per_text))


def class_pairs(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Counts (deleted part or not, class, next class) over ``docs`` (text, deleted); its size is fixed."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * CLASSES ** 2, np.int64)
        for batch in batches:
            for part in kn.slices(batch):
                hashes, classes, per_text = text_words(part.column("text"))
                pairs, bounds = with_ends(shared.value.look_up(hashes, classes)[1], per_text)
                deleted = np.repeat(part.column("deleted").to_numpy(zero_copy_only=False), np.diff(bounds))
                found, n = np.unique(pairs + deleted * CLASSES ** 2, return_counts=True)
                total[found] += n
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    rows = docs.select("text", "deleted").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(2 * CLASSES ** 2)
    total[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return total.reshape(2, CLASSES, CLASSES)


def interpolate(counts: np.ndarray, deleted: np.ndarray) -> np.ndarray:
    """Probabilities (class, next class) that mix pair, single and uniform estimates from ``counts``.

    Contexts are put into buckets by the logarithm of their frequency. Each
    bucket has its own weights, fitted to the deleted counts by
    expectation-maximisation.
    """
    seen = counts.sum(axis=1)
    uniform = np.full(counts.shape, 1 / len(counts))
    single = counts.sum(axis=0) / seen.sum() + 0 * uniform if seen.any() else uniform
    estimates = np.stack([np.where(seen[:, None] > 0, counts / np.maximum(seen, 1)[:, None], single), single, uniform])
    bucket = np.log2(seen + 1).astype(int)
    weights = np.full((bucket.max() + 1, 3), 1 / 3)
    for _ in range(ROUNDS):
        mixed = np.einsum("ka,kab->ab", weights[bucket].T, estimates)
        share = weights[bucket] * np.einsum("kab,ab->ak", estimates, deleted / mixed)
        for k in range(3):
            weights[:, k] = np.bincount(bucket, share[:, k], len(weights)) + 1e-3
        weights /= weights.sum(axis=1, keepdims=True)
    return np.einsum("ka,kab->ab", weights[bucket].T, estimates)


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as their differences, highest bytes together, which a shuffle compresses well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct values, where each value is among them), with smaller numbers than ``np.unique`` gives."""
    order = np.argsort(values)
    values = values[order]
    new = np.append(True, values[1:] != values[:-1])
    at = np.empty(len(values), np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[new], at


class Chunk:
    """The tokens of many texts, and the keys of all counts that their scores need.

    ``keys`` are those of the distinct word pairs, then of the distinct tokens as
    contexts, then of the same tokens themselves; ``parts`` tells where the last two begin.
    """

    def __init__(self, table: pa.Table, shards: int) -> None:
        found = (text_words(part.column("text")) for batch in table.combine_chunks().to_batches() for part in kn.slices(batch))
        hashes, classes, per_text = zip(*((h, c.astype(np.int16), np.diff(p)) for h, c, p in found), strict=True)
        self.hashes, self.classes = np.concatenate(hashes), np.concatenate(classes)
        del hashes, classes
        self.per_text = np.append(0, np.cumsum(np.concatenate(per_text)))
        self.bounds = self.per_text + np.arange(len(self.per_text))
        tokens = np.insert(np.append(END, self.hashes), 1 + self.per_text[1:], END)
        pairs, self.of_pair = numbered(kn.shingle_hashes(tokens, 2))
        words, self.of_token = numbered(tokens)
        del tokens
        self.parts = [len(pairs), len(pairs) + len(words)]
        self.keys = np.concatenate([pairs, kn.mix(words + CONTEXT), words])
        self.order = np.argsort(self.keys, kind="stable").astype(np.int32)
        self.cuts = np.append(np.searchsorted(self.keys[self.order], np.arange(shards, dtype=np.uint64) * np.uint64(2 ** 64 // shards - 1)), len(self.keys))

    def requests(self, chunk: int, learn: np.ndarray, kept: np.ndarray) -> pa.Table:
        """chunk, shard, keys, n: the chunk's own counts, from texts marked ``kept`` for pairs and contexts and ``learn`` for words."""
        learn, kept = (np.repeat(mark, np.diff(self.bounds)) for mark in (learn, kept))
        words = self.parts[1] - self.parts[0]
        n = np.concatenate([np.bincount(self.of_pair, kept), np.bincount(self.of_token[:-1], kept, words), np.bincount(self.of_token[1:], learn, words)])
        keys, shards = self.keys[self.order], len(self.cuts) - 1
        return pa.table({"chunk": np.full(shards, chunk), "shard": np.arange(shards), "keys": [packed(keys[a:b]) for a, b in zip(self.cuts[:-1], self.cuts[1:], strict=True)],
                         "n": pa.ListArray.from_arrays(self.cuts.astype(np.int32), n[self.order].astype(np.int64))})

    def counted(self, totals: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Runs of texts with their word hashes, classes and words before each text, and for each token the counts
        of its pair, its context and itself, from the answers to ``requests``."""
        n = np.empty(len(self.keys))
        n[self.order] = totals.sort_by("shard").column("n").combine_chunks().flatten().to_numpy()
        pairs, contexts, words = np.split(n, self.parts)
        cuts = np.flatnonzero(np.diff(self.bounds[:-1] // BLOCK, prepend=-1))
        for first, last in zip(cuts, [*cuts[1:], len(self.per_text) - 1], strict=True):
            a, b = self.per_text[[first, last]]
            start, end = self.bounds[[first, last]]
            yield (self.hashes[a:b], self.classes[a:b], self.per_text[first:last + 1] - a,
                   pairs[self.of_pair[start:end]], contexts[self.of_token[start:end]], words[self.of_token[start + 1:end + 1]])


def add_up_requests(requests: pa.Table) -> pa.Table:
    """The same rows with the sums over all chunks instead of each chunk's own counts."""
    own = requests.column("n").combine_chunks()
    _, at = np.unique(np.concatenate([unpacked(keys.as_py()) for keys in requests.column("keys")]), return_inverse=True)
    n = np.bincount(at, own.flatten().to_numpy())[at].astype(np.int64) if len(at) else np.empty(0, np.int64)
    lengths = np.append(0, np.cumsum(own.value_lengths().to_numpy())).astype(np.int32)
    return pa.table({"chunk": requests.column("chunk"), "shard": requests.column("shard"), "n": pa.ListArray.from_arrays(lengths, n)})


def pair_counts(docs: DataFrame, shards: int) -> DataFrame:
    """chunk, shard, n: how often the words and word pairs of each chunk of ``docs`` occur in all texts to learn from.

    A chunk asks once for each of its distinct words and pairs, so a frequent
    one costs no more than a rare one, and the answer is in the order of the question.
    """

    def ask(table: pa.Table) -> pa.Table:
        learn, deleted = (table.column(name).to_numpy() for name in ("learn", "deleted"))
        return Chunk(table, shards).requests(table.column("chunk")[0].as_py(), learn, learn & ~deleted)

    requests = docs.groupBy("chunk").applyInArrow(ask, "chunk long, shard long, keys binary, n array<long>")
    return requests.groupBy("shard").applyInArrow(add_up_requests, "chunk long, shard long, n array<long>")


def level(contexts: np.ndarray) -> np.ndarray:
    return np.log2(contexts + 1).astype(int)


def pair_weights(ratios: np.ndarray) -> np.ndarray:
    """The weight of the word pair estimate for each level of context frequency, by expectation-maximisation.

    ``ratios`` counts deleted tokens by level and by how many times likelier
    the pair estimate makes them than the class estimate; column 0 is for never.
    """
    times = np.append(0, 2.0 ** ((np.arange(1, RATIOS) - RATIOS // 2) / 8))
    weights = np.full(LEVELS, 0.5)
    for _ in range(ROUNDS):
        share = weights[:, None] * times / (weights[:, None] * times + 1 - weights[:, None])
        weights = ((ratios * share).sum(axis=1) + 1e-3) / (ratios.sum(axis=1) + 1)
    return weights


def score(docs: DataFrame, learn: str, deleted: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score, score for every row of ``docs``.

    The boolean column ``learn`` marks the documents to learn from; those among
    them with ``deleted`` are kept back for fitting the mixture weights (their
    words count all the same). Tokens are lower-cased words and an end for each
    text; a null text has the end only. base_score is the log10 probability
    from single words with 0.1 added to every count. score is that of the full
    model, which mixes two estimates of a word behind the one before it: how
    often the two words occur together, and how often their classes do, times the
    word's share of its class. Frequent words are classes of their own, others
    share one by ending. The weights depend on how frequent the word before is.
    Rows that repeat an id are scored each for itself.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(learn).alias("learn"), (F.col(learn) & F.col(deleted)).alias("deleted"))
    training = docs.filter("learn")
    counts = stored(word_counts(training), "word-counts")
    vocabulary = Vocabulary(counts.orderBy(F.desc("n"), "word").limit(COMMON).collect())
    ends = training.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    tokens, distinct = total.n + ends, total.words + (ends > 0)

    pairs = class_pairs(training, vocabulary)
    moves = np.log10(interpolate(*pairs)).astype(np.float32).ravel()
    # What all words of a class that is no single word add up to.
    sizes = np.zeros((2, CLASSES))
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[:, r["class"]] = r.n, r.words
    own = (vocabulary.classes > 0) & (vocabulary.classes <= OWN_CLASS)
    for r in counts.filter(F.col("word").isin(vocabulary.words[own].tolist())).collect():
        sizes[:, r["class"]] -= r.n, 1
    class_total = np.log10(sizes[0] + ADDED * (sizes[1] + 1))
    class_total[:1 + OWN_CLASS] = 0
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, moves, class_total))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // CHUNK
    # Deleted texts have chunks of their own, so that fitting the weights reads no others.
    number = F.pmod(F.xxhash64("doc_id"), F.lit(chunks)) * 2 + F.col("deleted").cast("long")
    docs = docs.withColumn("chunk", number)
    totals = stored(pair_counts(docs, chunks), "pair-counts")

    def estimates(table: pa.Table, totals: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Runs of texts: tokens before each text, and for each token its count, level of its context, pair estimate, log10 of the class estimate."""
        vocabulary, moves, class_total = shared.value
        for hashes, classes, per_text, pairs, contexts, n in Chunk(table, chunks).counted(totals):
            path, bounds = with_ends(vocabulary.look_up(hashes, classes)[1], per_text)
            classes = path % CLASSES
            by_class = moves[path] + np.where(classes > OWN_CLASS, np.log10(n + ADDED), 0) - class_total[classes]
            yield bounds, n, level(contexts), pairs / np.maximum(contexts, 1), by_class

    def compare(table: pa.Table, totals: pa.Table) -> pa.Table:
        cells = np.zeros(LEVELS * RATIOS, np.int64)
        for _, _, levels, pairs, by_class in estimates(table, totals) if table.num_rows else ():
            ratio = np.log2(np.maximum(pairs, 1e-300)) - by_class * np.log2(10)
            step = np.where(pairs > 0, np.clip(np.rint(ratio * 8) + RATIOS // 2, 1, RATIOS - 1), 0).astype(np.int64)
            cells += np.bincount(levels * RATIOS + step, minlength=len(cells))
        found = np.flatnonzero(cells)
        return pa.table({"cell": found, "n": cells[found]})

    ratios = np.zeros(LEVELS * RATIOS)
    compared = docs.filter("deleted").groupBy("chunk").cogroup(totals.filter("chunk % 2 = 1").groupBy("chunk")).applyInArrow(compare, "cell long, n long")
    for r in compared.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        ratios[r.cell] = r.n
    weights = pair_weights(ratios.reshape(LEVELS, RATIOS))
    spread = float(np.log10(tokens + ADDED * (distinct + 1)))

    def run(table: pa.Table, totals: pa.Table) -> pa.Table:
        rows = []
        for bounds, n, levels, pairs, by_class in estimates(table, totals):
            weight = np.where(levels > 0, weights[levels], 0)
            values = (n > 0).astype(np.int64), np.log10(n + ADDED) - spread, np.log10(weight * pairs + (1 - weight) * 10.0 ** by_class)
            rows.append([np.diff(bounds), *(np.add.reduceat(v, bounds[:-1]) for v in values)])
        n_tokens, n_known, base, full = map(np.concatenate, zip(*rows, strict=True))
        return pa.table({"doc_id": table.column("doc_id"), "n_tokens": n_tokens, "n_known": n_known,
                         "train_tokens": np.full(table.num_rows, tokens), "base_score": base, "score": full})

    return docs.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def corpus_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the ``documents`` table; a tenth of it is never learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", held_out("doc_id", 10).alias("held_out"))
    docs = docs.withColumns({"learn": ~F.col("held_out"), "deleted": F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 1})
    return score(docs, "learn", "deleted").withColumn("held_out", held_out("doc_id", 10))
