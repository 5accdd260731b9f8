"""Passages of at least 100 bytes that occur earlier in the corpus, byte for byte."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import kernels as kn
from postpulse.llm.storage import stored

LENGTH = 100      # bytes of the shortest passage
ANCHOR = 20       # bytes of an anchor: the part of a passage with the least hash
SIDE = 40         # bytes beside an anchor that tell its surroundings apart
MERGED_BYTES = 1 << 18  # bytes whose transforms are merged at once, unless one key has more
PLACE_BITS = 30   # bits for an anchor's place, so that the first of equal anchors is chosen
CODES = np.random.Generator(np.random.PCG64(23)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0xD6E8FEB86659FD93


def hash_bytes(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


@lru_cache(4)
def powers(base: int, size: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, np.uint64(base)), dtype=np.uint64)])


class Hashes:
    """Hashes of any stretch of some bytes, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(20, len(data).bit_length())
        self.undo = powers(pow(BASE, -1, 1 << 64), size)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(CODES[data] * powers(BASE, size)[:len(data)], dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return kn.mix((self.sums[end] - self.sums[start]) * self.undo[start])


def stretches(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(text, first window, windows, anchor's place, anchor hash, content hash) of each run of windows with one anchor.

    Windows of LENGTH bytes with equal bytes have their anchor at the same
    distance, so they lie in stretches with equal anchors.
    """
    data, bounds = kn.text_bytes(texts)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(6))
    hashes = Hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    anchors = hashes(at, at + ANCHOR)
    least = (anchors >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | at.astype(np.uint64)
    width, span = 1, LENGTH - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[span - width:span - width + n])
    place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[:n]
    inside = np.arange(n) + LENGTH <= bounds[text + 1]
    first = np.flatnonzero(inside & np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1])))
    change = np.flatnonzero(np.append((place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1]), True))
    last = change[inside[change]]
    content = hashes(first, last + LENGTH) ^ kn.mix(((last - first) << 16 | (place[first] - first)).astype(np.uint64))
    return text[first], first - bounds[text[first]], last - first + 1, place[first] - bounds[text[first]], anchors[place[first]].view(np.int64), content.view(np.int64)


def anchored(docs: DataFrame) -> DataFrame:
    """doc_id, start, windows, place, anchor, content for all stretches of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kn.slices(batch):
                text, *columns = stretches(part.column("text"))
                small = [pa.array(c.astype(np.int32)) for c in columns[:3]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), *small, *map(pa.array, columns[3:])],
                                                 ["doc_id", "start", "windows", "place", "anchor", "content"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start int, windows int, place int, anchor long, content long")


def shared_stretches(docs: DataFrame) -> DataFrame:
    """The stretches whose anchor occurs again, with ``apart``: whether the anchor has different stretches."""
    rows = anchored(docs)
    again = (rows.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
             .filter("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("apart")))
    return rows.join(again, "anchor")


def open_pieces(involved: DataFrame) -> DataFrame:
    """key, doc_id, start, windows, bytes of stretches that must be compared byte by byte.

    A window reaches 40 bytes beyond its anchor on one side at least, so a
    stretch is cut in two there, and each part's key is the anchor with those 40
    bytes. This keeps frequent anchors in different surroundings apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, todo in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "todo")), strict=True):
                raw = text.encode()
                for s in todo:
                    if s["open"]:
                        start, end = s["start"], s["start"] + s["windows"]
                        turn = min(max(s["place"] - SIDE + 1, start), end)  # windows before it reach SIDE bytes to the left
                        if start < turn:
                            rows.append((hash_bytes(raw[s["place"] - SIDE:s["place"] + ANCHOR]), doc_id, start, turn - start, raw[start:turn + LENGTH - 1]))
                        if turn < end:
                            rows.append((~hash_bytes(raw[s["place"]:s["place"] + ANCHOR + SIDE]), doc_id, turn, end - turn, raw[turn:end + LENGTH - 1]))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["key", "doc_id", "start", "windows", "bytes"])

    return involved.mapInArrow(run, "key long, doc_id long, start long, windows long, bytes binary")


def equal_windows(strings: list[bytes]) -> np.ndarray:
    """A number for each byte's rotation, equal for two if their first LENGTH bytes are.

    The transforms of all strings are merged by refining how their rotations
    interleave: starting from any order, each pass puts the rotations that begin
    two bytes earlier in order, by a stable sort on those two bytes alone. After
    k passes all are sorted by 2k bytes, and a boundary stands wherever the
    common prefix is shorter. No suffix is ever compared or sorted as a whole.
    """
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) for s in strings])
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    earlier = (start + (np.arange(len(data)) - start - 2) % np.repeat(sizes, sizes)).astype(np.int32)
    following = start + (np.arange(len(data)) - start + 1) % np.repeat(sizes, sizes)
    symbols = data.astype(np.uint16) << 8 | data[following]
    symbols = np.unique(symbols, return_inverse=True)[1].astype(np.uint16)
    order, interval = np.arange(len(data), dtype=np.int32), np.zeros(len(data), np.int32)
    for _ in range(LENGTH // 2):
        order = earlier[order]
        symbol = symbols[order]
        merged = np.argsort(symbol, kind="stable")
        order, symbol, interval = order[merged], symbol[merged], interval[merged]
        new = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        interval[0] = 0
        np.cumsum(new, out=interval[1:])
    numbers = np.empty(len(data), np.int32)
    numbers[order] = interval
    return numbers


def repeated_windows(doc_ids: np.ndarray, starts: np.ndarray, windows: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, ...]:
    """(doc_id, start, windows) of all runs of windows that the same group has earlier."""
    numbers = equal_windows(strings)
    sizes = np.array([len(s) for s in strings])
    row = np.repeat(np.arange(len(strings)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    number, doc_id, at = numbers[(np.cumsum(sizes) - sizes)[row] + place], doc_ids[row], starts[row] + place
    order = np.lexsort((at, doc_id, number))
    again = np.zeros(len(row), bool)
    again[order[1:]] = number[order[1:]] == number[order[:-1]]
    first = again & np.append(True, ~again[:-1] | (row[1:] != row[:-1]))
    last = again & np.append(~again[1:] | (row[1:] != row[:-1]), True)
    return doc_id[first], at[first], np.flatnonzero(last) - np.flatnonzero(first) + 1


def compared(pieces: DataFrame) -> DataFrame:
    """doc_id, start, windows: what of the pieces occurs earlier, judged among pieces with one key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def settle(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            # Equal pieces are folded into the first: in all others every window is a repeat.
            firsts: dict[tuple[int, bytes], tuple] = {}
            found = []
            for row in sorted(rows, key=lambda r: r[:3]):
                if firsts.setdefault((row[0], row[4]), row) is not row:
                    found.append(np.array(row[1:4]).reshape(3, 1))
            keys = Counter(key for key, _ in firsts)
            rows = [r for r in firsts.values() if keys[r[0]] > 1]
            if rows:
                _, doc_ids, starts, windows, strings = zip(*rows, strict=True)
                found.append(np.stack(repeated_windows(np.array(doc_ids), np.array(starts), np.array(windows), strings)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1).astype(np.int64)], ["doc_id", "start", "windows"])

        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > MERGED_BYTES and row[0] != waiting[-1][0]:
                    yield from settle(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[4])
        yield from settle(waiting)

    return (pieces.repartition("key").sortWithinPartitions("key").select("key", "doc_id", "start", "windows", "bytes")
            .mapInArrow(run, "doc_id long, start long, windows long"))


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, spans, kept: documents with bytes that 100 equal bytes cover which also start earlier.

    Texts are taken as UTF-8. Earlier means in a document with a smaller id, or
    further ahead in the same one; passages may overlap and never cross
    documents. ``spans`` lists the maximal runs (start, end) of such bytes and
    ``kept`` has the others; a cut can split a character. Documents without
    repeats are left out, as are null, empty and short texts. Ids are unique.

    Every window of 100 bytes belongs to the anchor in it with the least hash.
    Runs of windows with equal anchors and bytes are matched by hash. Only
    those with one anchor but different bytes, near edits, have their contents
    compared.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = stored(shared_stretches(docs), "shared-stretches")
    firsts = shared.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "windows", "place")).alias("first"), F.first("apart").alias("apart"))
    copies = (shared.join(firsts.select("anchor", "content", "first"), ["anchor", "content"])
              .filter("doc_id != first.doc_id or start != first.start").select("doc_id", "start", "windows", "place", F.lit(False).alias("open")))
    todo = copies.union(firsts.filter("apart").select("first.*", F.lit(True)))
    todo = todo.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "place", "open")).alias("todo"))
    involved = stored(docs.join(todo, "doc_id"), "texts-with-repeats")
    found = compared(open_pieces(involved)).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("more"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, text, todo, more in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                raw = np.frombuffer(text.encode(), np.uint8)
                change = np.zeros(len(raw) + 1, np.int64)
                for s in [*(s for s in todo if not s["open"]), *(more or ())]:
                    change[s["start"]] += 1
                    change[s["start"] + s["windows"] + LENGTH - 1] -= 1
                gone = np.append(np.cumsum(change)[:-1] > 0, False)
                edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2)
                if len(edges):
                    rows.append((i, [{"start": a, "end": b} for a, b in edges.tolist()], raw[~gone[:-1]].tobytes()))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            kinds = (pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "spans", "kept"])

    return (involved.join(found, "doc_id", "left").select("doc_id", "text", "todo", "more")
            .mapInArrow(cut, "doc_id long, spans array<struct<start:long,end:long>>, kept binary"))


def corpus_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each row of ``documents`` is repeated, and a digest of the rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    changed = repeated_passages(docs).select("doc_id", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("sha"))
    whole = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha"))
    none = F.lit(0).cast("long")
    return whole.join(changed, "doc_id", "left").select("doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
                                                        F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("sha", "whole_sha").alias("kept_sha256"))
