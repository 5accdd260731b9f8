"""Near-duplicate documents by HyperMinHash sketches, confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import kernels as kn
from postpulse.llm.storage import stored
from postpulse.operators.graph import components

SHINGLE_WORDS = 5
PERCENT_ALIKE = 75
MANTISSA_BITS = 10    # bits kept behind the leading one of a register
EMPTY = 0xFFFF        # the register of a bucket without a hash
BAND_BUCKETS = 128    # registers that the bands are cut from
BAND_REGISTERS = 4    # registers of a band: 32 bands miss a pair at the threshold 5 times in a million
FINE_BUCKETS = 1024   # registers for estimates
SIGMAS = 5            # an estimate this many standard errors below the threshold rules a pair out
BLOCK = 512           # sketches with a common band that one call compares with as many others

# The order in which each bucket, if empty, looks for a filled one to copy; itself comes first.
_orders = np.random.Generator(np.random.PCG64(7)).permuted(np.tile(np.arange(BAND_BUCKETS), (BAND_BUCKETS, 1)), axis=1)
_own = np.arange(BAND_BUCKETS)
_orders[_orders == _own[:, None]] = _orders[:, 0]
_orders[:, 0] = _own


def registers(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """For each bucket the leading-zero count and first mantissa bits of its least hash in a sorted set."""
    tail = 64 - buckets.bit_length() + 1
    at = np.searchsorted(shingles, np.arange(buckets, dtype=np.uint64) << np.uint64(tail))
    filled = np.diff(at, append=len(shingles)) > 0
    fraction, exponent = np.frexp((shingles[at[filled]] & np.uint64((1 << tail) - 1)).astype(np.float64))
    mantissa = np.clip((2 * fraction - 1) * (1 << MANTISSA_BITS), 0, (1 << MANTISSA_BITS) - 1).astype(np.int32)
    packed = np.full(buckets, EMPTY, np.uint16)
    packed[filled] = (tail - np.minimum(exponent, tail)) << MANTISSA_BITS | mantissa
    return packed


def filled_up(packed: np.ndarray) -> np.ndarray:
    """Let each empty register copy a filled one, found in an order that all sketches share."""
    filled = packed != EMPTY
    return packed if filled.all() else packed[_orders[_own, filled[_orders].argmax(axis=1)]]


def likely(x: np.ndarray, y: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
    """Whether the sets behind two sketches may be alike enough, row by row.

    The share of equal registers estimates the similarity. Its error depends on
    how many registers are filled in either sketch; with eight or fewer it rules
    out nothing. Two different least hashes share the leading-zero count about
    one time in three, and then the mantissa one time in 2 ** MANTISSA_BITS.

    ``sizes``, the summed sizes of both sets, adds a bound that is certain and
    close for short texts: a common hash makes its register equal or is hidden
    behind a lesser one, and the union has one hidden hash for each that exceeds
    the filled registers.
    """
    threshold, by_chance = PERCENT_ALIKE / 100, 1 / (3 << MANTISSA_BITS)
    either = ((x != EMPTY) | (y != EMPTY)).sum(axis=-1)
    equal = ((x == y) & (x != EMPTY)).sum(axis=-1)
    filled = np.maximum(either, 1)
    may = (equal / filled - by_chance) / (1 - by_chance) >= threshold - SIGMAS * np.sqrt(threshold * (1 - threshold) / filled)
    if sizes is not None:
        most_common = (equal + sizes - either) / 2
        may &= 100 * most_common >= PERCENT_ALIKE * (sizes - most_common)
    return may


def sketches(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """id, n_shingles, content (a 128-bit hash of the shingle set), sketch; the last two are null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kn.slices(batch):
                sizes, contents, packed = [], [], []
                for s in kn.shingle_sets(part.column("text"), SHINGLE_WORDS):
                    sizes.append(len(s))
                    contents.append(np.array([s.sum(), kn.mix(s).sum()]).tobytes() if len(s) else None)
                    packed.append(filled_up(registers(s, BAND_BUCKETS)).tobytes() if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                     pa.array(packed, pa.binary())], ["id", "n_shingles", "content", "sketch"])

    return (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, "id long, n_shingles long, content binary, sketch binary"))


def band_keys(sketched: DataFrame) -> DataFrame:
    """key, id: one row for each band of each sketch."""
    width = 2 * BAND_REGISTERS
    bands = F.transform(F.sequence(F.lit(0), F.lit(2 * BAND_BUCKETS // width - 1)),
                        lambda k: F.xxhash64(k, F.substring(F.col("sketch"), k * width + 1, F.lit(width))))
    return sketched.select(F.explode(bands).alias("key"), "id")


def fine_sketches(texts: DataFrame) -> DataFrame:
    """id, text, size, fine: candidates with their number of shingles and the larger sketch that estimates need."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kn.slices(batch):
                both = [(len(s), registers(s, FINE_BUCKETS).tobytes()) for s in kn.shingle_sets(part.column("text"), SHINGLE_WORDS)]
                sizes, fine = zip(*both, strict=True)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(sizes, pa.int64()), pa.array(fine, pa.binary())],
                                                 ["id", "text", "size", "fine"])

    return texts.mapInArrow(run, "id long, text string, size long, fine binary")


def sketch_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(kn.text_bytes(column)[0], np.uint16).reshape(-1, FINE_BUCKETS)


def likely_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The pairs (a, b) that their estimate doesn't rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
                yield batch.select(["a", "b"]).filter(pa.array(
                    likely(sketch_rows(batch.column("fine_a")), sketch_rows(batch.column("fine_b")), sizes)))

    for side in ("a", "b"):
        pairs = pairs.join(candidates.select(F.col("id").alias(side), F.col("size").alias(f"size_{side}"), F.col("fine").alias(f"fine_{side}")), side)
    return pairs.select("a", "b", "size_a", "size_b", "fine_a", "fine_b").mapInArrow(run, "a long, b long")


def pairs_between_groups(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """a, b: likely pairs with a common key among members (key, id, component) of different components.

    A key's members are dealt to blocks of about BLOCK, and each pair of blocks
    is one bounded group, compared on sketches. Only likely pairs leave it.
    """

    def run(group: pa.Table) -> pa.Table:
        ids, component, part, sizes = (group.column(c).to_numpy() for c in ("id", "component", "part", "size"))
        fine = sketch_rows(group.column("fine").combine_chunks())
        low = part.min() if group.column("low")[0].as_py() != group.column("high")[0].as_py() else None
        rows = np.arange(len(ids)) if low is None else np.flatnonzero(part == low)
        found = [np.empty((2, 0), np.int64)]
        for i in rows:
            others = np.arange(i + 1, len(ids)) if low is None else np.flatnonzero(part != low)
            others = others[component[others] != component[i]]
            others = others[likely(fine[others, :FINE_BUCKETS // 4], fine[i, :FINE_BUCKETS // 4])]  # rules out most long texts
            others = others[likely(fine[others], fine[i], sizes[others] + sizes[i])]
            found.append(np.stack([np.maximum(ids[i], ids[others]), np.minimum(ids[i], ids[others])]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    apart = (members.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                        F.ceil(F.count("*") / BLOCK).alias("parts"))
             .filter("least < most").select("key", "parts"))
    blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda k: F.struct(F.least(k, F.col("part")).alias("low"), F.greatest(k, F.col("part")).alias("high")))
    return (members.join(apart, "key").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
            .select("key", "id", "component", "part", F.explode(blocks).alias("blocks"))
            .select("key", "id", "component", "part", "blocks.*").join(candidates.select("id", "size", "fine"), "id")
            .groupBy("key", "low", "high").applyInArrow(run, "a long, b long").distinct())


def alike_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets have an intersection of 75 % of their union or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kn.slices(batch, "text_a"):
                both = zip(*(kn.shingle_sets(part.column(c), SHINGLE_WORDS) for c in ("text_a", "text_b")), strict=True)
                common = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in both]
                yield part.select(["a", "b"]).filter(pa.array([100 * n >= PERCENT_ALIKE * (all_ - n) for n, all_ in common]))

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def confirmed_pairs(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The pairs (a, b) that are alike by their estimate and then by their full sets.

    Likely pairs are stored in between. Otherwise one task could run both
    comparisons at once, each in a Python worker of its own.
    """
    return alike_pairs(stored(likely_pairs(pairs, candidates), "likely-pairs"), candidates)


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, n_shingles, component_id, kept: the near-duplicate group of every document.

    Two documents are linked if their sets of distinct 5-word shingles (words
    split at ASCII white space, A-Z lower-cased) have a Jaccard similarity of
    0.75 or more. A text of fewer words is one shingle. A null, empty or blank
    text has none and is linked with nothing. component_id is the smallest id
    reachable over links and kept marks the document that bears it. Ids are
    unique and not null; rows that repeat an id return as often, and link by
    whichever of their texts. Further columns of ``docs`` are ignored.

    Documents with equal sets are first folded into one. Bands of the sketches
    give candidates, estimates discard most, and full sets decide.
    """
    sketched = stored(sketches(docs, text, doc_id), "sketches")
    folded = (sketched.filter("sketch is not null").groupBy("content")
              .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))
    folded = stored(folded, "distinct-sketches")
    bands = band_keys(folded)
    firsts = bands.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    members = stored(bands.join(firsts.select("key", "first"), "key"), "shared-bands")
    wanted = members.select("id").distinct()
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
    candidates = stored(fine_sketches(texts), "candidates")

    # Everything with a common band meets the least id there, then what is still apart meets the rest.
    pairs = members.filter("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    groups = components(confirmed_pairs(pairs, candidates))
    members = (members.join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("key", "id", F.coalesce("component", "id").alias("component")))
    more = alike_pairs(pairs_between_groups(members, candidates), candidates)
    groups = components(groups.union(more))
    groups = folded.select("content", F.col("id").alias("node")).join(groups, "node", "left").select("content", F.coalesce("component", "node").alias("component"))
    return (sketched.join(groups, "content", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
