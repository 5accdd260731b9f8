"""Document fingerprints from a randomised edit embedding: few edits, few changed places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm import kernels as kn
from postpulse.llm.storage import stored

SAMPLES = 128    # places of the embedding that a fingerprint keeps, as one hexadecimal digit each
SEGMENT = 4096   # longest walk in bytes; longer texts are cut at places that their content chooses
CUT = np.uint64(2 ** 64 // 2048)  # share of hashes that cut: about one place in 2048
PERIOD = 4096    # steps after which the shared random bits repeat
BAND_DIGITS = 8  # digits of a band, so many that unlike fingerprints seldom share one
BAND_ORDERS = 6  # orders of the digits that are cut into bands: 96 bands miss a pair at the threshold about once in 800,000
BLOCK = 512      # fingerprints with a common band that one call compares with as many others
ALIKE = 0.75


def _waits() -> np.ndarray:
    """For each byte value and step, the steps that the walk stays on that byte: until its random bit is one."""
    bits = np.random.Generator(np.random.PCG64(11)).integers(0, 2, (256, PERIOD), np.uint8)
    bits[:, -1] = 1
    waits = np.ones((256, PERIOD), np.int32)
    for step in range(PERIOD - 2, -1, -1):
        waits[:, step] = np.where(bits[:, step], 1, waits[:, step + 1] + 1)
    return waits.ravel()


def _places() -> np.ndarray:
    """For each sample a growing row of steps. It reads the last one inside the embedding, which lies
    anywhere in it with equal chance, and mostly stays the same when the length changes a little."""
    draws = np.random.Generator(np.random.PCG64(13)).random((SAMPLES, 120))
    places = np.zeros((SAMPLES, 120), np.int64)
    for k in range(1, 120):
        places[:, k] = np.minimum((places[:, k - 1] + 1) / np.maximum(draws[:, k], 1e-9), 1 << 60)
    return places


WAITS, PLACES = _waits(), _places()
DIGITS = np.random.Generator(np.random.PCG64(17)).integers(0, 16, (SAMPLES, 257), np.uint8)
SALTS = kn.mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))
HEX = np.frombuffer(b"0123456789abcdef", np.uint8)
ORDERS = np.random.Generator(np.random.PCG64(19)).permuted(np.tile(np.arange(SAMPLES), (BAND_ORDERS, 1)), axis=1).ravel()


def segments_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start and name of each segment, segments before each text and the total).

    A text of up to SEGMENT bytes is one segment. Longer ones are cut behind
    every eight bytes whose hash is low, and where a segment would grow beyond
    SEGMENT. The hash names the segment, so that cuts and names stay the same
    when something is put in or taken out elsewhere.
    """
    starts, names, before = [], [], [0]
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        cuts, hashes = np.array([begin]), np.zeros(1, np.uint64)
        if end - begin > SEGMENT:
            text = np.ascontiguousarray(data[begin:end])
            windows = np.empty(len(text) - 7, np.uint64)
            for shift in range(8):
                part = text[shift:shift + (len(text) - shift) // 8 * 8].view(np.uint64)
                windows[shift::8] = part
            windows = kn.mix(windows)
            low = np.flatnonzero(windows[:-1] < CUT)
            cuts, hashes = np.append(begin, begin + low + 8), np.append(hashes, windows[low])
            parts = -(-np.diff(cuts, append=end) // SEGMENT)
            number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            cuts, hashes = np.repeat(cuts, parts) + number * SEGMENT, kn.mix(np.repeat(hashes, parts) + number.astype(np.uint64))
        starts.append(cuts)
        names.append(hashes)
        before.append(before[-1] + len(cuts))
    return np.concatenate([*starts, bounds[:0]]), np.concatenate([*names, np.empty(0, np.uint64)]), np.array(before)


def chosen_segments(names: np.ndarray) -> np.ndarray:
    """For each sample the segment whose name and the sample's salt have the least hash."""
    least, found = np.full(SAMPLES, kn.U(2 ** 64 - 1)), np.zeros(SAMPLES, np.int64)
    for i in range(0, len(names), 4096):
        hashes = kn.mix(names[i:i + 4096] ^ SALTS[:, None])
        at = hashes.argmin(axis=1)
        lowest = hashes[np.arange(SAMPLES), at]
        found = np.where(lowest < least, at + i, found)
        least = np.minimum(lowest, least)
    return found


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """Walk all segments at once, byte by byte: the walk stays on a byte or moves on as shared random bits say."""
    data, bounds = kn.text_bytes(texts)
    start, names, before = segments_of(data, bounds)
    size = np.diff(start, append=len(data))
    order = np.argsort(-size, kind="stable")
    walking = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
    arrived = np.full((size.max(initial=0) + 1, len(order)), 1 << 30, np.int32)
    step, at = np.zeros(len(order), np.int32), start[order]
    for k, n in enumerate(walking):
        arrived[k, :n] = step[:n]
        step[:n] += WAITS[data[at[:n] + k].astype(np.int32) * PERIOD + (step[:n] & (PERIOD - 1))]
    arrived = np.ascontiguousarray(arrived.T)
    row = np.argsort(order)

    found = []
    for i, n in enumerate(np.diff(bounds)):
        values = np.full(SAMPLES, 256)
        segment = before[i] + (chosen_segments(names[before[i]:before[i + 1]]) if n > SEGMENT else np.zeros(SAMPLES, np.int64))
        for s in np.unique(segment) if n else ():
            own = np.flatnonzero(segment == s)
            place = PLACES[own, (PLACES[own] < step[row[s]]).sum(axis=1) - 1]
            values[own] = data[start[s] + np.searchsorted(arrived[row[s]], place, "right") - 1]
        found.append(HEX[DIGITS[np.arange(SAMPLES), values]].tobytes().decode())
    return found


def with_fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` without its text columns, with a fingerprint of each instead.

    ``texts`` maps text columns to the names of their fingerprints. Equal texts
    have equal fingerprints; a null counts as an empty text. Other columns and
    repeated rows are kept.
    """
    others = [c for c in docs.columns if c not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kn.slices(batch, next(iter(texts)), 4 << 20):
                prints = [pa.array(fingerprint_texts(part.column(c)), pa.string()) for c in texts]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), *prints], [*others, *texts.values()])

    fields = [docs.schema[c] for c in others] + [T.StructField(c, T.StringType()) for c in texts.values()]
    return docs.select(*others, *texts).mapInArrow(run, T.StructType(fields))


def likeness(a: str | Column, b: str | Column) -> Column:
    """0 to 1: the share of equal digits of two fingerprints, less what chance gives."""
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda equal: equal))
    return F.greatest(F.lit(0.0), (same / SAMPLES - 1 / 16) / (1 - 1 / 16))


def band_keys(prints: DataFrame) -> DataFrame:
    """key, id: one row for each band of each fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digits = kn.text_bytes(batch.column("fingerprint"))[0].reshape(-1, SAMPLES)
            bands = np.ascontiguousarray(digits[:, ORDERS]).view(f"u{BAND_DIGITS}")
            keys = kn.mix(bands ^ kn.mix(np.arange(bands.shape[1], dtype=np.uint64)))
            ids = np.repeat(batch.column("id").to_numpy(), bands.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["key", "id"])

    return prints.select("id", "fingerprint").mapInArrow(run, "key long, id long")


def earlier_in_blocks(members: DataFrame, prints: DataFrame) -> DataFrame:
    """id, other: alike fingerprints with a common key, where other is less than the best match so far.

    ``members`` has key, first, id and best. All were compared with the first of
    their key before. A key's members are dealt to blocks of about BLOCK, and
    each pair of blocks is one bounded group, which returns the least match of each id.
    """

    def run(group: pa.Table) -> pa.Table:
        ids, best, part = (group.column(c).to_numpy() for c in ("id", "best", "part"))
        digits = kn.text_bytes(group.column("fingerprint").combine_chunks())[0].reshape(-1, SAMPLES)
        low = part.min() if group.column("low")[0].as_py() != group.column("high")[0].as_py() else None
        least = {}
        for i in np.arange(len(ids)) if low is None else np.flatnonzero(part == low):
            others = np.arange(i + 1, len(ids)) if low is None else np.flatnonzero(part != low)
            others = others[(ids[others] < best[i]) | (ids[i] < best[others])]
            same = (digits[others] == digits[i]).sum(axis=1) / SAMPLES
            for other in ids[others[(same - 1 / 16) / (1 - 1 / 16) >= ALIKE]].tolist():
                a, b = max(other, int(ids[i])), min(other, int(ids[i]))
                least[a] = min(b, least.get(a, b))
        return pa.table({"id": pa.array(least.keys(), pa.int64()), "other": pa.array(least.values(), pa.int64())})

    open_keys = (members.groupBy("key").agg(F.min(F.when(F.col("id") > F.col("first"), F.col("id"))).alias("second"),
                                            F.max("best").alias("most"), F.ceil(F.count("*") / BLOCK).alias("parts"))
                 .filter("second < most").select("key", "parts"))
    blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda k: F.struct(F.least(k, F.col("part")).alias("low"), F.greatest(k, F.col("part")).alias("high")))
    return (members.join(open_keys, "key").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
            .select("key", "id", "best", "part", F.explode(blocks).alias("blocks"))
            .select("key", "id", "best", "part", "blocks.*").join(prints, "id")
            .groupBy("key", "low", "high").applyInArrow(run, "id long, other long"))


def alike_earlier(prints: DataFrame) -> DataFrame:
    """doc_id, alike_id: the smallest id of an earlier document whose fingerprint is at least ALIKE alike.

    ``prints`` has doc_id and fingerprint. Equal fingerprints are first folded
    into one. The digits are cut into bands, in several orders. A document is
    compared with the first one that shares a band with it, then with all others
    there that would be a smaller match. Documents without a match are left out.
    """
    folded = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id")), "distinct-fingerprints")
    bands = band_keys(folded)
    firsts = bands.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    members = stored(bands.join(firsts.select("key", "first"), "key"), "shared-digits")
    pairs = members.filter("first < id").select("id", F.col("first").alias("other")).distinct()
    matched = (pairs.join(folded, "id").join(folded.select(F.col("id").alias("other"), F.col("fingerprint").alias("earlier")), "other")
               .filter(likeness("fingerprint", "earlier") >= ALIKE).groupBy("id").agg(F.min("other").alias("other")))
    matched = stored(matched, "first-matches")
    members = members.join(matched, "id", "left").select("key", "first", "id", F.coalesce("other", "id").alias("best"))
    matched = matched.union(earlier_in_blocks(members, folded)).groupBy("id").agg(F.min("other").alias("other"))
    matches = folded.join(matched, "id", "left").select("fingerprint", F.coalesce("other", "id").alias("alike_id"))
    return (prints.select("doc_id", "fingerprint").join(matches, "fingerprint").filter("alike_id < doc_id")
            .groupBy("doc_id").agg(F.min("alike_id").alias("alike_id")))
