"""Texts rearranged for training a model to fill in the middle, cut between words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import kernels as kn

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 50         # texts that stay as they are
SUFFIX_FIRST_PERCENT = 80  # of the others, those that start with their suffix
BLOCK = 512                # bytes of text counted together
RESULT = "n long, form string, prefix_chars long, middle_chars long"


def unit_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks the last byte of each unit: a word with the white space before it, or white space that ends a text."""
    word = ~kn.SPACE[data]
    last = np.zeros(len(data), bool)
    last[:-1] = word[:-1] & ~word[1:]
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    return last


class BlockTree:
    """A Fenwick tree over blocks of text with the units and code points that each block ends or starts."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        blocks = -(-len(data) // BLOCK)
        marks = np.zeros((2, blocks * BLOCK), np.uint16)
        marks[0, :len(data)] = ends
        marks[1, :len(data)] = (data & 0xC0) != 0x80
        self.marks = marks.reshape(2, blocks, BLOCK)
        self.size = 1 << blocks.bit_length()
        self.tree = np.zeros((self.size + 1, 2), np.int64)
        self.tree[1:blocks + 1] = self.marks.sum(axis=2).T
        step = 1
        while step < self.size:
            self.tree[2 * step::2 * step] += self.tree[step::2 * step]
            step *= 2

    def cuts(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes and code points that lie before the end of the given numbers of units."""
        block = np.zeros(len(units), np.int64)
        before = np.zeros((len(units), 2), np.int64)
        step = self.size // 2
        while step:
            ahead = before + self.tree[block + step]
            fits = ahead[:, 0] < units
            block[fits] += step
            before[fits] = ahead[fits]
            step //= 2
        found, some = np.zeros((2, len(units)), np.int64), np.flatnonzero(units > 0)
        for part in np.array_split(some, len(some) // 1024 + 1):
            ends, points = self.marks[:, block[part]].cumsum(axis=2)
            place = (ends == (units - before[:, 0])[part, None]).argmax(axis=1)
            found[0, part] = block[part] * BLOCK + place + 1
            found[1, part] = before[part, 1] + points[np.arange(len(part)), place]
        return found[0], found[1]


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four random numbers below 2^32 that depend on the document and the seed only."""
    code = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(code[k:k + 4]) for k in (0, 4, 8, 12)]


def rearrange(texts: pa.Array, ids: list, seed: int) -> list[pa.Array]:
    """The rearranged texts and the columns of RESULT."""
    data, bounds = kn.text_bytes(texts)
    ends = unit_ends(data, bounds)
    full = np.diff(bounds) > 0
    n = np.zeros(len(texts), np.int64)
    if full.any():
        n[full] = np.add.reduceat(ends, bounds[:-1][full], dtype=np.int64)
    random = np.array([draws(i, seed) for i in ids], np.int64).reshape(-1, 4)
    picks = np.sort(random[:, :2] % (n + 1)[:, None], axis=1)
    first = np.cumsum(n) - n
    at, points = BlockTree(data, ends).cuts(np.concatenate([first, first + picks[:, 0], first + picks[:, 1]]))
    _, low, high = at.reshape(3, -1)
    chars = np.diff(points.reshape(3, -1), axis=0)

    out, forms = [], []
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
    for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        text = data[start:end].tobytes()
        if not text or random[k, 2] % 100 >= PLAIN_PERCENT or p in text or s in text or m in text:
            out.append(text)
            forms.append("plain")
            continue
        a, b = max(low[k] - start, 0), max(high[k] - start, 0)
        if random[k, 3] % 100 < SUFFIX_FIRST_PERCENT:
            out.append(b"".join([s, text[b:], p, text[:a], m, text[a:b]]))
            forms.append("spm")
        else:
            out.append(b"".join([p, text[:a], s, text[b:], m, text[a:b]]))
            forms.append("psm")
    plain = np.array([f == "plain" for f in forms], bool)
    return [pa.array(out, pa.binary()).cast(pa.string()), pa.array(n), pa.array(forms, pa.string()),
            pa.array(chars[0], pa.int64(), mask=plain), pa.array(chars[1], pa.int64(), mask=plain)]


def fill_in_middle(docs: DataFrame, seed: int = 42, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with rearranged texts, and n, form, prefix_chars and middle_chars.

    A text of ``n`` units is cut at two random places between units. Its form is
    ``psm`` (prefix, suffix, middle, each behind its marker), ``spm`` (suffix
    first) or ``plain`` (unchanged, with null lengths). ``original`` undoes it.

    Cuts depend on the id and the seed only, so rows with equal ids and texts
    get equal results. A null text counts as empty. Empty texts and texts that
    hold a marker themselves stay plain. Columns named like a result are replaced.
    """
    schema = docs.sparkSession.createDataFrame([], RESULT).schema
    kept = docs.drop(*schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kn.slices(batch, text):
                new, *results = rearrange(part.column(text), part.column(doc_id).to_pylist(), seed)
                columns = [new if name == text else part.column(name) for name in part.schema.names]
                yield pa.RecordBatch.from_arrays([*columns, *results], [*part.schema.names, *schema.names])

    return kept.mapInArrow(run, type(schema)(kept.schema.fields + schema.fields))


def original(text: str = "text", form: str = "form") -> Column:
    """The text as it was before it was rearranged, from the result and its form."""
    part = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .when(F.col(form) == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.col(text)))


def corpus_middles(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and digests of every text of ``documents``, rearranged and restored."""
    docs = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(original(), 256).alias("restored_sha256"))
