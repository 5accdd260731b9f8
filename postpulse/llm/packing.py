"""Training sequences of a fixed length, packed shortest pack first over the length histogram."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm import kernels as kn
from postpulse.llm.storage import stored

SEQUENCE_TOKENS = 2048
END_ID = 1
CACHED_WORDS = 1_000_000  # distinct words whose ids a Python worker remembers
LINES = 256               # words that are encoded together
RANK_PARTS = 1024         # parts that equally long pieces are numbered in
ODD_SPACES = "\x1c\x1d\x1e\x1f"  # white space to Python, but not to tokenizers


class WordIds(dict):
    """The token ids of white-space-free strings as little-endian bytes, encoded when first asked for.

    The tokenizer never joins anything across white space, so a text's ids are
    those of its parts.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        self.line_end = self.tokenizer.token_to_id("\n")

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word. They are encoded as lines of a few texts, as a call for each word costs more than its ids."""
        lines = ["\n".join([*words[k:k + LINES], ""]) for k in range(0, len(words), LINES)]
        found = []
        for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.array(e.ids, "<u4")
            ends, data = np.flatnonzero(ids == self.line_end).tolist(), ids.tobytes()
            found += [data[4 * a:4 * b] for a, b in zip([0, *(n + 1 for n in ends[:-1])], ends, strict=True)]
        return found

    def texts(self, texts: list[str | None]) -> Iterator[bytes]:
        split = [[] if not t else t.split() if not any(c in t for c in ODD_SPACES) else t.replace("\n", " ").split(" ") for t in texts]
        if len(self) > CACHED_WORDS:
            self.clear()
        new = list(set(chain.from_iterable(split)).difference(self))
        self.update(zip(new, self.encode(new), strict=True))
        return (b"".join(map(self.__getitem__, words)) for words in split)


@lru_cache(1)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def token_pieces(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, start, length, doc_tokens, ids: every document's tokens, cut after each ``tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` file whose pre-tokenizer splits
    at white space. An end id closes each document, so a null or empty text is
    one piece of one token. ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition.value)
        for batch in batches:
            for part in kn.slices(batch):
                rows = []
                for i, ids in zip(part.column("doc_id").to_pylist(), words.texts(part.column("text").to_pylist()), strict=True):
                    ids += end
                    n = len(ids) // 4
                    rows += [(i, k, min(tokens, n - k), n, ids[4 * k:4 * (k + tokens)]) for k in range(0, n, tokens)]
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 ["doc_id", "start", "length", "doc_tokens", "ids"])

    return (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary"))


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(number of packs, lengths in each): longest lengths first, each into the shortest pack that has room.

    Packs with equal contents are handled as one pattern with a count, so the
    work depends on the number of distinct lengths and not on the corpus.
    """
    by_space: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left, placed = histogram[length], []
        while left:
            space = max((s for s, packs in by_space.items() if packs and s >= length), default=None)
            count, pattern = by_space[space].pop() if space is not None else (left, ())
            used = min(count, left)
            if used < count:
                by_space[space].append((count - used, pattern))
            # Set aside until the length is done if it would fit only once more anyway.
            placed.append(((capacity if space is None else space) - length, used, (*pattern, length)))
            left -= used
            if placed[-1][0] >= length:
                space, used, pattern = placed.pop()
                by_space[space].append((used, pattern))
        for space, used, pattern in placed:
            by_space[space].append((used, pattern))
    return [p for packs in by_space.values() for p in packs]


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece lies, gapless from 0 in its sequence.

    ``pieces`` has doc_id, start and a length from 1 to ``capacity``; its other
    columns are kept. The driver gets the histogram, ``capacity`` rows at most.
    Pieces of one length are numbered in parts, and a pattern takes its pieces
    by that number, so equal lengths never meet in one task.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_PARTS))
    pieces = pieces.withColumn("_part", part)
    counts = stored(pieces.groupBy("length", "_part").agg(F.count("*").alias("_n")), "piece-counts")
    histogram = dict(map(tuple, counts.groupBy("length").agg(F.sum("_n")).collect()))

    slots, taken, sequences = defaultdict(list), defaultdict(int), 0
    for count, pattern in packing_patterns(histogram, capacity):
        offset = 0
        for length in pattern:
            slots[length].append((taken[length], count, sequences, offset))
            taken[length] += count
            offset += length
        sequences += count
    slots = spark.createDataFrame(list(slots.items()), "length long, _slots array<struct<first:long,count:long,sequence:long,offset:long>>")

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "start")) - 1
    numbered = pieces.withColumn("_number", number).join(before, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.col("_number"))
    slot = F.filter("_slots", lambda s: (s.first <= F.col("_rank")) & (F.col("_rank") < s.first + s["count"]))[0]
    return (numbered.join(F.broadcast(slots), "length").withColumn("_slot", slot)
            .withColumn("sequence_id", F.col("_slot.sequence") + F.col("_rank") - F.col("_slot.first"))
            .withColumn("offset", F.col("_slot.offset"))
            .select(*(c for c in pieces.columns if c != "_part"), "sequence_id", "offset"))


def corpus_packing(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of the ``documents`` table lies, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
    return pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))
