"""Benchmark items that leaked into documents, found by SimHash over windows of the items' size."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.storage import stored

SHINGLE_WORDS = 5
LEAST_ALIKE = 0.75
BLOCK_BITS = 16
WINDOW_FLIPS, ITEM_FLIPS = 1, 2   # bits of a block that are tried the other way round
# Fingerprints that differ by no more than this share a key: of four blocks, one then differs by three bits at most.
RADIUS = (WINDOW_FLIPS + ITEM_FLIPS + 1) * 64 // BLOCK_BITS - 1


def words(text: str) -> Column:
    """Lower-cased words between ASCII white space; none for a blank text, null for a null one."""
    return F.filter(F.split(F.lower(text), r"[\x20\t-\r]+"), lambda w: w != "")


def shingles(words: str) -> Column:
    """Hashes of all runs of five words, in order, with repeats; none for fewer words."""
    return F.expr(f"""if(size({words}) < {SHINGLE_WORDS}, array(), transform(
        sequence(1, size({words}) - {SHINGLE_WORDS - 1}), i -> xxhash64(slice({words}, i, {SHINGLE_WORDS}))))""").cast("array<bigint>")


def simhash(words: str) -> Column:
    """64 bits; each is set if it is set in the hashes of more than half of the words."""
    return F.expr(f"""aggregate(transform(sequence(0, 63), b -> size(filter({words}, w -> getbit(xxhash64(w), b) = 1))),
        0L, (code, ones) -> shiftleft(code, 1) | if(2 * ones > size({words}), 1L, 0L))""")


def blocks(fingerprint: str, flips: int) -> Column:
    """Keys for each block of the fingerprint: its place and its bits, with up to ``flips`` of them reversed."""
    masks = F.array(*[F.lit(sum(1 << bit for bit in bits)) for n in range(flips + 1) for bits in combinations(range(BLOCK_BITS), n)])

    def keys(place: int) -> Column:
        block = F.shiftrightunsigned(fingerprint, place * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)
        return F.transform(masks, lambda mask: block.bitwiseXOR(mask) + (place << BLOCK_BITS))

    return F.explode(F.concat(*map(keys, range(64 // BLOCK_BITS))))


def weighted_likeness(a: str, b: str) -> Column:
    """Shared over all shingles of two arrays, each weighted by how often it occurs."""
    both = f"""aggregate(array_distinct({a}), 0, (n, s) -> n + least(
        size(filter({a}, x -> x = s)), size(filter({b}, x -> x = s))))"""
    return F.expr(f"{both} / (size({a}) + size({b}) - {both})")


def leaks(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id",
          item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """doc_id, item_id, similarity, first_word, n_words: every item that a document contains, at its best place.

    A window of as many words as the item holds it if the weighted similarity
    of their five-word shingles is 0.75 or more. Such a window has a shingle of
    the item, so windows are laid where one occurs, at the same distance from
    the start as in the item. One that would cross an edge of the document is
    moved inside, and a document shorter than the item is one window, so items
    cut off at an edge are found. Fingerprints of windows and of items of one size
    meet in blocks, which finds all pairs within the radius; full shingles then
    decide. Documents that hold no item are left out. Null and blank texts hold
    none, and items of fewer than five words are not looked for.
    """
    sized = (items.select(F.col(item_id).alias("item_id"), words(item_text).alias("words")).filter(F.size("words") >= SHINGLE_WORDS)
             .select("item_id", F.size("words").alias("n_words"), shingles("words").alias("item_shingles"), simhash("words").alias("item_print")))
    sized = stored(sized, "benchmark-items")
    # Written small, so that Spark broadcasts it as long as it is small and else joins by shuffling.
    places = stored(sized.select("n_words", F.posexplode("item_shingles").alias("before", "shingle")).distinct(), "item-shingles")

    texts = docs.select(F.col(doc_id).alias("doc_id"), words(text).alias("words"))
    found = (texts.select("doc_id", F.posexplode(shingles("words")).alias("at", "shingle")).join(places, "shingle")
             .select("doc_id", "n_words", (F.col("at") - F.col("before")).alias("first_word"))
             .groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "n_words")).alias("windows")))
    inside = F.expr("""array_distinct(transform(windows, w -> struct(
        greatest(0, least(w.first_word, size(words) - w.n_words)) AS first_word, w.n_words AS n_words)))""")
    windows = (texts.join(stored(found, "leak-windows"), "doc_id").select("doc_id", "words", F.explode(inside).alias("w")).select("doc_id", "words", "w.*")
               .withColumn("words", F.expr("slice(words, first_word + 1, n_words)"))
               .select("doc_id", "first_word", "n_words", F.size("words").alias("width"), shingles("words").alias("shingles"),
                       simhash("words").alias("fingerprint")))
    windows = stored(windows.distinct(), "window-fingerprints")

    near = (windows.select("doc_id", "first_word", "n_words", "fingerprint", blocks("fingerprint", WINDOW_FLIPS).alias("block"))
            .join(sized.select("item_id", "n_words", "item_print", blocks("item_print", ITEM_FLIPS).alias("block")), ["n_words", "block"])
            .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("doc_id", "first_word", "n_words", "item_id").distinct())
    return (near.join(windows, ["doc_id", "first_word", "n_words"]).join(sized.select("item_id", "item_shingles"), "item_id")
            .withColumn("similarity", weighted_likeness("item_shingles", "shingles")).filter(F.col("similarity") >= LEAST_ALIKE)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("first_word"), "width")).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"), F.col("best.width").alias("n_words")))


def corpus_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table in ``documents``."""
    return leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
