"""From raw documents to packed training sequences, in five stages.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")   # a folder with documents.parquet and benchmark.parquet

Each stage takes (spark, documents, folder). All but the last return documents
with the same columns, less what they reject. A stage's result is written below
``spark.checkpoint.dir`` before the next one reads it, so a failure costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import contamination, languages, near_duplicates, packing, repeated_lines
from postpulse.llm.storage import stored

LEAST_SCORE = 0.5  # share of a text's words that its language must explain


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents with letters that are mostly in one of the labelled languages."""
    labelled = languages.identify(docs, languages.fit(docs))
    return labelled.filter((F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that recur across documents, and documents of which nothing is left."""
    cut = repeated_lines.without_recurring_lines(docs)
    return (cut.filter("n_dropped = 0 or trim(text) != ''")
            .withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    kept = near_duplicates.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    found = contamination.leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their place in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(stored(packing.token_pieces(docs, tokenizer), "pieces"))


STAGES = [
    ("known_language", known_language),
    ("own_lines", own_lines),
    ("one_of_each", one_of_each),
    ("without_leaks", without_leaks),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
