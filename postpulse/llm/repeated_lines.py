"""Boilerplate lines that recur across documents, found as templates with variable fields."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm import kernels as kn
from postpulse.llm.storage import stored

LEADING_TOKENS = 3    # tokens below the token count in the tree
MIN_DOCUMENTS = 5     # documents that make a template recurring
CONSTANT_SHARE = 0.7  # tokens of a template that must not be variable
FIELD_SHARE = 0.5     # a token is a field if it is rarer than this part of the template's constants
FIELD = 0             # stands for a token with a digit in it
RESULT = "n_lines long, n_dropped long"


class Shapes(NamedTuple):
    """Lines with a word in them, of many texts."""
    text: np.ndarray    # number of the text
    line: np.ndarray    # number of the line over all texts
    leaf: np.ndarray    # hash of the token count and the leading tokens
    shape: np.ndarray   # hash of all tokens
    tokens: np.ndarray  # hashes of the tokens of all lines
    bounds: np.ndarray  # first token of each line, and the total


def line_shapes(data: np.ndarray, bounds: np.ndarray) -> Shapes:
    starts, _, text = kn.line_spans(data, bounds)
    words, _ = kn.word_spans(data, bounds)
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
    tokens = kn.word_hashes(data, words)
    tokens[digits[np.append(words[1:], len(data))[:len(words)]] > digits[words]] = FIELD
    per_line = np.searchsorted(words, np.append(starts, len(data)))
    some = np.flatnonzero(np.diff(per_line))
    first, count = per_line[some], np.diff(per_line)[some]
    if not len(some):
        none = np.empty(0, np.int64)
        return Shapes(none, none, none, none, none.astype(np.int32), np.zeros(1, np.int32))
    place = (np.arange(len(tokens)) - np.repeat(first, count)).astype(np.uint64)
    placed = kn.mix(tokens + kn.mix(place + np.uint64(1)))
    size = kn.mix(count.astype(np.uint64))
    leaf = np.add.reduceat(np.where(place < LEADING_TOKENS, placed, np.uint64(0)), first) + size
    return Shapes(text[some], some, leaf.view(np.int64), (np.add.reduceat(placed, first) + size).view(np.int64),
                  tokens.astype(np.uint32).view(np.int32), np.append(first, len(tokens)).astype(np.int32))


def parsed_lines(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """id, leaf, shape, tokens: one row for each line with a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kn.slices(batch, text):
                s = line_shapes(*kn.text_bytes(part.column(text)))
                yield pa.RecordBatch.from_arrays([part.column(doc_id).take(pa.array(s.text)), pa.array(s.leaf), pa.array(s.shape),
                                                  pa.ListArray.from_arrays(pa.array(s.bounds), pa.array(s.tokens))], ["id", "leaf", "shape", "tokens"])

    schema = T.StructType([T.StructField("id", docs.schema[doc_id].dataType), T.StructField("leaf", T.LongType()),
                           T.StructField("shape", T.LongType()), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    return docs.select(doc_id, text).filter(F.col(doc_id).isNotNull() & F.col(text).isNotNull()).mapInArrow(run, schema)


def templates(shapes: DataFrame) -> DataFrame:
    """leaf, shape, template for shapes (leaf, shape, tokens, n, leaf_lines) that are mostly constant.

    The leading tokens are the same all over a leaf. Of the others, the commonest
    ones that a template needs to be mostly constant tell how often the template
    occurs. A token that less than half as many lines have at its place is a field.
    Only proportions count, so a small part of a corpus gives the same fields as
    the whole.
    """
    later = F.filter(F.transform("tokens", lambda t, i: F.struct(i.alias("place"), t.alias("token"))),
                     lambda x: (x.place >= LEADING_TOKENS) & (x.token != FIELD))
    leading = F.size(F.filter(F.slice("tokens", 1, LEADING_TOKENS), lambda t: t != FIELD))
    needed = F.ceil(CONSTANT_SHARE * F.size("tokens")) - leading
    places = (shapes.select("leaf", "shape", "n", "leaf_lines", needed.cast("int").alias("needed"), F.explode_outer(later).alias("at"))
              .select("*", "at.place", "at.token").drop("at"))
    common = places.groupBy("leaf", "place", "token").agg(F.sum("n").alias("lines"))
    used = F.when(F.col("place").isNotNull(), F.struct("lines", "place", "token"))
    lines = (places.join(common, ["leaf", "place", "token"], "left").groupBy("leaf", "shape", "leaf_lines", "needed")
             .agg(F.sort_array(F.collect_list(used), asc=False).alias("tokens")).filter(F.size("tokens") >= F.col("needed")))
    usual = F.when(F.col("needed") <= 0, F.col("leaf_lines")).otherwise(F.try_element_at("tokens", F.greatest("needed", F.lit(1))).lines)
    constants = F.filter("tokens", lambda t: t.lines >= FIELD_SHARE * F.col("usual"))
    name = F.xxhash64("leaf", F.array_sort(F.transform(constants, lambda t: F.struct(t.place, t.token))))
    return lines.withColumn("usual", usual).select("leaf", "shape", name.alias("template"))


def without_recurring_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without lines of recurring templates, plus n_lines and n_dropped.

    A line descends a tree by its token count and first three tokens; tokens
    with digits count as variable. In the leaf it reaches, tokens that vary among
    otherwise like lines become fields (see ``templates``). Lines that agree in all
    constants share a template. One that is found in five documents or more is
    recurring. Its lines stay in the document with the smallest id and go from
    all others.

    Blank lines stay. A null text stays null, with no lines. A row without an id
    stays as it is and counts for no template. Columns and repeated rows are
    kept; rows of one id count as one document.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lines = stored(parsed_lines(docs, text, doc_id), "lines")
    leaves = (lines.groupBy("leaf", "id").agg(F.count("*").alias("n")).groupBy("leaf")
              .agg(F.count("*").alias("documents"), F.sum("n").alias("leaf_lines")).filter(F.col("documents") >= MIN_DOCUMENTS).drop("documents"))
    lines = stored(lines.join(leaves, "leaf"), "lines-of-shared-leaves")
    shapes = lines.groupBy("leaf", "shape").agg(F.count("*").alias("n"), F.any_value("leaf_lines").alias("leaf_lines"), F.any_value("tokens").alias("tokens"))
    named = stored(lines.select("id", "leaf", "shape").distinct().join(templates(stored(shapes, "line-shapes")), ["leaf", "shape"]), "line-templates")
    recurring = (named.groupBy("template", "id").agg(F.lit(1).alias("n")).groupBy("template")
                 .agg(F.count("*").alias("documents"), F.min("id").alias("first")).filter(F.col("documents") >= MIN_DOCUMENTS))
    shapes_column = f"shapes_{uuid4().hex}"
    dropped = (named.join(recurring, "template").filter("id > first").groupBy(F.col("id").alias(f"id_{shapes_column}"))
               .agg(F.collect_set("shape").alias(shapes_column)))
    return cut(docs.join(dropped, F.col(doc_id) == F.col(f"id_{shapes_column}"), "left").drop(f"id_{shapes_column}"), text, shapes_column)


def cut(docs: DataFrame, text: str, shapes: str) -> DataFrame:
    """Remove the lines with the shapes that a row lists; RESULT takes the place of that list."""
    counts = docs.sparkSession.createDataFrame([], RESULT).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in kn.slices(batch, text):
                texts, unwanted = part.column(text), part.column(shapes)
                data, bounds = kn.text_bytes(texts)
                n_lines = np.bincount(kn.line_spans(data, bounds)[2], minlength=len(texts)) * texts.is_valid().to_numpy(zero_copy_only=False)
                n_dropped = np.zeros(len(texts), np.int64)
                changed = np.flatnonzero(unwanted.is_valid().to_numpy(zero_copy_only=False))
                if len(changed):
                    new = texts.to_pylist()
                    for k in changed:
                        found = line_shapes(data[bounds[k]:bounds[k + 1]], np.array([0, bounds[k + 1] - bounds[k]]))
                        gone = set(found.line[np.isin(found.shape, unwanted[k].values.to_numpy())].tolist())
                        new[k] = "\n".join(line for i, line in enumerate(new[k].split("\n")) if i not in gone) if gone else new[k]
                        n_dropped[k] = len(gone)
                    texts = pa.array(new, pa.string())
                columns = {name: part.column(name) for name in part.schema.names if name != shapes}
                yield pa.RecordBatch.from_pydict({**columns, text: texts, "n_lines": pa.array(n_lines), "n_dropped": pa.array(n_dropped)})

    return docs.mapInArrow(run, T.StructType([f for f in docs.schema.fields if f.name != shapes] + counts.fields))


def corpus_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each row of ``documents`` loses, and a digest of what is left."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_recurring_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
