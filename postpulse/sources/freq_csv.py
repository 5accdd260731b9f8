"""Headerless ``word,count`` CSV exports stored as raw lines.

Lines are parsed with ``from_csv`` and a declared two-column schema (double
quotes wrap fields, a doubled quote is one quote, empty stays empty).  A line
is valid with exactly two fields and a count of an optional sign and ASCII
digits; the rest is quarantined with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_SCHEMA = "word STRING, freq STRING"
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}

# One CSV field: quoted (doubled quotes inside) or a run without commas that doesn't start with a quote.
FIELD = r'(?:"(?:[^"]|"")*+"|(?!")[^,]*+)'
TWO_FIELDS = "^" + FIELD + "," + FIELD + "$"
INTEGER = r"^[+-]?[0-9]+$"


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows: line_id, word, freq; quarantine: line_id, reason)."""
    parsed = lines.withColumn("f", F.from_csv("line", CSV_SCHEMA, CSV_OPTIONS))
    two = F.col("line").rlike(TWO_FIELDS)
    numeric = F.coalesce(F.col("f.freq").rlike(INTEGER), F.lit(False))
    reason = (F.when(F.col("line") == "", F.lit("empty line"))
              .when(~two, F.lit("not two fields"))
              .when(~numeric, F.lit("count is not an integer"))
            .when(F.col("f.freq").try_cast("long").isNull(), F.lit("count is too large")))
    checked = parsed.withColumn("reason", reason)
    quarantine = checked.filter(F.col("reason").isNotNull()).select("line_id", "reason")
    valid = checked.filter(F.col("reason").isNull()).select(
        # An empty first field is the empty word (the CSV reader yields null for it).
        "line_id", F.coalesce(F.col("f.word"), F.lit("")).alias("word"),
        F.col("f.freq").try_cast("long").alias("freq"))
    return valid, quarantine


def latest_frequencies(valid: DataFrame) -> DataFrame:
    """word, freq: the value on each word's last valid line (a partial max_by per word)."""
    return valid.groupBy("word").agg(F.max_by("freq", "line_id").alias("freq"))


def read_lines(spark, path: str) -> DataFrame:
    """Raw lines of headerless CSV exports as (line_id, file_name, line_no, line).

    ``line_id`` follows reading order: files in name order, lines in file
    order, so the last valid line of a word is the one read last.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"))
    in_file = Window.partitionBy("file_name").orderBy("block", "pos")
    numbered = raw.withColumn("line_no", F.row_number().over(in_file))
    offsets = (numbered.groupBy("file_name").agg(F.count("*").alias("n"))
               .withColumn("before", F.coalesce(F.sum("n").over(
                   Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    return (numbered.join(F.broadcast(offsets.select("file_name", "before")), "file_name")
            .select((F.col("before") + F.col("line_no")).alias("line_id"), "file_name",
                    F.col("line_no").cast("int"), "line"))
