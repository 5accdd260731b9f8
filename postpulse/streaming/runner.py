"""Starting feed streams: state store, checkpoints and triggers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.tables import read_feed_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The live dashboard refreshes once a minute.
DEFAULT_TRIGGER = "60 seconds"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) rather than on the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


@contextmanager
def several_watermarks(spark: SparkSession) -> Iterator[None]:
    """Streams started inside may set two watermarks on the same rows; the slower one then counts.

    Spark allows this unless it tracks a watermark for each operator, which only
    append mode needs.
    """
    setting = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def open_feed(spark: SparkSession, source: str, file_name: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    return read_feed_stream(spark, source, max_files_per_trigger, file_name)


def batch_time() -> F.Column:
    """The micro-batch timestamp: constant within a batch, increasing across batches, and
    restored from the offset log when a batch is replayed."""
    return F.current_timestamp()


def run(writer, checkpoint: str, once: bool, trigger: str = DEFAULT_TRIGGER, name: str | None = None):
    """Start a stream; with ``once`` process everything available and wait for it to finish."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()


def read_post_stream(spark: SparkSession, fmt: str, path: str | None = None, location: str | None = "Newyork",
                     **options) -> DataFrame:
    """Open a post stream of any file or socket format.

    Parquet and JSON sources carry the feed schema.  Plain-text sources (files
    or a ``socket`` with ``host``/``port`` options) carry one post per line; they
    get ``location`` as a constant (or, if it is None, from folders named
    ``location=<name>`` below ``path``) and the micro-batch time as ``ts`` and
    ``received_at``, and no post id (``post_id`` is null).
    """
    from postpulse.sources.tables import FEED_POSTS

    reader = spark.readStream.format(fmt).options(**options)
    if fmt in ("parquet", "json"):
        return reader.schema(FEED_POSTS).load(path)
    if location is None:
        reader = reader.schema("value string, location string")
    lines = reader.load(path) if path else reader.load()
    now = batch_time()
    return lines.select(F.lit(None).cast("long").alias("post_id"), F.lit(None).cast("long").alias("user_id"),
                        F.lit(None).cast("string").alias("user_handle"), now.alias("ts"), now.alias("received_at"),
                        (F.col("location") if location is None else F.lit(location)).alias("location"), F.lit(None).cast("string").alias("lang"),
                        F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"),
                        F.col("value").alias("text"))


def preview(df: DataFrame, rows: int = 20, checkpoint: str | None = None, once: bool = True):
    """Print the first rows of a frame, or of every micro-batch of a stream, to the console."""
    if not df.isStreaming:
        df.show(rows, truncate=False)
        return None
    writer = df.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    mode = "complete" if df.isStreaming and _has_aggregation(df) else "append"
    writer = writer.outputMode(mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def _has_aggregation(df: DataFrame) -> bool:
    return "Aggregate" in df._jdf.queryExecution().logical().toString()
