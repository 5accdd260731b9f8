"""Live sentiment and category charts from two streams: the posts and their labels.

A label may arrive before its post or long after it, and a later label replaces
an earlier one. A stream-stream join gives each label its post's location once
both are there. For every labelled post, a second state keeps the latest label. A
label that changes what its post counts for emits +1 and -1 changes, and each
micro-batch adds the sums of its changes to the stored charts. No batch reads
all posts or labels again, and the result doesn't depend on which stream is ahead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postpulse.operators.labels import CATEGORY_DOMAIN, SENTIMENT_DOMAIN, chart_positions
from postpulse.sources.store import SnapshotStore
from postpulse.streaming import runner

STATE = "labelled_at long, label_id long, sentiment string, category string"
CHANGES = "location string, kind string, name string, change long"

# ``before`` is the value that ``batch_id`` found, so that a replayed batch starts from it again.
CHART_SNAPSHOT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("value", T.LongType()),
    T.StructField("before", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def located_labels(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """post_id, location, labelled_at (microseconds), label_id, sentiment, category: each label whose post is in the feed.

    Values outside the fixed domains become null, as no chart counts them. A
    redelivered post repeats its labels, which changes nothing later on. Labels may
    come at any time, so the join remembers ids and locations of all posts.
    """
    known = labels.filter("post_id is not null and labelled_at is not null and label_id is not null").select(
        "post_id", F.unix_micros("labelled_at").alias("labelled_at"), "label_id",
        *[F.when(F.col(kind).isin(domain), F.col(kind)).alias(kind) for kind, domain in (("sentiment", SENTIMENT_DOMAIN), ("category", CATEGORY_DOMAIN))])
    return posts.select("post_id", "location").filter("location is not null").join(known, "post_id")


def label_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep one post's latest label and emit what changed in the charts."""
    latest = old = state.get if state.exists else None
    for frame in frames:
        location = frame.location.iloc[0]
        arrived = max(zip(frame.labelled_at.tolist(), frame.label_id.tolist(), frame.sentiment, frame.category, strict=True), key=lambda label: label[:2])
        if latest is None or arrived[:2] > tuple(latest[:2]):
            latest = arrived
    if latest is old:
        return
    state.update(latest)
    before, now = (set(zip(("sentiment", "category"), label[2:], strict=True)) if label else set() for label in (old, latest))
    changes = [(location, kind, name, change) for values, change in ((before - now, -1), (now - before, 1)) for kind, name in values if name is not None]
    if changes:
        yield pd.DataFrame(changes, columns=["location", "kind", "name", "change"])


def publisher(spark: SparkSession, store_root: str):
    store = SnapshotStore(spark, store_root, "label_charts", CHART_SNAPSHOT)

    def publish(changes: DataFrame, batch_id: int) -> None:
        # One row for each chart value of a place. It is read twice, so the state must not be updated again for it.
        sums = changes.groupBy("location", "kind", "name").agg(F.sum("change").alias("change")).persist()
        places = [r.location for r in sums.select("location").distinct().collect()]
        if places:
            key = ["location", "kind", "name"]
            stored = store.read(places).select(*key, F.when(F.col("batch_id") == batch_id, F.col("before")).otherwise(F.col("value")).alias("before"))
            charts = sums.select("location").distinct().select("location", F.inline(chart_positions()))
            found = charts.join(stored, key, "left").join(sums, key, "left").withColumn("before", F.coalesce("before", F.lit(0).cast("long")))
            store.write(found.withColumns({"value": F.col("before") + F.coalesce("change", F.lit(0)), "batch_id": F.lit(batch_id).cast("long")}).repartition(1))
        sums.unpersist()

    return publish


def start_label_charts(spark: SparkSession, posts: DataFrame, labels: DataFrame, store_root: str, checkpoint: str,
                       once: bool = False, trigger: str = runner.DEFAULT_TRIGGER):
    """Start (or resume from ``checkpoint``) the stream that keeps the charts in ``store_root``; the two belong together."""
    runner.use_rocksdb(spark)
    changes = located_labels(posts, labels).groupBy("post_id").applyInPandasWithState(label_changes, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)
    return runner.run(changes.writeStream.outputMode("append").foreachBatch(publisher(spark, store_root)), checkpoint, once, trigger)


def read_label_charts(spark: SparkSession, store_root: str, places: DataFrame) -> DataFrame:
    """location, kind, name, position, value: the stored charts of ``places``, with zeros where nothing has been counted."""
    stored = SnapshotStore(spark, store_root, "label_charts", CHART_SNAPSHOT).read().select("location", "kind", "name", "value")
    charts = places.select("location", F.inline(chart_positions()))
    return (charts.join(stored, ["location", "kind", "name"], "left")
            .select("location", "kind", "name", "position", F.coalesce("value", F.lit(0).cast("long")).alias("value")))
