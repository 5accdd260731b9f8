"""Running all-time hashtag and content-word totals per location, published as top-50 snapshots.

One streaming read de-duplicates posts by post_id (key-only state that expires
by the feed's own clock, so a pause of the stream forgets nothing), explodes each post into (kind, term) pairs and keeps exact running totals per
(location, kind, term) in the state store.  The query runs in update mode, so
each micro-batch hands ``foreachBatch`` only the totals that changed.  Totals
never decrease, which makes the new top 50 of a location the top 50 of its
previous snapshot plus the changed totals; no batch ever re-reads all totals.
Snapshots are replaced per location through the versioned snapshot store, so
a replayed batch rewrites identical rows and an empty batch writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.operators.common import rank_top
from postpulse.session import run_folder
from postpulse.sources.store import TAG_SNAPSHOT, WORD_SNAPSHOT, SnapshotStore
from postpulse.streaming import runner

# Each kind is stored as the dashboard reads it: columns rank, <kind> and <kind>_count.
KIND_STORE = {"tag": ("hashtags", TAG_SNAPSHOT), "word": ("words", WORD_SNAPSHOT)}

# Copies of a post arrive within two hours of each other; the rest is for files that are read out of order.
REDELIVERY_HORIZON = "6 hours"


def term_pairs(posts: DataFrame, kinds: tuple[str, ...], stop_words: list[str]) -> DataFrame:
    """location, kind, term: one row per hashtag and/or content-word occurrence."""
    parts = []
    if "tag" in kinds:
        parts.append(F.transform(tx.hashtags("text"), lambda t: F.struct(F.lit("tag").alias("kind"), t.alias("term"))))
    if "word" in kinds:
        parts.append(F.transform(tx.content_words("text", stop_words),
                                 lambda t: F.struct(F.lit("word").alias("kind"), t.alias("term"))))
    pairs = parts[0] if len(parts) == 1 else F.concat(*parts)
    return posts.select("location", F.explode(pairs).alias("p")).select("location", "p.kind", "p.term")


def first_texts(stream: DataFrame, redelivery_horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """location, text: each post of a feed with ids once.

    A post id is forgotten when the feed's clock, the largest ``received_at``
    read so far, has passed the moment at which the stream read the post by
    ``redelivery_horizon``. While the stream is down that clock stands still, so
    a copy read after any pause is still recognised. Two watermarks do this, of
    which the slower one counts: one on ``received_at`` and one on the time of
    reading. As no row is read before its own batch, none is ever dropped as late,
    in whatever order files hold the deliveries. Loading an old feed keeps its
    ids until the feed has caught up with the present.
    """
    read_at = runner.batch_time()
    # A delivery without text adds no terms; de-duplicating among deliveries that
    # carry text counts each post's text exactly once even when a copy lacks it.
    heard = stream.filter(F.col("text").isNotNull()).select(
        "post_id", "location", "text", read_at.alias("read_at"), F.least("received_at", read_at).alias("feed_clock"))
    timed = heard.withWatermark("feed_clock", redelivery_horizon).drop("feed_clock").withWatermark("read_at", redelivery_horizon)
    return timed.dropDuplicatesWithinWatermark(["post_id"]).select("location", "text")


def running_totals(texts: DataFrame, kinds: tuple[str, ...], stop_words: list[str]) -> DataFrame:
    """location, kind, term, term_count: exact all-time totals."""
    return term_pairs(texts, kinds, stop_words).groupBy("location", "kind", "term").agg(F.count("*").alias("term_count"))


def merge_top(previous: DataFrame, changed_top: DataFrame, k: int) -> DataFrame:
    """New top-k per location from the previous snapshot and the top-k of the changed totals.

    A changed term outside the top k of the changed totals is beaten by k
    changed terms, so it cannot enter the new top k, not even with the stale
    count its previous snapshot row may still carry.  Only the top-k changed
    rows therefore replace previous rows, and the pool is at most 2k rows per
    location.
    """
    kept = previous.join(changed_top.select("location", "term"), ["location", "term"], "left_anti")
    pool = kept.select("location", "term", "term_count").unionByName(
        changed_top.select("location", "term", "term_count"))
    return rank_top(pool, k, [F.desc("term_count"), F.asc("term")], by=("location",)).select(
        "location", "rank", "term", "term_count")


def as_terms(snapshot: DataFrame, kind: str) -> DataFrame:
    return snapshot.select("location", "rank", F.col(kind).alias("term"), F.col(f"{kind}_count").alias("term_count"))


def publisher(spark: SparkSession, store_root: str, kinds: tuple[str, ...], k: int = 50):
    stores = {kind: SnapshotStore(spark, store_root, *KIND_STORE[kind]) for kind in kinds}
    order = [F.desc("term_count"), F.asc("term")]

    def publish(changed: DataFrame, batch_id: int) -> None:
        # At most k rows per (kind, location) survive; the per-task cut happens before the shuffle.
        top = rank_top(changed, k, order, by=("kind", "location")).drop("rank").persist()
        present = top.select("kind", "location").distinct().collect()
        for kind, store in stores.items():
            locations = sorted({r["location"] for r in present if r["kind"] == kind})
            if not locations:
                continue
            mine = top.filter(F.col("kind") == kind)
            merged = merge_top(as_terms(store.read(locations), kind), mine, k)
            store.write(merged.withColumnsRenamed({"term": kind, "term_count": f"{kind}_count"}))
        top.unpersist()

    return publish


def start_trends(spark: SparkSession, stream: DataFrame, store_root: str, checkpoint: str,
                 kinds: tuple[str, ...] = ("tag", "word"), stop_words: list[str] | None = None,
                 once: bool = False, trigger: str = runner.DEFAULT_TRIGGER, k: int = 50,
                 redelivery_horizon: str = REDELIVERY_HORIZON, with_ids: bool = True, name: str | None = None):
    """Start (or resume from ``checkpoint``) the running-totals stream publishing to ``store_root``.

    A feed of plain lines has no post ids (``with_ids`` is false): each line is a post
    of its own, and the stream remembers none of them.
    """
    runner.use_rocksdb(spark)
    texts = first_texts(stream, redelivery_horizon) if with_ids else stream.select("location", "text")
    writer = running_totals(texts, kinds, stop_words or []).writeStream.outputMode("update")
    with runner.several_watermarks(spark):
        return runner.run(writer.foreachBatch(publisher(spark, store_root, kinds, k)), checkpoint, once, trigger, name)


def read_trends(spark: SparkSession, store_root: str, kind: str) -> DataFrame:
    """location, rank, term, term_count from the published snapshot of one kind."""
    return as_terms(SnapshotStore(spark, store_root, *KIND_STORE[kind]).read(), kind)


def trends_once(spark: SparkSession, source: str, kinds: tuple[str, ...], stop_words: list[str],
                file_name: str | None = None, work: str | None = None) -> dict[str, DataFrame]:
    """Process everything now in ``source`` as a stream and return the published snapshots."""
    work = work or run_folder(spark, "live_trends")
    stream = runner.open_feed(spark, source, file_name)
    start_trends(spark, stream, f"{work}/snapshots", f"{work}/checkpoint", kinds, stop_words, once=True)
    return {kind: read_trends(spark, f"{work}/snapshots", kind) for kind in kinds}


def line_trends_once(spark: SparkSession, folder: str, stop_words: list[str], work: str | None = None) -> DataFrame:
    """location, kind, rank, term, term_count over text files of posts in ``folder``/location=<name>, read as a stream."""
    work = work or run_folder(spark, "line_trends")
    stream = runner.read_post_stream(spark, "text", folder, location=None)
    start_trends(spark, stream, f"{work}/snapshots", f"{work}/checkpoint", stop_words=stop_words, once=True, with_ids=False)
    return all_trends({kind: read_trends(spark, f"{work}/snapshots", kind) for kind in KIND_STORE})


def all_trends(snapshots: dict[str, DataFrame]) -> DataFrame:
    """location, kind, rank, term, term_count: the snapshots of both kinds in one table."""
    tags, words = (snapshots[kind].withColumn("kind", F.lit(kind)) for kind in ("tag", "word"))
    return tags.unionByName(words).select("location", "kind", "rank", "term", "term_count")
