"""Snapshot replacement and the append-only history."""

import tempfile

from pyspark.sql import functions as F

from postpulse.sources.store import TAG_SNAPSHOT, HistoryTable, SnapshotStore


def snap(spark, rows):
    return spark.createDataFrame(rows, "rank int, tag string, tag_count long, location string")


def test_replace_only_written_locations(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"), "hashtags", TAG_SNAPSHOT)
    store.write(snap(spark, [(1, "#a", 5, "X"), (1, "#b", 4, "Y")]))
    store.write(snap(spark, [(1, "#c", 9, "X")]))
    assert store.write(snap(spark, [])) is None
    got = sorted((r.location, r.tag) for r in store.read().collect())
    assert got == [("X", "#c"), ("Y", "#b")]
    # Replaying the same write changes nothing.
    store.write(snap(spark, [(1, "#c", 9, "X")]))
    assert sorted((r.location, r.tag) for r in store.read().collect()) == got


def test_missing_snapshot_reads_empty(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"), "words", TAG_SNAPSHOT)
    assert store.read().count() == 0


def test_history_appends_each_day_once(spark):
    history = HistoryTable(spark, tempfile.mkdtemp(prefix="hist-") + "/h")
    rows = spark.createDataFrame([("2026-02-01", "us", "#a", 3), ("2026-02-02", "X", "#a", 4)],
                                 "day string, location string, tag string, count long").withColumn(
        "time", F.to_timestamp(F.date_add(F.to_date("day"), 1)))
    assert history.append(rows, ["2026-02-01"]) == ["2026-02-01"]
    assert history.append(rows, ["2026-02-01", "2026-02-02"]) == ["2026-02-02"]
    got = sorted((r.location, r["count"]) for r in history.read().collect())
    assert got == [("USA", 3), ("X", 4)]
