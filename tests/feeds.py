"""Small feed tables built inside tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from postpulse.sources.tables import FEED_POSTS, SCHEMAS

BASE = dt.datetime(2026, 2, 1, 0, 0, 0)


def post(post_id, text, location="Newyork", minutes=0, user=1, handle="u1", lang="en", lon=None, lat=None,
         received_after_s=1):
    ts = BASE + dt.timedelta(minutes=minutes)
    return (post_id, user, handle, ts, ts + dt.timedelta(seconds=received_after_s), location, lang, lon, lat, text)


def feed_frame(spark, rows):
    return spark.createDataFrame(rows, FEED_POSTS)


def write_table(spark, folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))


def stop_rows(counting=("the", "a"), serving=("the", "", "new")):
    rows = [(i, "counting", t) for i, t in enumerate(counting)]
    rows += [(100 + i, "serving", t) for i, t in enumerate(serving)]
    return rows
