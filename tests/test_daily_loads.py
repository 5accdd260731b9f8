"""Jobs that build on stored days: a new day reads only its own posts and gives the rows of a full run."""

import datetime as dt
import os
import tempfile

from compare import duck_connection, duck_rows, spark_rows
from feeds import BASE
from pyspark.sql import functions as F
from postpulse.operators import trends as tr
from postpulse.plans import trends
from postpulse.plans.inputs import feed
from postpulse.plans.reference import reference_sql
from postpulse.sources.daily import DailyLoads


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def two_loads(spark, sf_small):
    """Folders with the feed's posts before and from 10 February; neither holds the other's posts."""
    cut = F.lit(BASE + dt.timedelta(days=9))
    folders = [tempfile.mkdtemp(prefix="days-") for _ in range(2)]
    for folder, part in zip(folders, (F.col("ts") < cut, F.col("ts") >= cut)):
        feed(spark, sf_small).filter(part).write.parquet(f"{folder}/feed_posts.parquet")
    return folders


def test_label_charts_build_on_stored_days(spark, sf_small):
    labels, store = spark.read.parquet(f"{sf_small}/post_labels.parquet"), tempfile.mkdtemp(prefix="stores-")
    cut = F.lit(BASE + dt.timedelta(days=14))
    for part in (F.col("labelled_at") < cut, F.col("labelled_at") >= cut):
        folder = tempfile.mkdtemp(prefix="labels-")
        labels.filter(part).write.parquet(f"{folder}/post_labels.parquet")
        for _ in range(2):  # doing a load again adds nothing
            history = rows(trends.label_chart_history(spark, folder, store))
    assert history == rows(trends.label_chart_history(spark, sf_small))


def test_new_days_are_filtered_in_the_scan(spark, sf_small):
    loads = DailyLoads(spark, tempfile.mkdtemp(prefix="loads-"))
    loads.write(spark.range(1), dt.date(2026, 2, 9))
    new, last_day = loads.unseen(feed(spark, sf_small))
    assert "GreaterThanOrEqual(ts,2026-02-10" in new.select("ts")._jdf.queryExecution().executedPlan().toString()
    assert last_day == dt.date(2026, 2, 28)


def test_unfinished_load_is_done_again(spark):
    path = tempfile.mkdtemp(prefix="loads-")
    os.makedirs(f"{path}/until=2026-02-03")
    loads = DailyLoads(spark, path)
    assert loads.covered_until() is None and loads.read("id long").count() == 0
    loads.write(spark.range(2), dt.date(2026, 2, 3))
    assert loads.covered_until() == dt.date(2026, 2, 3) and loads.read("id long").count() == 2


def test_period_tops_match_exact_counts_and_users_nearly(spark, sf_mid):
    columns, got = spark_rows(trends.trend_periods(spark, sf_mid))
    want = duck_rows(duck_connection(sf_mid), reference_sql("estimates/trend_periods"), columns)
    assert [r[:-1] for r in got] == [r[:-1] for r in want]
    assert all(abs(a[-1] - b[-1]) <= max(2, 0.1 * b[-1]) for a, b in zip(got, want))


def test_episode_ends_with_a_day_off(spark):
    days = [("#a", 1, 5), ("#a", 2, 7), ("#a", 3, 7), ("#a", 5, 1), ("#b", 2, 8), ("#b", 5, 9)]
    counts = spark.createDataFrame([("X", dt.date(2026, 2, d), t, n) for t, d, n in days], "location string, day date, tag string, tag_count long")
    day = lambda n: dt.date(2026, 2, n)
    assert rows(tr.trend_episodes(counts, 1)) == [("X", "#a", day(1), day(1), 1, 5, day(1), 5), ("X", "#a", day(3), day(3), 1, 7, day(3), 7),
                                                  ("X", "#b", day(2), day(2), 1, 8, day(2), 8), ("X", "#b", day(5), day(5), 1, 9, day(5), 9)]
    assert rows(tr.trend_episodes(counts, 2))[0] == ("X", "#a", day(1), day(3), 3, 19, day(2), 7)
