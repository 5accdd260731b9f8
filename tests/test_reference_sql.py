"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from postpulse import jobs as registry
from compare import diff, duck_connection, duck_rows, spark_rows
from postpulse.plans.reference import reference_names, reference_sql


def _check(spark, root, name):
    con = duck_connection(root)
    cols, got = spark_rows(registry.JOBS[name](spark, root))
    want = duck_rows(con, reference_sql(name), cols)
    assert got == want, f"{name}\n" + diff(got, want)


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_small(spark, sf_small, name):
    _check(spark, sf_small, name)


@pytest.mark.parametrize("name", ["history_append", "late_arrival_report", "emerging_hashtags", "search_posts",
                                  "windowed_hashtag_counts", "search_page_ingest"])
def test_results_do_not_depend_on_session_time_zone(spark, sf_small, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        _check(spark, sf_small, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
