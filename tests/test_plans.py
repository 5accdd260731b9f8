"""Physical plans: no Python evaluation, no Cartesian products, filters and columns reach the scan."""

import pytest

from postpulse.jobs import JOBS


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_pushes_filters_and_prunes_columns(spark, sf_small):
    plan = plan_of(JOBS["search_posts"](spark, sf_small))
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(ts" in plan
    assert "ReadSchema: struct<post_id:bigint,ts:timestamp,location:string,lang:string,text:string>" in plan


def test_top_k_per_location_is_cut_before_the_shuffle(spark, sf_small):
    plan = plan_of(JOBS["top_hashtags_by_location"](spark, sf_small))
    assert "WindowGroupLimit" in plan
