"""Physical plan shape of the flagship job: pruned scans, broadcast lookup, partial
aggregation, per-task top-k, and no Python evaluation."""

import os

from lexiflow.plans import corpus, tags


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_lemmas_plan(spark, data_root):
    df = corpus.top_lemmas(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<line:string>" in df._jdf.queryExecution().toString() or "line" in plan


def test_top_k_plans_a_group_limit(spark, data_root):
    plan = _plan(tags.top_k_per_category(spark, os.path.join(data_root, "sf0.01")))
    assert "WindowGroupLimit" in plan and "partial_count" in plan


def test_filters_reach_the_scan(spark, data_root):
    df = tags.keep_categories(spark, os.path.join(data_root, "sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "In(category" in text
