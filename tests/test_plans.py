"""Plan shape of the heavy queries: no Python, no cartesian products, pruned scans."""

from __future__ import annotations

from promoscope.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_campaign_lift_plan_stays_in_the_jvm(spark, small_dir):
    text = plan_text(jobs.fact_campaign_lift(spark, small_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text
    assert "BroadcastHashJoin" in text


def test_lift_scan_reads_only_needed_columns(spark, small_dir):
    text = jobs.fact_campaign_lift(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "trans_time" not in text and "coupon_disc" not in text


def test_exposure_flag_does_not_shuffle_sales_lines(spark, small_dir):
    """The lines are shuffled once, to their exposed days: these grow with the households, so no machine gets them all."""
    text = plan_text(jobs.exposure_flag(spark, small_dir))
    assert text.count("SortMergeJoin") == 1 and "SortMergeJoin [household_key" in text
    assert "BroadcastHashJoin [household_key" not in text
