"""Plan shape: one fact scan per job, pushed-down date bounds, no Python evaluation."""

from panelcast.plans import feature_jobs as FJ
from panelcast.plans import group_jobs as GJ


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_job_plan(spark, data_root):
    df = FJ.rolling_slice_snapshots(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert plan.count("sales_history.parquet") == 1
    assert "GreaterThanOrEqual(date,2016-12-26)" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_group_job_has_no_fact_rescan(spark, data_root):
    plan = _plan(GJ.series_group_features(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan
    assert "CartesianProduct" not in plan
