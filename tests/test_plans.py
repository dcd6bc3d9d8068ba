"""Physical plans: pruned scans, no row-at-a-time Python, bounded top-k."""

from __future__ import annotations

from wordspace.operators import queries
from wordspace.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revision_text_prunes_nested_columns(spark, sf001):
    plan = _plan(jobs.drop_missing_text(spark, sf001))
    assert "ReadSchema: struct<id:bigint,revision:struct<text:string>>" in plan
    assert "IsNotNull(revision.text)" in plan or "isnotnull(revision" in plan.lower()


def test_token_jobs_stay_in_the_jvm(spark, sf001):
    plan = _plan(jobs.vocabulary(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_lookup_has_no_python(spark, sf001):
    plan = _plan(jobs.lookup_words(spark, sf001))
    assert "Python" not in plan


def test_search_uses_group_limit(spark, sf001):
    plan = _plan(jobs.synonyms(spark, sf001))
    assert "CartesianProduct" in plan and "MapInArrow" in plan
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan


def test_tokenizing_neither_runs_a_job_nor_shuffles_text(spark, sf001):
    tracker, group = spark.sparkContext.statusTracker(), "building token counts"
    spark.sparkContext.setJobGroup(group, group)
    df = jobs.tokenize(spark, sf001)
    assert not tracker.getJobIdsForGroup(group)
    assert "Exchange" not in _plan(df)
