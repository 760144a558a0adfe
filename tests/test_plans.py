"""Plans stay on the JVM and never fall back to nested-loop or cartesian joins."""

import pytest

from vaultforge.plans import marts, quality_jobs, vault_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")

JOBS = [
    marts.group_conversion_job,
    marts.group_activity_summary_job,
    marts.user_activity_summary_job,
    marts.sent_by_country_job,
    marts.inviter_leaderboard_job,
    quality_jobs.foreign_key_violations_job,
    quality_jobs.staging_quality_report_job,
    vault_jobs.hash_key_collisions_job,
    vault_jobs.duplicate_events_report_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_nested_loops(spark, odd, job):
    plan = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_flagship_pushes_filters_into_scans(spark, odd):
    from vaultforge.sources.staging import Staging

    joiners = marts.joiner_counts(Staging.read(spark, odd))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(event,add)" in joiners
    plan = marts.group_conversion_job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "In(message_group" in plan
