"""Tests that high-cardinality audits scale task count, not task size, with input size."""

import re
from hashlib import sha256

import pytest

from calltide.plans import data_quality
from calltide.session import TASK_BYTES_CONF, small_task_settings, temporary_settings
from calltide.sources import scratch
from calltide.sources.tables import get_table_bytes
from tests import awkward_tables
from tests.statements import STATEMENTS
from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    make_call,
    make_message,
    name_of,
    plan_of,
)

AUDITS = [data_quality.reconcile_history_with_topic, data_quality.call_field_profile]


@pytest.fixture
def distinct_calls_dir(tmp_path):
    """Calls whose numbers are made up for the test, so that they neither repeat nor compress."""
    crime_ids = (sha256(str(i).encode()).hexdigest() for i in range(2000))
    calls = [make_call(time=MIDNIGHT, crime_id=crime_id) for crime_id in crime_ids]
    messages = [make_message(offset, call) for offset, call in enumerate(calls[-20:])]
    return awkward_tables.write(
        tmp_path, {"service_calls": calls[:-10], "call_messages": messages}
    )


@pytest.mark.parametrize("query", AUDITS, ids=name_of)
def test_scans_and_shuffles_are_partitioned_by_size(spark, distinct_calls_dir, query):
    tracker = spark.sparkContext.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    task_bytes = get_table_bytes(spark, distinct_calls_dir, "service_calls") // 24
    with temporary_settings(spark, {TASK_BYTES_CONF: str(task_bytes)}):
        conf_before = spark.conf.getAll
        assert_matches_sql(
            query(spark, distinct_calls_dir), STATEMENTS[query], distinct_calls_dir
        )
        assert spark.conf.getAll == conf_before
    jobs = map(
        tracker.getJobInfo, sorted(set(tracker.getJobIdsForGroup()) - prior_job_ids)
    )
    scan_tasks, post_shuffle_tasks, *_ = (
        tracker.getStageInfo(max(job.stageIds)).numTasks for job in jobs
    )
    assert scan_tasks >= 24 and post_shuffle_tasks >= 12


@pytest.mark.parametrize("query", AUDITS, ids=name_of)
def test_materialized_audits_avoid_cross_joins_and_python_udfs(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(scratch, "materialize", plan_of)
    plan = query(spark, awkward_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_small_task_settings_keep_only_finer_grained_session_values(spark):
    session_conf = {
        "spark.sql.files.maxPartitionBytes": "1GB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "300",
    }
    with temporary_settings(spark, session_conf):
        for input_bytes, expected_partitions in ((2**30, 300), (2**32, 1024)):
            task_conf = small_task_settings(spark, input_bytes)
            assert [int(task_conf[key]) for key in session_conf] == [
                2**24,
                2**14,
                expected_partitions,
            ]
