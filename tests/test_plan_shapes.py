"""Test physical plan properties that determine performance at scale."""

import re

import pytest

from calltide.commands import QUERIES
from calltide.operators.payloads import parse_calls
from calltide.plans import capacity, data_quality, history
from calltide.schemas import CRIME_TYPE
from calltide.session import temporary_settings
from calltide.sources.tables import read_table
from tests.support import name_of, plan_of

REPORTS = [
    query
    for query in QUERIES.values()
    if query.__module__ in (history.__name__, data_quality.__name__, capacity.__name__)
]


@pytest.fixture(autouse=True)
def as_if_all_tables_were_large(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("query", REPORTS, ids=name_of)
def test_reports_avoid_cartesian_joins_and_row_wise_python_udfs(
    spark, awkward_dir, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_window_counts_prune_columns_and_preaggregate_before_single_shuffle(
    spark, sample_dir
):
    plan = plan_of(history.history_window_counts(spark, sample_dir))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_count" in before_shuffle
    assert "PushedFilters: [IsNotNull(call_date_time)]" in before_shuffle
    assert (
        f"ReadSchema: struct<{CRIME_TYPE}:string,call_date_time:timestamp_ntz>"
        in before_shuffle
    )


def test_label_lookup_adds_no_shuffle(spark, sample_dir):
    plan = plan_of(history.history_labelled_counts(spark, sample_dir))
    assert (
        plan.count("Exchange hashpartitioning") == plan.count("BroadcastHashJoin") == 1
    )


def test_filters_on_parsed_fields_do_not_reparse_json(spark, sample_dir):
    calls = parse_calls(
        read_table(spark, sample_dir, "call_messages"), ["city", "address"]
    )
    plan = plan_of(calls.filter("city = 'Ash' AND address <> ''"))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
