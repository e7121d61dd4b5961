"""Test that each query matches its reference SQL on sample and edge-case data."""

import pyarrow.parquet as pq
import pytest

from calltide.plans import capacity, data_quality, history, live_calls, live_counts
from calltide.session import (
    BATCH_BYTES_CONF,
    BATCH_ROWS_CONF,
    HOT_KEY_ROWS_CONF,
    temporary_settings,
)
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, name_of

SKEW_AWARE_QUERIES = [
    capacity.falling_behind_streaks,
    capacity.state_growth_by_run,
    data_quality.latest_call_versions,
    history.link_calls_into_incidents,
    history.repeat_call_rates,
    live_calls.stream_address_sessions,
    live_calls.stream_disposition_changes,
]
TIME_ORDERED_STREAMS = [
    live_counts.stream_hourly_peaks,
    live_calls.stream_address_sessions,
    live_calls.stream_disposition_changes,
    live_calls.stream_agency_silences,
]


@pytest.mark.parametrize("query", STATEMENTS, ids=name_of)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)


@pytest.mark.parametrize("query", SKEW_AWARE_QUERIES, ids=name_of)
def test_skew_handling_preserves_results(spark, awkward_dir, query):
    with temporary_settings(spark, {HOT_KEY_ROWS_CONF: "10"}):
        assert_matches_sql(query(spark, awkward_dir), STATEMENTS[query], awkward_dir)


@pytest.mark.parametrize("query", TIME_ORDERED_STREAMS, ids=name_of)
def test_smaller_time_ordered_batches_preserve_results(spark, awkward_dir, query):
    with temporary_settings(spark, {BATCH_ROWS_CONF: "400"}):
        assert_matches_sql(query(spark, awkward_dir), STATEMENTS[query], awkward_dir)


def test_multi_file_table_is_streamed_in_multiple_batches(spark, awkward_dir, tmp_path):
    messages = pq.read_table(f"{awkward_dir}/call_messages.parquet")
    table_dir = tmp_path / "call_messages.parquet"
    pq.write_to_dataset(messages, table_dir, max_rows_per_file=250, row_group_size=250)
    query = live_counts.stream_deduplicated_counts
    with temporary_settings(spark, {BATCH_BYTES_CONF: "1"}):
        counts = query(spark, str(tmp_path))
    assert any("commit=2" in file for file in counts.inputFiles())
    assert_matches_sql(counts, STATEMENTS[query], awkward_dir)
