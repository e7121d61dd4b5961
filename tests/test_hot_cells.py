"""Test skew handling when a third of all calls come from one address within five minutes."""

import random

import pytest
from pyspark.sql import functions as F

from calltide.analytics import places, repeat_reports
from calltide.functions.times import SECOND
from calltide.plans import history, live_calls
from calltide.session import HOT_KEY_ROWS_CONF, temporary_settings
from tests import awkward_tables
from tests.statements import STATEMENTS
from tests.support import assert_matches_sql, at, make_call, make_message

HOT_ADDRESS = "1 Hot St"


@pytest.fixture(scope="module")
def burst_dir(tmp_path_factory):
    rng, calls = random.Random(0), []
    for i in range(900):
        address, span_seconds = (
            (f"{i % 40} Elm St", 9000) if i % 3 else (HOT_ADDRESS, 300)
        )
        crime_type = "Theft" if i % 2 else f"Type {rng.randrange(30)}"
        time = at("10:00") + rng.randrange(span_seconds * 2) * SECOND / 2
        crime_id = rng.randrange(500)
        calls.append(
            make_call(
                crime_type, time, crime_id=str(crime_id), city="Ash", address=address
            )
        )
    messages = [make_message(offset, call) for offset, call in enumerate(calls)]
    tables = {"service_calls": calls, "call_messages": messages}
    return awkward_tables.write(tmp_path_factory.mktemp("burst"), tables)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        HOT_KEY_ROWS_CONF: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.mark.parametrize(
    "query, module, steps",
    [
        (
            history.follow_up_crime_types,
            places,
            ["_pair_within_cells", "with_preceding"],
        ),
        (live_calls.stream_repeat_call_matches, repeat_reports, ["with_preceding"]),
    ],
    ids=["follow-ups", "repeat matches"],
)
def test_hot_key_is_spread_across_partitions(
    spark, burst_dir, monkeypatch, query, module, steps
):
    partition_counts = []

    def track_partition_count(step):
        def wrapper(*args, **kwargs):
            result = step(*args, **kwargs)
            with_partition_id = result.withColumn("done_by", F.spark_partition_id())
            hot_key_rows = with_partition_id.filter(F.col("address") == HOT_ADDRESS)
            partition_counts.append(hot_key_rows.select("done_by").distinct().count())
            return result

        return wrapper

    for name in steps:
        monkeypatch.setattr(module, name, track_partition_count(getattr(module, name)))
    assert_matches_sql(query(spark, burst_dir), STATEMENTS[query], burst_dir)
    assert len(partition_counts) == 2 and min(partition_counts) >= 5
