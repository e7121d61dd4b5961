"""Test that approximate aggregations stay within their error bounds against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from calltide.analytics.places import daily_place_sketches, distinct_place_estimates
from calltide.plans import capacity, history, live_calls
from calltide.schemas import CALL_TIME, CRIME_TYPE
from calltide.sources.replay import Replay
from calltide.streaming.activity import FrequentPlaces
from calltide.streaming.runner import run_replay
from tests.support import (
    messages_table,
    place_of,
    rows,
    read_archived_calls,
    read_stored_rows,
)


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_place_estimates_are_within_five_percent(spark, data_dir):
    places_by_group = defaultdict(list)
    for call in read_stored_rows(data_dir, "service_calls"):
        if place_of(call) and call[CALL_TIME]:
            for day in (call[CALL_TIME].date(), None):
                places_by_group[call[CRIME_TYPE], day].append(place_of(call))
    estimates = rows(history.approx_distinct_places(spark, data_dir))
    assert len(estimates) == len(places_by_group)
    for crime_type, day, call_count, estimate in estimates:
        assert call_count == len(places_by_group[crime_type, day])
        assert estimate == pytest.approx(
            len(set(places_by_group[crime_type, day])), rel=0.05, abs=2
        )
        assert estimate >= 1


def test_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    calls = spark.range(300_000).select(
        F.lit("Theft").alias(CRIME_TYPE),
        F.lit(None).cast("string").alias("city"),
        (F.col("id") % 100_000).cast("string").alias("address"),
        F.date_from_unix_date((F.col("id") % 3).cast("int"))
        .cast("timestamp_ntz")
        .alias(CALL_TIME),
    )
    sketches = daily_place_sketches(calls)
    assert max(rows(sketches, F.length("places"))) < (17_000,)
    estimates = [estimate for *_, estimate in rows(distinct_place_estimates(sketches))]
    assert estimates == pytest.approx([100_000] * 4, rel=0.05)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    delays_by_group = defaultdict(list)
    for call in read_archived_calls(data_dir):
        if call[CALL_TIME]:
            delay = call["msg_timestamp"] - call[CALL_TIME]
            delays_by_group[call["agency_id"], call["msg_timestamp"].date()].append(
                delay.total_seconds()
            )
    estimates = rows(capacity.approx_arrival_delay_quantiles(spark, data_dir))
    assert len(estimates) == len(delays_by_group)
    for agency, day, size, late_count, *quantiles in estimates:
        delays = sorted(delays_by_group[agency, day])
        assert (size, late_count) == (len(delays), sum(delay > 300 for delay in delays))
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = bisect_left(delays, value - 1e-7) + 1
            max_rank = bisect_right(delays, value + 1e-7)
            assert min_rank <= max_rank
            assert (
                max(min_rank - probability * size, probability * size - max_rank)
                <= 0.005 * size + 1
            )


def test_frequent_addresses_include_heavy_hitters_and_exclude_rare_addresses(
    spark, data_dir
):
    exact_counts = Counter(filter(None, map(place_of, read_archived_calls(data_dir))))
    max_error = exact_counts.total() / 1000
    estimates = rows(live_calls.stream_frequent_addresses(spark, data_dir))
    assert {row[:2] for row in estimates} >= {
        place for place in exact_counts if exact_counts[place] > 2 * max_error
    }
    for city, address, estimate, total in estimates:
        assert total == exact_counts.total()
        assert (
            max_error <= estimate <= exact_counts[city, address] <= estimate + max_error
        )


def test_limited_counters_find_heavy_hitter_that_never_tops_a_batch(
    spark, settings, tmp_path
):
    addresses = []
    for batch in range(5):
        bursts = [f"{batch} Burst St {number}" for number in range(5)] * 30
        addresses += (
            ["1 Steady St"] * 28 + bursts + [f"{batch} Lone St {n}" for n in range(22)]
        )
    messages = messages_table(spark, [{"address": address} for address in addresses])
    replay = Replay(
        messages, F.floor(F.col("msg_offset") / 200), str(tmp_path / "replay")
    )
    frequent_locations = FrequentPlaces(
        spark, str(tmp_path / "places"), one_in=12, counters=20
    )
    run_replay(replay, settings, frequent_locations.start)
    assert frequent_locations.state.read().count() <= 20
    ((_, address, estimate, total),) = rows(frequent_locations.read())
    assert (address, total) == ("1 Steady St", 1000)
    assert 140 - 1000 / 20 <= estimate <= 140
