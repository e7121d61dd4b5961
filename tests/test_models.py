"""Evaluate the models on holdout data and on synthetic calls with known patterns."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from calltide.functions.times import DAY, HOUR, MINUTE
from calltide.models.disposition import DispositionModel
from calltide.models.forecast import backtest_latest_week
from calltide.models.place_clusters import cluster_places
from calltide.models.repeat_risk import RepeatRisk, build_call_timeline
from calltide.plans import learning
from calltide.schemas import CALL_TIME, CRIME_TYPE
from tests import awkward_tables
from tests.support import (
    MIDNIGHT,
    assert_rows,
    at,
    make_call,
    calls_table,
    make_message,
    place_of,
    collect_records,
    rows,
    read_archived_calls,
    read_stored_rows,
)


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_timestamped_calls(data_dir: str) -> list[dict]:
    return [
        row for row in read_stored_rows(data_dir, "service_calls") if row[CALL_TIME]
    ]


def split(calls: list[dict]) -> tuple[list[dict], list[dict]]:
    holdout_start = max(row[CALL_TIME] for row in calls).date() - 6 * DAY
    train_calls = [row for row in calls if row[CALL_TIME].date() < holdout_start]
    return train_calls, [row for row in calls if row[CALL_TIME].date() >= holdout_start]


def most_frequent_value(counts: Counter):
    return min(counts, key=lambda value: (-counts[value], value))


@pytest.mark.parametrize(
    "query",
    [
        learning.predict_disposition,
        learning.stream_predicted_dispositions,
        learning.forecast_hourly_calls,
        learning.cluster_places_by_call_hours,
        learning.fit_repeat_call_risk,
    ],
)
def test_empty_history_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


def test_disposition_accuracy_is_comparable_to_per_type_majority_baseline(
    spark, data_dir
):
    known_codes = {
        row["disposition_code"] for row in read_stored_rows(data_dir, "radio_codes")
    }
    train_calls, holdout_calls = split(read_timestamped_calls(data_dir))
    overall_counts = Counter()
    counts_by_type = defaultdict(Counter)
    for row in (row for row in train_calls if row["disposition"] in known_codes):
        overall_counts[row["disposition"]] += 1
        counts_by_type[row[CRIME_TYPE]][row["disposition"]] += 1
    counts_by_type[None] = overall_counts

    result = learning.predict_disposition(spark, data_dir)
    input_columns = result.columns[:4]
    assert_rows(
        result.select(input_columns),
        [map(row.get, input_columns) for row in holdout_calls],
    )
    accuracy_deltas = []
    for *_, crime_type, actual, predicted, confidence in rows(result):
        assert predicted in overall_counts and 0 < confidence <= 1
        if actual in known_codes:
            accuracy_deltas.append(
                (predicted == actual)
                - (
                    most_frequent_value(counts_by_type[crime_type] or overall_counts)
                    == actual
                )
            )
    assert np.mean(accuracy_deltas) >= -0.05


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    tables = awkward_tables.generate_tables(seed=1)
    for row in split([row for row in tables["service_calls"] if row[CALL_TIME]])[1]:
        row["disposition"] = "X"
    data_dirs = awkward_dir, awkward_tables.write(tmp_path, tables)
    original, relabelled = (
        learning.predict_disposition(spark, path).drop("disposition")
        for path in data_dirs
    )
    assert_rows(original, rows(relabelled))


def test_streaming_predictions_beat_majority_baseline_on_unseen_calls(
    spark, larger_sample_dir
):
    result = learning.stream_predicted_dispositions(spark, larger_sample_dir)
    input_columns = result.columns[:-2]
    timestamped_calls = [
        row for row in read_archived_calls(larger_sample_dir) if row[CALL_TIME]
    ]
    assert_rows(
        result.select(input_columns),
        [map(row.get, input_columns) for row in timestamped_calls],
    )
    history_end = max(
        row[CALL_TIME] for row in read_timestamped_calls(larger_sample_dir)
    )
    unseen_calls = [
        row for row in collect_records(result) if row[CALL_TIME] > history_end
    ]
    correct_count = sum(
        row["predicted_disposition"] == row["disposition"] for row in unseen_calls
    )
    assert correct_count > max(
        Counter(row["disposition"] for row in unseen_calls).values()
    )


def test_streaming_predictions_exclude_topic_calls_from_training(spark, tmp_path):
    streamed_call = make_call(time=at("10:00"), disposition="08")
    tables = {
        "service_calls": [
            make_call(time=at("10:00", days=-1), disposition="OK"),
            *[streamed_call] * 50,
        ],
        "call_messages": [make_message(0, streamed_call, at("10:00"))],
        "radio_codes": awkward_tables.CODES,
    }
    result = learning.stream_predicted_dispositions(
        spark, awkward_tables.write(tmp_path, tables)
    )
    assert rows(result, "disposition", "predicted_disposition") == [("08", "OK")]


def test_time_of_day_affects_predictions_given_enough_training_data(spark, codes):
    train_calls = [make_call(time=at("03:00"), disposition="08")] * 200
    train_calls += [make_call(time=at("15:00"), disposition="OK")] * 300
    model = DispositionModel.fit(calls_table(spark, train_calls), codes)
    test_calls = [
        make_call(" THEFT", at("04:00")),
        make_call("Theft", at("16:00")),
        make_call(None, at("04:00")),
    ]
    predictions = model.predict(calls_table(spark, test_calls))
    assert_rows(
        predictions.select(CRIME_TYPE, "predicted_disposition"),
        [(" THEFT", "08"), ("Theft", "OK"), (None, "OK")],
    )


def test_prediction_is_null_without_valid_training_labels(spark, codes):
    calls = calls_table(spark, [make_call(time=MIDNIGHT, disposition="unlisted")])
    predictions = DispositionModel.fit(calls, codes).predict(calls)
    assert rows(predictions, "predicted_disposition", "confidence") == [(None, None)]


def test_forecast_covers_every_hour_for_every_known_agency(spark, data_dir):
    agency_calls = [
        row for row in read_timestamped_calls(data_dir) if row["agency_id"] is not None
    ]
    train_calls, holdout_calls = split(agency_calls)
    hourly_counts = Counter(
        (row["agency_id"], (row[CALL_TIME] - MIDNIGHT) // HOUR) for row in agency_calls
    )
    end_hour = (max(row[CALL_TIME] for row in holdout_calls) - MIDNIGHT).days * 24 + 24
    forecast = learning.forecast_hourly_calls(spark, data_dir)
    assert_rows(
        forecast.drop("forecast_count"),
        [
            (
                agency,
                MIDNIGHT + hour * HOUR,
                hourly_counts[agency, hour],
                hourly_counts[agency, hour - 168],
            )
            for agency in {row["agency_id"] for row in train_calls}
            for hour in range(end_hour - 168, end_hour)
        ],
    )
    assert all(0 <= value < math.inf for (value,) in rows(forecast, "forecast_count"))


@pytest.mark.parametrize("folder", ["sample_dir", "larger_sample_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, folder):
    forecast = learning.forecast_hourly_calls(spark, request.getfixturevalue(folder))
    actual, previous_week, predicted = np.array(
        rows(forecast.drop("agency_id", "hour_start"))
    ).T
    assert np.sum((predicted - actual) ** 2) < np.sum((previous_week - actual) ** 2)


def test_holdout_calls_do_not_leak_into_forecast(spark):
    train_calls = [
        make_call(time=at("09:00", -day), agency_id="1") for day in range(7, 21)
    ]
    low_volume, high_volume = (
        backtest_latest_week(
            calls_table(
                spark, train_calls + [make_call(time=MIDNIGHT, agency_id="1")] * n
            )
        )
        for n in (1, 500)
    )
    assert_rows(low_volume.drop("actual_count"), rows(high_volume.drop("actual_count")))


def test_places_are_assigned_to_nearest_centroid(spark, data_dir):
    bucket_counts = defaultdict(lambda: np.zeros(6))
    for row in filter(place_of, read_timestamped_calls(data_dir)):
        bucket_counts[place_of(row)][row[CALL_TIME].hour // 4] += 1
    result = learning.cluster_places_by_call_hours(spark, data_dir)
    eligible_places = [
        (*place, int(counts.sum()))
        for place, counts in bucket_counts.items()
        if counts.sum() >= 10
    ]
    assert_rows(result.select("city", "address", "call_count"), eligible_places)

    assignments = collect_records(result)
    profiles = np.array(
        [bucket_counts[place_of(row)] / row["call_count"] for row in assignments]
    )
    clusters = np.array([row["cluster_no"] for row in assignments])
    assert set(clusters) == set(range(min(5, len(np.unique(profiles, axis=0)))))
    centroids = np.array(
        [
            profiles[clusters == cluster_id].mean(axis=0)
            for cluster_id in np.unique(clusters)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), clusters]
    assert [row["centre_distance"] for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98


def test_few_distinct_profiles_each_get_a_cluster_with_saved_centroid(spark, tmp_path):
    call_times = {"1 Oak St": "01:00", "2 Oak St": "02:30", "3 Oak St": "23:00"}
    calls = [
        make_call(time=at(call_time), address=address)
        for address, call_time in call_times.items()
    ] * 10
    assignments = cluster_places(calls_table(spark, calls), str(tmp_path / "centres"))
    centroids = spark.read.parquet(str(tmp_path / "centres"))
    assert rows(
        assignments.join(centroids, "cluster_no"), "address", "centre", "place_count"
    ) == [
        ("1 Oak St", [1, 0, 0, 0, 0, 0], 2),
        ("2 Oak St", [1, 0, 0, 0, 0, 0], 2),
        ("3 Oak St", [0, 0, 0, 0, 0, 1], 1),
    ]


def generate_synthetic_calls(
    repeat_rate: float, nearby_rate: float, streets: int = 300, days: int = 60
) -> list:
    """Generate random calls from a self-exciting process.

    Each call triggers a Poisson-distributed number of follow-up calls at the same address
    (mean ``repeat_rate``) and at the neighbouring address (mean ``nearby_rate``).
    """
    rng = random.Random(3)
    poisson = np.random.default_rng(3).poisson
    events = [
        (rng.randrange(2), rng.randrange(streets), MIDNIGHT + rng.random() * days * DAY)
        for _ in range(streets * days // 3)
    ]
    for house, street, time in events:
        for _ in range(poisson(repeat_rate)):
            events.append((house, street, time + rng.randint(6, 15) * MINUTE))
        for _ in range(poisson(nearby_rate)):
            events.append((1 - house, street, time + rng.randint(16, 60) * MINUTE))
    return [
        make_call(time=time, address=f"{house} Street{street}")
        for house, street, time in events
    ]


@pytest.mark.parametrize("repeat, next_door", [(0.3, 0.15), (0, 0)])
def test_repeat_risk_recovers_effect_size_and_lag(spark, repeat, next_door):
    model = RepeatRisk.fit(
        build_call_timeline(
            calls_table(spark, generate_synthetic_calls(repeat, next_door))
        )
    )
    assert model.same_address == pytest.approx((0, repeat, 0, 0, 0, 0, 0, 0), abs=0.03)
    assert model.nearby == pytest.approx((0, 0, next_door, 0, 0, 0, 0, 0), abs=0.03)


def test_repeat_risk_recovers_effect_with_three_day_lag(spark):
    rng = random.Random(5)
    events = [
        (rng.randrange(600), MIDNIGHT + rng.random() * 365 * DAY) for _ in range(5000)
    ]
    for street, time in events:
        if rng.random() < 0.35:
            events.append((street, time + rng.uniform(2.1, 3.9) * DAY))
    calls = [
        make_call(time=time, address=f"1 Street{street}") for street, time in events
    ]
    model = RepeatRisk.fit(build_call_timeline(calls_table(spark, calls)))
    assert model.same_address == pytest.approx((0, 0, 0, 0, 0, 0, 0.35, 0), abs=0.04)
    assert model.half_life_minutes == pytest.approx(3 * 1440, rel=0.1)


def test_risk_scores_predict_calls_in_holdout_hour(spark):
    calls = generate_synthetic_calls(0.4, 0.3, streets=12_000, days=3)
    cutoff = MIDNIGHT + 70 * HOUR
    timeline = build_call_timeline(
        calls_table(spark, [row for row in calls if row[CALL_TIME] < cutoff])
    )
    holdout_addresses = {
        row["address"].lower()
        for row in calls
        if cutoff <= row[CALL_TIME] < cutoff + HOUR
    }
    scores = rows(RepeatRisk.fit(timeline).score(timeline), "address", "risk")
    risk, has_call = np.array(
        [(risk, address in holdout_addresses) for address, risk in scores]
    ).T
    is_high_risk = risk > 0.1
    assert has_call[is_high_risk].mean() > 5 * has_call[~is_high_risk].mean()
    assert has_call[is_high_risk].mean() == pytest.approx(
        risk[is_high_risk].mean(), abs=0.08
    )


def test_recent_call_increases_risk_at_same_and_nearby_addresses(spark):
    call_times = {
        "1 Oak St": at("12:00"),
        "2 Oak St": at("12:00", -9),
        "1 Elm St": at("12:00", -9),
    }
    calls = calls_table(
        spark,
        [make_call(time=time, address=address) for address, time in call_times.items()],
    )
    model = RepeatRisk(
        last_minute=(at("12:00") - datetime(1970, 1, 1)) // MINUTE,
        same_address=(0.1, 0.2, 0, 0.5, 0, 0, 0, 0),
        nearby=(0, 0, 0.1, 0, 0, 0, 0, 0),
    )
    expected = {"1 oak st": 0.3, "2 oak st": 0.1, "1 elm st": 0.0}
    assert_rows(
        model.score(build_call_timeline(calls)).select(
            "address", "triggered_calls", "risk"
        ),
        [
            (address, triggered_calls, 1 - math.exp(-triggered_calls))
            for address, triggered_calls in expected.items()
        ],
    )


def test_each_address_has_one_risk_score(spark, data_dir):
    scores = collect_records(learning.fit_repeat_call_risk(spark, data_dir))
    assert len(scores) == len(set(map(place_of, scores))) > 0
    assert all(0 < row["risk"] <= 1 and row["triggered_calls"] >= 0 for row in scores)
