"""How payloads are read and written. All damaged payloads here are made up for the tests."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from calltide.analytics.recovery import repair_messages
from calltide.analytics.topic_health import schema_drift
from calltide.operators.payloads import (
    encode_rows,
    parse_calls_with_state,
    parse_calls,
    classify_messages,
    validation_status,
)
from calltide.schemas import CALL_SCHEMA, CALL_TIME, MESSAGE_ID
from tests.support import (
    assert_rows,
    at,
    make_call,
    calls_table,
    messages_table,
    encode_payload,
    collect_records,
    rows,
)

NOON = datetime(2024, 3, 10, 12)

# Each case is (payload, expected payload state, expected non-null fields).
PARSE_CASES = [
    (None, "empty", {}),
    (b"", "empty", {}),
    (b" \t\r\n", "empty", {}),
    (b"null", "ok", {}),
    (b"\n{}\n", "ok", {}),
    (b'{"City": "Ash", "unknown": 1}', "ok", {}),
    (b'{"city": "Ash", "city": "Bay"}', "ok", {"city": "Bay"}),
    (b'{"city": "Ash", "city": null}', "ok", {}),
    (
        b'{"call_date": "junk", "call_date": "2024-03-10"}',
        "ok",
        {"call_date": date(2024, 3, 10)},
    ),
    (b'{"\\u0063ity": " Caf\\u00e9\\n"}', "ok", {"city": " Café\n"}),
    (b'{"city": "a\xffb"}', "ok", {"city": "a�b"}),
    (b'{"city": "a\xed\xa0\x80b"}', "ok", {"city": "a���b"}),
    (b'{"crime_id": 7, "state": true}', "ok", {"crime_id": "7", "state": "true"}),
    (b'{"crime_id":12345678.5}', "ok", {"crime_id": "12345678.5"}),
    (
        b'{"crime_id": 123456789012345678.25 }',
        "ok",
        {"crime_id": "123456789012345678.25"},
    ),
    (b'{"crime_id": 1e400, "state": -0}', "ok", {"crime_id": "1e400", "state": "-0"}),
    (b'{"city": [1.10, {"a": -2E+3}]}', "ok", {"city": '[1.10,{"a":-2E+3}]'}),
    (
        b'{"city": "\\": 1.50, \\\\", "state":1.50}',
        "ok",
        {"city": '": 1.50, \\', "state": "1.50"},
    ),
    (b'{"call_date_time": 1710072000.0}', "bad_value", {}),
    (b'{"state": 1.5, 2.5: "Ash"}', "broken", {}),
    (b'{"state": 01.5}', "broken", {}),
    (b'{"state": 1.5.5}', "broken", {}),
    (b'{"crime_id":"9"},"_calltide_":null}} junk', "broken", {}),
    (b'{"city": {"a": [1, null] }}', "ok", {"city": '{"a":[1,null]}'}),
    (
        b'{"call_date": "2024-03-10T23:59:59-08:00"}',
        "ok",
        {"call_date": date(2024, 3, 10)},
    ),
    (b'{"call_date_time": "2024-03-10T12:00:00"}', "ok", {CALL_TIME: NOON}),
    (b'{"call_date_time": "2024-03-10T04:00:00-08:00"}', "ok", {CALL_TIME: NOON}),
    (b'{"call_date_time": "2024-03-10T17:30:00.0+05:30"}', "ok", {CALL_TIME: NOON}),
    (
        b'{"call_date_time": "2024-03-10T02:30:00.00001Z"}',
        "ok",
        {CALL_TIME: at("02:30:00.00001")},
    ),
    (b'{"call_date_time": 1710072000}', "ok", {CALL_TIME: NOON}),
    (b'{"call_date_time": "1710072000"}', "bad_value", {}),
    (b'{"call_date_time": 99999999999999999999}', "bad_value", {}),
    (b'{"call_date_time": "12:30", "city": "Ash"}', "bad_value", {"city": "Ash"}),
    (b'{"report_date": "2024-02-30", "city": "Ash"}', "bad_value", {"city": "Ash"}),
    (b'{"offense_date": ""}', "bad_value", {}),
    (b'{"city": "Ash",', "broken", {}),
    (b'{"city": "Ash"} and more', "broken", {}),
    (b'{"city": "Ash"},{"city": "Bay"}', "broken", {}),
    (b'{"city": "Ash"}]}', "broken", {}),
    (b'{"city": "Ash"}],"more":[', "broken", {}),
    (b"{'city': 'Ash'}", "broken", {}),
    (b'{"city": NaN}', "broken", {}),
    (b'[{"city": "Ash"}]', "broken", {}),
    (b'""', "broken", {}),
    (b"7", "broken", {}),
    (b"\xc2\xa0", "broken", {}),
]


@pytest.fixture(scope="module")
def messages(spark):
    return messages_table(spark, [value for value, _, _ in PARSE_CASES])


@pytest.fixture(scope="module")
def judged(messages):
    return {
        row.pop("msg_value"): row
        for row in collect_records(parse_calls_with_state(messages, keep=["msg_value"]))
    }


@pytest.mark.parametrize("value, state, fields", PARSE_CASES)
def test_parses_payload_state_and_fields(judged, value, state, fields):
    non_null_fields = {
        name: field for name, field in judged[value].items() if field is not None
    }
    assert non_null_fields == {**fields, "payload_state": state}


def test_classification_preserves_raw_text_and_flags_malformed_payloads_as_errors(
    messages,
):
    status_by_state = {
        "empty": "empty",
        "ok": "ok",
        "broken": "error",
        "bad_value": "error",
    }
    assert_rows(
        classify_messages(messages).select("value_text", "payload_status"),
        [
            (
                None if value is None else value.decode(errors="replace"),
                status_by_state[state],
            )
            for value, state, _ in PARSE_CASES
        ],
    )


_VALUE_STRATEGIES = {
    StringType(): st.text(),
    DateType(): st.dates(),
    TimestampNTZType(): st.datetimes(),
}
_CALL_STRATEGY = st.fixed_dictionaries(
    {field.name: st.none() | _VALUE_STRATEGIES[field.dataType] for field in CALL_SCHEMA}
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(_CALL_STRATEGY, min_size=20, max_size=30))
def test_serialization_round_trip_preserves_calls(spark, calls):
    parsed = parse_calls(encode_rows(calls_table(spark, calls)))
    assert_rows(parsed, [[row[name] for name in CALL_SCHEMA.names] for row in calls])


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    input_messages = messages_table(
        spark, [b'{"city": 1, "city": "7", "City": null, "a\\"b": []}']
    )
    assert_rows(
        schema_drift(input_messages).select(
            "field_name", "value_kind", "message_count", "is_declared"
        ),
        [
            ("city", "string", 1, True),
            ("City", "null", 1, False),
            ('a"b', "array", 1, False),
        ],
    )


def test_only_unambiguous_repairs_recover_calls(spark):
    valid_call = make_call(time=NOON, crime_id="1")
    invalid_time_call = {
        **valid_call,
        CALL_TIME: "soon",
        "call_date": "2024-03-10",
        "call_time": "12:00",
    }
    payloads = [
        encode_payload([valid_call]),
        invalid_time_call,
        {**valid_call, "report_date": "n/a"},
        encode_payload([valid_call, valid_call]),
        {**invalid_time_call, "call_time": "24:00"},
        encode_payload(valid_call)[:-1],
    ]
    parsed = parse_calls_with_state(
        messages_table(spark, payloads), keep=[*MESSAGE_ID, "msg_value"]
    )
    repaired = repair_messages(parsed.withColumn("verdict", validation_status()))
    assert rows(
        repaired.filter("is_recovered"), "msg_offset", "time_rebuilt", CALL_TIME
    ) == [
        (0, False, NOON),
        (1, True, NOON),
        (2, False, NOON),
    ]
