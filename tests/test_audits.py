"""Consolidation and clock skew, on a few records that are made up for the tests."""

from calltide.plans import data_quality
from tests import awkward_tables
from tests.support import (
    MIDNIGHT,
    assert_rows,
    at,
    make_call,
    make_message,
    encode_payload,
    rows,
)


def test_consolidation_applies_source_priority_and_quarantines_invalid_input(
    spark, tmp_path
):
    def make_calls(crime_type, *crime_ids):
        return [
            make_call(crime_type, at("10:00"), crime_id=crime_id, disposition="OK")
            for crime_id in crime_ids
        ]

    repairable_call = make_call(
        "Old", crime_id="4", call_date=MIDNIGHT.date(), call_time="23:59"
    )
    files = {
        "good": encode_payload(make_calls(" FILED\tcall", "1", "2")).decode(),
        "cut": "[{",
    }
    tables = {
        "service_calls": [*make_calls("Old", "1", "2", "3", ""), repairable_call],
        "call_files": [
            {"file_name": name, "modified_at": at("12:00"), "file_text": text}
            for name, text in files.items()
        ],
        "call_messages": [
            make_message(0, *make_calls("Sent", "1")),
            make_message(1, make_call(crime_id="2")),
        ],
        "radio_codes": awkward_tables.CODES,
    }
    data_dir = awkward_tables.write(tmp_path, tables)
    output_dir = tmp_path / "kept"
    assert_rows(
        data_quality.consolidate_call_sources(spark, data_dir, str(output_dir)).drop(
            "call_day"
        ),
        [
            ("sent", "Settled", 1, 3),
            ("filed call", "Settled", 1, 2),
            ("old", "Settled", 1, 1),
            ("old", None, 1, 1),
        ],
    )

    def read_output(name, *columns):
        return rows(spark.read.parquet(str(output_dir / name)), *columns)

    sources = ["topic", "files", "history", "history"]
    assert read_output("calls", "crime_id", "source") == list(zip("1234", sources))
    reasons = [("history", "no_call_number"), ("topic", "no_time")]
    assert read_output("set_aside", "source", "reason") == reasons
    assert read_output("unreadable") == [("cut",)]


def test_clock_skew_counts_only_calls_that_would_otherwise_be_on_time(spark, tmp_path):
    events = [
        ("1", "10:00", "10:00"),
        ("2", "10:30:00.5", "10:01"),
        ("1", "10:00", "10:01:19"),
        ("1", "09:55", "10:02"),
        ("1", "09:54", "10:02"),
        ("3", "10:25", "11:00"),
        ("3", "10:25:00.5", "11:00"),
    ]
    messages = [
        make_message(
            offset, make_call(time=at(event_time), agency_id=agency), at(arrival_time)
        )
        for offset, (agency, event_time, arrival_time) in enumerate(events)
    ]
    data_dir = awkward_tables.write(tmp_path, {"call_messages": messages})
    skew_report = data_quality.sender_clock_skew(spark, data_dir)
    assert rows(skew_report) == [("2", at("10:00"), 1, 1740.5, 2)]
