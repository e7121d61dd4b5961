"""Tests for the CLI commands, using a small synthetic feed."""

import json
import subprocess
import sys
import time
from pathlib import Path

import pytest

from calltide import commands
from calltide.cli import build_parser
from calltide.sources.topics import FolderTopic
from calltide.streaming.publishing import publish_rows
from tests.awkward_tables import CODES
from tests.support import (
    at,
    make_call,
    calls_table,
    encode_payload,
    rows,
    read_stored_rows,
)

DRAIN = "--checkpoints ./checkpoints --state-partitions 2 --drain"
STREAM = f"--topic ./topic {DRAIN}"


@pytest.fixture
def calltide(spark, tmp_path):
    """Return a CLI runner that resolves paths starting with ``./`` against ``tmp_path``."""
    calls = [
        make_call(time=at(f"{hour:02d}:00"), disposition="OK") for hour in range(15)
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "calls.json").write_bytes(encode_payload([*calls, "junk"]))
    (tmp_path / "codes.json").write_text(json.dumps(CODES, indent=2))

    def run(command: str) -> None:
        argv = [
            str(tmp_path / arg) if arg.startswith("./") else arg
            for arg in command.split()
        ]
        args = build_parser().parse_args(argv)
        args.action(commands.Run(spark, args))

    return run


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_publish_count_and_report_progress(calltide, written):
    calltide(f"publish ./inbox {STREAM} --output ./unreadable")
    calltide(
        f"count {STREAM} --window 2h --slide 2h --output ./counts --progress-log ./log"
    )
    calltide("export ./counts --output ./exported")
    assert rows(written("exported"), "call_count") == [(1,)] + [(2,)] * 7
    calltide("progress ./log --trigger 0s --output ./batches")
    assert rows(written("batches"), "input_rows", "overran") == [(16, True)]


def test_label_writes_to_second_topic_and_follow_archives_it(calltide, written):
    calltide(f"publish ./inbox {STREAM} --output ./unreadable")
    calltide(f"label ./labelled {STREAM} --codes ./codes.json")
    calltide(f"follow archive {STREAM} --topic ./labelled --output ./archive")
    calltide("result archive ./archive --output ./exported")
    payloads = [
        json.loads(value) for (value,) in rows(written("exported"), "msg_value")
    ]
    assert [payload["description"] for payload in payloads] == ["Settled"] * 15


def test_count_and_close_runs_both_console_streams(calltide, written):
    calltide(f"publish ./inbox {STREAM} --output ./unreadable")
    calltide(f"count-and-close {STREAM} --codes ./codes.json --progress-log ./log")
    calltide("progress ./log --output ./batches")
    assert rows(written("batches").filter("input_rows > 0"), "job") == [
        ("closed_counts_shown",),
        ("running_counts_shown",),
    ]


def test_merge_files_adds_to_historical_counts(calltide, written):
    calltide("load-files ./inbox --output ./loaded")
    calltide(
        f"merge-files ./inbox --history ./loaded/output=records {DRAIN} --output ./merged"
    )
    calltide("export ./merged/counts --output ./exported")
    assert rows(written("exported"), "history_count", "live_count") == [(1, 1)] * 30


def test_saved_model_scores_topic_messages(calltide, written, awkward_dir):
    calltide(
        f"query predict_disposition {awkward_dir} --keep ./trained --output ./tested"
    )
    assert written("trained/accuracy").columns == [
        "test_calls",
        "accuracy",
        "baseline_accuracy",
    ]
    calltide(f"publish ./inbox {STREAM} --output ./unreadable")
    calltide(f"follow predictions {STREAM} --model ./trained/model --output ./scored")
    assert rows(written("scored"), "predicted_disposition") == [("OK",)] * 15


def test_query_prints_to_stdout_without_output_dir(calltide, sample_dir, capsys):
    calltide(f"query call_field_profile {sample_dir}")
    assert "|original_crime_type_name|" in capsys.readouterr().out


def test_query_prints_all_rows_of_large_result(calltide, sample_dir, capsys):
    calltide(f"query parse_call_messages {sample_dir}")
    lines = [line for line in capsys.readouterr().out.split("\n") if line]
    assert len(lines) == 1 + len(read_stored_rows(sample_dir, "call_messages"))


def test_publish_table_writes_in_bulk(spark, calltide, tmp_path):
    spark.range(1000, numPartitions=1).write.parquet(str(tmp_path / "table"))
    calltide("publish-table ./table --topic ./topic")
    assert len(list((tmp_path / "topic").rglob("part-*"))) == 1


@pytest.mark.parametrize(
    "job, lacking", [("surge-alerts", "--history"), ("archive", "topic")]
)
def test_job_reports_missing_input(calltide, job, lacking):
    with pytest.raises(commands.UsageError, match=lacking):
        calltide(f"follow {job} {STREAM} --output ./result")


def test_streams_default_to_120_messages_every_20_seconds():
    args = build_parser().parse_args(
        ["count", "--topic", "calls", "--checkpoints", "saved"]
    )
    assert (args.max_messages, args.trigger.seconds, args.drain) == (120, 20, False)


def test_process_prints_untruncated_counts_until_terminated(spark, tmp_path):
    crime_type = "A crime type too long for a table cell"
    calls = [make_call(crime_type, at(f"{hour:02d}:00")) for hour in range(15)]
    publish_rows(
        calls_table(spark, calls).coalesce(1),
        FolderTopic(spark, str(tmp_path / "topic")),
    )
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("topic", "checkpoints", "progress-log")
    ]
    command = [
        sys.executable,
        "-m",
        "calltide",
        "--master=local[2]",
        "count",
        *path_args,
    ]
    repo_root = Path(__file__).parents[1]
    with subprocess.Popen(
        command, cwd=repo_root, stdout=subprocess.PIPE, text=True
    ) as process:
        deadline = time.monotonic() + 180
        while process.poll() is None and time.monotonic() < deadline:
            if any(tmp_path.glob("progress-log/*.jsonl")):
                break
            time.sleep(0.2)
        process.terminate()
        stdout, _ = process.communicate(timeout=60)
    assert process.returncode == 130
    assert stdout.count(f"|{crime_type}|") == 30
