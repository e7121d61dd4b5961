"""Small edge-case tables with many ties, nulls, duplicates and timestamps on window boundaries.

All data is synthetic, including the malformed payloads, files and log lines.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from calltide.sources.tables import TABLE_SCHEMAS
from tests.support import MIDNIGHT, arrow_table, make_message, encode_payload

_DESCRIPTIONS = {"OK": "Settled", "08": "Dropped", "NA": "Dropped", "X": "Rare"}
CODES = [
    {"disposition_code": code, "description": text}
    for code, text in _DESCRIPTIONS.items()
]

_TYPES = [
    *["Theft"] * 6,
    *["Loud Party"] * 4,
    *[
        "loud party",
        "Loud  Party ",
        "Loud\u00a0Party",
        "Lout Party",
        "Lout Part",
        "Loud Partys",
    ],
    *[
        "Café Brawl",
        "Cafe\u0301 Brawl",
        "CAFÉ BRAWL",
        "Dog 🐕 Loose",
        "Dog  Loose",
        'Say "hi"\n',
    ],
    *["Thefts", "", " ", None],
]
_ADDRESSES = [
    *["1 Oak St"] * 8,
    *["1 OAK ST ", "Elm St/Oak St", "Oak St/Elm St", "a/c/b", "", " ", None],
]
_EDGE_CASE_CLOCK_TIMES = ["24:00", "7:5", "02:30", "12:00\n", None]
_DISPOSITIONS = ["OK", "OK", "OK", "08", "NA", "8", "ok ", "NEW", "", None]
_MALFORMED_PAYLOADS = [
    *[None, b"", b" \t\r\n"],
    *[b"null", b"{}", b"[{}]", b"7", b'"x"', b"hello", b"a\xffb"],
]
_FILE_NAMES = [
    "_a.json",
    ".b",
    "c d+e%20",
    "f/../g",
    "ü*[1]{x,y}:?.json",
    "h.gz",
    "",
    "é" * 120,
]
_UNREADABLE_TEXTS = [
    "",
    "\n",
    "null",
    '{"calls": []}',
    '[{"crime_id": "1"},',
    "[] []",
    "[1]]",
]


def _generate_timestamp(rng: random.Random):
    day = rng.choice([-15, -14, -8, -7, -1, 0, 0, 0, 0, 1, 2, 3])
    minute = rng.choice(
        [-5, 0, 0, 5, 115, 120, 120, 120, 125, 130, 145, 160, 180, 190, 210]
    )
    jitter = rng.choice([0, 0, 0, 0, -1, 1, 400, 30_000_000])
    return MIDNIGHT + timedelta(days=day, minutes=minute, microseconds=jitter)


def _generate_call(rng: random.Random) -> dict:
    event_time = _generate_timestamp(rng)

    def random_date(*day_offsets: int):
        return rng.choice(
            [None, *(event_time.date() + timedelta(days=day) for day in day_offsets)]
        )

    return {
        "crime_id": rng.choice(
            [None, "", " ", "0", *map(str, rng.sample(range(1, 400), 16))]
        ),
        "original_crime_type_name": rng.choice(_TYPES),
        "report_date": random_date(0, 0, 1, -1),
        "call_date": random_date(0, 0, 0, 1),
        "offense_date": random_date(0, 0, -1, -400, 2),
        "call_time": rng.choice([f"{event_time:%H:%M}"] * 4 + _EDGE_CASE_CLOCK_TIMES),
        "call_date_time": event_time if rng.random() < 0.93 else None,
        "disposition": rng.choice(_DISPOSITIONS),
        "address": rng.choice(_ADDRESSES),
        "city": rng.choice(["Ash"] * 6 + ["ASH", "Bay", "", None]),
        "state": rng.choice(["ZZ", None]),
        "agency_id": rng.choice(["1", "1", "2", "", None]),
        "address_type": rng.choice(["Premise", "Block", None]),
        "common_location": rng.choice([None] * 6 + ["Park", "1 Oak St", " "]),
    }


def _to_sender_format(rng: random.Random, record: dict) -> dict:
    """Randomly apply a producer's format variation or data error to a call record."""
    event_time = record["call_date_time"] or MIDNIGHT
    overrides = [
        {"call_date_time": f"{event_time.isoformat()}Z"},
        {
            "call_date_time": f"{(event_time + timedelta(hours=5, minutes=30)).isoformat()}+05:30"
        },
        {"call_date_time": f"{(event_time - timedelta(hours=8)).isoformat()}-08:00"},
        {"call_date_time": 1710036000},
        {"call_date_time": "1710036000"},
        {"call_date_time": "2024-02-30T10:00:00"},
        {"report_date": "n/a"},
        {"call_date": "2024-03-10T23:59:59.000"},
        {"crime_id": 7, "agency_id": 1},
        {
            "Disposition": "OK",
            "unit": {"crew": [1, 2]},
            "tags": [],
            "seen": True,
            "": 1.5,
        },
        {"state": {"b": 1, "a": [None, "x"]}},
    ]
    return record | rng.choice([{}] * 20 + overrides)


def _generate_messages(rng: random.Random, history: list[dict]) -> list[dict]:
    offsets = {0: 65_400, 1: 3}
    messages = []
    for _ in range(700):
        record = rng.choice(history) if rng.random() < 0.3 else _generate_call(rng)
        value = encode_payload(_to_sender_format(rng, record))
        malformed = [
            value[:40],
            value + b" x",
            b"[%b]\n" % value,
            rng.choice(_MALFORMED_PAYLOADS),
        ]
        value = rng.choice([value] * 25 + malformed)
        if messages and rng.random() < 0.08:
            value = rng.choice(messages)["msg_value"]
        delay = timedelta(minutes=rng.choice([0, 0, 0, 5, 30, -1, 1440, 2880]))
        partition = rng.randrange(2)
        offsets[partition] += rng.choice([1] * 40 + [2, 7, 200_000])
        arrival_time = max(record["call_date_time"] or MIDNIGHT, MIDNIGHT) + delay
        arrival_time = min(arrival_time, MIDNIGHT + timedelta(days=2, hours=4))
        messages.append(
            make_message(offsets[partition], value, arrival_time, partition)
        )
        messages[-1]["msg_key"] = rng.choice([None] * 9 + [b"", b"desk"])
    return messages


def _generate_call_files(rng: random.Random) -> list[dict]:
    def generate_file_text() -> str:
        elements = [
            _to_sender_format(rng, _generate_call(rng))
            for _ in range(rng.randrange(12))
        ]
        elements += rng.sample([None, 7, "{}", '[say "x"]', [{}], {}, *elements[:1]], 2)
        json_text = json.dumps(
            json.loads(encode_payload(elements)), indent=rng.choice([None, 2])
        )
        return rng.choice(["", "\n\n"]) + json_text.replace(
            "\n", rng.choice(["\n", "\r\n"])
        )

    valid_texts = [generate_file_text() for _ in range(12)]
    texts = [*valid_texts, *valid_texts[:4], "[]", *_UNREADABLE_TEXTS]
    names = [*_FILE_NAMES, *(f"calls-{i}.json" for i in range(len(texts)))]
    timestamps = [MIDNIGHT + timedelta(hours=rng.randrange(72)) for _ in texts]
    return [
        {"file_name": name, "modified_at": timestamp, "file_text": text}
        for name, timestamp, text in zip(names, timestamps, texts)
    ]


def _generate_code_files(rng: random.Random) -> list[dict]:
    def generate_entry():
        code = rng.choice(["OK", "OK", "08", 8, "NEW", None])
        description = rng.choice(["Settled", "Late", "Odd", None])
        entry = {"disposition_code": code, "description": description}
        return rng.choice(
            [entry] * 5 + [entry | {"Description": "x"}, {"note": 1}, "text", None]
        )

    texts = [
        json.dumps([generate_entry() for _ in range(4)], indent=1) for _ in range(7)
    ] + ["[]", "[{", ""]
    timestamps = [MIDNIGHT + timedelta(days=day, hours=2) for day in (-7, 0, 1)]
    return [
        {
            "file_name": f"codes-{i}",
            "issued_at": rng.choice(timestamps),
            "file_text": text,
        }
        for i, text in enumerate(texts)
    ]


def _generate_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "started_at": MIDNIGHT,
            "output_mode": rng.choice(["Complete", "append", None]),
            "trigger_interval_ms": rng.choice([1000, 1000, 2000, None]),
            "max_offsets_per_trigger": rng.choice([120, None]),
            "shuffle_partitions": rng.choice([4, 200, None]),
            "cores": rng.choice([2, 8, None]),
        }
        for run_id in range(1, 14)
    ]


def _generate_log_line(rng: random.Random) -> str:
    def generate_state_operator():
        valid_metrics = {"numRowsTotal": rng.randrange(9)}
        return rng.choice([valid_metrics] * 5 + [{"numRowsTotal": "3"}, {}, 4])

    durations = [
        {"triggerExecution": ms} for ms in (0, 900, 1000, 1001, 3000, 3000, "5")
    ]
    operators = [
        [generate_state_operator() for _ in range(count)] for count in (0, 1, 1, 2)
    ]
    fields = {
        "batchId": rng.choice([*range(12), "3", 1.5, None]),
        "timestamp": rng.choice(
            ["2024-03-10T02:30:00.123Z", 1710036000, "1710036000", "soon"]
        ),
        "numInputRows": rng.choice([0, 10, 10, 50, 120, "10", 2.5]),
        "inputRowsPerSecond": rng.choice([0, 1.5, "NaN", "2"]),
        "processedRowsPerSecond": rng.choice([3, 1e20, None, [1]]),
        "durationMs": rng.choice([*durations, 7]),
        "stateOperators": rng.choice([*operators, 3]),
    }
    line = json.dumps(
        {name: value for name, value in fields.items() if rng.random() < 0.95}
    )
    return rng.choice(
        [line] * 20 + ["", "WARN slow", line[:30], f"[{line}]", f"{line} ms"]
    )


def _generate_logs(rng: random.Random) -> list[dict]:
    lines = [
        {"run_id": run_id, "line_no": i * 20_000, "log_line": _generate_log_line(rng)}
        for run_id in range(13)
        for i in range(rng.choice([1, 2, 40, 60]))
    ]
    return lines + rng.sample(lines, 20)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    history = [_generate_call(rng) for _ in range(900)]
    history += rng.sample(history, 60)
    return {
        "service_calls": history,
        "call_messages": _generate_messages(rng, history),
        "call_files": _generate_call_files(rng),
        "radio_codes": CODES,
        "code_files": _generate_code_files(rng),
        "stream_runs": _generate_runs(rng),
        "progress_logs": _generate_logs(rng),
    }


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
