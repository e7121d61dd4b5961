"""Loading the code list. The faulty files here are made up for the tests."""

import json

import pytest

from calltide.sources.code_lists import parse_code_entries, load_code_list
from calltide.sources.folders import FileFolder
from calltide.sources.json_files import explode_json_files
from tests.support import assert_rows, make_call, calls_table


@pytest.fixture
def code_file(spark, tmp_path):
    def write(text: str) -> FileFolder:
        (tmp_path / "codes.json").write_text(text)
        return FileFolder(spark, str(tmp_path / "codes.json"))

    return write


def make_code_list_json(*pairs) -> str:
    entries = [{"disposition_code": code, "description": text} for code, text in pairs]
    return "\n" + json.dumps(entries, indent=2)


def test_codes_load_as_strings_and_match_exactly(spark, code_file):
    codes = load_code_list(
        code_file(
            make_code_list_json((47, "Number"), ("08", "Zero"), (None, "No code"))
        )
    )
    expected = [
        ("47", "Number"),
        ("08", "Zero"),
        ("8", None),
        ("08 ", None),
        (None, None),
    ]
    calls = calls_table(spark, [make_call(disposition=code) for code, _ in expected])
    assert_rows(codes.label(calls.select("disposition")), expected)


@pytest.mark.parametrize(
    "text, complaint",
    [
        (make_code_list_json(("A", "One"), ("A", "Two")), "more than once"),
        (make_code_list_json(("A", "One"))[:-1], "codes.json is not one JSON array"),
        ("", "codes.json is not one JSON array"),
    ],
)
def test_rejects_invalid_code_list(code_file, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_code_list(code_file(text))


def test_rejects_files_without_code_column(code_file):
    files = code_file('[{"code": "A", "description": "One"}]').read()
    with pytest.raises(ValueError, match="no disposition_code column"):
        parse_code_entries(explode_json_files(files))
