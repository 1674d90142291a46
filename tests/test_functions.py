"""Tests for text, timestamp, JSON and CSV column expressions. Malformed input is synthetic."""

import csv
import datetime
import json

import pytest
from pyspark.sql import functions as F

from chartlab.functions import csv_text, json_text, text, times
from chartlab.session import settings
from tests.support import START, create_df, values


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(function, cases, data_type="string"):
        input_df = create_df(spark, [(value,) for value in cases], f"value {data_type}")
        assert (
            dict(input_df.select("value", function(F.col("value"))).collect()) == cases
        )

    return assert_cases


def test_whole_number_requires_ascii_digits_in_bigint_range(check):
    invalid = [
        None,
        "",
        " 5",
        "5 ",
        "5\n",
        "+5",
        "-5",
        "5.0",
        "1e3",
        "1.2K",
        "٥",
        str(2**63),
    ]
    check(
        text.whole_number,
        {"0": 0, "007": 7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(invalid),
    )


def test_signed_numbers_must_fit_target_type(check):
    cases = {"+5": 5, str(-(2**31)): -(2**31), str(2**31): None, "-": None, "--5": None}
    check(lambda column: text.whole_number(column, "int", signed=True), cases)


def test_extracts_artist_before_first_separator(check):
    cases = {
        "A - B - C": "A",
        " A  - B": " A ",
        " - B": "",
        "A-B": "A-B",
        "A – B": "A – B",
    }
    check(text.artist_of, cases | {None: None})


def test_only_ascii_commas_become_dashes(check):
    check(text.without_commas, {"a,b, c": "a-b- c", "a，b": "a，b", None: None})


def test_reports_print_values_unchanged(check):
    cases = {"100% %s": "<100% %s>", "": "<>", None: "<None>"}
    check(lambda _: text.format_report_text("<%s>", "value"), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_timestamps_in_expected_format(spark, check, ansi):
    valid = {"2024-03-10 02:00:00": START, "2024-3-10 2:0:0": START}
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:00:60",
        "2024-03-10T02:00:00",
        "2024-03-10 02:00:00.5",
        "2024-03-10 02:00:00\n",
        "2024-03-10",
        "0000-01-01 00:00:00",
        None,
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(times.read_time, valid | dict.fromkeys(invalid))


def test_time_functions_are_independent_of_session_time_zone(spark, check):
    ts = START + datetime.timedelta(microseconds=999_999)
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        check(times.time_text, {ts: "2024-03-10 02:00:00"}, "timestamp_ntz")
        check(times.epoch_millis, {ts: 1_710_036_000_999}, "timestamp_ntz")
        period_starts = {
            ts: START,
            datetime.datetime(1969, 1, 1, 1, 59): datetime.datetime(1969, 1, 1),
        }
        check(
            lambda column: times.period_start(column, 7200),
            period_starts,
            "timestamp_ntz",
        )
        check(times.week_start, {ts: datetime.date(2024, 3, 4)}, "timestamp_ntz")
        check(
            lambda n: times.to_utc_ntz(F.timestamp_seconds(n)),
            {1_710_036_000: START},
            "bigint",
        )


def test_json_parsing_requires_exactly_one_well_formed_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"_end": {"x": 1}}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '{"a": 1',
    ]
    edge_values = [
        "9" * 1200,
        "[" * 2000 + "]" * 2000,
        json.dumps({"\\" * 60_000: 1}),
        '[-0, 1e-0, "a: -0"]',
    ]
    valid += [f'{{"n": -0, "a": {value}}}' for value in edge_values]
    invalid += [
        '{}],"pair":[{"a":1}',
        '{}],"pair":[{}',
        '{"' + "n" * 60_000 + '\\x": 1}',
        '{"a": -00}',
    ]
    nonstandard = [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\n"}',
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid + nonstandard, False)
    input_df = create_df(spark, [(value,) for value in cases], "value string")
    parsed_df = json_text.with_json_object(input_df, "json", F.col("value"))
    assert dict(parsed_df.selectExpr("value", "json IS NOT NULL").collect()) == cases


def test_get_string_member_distinguishes_strings_from_other_json_types(spark):
    literals = ["1999", "-1.5e3", "1e400", "true", "false", "[1]", '{"a":1}', "null"]
    cases = {f'{{"t": {literal}}}': None for literal in literals}
    cases |= {
        json.dumps({"t": string}): string
        for string in [*literals, '"Hi"', "[HD] Song", ""]
    }
    cases |= {'{"t": "5", "t": 5}': None, '{"t": 5, "t": "5"}': "5"}
    input_df = create_df(spark, [(doc,) for doc in cases], "value string")
    value_col = F.col("value")
    parsed_df = json_text.with_json_object(input_df, "json", value_col, "t string")
    result_df = parsed_df.select(
        value_col, json_text.get_string_member(F.col("json"), value_col, "t")
    )
    assert dict(result_df.collect()) == cases


def test_drop_member_preserves_other_members_verbatim(check):
    cases = {
        '{"v": 1}': "{}",
        '{"a": 1.0, "v": {"x": "}"}, "b": 1e400}': '{"a": 1.0,"b": 1e400}',
        '{"\\u0076": 1, "V": null, "v": 2}': '{"V": null}',
        '{"a": {"v": 1}}': '{"a": {"v": 1}}',
        '{"a": "v\\": 1,}", "v": "\\"", "b": [1]}': '{"a": "v\\": 1,}", "b": [1]}',
        '{"a": "v", "v": 1.5 }\n': '{"a": "v"}',
        '{"v": 1, "v": 2}': "{}",
        f'{{"a": {"[" * 5000}{"]" * 5000}, "v": 1}}': f'{{"a": {"[" * 5000}{"]" * 5000}}}',
        None: None,
    }
    check(lambda column: json_text.drop_member(column, "v"), cases)


def test_member_names_sort_by_code_point(check):
    names = ["B", "a", "～", "\U0001f3b5"]
    check(
        json_text.member_names,
        {json.dumps(dict.fromkeys(names[::-1])): ",".join(names)},
    )
    check(json_text.member_names, {f'{{"b": {"9" * 1200}, "a": 1}}': "a,b"})


def test_fields_flattens_nested_objects_and_keeps_last_duplicate_key(spark):
    nested = '"o": {"s": "\\u00e9", "l": [{"x": 1}], "o": {"": null}}'
    flat = '"s": "1", "n": -1e3, "t": true, "z": null'
    documents = [
        f"{{{flat}, {nested}}}",
        f'{{"s": {{"gone": 1}}, {nested}, {flat}}}',
        "{}",
    ]
    fields_df = json_text.fields(
        create_df(spark, enumerate(documents), "id int, body string"), "body"
    )
    expected = [
        ("n", "number", None),
        ("o", "object", None),
        ("o.l", "array", None),
        ("o.o", "object", None),
        ("o.o.", "null", None),
        ("o.s", "string", "é"),
        ("s", "string", "1"),
        ("t", "boolean", None),
        ("z", "null", None),
    ]
    assert values(fields_df, *fields_df.columns) == [
        (doc_id, *field) for doc_id in (0, 1) for field in expected
    ]


def test_csv_line_requires_exact_field_count_and_closed_quotes(check):
    valid = [
        ",,",
        'a,"b,c",d',
        'a,"b""",c',
        'a,b"c,d',
        "a,b\\,c",
        'a,b,"' + 'x""' * 50_000 + '"',
    ]
    invalid = ["", "a,b", "a,b,c,d", 'a,"b,c', 'a,b,"c""']
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(lambda column: csv_text.has_field_count(column, 3), cases)


def test_csv_fields_round_trip(spark):
    fields = [
        " outer ",
        "a,b",
        '"',
        'say "hi"',
        "back\\",
        '\\"',
        "#1",
        "\U0001f3b5",
        "x" * 5000,
    ]
    input_df = create_df(
        spark, [(a, b) for a in fields for b in fields], "a string, b string"
    )
    lines_df = input_df.withColumn("line", csv_text.join_fields(dict(input_df.dtypes)))
    for row in lines_df.withColumn(
        "read", csv_text.split_fields(F.col("line"), ["a", "b"])
    ).collect():
        assert list(row.read) == next(csv.reader([row.line])) == [row.a, row.b]
