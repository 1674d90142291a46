"""Test parsing messages, responses and CSV lines into typed records. Malformed input is synthetic."""

import json

from chartlab import schemas
from chartlab.records import chart_rows, messages, responses
from chartlab.records.csv_lines import parse_lines
from tests.support import (
    START,
    chart_row,
    collect_dicts,
    entry,
    create_df,
    message,
    record,
    values,
    video,
)


def test_record_encode_decode_round_trip(spark):
    fields = (
        1_700_000_000_123,
        str(START),
        'Zoë, "x" \\ \U0001f3b5',
        "",
        0,
        2,
        3_000_000_000,
        9,
    )
    encoded = (
        create_df(spark, [fields], schemas.RECORD).select(messages.encode()).first()[0]
    )
    payload = json.loads(encoded)
    assert (payload["streams"], payload["position"]) == ("3000000000", 9)
    decoded_df = messages.decode(
        create_df(spark, [(0, 1, START, encoded)], schemas.MESSAGES)
    )
    assert values(messages.good(decoded_df), *schemas.RECORD_FIELDS) == [fields]


def test_invalid_messages_report_first_validation_error(spark):
    def make_body(**overrides):
        return json.dumps(record(**overrides)).encode()

    cases = {
        None: ("empty", None),
        b"": ("empty", None),
        b"[]": ("not_object", None),
        make_body()[:-1]: ("not_object", None),
        make_body() + b"!": ("not_object", None),
        make_body().replace(b"Song", b"\xff"): ("not_object", None),
        make_body().replace(b'"id"', b'"Id"'): ("missing_field", "id"),
        make_body(id="x", artist=None): ("missing_field", "artist"),
        make_body(title=5, likes="x"): ("bad_field", "title"),
        make_body(streams=1.0): ("bad_field", "streams"),
        make_body(position=2**31): ("bad_field", "position"),
        make_body(id="7", likes=3, dateTime=[], extra={"id": None}): (None, None),
    }
    topic_df = create_df(
        spark, [(n, 1, START, value) for n, value in enumerate(cases)], schemas.MESSAGES
    )
    decoded_rows = collect_dicts(
        messages.decode(topic_df).select("value", "reason", "field_name")
    )
    assert {
        row["value"]: (row["reason"], row["field_name"]) for row in decoded_rows
    } == cases


def test_stored_format_replaces_commas_and_uses_message_time(spark):
    topic_df = create_df(
        spark, [message(0, 61.9, title="A, B", artist="A,")], schemas.MESSAGES
    )
    stored_df = messages.to_stored_format(messages.good(messages.decode(topic_df)))
    assert values(stored_df, "title", "artist", "date_time") == [
        ("A- B", "A-", "2024-03-10 02:01:01")
    ]


def test_entries_resolve_to_first_item_of_latest_response(spark):
    entries = [None, entry("a", None), entry("A"), *map(entry, "bcdeaa")]
    playlists_df = create_df(
        spark, [(1, 1, START, entries)] * 2, schemas.PLAYLIST_RESPONSES
    )
    video_responses = [
        ("a", [video(views="1")]),
        ("a", [video(views="2"), video(views="3")]),
        ("b", []),
        ("c", [video(None, likes=None)]),
        ("d", [video(views="x", likes=None)]),
        ("e", [video(views="-1")]),
    ]
    rows = [
        (n, 1, video_id, START, items)
        for n, (video_id, items) in enumerate(video_responses)
    ]
    videos_df = create_df(
        spark, [*rows, (9, 2, "A", START, [video()])], schemas.VIDEO_RESPONSES
    )
    resolved_df = responses.resolve_entries(
        responses.extract_entries(playlists_df), videos_df
    )
    assert values(resolved_df.where("reason IS NULL"), "position", "streams") == [
        (8, 2),
        (9, 2),
    ]
    assert values(resolved_df.where("reason IS NOT NULL"), "position", "reason") == [
        (1, "no_video_id"),
        (2, "no_title"),
        (3, "no_response"),
        (4, "empty_response"),
        (5, "no_video_title"),
        (6, "missing_counter"),
        (7, "bad_counter"),
    ]


def test_malformed_csv_field_does_not_affect_other_fields(spark):
    lines = [
        "1,first,line,is,0,0,0,1",
        '1700000000123,soon,"C ""q"" z",,1.2K,-4,5,2147483648',
        "",
    ]
    lines_df = create_df(
        spark, [(n, 1, n + 1, line) for n, line in enumerate(lines)], schemas.CSV_LINES
    )
    assert values(parse_lines(lines_df), "accepted", *schemas.RECORD_FIELDS) == [
        (False, *[None] * 8),
        (True, 1_700_000_000_123, "soon", 'C "q" z', None, None, -4, 5, None),
    ]


def test_every_row_is_trainable_or_rejected_with_reason(spark):
    rows = [
        chart_row(1, "", "unknown"),
        chart_row(2, None, 0, streams=None),
        chart_row(3, "A", 0, None, streams=None),
        chart_row(4, "A", 0, None),
    ]
    df = create_df(spark, rows, schemas.CHART_ROWS)
    assert values(chart_rows.filter_trainable(df), "row_seq") == [1]
    reasons = values(chart_rows.get_untrainable_rows(df), "row_seq", "reason")
    assert reasons == [(2, "no_title"), (3, "no_streams"), (4, "no_position")]
