"""Small edge-case input tables with frequent ties, nulls, hot keys and malformed records.

All data is synthetic, and the malformed text is intentional. Timestamps cluster around 02:00 on
10 March 2024, which falls in the daylight saving gap in North American time zones.
"""

import csv
import io
import json
import random

import pyarrow.parquet as pq

from chartlab import schemas
from tests.support import to_arrow_table, at, entry, record, video

DAY = 86_400
TITLES = [
    *["Hit - Song"] * 7,
    "",
    " Ann - Spaced ",
    "Ann - One, Two",
    "Ann - One- Two",
    'Bob - "Quoted" \\',
    "Bob - A - B",
    " - No artist",
    "Zoë - Form",
    "Zoë - Form",
    "～ wide",
    "\U0001f3b5 astral",
    "100% %s",
]
BAD_TIMES = [
    None,
    "",
    "unknown",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "0000-01-01 00:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00\n",
    " 2024-03-01 10:00:00",
    "2024-03-01 10:00:00.5",
]
BAD_COUNTERS = [None, "", "1.2K", "-5", "+5", " 5", "5\n", "٥", "9223372036854775808"]
BAD_BODIES = [None, "", " ", "ping", "42", "null"]
BAD_BODIES += ["[]", '[{"id":1}]', '{"id":1', '{"id":1} x', "{}"]


def write_tables(output_dir, seed=1):
    """Write all input tables to `output_dir`."""
    rng = random.Random(seed)
    playlists, videos = _generate_responses(rng)
    tables = {
        "chart_rows": _generate_chart_rows(rng),
        "chart_csv_lines": _generate_csv_lines(rng),
        "topic_messages": _generate_messages(rng),
        "collector_posts": [
            (n, 1 + n % 2, at(n), _generate_body(rng)) for n in range(60)
        ],
        "playlist_headers": _generate_headers(rng),
        "playlist_responses": playlists,
        "video_responses": videos,
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            to_arrow_table(rows, schemas.TABLES[name]), output_dir / f"{name}.parquet"
        )


def write_empty_tables(output_dir):
    """Write an empty version of each input table to `output_dir`."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(to_arrow_table([], schema), output_dir / f"{name}.parquet")


def _maybe_edge_case(rng, default, *edge_cases):
    return default if rng.random() < 0.93 else rng.choice(edge_cases)


def _generate_fields(rng, index):
    ts = at(
        (index // 25 - 19 - _maybe_edge_case(rng, 0, 1, 3)) * DAY
        + rng.choice([0, 1, 2, 3, 7200])
    )
    unpadded_ts = f"{ts.year}-{ts.month}-{ts.day} {ts.hour}:{ts.minute}:{ts.second}"
    title = _maybe_edge_case(rng, rng.choice(TITLES), None, f"Rare - {index % 9}")
    return [
        _maybe_edge_case(rng, rng.randrange(40), None),
        _maybe_edge_case(rng, rng.choice([str(ts), unpadded_ts]), *BAD_TIMES),
        title,
        _maybe_edge_case(rng, title and title.split(" - ")[0], None, ""),
        _maybe_edge_case(rng, 50 + rng.randrange(5), None),
        _maybe_edge_case(rng, 4 if title == "" else rng.randrange(9), None),
        _maybe_edge_case(
            rng,
            7 if title == "Bob - A - B" else 3_000_000_000 + rng.randrange(30),
            None,
        ),
        _maybe_edge_case(
            rng, rng.choice([1, 1, 1, 1, 2, 3, 12]), None, -1, 0, 100, 101, 4, 5, 6
        ),
    ]


def _generate_chart_rows(rng):
    rows = []
    for index in range(500):
        new_values = (
            rng.choice([1, 1, 1, 1, 2, 3, 10**10]),
            *_generate_fields(rng, index),
        )
        rows.append(
            (
                3 * index - 40,
                *(
                    _maybe_edge_case(rng, new_values, rows[-1][1:])
                    if rows
                    else new_values
                ),
            )
        )
    # Add a slot with no parseable timestamps, counters at the bigint limit, and line breaks.
    rows += [
        (2000 + n, 1, n, "unknown", TITLES[-n], "Ann", 1, 1, n, 7) for n in range(12)
    ]
    rows += [
        (
            2100 + n,
            4,
            n,
            str(at(n)),
            "Huge",
            "Huge",
            1,
            1,
            2**63 - 1 - n * 2**61,
            9 + n % 3,
        )
        for n in range(4)
    ]
    return [*rows, (2200, 4, 1, str(at(0)), "Two\r\nlines", "Two\rlines", 1, 1, 1, 1)]


def _generate_csv_lines(rng):
    header = ",".join(schemas.CSV_HEADER)
    edge_cases = [
        "",
        header,
        "1,2,3",
        "1,2,3,4,5,6,7,8,9",
        '1,2,"open,4,5,6,7,8',
        ",,,,,,,",
    ]
    edge_cases += [
        '+1,"","Hit - Song"," ",-5,1.0,"7",3',
        "1,x,Hit - Song,A,1, 2,3,2147483648",
    ]
    lines = []
    for index in range(200):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(_generate_fields(rng, index))
        line = buffer.getvalue().replace("\r", "").replace("\n", "")
        line = edge_cases[index // 9 % len(edge_cases)] if index % 9 == 4 else line
        lines.append(
            (index, index // 70, index % 70 + 1, header if index == 0 else line)
        )
    return lines


def _generate_body(rng):
    fields = record(
        id=rng.randrange(40),
        dateTime=_maybe_edge_case(rng, str(at(rng.randrange(3))), 5, *BAD_TIMES),
        title=_maybe_edge_case(
            rng, rng.choice(TITLES), None, 5, {"a": 1}, "Only - Streamed"
        ),
        artist=_maybe_edge_case(rng, rng.choice(["Hit", "Ann, Bob", ""]), None, True),
        likes=_maybe_edge_case(rng, rng.choice(["3", 3, "0003"]), *BAD_COUNTERS),
        streams=_maybe_edge_case(rng, str(3_000_000_000 + rng.randrange(30)), 2.5, [1]),
        position=_maybe_edge_case(
            rng, rng.choice([1, 1, 1, 2, "3", 7]), 0, 64, 70, -1, 2**31
        ),
    )
    fields.pop(_maybe_edge_case(rng, "", *fields), None)
    fields |= rng.choice(
        [{}, {"@version": "1"}, {"Title": 1, "x": {"@version": 2, "id": None}}]
    )
    return _maybe_edge_case(
        rng, json.dumps(fields, ensure_ascii=rng.random() < 0.5), *BAD_BODIES
    )


def _generate_messages(rng):
    rows, clock = [], -3000
    for index in range(300):
        clock += rng.choice([0, 0, 0.25, 1, 30, 60, 60.001])
        body = _generate_body(rng)
        new_message = (
            rng.choice([1, 1, 1, 2]),
            body if body is None else body.encode(),
        )
        chart_id, value = (
            _maybe_edge_case(rng, new_message, rng.choice(rows)[1::2])
            if rows
            else new_message
        )
        rows.append(
            (
                2 * index,
                chart_id,
                at(clock - _maybe_edge_case(rng, 0, 60, 3300, 9000)),
                value,
            )
        )
    return [
        *rows,
        (700, 1, at(clock), json.dumps(record()).encode().replace(b"Song", b"\xff")),
    ]


def _generate_headers(rng):
    def build_body(**snippet):
        return json.dumps({"items": [{"snippet": snippet}, 5]})

    bodies = [
        build_body(title=name, description="a\nb", channelTitle="C")
        for name in ("Top", "top", "")
    ]
    bodies += [
        build_body(title="Top", description=3),
        build_body(title=3),
        '{"items":[]}',
        '{"items":7}',
    ]
    rows = [
        (n, n % 4, at(n // 8), _maybe_edge_case(rng, rng.choice(bodies), *BAD_BODIES))
        for n in range(50)
    ]
    return [*rows, (50, 9, at(0), None)]


def _generate_responses(rng):
    playlists, videos, clock = [], [], -2 * DAY
    poll_ids = rng.sample(range(1000), 90)
    for poll_id in poll_ids:
        clock += _maybe_edge_case(rng, rng.choice([0, 1800, 3300, 6599.5, 6600]), DAY)
        poll_seconds = _maybe_edge_case(rng, clock, 0)
        chart_id = rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6])
        candidate_ids = [
            "hit",
            "hit",
            "Hit",
            *(f"v{3 * chart_id + n}" for n in range(9)),
        ]
        video_ids = rng.choices(candidate_ids, k=rng.choice([1, 3, 6, 12]))
        incomplete_items = [None, {"snippet": None}, entry(None), entry("hit", None)]
        items = [
            _maybe_edge_case(
                rng, entry(video_id, rng.choice(TITLES)), *incomplete_items
            )
            for video_id in video_ids
        ]
        items = rng.choice([None, [], [None]]) if rng.random() < 0.2 else items
        playlists += [(poll_id, chart_id, at(poll_seconds), items)] * _maybe_edge_case(
            rng, 1, 2, 3
        )
        for video_id in video_ids * _maybe_edge_case(rng, 1, 0, 2):
            fetched_at = at(
                poll_seconds + rng.choice([0, 0, 1.5, 1.5, -1, 3300, 3300.001])
            )
            videos.append(
                (
                    len(videos),
                    poll_id,
                    video_id,
                    fetched_at,
                    _generate_video_items(rng, video_id),
                )
            )
    return playlists, [
        *videos,
        (len(videos), 5000, "unlisted", at(0), [video("Alone")]),
    ]


def _generate_video_items(rng, video_id):
    # Videos with consecutive IDs can share a title, which links them transitively.
    number = int(video_id[1:]) if video_id[1].isdigit() else 100
    title = f"Ann - Song {number + (rng.randrange(2) if number % 8 else 0)}"
    item = video(
        _maybe_edge_case(rng, title, None, ""),
        views=_maybe_edge_case(rng, str(rng.randrange(6)), *BAD_COUNTERS),
        likes=_maybe_edge_case(rng, "03", *BAD_COUNTERS),
    )
    return _maybe_edge_case(rng, [item], None, [], [None], [item, video("Second")])
