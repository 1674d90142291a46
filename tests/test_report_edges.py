"""Test report and evaluation edge cases on synthetic rows against hand-calculated results."""

import datetime
import math

import pytest

from chartlab import catalog, schemas
from tests.support import (
    START,
    at,
    chart_row,
    entry,
    append_parquet,
    message,
    make_poll,
    values,
    video,
)

DAY = 86_400


@pytest.fixture
def report(spark, tmp_path):
    """Provide a helper that appends input rows, runs a query and returns sorted column values."""

    def run_query(name, columns, **tables):
        for table, rows in tables.items():
            append_parquet(tmp_path / f"{table}.parquet", rows, schemas.TABLES[table])
        return values(catalog.queries()[name](spark, str(tmp_path)), *columns.split())

    return run_query


def day(offset):
    return START.date() + datetime.timedelta(days=offset)


def stored(*rows):
    """Build chart rows from (title, second, position) tuples with an optional dict of overrides."""
    return [chart_row(seq, *row[:3], **dict(*row[3:])) for seq, row in enumerate(rows)]


def points(title, *rows):
    """Build arguments for `stored` from (second, streams, position) tuples."""
    return [
        (title, second, position, {"streams": streams})
        for second, streams, position in rows
    ]


def polls(*listings):
    """Build polls for chart 1 from (second, video ids) tuples, where "." stands for a null id."""
    return [
        (
            poll_id,
            1,
            at(second),
            [entry(None if video_id == "." else video_id) for video_id in ids],
        )
        for poll_id, (second, ids) in enumerate(listings)
    ]


def make_readings(*rows):
    """Build responses for poll 0 from (video id, second, views) tuples with an optional title."""
    return [
        (n, 0, video_id, at(second), [video(*title, views=str(views))])
        for n, (video_id, second, views, *title) in enumerate(rows)
    ]


def close(rows):
    return [pytest.approx(row) for row in rows]


def test_poll_gap_threshold_is_110_minutes_inclusive(report):
    listings = polls(
        (0, "a"), (0, ""), (60, ""), (6600, "a"), (13_199, "a"), (50_000, "")
    )
    actual = report(
        "poll_gaps", "poll_id n_missed n_failed", playlist_responses=listings
    )
    assert actual == [(3, 1, 1)]


def test_rolling_day_window_bounds_are_inclusive(report):
    rows = stored(
        ("A", 0, 1), ("A", DAY, 4), ("A", DAY, 7), ("A", DAY + 1, 10), ("A", 5, 101)
    )
    actual = report(
        "rolling_position",
        "row_seq n_rows mean_position best_position",
        chart_rows=rows,
    )
    assert actual == [(0, 1, 1, 1), (1, 3, 4, 1), (2, 3, 4, 1), (3, 3, 7, 4)]


def test_previous_weekly_rank_can_exceed_100(report):
    sunday = [(f"T{n:03}", 0, min(n, 100)) for n in range(1, 103)]
    later_weeks = [
        ("T102", DAY, 5),
        ("T102", DAY, 2),
        ("T102", 2 * DAY, 1),
        ("T001", 8 * DAY, 1),
    ]
    columns = "week_start title points previous_rank"
    actual = report(
        "weekly_combined_chart", columns, chart_rows=stored(*sunday, *later_weeks)
    )
    assert actual[99:] == [
        (day(-6), "T100", 1, None),
        (day(1), "T102", 199, 102),
        (day(8), "T001", 100, None),
    ]


def test_title_careers_and_spread_use_event_time_order(report):
    chart_two = {"chart_id": 2, "artist": None}
    rows = stored(
        ("A", DAY, 1),
        ("A", 0, 8),
        ("A", 2 * DAY, 1, chart_two),
        ("A", 30, 4, chart_two),
    )
    columns = "artist debut_position peak_at median_position days_at_top latest_streams"
    assert report("title_careers", columns, chart_rows=rows) == [
        ("Ann", 8, at(DAY), 2.5, 2, 102)
    ]
    spread = report(
        "title_spread", "chart_id entry_position arrival_no origin_chart_id lag_seconds"
    )
    assert spread == [(1, 8, 1, 1, 0), (2, 4, 2, 1, 30)]


def test_tied_artists_share_rank_and_null_artist_is_distinct_from_grand_total(report):
    bob = {"artist": "Bob", "streams": 0}
    cy = {"artist": "Cy", "likes": None}
    rows = stored(
        ("B", 0, 10),
        ("A", 0, 11),
        ("C", 0, 1, bob),
        ("D", "?", 0, cy),
        ("E", 0, 2, {"artist": None}),
    )
    leaderboard = report(
        "artist_leaderboard", "artist artist_rank top_title engagement", chart_rows=rows
    )
    assert leaderboard == [
        ("Ann", 1, "A", 4 / 201),
        ("Bob", 1, "C", None),
        ("Cy", 3, "D", None),
    ]
    totals = report("dashboard_totals", "grain artist n_rows")
    assert totals[:4] == [
        ("all", None, 4),
        ("artist", None, 1),
        ("artist", "Ann", 2),
        ("artist", "Bob", 1),
    ]


def test_duplicate_row_is_not_an_id_collision(report):
    shared = {"id": 7, "streams": 1}
    rows = stored(
        ("A", 0, 1, shared),
        ("A", 0, 1, shared),
        (None, "?", 0, {"id": 8}),
        ("", 0, None, {"id": 8}),
    )
    assert report(
        "record_id_collisions", "id n_records first_seq", chart_rows=rows
    ) == [(8, 2, 2)]
    columns = "n_no_title n_no_position n_off_chart n_bad_time n_trainable n_repeats"
    assert report("chart_table_profile", columns) == [(1, 1, 1, 1, 2, 1)]


def test_delay_of_exactly_one_minute_is_not_late(report):
    messages = [
        message(n, second) for n, second in enumerate([4000, 3940, 3939.999, 700, 699])
    ]
    actual = report(
        "late_arrivals",
        "n_over_minute n_over_interval max_late_ms",
        topic_messages=messages,
    )
    assert actual == [(3, 1, 3_301_000)]


def test_view_drop_is_measured_from_peak_and_reverted_title_gets_new_version(report):
    rows = make_readings(
        ("v", 0, 9, "A"),
        ("v", 1, 9, "A"),
        ("v", 2, 5, "B"),
        ("v", 3, "?", "A"),
        ("v", 4, 7, "A"),
    )
    drops = report(
        "view_count_drops",
        "response_id previous_streams shortfall",
        video_responses=rows,
    )
    assert drops == [(2, 9, 4), (4, 5, 2)]
    versions = report("video_title_history", "version_no title valid_to n_responses")
    assert versions == [(1, "A", at(2), 2), (2, "B", at(3), 1), (3, "A", None, 2)]


def test_daily_gain_requires_consecutive_days(report):
    rows = make_readings(
        ("a", 0, 0),
        ("a", DAY, 9),
        ("a", DAY, 5),
        ("a", 3 * DAY, 50),
        ("b", 0, 8),
        ("b", DAY, 6),
    )
    actual = report(
        "daily_view_gainers",
        "chart_day day_rank video_id gain growth",
        video_responses=rows,
    )
    assert actual == [(day(1), 1, "a", 5, None), (day(1), 2, "b", -2, -0.25)]


def test_trending_window_end_is_exclusive(report):
    rows = make_readings(
        ("a", 0, 10), ("a", 6 * 3600 - 1, 7), ("b", 0, 1), ("b", 6 * 3600, 2)
    )
    actual = report(
        "stream_trending_videos", "video_id window_start gain", video_responses=rows
    )
    assert actual == [("a", START, -3)]


def test_moves_skip_empty_polls_and_use_best_position_for_duplicates(report):
    listings = polls((0, "abc"), (1, "."), (2, "b.cb"), (3, "ab"))
    moves = report(
        "position_moves",
        "poll_id video_id places_gained movement",
        playlist_responses=listings,
    )
    assert moves[3:6] == [
        (2, "a", None, "exit"),
        (2, "b", 1, "up"),
        (2, "c", 0, "same"),
    ]
    assert moves[6:] == [
        (3, "a", None, "re_entry"),
        (3, "b", -1, "down"),
        (3, "c", None, "exit"),
    ]
    runs = report("chart_runs", "video_id run_no n_polls entry_position is_current")
    assert runs == [
        ("a", 1, 1, 1, False),
        ("a", 2, 1, 1, True),
        ("b", 1, 3, 2, True),
        ("c", 1, 2, 3, False),
    ]
    columns = "n_comparisons n_entered n_left n_stayed n_moved mean_move"
    assert report("chart_turnover", columns) == [(2, 1, 2, 3, 2, 2 / 3)]


def test_chart_turnover_scales_to_large_polls(report):
    ids = [f"v{n}" for n in range(100_000)]
    actual = report(
        "chart_turnover",
        "n_moved mean_move",
        playlist_responses=polls((0, ids), (1, ids[::-1])),
    )
    assert actual == [(100_000, 50_000)]


def test_closing_top_ten_forward_fills_days_without_polls(report):
    listings = polls((0, "abcdefghijk"), (1, "a"), (DAY, ""), (2 * DAY, "abcdefghijk"))
    actual = report(
        "daily_closing_top_ten",
        "chart_day poll_id days_old",
        playlist_responses=listings,
    )
    assert actual == [(day(0), 1, 0), (day(1), 1, 1), *[(day(2), 3, 0)] * 10]


def test_entries_are_joined_to_video_responses(report):
    tables = {
        "playlist_responses": polls((10, "abc.de")),
        "video_responses": make_readings(
            ("a", 10, 9), ("b", 11, 9), ("c", 0, 1), ("d", 0, "n/a")
        ),
    }
    last_known_views = report(
        "entries_with_last_known_views", "position streams", **tables
    )
    assert last_known_views == [(1, 9), (2, None), (3, 1), (5, None), (6, None)]
    assert report("views_rank_correlation", "n_entries rho") == close(
        [(3, math.sqrt(3) / 2)]
    )
    unresolved = report("unresolved_entries", "position reason")
    assert unresolved == [(4, "no_video_id"), (5, "bad_counter"), (6, "no_response")]
    assert report("playlist_preview", "position views")[2:] == [
        (3, "1"),
        (4, None),
        (5, "n/a"),
    ]


def test_detects_missing_duplicate_and_colliding_titles(report):
    playlist, responses = make_poll(1, 0, "A, a", "A- a")
    messages = [
        message(n, dateTime=str(at(1)), title=title)
        for n, title in enumerate(["A, a", "A, a", "X"])
    ]
    tables = {
        "playlist_responses": [playlist] * 2,
        "video_responses": responses,
        "topic_messages": messages,
    }
    actual = report("reconcile_polls_with_topic", "title status", **tables)
    assert actual == [("A, a", "doubled"), ("A- a", "lost"), ("X", "unexpected")]
    assert report("title_comma_collisions", "stored_title n_variants n_entries") == [
        ("A- a", 2, 2)
    ]


def test_header_requires_only_first_item_title(report):
    bodies = [
        '{"items":[{"snippet":{"title":"T"},"etag":"a","etag":"b"}]}',
        '{"items":[{"snippet":{"title":"1999","description":5}},7]}',
        '{"items":[{"snippet":{"title":1999}}]}',
        '{"items":[{"snippet":"{\\"title\\":\\"T\\"}"}]}',
        '{"items":[{"snippet":{"title":"T"}}]} and more',
    ]
    headers = [(n, n, START, body) for n, body in enumerate(bodies)]
    actual = report(
        "playlist_directory", "chart_id name description", playlist_headers=headers
    )
    assert actual == [
        (n, name, None) for n, name in enumerate(["T", "1999", None, None, None])
    ]


def test_header_validity_is_independent_of_json_size_and_depth(report):
    extra_fields = [
        '"x":' + "9" * 1200,
        '"x":' + "[" * 1200 + "]" * 1200,
        f'"{"n" * 60_000}":1',
    ]
    templates = {
        '{%s,"items":[{"snippet":{"title":"T"}},7]}': "T",
        '{"items":[ {"snippet":{%s,"title":"1999"}}]}': "1999",
        '{%s,"items":[7,{"snippet":{"title":"T"}}]}': None,
        r'{%s,"items":[{"snippet":"{\"title\":\"T\"}"}]}': None,
        '{%s,"items":[{"snippet":{"title":7}}]}': None,
        '{%s,"items":[{"snippet":{"title":"T"}}]': None,
    }
    cases = [
        (fmt % field, name) for fmt, name in templates.items() for field in extra_fields
    ]
    headers = [(n, n, START, body) for n, (body, _) in enumerate(cases)]
    actual = report("playlist_directory", "chart_id name", playlist_headers=headers)
    assert actual == [(n, name) for n, (_, name) in enumerate(cases)]


def test_quarantine_reason_is_independent_of_json_size_and_depth(report):
    prefix = message(0)[3][:-1]
    digits = b"9" * 1200
    nested = b"[" * 998 + b"]" * 998
    fields = [
        b'"x":' + digits,
        b'"' + b"n" * 60_000 + b'":1',
        b'"title":"7","x":' + nested,
    ]
    fields += [b'"likes":' + digits, b'"id": -0', b'"title":' + digits]
    bodies = [prefix + b"," + field + b"}" for field in fields] + [
        b'{}],"pair":[' + prefix + b"}"
    ]
    messages = [(n, 1, START, value) for n, value in enumerate(bodies)]
    actual = report(
        "quarantine_messages", "msg_offset reason field_name", topic_messages=messages
    )
    bad_fields = [
        (n, "bad_field", name) for n, name in enumerate(["likes", "id", "title"], 3)
    ]
    assert actual == [*bad_fields, (6, "not_object", None)]


def test_linear_model_prediction_errors_and_ranks(report):
    # The fitted model for title A is position = 2 + streams / 2.
    rows = stored(
        *points("A", (0, 0, 1), (0, 0, 3), (DAY, 4, 4)), *points("B", (0, 9, 2))
    )
    ranked = report(
        "predicted_chart", "predicted_rank position prediction", chart_rows=rows
    )
    assert ranked == close([(1, 1, 2), (2, 2, 2), (3, 3, 2), (4, 4, 4)])
    errors = report("prediction_error_by_position", "position max_error")
    assert errors == close([(1, 1), (2, 0), (3, 1), (4, 0)])
    assert report("title_drilldown", "n_rows best_position mean_prediction") == close(
        [(1, 4, 4), (2, 1, 2)]
    )


def test_residual_of_exactly_three_standard_deviations_is_not_an_outlier(report):
    rows = [
        row
        for n in (9, 10)
        for row in points(f"{n} others", *[(0, 5, 1)] * n, (0, 5, 12))
    ]
    actual = report("position_outliers", "title residual", chart_rows=stored(*rows))
    assert actual == close([("10 others", 10)])


def test_holdout_rows_are_excluded_from_training(report):
    samples = [(0, 1, 1), (1, 2, 2), (DAY, 3, 3), (DAY, 4, 4)]
    rows = stored(
        *points("A", (2 * DAY, 5, 9), *samples), *points("too short", *samples[:2] * 2)
    )
    actual = report(
        "holdout_title_models", "n_train n_test mae baseline_rmse", chart_rows=rows
    )
    assert actual == close([(4, 1, 4, 6.5)])
    assert report("daily_retraining_backtest", "n_train mean_prediction mae") == close(
        [(2, 3.5, 0), (4, 5, 4)]
    )


def test_returning_title_keeps_history_but_resets_tenure(report):
    rows = stored(("A", 1, 1), ("B", 2, 1), ("A", 3, 1), ("C", "?", 2))
    actual = report(
        "pruning_loss_by_title",
        "title n_in_history n_in_tenure loses_model",
        chart_rows=rows,
    )
    assert actual == [("A", 2, 1, False), ("B", 0, 0, True), ("C", 1, 0, True)]


@pytest.mark.parametrize("shift", [11 * 10**17, 2**63 - 100])
def test_model_fits_are_invariant_to_constant_shift_in_streams(report, shift):
    samples = [(0, shift + 10 * n, n + 1) for n in range(10)]
    messages = [
        message(n, streams=streams, position=pos)
        for n, (_, streams, pos) in enumerate(samples)
    ]
    tables = {"chart_rows": stored(*points("A", *samples)), "topic_messages": messages}
    assert report("fit_title_models", "slope r2", **tables) == close([(0.1, 1)])
    assert report("stream_refresh_models", "slope r2") == close([(0.1, 1)])
    assert report("global_position_model", "streams_coef r2") == close([(0.1, 1)])
    assert report("engagement_title_models", "streams_weight") == close(
        [math.sqrt(8.25) / 1.1]
    )
