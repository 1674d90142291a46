"""Test queries with no reference SQL using brute force, error bounds and holdout accuracy."""

import datetime
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from chartlab import catalog
from tests.support import assert_same_rows, query_rows, sql_rows

EPOCH = datetime.datetime(1970, 1, 1)


@pytest.fixture
def run(spark, data_dir):
    return lambda name: query_rows(spark, data_dir, name)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def select_fields(rows, *names):
    return [{name: row[name] for name in names} for row in rows]


def column(rows, name):
    return np.array([row[name] for row in rows], float)


def centre_column(rows, name):
    shifted = np.array([row[name] - rows[0][name] for row in rows], float)
    return shifted - shifted.mean()


def test_every_query_without_reference_sql_has_a_test():
    for name in catalog.queries():
        assert catalog.get_sql_statement(name) or f"test_{name}" in globals()


def test_publish_chart_records(run, data_dir):
    published = run("publish_chart_records")
    entries = [
        row for row in sql_rows(data_dir, "resolved_entries") if row["reason"] is None
    ]
    fetch_times = {
        (row["poll_id"], row["position"]): row["fetched_at"] for row in entries
    }
    for row in published:
        fetched_at = fetch_times[row["poll_id"], row["position"]]
        assert row["date_time"] == f"{fetched_at:%Y-%m-%d %H:%M:%S}"
        assert (
            0
            <= row["id"] - (fetched_at - EPOCH) // datetime.timedelta(milliseconds=1)
            <= 9999
        )
    fields = (
        "poll_id",
        "chart_id",
        "title",
        "artist",
        "likes",
        "comments",
        "streams",
        "position",
    )
    assert_same_rows(select_fields(published, *fields), select_fields(entries, *fields))


def test_forward_posts_to_topic(run, data_dir):
    expected = {}
    for post in sql_rows(data_dir, "FROM collector_posts"):
        try:
            payload = json.loads(post["body"] or "")
        except ValueError:
            continue
        if isinstance(payload, dict):
            payload.pop("@version", None)
            names = ",".join(sorted(payload))
            expected[post["post_id"]] = [
                (post["chart_id"], post["received_at"], payload, names)
            ]
    assert expected == {
        post_id: [
            (m["chart_id"], m["msg_time"], json.loads(m["value"]), m["field_names"])
            for m in sent
        ]
        for post_id, sent in group_rows(
            run("forward_posts_to_topic"), "post_id"
        ).items()
    }


def test_stream_stamp_on_arrival(run, data_dir):
    def now():
        return f"{datetime.datetime.now(datetime.UTC):%Y-%m-%d %H:%M:%S}"

    start_time = now()
    archived = run("stream_stamp_on_arrival")
    end_time = now()
    for row in archived:
        assert start_time <= row.pop("stamped_at") <= end_time
    expected_sql = (
        "SELECT * EXCLUDE (value), try(decode(value)) AS value_text FROM topic_messages"
    )
    assert_same_rows(archived, sql_rows(data_dir, expected_sql))


def test_stream_frequent_artists(run, data_dir):
    counts = Counter(row["artist"] for row in sql_rows(data_dir, "good_messages"))
    total = counts.total()
    reported = group_rows(run("stream_frequent_artists"), "artist")
    assert {artist for artist, n in counts.items() if 200 * n >= total} <= set(reported)
    for artist, (row,) in reported.items():
        assert row["n_total"] == total
        assert 250 * counts[artist] >= total
        assert 1000 * abs(row["n_messages"] - counts[artist]) <= total


def test_displacement_strength(run, data_dir):
    videos = sorted({row["video_id"] for row in sql_rows(data_dir, "listed_videos")})
    video_index = {video_id: i for i, video_id in enumerate(videos)}
    weights = np.zeros((len(videos), len(videos)), int)
    for edge in sql_rows(data_dir, "displacements"):
        weights[video_index[edge["source"]], video_index[edge["target"]]] = edge[
            "weight"
        ]
    uniform = np.ones(len(videos)) / max(len(videos), 1)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), uniform
    )
    scores = uniform
    for _ in range(20):
        scores = 0.15 * uniform + 0.85 * scores @ transition_matrix
    expected = [
        {"video_id": video_id, "score": score, "n_wins": wins}
        for video_id, score, wins in zip(
            videos, scores.tolist(), weights.sum(axis=0).tolist()
        )
    ]
    assert_same_rows(run("displacement_strength"), expected, near_zero=0)


def test_approx_distinct_titles(run, data_dir):
    rows = [row for row in sql_rows(data_dir, "timed_rows") if row["chart_day"]]
    earliest = min((row["chart_day"] for row in rows), default=None)
    rows_by_period = defaultdict(list)
    for row in rows:
        day = row["chart_day"]
        week_start = day - datetime.timedelta(day.weekday())
        for period in [("day", day), ("week", week_start), ("all", earliest)]:
            rows_by_period[period].append(row)
    for estimate in run("approx_distinct_titles"):
        period_rows = rows_by_period.pop((estimate["grain"], estimate["period_start"]))
        assert estimate["n_rows"] == len(period_rows)
        for name in ("title", "artist"):
            exact = len({row[name] for row in period_rows} - {None})
            assert abs(estimate[f"n_{name}s"] - exact) <= 0.05 * exact
    assert not rows_by_period


def test_approx_streams_by_position(run, data_dir):
    valid_rows_sql = (
        "FROM chart_rows WHERE streams IS NOT NULL AND position IS NOT NULL"
    )
    rows_by_position = group_rows(sql_rows(data_dir, valid_rows_sql), "position")
    for row in run("approx_streams_by_position"):
        streams = [
            source_row["streams"]
            for source_row in rows_by_position.pop(row["position"])
        ]
        assert row["n_rows"] == len(streams)
        assert (row["min_streams"], row["max_streams"]) == (min(streams), max(streams))
        assert row["p10"] <= row["p50"] <= row["p90"]
        for percentile in (10, 50, 90):
            estimate = row[f"p{percentile}"]
            assert estimate in streams
            assert 100 * sum(n < estimate for n in streams) <= (percentile + 1) * len(
                streams
            )
            assert 100 * sum(n <= estimate for n in streams) >= (percentile - 1) * len(
                streams
            )
    assert not rows_by_position


def test_unify_title_variants(run, data_dir):
    unified = run("unify_title_variants")
    titles = sql_rows(data_dir, "title_index")
    assert_same_rows(
        select_fields(unified, "title", "n_rows"),
        select_fields(titles, "title", "n_rows"),
    )
    for canonical, variants in group_rows(unified, "canonical_title").items():
        assert canonical == min((-row["n_rows"], row["title"]) for row in variants)[1]
        expected_counts = len(variants), sum(row["n_rows"] for row in variants)
        assert {(row["n_variants"], row["n_song_rows"]) for row in variants} == {
            expected_counts
        }
    canonical_titles = defaultdict(set)
    for row in unified:
        canonical_titles[" ".join(row["title"].casefold().split())].add(
            row["canonical_title"]
        )
    assert all(len(matches) == 1 for matches in canonical_titles.values())


def test_fit_unified_title_models(run, data_dir):
    canonical = {
        row["title"]: row["canonical_title"] for row in run("unify_title_variants")
    }
    train_rows = sql_rows(data_dir, "training_rows")
    songs = group_rows(
        [row | {"title": canonical[row["title"]]} for row in train_rows], "title"
    )
    expected = []
    for title, rows in songs.items():
        x = centre_column(rows, "streams")
        y = centre_column(rows, "position")
        expected.append(
            {"title": title, "n_rows": len(rows), "slope": x @ y / (x @ x or 1)}
        )
    assert_same_rows(
        select_fields(run("fit_unified_title_models"), "title", "n_rows", "slope"),
        expected,
    )


def test_split_training_rows(run, data_dir):
    split_rows = run("split_training_rows")
    source_rows = sql_rows(data_dir, "training_rows")
    assert_same_rows(
        select_fields(split_rows, "row_seq", "title"),
        select_fields(source_rows, "row_seq", "title"),
    )
    for rows in [split_rows, *group_rows(split_rows, "title").values()]:
        n_test = sum(row["side"] == "test" for row in rows)
        assert abs(n_test - 0.2 * len(rows)) <= 2.4 * math.sqrt(len(rows))


def mean_huber_loss(residuals):
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 2, abs_residuals**2 / 2, 2 * abs_residuals - 2
    ).mean(axis=-1)


def min_huber_loss(x, y):
    """Minimise Huber loss by coarse-to-fine grid search on slope and bisection on intercept."""
    x = x / (np.ptp(x) or 1)
    best_slope, radius = 0, 100 * (np.ptp(y) + 1)
    for _ in range(11):
        slopes = best_slope + radius * np.linspace(-1, 1, 9)
        residuals = y - slopes[:, None] * x
        low = residuals.min(axis=1, keepdims=True)
        high = residuals.max(axis=1, keepdims=True)
        for _ in range(22):
            intercepts = (low + high) / 2
            too_low = (
                np.clip(residuals - intercepts, -2, 2).sum(axis=1, keepdims=True) > 0
            )
            low = np.where(too_low, intercepts, low)
            high = np.where(too_low, high, intercepts)
        losses = mean_huber_loss(residuals - intercepts)
        best_slope = slopes[losses.argmin()]
        radius = radius / 4
    return losses.min()


def test_robust_title_models(run, data_dir):
    rows_by_title = group_rows(sql_rows(data_dir, "training_rows"), "title")
    for model in run("robust_title_models"):
        rows = rows_by_title.pop(model["title"])
        x = column(rows, "streams")
        y = column(rows, "position")
        loss = mean_huber_loss(y - model["intercept"] - model["slope"] * x)
        assert model["n_rows"] == len(rows)
        assert model["mean_loss"] == pytest.approx(loss, rel=1e-5, abs=1e-6)
        assert loss <= 1.005 * min_huber_loss(centre_column(rows, "streams"), y) + 1e-6
        assert np.ptp(x) or model["slope"] == 0
    assert not rows_by_title


def test_engagement_title_models(run, data_dir):
    feature_cols = ["streams", "likes", "comments"]
    train_rows = sql_rows(data_dir, "training_rows")
    complete_rows = [
        row for row in train_rows if None not in (row["likes"], row["comments"])
    ]
    expected = []
    for title, rows in group_rows(complete_rows, "title").items():
        x = np.column_stack([centre_column(rows, name) for name in feature_cols])
        x = x / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
        y = centre_column(rows, "position")
        weights = np.linalg.solve(x.T @ x / len(y) + 0.1 * np.eye(3), x.T @ y / len(y))
        expected.append(
            {
                "title": title,
                "n_rows": len(y),
                "intercept": column(rows, "position").mean(),
            }
            | {f"{name}_weight": weight for name, weight in zip(feature_cols, weights)}
            | {"rmse": np.sqrt(np.mean((y - x @ weights) ** 2))}
        )
    assert_same_rows(run("engagement_title_models"), expected)


def test_pooled_position_model(run, data_dir):
    train_rows, test_rows, chart_means = [], [], {}
    valid_rows = [
        row
        for row in sql_rows(data_dir, "training_rows")
        if 1 <= row["position"] <= 100
    ]
    for chart_id, rows in group_rows(valid_rows, "chart_id").items():
        rows.sort(key=lambda row: row["row_seq"])
        n_train = len(rows) - len(rows) // 5
        train_rows += rows[:n_train]
        test_rows += rows[n_train:]
        chart_means[chart_id] = column(rows[:n_train], "position").mean()
    train_titles = {row["title"] for row in train_rows}
    expected = [
        row | {"is_new_title": row["title"] not in train_titles} for row in test_rows
    ]
    predicted = run("pooled_position_model")
    fields = "row_seq", "chart_id", "title", "position", "is_new_title"
    assert_same_rows(
        select_fields(predicted, *fields), select_fields(expected, *fields)
    )
    assert all(1 <= row["prediction"] <= 100 for row in predicted)
    if len(predicted) >= 1000:
        error = sum(abs(row["prediction"] - row["position"]) for row in predicted)
        baseline_error = sum(
            abs(chart_means[row["chart_id"]] - row["position"]) for row in predicted
        )
        assert error < baseline_error


def held_out_examples(data_dir):
    """Return the listed videos whose next poll falls in the last 20% of the polling period."""
    times = [
        row["polled_at"] for row in sql_rows(data_dir, "FROM playlist_responses")
    ] or [EPOCH]
    earliest = min(times)
    span = max(times) - min(times)
    rows = sql_rows(data_dir, "listed_videos")
    poll_times = {(row["chart_id"], row["poll_no"]): row["polled_at"] for row in rows}
    positions = {
        (row["chart_id"], row["poll_no"], row["video_id"]): row["position"]
        for row in rows
    }
    examples = []
    for row in rows:
        next_poll_key = row["chart_id"], row["poll_no"] + 1
        if (
            next_poll_key in poll_times
            and 5 * (poll_times[next_poll_key] - earliest) >= 4 * span
        ):
            next_position = positions.get((*next_poll_key, row["video_id"]))
            examples.append(
                row | {"next_position": next_position, "exited": next_position is None}
            )
    return examples


def test_forecast_next_position(run, data_dir):
    forecast = run("forecast_next_position")
    expected = [row for row in held_out_examples(data_dir) if not row["exited"]]
    fields = "chart_id", "poll_id", "video_id", "position", "next_position"
    assert_same_rows(select_fields(forecast, *fields), select_fields(expected, *fields))
    assert all(1 <= row["prediction"] <= 100 for row in forecast)
    if len(forecast) >= 500:
        labels = column(forecast, "next_position")
        error = np.linalg.norm(column(forecast, "prediction") - labels)
        assert error < np.linalg.norm(column(forecast, "position") - labels)


def test_predict_chart_exit(run, data_dir):
    predicted = run("predict_chart_exit")
    fields = "chart_id", "poll_id", "video_id", "position", "exited"
    assert_same_rows(
        select_fields(predicted, *fields),
        select_fields(held_out_examples(data_dir), *fields),
    )
    assert all(0 <= row["exit_probability"] <= 1 for row in predicted)
    exited = column(predicted, "exited") == 1
    n_exits, n_stays = exited.sum(), (~exited).sum()
    if min(n_exits, n_stays) >= 70:
        ranks = pd.Series(column(predicted, "exit_probability")).rank()
        roc_auc = (ranks[exited].sum() - n_exits * (n_exits + 1) / 2) / (
            n_exits * n_stays
        )
        assert roc_auc >= 0.75


def test_trajectory_clusters(run, data_dir):
    expected = []
    for title, rows in group_rows(sql_rows(data_dir, "charted_rows"), "title").items():
        if len(rows) >= 8:
            rows.sort(key=lambda row: (row["seen_at"], row["row_seq"]))
            positions, bins = centre_column(rows, "position"), 8 * np.arange(
                len(rows)
            ) // len(rows)
            shape = [positions[bins == n].mean() for n in range(8)]
            expected.append({"title": title, "shape": shape})
    clustered = run("trajectory_clusters")
    assert_same_rows(select_fields(clustered, "title", "shape"), expected)
    clusters = group_rows(clustered, "cluster_no")
    assert set(clusters) == set(
        range(min(5, len({tuple(row["shape"]) for row in clustered})))
    )
    centroids = [
        column(clusters[label], "shape").mean(axis=0) for label in sorted(clusters)
    ]
    distances = [
        [math.dist(row["shape"], centroid) for centroid in centroids]
        for row in clustered
    ]
    n_nearest = sum(
        d[row["cluster_no"]] <= min(d) + 1e-9 for row, d in zip(clustered, distances)
    )
    assert n_nearest >= 0.98 * len(clustered)
