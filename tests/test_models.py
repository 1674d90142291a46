"""Tests for model parity with MLlib and NumPy, invariance and data leakage."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from chartlab import schemas
from chartlab.analytics.identity import map_title_variants
from chartlab.models import features, lines, multivariate, next_poll, pooled
from chartlab.models.robust import fit_robust_lines
from tests.support import chart_row, collect_dicts, create_df, make_poll, values
from tests.test_open_queries import mean_huber_loss, min_huber_loss


def create_points_df(spark, points_by_title):
    """Create a DataFrame of chart rows from each title's (streams, position) points."""
    points = [
        (title, *point) for title, pairs in points_by_title.items() for point in pairs
    ]
    rows = [
        chart_row(n, title, n, y, streams=x) for n, (title, x, y) in enumerate(points)
    ]
    return create_df(spark, rows, schemas.CHART_ROWS)


def test_per_title_regression_matches_mllib(spark):
    rng = random.Random(1)
    df = create_points_df(
        spark,
        {
            "general": [(1000 * n, 50 - n + rng.randrange(9)) for n in range(30)],
            "constant position": [(n, 5) for n in range(4)],
            "constant streams": [(3, n) for n in range(4)],
            "one row": [(9, 4)],
        },
    ).coalesce(1)
    indexed_df = (
        StringIndexer(inputCol="title", outputCol="title_indexed").fit(df).transform(df)
    )
    assembler = VectorAssembler(
        inputCols=["title_indexed", "streams"], outputCol="features"
    )
    features_df = assembler.transform(indexed_df)
    assert values(features.assemble_features(df), "row_seq", "features") == [
        (seq, vector.toArray().tolist())
        for seq, vector in values(features_df, "row_seq", "features")
    ]
    for model in lines.fit_lines(df).collect():
        title_df = features_df.where(F.col("title") == model.title)
        mllib_model = LinearRegression(labelCol="position").fit(title_df)
        assert model.slope == pytest.approx(mllib_model.coefficients[1])
        assert model.intercept == pytest.approx(mllib_model.intercept)
        r2 = mllib_model.summary.r2
        assert model.r2 == (pytest.approx(r2, abs=1e-9) if math.isfinite(r2) else None)


def test_slope_and_fit_are_invariant_to_large_stream_count_offsets(spark):
    points = [(0, 9), (1, 7), (3, 8), (7, 2)]
    offsets = [0, 3 * 10**9, 10**17]
    df = create_points_df(
        spark, {str(offset): [(x + offset, y) for x, y in points] for offset in offsets}
    )
    models_df = lines.fit_lines(df)
    assert len(set(values(models_df, "slope", "r2"))) == 1
    assert len(
        set(values(lines.score(df, models_df), "position", "prediction"))
    ) == len(points)


def test_prediction_is_null_for_title_without_model(spark):
    df = create_points_df(spark, {"known": [(1, 3)], "Known": [(1, 4)]})
    scored_df = lines.score(df, lines.fit_lines(df.where("title = 'known'")))
    assert values(scored_df, "title", "prediction") == [("Known", None), ("known", 3)]


def test_train_test_split_depends_on_seed_not_partitioning(spark):
    df = spark.range(500).toDF("row_seq")

    def get_splits(input_df, **options):
        return values(features.split_rows(input_df, **options), "row_seq", "side")

    assert get_splits(df) == get_splits(df.repartition(7)) != get_splits(df, seed=1)
    assert {split for _, split in get_splits(df, train_weight=1, test_weight=0)} == {
        "train"
    }
    with pytest.raises(ValueError):
        features.split_rows(df, 0, 0)


def test_title_index_coefficient_is_zero_when_features_are_collinear(spark):
    df = create_points_df(spark, {"first": [(10, 1), (10, 3)], "second": [(30, 6)]})
    (model,) = collect_dicts(multivariate.fit_global_model(df))
    assert (model["title_coef"], model["streams_coef"]) == (0, pytest.approx(0.2))
    assert multivariate.fit_global_model(df.where("false")).isEmpty()


def test_robust_regression_fits_title_split_into_chunks(spark):
    rng = random.Random(1)
    points = [
        (n, 100 if n % 11 == 0 else 60 - n // 10 + rng.randrange(4)) for n in range(400)
    ]
    constant_x_points = [(5, n) for n in range(70)]
    df = create_points_df(
        spark, {"large": points, "flat": constant_x_points, "small": [(1, 2)]}
    )
    models = {
        row["title"]: row for row in collect_dicts(fit_robust_lines(df, piece_rows=50))
    }
    x, y = np.array(points, float).T
    loss = mean_huber_loss(
        y - models["large"]["intercept"] - models["large"]["slope"] * x
    )
    assert models["large"]["mean_loss"] == pytest.approx(loss)
    assert loss <= 1.005 * min_huber_loss(x - x.mean(), y)
    assert models["flat"]["slope"] == 0
    assert [models[title]["n_rows"] for title in ("large", "flat", "small")] == [
        400,
        70,
        1,
    ]


def test_pooled_model_has_no_target_leakage(spark):
    rng = random.Random(1)
    rows = [
        chart_row(n, f"T{n % 7 + n // 90}", n, 1 + n % 7 + rng.randrange(3))
        for n in range(100)
    ]
    original_df = create_df(spark, rows, schemas.CHART_ROWS)
    altered_df = original_df.withColumn(
        "position", F.expr("if(row_seq >= 80, 99, position)")
    )
    predictions, altered_predictions = (
        dict(values(pooled.predict_latest_rows(df), "row_seq", "prediction"))
        for df in (original_df, altered_df)
    )
    assert list(predictions) == list(range(80, 100))
    assert altered_predictions == pytest.approx(predictions)


def test_forecast_has_no_leakage_from_next_poll(spark):
    rng = random.Random(1)
    earlier_polls = [make_poll(n, 3300 * n, *rng.sample("ABCDE", 5)) for n in range(12)]

    def forecast(last_titles):
        playlists, video_responses = zip(
            *earlier_polls, make_poll(12, 3300 * 12, *last_titles)
        )
        playlists_df = create_df(spark, playlists, schemas.PLAYLIST_RESPONSES)
        videos_df = create_df(spark, sum(video_responses, []), schemas.VIDEO_RESPONSES)
        rows = next_poll.forecast_positions(playlists_df, videos_df).collect()
        return {(row.poll_id, row.video_id): row.prediction for row in rows}

    predictions = forecast("ABCDE")
    assert (11, "A") in predictions
    assert forecast("EDCBA") == pytest.approx(predictions)


def test_canonicalizes_title_variants_without_merging_distinct_recordings(spark):
    songs = [
        [
            "Zoë - Night- Day",
            "ZOË  - night- day ",
            "Zoë – Night, Day (Official Video)",
            "Zoë - \U0001f3b5 Night- Day [HD]",
            "Bob & Zoë - Night- Day",
        ],
        ["Zoë - Night- Day (Live)"],
        ["Bob - Night- Day 2"],
        ["\U0001f3b5"],
        [""],
        ["Ed - +", "ED - + (Official Audio)"],
        ["Ed - ="],
        ["Ed - ÷"],
        ["Ann Lee - Rose"],
        ["Ann - Lee Rose"],
        [
            "Renée - Don't Go",
            "Renee - Dont Go",
            "RENE\u0301E - Don’t Go!",
            "Renée: Don't Go",
        ],
        [
            "Di - Run",
            "Di - Run (feat. Cy)",
            "Di - Run - Official Video",
            "Di - Run ft. Cy [HD]",
        ],
        ["Di - Run (Remix)", "Di - Run feat. Cy (Remix)", "Di feat. Cy - Run - Remix"],
        ["Di - Video"],
        ["Di - Audio"],
        ["Di - No Mean Feat Today"],
        ["Di - No Mean"],
        ["花 - かき"],
        ["花 - がき"],
    ]
    points = {
        title: [(1, 1)] * (1 + (title == song[0])) for song in songs for title in song
    }
    mapping = values(
        map_title_variants(create_points_df(spark, points)), "title", "canonical_title"
    )
    assert dict(mapping) == {title: song[0] for song in songs for title in song}
    predicted = {
        (a, b)
        for a, canonical_a in mapping
        for b, canonical_b in mapping
        if canonical_a == canonical_b and a < b
    }
    expected = {(a, b) for song in songs for a in song for b in song if a < b}
    precision, recall = (
        len(predicted & expected) / len(pairs) for pairs in (predicted, expected)
    )
    assert precision == recall == 1
