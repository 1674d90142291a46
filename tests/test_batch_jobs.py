"""Tests for batch job output, idempotency and crash recovery. All input is synthetic."""

import datetime
import json
from collections import defaultdict
from pathlib import Path

import pytest

from chartlab import schemas
from chartlab.functions.csv_text import join_fields
from chartlab.plans import loading
from chartlab.plans.producer import Producer
from chartlab.plans.pruning import Pruner
from chartlab.plans.training import FitReporter, Trainer, WeeklyIndex
from chartlab.records.csv_lines import parse_lines
from chartlab.sinks.files import overwrite_chart_csv, overwrite_record_report
from chartlab.sources.csv_files import read_csv_lines
from chartlab.sources.tables import load
from tests.support import (
    chart_row,
    create_df,
    message,
    make_poll,
    stopped_before,
    values,
)

HEADER = "Id,DateTime,Title,Artist,Likes,Comments,Streams,Position"
WEEK = 7 * 86_400


def create_response_dfs(spark, *polls):
    playlists_df = create_df(
        spark, [playlist for playlist, _ in polls], schemas.PLAYLIST_RESPONSES
    )
    video_responses = [response for _, responses in polls for response in responses]
    return playlists_df, create_df(spark, video_responses, schemas.VIDEO_RESPONSES)


def read_text_lines(directory):
    files = Path(directory).glob("version=1/*.txt")
    return sorted(
        line for file in files for line in file.read_text("utf-8").splitlines()
    )


@pytest.fixture
def csv_lines(spark):
    lines = [HEADER, "1,t1,A,Ann,5,1,10,3", "2,t2,A,Ann,6,1,30,1", "3,t3,B,Bob,,1,7,4"]
    lines += [
        "too,short",
        "5,t5,,Ann,1,1,1,1",
        "6,t6,B,Bob,1,1,n/a,1",
        "7,t7,B,Bob,1,1,1,",
    ]
    return create_df(
        spark, [(n, 1, n, line) for n, line in enumerate(lines, 1)], schemas.CSV_LINES
    )


def test_producer_publishes_each_poll_once_in_order(spark, output):
    first = make_poll(9, 0, "A - 1", "B - 2")
    second = make_poll(5, 60, "C - 3")
    third = make_poll(1, 120, "D - 4")
    Producer(spark, output).publish(*create_response_dfs(spark, second, first, first))
    producer = Producer(spark, output)
    producer.publish(*create_response_dfs(spark, second, third))
    payloads = [
        json.loads(value)
        for _, value in values(producer.topic.read(), "msg_offset", "value")
    ]
    assert [payload["title"] for payload in payloads] == [
        "A - 1",
        "B - 2",
        "C - 3",
        "D - 4",
    ]
    assert 0 <= payloads[1].pop("id") - 1_710_036_001_000 <= 9999
    assert payloads[1] == {
        "dateTime": "2024-03-10 02:00:01",
        "title": "B - 2",
        "artist": "B",
        "likes": "3",
        "comments": "2",
        "streams": "1",
        "position": 2,
    }


@pytest.mark.parametrize(
    "sink, write", [("topic", "publish"), ("quarantine", "append")]
)
def test_producer_completes_interrupted_batch_on_restart(spark, output, sink, write):
    playlist, video_responses = make_poll(1, 0, "A", "unanswered", "C")
    response_dfs = create_response_dfs(spark, (playlist, video_responses[::2]))
    producer = Producer(spark, output)
    with stopped_before(getattr(producer, sink), write):
        producer.publish(*response_dfs)
    producer = Producer(spark, output)
    producer.publish(*response_dfs)
    assert producer.topic.read().count() == 2
    assert values(producer.quarantine.read(), "position", "reason") == [
        (2, "no_response")
    ]


def test_training_stores_models_documents_and_rejected_lines(spark, output, csv_lines):
    trainer = Trainer(spark, output)
    assert [trainer.train_on_csv(csv_lines) for _ in range(2)] == [1, 2]
    assert values(trainer.models.read(), "title", "slope", "intercept", "r2") == [
        ("A", -0.1, 4, 1),
        ("B", 0, 4, None),
    ]
    documents = [("A", 3, 3, "Ann", 5, 10, "t1"), ("B", 4, 4, "Bob", None, 7, "t3")]
    index_df = trainer.index.read()
    assert values(index_df, *index_df.columns) == [
        (run, *doc) for run in (1, 2) for doc in documents
    ]
    assert values(trainer.quarantine.read(), "line_no", "reason") == [
        (5, "wrong_shape"),
        (6, "no_title"),
        (7, "no_streams"),
        (8, "no_position"),
    ]


def test_training_on_header_only_csv_writes_no_rows(spark, output, csv_lines):
    trainer = Trainer(spark, output)
    trainer.train_on_csv(csv_lines.where("line_no = 1"))
    for table in (trainer.models, trainer.index, trainer.quarantine):
        assert table.read().isEmpty()


def test_fit_report_scores_rows_and_writes_one_line_per_title(spark, output, csv_lines):
    reporter = FitReporter(spark, output)
    reporter.run(csv_lines)
    assert values(reporter.scored_rows.read(), "line_id", "features", "prediction") == [
        (2, [1, 10], 3),
        (3, [1, 30], 1),
        (4, [0, 7], 4),
    ]
    assert read_text_lines(f"{output}/report") == [
        "A - R-squared: 1.0",
        "B - R-squared: NaN",
    ]


def test_weekly_retraining_resumes_without_reprocessing_weeks(spark, output):
    weeks = [("A", 0), ("B", 0), ("A", 1), ("A", 2)]
    rows = [
        chart_row(n, title, week * WEEK, n + 1) for n, (title, week) in enumerate(weeks)
    ]
    chart_df = create_df(spark, rows, schemas.CHART_ROWS)

    def run_catch_up(before=None):
        index = WeeklyIndex(spark, output)
        index.catch_up(chart_df, before)
        return values(index.read(), "title", "n_versions", "position")

    assert run_catch_up(before=datetime.date(2024, 3, 11)) == [("A", 1, 1), ("B", 1, 2)]
    assert run_catch_up() == run_catch_up() == [("A", 3, 4), ("B", 1, 2)]


def test_pruning_is_idempotent(spark, awkward_dir, output):
    df = load(spark, awkward_dir, "chart_rows")
    pruner = Pruner(spark, output)
    pruner.keep_history(df)
    first_run_rows = values(pruner.table.read(), *df.columns)
    invalid_df = df.where("title IS NULL OR position IS NULL")
    assert values(pruner.quarantine.read(), *df.columns) == values(
        invalid_df, *df.columns
    )
    pruner.keep_history(pruner.table.read())
    assert values(pruner.table.read(), *df.columns) == first_run_rows


def test_tenure_pruning_quarantines_invalid_timestamps(spark, output):
    rows = [chart_row(1, "A", 0), chart_row(2, "A", "soon"), chart_row(3, None, "soon")]
    pruner = Pruner(spark, output)
    pruner.keep_tenure(create_df(spark, rows, schemas.CHART_ROWS))
    assert values(pruner.table.read(), "row_seq") == [1]
    rejected_rows = values(pruner.quarantine.read(), "row_seq", "reason")
    assert rejected_rows == [(2, "bad_time"), (3, "no_title")]


def test_import_quarantines_lines_unchanged(output, csv_lines):
    table_df, quarantine_df = loading.import_csv(
        csv_lines.selectExpr("*", "1L AS chart_id"), output
    )
    assert values(table_df, "id") == [1, 2, 3, 5, 6, 7]
    assert values(quarantine_df, "line") == ["too,short"]


def test_export_writes_header_and_ordered_records_per_chart(spark, data_dir, output):
    chart_df = load(spark, data_dir, "chart_rows")
    overwrite_chart_csv(chart_df, output)
    expected = defaultdict(list)
    actual = defaultdict(list)
    lines_df = chart_df.withColumn("line", join_fields(schemas.RECORD_TYPES))
    for chart_id, _, line in values(lines_df, "chart_id", "row_seq", "line"):
        expected[f"chart_id={chart_id}"].append(f"{line}\n")
    for file in sorted(Path(output).glob("version=1/*/*.csv")):
        header, _, body = file.read_bytes().decode("utf-8").partition("\n")
        assert header == HEADER
        actual[file.parent.name].append(body)
    assert actual.keys() == expected.keys()
    assert all("".join(actual[chart]) == "".join(expected[chart]) for chart in expected)


def test_export_overwrites_previous_export(spark, output):
    for row in (chart_row(1, "old", 0), chart_row(2, "new", 0, chart_id=2)):
        overwrite_chart_csv(create_df(spark, [row], schemas.CHART_ROWS), output)
    assert values(parse_lines(read_csv_lines(spark, output)), "chart_id", "title") == [
        (2, "new")
    ]


def test_record_report_is_written_as_text(spark, output):
    chart_df = create_df(
        spark, [chart_row(1, "Zoë", 0, likes=None)], schemas.CHART_ROWS
    )
    overwrite_record_report(chart_df, output)
    line = "Zoë - Likes: None - Comments: 1 - Number of streams: 101 - Position: 1"
    assert read_text_lines(output) == [line]


def test_backfill_inserts_only_new_messages(spark, output):
    for offsets in ([0, 2], [0, 2], [0, 1, 2, 3]):
        table_df = loading.backfill(
            create_df(spark, map(message, offsets), schemas.MESSAGES), output
        )
        assert values(table_df, "msg_offset") == offsets


def test_merge_upserts_messages_idempotently(spark, output):
    rows = [
        chart_row(1, "old", 0),
        chart_row(2, "old", 0, id=1),
        chart_row(3, "other", 0),
    ]
    messages = [
        message(0, id=1, title="first"),
        message(1, id=1, title="last"),
        message(2, id=9),
    ]
    target_df = create_df(spark, rows, schemas.CHART_ROWS)
    topic_df = create_df(spark, messages, schemas.MESSAGES)
    merged_df = loading.merge_messages(target_df, topic_df, output)
    assert values(merged_df, "row_seq", "outcome", "title") == [
        (1, "updated", "last"),
        (2, "updated", "last"),
        (3, "kept", "other"),
        (6, "inserted", "Ann - Song"),
    ]
    rerun_df = loading.merge_messages(
        merged_df.select(*target_df.columns), topic_df, output
    )
    assert values(rerun_df, *target_df.columns) == values(merged_df, *target_df.columns)


def test_quarantine_preserves_original_bytes(spark, output):
    topic_df = create_df(
        spark, [message(0), (*message(1)[:3], b"\xff\x00")], schemas.MESSAGES
    )
    quarantine_df = loading.quarantine_bad_messages(topic_df, output)
    assert values(quarantine_df, "value", "reason") == [(b"\xff\x00", "not_object")]


def test_sink_documents_have_exactly_the_declared_fields(spark, output):
    loading.index_documents(
        create_df(spark, [message(0, extra=1)], schemas.MESSAGES), output
    )
    expected = [
        "id",
        "datetime",
        "title",
        "artist",
        "likes",
        "comments",
        "streams",
        "position",
    ]
    assert spark.read.parquet(f"{output}/batch=0").columns == expected
