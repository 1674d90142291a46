"""End-to-end tests that chain CLI commands as a user would."""

import json
import re
from pathlib import Path

import pytest

from chartlab import catalog, cli, schemas
from chartlab.sources.tables import read_files
from tests.support import chart_row, append_parquet, message, make_poll, record, values

RESPONSE_ARGS = (
    "--playlists DATA/playlist_responses.parquet --videos DATA/video_responses.parquet"
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands @ to `tmp_path`."""
    monkeypatch.setattr(cli, "job_session", lambda name: spark)
    return lambda line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads sorted values from a table in `tmp_path`, given a DDL schema."""

    def read_values(path, schema):
        df = read_files(spark, str(tmp_path / path), schema)
        return values(df, *df.columns)

    return read_values


def test_pipeline_from_saved_responses_to_predictions(run, stored, tmp_path):
    for playlist, video_responses in [
        make_poll(1, 0, "A, a", "B"),
        make_poll(2, 60, "A, a", "C"),
    ]:
        append_parquet(tmp_path / "playlists", [playlist], schemas.PLAYLIST_RESPONSES)
        append_parquet(tmp_path / "videos", video_responses, schemas.VIDEO_RESPONSES)
    run(
        "publish --playlists @playlists --videos @videos --output @producer --topic @topic"
    )
    run("ingest --topic @topic --output @ingest --raw-index @raw --once")
    run("read-ingested --job-output @ingest --output @table")
    run("export-csv --table @table --output @csv")
    run("train --csv @csv --output @training --index @index")
    run("score --topic @topic --models @training/models --output @scoring --once")

    assert stored("raw", "title string") == ["A, a", "A, a", "B", "C"]
    assert stored("index", "title string, prediction double") == [("A- a", 1), ("C", 2)]
    assert stored("scoring/predictions", "prediction double") == [None, 1, 1, 2]


def test_batch_commands_read_upstream_output_tables(run, stored, tmp_path, capsys):
    append_parquet(
        tmp_path / "table",
        [chart_row(1, "A", 0), chart_row(2, "B", 0, 2)],
        schemas.CHART_ROWS,
    )
    append_parquet(tmp_path / "topic", [message(0, 9, title="C")], schemas.MESSAGES)
    run("merge --table @table --topic @topic --output @merged")
    run("merge --table @merged --topic @topic --output @merged")
    run("prune --table @merged --output @pruned")
    run("train-on-table --table @pruned/table --output @training")
    run("superseded --table @merged")

    assert stored("training/predictions", "title string") == ["B", "C"]
    assert capsys.readouterr().out.split() == [f"{tmp_path}/merged/version=1"]


def test_application_starts_from_csv_files_and_single_topic_file(run, stored, tmp_path):
    rows = [chart_row(1, "A", 0), chart_row(2, "B", 0, chart_id=10**10)]
    append_parquet(tmp_path / "table", rows, schemas.CHART_ROWS)
    append_parquet(tmp_path / "topic", [message(0, -60, title="C")], schemas.MESSAGES)
    run("export-csv --table @table --output @csv")
    run("import-csv --csv @csv --output @imported")
    run(
        "start --table @imported/table --topic @topic/0.parquet --output @home --own-clock --once"
    )
    run("read-ingested --job-output @home/ingest --output @pruned")
    assert stored("pruned", "chart_id bigint, title string") == [
        (1, "C"),
        (10**10, "B"),
    ]


def test_training_on_csv_export_matches_training_on_table(run, stored, tmp_path):
    # The last title is crafted to look like a separate CSV record.
    titles = ["a\rb", "a\r\nb", '"\n"', 'c, "d"', "e\n", "x\n9,t,Ghost,g,1,1,500,3\ny"]
    rows = [chart_row(seq, title, 0, seq) for seq, title in enumerate(titles * 2)]
    append_parquet(tmp_path / "table", rows, schemas.CHART_ROWS)
    run("export-csv --table @table --output @csv")
    run("train --csv @csv --output @from_csv")
    run("train-on-table --table @table --output @from_table")
    schema = "title string, position int, prediction double"
    assert stored("from_csv/predictions", schema) == stored(
        "from_table/predictions", schema
    )
    assert stored("from_csv/models", "title string") == sorted(titles)


def test_application_updates_csv_files_for_next_run(run, stored, tmp_path):
    append_parquet(
        tmp_path / "table",
        [chart_row(1, "A", 0), chart_row(2, "B", 0, 2)],
        schemas.CHART_ROWS,
    )
    append_parquet(tmp_path / "topic", [message(0, 9, title="C,\nc")], schemas.MESSAGES)
    run("export-csv --table @table --output @csv")
    run("start --csv @csv --topic @topic --output @home --once")
    run("start --csv @csv --topic @quiet --output @elsewhere --once")
    assert stored("home/training/predictions", "title string") == ["A", "B"]
    assert stored("elsewhere/training/predictions", "title string") == ["B", "C-\nc"]


def test_jsonl_records_are_indexed_intact_exactly_once(run, stored, tmp_path):
    payloads = [record(title=title, extra={"kept": [1]}) for title in "ABA"]
    files = {
        "1.jsonl": [payloads[0] | {"@version": "1"}, [], payloads[1]],
        "2.jsonl": payloads[2:],
    }
    (tmp_path / "lines/chart_id=7").mkdir(parents=True)
    for name, lines in files.items():
        (tmp_path / "lines/chart_id=7" / name).write_text(
            "\n".join(map(json.dumps, lines))
        )
        run("collect-lines --lines @lines --topic @topic --output @collector --once")
    run(
        "ingest --topic @topic --output @ingest --raw-index @raw --batch-size 1k --once"
    )
    indexed = stored("raw", "msg_offset bigint, chart_id bigint, document string")
    assert [(chart_id, json.loads(doc)) for _, chart_id, doc in indexed] == [
        (7, payload) for payload in payloads
    ]
    assert stored("collector/quarantine", "body string, reason string") == [
        ("[]", "not_object")
    ]


def test_repaired_messages_can_be_replayed(run, stored, tmp_path):
    messages = [
        message(0, likes=None),
        message(1, likes="8"),
        message(2, likes="?", streams="5"),
    ]
    append_parquet(tmp_path / "topic", messages, schemas.MESSAGES)
    run("repair --topic @topic --output @repaired")
    run("backfill --topic @repaired --output @rows")
    assert stored("rows", "msg_offset bigint, likes bigint, streams bigint") == [
        (2, 8, 5)
    ]


def test_read_followed_exports_streaming_job_output(run, stored, tmp_path):
    append_parquet(tmp_path / "topic", [message(0), message(1)], schemas.MESSAGES)
    run("follow --job hourly-activity --source @topic --output @hours --once")
    run("read-followed --job hourly-activity --job-output @hours --output @copy")
    assert stored("copy", "n_messages bigint") == [2]


@pytest.mark.parametrize(
    "line, written",
    [
        (f"publish-on-schedule {RESPONSE_ARGS} --output @out --once", "out/messages"),
        (f"match-responses {RESPONSE_ARGS} --output @out --once", "out/table"),
        (f"chain {RESPONSE_ARGS} --output @out", "out/training/predictions"),
        (
            "collect --posts DATA/collector_posts.parquet --output @out --once",
            "out/messages",
        ),
        (
            "retrain-weekly --table DATA/chart_rows.parquet --output @out --before 2024-03-04",
            "out",
        ),
        ("report-records --table DATA/chart_rows.parquet --output @out", "out"),
        ("quarantine --topic DATA/topic_messages.parquet --output @out", "out"),
        (
            "index-documents --topic DATA/topic_messages.parquet --index connector:json:@out",
            "out",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_output(run, awkward_dir, tmp_path, line, written):
    run(line.replace("DATA", awkward_dir))
    assert any(file.stat().st_size for file in (tmp_path / written).rglob("part-*"))


def test_report_fit_accepts_single_csv_file(run, stored, tmp_path):
    (tmp_path / "chart.csv").write_text("header\n1,t,A,A,1,1,10,3\n2,t,A,A,1,1,20,1\n")
    run("report-fit --csv @chart.csv --output @out")
    assert stored("out/models", "title string, slope double") == [("A", -0.2)]


def test_query_prints_results_and_rejects_unknown_names(run, samples, capsys):
    run(f"query --name playlist_entries --data {samples}/sf0.001")
    assert "list_size" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="there is no query"):
        run("query --name unknown --data @")


def test_list_prints_every_query_with_description(run, capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(catalog.queries())
    assert "None" not in descriptions.values()


def test_every_query_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == sorted(
        catalog.queries()
    )
