"""Tests for reading files, topics and replays as DataFrames. Malformed input is synthetic."""

import datetime
import json
from collections import defaultdict
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest

from chartlab import schemas
from chartlab.checkpoints import (
    checkpoint,
    scratch_tables,
    get_checkpoint_dir,
    stored,
    new_work_dir,
)
from chartlab.session import settings
from chartlab.sources import topics
from chartlab.sources.csv_files import read_csv_lines
from chartlab.sources.replay import replay
from chartlab.sources.tables import BYTES_PER_BATCH, read_files
from chartlab.streaming.runner import for_each_batch
from tests.support import START, collect_dicts, entry, create_df, message, values


def test_intermediate_results_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_work_dir(spark, "job").startswith(checkpoint_dir)


def test_context_exit_deletes_scratch_tables_and_keeps_stored_tables(spark):
    with scratch_tables(spark, "test") as materialize:
        scratch_df = materialize(spark.range(3))
        files = [Path(urlsplit(file).path) for file in scratch_df.inputFiles()]
        stored_df = stored(scratch_df, "test")
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert values(stored_df, "id") == [0, 1, 2]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = [
        [f"a{n}" if n % 7 else "" for n in range(300)],
        ["only"],
        ["b1", 'b2,"open', "b3"],
    ]
    for file_index, lines in enumerate(files):
        (tmp_path / f"{file_index}.csv").write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        rows = collect_dicts(read_csv_lines(spark, str(tmp_path)).orderBy("line_id"))
    assert [row["line_id"] for row in rows] == list(range(304))
    lines_by_file = defaultdict(list)
    for row in rows:
        lines_by_file[row["file_id"]].append((row["line_no"], row["line"]))
    assert list(lines_by_file.values()) == [
        list(enumerate(lines, 1)) for lines in files
    ]


def test_json_responses_are_read_with_nested_schema(spark, tmp_path):
    response = dict(
        poll_id=1, chart_id=2, polled_at=START.isoformat(), items=[entry("a")], etag="x"
    )
    (tmp_path / "good.json").write_text(json.dumps(response))
    (row,) = collect_dicts(
        read_files(spark, str(tmp_path), schemas.PLAYLIST_RESPONSES, "json")
    )
    assert row == dict(poll_id=1, chart_id=2, polled_at=START, items=[entry("a")])

    (tmp_path / "cut off.json").write_text('{"poll_id": 2')
    with pytest.raises(Exception, match="cut"):
        read_files(spark, str(tmp_path), schemas.PLAYLIST_RESPONSES, "json").collect()


def test_kafka_uri_is_parsed_into_servers_topic_and_options(spark):
    topic = topics.open_topic(
        spark, "kafka://a:9092,b:9092/charts?startingOffsets=latest"
    )
    assert topic.name == "charts"
    assert topic.options == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "startingOffsets": "latest",
    }


def test_kafka_offsets_map_to_unique_ordered_message_offsets(spark):
    sent_at = START.replace(tzinfo=datetime.UTC)
    kafka_df = create_df(
        spark,
        [
            (b"7", b"first", 1, 0, sent_at),
            (None, b"other", 0, 0, sent_at),
            (b"7", b"second", 1, 1, sent_at),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    ).selectExpr(
        "*", "CAST(NULL AS array<struct<key: string, value: binary>>) AS headers"
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        rows = collect_dicts(topics.from_kafka(kafka_df).orderBy("msg_offset"))
    assert len({row.pop("msg_offset") for row in rows}) == 3
    assert [tuple(row.values()) for row in rows] == [
        (0, START, b"other"),
        (7, START, b"first"),
        (7, START, b"second"),
    ]


def test_kafka_records_are_keyed_by_chart_and_ordered(spark):
    unordered_df = create_df(
        spark, [message(n, id=n) for n in (3, 0, 2, 1)], schemas.MESSAGES
    )
    records = [
        (key, json.loads(value)["id"])
        for key, value, _ in topics.to_kafka(unordered_df).collect()
    ]
    assert records == [("1", n) for n in range(4)]


def test_hot_chart_spans_partitions_and_preserves_offsets_and_timestamps(
    spark, as_if_huge
):
    messages_df = create_df(
        spark, [message(n, n / 7) for n in range(200)], schemas.MESSAGES
    )
    kafka_df = topics.to_kafka(messages_df).selectExpr(
        "*", "spark_partition_id() AS partition", "0L AS offset", "now() AS timestamp"
    )
    assert max(values(kafka_df.groupBy("partition").count(), "count")) < 120
    assert values(topics.from_kafka(kafka_df), *messages_df.columns) == values(
        messages_df, *messages_df.columns
    )


def test_topic_preserves_offset_order_across_micro_batches(spark, output, as_if_huge):
    topic = topics.open_topic(spark, f"{output}/topic")
    batches = []
    for batch_id in range(2):
        messages_df = create_df(
            spark, [message(40 * batch_id + n) for n in range(40)], schemas.MESSAGES
        )
        topic.publish(
            messages_df.repartition(3).selectExpr("*", "0L AS source_id"), batch_id
        )
    with settings(spark, {BYTES_PER_BATCH: "1"}):
        stream = topic.stream()
    query = for_each_batch(
        stream,
        lambda batch_df, _: batches.append(values(batch_df, "msg_offset")),
        output,
    )
    query.awaitTermination()
    assert len(batches) > 4 and sum(batches, []) == list(range(80))


def test_multiline_records_are_parsed_only_in_well_formed_files(spark, tmp_path):
    well_formed = ["head", '1,"a\r\n""b""\n\nc",x,"d\ne"', '2,"f\rg"', '3,"\n"']
    malformed = ["head", '4,"cut off', "5,fine", '6,"cut off too', '7,a"']
    for name, records in {"a.csv": well_formed, "b.csv": malformed}.items():
        (tmp_path / name).write_bytes("\n".join(records).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "12"}):
        rows = values(read_csv_lines(spark, str(tmp_path)), "line_id", "line")
    assert [line for _, line in rows] == well_formed + malformed


def test_replay_delivers_each_row_once_in_ordered_batches(spark, output):
    batches = []

    def start_query(stream):
        return for_each_batch(
            stream, lambda batch_df, _: batches.append(values(batch_df, "id")), output
        )

    replay(start_query, spark.range(-30, 60).repartition(5), batches=3)
    assert len(batches) == 3
    assert sum(batches, []) == list(range(-30, 60))
