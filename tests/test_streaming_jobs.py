"""Tests for streaming jobs with crashes, replayed batches and late data. All input is synthetic."""

import random
import shutil
from itertools import batched
from pathlib import Path

import pytest

from chartlab import schemas
from chartlab.plans.application import Application
from chartlab.sinks.tables import KeyedTable
from chartlab.sources.tables import stream_files
from chartlab.streaming.chart_table import ChartTable
from chartlab.streaming.holders import SlotHolders
from chartlab.streaming.ingest import Ingest
from chartlab.streaming.monitors import FrequentArtists, HourlyActivity, PollBursts
from chartlab.streaming.transport import Archive, Collector, RedeliveryFilter
from chartlab.streaming.videos import LatestVideoStats, ResponseMatcher
from tests.support import (
    at,
    chart_row,
    executed_plans,
    create_df,
    append_parquet,
    message,
    get_physical_plan,
    make_poll,
    reference_pruning,
    stopped_before,
    values,
    video,
)


@pytest.fixture
def arriving(spark, tmp_path):
    """Provide a helper that appends rows to a directory and returns a stream over it."""

    def append_and_stream(rows, schema=schemas.MESSAGES, directory="landed"):
        return stream_files(
            spark, append_parquet(tmp_path / directory, rows, schema), schema
        )

    return append_and_stream


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit so the batch replays, simulating a crash after its writes."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        file.unlink()


def run_with_replays(job_class, spark, output_dir, streams):
    """Run a new job instance on each stream in turn, replaying the last batch on each restart."""
    for stream in streams:
        job = job_class(spark, output_dir)
        job.start(stream).awaitTermination()
        delete_last_commit(output_dir)
    return job


def test_chart_table_is_pruned_after_every_batch(spark, output):
    rng = random.Random(3)
    log = [
        (rng.choice("AAB"), n // 3 - rng.choice([0, 4]), rng.randrange(5))
        for n in range(80)
    ]
    rows = [chart_row(seq, *candidate) for seq, candidate in enumerate(log)]
    table = ChartTable(spark, output, snapshot_every=2)
    for batch_id, batch in enumerate(batched(rows, 16)):
        batch_df = create_df(spark, batch, schemas.CHART_ROWS).withColumnRenamed(
            "row_seq", "msg_offset"
        )
        table.append(batch_df, batch_id)
        assert values(table.read(), "seq") == reference_pruning(
            rows[: 16 * (batch_id + 1)]
        )


def test_bounded_run_materializes_pruned_table(spark, output, arriving):
    ingest = Ingest(spark, output)
    ingest.run(arriving([message(n, n, title=title) for n, title in enumerate("ABCC")]))
    assert values(spark.read.parquet(f"{output}/table/batch=0"), "seq") == [2, 3]
    ingest.run(
        arriving([message(n, n, title=title) for n, title in enumerate("CDD", 4)])
    )
    assert values(spark.read.parquet(f"{output}/table/snapshot=1"), "seq") == [5, 6]
    assert "Join" not in get_physical_plan(ingest.table.read())


def test_append_reads_only_holder_state_and_recovers_from_crash_before_upsert(
    spark, output
):
    def create_batch_df(*log):
        df = create_df(spark, [chart_row(*row) for row in log], schemas.CHART_ROWS)
        return df.withColumnRenamed("row_seq", "msg_offset")

    table = ChartTable(spark, output)
    table.append(create_batch_df((0, "A", 5)), 0)
    second_batch_df = create_batch_df(
        (1, "B", 4), (2, "B", 6), (3, "A", 6), (4, "B", 1)
    )
    with stopped_before(KeyedTable, "apply"):
        table.append(second_batch_df, 1)
    with executed_plans(spark) as plans:
        table.append(second_batch_df, 1)
    assert not [plan for plan in plans if f"{output}/batch=" in plan]
    table.append(create_batch_df((5, "A", 6), (6, "B", 0)), 2)
    assert values(table.read(), "seq") == [2, 4, 6]


def test_seed_rows_are_retained_only_during_first_tenure(spark, output):
    seed_rows = [
        chart_row(1, "A", "soon"),
        chart_row(2, "B", "soon"),
        chart_row(3, "A", 0, 2),
    ]
    table = ChartTable(spark, output, snapshot_every=1)
    table.adopt(create_df(spark, seed_rows, schemas.CHART_ROWS))
    batches = [
        [("A", 1, 1), ("B", 0, 2)],
        [("B", 2, 1), ("A", 3, 1), ("B", 2, 2), ("A", 3, 2)],
    ]
    for batch_id, (candidates, expected_seqs) in enumerate(
        zip(batches, [[1, 3, 10], [21, 23]])
    ):
        rows = [
            chart_row(10 * batch_id + 10 + n, *candidate)
            for n, candidate in enumerate(candidates)
        ]
        batch_df = create_df(spark, rows, schemas.CHART_ROWS).withColumnRenamed(
            "row_seq", "msg_offset"
        )
        table.append(batch_df, batch_id)
        assert values(table.read(), "seq") == expected_seqs


def test_crash_between_index_and_table_writes_causes_no_loss_or_duplicates(
    spark, output, arriving
):
    stream = arriving(
        [message(0, 0, title="A, old"), message(1, 5, title="B"), message(2, id="x")]
    )
    ingest = Ingest(spark, output, f"{output}/raw")
    with stopped_before(ingest.table, "append"):
        ingest.start(stream).awaitTermination()
    assert ingest.table.read().isEmpty()

    ingest = Ingest(spark, output, f"{output}/raw")
    ingest.start(
        arriving([message(3, 5, title="C"), message(4, 1, title="B")])
    ).awaitTermination()
    assert values(ingest.table.read(), "seq") == [1, 4]
    assert values(ingest.raw_index.read(), "title") == ["A, old", "B", "B", "C"]
    assert values(ingest.quarantine.read(), "msg_offset", "reason") == [
        (2, "bad_field")
    ]


def test_job_fails_to_start_if_checkpoint_was_deleted(spark, output, arriving):
    Archive(spark, output).start(arriving([message(0)])).awaitTermination()
    shutil.rmtree(f"{output}/checkpoint")
    with pytest.raises(RuntimeError, match="has been deleted"):
        Archive(spark, output).start(arriving([message(1)]))


def test_long_running_job_timestamps_rows_with_processing_time(spark, output, arriving):
    ingest = Ingest(spark, output, own_clock=True)
    query = ingest.start(arriving([message(0)]), "100 milliseconds")
    query.processAllAvailable()
    arriving([message(1)])
    query.processAllAvailable()
    query.stop()
    timestamps = values(ingest.table.read(), "date_time")
    assert len(timestamps) == 2 and min(timestamps) > "2025"


def test_application_retrains_on_previous_run_output(spark, output, arriving):
    seed_rows = [
        chart_row(1, "A", 1),
        chart_row(2, "B", 5),
        chart_row(3, "A", 9),
        chart_row(4, "X", "soon", 2),
        chart_row(5, "Y", "soon", 2),
        chart_row(6, None, 0),
    ]
    seed_df = create_df(spark, seed_rows, schemas.CHART_ROWS)
    # Once B is pruned, A's tenure starts at second 1, so C (second 3) can take over the slot.
    stream = arriving([message(0, 3, title="C"), message(1, 0, title="Y", position=2)])
    for _ in range(2):
        application = Application(spark, output)
        application.run(stream, seed_df)
    table = application.ingest.table
    assert values(table.read(), "origin", "seq") == [
        ("stored", 5),
        ("stream", 0),
        ("stream", 1),
    ]
    assert values(table.as_chart_rows(), "row_seq", "title") == [
        (5, "Y"),
        (6, "C"),
        (7, "Y"),
    ]
    documents = values(application.trainer.index.read(), "run_no", "title")
    assert documents == [(1, "A"), (1, "B"), (1, "X"), (1, "Y"), (2, "C"), (2, "Y")]
    assert values(application.unusable_rows.read(), "row_seq", "reason") == [
        (6, "no_title")
    ]


def test_application_starts_without_stored_table(spark, output, arriving):
    application = Application(spark, output)
    application.run(arriving([message(0)]))
    assert application.trainer.index.read().isEmpty()
    assert values(application.ingest.table.read(), "seq") == [0]


def test_collector_forwards_each_post_exactly_once(spark, output, arriving):
    batches = [['{"@version": 1, "a": null}', "[]"], ['{"a": null}', None]]
    streams = (
        arriving(
            [(2 * n + m, 1, at(0), body) for m, body in enumerate(bodies)],
            schemas.POSTS,
        )
        for n, bodies in enumerate(batches)
    )
    collector = run_with_replays(Collector, spark, output, streams)
    assert values(collector.topic.read(), "value") == [b'{"a": null}'] * 2
    rejected = values(collector.quarantine.read(), "post_id", "reason")
    assert rejected == [(1, "not_object"), (3, "empty")]


def test_replayed_message_keeps_original_timestamp(spark, output, arriving):
    archive = run_with_replays(Archive, spark, output, [arriving([message(0)])])
    before = values(archive.read(), "msg_offset", "stamped_at")
    archive = run_with_replays(Archive, spark, output, [arriving([message(1)])])
    after = values(archive.read(), "msg_offset", "stamped_at")
    assert len(after) == 2 and after[:1] == before


def test_messages_are_deduplicated_across_restarts(spark, output, arriving):
    other_chart_message = (4, 2, *message(4)[2:])
    batches = [
        [message(1), message(0)],
        [message(2, 9), message(3, likes="4"), other_chart_message],
    ]
    job = run_with_replays(RedeliveryFilter, spark, output, map(arriving, batches))
    assert values(job.read(), "msg_offset") == [0, 3, 4]


def test_late_message_is_counted_once_in_its_hourly_window(spark, output, arriving):
    batches = [[message(0, 0), message(1, 900_000)], [message(2, 3599, id="x")]]
    job = run_with_replays(HourlyActivity, spark, output, map(arriving, batches))
    hourly_counts = values(job.read(), "hour_start", "n_good", "n_bad")
    assert hourly_counts == [(at(0), 1, 1), (at(900_000), 1, 0)]


def test_late_message_merges_two_bursts(spark, output, arriving):
    initial_stream = arriving([message(0, 0, position=1), message(1, 120, position=3)])
    job = run_with_replays(PollBursts, spark, output, [initial_stream])
    assert values(job.read(), "last_position", "is_complete") == [(1, True), (3, False)]
    job = run_with_replays(
        PollBursts, spark, output, [arriving([message(2, 60, position=2)])]
    )
    assert values(job.read(), "n_messages", "is_complete") == [(3, True)]


def test_slot_holder_updates_are_idempotent_on_replay(spark, output, arriving):
    batches = [
        [chart_row(1, "A", 1), chart_row(2, "B", 1), chart_row(3, "A", 5)],
        [chart_row(4, "B", 3), chart_row(5, "A", 3)],
    ]
    streams = (arriving(rows, schemas.CHART_ROWS) for rows in batches)
    holders_df = run_with_replays(SlotHolders, spark, output, streams).read()
    assert values(holders_df, *holders_df.columns) == [(1, 1, "B", at(3), 4, 2, 2)]


def test_older_video_stats_do_not_overwrite_newer_stats(spark, output, arriving):
    responses = [
        (1, 1, "v", at(9), [video(views="9")]),
        (2, 1, "v", at(0), [video(views="1")]),
    ]
    streams = (arriving([response], schemas.VIDEO_RESPONSES) for response in responses)
    latest_df = run_with_replays(LatestVideoStats, spark, output, streams).read()
    assert values(latest_df, "streams", "n_readings") == [(9, 2)]


def test_entries_and_responses_join_regardless_of_arrival_order(
    spark, output, arriving
):
    (playlist_a, videos_a), (playlist_b, videos_b) = make_poll(1, 0, "A"), make_poll(
        2, 900_000, "B"
    )
    for playlists, videos in [
        ([playlist_a], videos_b),
        ([playlist_b, playlist_a], videos_a),
    ]:
        job = ResponseMatcher(spark, output)
        job.start(
            arriving(playlists, schemas.PLAYLIST_RESPONSES, "playlists"),
            arriving(videos, schemas.VIDEO_RESPONSES, "videos"),
        ).awaitTermination()
        delete_last_commit(output)
    assert values(job.read(), "poll_id", "video_id") == [(1, "A"), (2, "B")]


def test_frequent_artists_are_found_with_bounded_state(spark, output, arriving):
    artists = ["Star" if n % 4 == 0 else f"Other {n}" for n in range(240)]
    for batch in batched(enumerate(artists), 80):
        job = FrequentArtists(spark, output, counters=10)
        job.start(
            arriving([message(n, artist=artist) for n, artist in batch])
        ).awaitTermination()
        delete_last_commit(output)
        assert job.table.read().count() <= 10
    ((artist, n_messages, n_total),) = job.read(share=0.2).collect()
    assert (artist, n_total) == ("Star", 240)
    assert 60 - 240 / 10 < n_messages <= 60
