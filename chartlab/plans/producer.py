"""Producer that publishes one JSON message per entry of each saved poll."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlab import schemas
from chartlab.functions.times import epoch_millis, time_text
from chartlab.operators.ordered import with_window_columns, sum_before
from chartlab.operators.skew import filter_by_batch_keys
from chartlab.records import messages, responses
from chartlab.sinks.tables import BatchTable, MergedTable
from chartlab.sources.topics import open_topic
from chartlab.streaming.runner import for_each_batch

POLL_INTERVAL = f"{responses.POLL_MINUTES} minutes"
_POLL_COLUMNS = ["poll_id", "chart_id", "polled_at"]
_REQUEST_SCHEMA = "poll_id bigint, chart_id bigint, video_id string, response_id bigint, reason string"
_PROCESSED_POLLS_SCHEMA = (
    "poll_id bigint, chart_id bigint, polled_at timestamp_ntz, next_offset bigint"
)
_OUTBOX_SCHEMA = f"""
    {_REQUEST_SCHEMA}, polled_at timestamp_ntz, msg_offset bigint, next_offset bigint, {schemas.RECORD}
"""
_UNPUBLISHED_SCHEMA = f"{_REQUEST_SCHEMA}, position int, title string"
_ID_SPREAD = 10_000


class Producer:
    """Publishes each poll exactly once, even with duplicate input or interrupted runs.

    Each batch is first committed to `output/outbox`, which records its polls and the outcome of
    each entry. Messages and quarantine rows are both written from the outbox, so they stay
    consistent. After delivery, only one row per poll is retained, in `output/polls`.
    """

    def __init__(self, spark: SparkSession, output: str, topic: str | None = None):
        self._output = output
        self._outbox = BatchTable(spark, f"{output}/outbox", _OUTBOX_SCHEMA)
        self._polls = MergedTable(
            spark,
            f"{output}/polls",
            _PROCESSED_POLLS_SCHEMA,
            lambda polls: polls,
            cluster_by="poll_id",
        )
        self.topic = open_topic(spark, topic or f"{output}/messages", owner=output)
        self.quarantine = BatchTable(spark, f"{output}/quarantine", _UNPUBLISHED_SCHEMA)

    def publish(self, playlists: DataFrame, videos: DataFrame) -> None:
        """Publish the unprocessed polls in `playlists`, enriching their entries from `videos`."""
        for pending_batch_id in self._outbox.batches()[-1:]:
            self._deliver(pending_batch_id)
        batch_id = first_offset = 0
        if (last_batch_id := self._polls.last_batch()) is not None:
            batch_id = last_batch_id + 1
            processed_polls = self._polls.stored()
            first_offset = processed_polls.agg(F.max("next_offset")).first()[0] or 0
            processed_ids = filter_by_batch_keys(
                processed_polls.select("poll_id"), playlists, ["poll_id"]
            )
            playlists = responses.polls(playlists).join(
                processed_ids, "poll_id", "left_anti"
            )
        self._outbox.append(
            _build_outbox_rows(playlists, videos, first_offset), batch_id
        )
        self._deliver(batch_id)

    def start(
        self,
        playlists: DataFrame,
        read_videos: Callable[[], DataFrame],
        interval: str | None = POLL_INTERVAL,
    ) -> StreamingQuery:
        """Publish a stream of playlists, triggering immediately and then every `interval`.

        Video responses are reloaded for each micro-batch to pick up recent arrivals.
        """

        def publish_batch(batch_df: DataFrame, _: int) -> None:
            self.publish(
                batch_df, filter_by_batch_keys(read_videos(), batch_df, ["poll_id"])
            )

        return for_each_batch(playlists, publish_batch, self._output, interval)

    def polls(self) -> DataFrame:
        """Return all processed polls, including those without entries."""
        return self._polls.read().select(*_POLL_COLUMNS)

    def _deliver(self, batch_id: int) -> None:
        if self._polls.has(batch_id):
            return
        outbox_df = self._outbox.read([batch_id])
        entries = outbox_df.where("position IS NOT NULL")
        messages_df = entries.where("reason IS NULL").select(
            "msg_offset",
            "chart_id",
            F.col("polled_at").alias("msg_time"),
            messages.encode().alias("value"),
            F.col("poll_id").alias("source_id"),
        )
        self.topic.publish(messages_df, batch_id)
        self.quarantine.append(entries.where("reason IS NOT NULL"), batch_id)
        self._polls.apply(outbox_df.where("position IS NULL"), batch_id)
        self._outbox.discard_own()


def _build_outbox_rows(
    playlists: DataFrame, videos: DataFrame, first_offset: int
) -> DataFrame:
    """Build one row per entry, plus one row per poll with a null position.

    Offsets increase in (polled_at, poll_id, position) order. A record's ID is its fetch time in
    epoch milliseconds plus a number below 10,000, hashed from the entry so that retries produce
    the same ID.
    """
    polls = responses.polls(playlists)
    poll_sizes = responses.polls(
        playlists.selectExpr(*_POLL_COLUMNS, "array_size(items) AS size")
    )
    poll_offsets = with_window_columns(
        poll_sizes, [], ["polled_at", "poll_id"], start=sum_before("size")
    )
    playlist_items = responses.explode_items(
        polls.join(poll_offsets.select("poll_id", "start"), "poll_id")
    )
    fetched_at = F.col("fetched_at")
    entries = responses.resolve_entries(playlist_items, videos).withColumns(
        {
            "msg_offset": F.expr("start + position - 1") + first_offset,
            "id": epoch_millis(fetched_at)
            + F.pmod(F.xxhash64("poll_id", "position"), _ID_SPREAD),
            "date_time": time_text(fetched_at),
        }
    )
    processed_polls = poll_offsets.selectExpr(
        *_POLL_COLUMNS, f"start + size + {first_offset} AS next_offset"
    )
    return entries.unionByName(processed_polls, allowMissingColumns=True)
