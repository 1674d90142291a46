"""Streaming jobs that process video responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlab.checkpoints import checkpoint
from chartlab.functions.times import period_start
from chartlab.operators.skew import lookup_join, filter_by_batch_keys
from chartlab.records import responses
from chartlab.sinks.tables import BatchTable, MergedTable
from chartlab.streaming.runner import (
    StreamingAggregate,
    StreamingRollup,
    for_each_batch,
)

_READING_TYPE = "struct<fetched_at timestamp_ntz, response_id bigint, streams bigint>"
_PAIRS_SCHEMA = """
    poll_id bigint, position int, response_id bigint, chart_id bigint, video_id string,
    fetched_at timestamp_ntz, streams bigint
"""
_ARRIVALS_SCHEMA = f"{_PAIRS_SCHEMA}, polled_at timestamp_ntz, batch_no bigint"
_ENTRY_COLUMNS = [*responses.REQUEST_KEY, "position", "chart_id", "polled_at"]
_RESPONSE_COLUMNS = [*responses.REQUEST_KEY, "response_id", "fetched_at", "streams"]
_WITHIN_POLL_INTERVAL = f"fetched_at BETWEEN polled_at AND polled_at + INTERVAL {responses.POLL_MINUTES} MINUTES"


class LatestVideoStats(StreamingAggregate):
    """Tracks each video's latest title and counters; older readings never overwrite newer ones."""

    keys = ["video_id"]
    schema = """
        video_id string, response_id bigint, fetched_at timestamp_ntz, title string,
        streams bigint, likes bigint, comments bigint, n_readings bigint
    """

    def aggregate(self, stream: DataFrame) -> DataFrame:
        reading = F.struct(
            "fetched_at", "response_id", "title", "streams", "likes", "comments"
        )
        return (
            responses.extract_readings(stream)
            .groupBy("video_id")
            .agg(F.max(reading).alias("latest"), F.count("*").alias("n_readings"))
            .select("video_id", "latest.*", "n_readings")
        )


class TrendingVideos(StreamingRollup):
    """Computes views gained per video over sliding six-hour windows starting at even UTC hours.

    Each reading is counted once, in its two-hour bucket. Three buckets are merged into each window
    on read.
    """

    schema = f"""
        video_id string, start timestamp_ntz, n_readings bigint, first {_READING_TYPE}, last {_READING_TYPE}
    """

    def totals_of_each(self, stream: DataFrame) -> DataFrame:
        reading = F.struct("fetched_at", "response_id", "streams")
        return responses.extract_readings(stream).select(
            "video_id",
            period_start(F.col("fetched_at"), 2 * 3600).alias("start"),
            F.expr("1L AS n_readings"),
            reading.alias("first"),
            reading.alias("last"),
        )

    def add_up(self, totals: DataFrame) -> DataFrame:
        return totals.groupBy("video_id", "start").agg(
            F.sum("n_readings").alias("n_readings"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )

    def read(self) -> DataFrame:
        """Return one row per video and window with at least two readings."""
        window_starts = (
            "explode(array(start, start - INTERVAL 2 HOURS, start - INTERVAL 4 HOURS))"
        )
        totals = self.add_up(
            self.table.stored().withColumn("start", F.expr(window_starts))
        )
        return totals.where("n_readings >= 2").selectExpr(
            "video_id",
            "start AS window_start",
            "n_readings",
            "first.streams AS first_streams",
            "last.streams AS last_streams",
            "last.streams - first.streams AS gain",
        )


class ResponseMatcher:
    """Joins playlist entries to the responses fetched for them within one polling interval.

    Either side may arrive first or arbitrarily late. A stream-stream join would keep unbounded
    state for both sides and shuffle all retries of a request to one task. Instead, both sides are
    appended to `output/arrivals`, and each batch joins only the stored rows for its own poll IDs.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._arrivals = MergedTable(
            spark,
            f"{output}/arrivals",
            _ARRIVALS_SCHEMA,
            lambda df: df,
            cluster_by="poll_id",
        )
        self.table = BatchTable(spark, f"{output}/table", _PAIRS_SCHEMA)

    def start(
        self, playlists: DataFrame, videos: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        entries = responses.explode_items(playlists).select(*_ENTRY_COLUMNS)
        video_details = responses.extract_video_details(videos).select(
            *_RESPONSE_COLUMNS
        )
        combined = entries.unionByName(video_details, allowMissingColumns=True)
        return for_each_batch(combined, self._pair_up, self._output, interval)

    def read(self) -> DataFrame:
        """Return the pairs matched so far."""
        return self.table.read()

    def _pair_up(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        self._arrivals.apply(
            batch_df.withColumn("batch_no", F.lit(batch_id).cast("bigint")), batch_id
        )
        arrivals = self._arrivals.stored()
        batch_poll_ids = checkpoint(
            arrivals.where(F.col("batch_no") == batch_id).select("poll_id").distinct()
        )
        candidates = filter_by_batch_keys(arrivals, batch_poll_ids, ["poll_id"])
        # Deduplicate entries to their earliest batch; emit a pair in the batch that completes it.
        grouped_entries = candidates.where("position IS NOT NULL").groupBy(
            *_ENTRY_COLUMNS
        )
        entries = grouped_entries.agg(F.min("batch_no").alias("asked_in"))
        video_details = candidates.where("response_id IS NOT NULL").select(
            *_RESPONSE_COLUMNS, "batch_no"
        )
        pairs = lookup_join(video_details, entries, responses.REQUEST_KEY).where(
            _WITHIN_POLL_INTERVAL
        )
        self.table.append(
            pairs.where(F.greatest("asked_in", "batch_no") == batch_id), batch_id
        )
