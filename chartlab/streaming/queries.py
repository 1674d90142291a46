"""Queries that run the streaming jobs against a data directory.

Each query replays full tables through its job in several micro-batches, restarting the job between
batches, and returns the persisted output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab.analytics.quality import build_field_inventory
from chartlab.checkpoints import new_work_dir
from chartlab.functions.json_text import member_names
from chartlab.models import lines
from chartlab.records import messages
from chartlab.records.chart_rows import filter_trainable
from chartlab.sources.replay import replay
from chartlab.sources.tables import load
from chartlab.streaming.holders import SlotHolders
from chartlab.streaming.ingest import Ingest
from chartlab.streaming.monitors import FrequentArtists, HourlyActivity, PollBursts
from chartlab.streaming.scoring import LiveModels, MessageScorer
from chartlab.streaming.transport import Archive, Collector, RedeliveryFilter
from chartlab.streaming.videos import LatestVideoStats, ResponseMatcher, TrendingVideos


def forward_posts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and return the JSON objects it publishes to the topic."""
    collector = Collector(spark, new_work_dir(spark, "collector"))
    replay(collector.start, load(spark, data_dir, "collector_posts"))
    forwarded = collector.topic.published().selectExpr(
        "source_id AS post_id", "chart_id", "msg_time", "string(value) AS value"
    )
    return forwarded.withColumn("field_names", member_names(F.col("value")))


def ingest_and_prune_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return the chart table, with one title per position."""
    ingest = _run_ingest(spark, data_dir, with_raw_index=False)
    return ingest.table.read().drop("origin").withColumnRenamed("seq", "msg_offset")


def ingest_with_raw_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid record as received, flagging those retained in the chart table."""
    ingest = _run_ingest(spark, data_dir, with_raw_index=True)
    retained = ingest.table.read().selectExpr("seq AS msg_offset", "true AS in_table")
    records = ingest.raw_index.read().drop("document")
    return records.join(retained, "msg_offset", "left").fillna(False, "in_table")


def index_whole_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message fields and types found in the raw index for each chart."""
    return build_field_inventory(
        _run_ingest(spark, data_dir, with_raw_index=True).raw_index.read()
    )


def stream_slot_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current holder of each chart position as rows arrive."""
    return _run_job(SlotHolders, spark, data_dir, "chart_rows")


def stream_stamp_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each topic message as text with its ingestion timestamp."""
    return _run_job(Archive, spark, data_dir, "topic_messages")


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, keeping the first delivery of each."""
    deduplicated = _run_job(RedeliveryFilter, spark, data_dir, "topic_messages")
    return deduplicated.select("msg_offset", "chart_id", "msg_time", messages.n_bytes())


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, reject count and maximum view count per chart and hour."""
    return _run_job(HourlyActivity, spark, data_dir, "topic_messages")


def stream_poll_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topic messages into per-poll bursts to detect incomplete polls."""
    return _run_job(PollBursts, spark, data_dir, "topic_messages")


def stream_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists that account for roughly 0.5% or more of the messages."""
    return _run_job(FrequentArtists, spark, data_dir, "topic_messages")


def stream_match_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stream of playlist entries to the stream of video responses."""
    return _run_job(
        ResponseMatcher, spark, data_dir, "playlist_responses", "video_responses"
    )


def stream_latest_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest title and counters for each video."""
    return _run_job(LatestVideoStats, spark, data_dir, "video_responses")


def stream_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the views gained per video over sliding six-hour windows."""
    return _run_job(TrendingVideos, spark, data_dir, "video_responses")


def stream_refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-title models, updated incrementally as records arrive."""
    return _run_job(LiveModels, spark, data_dir, "topic_messages").select(
        "title", *lines.SUMMARY_COLUMNS
    )


def stream_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming record's position using models fitted on the stored chart table."""
    output = new_work_dir(spark, "scoring")
    models = lines.fit_and_store(
        filter_trainable(load(spark, data_dir, "chart_rows")), f"{output}/models"
    )
    scorer = MessageScorer(spark, output)
    replay(
        lambda topic: scorer.start(topic, models),
        load(spark, data_dir, "topic_messages"),
    )
    return scorer.index.read()


def _run_ingest(spark: SparkSession, data_dir: str, with_raw_index: bool) -> Ingest:
    output = new_work_dir(spark, "ingest")
    ingest = Ingest(spark, output, f"{output}/raw_index" if with_raw_index else None)
    replay(ingest.start, load(spark, data_dir, "topic_messages"))
    ingest.table.compact()
    return ingest


def _run_job(
    job_class: type, spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    job = job_class(spark, new_work_dir(spark, job_class.__name__))
    replay(job.start, *(load(spark, data_dir, table) for table in tables))
    return job.read()
