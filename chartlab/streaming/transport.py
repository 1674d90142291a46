"""Streaming jobs that forward, archive and deduplicate messages without parsing chart records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlab import schemas
from chartlab.checkpoints import cached
from chartlab.functions.json_text import with_json_object, drop_member
from chartlab.functions.text import first_matching_reason
from chartlab.functions.times import time_text, to_utc_ntz
from chartlab.records.messages import value_text
from chartlab.sinks.tables import BatchTable
from chartlab.sources.text_files import numbered, with_file_metadata
from chartlab.sources.topics import open_topic
from chartlab.streaming.runner import drain, for_each_batch

_TRANSPORT_VERSION_FIELD = "@version"
_OFFSETS_PER_BATCH = 2**40
_ARCHIVE_SCHEMA = """
    msg_offset bigint, chart_id bigint, msg_time timestamp_ntz, value_text string, stamped_at string
"""


class Collector:
    """Forwards posted JSON objects to the topic, dropping the transport version field.

    Bodies that are not a single JSON object are written to `output/quarantine`.
    """

    def __init__(self, spark: SparkSession, output: str, topic: str | None = None):
        self._output = output
        self.topic = open_topic(spark, topic or f"{output}/messages", owner=output)
        self.quarantine = BatchTable(
            spark, f"{output}/quarantine", f"{schemas.POSTS}, reason string"
        )

    def start(self, posts: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return for_each_batch(
            _with_reject_reason(posts), self._forward, self._output, interval
        )

    def start_on_lines(
        self, text_stream: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of text files with one raw body per line.

        The chart ID comes from each file's `chart_id=N` partition directory. Within a batch,
        offsets are ordered by file path, then by line. Timestamps use the collector's clock.
        """

        def forward_batch(lines: DataFrame, batch_id: int) -> None:
            posts = numbered(lines).select(
                (F.col("line_id") + batch_id * _OFFSETS_PER_BATCH).alias("post_id"),
                "chart_id",
                to_utc_ntz(F.current_timestamp()).alias("received_at"),
                F.col("line").alias("body"),
            )
            self._forward(_with_reject_reason(posts), batch_id)

        return for_each_batch(
            with_file_metadata(text_stream), forward_batch, self._output, interval
        )

    def _forward(self, posts: DataFrame, batch_id: int) -> None:
        with cached(posts):
            outgoing = posts.where("reason IS NULL").select(
                F.col("post_id").alias("msg_offset"),
                "chart_id",
                F.col("received_at").alias("msg_time"),
                drop_member(F.col("body"), _TRANSPORT_VERSION_FIELD)
                .cast("binary")
                .alias("value"),
                F.col("post_id").alias("source_id"),
            )
            self.topic.publish(outgoing, batch_id)
            self.quarantine.append(posts.where("reason IS NOT NULL"), batch_id)


class Archive:
    """Appends every message as text to `output/table` with its UTC ingestion timestamp."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.table = BatchTable(spark, f"{output}/table", _ARCHIVE_SCHEMA)

    def start(self, topic: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        ingested_at = time_text(to_utc_ntz(F.current_timestamp()))
        timestamped = topic.withColumns(
            {"value_text": value_text(), "stamped_at": ingested_at}
        )
        return for_each_batch(timestamped, self.table.append, self._output, interval)

    def read(self) -> DataFrame:
        """Return the archived messages."""
        return self.table.read()


class RedeliveryFilter:
    """Deduplicates messages by chart and payload, writing the first delivery to `output/table`.

    `dropDuplicates` would keep an arbitrary duplicate within a batch and shuffle all duplicates to
    one task. Instead, the state holds the minimum offset per digest, partially aggregated before
    the shuffle, and a message is kept only if its offset is that minimum.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.table = BatchTable(spark, f"{output}/table", schemas.MESSAGES)

    def start(self, topic: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. Messages with a null value are dropped."""
        messages = topic.where("value IS NOT NULL")
        first_offsets = (
            messages.groupBy("chart_id", F.expr("unhex(sha2(value, 256)) AS digest"))
            .agg(F.min("msg_offset").alias("msg_offset"))
            .selectExpr("msg_offset", "true AS is_first")
        )
        combined = messages.unionByName(first_offsets, allowMissingColumns=True)
        return for_each_batch(combined, self._pass_on, self._output, interval, "update")

    def read(self) -> DataFrame:
        """Return the deduplicated messages."""
        return self.table.read()

    def _pass_on(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            drain(batch_df)
            return
        is_first = F.max("is_first").over(Window.partitionBy("msg_offset"))
        flagged = batch_df.withColumn("is_first", is_first)
        self.table.append(flagged.where("is_first AND value IS NOT NULL"), batch_id)


def _with_reject_reason(posts: DataFrame) -> DataFrame:
    parsed = with_json_object(posts, "json", F.try_validate_utf8("body"))
    reason = first_matching_reason(
        empty="coalesce(body, '') = ''", not_object="json IS NULL"
    )
    return parsed.select(*posts.columns, reason.alias("reason"))
