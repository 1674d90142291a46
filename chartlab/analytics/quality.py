"""Data quality checks for the stored table, polling and record delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.functions.json_text import fields
from chartlab.functions.text import first_matching_reason, without_commas
from chartlab.functions.times import millis_between, time_text
from chartlab.operators.ordered import (
    group_total,
    max_before,
    last_before,
    with_window_columns,
    sum_before,
)
from chartlab.records import messages, responses
from chartlab.records.chart_rows import IS_ON_CHART, IS_TRAINABLE, with_time
from chartlab.schemas import RECORD_FIELDS

_MINUTE_MS = 60_000
_POLL_INTERVAL_MS = responses.POLL_MINUTES * _MINUTE_MS


def profile_chart_rows(rows: DataFrame) -> DataFrame:
    """Count the rows in each chart that would break or distort pruning and training."""
    conditions = {
        "n_rows": "true",
        "n_no_title": "title IS NULL",
        "n_no_streams": "streams IS NULL",
        "n_no_position": "position IS NULL",
        "n_off_chart": f"NOT {IS_ON_CHART}",
        "n_bad_time": "seen_at IS NULL",
        "n_trainable": IS_TRAINABLE,
    }
    distinct_records = rows.groupBy("chart_id", *RECORD_FIELDS).agg(
        F.count("*").alias("copies")
    )
    counts = [
        F.expr(f"sum(if({condition}, copies, 0)) AS {name}")
        for name, condition in conditions.items()
    ]
    duplicate_count = F.expr("sum(copies - 1) AS n_repeats")
    return with_time(distinct_records).groupBy("chart_id").agg(*counts, duplicate_count)


def find_id_collisions(rows: DataFrame) -> DataFrame:
    """Find ids assigned to multiple records; duplicate appends of a record count once."""
    return (
        rows.where("id IS NOT NULL")
        .groupBy("id", "chart_id")
        .agg(
            F.count_distinct(F.struct("position", "title")).alias("n_records"),
            F.count("*").alias("n_rows"),
            F.min("row_seq").alias("first_seq"),
            F.max("row_seq").alias("last_seq"),
        )
        .groupBy("id")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_charts"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
        .where("n_records >= 2")
    )


def find_comma_collisions(playlists: DataFrame) -> DataFrame:
    """Find stored titles that multiple playlist titles map to after comma replacement."""
    return (
        responses.extract_entries(playlists)
        .where("title IS NOT NULL")
        .groupBy("title", "video_id")
        .count()
        .groupBy(without_commas("title").alias("stored_title"))
        .agg(
            F.count_distinct("title").alias("n_variants"),
            F.sum("count").alias("n_entries"),
            F.count_distinct("video_id").alias("n_videos"),
            F.min("title").alias("first_variant"),
            F.max("title").alias("last_variant"),
        )
        .where("n_variants >= 2")
    )


def find_unresolved_entries(playlists: DataFrame, videos: DataFrame) -> DataFrame:
    """Return playlist entries the producer cannot publish, each with its first failure reason."""
    resolved = responses.resolve_entries(responses.extract_entries(playlists), videos)
    unresolved = resolved.where("reason IS NOT NULL")
    return unresolved.select(
        "poll_id", "position", "chart_id", "video_id", "response_id", "reason"
    )


def find_polling_outages(playlists: DataFrame) -> DataFrame:
    """Find gaps of at least two polling intervals between a chart's successful polls.

    `poll_id` is the poll that ends the gap; `n_failed` counts the empty polls strictly inside it.
    """
    poll_times = playlists.groupBy("chart_id", "polled_at").agg(
        F.expr("min(if(array_size(items) > 0, poll_id, NULL)) AS success"),
        F.count_distinct("poll_id").alias("n_polls"),
    )
    succeeded_at = "if(success IS NULL, NULL, polled_at)"
    n_intervals = F.floor(
        millis_between(F.col("gap_start"), F.col("gap_end")) / _POLL_INTERVAL_MS
    )
    return (
        with_window_columns(
            poll_times, ["chart_id"], ["polled_at"], gap_start=last_before(succeeded_at)
        )
        .groupBy("chart_id", "gap_start")
        .agg(
            F.min("success").alias("poll_id"),
            F.expr(f"min({succeeded_at}) AS gap_end"),
            F.expr("sum(if(success IS NULL, n_polls, 0)) AS n_failed"),
        )
        .withColumn("n_missed", n_intervals - 1)
        .where("n_missed >= 1")
        .select("chart_id", "poll_id", "gap_start", "gap_end", "n_missed", "n_failed")
    )


def compute_lateness(topic: DataFrame) -> DataFrame:
    """Measure message lateness against the topic's running maximum timestamp, per chart and day.

    The 99th percentile is exact: it is computed from a histogram of distinct lateness values.
    """
    group_keys = ["chart_id", "msg_day"]
    with_max_time = with_window_columns(
        topic.drop("value"), [], ["msg_offset"], newest=max_before("msg_time")
    )
    late_ms = millis_between(F.col("msg_time"), F.greatest("newest", "msg_time"))
    histogram = checkpoint(
        with_max_time.withColumns(
            {"msg_day": F.expr("date(msg_time)"), "late_ms": late_ms}
        )
        .groupBy(*group_keys, "late_ms")
        .agg(F.count("*").alias("n"))
    )
    return (
        with_window_columns(
            histogram,
            group_keys,
            ["-late_ms"],
            n_later=sum_before("n"),
            n_all=group_total("n"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_messages"),
            F.expr(f"sum(if(late_ms > {_MINUTE_MS}, n, 0)) AS n_over_minute"),
            F.expr(f"sum(if(late_ms > {_POLL_INTERVAL_MS}, n, 0)) AS n_over_interval"),
            F.expr("min(if(100 * n_later <= n_all, late_ms, NULL)) AS p99_late_ms"),
            F.max("late_ms").alias("max_late_ms"),
        )
    )


def reconcile_topic(
    playlists: DataFrame, videos: DataFrame, topic: DataFrame
) -> DataFrame:
    """Return records whose count in the topic differs from what the producer should have sent."""
    record_keys = ["chart_id", "date_time", "position", "title"]
    expected = (
        responses.resolve_entries(responses.extract_entries(playlists), videos)
        .where("reason IS NULL")
        .withColumn("date_time", time_text(F.col("fetched_at")))
    )
    received = messages.good(messages.decode(topic)).where("date_time IS NOT NULL")
    status = first_matching_reason(
        lost="n_received < n_expected", unexpected="n_expected = 0", doubled="true"
    )
    return (
        expected.selectExpr(*record_keys, "true AS expected")
        .unionByName(received.selectExpr(*record_keys, "false AS expected"))
        .groupBy(*record_keys)
        .agg(
            F.expr("count_if(expected) AS n_expected"),
            F.expr("count_if(NOT expected) AS n_received"),
        )
        .where("n_expected <> n_received")
        .withColumn("status", status)
    )


def build_field_inventory(raw_index: DataFrame) -> DataFrame:
    """List each `path` and `json_type` in the indexed documents per chart, to show schema drift.

    Each row has the number of documents containing the field, their first and last offsets, and
    the number of distinct string values.
    """
    json_fields = fields(
        raw_index.select("chart_id", "msg_offset", "document"), "document"
    )
    return json_fields.groupBy("chart_id", "path", "json_type").agg(
        F.count_distinct("msg_offset").alias("n_documents"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_distinct("text").alias("n_texts"),
    )
