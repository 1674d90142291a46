"""Filters and validation rules for stored chart rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.functions.text import first_matching_reason
from chartlab.functions.times import read_time
from chartlab.operators.columns import with_column_once
from chartlab.operators.skew import HotGroups
from chartlab.operators.takeovers import CANDIDATE_COLUMNS, find_hot_slots

MAX_POSITION = 100
IS_ON_CHART = f"position BETWEEN 1 AND {MAX_POSITION}"
HAS_SLOT = "title IS NOT NULL AND position IS NOT NULL"
IS_TRAINABLE = f"{HAS_SLOT} AND streams IS NOT NULL"

_REJECT_CONDITIONS = {
    "no_title": "title IS NULL",
    "no_streams": "streams IS NULL",
    "no_position": "position IS NULL",
    "bad_time": "seen_at IS NULL",
}


def with_time(rows: DataFrame) -> DataFrame:
    """Add `seen_at` and its date `chart_day`, both null if `date_time` cannot be parsed."""
    timestamped = with_column_once(rows, "seen_at", read_time(F.col("date_time")))
    return timestamped.withColumn("chart_day", F.expr("date(seen_at)"))


def filter_valid_time(rows: DataFrame) -> DataFrame:
    """Return the rows with a parseable timestamp."""
    return with_time(rows).where("seen_at IS NOT NULL")


def filter_on_chart(rows: DataFrame) -> DataFrame:
    """Return the rows with a title, a valid timestamp and a position within the chart range."""
    return filter_valid_time(rows.where(f"title IS NOT NULL AND {IS_ON_CHART}"))


def filter_trainable(rows: DataFrame) -> DataFrame:
    """Return the rows that have the title, position and streams required for training."""
    return rows.where(IS_TRAINABLE)


def get_slot_candidates(rows: DataFrame) -> DataFrame:
    """Return the rows with a title, position and valid timestamp as slot candidates."""
    return (
        filter_valid_time(rows.where(HAS_SLOT))
        .withColumnRenamed("row_seq", "seq")
        .select(*CANDIDATE_COLUMNS)
    )


def find_hot_candidate_slots(rows: DataFrame) -> HotGroups:
    """Find the skewed slots for `get_slot_candidates` without parsing timestamps."""
    return find_hot_slots(rows.withColumnRenamed("row_seq", "seq"))


def with_reject_reason(rows: DataFrame, *reasons: str) -> DataFrame:
    """Add a `reason` column with the first of `reasons` that applies, or null if none does."""
    reason = first_matching_reason(
        **{name: _REJECT_CONDITIONS[name] for name in reasons}
    )
    prepared = with_time(rows) if "bad_time" in reasons else rows
    return prepared.select(*rows.columns, reason.alias("reason"))


def get_rejected_rows(rows: DataFrame, *reasons: str) -> DataFrame:
    """Return the original rows that match any of `reasons`, with the first match as `reason`."""
    return with_reject_reason(rows, *reasons).where("reason IS NOT NULL")


def get_untrainable_rows(rows: DataFrame) -> DataFrame:
    """Return the rows excluded by `filter_trainable`, with a `reason`."""
    return get_rejected_rows(rows, "no_title", "no_streams", "no_position")


def get_rows_without_slot(rows: DataFrame) -> DataFrame:
    """Return the rows missing a title or position, with a `reason`."""
    return get_rejected_rows(rows, "no_title", "no_position")
