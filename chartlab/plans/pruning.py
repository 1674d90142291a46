"""Prune a stored chart table to one title per position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab import schemas
from chartlab.checkpoints import cached
from chartlab.operators.skew import lookup_join
from chartlab.operators.takeovers import SLOT_KEY, get_current_holders
from chartlab.records.chart_rows import (
    HAS_SLOT,
    get_slot_candidates,
    find_hot_candidate_slots,
    filter_valid_time,
    filter_trainable,
    with_reject_reason,
    with_time,
)
from chartlab.sinks.tables import VersionedTable

_IN_HISTORY = "holder IS NULL OR title = holder.title"
_IN_TENURE = "title = holder.title AND row_seq >= holder.seq"


def holder_history(rows: DataFrame) -> DataFrame:
    """Return all rows of each slot's final holder, including those with invalid timestamps.

    This is the result of a single pruning pass. A slot with no valid timestamp has no holder and
    retains all its rows.
    """
    with_holder = _with_holder(rows.where(HAS_SLOT), rows)
    return with_holder.where(_IN_HISTORY).select(*rows.columns)


def holder_tenure(rows: DataFrame) -> DataFrame:
    """Return each final holder's rows with valid timestamps, from its last takeover on.

    This is equivalent to pruning after every row.
    """
    with_holder = _with_holder(filter_valid_time(rows.where(HAS_SLOT)), rows)
    return with_holder.where(_IN_TENURE).select(*rows.columns)


def compute_pruning_losses(rows: DataFrame) -> DataFrame:
    """Count the trainable rows per title, and how many each pruning strategy would retain.

    `loses_model` flags the titles that the streaming job would leave with no training data.
    """
    with_holder = _with_holder(with_time(filter_trainable(rows)), rows)
    counts = with_holder.groupBy("title").agg(
        F.count("*").alias("n_rows"),
        F.expr(f"count_if({_IN_HISTORY}) AS n_in_history"),
        F.expr(f"count_if(seen_at IS NOT NULL AND {_IN_TENURE}) AS n_in_tenure"),
    )
    return counts.selectExpr("*", "n_in_tenure = 0 AS loses_model")


class Pruner:
    """Writes retained rows as the next version of `output/table` and quarantines invalid rows."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = VersionedTable(spark, f"{output}/table", schemas.CHART_ROWS)
        self.quarantine = VersionedTable(
            spark, f"{output}/quarantine", schemas.REJECTED_ROWS
        )

    def keep_history(self, rows: DataFrame) -> None:
        """Prune in one pass; see `holder_history`."""
        self._prune(rows, _IN_HISTORY, "no_title", "no_position")

    def keep_tenure(self, rows: DataFrame) -> None:
        """Prune as if after every row; see `holder_tenure`."""
        self._prune(rows, _IN_TENURE, "no_title", "no_position", "bad_time")

    def _prune(
        self, rows: DataFrame, keep_condition: str, *reject_reasons: str
    ) -> None:
        validated_df = _with_holder(with_reject_reason(rows, *reject_reasons), rows)
        output_df = validated_df.where(
            f"reason IS NOT NULL OR ({keep_condition})"
        ).drop("holder")
        with cached(output_df):
            self.quarantine.replace(output_df.where("reason IS NOT NULL"))
            self.table.replace(output_df.where("reason IS NULL"))


def _with_holder(subset_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Left-join `subset_df` to each slot's final `holder`, computed from all `rows`."""
    hot = find_hot_candidate_slots(rows)
    return lookup_join(
        subset_df,
        get_current_holders(get_slot_candidates(rows), hot).drop("ousted"),
        SLOT_KEY,
        "left",
        hot,
    )
