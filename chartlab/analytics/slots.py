"""Current holders and tenure history for each chart position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.operators.ordered import (
    next_value,
    last_before,
    row_index,
    with_window_columns,
)
from chartlab.operators.takeovers import SLOT_KEY, get_current_holders, with_tenure
from chartlab.records.chart_rows import get_slot_candidates, find_hot_candidate_slots


def get_current_slot_holders(rows: DataFrame) -> DataFrame:
    """Return each slot's last takeover, flagged `is_stale` if its latest row has another title."""
    candidates = get_slot_candidates(rows)
    latest_titles = candidates.groupBy(*SLOT_KEY).agg(
        F.expr("max_by(title, struct(seen_at, seq)) AS newest_title")
    )
    return latest_titles.join(
        get_current_holders(candidates, find_hot_candidate_slots(rows)), SLOT_KEY
    ).selectExpr(
        *SLOT_KEY,
        "holder.title",
        "holder.seen_at AS takeover_at",
        "holder.seq AS takeover_seq",
        "newest_title",
        "newest_title <> holder.title AS is_stale",
    )


def build_slot_history(rows: DataFrame) -> DataFrame:
    """Return each slot tenure with its previous title, time range and kept/rejected row counts."""
    tenures = (
        with_tenure(get_slot_candidates(rows), find_hot_candidate_slots(rows))
        .selectExpr(*SLOT_KEY, "reign.*", "title = reign.title AS kept")
        .groupBy(*SLOT_KEY, "seq", "title", "seen_at")
        .agg(
            F.expr("count_if(kept) AS n_kept"),
            F.expr("count_if(NOT kept) AS n_refused"),
        )
    )
    history = with_window_columns(
        checkpoint(tenures),
        SLOT_KEY,
        ["seq"],
        earlier=row_index(),
        previous_title=last_before("title"),
        ended_at=next_value("seen_at"),
    )
    return history.selectExpr(
        *SLOT_KEY,
        "earlier + 1 AS reign_no",
        "title",
        "previous_title",
        "seq AS takeover_seq",
        "seen_at AS started_at",
        "ended_at",
        "n_kept",
        "n_refused",
    )
