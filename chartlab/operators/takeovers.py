"""Takeover detection: determine which title holds each chart position.

A slot is one position of one chart. In arrival order, a slot's first row is a takeover. A later
row is a takeover if and only if it has a different title and a timestamp strictly after the last
takeover's. Rows of the current holder do not advance that timestamp, so the holder is not always
the title with the latest row: A at 1, A at 5, B at 3 ends with B.

`candidates` is a DataFrame with the non-null columns chart_id, position, seq (arrival order),
title and seen_at (in whole seconds). To resume from earlier state, pass `current_holders`: one row
per slot with its title and seen_at.

Each decision depends on the previous one, but window functions resolve most of them. After a row
that is newer than all preceding rows, its title is the holder regardless of prior state. Further
rows of that title have no effect, and if the next title also arrives with such a row, that is a
guaranteed takeover. Only the segments between guaranteed takeovers that contain late or tied
titles are processed sequentially.

A hot slot is range-partitioned into blocks by `seq`, and parallel tasks filter out the rows that
provably cannot take over. This leaves about two rows for each second that a block spans,
regardless of input volume.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlab.checkpoints import checkpoint
from chartlab.operators.skew import HotGroups, find_hot_groups

SLOT_KEY = ["chart_id", "position"]
_TENURE_FIELDS = ["seq", "title", "seen_at"]
CANDIDATE_COLUMNS = [*SLOT_KEY, *_TENURE_FIELDS]
# Sentinel `seq` that sorts a current holder before all candidates.
MIN_SEQ = -(2**63)

Batches = Iterator[pa.RecordBatch]


def find_hot_slots(df: DataFrame) -> HotGroups:
    """Detect hot slots in a DataFrame with a `seq` column. Call once and reuse the result."""
    return find_hot_groups(df, SLOT_KEY, order="seq")


def find_takeovers(
    candidates: DataFrame, hot: HotGroups, current_holders: DataFrame | None = None
) -> DataFrame:
    """Return the rows that take over their slot, along with any `current_holders`."""
    return _resolve_takeovers(
        _find_eligible_candidates(candidates, hot, current_holders), hot
    )


def get_current_holders(
    candidates: DataFrame, hot: HotGroups, current_holders: DataFrame | None = None
) -> DataFrame:
    """Return each slot's last takeover as a `holder` struct of seq, title and seen_at.

    `ousted` is true if the slot had a previous holder.
    """
    by_slot = _resolve_takeovers(
        _find_eligible_candidates(candidates, hot, current_holders).where("is_outer"),
        hot,
    ).groupBy(*SLOT_KEY)
    return by_slot.agg(
        F.max(F.struct(*_TENURE_FIELDS)).alias("holder"),
        F.expr("count(*) > 1 AS ousted"),
    )


def with_tenure(
    candidates: DataFrame, hot: HotGroups, current_holders: DataFrame | None = None
) -> DataFrame:
    """Add `reign`: the seq, title and seen_at of the last takeover up to and including each row.

    Each takeover is replicated to every block that its tenure spans, unioned with the rows and
    forward-filled.
    """
    takeovers = find_takeovers(candidates, hot, current_holders).withColumn(
        "block", hot.block
    )
    if hot:
        end_block = F.lead("block").over(Window.partitionBy(*SLOT_KEY).orderBy("seq"))
        spanned_blocks = F.sequence("block", F.coalesce(end_block, hot.last_block))
        takeovers = takeovers.withColumn("reached", spanned_blocks).withColumn(
            "block", F.explode("reached")
        )
    takeovers = takeovers.select(
        *SLOT_KEY, "block", "seq", F.struct(*_TENURE_FIELDS).alias("reign")
    )
    all_candidates = _union_current_holders(candidates, current_holders).withColumn(
        "block", hot.block
    )
    combined = all_candidates.unionByName(takeovers, allowMissingColumns=True)
    window = Window.partitionBy(*SLOT_KEY, "block").orderBy("seq", F.isnull("reign"))
    active_tenure = F.last("reign", True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return combined.select(*candidates.columns, active_tenure.alias("reign")).where(
        "title IS NOT NULL"
    )


def winners(batches: Batches) -> Batches:
    """Yield the takeovers from sorted batches. Each slot's first row must be a takeover."""
    current_slot = holder = takeover_time = None
    for batch in batches:
        indices = []
        for i, (slot, title, seen_at) in enumerate(_iter_candidates(batch)):
            if slot != current_slot or (title != holder and seen_at > takeover_time):
                current_slot = slot
                holder = title
                takeover_time = seen_at
                indices.append(i)
        yield batch.take(np.array(indices, np.int64))


def possible_winners(batches: Batches) -> Batches:
    """Yield the possible takeovers from sorted batches when each slot's prior state is unknown.

    Tracks two lower bounds on the last takeover time, valid for any prior state: `same_title_bound`
    if the last retained row's title holds the slot, and `other_title_bound` if another title does.
    """
    current_slot = last_title = same_title_bound = other_title_bound = None
    for batch in batches:
        indices = []
        for i, (slot, title, seen_at) in enumerate(_iter_candidates(batch)):
            if slot != current_slot:
                same_title_bound = -math.inf
            elif seen_at <= (
                other_title_bound if title == last_title else same_title_bound
            ):
                continue
            elif title != last_title:
                same_title_bound = min(other_title_bound, seen_at)
            current_slot = slot
            last_title = title
            other_title_bound = seen_at
            indices.append(i)
        yield batch.take(np.array(indices, np.int64))


def _union_current_holders(
    candidates: DataFrame, current_holders: DataFrame | None
) -> DataFrame:
    if current_holders is None:
        return candidates
    holder_rows = current_holders.withColumn("seq", F.lit(MIN_SEQ))
    return candidates.unionByName(holder_rows, allowMissingColumns=True)


def _resolve_takeovers(eligible: DataFrame, hot: HotGroups) -> DataFrame:
    eligible = checkpoint(eligible.drop("is_outer"))
    unresolved = eligible.where("disputed").drop("disputed")
    if hot:
        hot_rows = unresolved.where(hot.is_hot).withColumn("block", hot.block)
        unresolved = unresolved.where(~hot.is_hot).union(
            _apply_in_order(hot_rows, possible_winners, "block")
        )
    guaranteed = eligible.where("NOT disputed").select(*CANDIDATE_COLUMNS)
    return guaranteed.union(_apply_in_order(unresolved, winners, "stretch"))


def _find_eligible_candidates(
    candidates: DataFrame, hot: HotGroups, current_holders: DataFrame | None
) -> DataFrame:
    """Return the possible takeovers, starting a new segment (`stretch`) at each guaranteed one.

    A row that is not `disputed` is the only row in its segment. `is_outer` flags a slot's first
    row and its last segment, which are all that the final holder depends on.

    A block cannot see preceding blocks, so no takeover in a hot slot is guaranteed. However, after
    two consecutive rows with different titles, the earlier of their timestamps is a lower bound on
    the last takeover time. That bound (`floor`) filters out most rows.
    """
    all_candidates = _union_current_holders(
        candidates.select(*CANDIDATE_COLUMNS), current_holders
    )
    window_spec = "PARTITION BY chart_id, position, block ORDER BY seq"
    over_preceding, over_running, over_all = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
        for frame_end in ("1 PRECEDING", "CURRENT ROW", "UNBOUNDED FOLLOWING")
    )
    with_previous = all_candidates.withColumns(
        {"block": hot.block, "is_hot": hot.is_hot}
    ).selectExpr(
        "*",
        f"NOT title <=> lag(title) OVER ({window_spec}) AS changes",
        f"lag(seen_at) OVER ({window_spec}) AS time_before",
        f"NOT is_hot AND (seen_at <= max(seen_at) {over_preceding}) IS NOT TRUE AS is_newest",
    )
    last_seq_where = f"max(if({{}}, seq, NULL)) {over_preceding}".format
    with_bounds = with_previous.selectExpr(
        "*",
        f"({last_seq_where('is_newest')} >= {last_seq_where('changes')}) IS TRUE AS follows_holder",
        f"max(if(changes AND time_before IS NOT NULL, least(seen_at, time_before), NULL)) {over_preceding}"
        " AS floor",
    )
    is_ineligible = (
        "seen_at <= floor OR NOT changes AND (follows_holder OR seen_at <= time_before)"
    )
    is_guaranteed = "is_newest AND (follows_holder OR time_before IS NULL)"
    return with_bounds.where(f"({is_ineligible}) IS NOT TRUE").selectExpr(
        *CANDIDATE_COLUMNS,
        f"count_if({is_guaranteed}) {over_running} AS stretch",
        f"NOT ({is_guaranteed} AND lead({is_guaranteed}, 1, true) OVER ({window_spec})) AS disputed",
        f"time_before IS NULL OR count_if({is_guaranteed}) {over_running} = count_if({is_guaranteed}) {over_all}"
        " AS is_outer",
    )


def _apply_in_order(
    candidates: DataFrame, func: Callable[[Batches], Batches], part: str
) -> DataFrame:
    """Apply `func` in `seq` order, treating each (slot, `part`) group as a separate slot."""
    sorted_df = candidates.repartition(*SLOT_KEY, part).sortWithinPartitions(
        *SLOT_KEY, part, "seq"
    )
    return sorted_df.mapInArrow(func, candidates.schema).drop(part)


def _iter_candidates(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple[int, ...], str, int]]:
    key_columns = (
        column.to_numpy().tolist()
        for column in batch.drop_columns(_TENURE_FIELDS).columns
    )
    timestamps = batch["seen_at"].cast("int64").to_numpy().tolist()
    return zip(
        zip(*key_columns), batch["title"].to_numpy(zero_copy_only=False), timestamps
    )
