"""Tests for slot takeovers and both pruning strategies against a row-by-row reference model."""

import random
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from chartlab import schemas
from chartlab.operators import takeovers
from chartlab.plans.pruning import holder_history, holder_tenure
from chartlab.records.chart_rows import get_slot_candidates, find_hot_candidate_slots
from chartlab.session import settings
from tests.support import (
    LARGE_SCALE_CONF,
    chart_row,
    create_df,
    reference_pruning,
    values,
)

logs = st.lists(
    st.tuples(st.integers(1, 2), st.sampled_from("ABC"), st.integers(0, 9)), max_size=60
)


def to_candidates(log):
    """Convert (position, title, time) tuples to candidate rows sorted by slot and arrival order."""
    rows = [
        dict(chart_id=1, position=position, seq=seq, title=title, seen_at=time)
        for seq, (position, title, time) in enumerate(log)
    ]
    return sorted(rows, key=lambda row: row["position"])


def run_in_batches(filter_fn, candidates, batch_size):
    batches = (
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in batched(candidates, batch_size)
    )
    return [row for batch in filter_fn(batches) for row in batch.to_pylist()]


def expected_tenures(candidates):
    """Map each candidate's `seq` to the `seq` of its slot's latest takeover as of that row."""
    holders, tenures = {}, {}
    for candidate in candidates:
        holder = holders.setdefault(candidate["position"], candidate)
        if (
            candidate["title"] != holder["title"]
            and candidate["seen_at"] > holder["seen_at"]
        ):
            holders[candidate["position"]] = candidate
        tenures[candidate["seq"]] = holders[candidate["position"]]["seq"]
    return tenures


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(logs, st.integers(1, 20), st.integers(1, 5))
def test_prefilter_preserves_takeovers_for_any_range_size(log, range_size, batch_size):
    candidates = to_candidates(log)
    prefiltered = [
        row
        for chunk in batched(candidates, range_size)
        for row in run_in_batches(takeovers.possible_winners, chunk, batch_size)
    ]
    for rows in (candidates, prefiltered):
        takeover_seqs = {
            row["seq"] for row in run_in_batches(takeovers.winners, rows, batch_size)
        }
        assert takeover_seqs == set(expected_tenures(candidates).values())


def test_prefilter_keeps_at_most_two_rows_per_second():
    rng = random.Random(1)
    candidates = to_candidates(
        (1, rng.choice("ABCDEF"), n // 1000) for n in range(20_000)
    )
    assert len(run_in_batches(takeovers.possible_winners, candidates, 4096)) <= 2 * 20


@pytest.mark.parametrize("conf", [{}, LARGE_SCALE_CONF], ids=["ordinary", "hot"])
def test_each_row_is_assigned_its_active_tenure(spark, conf):
    rng = random.Random(2)
    positions = [1, 1, 1, *range(2, 9)]
    candidates = to_candidates(
        (rng.choice(positions), rng.choice("ABC"), n // 9 - rng.choice([0, 0, 3]))
        for n in range(300)
    )
    rows = [
        chart_row(row["seq"], row["title"], row["seen_at"], row["position"])
        for row in candidates
    ]
    rng.shuffle(rows)
    with settings(spark, conf):
        chart_df = create_df(spark, rows, schemas.CHART_ROWS)
        tenure_df = takeovers.with_tenure(
            get_slot_candidates(chart_df), find_hot_candidate_slots(chart_df)
        )
        assert dict(values(tenure_df, "seq", "reign.seq")) == expected_tenures(
            candidates
        )
        assert values(holder_tenure(chart_df), "row_seq") == reference_pruning(rows)


@pytest.mark.parametrize("conf", [{}, LARGE_SCALE_CONF], ids=["ordinary", "hot"])
def test_takeovers_match_reference_model_on_random_logs(spark, conf):
    rng = random.Random(3)
    log = []
    for position in range(2000):
        titles, (rows_per_second, lateness) = rng.choice(
            ["AB", "AAAB", "ABC"]
        ), rng.sample(range(1, 6), 2)
        for n in range(2000 if position < 3 else rng.randrange(30)):
            time = n // rows_per_second - rng.choice([0, 0, 0, lateness])
            log.append((position, rng.choice(titles), time))
    candidates = to_candidates(log)
    candidates_df = create_df(
        spark,
        candidates,
        "chart_id bigint, position int, seq bigint, title string, seen_at int",
    )
    with settings(spark, conf):
        tenure_df = takeovers.with_tenure(
            candidates_df, hot_slots := takeovers.find_hot_slots(candidates_df)
        )
        holders = values(
            takeovers.get_current_holders(candidates_df, hot_slots),
            "position",
            "holder.seq",
            "ousted",
        )
        assert dict(values(tenure_df, "seq", "reign.seq")) == expected_tenures(
            candidates
        )
    tenures = expected_tenures(candidates)
    first, last = (
        {row["position"]: tenures[row["seq"]] for row in candidates[::step]}
        for step in (-1, 1)
    )
    assert holders == [
        (position, seq, seq != first[position]) for position, seq in last.items()
    ]


def test_in_order_rows_bypass_python_udf(spark, monkeypatch):
    def assert_no_rows(batches):
        assert not sum(map(len, batches))
        yield from ()

    monkeypatch.setattr(takeovers, "winners", assert_no_rows)
    rows = [
        chart_row(seq, title, seq - (seq == 1)) for seq, title in enumerate("AABCCA")
    ]
    candidates_df = get_slot_candidates(create_df(spark, rows, schemas.CHART_ROWS))
    assert values(
        takeovers.find_takeovers(
            candidates_df, takeovers.find_hot_slots(candidates_df)
        ),
        "seq",
    ) == [0, 2, 3, 5]


def test_history_and_tenure_pruning_edge_cases(spark):
    # Each case lists (title, time) rows, then the indices kept by holder_history and holder_tenure.
    cases = {
        "a tie keeps the holder": ([("A", 1), ("B", 1)], [0], [0]),
        "the holder's rows do not move the time": (
            [("A", 1), ("A", 5), ("B", 3)],
            [2],
            [2],
        ),
        "a title returns": ([("A", 1), ("B", 2), ("A", 3)], [0, 2], [2]),
        "refused, then accepted": ([("B", 3), ("A", 3), ("A", 4)], [1, 2], [2]),
        "a late row of the holder": ([("A", 5), ("A", 1), ("B", 3)], [0, 1], [0, 1]),
        "no readable time": ([("A", "bad"), ("B", "")], [0, 1], []),
        "the holder's unreadable row": (
            [("A", "bad"), ("B", "bad"), ("A", 1)],
            [0, 2],
            [2],
        ),
        "no title": ([("A", 1), (None, 2)], [0], [0]),
    }
    rows = [
        chart_row(10 * position + row_index, title, time, position)
        for position, (log, _, _) in enumerate(cases.values())
        for row_index, (title, time) in enumerate(log)
    ]
    chart_df = create_df(spark, rows, schemas.CHART_ROWS)
    retained_seqs = [
        values(prune(chart_df), "row_seq") for prune in (holder_history, holder_tenure)
    ]
    for position, (name, (_, *expected)) in enumerate(cases.items()):
        retained_indices = [
            [seq % 10 for seq in seqs if seq // 10 == position]
            for seqs in retained_seqs
        ]
        assert retained_indices == expected, name
