"""Test that a merge shuffles only the rows its messages can affect. All input is synthetic."""

from chartlab import schemas
from chartlab.plans.loading import merge_messages
from tests.support import chart_row, create_df, logged_events, message, values


def test_unmatched_target_rows_are_not_shuffled(spark, output, as_if_huge):
    rows = [
        *(chart_row(seq, "old", seq) for seq in range(5000)),
        chart_row(5000, "", 0, id=None),
    ]
    messages = [message(offset, id=4990 + offset) for offset in range(20)]
    target_df = create_df(spark, rows, schemas.CHART_ROWS)
    topic_df = create_df(spark, messages, schemas.MESSAGES)
    with logged_events(spark, "TaskEnd") as tasks:
        merged_df = merge_messages(target_df, topic_df, output)
    shuffle_metrics = [task["Task Metrics"]["Shuffle Write Metrics"] for task in tasks]
    assert sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics) < 500
    outcome_counts = values(merged_df.groupBy("outcome").count(), "outcome", "count")
    assert outcome_counts == [("inserted", 10), ("kept", 4991), ("updated", 10)]


def test_merge_with_no_messages_keeps_all_rows(spark, output):
    target_df = create_df(
        spark, [chart_row(1, "a", 0), chart_row(2, "b", 0, id=None)], schemas.CHART_ROWS
    )
    merged_df = merge_messages(
        target_df, create_df(spark, [], schemas.MESSAGES), output
    )
    assert values(merged_df, "row_seq", "outcome") == [(1, "kept"), (2, "kept")]
