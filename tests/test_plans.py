"""Test physical plans for column pruning, predicate pushdown, and scan and shuffle counts."""

import re

import pytest

from chartlab import catalog
from chartlab.models import lines
from chartlab.records import messages
from chartlab.records.chart_rows import filter_trainable
from chartlab.records.csv_lines import parse_lines
from chartlab.sources.tables import load
from tests.support import logged_events, get_physical_plan


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: load(spark, awkward_dir, name)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_fit_lines_reads_three_columns_and_shuffles_partial_sums_once(table):
    plan = get_physical_plan(lines.fit_lines(filter_trainable(table("chart_rows"))))
    assert "ReadSchema: struct<title:string,streams:bigint,position:int>" in plan
    assert (
        "PushedFilters: [IsNotNull(title), IsNotNull(position), IsNotNull(streams)]"
        in plan
    )
    assert count_shuffles(plan) == 1 and "partial_sum" in plan


def test_fit_with_documents_adds_no_extra_shuffle(table):
    df = filter_trainable(table("chart_rows"))
    assert (
        count_shuffles(get_physical_plan(lines.fit_with_documents(df, df["row_seq"])))
        == 1
    )


def test_filters_do_not_duplicate_parsing(table):
    plan = get_physical_plan(messages.good(messages.decode(table("topic_messages"))))
    assert (
        plan.count(":true}]}") == 1
        and "Python" not in plan
        and count_shuffles(plan) == 0
    )
    assert (
        get_physical_plan(
            filter_trainable(parse_lines(table("chart_csv_lines")))
        ).count("from_csv")
        == 1
    )


def test_daily_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(
        catalog.queries()["daily_view_gainers"](spark, awkward_dir)
    )
    assert re.search(r"row_number\(\), 100, Partial", plan)


@pytest.mark.parametrize(
    "name", ["view_count_drops", "daily_view_gainers", "chart_turnover"]
)
def test_unused_nested_fields_are_pruned(spark, awkward_dir, name):
    schemas = re.findall(
        "ReadSchema: .*", get_physical_plan(catalog.queries()[name](spark, awkward_dir))
    )
    assert schemas and not any(
        "title" in schema or "likeCount" in schema for schema in schemas
    )


@pytest.mark.parametrize(
    "name", ["prune_chart_table", "slot_holders", "slot_takeovers"]
)
def test_hot_slots_require_at_most_three_scans(spark, awkward_dir, as_if_huge, name):
    def iter_scan_accumulator_ids(node):
        if "chart_rows.parquet" in node["metadata"].get("Location", ""):
            yield from (
                m["accumulatorId"] for m in node["metrics"] if "rows" in m["name"]
            )
        for child in node["children"]:
            yield from iter_scan_accumulator_ids(child)

    with logged_events(
        spark, "SQLExecutionStart", "ExecutionUpdate", "StageCompleted"
    ) as events:
        catalog.queries()[name](spark, awkward_dir).collect()
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    accumulator_ids = {
        acc_id for plan in plans for acc_id in iter_scan_accumulator_ids(plan)
    }
    stages = [event["Stage Info"] for event in events if "Stage Info" in event]
    n_scans = sum(
        acc["ID"] in accumulator_ids
        for stage in stages
        for acc in stage["Accumulables"]
    )
    assert 1 <= n_scans <= 3
