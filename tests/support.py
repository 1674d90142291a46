"""Helpers shared by the tests."""

import datetime
import io
import json
import math
import re
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlab import catalog, schemas
from chartlab.operators.skew import HOT_GROUP_ROWS

START = datetime.datetime(2024, 3, 10, 2, 0)

# Force small test datasets through the large-scale code paths.
LARGE_SCALE_CONF = {
    HOT_GROUP_ROWS: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@contextmanager
def stopped_before(target, method):
    """Simulate a crash just before `method` runs by patching it to raise, and expect the error."""
    patcher = mock.patch.object(
        target, method, side_effect=RuntimeError("stopped for the test")
    )
    with patcher, pytest.raises(Exception, match="stopped for the test"):
        yield


def append_parquet(directory, rows, schema):
    """Write tuples or dicts to a new Parquet file in `directory` and return the directory path."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, schema),
        directory / f"{len(list(directory.iterdir()))}.parquet",
    )
    return str(directory)


def to_arrow_table(rows, schema):
    """Convert tuples or dicts to an Arrow table. Fields missing from a dict become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def logged_events(spark, *kinds):
    """Capture Spark events of the given types. The yielded list is populated on exit."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    drain_listener_bus()
    events, start_offset = [], log_path.stat().st_size
    yield events
    # Run a trivial job, since the event log is only flushed when a job ends.
    spark.range(1).collect()
    drain_listener_bus()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        pattern = re.compile(rf'{{"Event":"[\w.]*({"|".join(kinds)})"'.encode())
        events.extend(
            json.loads(line)
            for line in log_file
            if pattern.match(line) and line[-1:] == b"\n"
        )


@contextmanager
def executed_plans(spark):
    """Capture the physical plans executed in the block. The yielded list is populated on exit."""
    plans = []
    with logged_events(spark, "SQLExecutionStart") as events:
        yield plans
    plans.extend(event["physicalPlanDescription"] for event in events)


def query_rows(spark, data_dir, name):
    """Collect a named query, asserting no Cartesian or nested-loop joins or row-wise Python UDFs."""
    with executed_plans(spark) as plans:
        rows = collect_dicts(catalog.queries()[name](spark, data_dir))
    assert len(plans) > 1
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    return rows


def sql_rows(data_dir, name_or_sql):
    """Run a named statement or raw SQL in DuckDB and return the rows as dicts."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in schemas.TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        is_query_name = name_or_sql.isidentifier()
        result = conn.sql(
            catalog.get_sql_statement(name_or_sql) if is_query_name else name_or_sql
        )
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected, near_zero=1e-7):
    """Assert that two lists of dicts match in any row order, within floating-point tolerance."""
    assert len(actual) == len(expected)

    def row_key(row):
        return [
            repr(value)
            for value in row.values()
            if not isinstance(value, (float, list))
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name in actual_row:
            is_stream_coef = name in ("slope", "streams_coef")
            matches = _is_close(
                actual_row[name],
                expected_row[name],
                1e-14 if is_stream_coef else near_zero,
            )
            assert matches, f"{name} differs:\n{actual_row}\n{expected_row}"


def at(seconds):
    """Return the timestamp `seconds` after START."""
    return START + datetime.timedelta(seconds=seconds)


def chart_row(seq, title, second, position=1, **overrides):
    """Build a row for chart 1. `second` is an offset from START or a raw `date_time` string."""
    date_time = str(at(second)) if isinstance(second, int) else second
    row = dict(
        row_seq=seq, chart_id=1, id=seq, date_time=date_time, title=title, artist="Ann"
    )
    return (
        row
        | dict(likes=1, comments=1, streams=100 + seq, position=position)
        | overrides
    )


def reference_pruning(rows):
    """Prune chart rows one at a time in arrival order and return the retained `row_seq` values."""
    rows_by_position = {}
    for row in sorted(rows, key=lambda row: row["row_seq"]):
        retained = rows_by_position.setdefault((row["chart_id"], row["position"]), [])
        if not retained or row["title"] == retained[0]["title"]:
            retained.append(row)
        elif row["date_time"] > retained[0]["date_time"]:
            retained[:] = [row]
    return sorted(
        row["row_seq"] for retained in rows_by_position.values() for row in retained
    )


def record(**changes):
    """Build a valid message payload with optional field overrides."""
    fields = dict(id=7, dateTime=str(START), title="Ann - Song", artist="Ann")
    return fields | dict(likes="3", comments="2", streams="100", position=1) | changes


def message(offset, second=0, **changes):
    """Build a valid message for chart 1 with optional payload overrides."""
    return offset, 1, at(second), json.dumps(record(**changes)).encode()


def entry(video_id, title="Ann - Song"):
    """Build a playlist response item."""
    return {"snippet": {"title": title, "resourceId": {"videoId": video_id}}}


def video(title="Ann - Song", views="100", likes="3", comments="2"):
    """Build a video response item."""
    statistics = {"viewCount": views, "likeCount": likes, "commentCount": comments}
    return {"snippet": {"title": title}, "statistics": statistics}


def make_poll(poll_id, second, *titles):
    """Build a playlist response for chart 1 with one video per title, plus the video responses."""
    playlist = poll_id, 1, at(second), [entry(title, title) for title in titles]
    video_responses = [
        (
            100 * poll_id + index,
            poll_id,
            title,
            at(second + 1),
            [video(title, str(second + index))],
        )
        for index, title in enumerate(titles)
    ]
    return playlist, video_responses


def _is_close(actual, expected, near_zero):
    if isinstance(actual, list) and isinstance(expected, list):
        return all(
            _is_close(a, b, near_zero) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=near_zero)
    return actual == expected


def _sort_key(row):
    return [(value is not None, value) for value in row]
