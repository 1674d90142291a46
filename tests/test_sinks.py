"""Tests for table sinks: atomic writes, idempotent replays and cleanup limited to owned files."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartlab.sinks.documents import open_index
from chartlab.sinks.tables import (
    BatchTable,
    KeyedTable,
    VersionedTable,
    list_superseded_parts,
)
from tests.support import create_df, values

PAIRS_SCHEMA = "key string, n bigint"


def list_file_names(directory):
    return sorted(path.name for path in Path(directory).iterdir())


def create_failing_df(spark):
    return spark.range(0, 40, 1, 4).where(
        F.assert_true(F.col("id") < 39, "midway").isNull()
    )


def test_failed_write_preserves_previous_version(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    assert table.read().isEmpty()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="midway"):
        table.replace(create_failing_df(spark))
    assert values(table.read(), "id") == [0, 1]


def test_overwriting_table_from_itself_does_not_affect_existing_readers(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    table.replace(spark.range(3))
    previous_df = table.read()
    table.replace(table.read().where("id > 0"))
    assert (values(previous_df, "id"), values(table.read(), "id")) == (
        [0, 1, 2],
        [1, 2],
    )


def test_cleanup_removes_only_versions_written_by_current_run(spark, output):
    VersionedTable(spark, output, "id bigint").replace(spark.range(1))
    Path(output, "notes.txt").write_text("not part of the table")
    reopened_table = VersionedTable(spark, output, "id bigint")
    for _ in range(3):
        reopened_table.replace(spark.range(1))
    assert list_file_names(output) == [
        "notes.txt",
        "version=1",
        "version=3",
        "version=4",
    ]
    assert list_superseded_parts(spark, output) == [
        f"{output}/version=1",
        f"{output}/version=3",
    ]


def test_batch_append_is_atomic_and_idempotent(spark, output):
    table = BatchTable(spark, output, "id bigint")
    with pytest.raises(Exception, match="midway"):
        table.append(create_failing_df(spark), 0)
    assert table.read().isEmpty()
    table.append(spark.range(2), 0)
    table.append(spark.range(5), 0)
    table.append(spark.range(1))
    assert (table.batches(), values(table.read(), "id")) == ([0, 1], [0, 0, 1])
    assert list_superseded_parts(spark, output) == []


def test_shared_directory_rejects_different_owner(spark, output, tmp_path):
    for _ in range(2):
        BatchTable(spark, output, "id bigint", owner=f"{tmp_path}/first")
    with pytest.raises(RuntimeError, match="another job"):
        BatchTable(spark, output, "id bigint", owner=f"{tmp_path}/second")


def test_small_batches_do_not_rewrite_large_table(spark, output):
    table = KeyedTable(spark, output, PAIRS_SCHEMA, ["key"], snapshot_every=1)
    for batch_id, size in enumerate([20_000, 1, 1, 10_000]):
        table.apply(
            spark.range(size).selectExpr("md5(string(id)) AS key", "id AS n"), batch_id
        )
    assert [name for name in list_file_names(output) if "snapshot" in name] == [
        "snapshot=0",
        "snapshot=3",
    ]


def test_snapshots_preserve_upsert_results(spark, output):
    table = KeyedTable(spark, output, PAIRS_SCHEMA, ["key"], snapshot_every=2)
    expected = {}
    for batch_id in range(5):
        changes = {"always": batch_id, f"key {batch_id % 3}": batch_id}
        table.apply(create_df(spark, changes.items(), PAIRS_SCHEMA), batch_id)
        table.apply(
            create_df(spark, [("replayed", 0)], PAIRS_SCHEMA), max(batch_id - 1, 0)
        )
        expected |= changes
        assert dict(values(table.read(), "key", "n")) == expected
    active_parts = set(list_file_names(output)) - {
        Path(path).name for path in list_superseded_parts(spark, output)
    }
    assert active_parts == {"snapshot=3", "batch=4"}
    assert "batch=0" not in list_file_names(output)


def test_connector_receives_schema_fields_and_options(spark, output):
    index = open_index(
        spark, f"connector:json:{output}?ignoreNullFields=false", PAIRS_SCHEMA
    )
    index.append(
        create_df(
            spark, [("a", None, "extra")], f"{PAIRS_SCHEMA}, other string"
        ).coalesce(1)
    )
    (file,) = Path(output).glob("*.json")
    assert json.loads(file.read_text()) == {"key": "a", "n": None}
