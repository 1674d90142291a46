"""Materialize intermediate results to shared storage so that they survive executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chartlab.session import settings
from chartlab.sinks.folders import Folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows may be megabytes wide, so the writer must check its buffer size from the first row on.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}


class BucketSpec(NamedTuple):
    """Bucketing layout that lets a table be grouped or joined by `key` without a shuffle."""

    key: str
    n_buckets: int


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chartlab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory for the outputs of a one-off run."""
    return f"{get_checkpoint_dir(spark)}/chartlab/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as a Parquet table under the checkpoint directory and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size.
    Upstream shuffle files are cleaned up immediately, since they are no longer needed.
    """
    path = new_work_dir(rows.sparkSession, label)
    _write(rows, path)
    return _read(rows, path)


class AppendableTable:
    """A new bucketed table under the checkpoint directory, built by incremental appends."""

    def __init__(self, spark: SparkSession, label: str, buckets: BucketSpec):
        self._folder = Folder(spark, new_work_dir(spark, label))
        self._buckets = buckets
        self._folder.commit("table", 0, lambda path: Folder(spark, path).create())

    def add(self, rows: DataFrame) -> DataFrame:
        """Append `rows`, materializing them as `stored` does, and return the full table."""
        path = self._folder.part("table", 0)
        _write(rows, path, self._buckets)
        return _read(rows, path, self._buckets)

    def discard(self) -> None:
        """Delete the table. Call this only after all reads have finished."""
        self._folder.discard_own("table", below=1)


@contextmanager
def scratch_tables(
    spark: SparkSession, label: str, buckets: BucketSpec | None = None
) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    folder = Folder(spark, new_work_dir(spark, label))
    table_ids = itertools.count()

    def materialize(rows: DataFrame) -> DataFrame:
        table_id = next(table_ids)
        folder.commit("table", table_id, lambda path: _write(rows, path, buckets))
        return _read(rows, folder.part("table", table_id), buckets)

    try:
        yield materialize
    finally:
        folder.discard_own("table", below=next(table_ids))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across writes until the context exits; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write(rows: DataFrame, path: str, buckets: BucketSpec | None = None) -> None:
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        if buckets is None:
            rows.write.options(**_PARQUET_OPTIONS).parquet(path)
        else:
            with _temporary_bucketed_table(rows, path, buckets) as table_name:
                rows.write.insertInto(table_name)


def _read(like: DataFrame, path: str, buckets: BucketSpec | None = None) -> DataFrame:
    if buckets is None:
        return like.sparkSession.read.schema(like.schema).parquet(path)
    with _temporary_bucketed_table(like, path, buckets) as table_name:
        return like.sparkSession.table(table_name)


@contextmanager
def _temporary_bucketed_table(
    like: DataFrame, path: str, buckets: BucketSpec
) -> Iterator[str]:
    """Temporarily register `path` as a table, since bucketing metadata lives only in the catalog."""
    spark = like.sparkSession
    table_name = f"spark_catalog.default.chartlab_{uuid.uuid4().hex}"
    options = ", ".join(
        f"{key!r} = {value!r}" for key, value in _PARQUET_OPTIONS.items()
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    spark.sql(
        f"CREATE TABLE {table_name} ({like.schema.toNullable().toDDL()}) USING parquet"
        f" CLUSTERED BY ({buckets.key}) INTO {min(buckets.n_buckets, max_buckets)} BUCKETS"
        f" OPTIONS ({options}) LOCATION {path!r}"
    )
    try:
        yield table_name
    finally:
        # The table is external, so dropping it does not delete its data files.
        spark.sql(f"DROP TABLE {table_name}")
