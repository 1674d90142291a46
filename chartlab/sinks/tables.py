"""Parquet tables that are either fully overwritten or written incrementally in batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlab.sinks.folders import Folder

_GROWTH_PER_SNAPSHOT = 0.2


def list_superseded_parts(spark: SparkSession, path: str) -> list[str]:
    """List table folders that new readers no longer use. Jobs only delete those from their run."""
    folder = Folder(spark, path)
    snapshots = folder.numbers("snapshot")
    superseded = {
        "version": folder.numbers("version")[:-1],
        "snapshot": snapshots[:-1],
        "batch": [
            n for n in folder.numbers("batch") if snapshots and n <= snapshots[-1]
        ],
    }
    return [
        folder.part(kind, number)
        for kind, numbers in superseded.items()
        for number in numbers
    ]


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _writer(self, df: DataFrame) -> Callable[[str], None]:
        return df.select(*self._schema.names).write.parquet

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(*paths)


class VersionedTable(_Table):
    """A table whose current data is in its latest `version=N` folder."""

    def replace(self, df: DataFrame) -> int:
        """Write `df` as the next version and return its 1-based version number."""
        return self._folder.add_version(self._writer(df))

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        latest = self._folder.numbers("version")[-1:]
        return self._scan([self._folder.part("version", number) for number in latest])


class BatchTable(_Table):
    """An append-only table of `batch=N` folders; writes are idempotent per batch ID.

    A job with a configurable table location passes its output folder as `owner`, so that batch
    IDs from different jobs cannot collide.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, owner: str | None = None
    ):
        super().__init__(spark, path, schema)
        if owner and not path.startswith(f"{owner}/"):
            self._folder.claim(Folder(spark, owner))

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._folder.numbers("batch")

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return Folder(self._spark, self._folder.part("batch", batch_id)).exists()

    def next_batch(self) -> int:
        """Return the next batch ID, or 0 for an empty table."""
        return max(self.batches(), default=-1) + 1

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write `df` as `batch_id` (default: the next ID), unless it is already committed."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        if not self.has(batch_id):
            self._folder.commit("batch", batch_id, self._writer(df))

    def append_in_order(self, df: DataFrame, batch_id: int, order_col: str) -> None:
        """Append `df` range-partitioned by `order_col`, so a stream reads the files in order."""

        def write(staging_path: str) -> None:
            self._writer(df.repartitionByRange(order_col))(staging_path)
            self._folder.date_in_order(staging_path)

        if not self.has(batch_id):
            self._folder.commit("batch", batch_id, write)

    def discard_own(self) -> None:
        """Delete the batches written by this instance."""
        self._folder.discard_own("batch", below=self.next_batch())

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        numbers = self.batches() if batch_ids is None else batch_ids
        return self._scan([self._folder.part("batch", number) for number in numbers])


class MergedTable(_Table):
    """A merge-on-read table, updated by appending batches in increasing ID order.

    `merge` resolves stored rows into current rows and must accept its own output as input.
    Compaction writes the result as `snapshot=N`, which readers use in place of all batches up to
    N. It is considered every `snapshot_every` batches and runs once they have grown the table by
    20%, which bounds write amplification.

    Files are sorted by `cluster_by`, which lets a filter on that column skip most of their pages.
    Set `batches_are_merged` if batches arrive pre-merged, so a single-batch table skips the merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 20,
        cluster_by: str | None = None,
        batches_are_merged: bool = False,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._snapshot_every = snapshot_every
        self._cluster_by = cluster_by
        self._batches_are_merged = batches_are_merged

    def last_batch(self) -> int | None:
        """Return the ID of the last applied batch, if any."""
        snapshot_ids, batch_ids = self._live_parts()
        return max(snapshot_ids + batch_ids, default=None)

    def has(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been applied."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write `changes` as `batch_id`, unless it is already applied."""
        if self.has(batch_id):
            return
        self._store("batch", batch_id, changes)
        snapshot_ids, batch_ids = self._live_parts()
        if len(batch_ids) % self._snapshot_every == 0 and self._has_grown(
            snapshot_ids, batch_ids
        ):
            self.compact()

    def is_compact(self) -> bool:
        """Return whether the active files contain exactly the current rows."""
        snapshot_ids, batch_ids = self._live_parts()
        return not batch_ids or (
            self._batches_are_merged and len(snapshot_ids + batch_ids) == 1
        )

    def compact(self) -> None:
        """Write the current rows as a snapshot, unless the table is already compact."""
        if self.is_compact():
            return
        snapshot_ids, batch_ids = self._live_parts()
        self._store("snapshot", batch_ids[-1], self._merge(self.stored()))
        # Retain the files that were just superseded for in-flight readers.
        for previous_id in snapshot_ids:
            self._folder.discard_own("snapshot", below=previous_id)
            self._folder.discard_own("batch", below=previous_id + 1)

    def stored(self) -> DataFrame:
        """Read the latest snapshot and all later batches without merging them."""
        snapshot_ids, batch_ids = self._live_parts()
        return self._scan(
            [self._folder.part("snapshot", number) for number in snapshot_ids]
            + [self._folder.part("batch", number) for number in batch_ids]
        )

    def read(self) -> DataFrame:
        """Read the current rows, merging if needed."""
        return self.stored() if self.is_compact() else self._merge(self.stored())

    def _store(self, kind: str, number: int, df: DataFrame) -> None:
        clustered = (
            df.sortWithinPartitions(self._cluster_by) if self._cluster_by else df
        )
        self._folder.commit(kind, number, self._writer(clustered))

    def _has_grown(self, snapshot_ids: list[int], batch_ids: list[int]) -> bool:
        added_size = self._folder.size("batch", batch_ids)
        return added_size >= _GROWTH_PER_SNAPSHOT * self._folder.size(
            "snapshot", snapshot_ids
        )

    def _live_parts(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._folder.numbers("snapshot")[-1:]
        batch_ids = self._folder.numbers("batch")
        return snapshot_ids, [
            n for n in batch_ids if not snapshot_ids or n > snapshot_ids[0]
        ]


class KeyedTable(MergedTable):
    """An upsert table that keeps the row from the latest batch for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: list[str],
        snapshot_every: int = 20,
    ):
        super().__init__(
            spark, path, f"{schema}, batch_no bigint", self.newest, snapshot_every
        )
        self._keys = keys

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert `changes` (one row per key) as `batch_id`, unless it is already applied."""
        super().apply(
            changes.withColumn("batch_no", F.lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return super().read().drop("batch_no")

    def newest(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df` by key, keeping the row with the highest `batch_no`."""
        latest_row = F.max_by(F.struct(*self._schema.names), "batch_no").alias("row")
        return df.groupBy(*self._keys).agg(latest_row).select("row.*")
