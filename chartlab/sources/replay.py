"""Replay historical data through a streaming job to backfill or rebuild its tables."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlab.checkpoints import new_work_dir
from chartlab.operators.columns import find_range_index
from chartlab.session import configure_state_store
from chartlab.sinks.folders import Folder
from chartlab.sources.tables import BYTES_PER_BATCH, spread, stream_files

_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_ROWS_PER_BATCH = 10**9
_MIN_ROWS_PER_PARTITION = 25_000
_MAX_HEAP_STATE_ROWS_PER_PARTITION = 500_000


def replay(
    start_job: Callable[..., StreamingQuery], *tables: DataFrame, batches: int = 3
) -> None:
    """Run a streaming job over stored tables, split into at least `batches` similar-sized slices.

    Each table's first column defines its arrival order. `start_job` receives one stream per table
    and its query must stop once the available input is processed. It is called once per slice and
    resumes from its checkpoint, so a micro-batch never exceeds a slice or reads a partial one.
    """
    n_rows = sum(table.count() for table in tables)
    batches = max(batches, math.ceil(n_rows / _MAX_ROWS_PER_BATCH))
    sources = [_ReplaySource(table, batches) for table in tables]
    spark = _create_replay_session(tables[0].sparkSession, n_rows)
    streams = [source.stream(spark) for source in sources]
    for slice_id in range(batches):
        for source in sources:
            source.release(slice_id)
        start_job(*streams).awaitTermination()


class _ReplaySource:
    """Stages a table as slices in one pass, then moves them to a landing folder one at a time."""

    def __init__(self, table: DataFrame, n_slices: int):
        spark, key = table.sparkSession, table.columns[0]
        work_dir = new_work_dir(spark, "replay")
        self._waiting = Folder(spark, f"{work_dir}/waiting")
        self._landed = Folder(spark, f"{work_dir}/landed")
        self._schema = table.schema
        quantiles = F.percentile_approx(
            key, [i / n_slices for i in range(n_slices)], 30 * n_slices
        )
        boundaries = (table.agg(quantiles).first()[0] or [])[1:]
        sliced = spread(table).withColumn(
            "slice", find_range_index(F.col(key), boundaries)
        )
        sliced.write.partitionBy("slice").parquet(self._waiting.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self._landed.path, self._schema)

    def release(self, slice_id: int) -> None:
        if slice_id in self._waiting.numbers("slice"):
            self._landed.move_in(
                self._waiting.part("slice", slice_id), "slice", slice_id
            )


def _create_replay_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Copy the session and size its state store for replaying `n_rows` rows.

    Adaptive query execution does not coalesce state partitions, and each one writes files in every
    batch, so the partition count is capped according to the input size.
    """
    replay_session = spark.newSession()
    inherited_conf = replay_session.conf.getAll
    for key, value in spark.conf.getAll.items() - inherited_conf.items():
        if spark.conf.isModifiable(key) or key.startswith("spark.chartlab."):
            replay_session.conf.set(key, value)
    replay_session.conf.unset(BYTES_PER_BATCH)
    n_partitions = min(
        n_rows // _MIN_ROWS_PER_PARTITION + 1, int(spark.conf.get(_PARTITIONS))
    )
    replay_session.conf.set(_PARTITIONS, n_partitions)
    if n_rows > n_partitions * _MAX_HEAP_STATE_ROWS_PER_PARTITION:
        configure_state_store(replay_session)
    return replay_session
