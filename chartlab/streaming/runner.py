"""Helpers for starting streaming queries with a checkpoint and trigger.

The checkpoint is stored in the job's output directory because the tables there are written by
batch ID, so the two must be kept together. With an `interval` such as '55 minutes', a job runs
immediately and then on that interval; without one, it processes the available data and stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartlab.sinks.folders import Folder
from chartlab.sinks.tables import KeyedTable, MergedTable


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID; a restart may replay the last one."""
    checkpoint_dir = Folder(stream.sparkSession, f"{output}/checkpoint")
    Folder(stream.sparkSession, output).claim(checkpoint_dir)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )


def drain(batch_df: DataFrame) -> None:
    """Send an already written batch to the noop sink; Spark only commits state for rows it read."""
    batch_df.write.format("noop").mode("append").save()


class StreamingAggregate:
    """A stateful aggregation whose changed rows are upserted into `output/table`.

    Suited to keys such as titles or videos, whose cardinality does not grow every hour. Rows are
    partially aggregated before they reach the state store, so a hot key costs one row per task.
    """

    keys: list[str]
    schema: str

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.table = KeyedTable(spark, f"{output}/table", self.schema, self.keys)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream into rows that match `schema`."""
        raise NotImplementedError

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return for_each_batch(
            self.aggregate(stream), self._store, self._output, interval, "update"
        )

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            drain(changes)
        else:
            self.table.apply(changes, batch_id)


class StreamingRollup:
    """Maintains totals per time bucket in `output/table`, including arbitrarily late rows.

    A windowed aggregation must either drop rows behind a watermark or keep unbounded state.
    Instead, each batch appends its partial aggregates, and the table merges them per bucket.
    """

    schema: str

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.table = MergedTable(spark, f"{output}/table", self.schema, self.add_up)

    def totals_of_each(self, stream: DataFrame) -> DataFrame:
        """Map each input row to a partial aggregate that matches `schema`."""
        raise NotImplementedError

    def add_up(self, totals: DataFrame) -> DataFrame:
        """Merge partial aggregates by key."""
        raise NotImplementedError

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        return for_each_batch(
            self.totals_of_each(stream), self._store, self._output, interval
        )

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()

    def _store(self, totals: DataFrame, batch_id: int) -> None:
        self.table.apply(self.add_up(totals), batch_id)
