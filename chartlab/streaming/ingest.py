"""Consume the record topic into the pruned chart table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlab import schemas
from chartlab.checkpoints import cached
from chartlab.functions.times import to_utc_ntz
from chartlab.records import messages
from chartlab.sinks.documents import open_index
from chartlab.sinks.tables import BatchTable
from chartlab.streaming.chart_table import ChartTable
from chartlab.streaming.runner import for_each_batch

RAW_RECORDS_SCHEMA = (
    f"msg_offset bigint, chart_id bigint, {schemas.RECORD}, document string"
)


class Ingest:
    """Ingests messages into the pruned `output/table`; invalid ones go to `output/quarantine`.

    If `raw_index` is set, every valid record is also indexed there unchanged, with the full message
    as `document`. Writes are idempotent per batch ID, so a restart completes any outputs that an
    interrupted batch missed. Rows are timestamped with the message time, which makes replays
    deterministic, or with processing time if `own_clock` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        raw_index: str | None = None,
        own_clock: bool = False,
    ):
        self._output = output
        self._own_clock = own_clock
        self.table = ChartTable(spark, f"{output}/table")
        self.quarantine = BatchTable(
            spark, f"{output}/quarantine", messages.BAD_MESSAGES_SCHEMA
        )
        self.raw_index = (
            open_index(spark, raw_index, RAW_RECORDS_SCHEMA, output)
            if raw_index
            else None
        )

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        after_batch: Callable[[], None] = lambda: None,
    ) -> StreamingQuery:
        """Start or resume the job."""
        timestamp = (
            to_utc_ntz(F.current_timestamp()) if self._own_clock else F.col("msg_time")
        )
        decoded = messages.decode(stream_df).withColumn("clock", timestamp)
        if not self.raw_index:
            # Only quarantined messages need the raw payload, so avoid caching it for valid ones.
            decoded = decoded.withColumn(
                "value", F.expr("if(reason IS NULL, NULL, value)")
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._take_in(batch_df, batch_id)
            after_batch()

        return for_each_batch(decoded, process_batch, self._output, interval)

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Run the job until it terminates, then compact the table."""
        self.start(stream_df, interval).awaitTermination()
        self.table.compact()

    def _take_in(self, decoded: DataFrame, batch_id: int) -> None:
        with cached(decoded):
            self.quarantine.append(messages.bad(decoded), batch_id)
            if self.raw_index:
                self.raw_index.append(
                    messages.good(decoded, "string(value) AS document"), batch_id
                )
            valid_records = messages.good(
                decoded.withColumn("msg_time", F.col("clock"))
            )
            self.table.append(messages.to_stored_format(valid_records), batch_id)
