"""Track the current holder of every chart position from a stream of chart rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlab.checkpoints import checkpoint
from chartlab.operators.skew import filter_by_batch_keys
from chartlab.operators.takeovers import MIN_SEQ, SLOT_KEY, find_hot_slots, with_tenure
from chartlab.records.chart_rows import get_slot_candidates
from chartlab.sinks.tables import KeyedTable
from chartlab.streaming.runner import for_each_batch

_HOLDERS_SCHEMA = """
    chart_id bigint, position int, title string, takeover_at timestamp_ntz, takeover_seq bigint,
    n_takeovers bigint, n_refused bigint
"""


class SlotHolders:
    """Upserts the slots that each batch touches into `output/table`.

    The table serves as the job's state. Spark's keyed state would send all of a slot's rows to one
    task, unsorted; instead, the stored holder is ordered ahead of the batch's candidates.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.table = KeyedTable(spark, f"{output}/table", _HOLDERS_SCHEMA, SLOT_KEY)

    def start(
        self, chart_rows: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job."""
        return for_each_batch(
            get_slot_candidates(chart_rows), self._update, self._output, interval
        )

    def read(self) -> DataFrame:
        """Read each slot's latest takeover, with counts of takeovers and rejected candidates."""
        return self.table.read()

    def _update(self, candidates: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        state = self.table.stored()
        if self.table.last_batch() is not None:
            state = checkpoint(
                self.table.newest(filter_by_batch_keys(state, candidates, SLOT_KEY))
            )
        previous_holders = state.selectExpr(
            *SLOT_KEY, "title", "takeover_at AS seen_at"
        )
        slot_stats = (
            with_tenure(candidates, find_hot_slots(candidates), previous_holders)
            .groupBy(*SLOT_KEY)
            .agg(
                F.max("reign").alias("holder"),
                F.expr(
                    f"count_if(seq = reign.seq AND seq > {MIN_SEQ}) AS new_takeovers"
                ),
                F.expr("count_if(title <> reign.title) AS new_refusals"),
            )
        )
        changes = slot_stats.join(state, SLOT_KEY, "left").selectExpr(
            *SLOT_KEY,
            "holder.title",
            "holder.seen_at AS takeover_at",
            "if(new_takeovers > 0, holder.seq, takeover_seq) AS takeover_seq",
            "coalesce(n_takeovers, 0) + new_takeovers AS n_takeovers",
            "coalesce(n_refused, 0) + new_refusals AS n_refused",
        )
        self.table.apply(changes, batch_id)
