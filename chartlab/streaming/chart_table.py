"""The incrementally maintained chart table, pruned after every record.

Each batch only needs the current holders of the slots it touches, which it looks up in a small
keyed table. It writes only the rows that remain after pruning, each tagged with the time its title
took over the slot. That time increases with every takeover, so rows from earlier tenures are
filtered out on read immediately. The next snapshot removes them from the files, so no batch has to
rewrite the table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab import schemas
from chartlab.checkpoints import checkpoint
from chartlab.operators.skew import (
    lookup_join,
    lookup_join_stored,
    filter_by_batch_keys,
)
from chartlab.operators.takeovers import (
    MIN_SEQ,
    SLOT_KEY,
    get_current_holders,
    find_hot_slots,
)
from chartlab.records.chart_rows import filter_valid_time
from chartlab.sinks.tables import KeyedTable, MergedTable

COLUMNS = ["origin", "seq", "chart_id", *schemas.RECORD_FIELDS]
# `ousted` is only set on takeover rows and indicates whether the slot had a previous holder.
_STORED_SCHEMA = f"""
    origin string, seq bigint, chart_id bigint, {schemas.RECORD},
    held_since timestamp_ntz, ousted boolean
"""
_HOLDERS_SCHEMA = "chart_id bigint, position int, title string, seen_at timestamp_ntz"
# Bootstrap rows precede the first streaming batch, whose ID is 0.
_BOOTSTRAP_BATCH = -1


def arrival_order() -> Column:
    """Return the table's sort key: bootstrap rows first, then streamed rows, each by `seq`."""
    return F.expr("struct(origin = 'stream', seq)")


class ChartTable:
    """Pruned chart rows; `seq` is `row_seq` for `origin` 'stored' and `msg_offset` for 'stream'."""

    def __init__(self, spark: SparkSession, path: str, snapshot_every: int = 20):
        self._table = MergedTable(
            spark,
            path,
            _STORED_SCHEMA,
            _prune_rows,
            snapshot_every,
            "ousted",
            batches_are_merged=True,
        )
        self._holders = KeyedTable(
            spark, f"{path}/_holders", _HOLDERS_SCHEMA, SLOT_KEY, snapshot_every
        )

    def exists(self) -> bool:
        """Return whether the table has been bootstrapped or appended to."""
        return self._table.last_batch() is not None

    def is_compact(self) -> bool:
        """Return whether the active files contain exactly the pruned table."""
        return self._table.is_compact()

    def compact(self) -> None:
        """Write the pruned table as a snapshot, unless it is already compact."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Read the pruned table as of the last committed batch."""
        return self._table.read().select(*COLUMNS)

    def as_chart_rows(self) -> DataFrame:
        """Return the pruned table with a unified `row_seq`, as batch jobs and reports expect."""
        seq_bounds = self._table.stored().selectExpr(
            "coalesce(max(seq) FILTER (WHERE origin = 'stored'), 0)",
            "coalesce(min(seq) FILTER (WHERE origin = 'stream'), 0)",
        )
        last_stored, first_streamed = seq_bounds.first()
        offset = F.when(
            F.col("origin") == "stream", last_stored + 1 - first_streamed
        ).otherwise(0)
        row_seq = (F.col("seq") + offset).alias("row_seq")
        return self.read().select(row_seq, "chart_id", *schemas.RECORD_FIELDS)

    def adopt(self, pruned_df: DataFrame) -> None:
        """Bootstrap the table from chart rows that have been pruned once.

        They are written with a null `held_since`, which denotes the slot's first tenure.
        """
        null_cols = [
            "CAST(NULL AS timestamp_ntz) AS held_since",
            "boolean(NULL) AS ousted",
        ]
        df = pruned_df.selectExpr(
            "*", "'stored' AS origin", "row_seq AS seq", *null_cols
        )
        self._table.apply(df, _BOOTSTRAP_BATCH)

    def append(self, records: DataFrame, batch_id: int) -> None:
        """Append records in `msg_offset` order, pruning after each; idempotent per `batch_id`.

        Holders are written last, so retrying a partially written batch gives the same result.
        """
        if self._holders.has(batch_id):
            return
        if self._table.last_batch() == _BOOTSTRAP_BATCH:
            self._holders.apply(
                _get_initial_holders(self._table.stored()), _BOOTSTRAP_BATCH
            )
        df = records.selectExpr("msg_offset AS seq", "chart_id", *schemas.RECORD_FIELDS)
        hot_slots = find_hot_slots(df)
        holders = checkpoint(
            get_current_holders(
                filter_valid_time(df), hot_slots, self._sitting_holders(df)
            )
        )
        joined = lookup_join_stored(
            filter_valid_time(df), holders, SLOT_KEY, hot=hot_slots
        )
        pruned_df = joined.where(
            "title = holder.title AND seq >= holder.seq"
        ).selectExpr(
            *df.columns,
            "'stream' AS origin",
            "holder.seen_at AS held_since",
            "if(seq = holder.seq, ousted, NULL) AS ousted",
        )
        self._table.apply(pruned_df, batch_id)
        changed_holders = holders.where(F.col("holder.seq") > MIN_SEQ)
        self._holders.apply(changed_holders.select(*SLOT_KEY, "holder.*"), batch_id)

    def _sitting_holders(self, df: DataFrame) -> DataFrame | None:
        if self._holders.last_batch() is None:
            return None
        return self._holders.newest(
            filter_by_batch_keys(self._holders.stored(), df, SLOT_KEY)
        ).drop("batch_no")


def _get_initial_holders(df: DataFrame) -> DataFrame:
    """Return each slot's first row with a valid time; pruning already removed other titles."""
    first_row = F.min(F.struct("seq", "title", "seen_at")).alias("first")
    return (
        filter_valid_time(df)
        .groupBy(*SLOT_KEY)
        .agg(first_row)
        .select(*SLOT_KEY, "first.*")
    )


def _prune_rows(stored: DataFrame) -> DataFrame:
    last_takeover = F.expr("max(struct(held_since, title, ousted)) AS holder")
    holders = stored.where("ousted IS NOT NULL").groupBy(*SLOT_KEY).agg(last_takeover)
    in_current_tenure = "coalesce(held_since = holder.held_since, NOT holder.ousted)"
    is_current = f"holder IS NULL OR (title = holder.title AND {in_current_tenure})"
    return (
        lookup_join(stored, holders, SLOT_KEY, "left")
        .where(is_current)
        .select(*stored.columns)
    )
