"""Streaming aggregations that monitor the record topic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlab.checkpoints import checkpoint
from chartlab.functions.times import period_start
from chartlab.records import messages
from chartlab.sinks.tables import VersionedTable
from chartlab.streaming.runner import StreamingRollup, for_each_batch


class HourlyActivity(StreamingRollup):
    """Aggregates message counts, reject counts and the maximum view count per chart and hour."""

    schema = """
        chart_id bigint, hour_start timestamp_ntz,
        n_messages bigint, n_good bigint, n_bad bigint, max_streams bigint
    """

    def totals_of_each(self, stream: DataFrame) -> DataFrame:
        decoded = messages.decode(stream).withColumn(
            "hour", period_start(F.col("msg_time"), 3600)
        )
        return decoded.selectExpr(
            "chart_id",
            "hour AS hour_start",
            "1L AS n_messages",
            "bigint(reason IS NULL) AS n_good",
            "bigint(reason IS NOT NULL) AS n_bad",
            "if(reason IS NULL, streams, NULL) AS max_streams",
        )

    def add_up(self, partial_aggs: DataFrame) -> DataFrame:
        counts = [F.sum(name).alias(name) for name in ("n_messages", "n_good", "n_bad")]
        max_streams = F.max("max_streams").alias("max_streams")
        return partial_aggs.groupBy("chart_id", "hour_start").agg(*counts, max_streams)


class PollBursts(StreamingRollup):
    """Sessionizes poll records into bursts; a gap of more than one minute ends a burst.

    A session window would require a watermark and therefore drop late messages. Instead, partial
    aggregates are stored per chart and minute, since a minute cannot span two bursts, with the
    observed positions in a bitmap of 64-bit words. Minutes are merged into bursts on read, so a
    late message can still merge two bursts.
    """

    schema = """
        chart_id bigint, minute timestamp_ntz, word int, positions bigint, last_position int,
        started_at timestamp_ntz, ended_at timestamp_ntz, n_messages bigint
    """

    def totals_of_each(self, stream: DataFrame) -> DataFrame:
        records = messages.good(messages.decode(stream))
        return records.withColumn(
            "minute", period_start(F.col("msg_time"), 60)
        ).selectExpr(
            "chart_id",
            "minute",
            "shiftright(position, 6) AS word",
            "shiftleft(1L, position % 64) AS positions",
            "position AS last_position",
            "msg_time AS started_at",
            "msg_time AS ended_at",
            "1L AS n_messages",
        )

    def add_up(self, partial_aggs: DataFrame) -> DataFrame:
        grouped = partial_aggs.groupBy("chart_id", "minute", "word")
        return grouped.agg(
            F.bit_or("positions").alias("positions"), *_burst_aggregates()
        )

    def read(self) -> DataFrame:
        """Return one row per burst, marked complete if its positions are exactly 1 to the max."""
        partial_aggs = self.table.read()
        # Each window partition has one row per minute, regardless of the chart's message volume.
        window = Window.partitionBy("chart_id").orderBy("minute")
        gap = F.col("started_at") - F.lag("ended_at").over(window)
        is_burst_start = F.coalesce(gap > F.expr("INTERVAL 60 SECONDS"), F.lit(True))
        bursts = (
            partial_aggs.groupBy("chart_id", "minute")
            .agg(*_burst_aggregates())
            .withColumn("opening", F.when(is_burst_start, F.col("minute")))
            .select(
                "chart_id",
                "minute",
                F.max("opening").over(window).alias("first_minute"),
            )
        )
        joined = partial_aggs.join(bursts, ["chart_id", "minute"])
        return (
            self.add_up(joined.withColumn("minute", F.col("first_minute")))
            .groupBy("chart_id", "minute")
            .agg(
                *_burst_aggregates(),
                F.sum(F.bit_count("positions")).alias("n_positions"),
                F.expr("any(word = 0 AND bit_get(positions, 0) = 1) AS has_zero"),
            )
            .selectExpr(
                "chart_id",
                "started_at",
                "ended_at",
                "n_messages",
                "n_positions",
                "last_position",
                "n_positions = last_position AND NOT has_zero AS is_complete",
            )
        )


class FrequentArtists:
    """Tracks the topic's heavy-hitter artists in a summary of at most `counters` entries.

    This is a Misra-Gries summary, merged batch by batch (Agarwal et al., "Mergeable Summaries").
    Counts are underestimated by at most `slack`, which stays below 1 / `counters` of all messages.
    """

    def __init__(self, spark: SparkSession, output: str, counters: int = 2000):
        self._output = output
        self._counters = counters
        schema = "artist string, n_messages bigint, n_total bigint, slack bigint, batch_no bigint"
        self.table = VersionedTable(spark, f"{output}/table", schema)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job."""
        artists = messages.good(messages.decode(stream)).select("artist")
        return for_each_batch(artists, self._absorb, self._output, interval)

    def read(self, share: float = 0.005) -> DataFrame:
        """Return the artists that may account for at least `share` of the valid messages."""
        meets_threshold = F.expr("(n_messages + slack) / n_total") >= share
        return (
            self.table.read()
            .where(meets_threshold)
            .select("artist", "n_messages", "n_total")
        )

    def _absorb(self, artists: DataFrame, batch_id: int) -> None:
        summary = self.table.read()
        previous_state = summary.select("batch_no", "n_total", "slack").first()
        last_batch_id, n_total, max_error = previous_state or (-1, 0, 0)
        if batch_id <= last_batch_id:
            return
        counts = checkpoint(
            artists.selectExpr("artist", "1L AS n_messages", "1L AS n_new")
            .unionByName(summary.selectExpr("artist", "n_messages", "0L AS n_new"))
            .groupBy("artist")
            .agg(F.sum("n_messages").alias("n_messages"), F.sum("n_new").alias("n_new"))
        )
        n_total += counts.agg(F.sum("n_new")).first()[0] or 0
        ranked = counts.orderBy(F.desc("n_messages"), "artist")
        first_evicted = ranked.select("n_messages").offset(self._counters).first()
        decrement = first_evicted.n_messages if first_evicted else 0
        self.table.replace(
            ranked.limit(self._counters).selectExpr(
                "artist",
                f"n_messages - {decrement} AS n_messages",
                f"{n_total}L AS n_total",
                f"{max_error + decrement}L AS slack",
                f"{batch_id}L AS batch_no",
            )
        )


def _burst_aggregates() -> list[Column]:
    return [
        F.max("last_position").alias("last_position"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_messages").alias("n_messages"),
    ]
