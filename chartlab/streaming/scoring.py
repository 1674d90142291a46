"""Streaming jobs that fit and apply the per-title models on topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartlab.checkpoints import cached
from chartlab.models import lines
from chartlab.records import messages
from chartlab.sinks.documents import open_index
from chartlab.streaming.runner import StreamingAggregate, for_each_batch

_SCORED_SCHEMA = """
    msg_offset bigint, chart_id bigint, title string, streams bigint, position int,
    prediction double
"""


class MessageScorer:
    """Appends every valid record with its predicted position to an index.

    The prediction is null for a title without a model.
    """

    def __init__(self, spark: SparkSession, output: str, index: str | None = None):
        self._output = output
        self.index = open_index(
            spark, index or f"{output}/predictions", _SCORED_SCHEMA, owner=output
        )

    def start(
        self, topic: DataFrame, models: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job with a stored model table, which stays fixed while it runs."""

        def score_batch(records: DataFrame, batch_id: int) -> None:
            with cached(records):
                self.index.append(lines.score(records, models), batch_id)

        return for_each_batch(
            messages.extract_observations(topic), score_batch, self._output, interval
        )


class LiveModels(StreamingAggregate):
    """Fits a linear model per title on all valid messages so far.

    The state is one row of running sums per title.
    """

    keys = ["title"]
    schema = lines.MODELS_SCHEMA

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return lines.fit_lines(messages.extract_observations(stream))
