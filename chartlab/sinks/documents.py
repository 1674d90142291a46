"""Document indexes backed by a Parquet directory or any store with a Spark connector."""

from dataclasses import dataclass
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlab.sinks.tables import BatchTable

_CONNECTOR = "connector:"


@dataclass(frozen=True)
class ConnectorSink:
    """An at-least-once external sink: a batch replayed after a failure is written again."""

    format: str
    target: str
    options: dict[str, str]
    fields: list[str]

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append `rows` to the store, writing only the configured fields."""
        writer = (
            rows.select(*self.fields).write.format(self.format).options(**self.options)
        )
        writer.mode("append").save(self.target)


def open_index(
    spark: SparkSession, location: str, schema: str, owner: str | None = None
) -> BatchTable | ConnectorSink:
    """Open the index at a directory path or a `connector:FORMAT:TARGET?option=value&...` URI."""
    if not location.startswith(_CONNECTOR):
        return BatchTable(spark, location, schema, owner)
    address, _, options = location.removeprefix(_CONNECTOR).partition("?")
    fmt, _, target = address.partition(":")
    return ConnectorSink(
        fmt, target, dict(parse_qsl(options)), StructType.fromDDL(schema).names
    )
