"""The record topic, backed by either a folder of Parquet files or Kafka.

Both backends return messages with the columns msg_offset, chart_id, msg_time and value.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlab import schemas
from chartlab.functions.times import to_utc_ntz
from chartlab.operators.skew import find_hot_groups
from chartlab.sinks.tables import BatchTable
from chartlab.sources.tables import read_files, stream_files


class FolderTopic:
    """A file-backed topic with a single producer, `owner`. Writes are idempotent per batch ID."""

    def __init__(self, spark: SparkSession, path: str, owner: str | None = None):
        self._spark = spark
        self._path = path
        self._log = BatchTable(
            spark, path, f"{schemas.MESSAGES}, source_id bigint", owner
        )

    def read(self) -> DataFrame:
        """Read all retained messages."""
        return read_files(self._spark, self._path, schemas.MESSAGES)

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return stream_files(self._spark, self._path, schemas.MESSAGES)

    def published(self) -> DataFrame:
        """Read the published messages, with each one's originating poll or post as `source_id`."""
        return self._log.read()

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Append messages, which must include `source_id`, unless the batch already exists."""
        self._log.append_in_order(messages, batch_id, "msg_offset")


class KafkaTopic:
    """A Kafka topic keyed by chart, with a single producer. Requires the spark-sql-kafka package.

    Delivery is at least once: a batch that is replayed after a failure is sent again.
    """

    def __init__(
        self, spark: SparkSession, servers: str, name: str, options: dict[str, str]
    ):
        self._spark = spark
        self.name = name
        self.options = {
            "kafka.bootstrap.servers": servers,
            "startingOffsets": "earliest",
        } | options

    def read(self) -> DataFrame:
        """Read all retained messages."""
        reader = self._spark.read.format("kafka").option("includeHeaders", True)
        return from_kafka(reader.options(**self.options, subscribe=self.name).load())

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest offset by default."""
        reader = self._spark.readStream.format("kafka").option("includeHeaders", True)
        return from_kafka(reader.options(**self.options, subscribe=self.name).load())

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Write messages to Kafka; see `to_kafka`."""
        to_kafka(messages).write.format("kafka").options(
            **self.options, topic=self.name
        ).save()


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str, owner: str | None = None) -> Topic:
    """Open the topic at a folder path or at `kafka://host:port/name?option=value&...`."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location, owner)
    return KafkaTopic(spark, url.netloc, url.path[1:], dict(parse_qsl(url.query)))


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, assigning those without a numeric key to chart 0.

    Offset and time come from the headers set by `to_kafka`, falling back to the broker's values.
    The fallback offset holds the partition in its low 16 bits, which makes it unique across the
    topic and keeps it increasing within each chart.
    """

    def get_header(name: str, data_type: str, default: Column) -> Column:
        value = F.expr(
            f"string(get(filter(headers, header -> header.key = '{name}'), 0).value)"
        )
        return F.coalesce(value.try_cast(data_type), default).alias(name)

    return records.select(
        get_header("msg_offset", "bigint", F.expr("shiftleft(offset, 16) + partition")),
        F.expr("coalesce(try_cast(string(key) AS bigint), 0) AS chart_id"),
        get_header("msg_time", "timestamp_ntz", to_utc_ntz(F.col("timestamp"))),
        "value",
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with their original offset and time as headers.

    Kafka preserves order per producer, so one task writes a chart's batch unless it is too large.
    Hot charts are salted across tasks, and consumers sort each batch by the offset header.
    """
    salt = F.pmod(
        F.xxhash64("msg_offset"), find_hot_groups(messages, ["chart_id"]).pieces
    )
    sorted_df = messages.repartition("chart_id", salt).sortWithinPartitions(
        "msg_offset"
    )
    format_header = "struct('{0}' AS key, binary(string({0})) AS value)".format
    headers_sql = (
        f"array({format_header('msg_offset')}, {format_header('msg_time')}) AS headers"
    )
    return sorted_df.selectExpr("string(chart_id) AS key", "value", headers_sql)
