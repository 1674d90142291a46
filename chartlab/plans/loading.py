"""Batch loads from CSV files and from the retained topic into typed tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab import schemas
from chartlab.checkpoints import cached, checkpoint, scratch_tables
from chartlab.functions.times import read_time
from chartlab.operators.skew import lookup_join_stored, sized_shuffles
from chartlab.records import messages
from chartlab.records.csv_lines import chart_rows, parse_lines
from chartlab.sinks.documents import open_index
from chartlab.sinks.tables import BatchTable, VersionedTable

_BACKFILL_SCHEMA = """
    msg_offset bigint, chart_id bigint, msg_day date, sent_at timestamp_ntz, id bigint,
    title string, artist string, likes bigint, comments bigint, streams bigint, position int
"""
_SINK_DOCUMENT_SCHEMA = """
    id bigint, datetime timestamp_ntz, title string, artist string,
    likes bigint, comments bigint, streams bigint, position bigint
"""
_RECORD_KEY = ["chart_id", "id", "position"]
_UPDATE_COLUMNS = ["title", "artist", "likes", "comments", "streams"]
_MAX_INT = 2**31 - 1


def import_csv(csv_lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines to `output_dir/table` and the rest to `output_dir/quarantine`; return both.

    The lines must have a `chart_id`. Their read order becomes the chart table's arrival order.
    """
    spark = csv_lines.sparkSession
    table = VersionedTable(spark, f"{output_dir}/table", schemas.CHART_ROWS)
    quarantine = VersionedTable(spark, f"{output_dir}/quarantine", schemas.CSV_LINES)
    with cached(parse_lines(csv_lines)) as parsed:
        quarantine.replace(parsed.where("NOT accepted"))
        table.replace(chart_rows(parsed))
    return table.read(), quarantine.read()


def backfill(topic: DataFrame, path: str) -> DataFrame:
    """Append the valid messages missing from the table at `path`, and return the table.

    `sent_at` holds the producer's timestamp, or null if it cannot be parsed.
    """
    table = BatchTable(topic.sparkSession, path, _BACKFILL_SCHEMA)
    if table.batches():
        topic = topic.join(table.read().select("msg_offset"), "msg_offset", "left_anti")
    records = messages.replace_text_commas(messages.good(messages.decode(topic)))
    time_columns = {
        "msg_day": F.expr("date(msg_time)"),
        "sent_at": read_time(F.col("date_time")),
    }
    table.append(records.withColumns(time_columns))
    return table.read()


def quarantine_bad_messages(topic: DataFrame, path: str) -> DataFrame:
    """Write and return the messages that ingest would reject, with their raw bytes and reason."""
    table = VersionedTable(topic.sparkSession, path, messages.BAD_MESSAGES_SCHEMA)
    table.replace(messages.bad(messages.decode(topic)))
    return table.read()


def merge_messages(target_df: DataFrame, topic: DataFrame, path: str) -> DataFrame:
    """Upsert the topic into a chart table, then write and return the next version of `path`.

    The merge key is (chart_id, id, position), and the latest valid message per key is applied.
    `outcome` is 'updated' for matched target rows, 'inserted' for new keys and 'kept' for unmatched
    target rows. Inserted rows get a higher `row_seq` than all existing rows.
    """
    spark = target_df.sparkSession
    table = VersionedTable(
        spark, path, f"{schemas.CHART_ROWS}, msg_offset bigint, outcome string"
    )
    n_rows, last_seq = target_df.selectExpr(
        "count(*)", "coalesce(max(row_seq), 0)"
    ).first()
    with scratch_tables(spark, "merge") as materialize:
        records = materialize(
            messages.to_stored_format(messages.good(messages.decode(topic))).drop(
                "msg_time"
            )
        )
        first_offset = topic.agg(F.min("msg_offset")).first()[0] or 0
        with sized_shuffles(spark, n_rows + records.count()):
            latest = materialize(_get_latest_messages(records, target_df))
            inserts = (
                latest.where("is_stored IS NULL")
                .selectExpr(*_RECORD_KEY, "message.*", "'inserted' AS outcome")
                .withColumn(
                    "row_seq", F.col("msg_offset") - first_offset + (last_seq + 1)
                )
            )
            table.replace(
                _apply_updates(target_df, latest.where("is_stored")).unionByName(
                    inserts
                )
            )
    return table.read()


def index_documents(topic: DataFrame, location: str) -> DataFrame:
    """Append one document per JSON object, with the sink's eight declared fields, to an index.

    Fields that cannot be converted are null. Numbers are written as 64-bit integers. The returned
    documents also have `msg_offset`, and `beyond_int` lists the fields that overflow a 32-bit int.
    """
    overflow_fields = [
        F.when(F.col(name) > _MAX_INT, name) for name in messages.NUMERIC_FIELDS
    ]
    documents = checkpoint(
        messages.decode(topic)
        .where("is_object")
        .withColumn("date_time", read_time(F.col("date_time")))
        .select("msg_offset", *schemas.RECORD_FIELDS)
        .withColumnRenamed("date_time", "datetime")
    )
    open_index(topic.sparkSession, location, _SINK_DOCUMENT_SCHEMA).append(documents)
    return documents.withColumn("beyond_int", F.concat_ws(",", *overflow_fields))


def _get_latest_messages(records: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the latest `message` per key. `is_stored` is true for target keys, otherwise null."""
    payload = F.struct("msg_offset", "date_time", *_UPDATE_COLUMNS)
    latest = records.groupBy(*_RECORD_KEY).agg(
        F.max_by(payload, "msg_offset").alias("message")
    )
    existing_keys = (
        target_df.where(_id_range_filter(records)).select(*_RECORD_KEY).distinct()
    )
    # Both sides are already partitioned by the join key, so this join needs no extra shuffle.
    return latest.join(
        existing_keys.withColumn("is_stored", F.lit(True)).hint("merge"),
        _RECORD_KEY,
        "left",
    )


def _apply_updates(target_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Return all target rows with an `outcome`, updating matched rows from their `message`.

    IDs are time-based, so a replay affects one contiguous ID range. Rows outside that range are
    copied without a shuffle, regardless of the number of updates.
    """
    in_range = _id_range_filter(updates)
    joined = lookup_join_stored(
        target_df.where(in_range), updates.drop("is_stored"), _RECORD_KEY, "left"
    )
    out_of_range_df = target_df.where(~in_range.eqNullSafe(True))
    return joined.unionByName(out_of_range_df, allowMissingColumns=True).selectExpr(
        "row_seq",
        "date_time",
        *_RECORD_KEY,
        *(f"coalesce(message.{name}, {name}) AS {name}" for name in _UPDATE_COLUMNS),
        "message.msg_offset",
        "if(message IS NULL, 'kept', 'updated') AS outcome",
    )


def _id_range_filter(records: DataFrame) -> Column:
    return F.col("id").between(*records.agg(F.min("id"), F.max("id")).first())
