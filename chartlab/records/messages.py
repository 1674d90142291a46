"""Encode, decode and validate chart records as JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab import schemas
from chartlab.functions.json_text import get_string_member, with_json_object
from chartlab.functions.text import first_matching_reason, whole_number, without_commas
from chartlab.functions.times import time_text
from chartlab.operators.columns import with_column_once

REQUIRED_FIELDS = ["id", "title", "artist", "likes", "comments", "streams", "position"]
NUMERIC_FIELDS = ["id", "likes", "comments", "streams", "position"]
BAD_MESSAGES_SCHEMA = f"{schemas.MESSAGES}, reason string, field_name string"

# Maps each text field of a record to its JSON key in a message.
_TEXT_FIELDS = {"date_time": "dateTime", "title": "title", "artist": "artist"}


def encode() -> Column:
    """Serialize the eight record fields to a JSON message value, with counters as strings."""
    payload_expr = """
        struct(id, date_time AS dateTime, title, artist, string(likes) AS likes,
               string(comments) AS comments, string(streams) AS streams, position)
    """
    return F.to_json(F.expr(payload_expr)).cast("binary")


def value_text() -> Column:
    """Return the message value as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("value").cast("string"))


def n_bytes() -> Column:
    """Return the size of the message value in bytes, or 0 if it is null."""
    return F.expr("bigint(coalesce(length(value), 0)) AS n_bytes")


def decode(messages: DataFrame) -> DataFrame:
    """Add the eight record fields, `is_object` and, for invalid messages, `reason` and `field_name`.

    Fields are parsed independently: text must be a JSON string, and a number must be digits,
    quoted or unquoted. The reasons, in order of precedence, are empty, not_object, missing_field
    and bad_field. `dateTime` and unknown keys never invalidate a message.
    """
    field_ddls = [
        f"{name} string" for name in [*NUMERIC_FIELDS, *_TEXT_FIELDS.values()]
    ]
    parsed = with_json_object(messages, "json", value_text(), *field_ddls)
    json = F.col("json")
    record = F.struct(
        *(whole_number(json[name]).alias(name) for name in NUMERIC_FIELDS),
        *(
            get_string_member(json, value_text(), key).alias(name)
            for name, key in _TEXT_FIELDS.items()
        ),
        first_matching_reason(
            **{name: f"json.{name} IS NULL" for name in REQUIRED_FIELDS}
        ).alias("missing"),
        json.isNotNull().alias("is_object"),
    )
    reject_conditions = {name: f"{name} IS NULL" for name in REQUIRED_FIELDS}
    reject_conditions["position"] = "try_cast(position AS int) IS NULL"
    invalid_field = F.coalesce("missing", first_matching_reason(**reject_conditions))
    reason = first_matching_reason(
        empty="coalesce(length(value), 0) = 0",
        not_object="NOT is_object",
        missing_field="missing IS NOT NULL",
        bad_field="field_name IS NOT NULL",
    )
    return (
        with_column_once(parsed, "record", record)
        .select(*messages.columns, "record.*")
        .withColumn("field_name", F.when(F.col("is_object"), invalid_field))
        .withColumn("reason", reason)
        .drop("missing")
    )


def good(decoded: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return the unmodified records of valid messages, plus any extra SQL expressions."""
    position = F.col("position").try_cast("int")
    records = decoded.where("reason IS NULL").withColumn("position", position)
    return records.selectExpr(
        "msg_offset", "chart_id", "msg_time", *schemas.RECORD_FIELDS, *extra_exprs
    )


def bad(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their original bytes, for repair and replay."""
    rejected = decoded.where("reason IS NOT NULL")
    return rejected.select(
        "msg_offset", "chart_id", "msg_time", "value", "reason", "field_name"
    )


def with_records(messages: DataFrame, *exprs: str) -> DataFrame:
    """Select the SQL `exprs`, then the decoded record fields. All messages must be valid."""
    decoded = decode(messages).withColumn("position", F.col("position").cast("int"))
    return decoded.selectExpr(*exprs, *schemas.RECORD_FIELDS)


def replace_text_commas(records: DataFrame) -> DataFrame:
    """Replace commas in title and artist with dashes."""
    return records.withColumns(
        {name: without_commas(name) for name in ("title", "artist")}
    )


def to_stored_format(records: DataFrame) -> DataFrame:
    """Normalize records for the chart table: replace commas and set `date_time` from `msg_time`."""
    return replace_text_commas(records).withColumn(
        "date_time", time_text(F.col("msg_time"))
    )


def extract_observations(topic: DataFrame) -> DataFrame:
    """Extract model inputs from valid messages, with titles normalized as in the chart table."""
    records = to_stored_format(good(decode(topic)))
    return records.select("msg_offset", "chart_id", "title", "streams", "position")
