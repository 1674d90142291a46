"""Repair messages that were rejected at ingest only because of their artist or counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab import schemas
from chartlab.checkpoints import checkpoint
from chartlab.operators.ordered import as_of
from chartlab.records import messages
from chartlab.sinks.tables import VersionedTable

_FILLABLE_FIELDS = ["artist", "likes", "comments", "streams"]
_IS_IDENTIFIABLE = (
    "id IS NOT NULL AND title IS NOT NULL AND try_cast(position AS int) IS NOT NULL"
)


def repair_messages(topic: DataFrame, path: str) -> DataFrame:
    """Repair invalid messages where possible, then write and return the repaired messages.

    A message must have a valid id, title and position. Other missing or invalid fields are filled
    from the last preceding valid message with the same title, whose offset is stored as
    `donor_offset`. The table at `path` can be merged or backfilled like a retained topic.
    """
    identifiable = checkpoint(
        messages.decode(topic).where(_IS_IDENTIFIABLE).drop("value")
    )
    donors = identifiable.where("reason IS NULL").select(
        "title", "msg_offset", F.struct("msg_offset", *_FILLABLE_FIELDS).alias("donor")
    )
    repaired = (
        as_of(
            identifiable.where("reason IS NOT NULL"),
            donors,
            ["title"],
            "msg_offset",
            "donor",
        )
        .where("donor IS NOT NULL")
        .withColumns(
            {name: F.coalesce(name, f"donor.{name}") for name in _FILLABLE_FIELDS}
        )
        .withColumns(
            {"value": messages.encode(), "donor_offset": F.col("donor.msg_offset")}
        )
    )
    table = VersionedTable(
        topic.sparkSession, path, f"{schemas.MESSAGES}, donor_offset bigint"
    )
    table.replace(repaired)
    return table.read()
