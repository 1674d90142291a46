"""Column expressions for UTC timestamps stored as `timestamp_ntz`.

`date_format`, `unix_millis` and `timestamp_diff` convert through the session time zone and shift
timestamps that fall in its DST gap, so these expressions use casts and intervals instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# yyyy-MM-dd HH:mm:ss with optional leading zeros; year 0000 is not a valid calendar year.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"


def read_time(text: Column) -> Column:
    """Parse `text` as a timestamp; return null if the format or the date or time is invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_text(time: Column) -> Column:
    """Format `time` as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down."""
    return F.floor((end - start).cast("decimal(20, 6)") * 1000).cast("bigint")


def epoch_millis(time: Column) -> Column:
    """Return the milliseconds since the Unix epoch, rounded down."""
    return millis_between(F.expr(_EPOCH), time)


def period_start(time: Column, period_seconds: int) -> Column:
    """Floor `time` to the start of its epoch-aligned tumbling window of `period_seconds`."""
    millis = epoch_millis(time)
    start_millis = millis - F.pmod(millis, 1000 * period_seconds)
    return F.expr(_EPOCH) + start_millis * F.expr("INTERVAL '0.001' SECOND")


def week_start(time: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(time.cast("date"), "week")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware `timestamp` to `timestamp_ntz` in UTC."""
    return F.expr(_EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )
