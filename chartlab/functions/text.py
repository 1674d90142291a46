"""String expressions for parsing integers and formatting titles and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(text: Column, kind: str = "bigint", signed: bool = False) -> Column:
    """Parse ASCII digits as an integer of type `kind`; return null on invalid input or overflow."""
    pattern = r"^[+-]?[0-9]+\z" if signed else r"^[0-9]+\z"
    return F.when(text.rlike(pattern), text.try_cast(kind))


def without_commas(text: Column | str) -> Column:
    """Replace commas with dashes to match how the chart table stores titles and artists."""
    return F.replace(text, F.lit(","), F.lit("-"))


def artist_of(title: Column | str) -> Column:
    """Extract the artist before the first ' - ' in a video title, defaulting to the full title."""
    return F.substring_index(title, " - ", 1)


def format_report_text(template: str, *columns: str) -> Column:
    """Fill each %s in `template` from a column, rendering nulls as 'None'."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("None")) for name in columns]
    return F.format_string(template, *values)


def first_matching_reason(**conditions: str) -> Column:
    """Return the name of the first SQL condition that is true, or null if none match."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return F.expr(f"CASE {cases} END")
