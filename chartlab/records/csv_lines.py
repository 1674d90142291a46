"""Parse raw CSV lines into chart records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlab.functions.csv_text import has_field_count, split_fields
from chartlab.functions.text import whole_number
from chartlab.operators.columns import with_column_once
from chartlab.schemas import RECORD_FIELDS, RECORD_TYPES


def parse_lines(lines: DataFrame) -> DataFrame:
    """Skip each file's header line and add `accepted` and the eight typed fields.

    A line is accepted if it has eight fields and no unclosed quote; rejected lines get nulls. An
    empty field or a malformed or overflowing number becomes null without affecting other fields.
    """
    line = F.col("line")
    fields = F.when(
        has_field_count(line, len(RECORD_FIELDS)), split_fields(line, RECORD_FIELDS)
    )
    return with_column_once(lines.where("line_no <> 1"), "fields", fields).select(
        *lines.columns,
        F.expr("fields IS NOT NULL AS accepted"),
        *(
            _cast_field(F.col(f"fields.{name}"), dtype).alias(name)
            for name, dtype in RECORD_TYPES.items()
        ),
    )


def chart_rows(parsed: DataFrame) -> DataFrame:
    """Convert accepted lines to chart rows sequenced by `line_id`. Requires a `chart_id` column."""
    return parsed.where("accepted").selectExpr(
        "line_id AS row_seq", "chart_id", *RECORD_FIELDS
    )


def _cast_field(text: Column, dtype: str) -> Column:
    return (
        F.nullif(text, F.lit(""))
        if dtype == "string"
        else whole_number(text, dtype, signed=True)
    )
