"""The chart table's CSV dialect: doubled quotes, no backslash escapes, no trimming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An opening quote only counts at the start of a field. Possessive quantifiers keep matching linear.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+'
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_WELL_FORMED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|[^,"]*+)'


def has_field_count(line: Column, count: int) -> Column:
    """Check whether `line` has exactly `count` fields and no unclosed quoted field."""
    return line.rlike(rf"^{_FIELD}(?:,{_FIELD}){{{count - 1}}}\z")


def has_odd_quotes(line: Column) -> Column:
    """Check whether `line` has an odd number of double quotes."""
    return line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)


def opens_multiline_field(line: Column) -> Column:
    """Check whether `line` is well-formed up to a quoted field that continues on the next line."""
    return line.rlike(rf'^(?:{_WELL_FORMED_FIELD},)*+"{_INSIDE_QUOTES}\z')


def closes_multiline_field(line: Column) -> Column:
    """Check whether `line` closes a multiline quoted field and is well-formed after it."""
    return line.rlike(rf'^{_INSIDE_QUOTES}"(?:,{_WELL_FORMED_FIELD})*+\r?\z')


def split_fields(line: Column, field_names: list[str]) -> Column:
    """Parse `line` into a struct of strings, mapped to `field_names` by position."""
    return F.from_csv(
        line, ", ".join(f"{name} string" for name in field_names), DIALECT
    )


def join_fields(column_types: dict[str, str]) -> Column:
    """Serialize the columns in `column_types` as a CSV record without a line terminator."""
    fields = (
        (
            _quote_if_needed(F.col(name))
            if data_type == "string"
            else F.col(name).cast("string")
        )
        for name, data_type in column_types.items()
    )
    return F.concat_ws(",", *(F.coalesce(field, F.lit("")) for field in fields))


def _quote_if_needed(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'^[^,"\r\n]*+\z'), text).otherwise(quoted)
