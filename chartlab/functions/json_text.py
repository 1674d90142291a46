"""Strict parsing and lossless editing of JSON objects."""

import json
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chartlab.operators.columns import with_column_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
} | dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1))
_SENTINEL = f"m{uuid.uuid4().hex}"
# Matches an array, object, number or boolean that `from_json` has coerced to a string.
_OTHER_TYPES_AS_TEXT = r'^(?:[\[{"]|(?:[-+.0-9eE]++|true|false)\z)'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = re.compile(rf'{_STRING}|[{{}}\[\]]|[^\s,:{{}}\[\]"]++')
# The parser limits keys to 50,000 UTF-16 code units, and the limit is not configurable.
_NAME_LENGTH_LIMIT = 25_000
# The parser's default limit on both number length and nesting depth.
_LOWEST_PARSER_LIMIT = 1000
_VALID_CHARACTER = r'[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4}'
_LONG_NAME = rf'"(?:{_VALID_CHARACTER}){{{_NAME_LENGTH_LIMIT},}}+"(?=\s*:)'
# Maps the first character of a JSON value to its type.
_TYPES_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "{": "object",
    "[": "array",
}
_FIELDS_SCHEMA = "array<struct<path: string, json_type: string, text: string>>"


def with_json_object(
    df: DataFrame, output_col: str, text: Column, *field_ddls: str
) -> DataFrame:
    """Parse `text` into a struct column of `field_ddls`; null unless it is exactly one JSON object.

    `from_json` stops after the first value and ignores trailing content. To detect that, the text
    is wrapped in an array and followed by a sentinel, which is the second element only if nothing
    comes between them. The sentinel and the array use a random key that the input cannot forge.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['),
        _sanitize_for_parser(text),
        F.lit(f',{{"{_SENTINEL}":true}}]}}'),
    )
    schema = f"{_SENTINEL} array<struct<{', '.join([f'{_SENTINEL} boolean', *field_ddls])}>>, broken string"
    array_col = f"{output_col}.{_SENTINEL}"
    is_valid = f"{output_col}.broken IS NULL AND get({array_col}, 1).{_SENTINEL}"
    parsed_df = with_column_once(
        df, output_col, F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn(
        output_col, F.expr(f"if({is_valid}, get({array_col}, 0), NULL)")
    )


def get_string_member(parsed: Column, text: Column, name: str) -> Column:
    """Return `parsed[name]` if that member is a JSON string in `text`, otherwise null.

    Variants preserve the JSON type but are slow, so only ambiguous values, such as the title 1999,
    are reparsed as variants.
    """
    variant = F.from_json(
        _sanitize_for_parser(text), f"{name} variant", _STRICT_JSON_OPTIONS
    )[name]
    is_string = ~parsed[name].rlike(_OTHER_TYPES_AS_TEXT) | (
        F.schema_of_variant(variant) == "STRING"
    )
    return F.when(parsed[name].isNotNull() & is_string, parsed[name])


def member_names(text: Column) -> Column:
    """Return the distinct top-level keys of a valid JSON object, sorted and comma-separated."""
    keys = F.json_object_keys(text)
    fallback_keys = _apply_python_udf(
        _names, "array<string>", F.when(keys.isNull(), text)
    )
    return F.array_join(
        F.sort_array(F.array_distinct(F.coalesce(keys, fallback_keys))), ","
    )


def get_object_in_first_item(
    text: Column, array_key: str, object_key: str, required_key: str
) -> Column:
    """Extract the object at `array_key[0].object_key` from a valid JSON object, as text.

    The result may be null if the object lacks `required_key`, which lets Spark distinguish it from
    a JSON-encoded string. JSON path lookups also return null beyond the parser's depth and length
    limits, so unmatched inputs that are long enough to hit those limits fall back to a Python UDF.
    """
    path = f"$.{array_key}[0].{object_key}"
    is_found = F.get_json_object(text, f"{path}.{required_key}").isNotNull()
    fallback_input = F.when(
        (F.octet_length(text) > _LOWEST_PARSER_LIMIT) & ~is_found, text
    )
    fallback_result = _apply_python_udf(
        lambda doc: _extract_from_first_item(doc, array_key, object_key),
        "string",
        fallback_input,
    )
    return F.when(is_found, F.get_json_object(text, path)).otherwise(fallback_result)


def drop_member(text: Column, name: str) -> Column:
    """Remove the top-level member `name`, which must be plain ASCII, from a valid JSON object.

    Other members are copied verbatim, since Spark's JSON writer would alter numbers such as 1.0 or
    1e400. A regex handles the common case, a scalar before any nested value. Only objects that may
    still contain the key afterwards, literally or Unicode-escaped, fall back to a Python UDF.
    """
    key_pattern = rf'"\Q{name}\E"\s*+:'
    prefix_pattern = rf'^(\s*+\{{(?:(?!{key_pattern}){_STRING}|[^"{{\[]++)*+)'
    stripped = F.regexp_replace(
        text,
        rf'{prefix_pattern}{key_pattern}\s*+(?:{_STRING}|[^"{{\[,}}]++)[\s,]*+',
        "$1",
    )
    stripped = F.when(
        text.contains(name), F.regexp_replace(stripped, r",\s*+\}\s*+\z", "}")
    ).otherwise(text)
    hex_codes = "|".join(f"{ord(char):04x}" for char in name)
    fallback_input = F.when(stripped.rlike(rf"{key_pattern}|\\u(?i:{hex_codes})"), text)
    return F.coalesce(
        _apply_python_udf(
            lambda doc: _remove_member(doc, name), "string", fallback_input
        ),
        stripped,
    )


def fields(df: DataFrame, json_col: str) -> DataFrame:
    """Flatten a column of valid JSON objects into one row per member, including nested objects.

    Each row has the dot-separated `path`, the `json_type` and, for strings, the `text`. Duplicate
    keys keep their last value, and arrays are not traversed. Spark parses the top level; only
    nested objects and documents that a variant cannot represent are parsed by a Python UDF.
    """
    members = F.try_parse_json(F.col(json_col)).cast("map<string, variant>")
    json_entries = F.map_entries(
        F.transform_values(members, lambda _, value: F.to_json(value))
    )
    root_entry = F.struct(F.lit(None).alias("key"), F.col(json_col).alias("value"))
    top_level_df = df.select(
        "*", F.inline(F.coalesce(json_entries, F.array(root_entry)))
    ).drop(json_col)
    path = F.col("key")
    value = F.coalesce("value", F.lit("null"))
    type_map = F.map_from_arrays(
        F.lit(list(_TYPES_BY_FIRST_CHAR)), F.lit(list(_TYPES_BY_FIRST_CHAR.values()))
    )
    json_type = F.coalesce(type_map[F.left(value, F.lit(1))], F.lit("number"))
    text = F.when(json_type == "string", F.parse_json(value).cast("string"))
    top_level_field = F.array(F.struct(path, json_type, text)).cast(_FIELDS_SCHEMA)
    nested_fields = _apply_python_udf(
        _extract_fields,
        _FIELDS_SCHEMA,
        F.when(path.isNull() | (json_type == "object"), value),
        path,
    )
    all_fields = F.flatten(
        F.array_compact(
            F.array(F.when(path.isNotNull(), top_level_field), nested_fields)
        )
    )
    return top_level_df.select("*", F.inline(all_fields)).drop("key", "value")


def _sanitize_for_parser(text: Column) -> Column:
    """Work around two parser limitations: it rejects oversized keys and parses -0 as 0."""
    negative_zero_pattern = rf'\G((?:{_STRING}|[eE]-|(?!-0[\s,}}])[^"])*+)-0'
    long_key_pattern = rf'\G((?:(?!{_LONG_NAME}){_STRING}|[^"]++)*+){_LONG_NAME}'
    sanitized = F.regexp_replace(
        F.regexp_replace(text, negative_zero_pattern, "$1-0.0"),
        long_key_pattern,
        '$1""',
    )
    needs_sanitizing = (F.octet_length(text) > _NAME_LENGTH_LIMIT) | text.rlike(
        r":\s*+-0"
    )
    return F.when(needs_sanitizing, sanitized).otherwise(text)


def _apply_python_udf(
    function: Callable, return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `function` as an Arrow UDF, calling it only on the few rows where `text` is not null."""

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        not_null = columns[0].is_valid()
        rows = zip(*(column.filter(not_null).to_pylist() for column in columns))
        results = pa.array([None, *(function(*row) for row in rows)], arrow_type)
        not_null_mask = not_null.to_numpy(zero_copy_only=False)
        return results.take(not_null_mask.cumsum() * not_null_mask)

    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return F.arrow_udf(apply_to_batch, return_type)(text, *extra_cols)


def _iter_members(text: str) -> Iterator[tuple[str, str, str]]:
    """Yield (key, raw value, raw member) tuples from a valid JSON object of any size or depth."""
    tokens = _TOKEN.finditer(text, text.index("{") + 1)
    while (key := next(tokens))[0] != "}":
        first = last = next(tokens)
        depth = first[0] in "{["
        while depth:
            last = next(tokens)
            depth += (last[0] in "{[") - (last[0] in "}]")
        yield _unescape(key[0]), text[first.start() : last.end()], text[
            key.start() : last.end()
        ]


def _unescape(literal: str) -> str:
    """Decode a JSON string literal, replacing unpaired surrogates with '?' as Spark does."""
    return json.loads(literal).encode(errors="replace").decode()


def _names(text: str) -> list[str]:
    return [key for key, _, _ in _iter_members(text)]


def _extract_from_first_item(text: str, array_key: str, object_key: str) -> str | None:
    def get_member(doc: str, name: str) -> str:
        return {key: value for key, value, _ in _iter_members(doc)}.get(name, "")

    array_text = get_member(text, array_key)
    object_text = (
        get_member(array_text, object_key) if re.match(r"\[\s*\{", array_text) else ""
    )
    return object_text if object_text.startswith("{") else None


def _remove_member(text: str, name: str) -> str:
    return (
        "{"
        + ",".join(member for key, _, member in _iter_members(text) if key != name)
        + "}"
    )


def _extract_fields(text: str, path: str | None) -> list[tuple[str, str, str | None]]:
    results = []
    stack = [("" if path is None else f"{path}.", text)]
    while stack:
        prefix, text = stack.pop()
        for key, value in {key: value for key, value, _ in _iter_members(text)}.items():
            json_type = _TYPES_BY_FIRST_CHAR.get(value[0], "number")
            results.append(
                (
                    prefix + key,
                    json_type,
                    _unescape(value) if json_type == "string" else None,
                )
            )
            if json_type == "object":
                stack.append((f"{prefix}{key}.", value))
    return results
