"""Strict parsing of JSON string columns.

Nearly all documents are clean and need a single ``from_json`` pass. Only those that do not parse
cleanly in that pass are parsed again, as variants.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    octet_length,
    regexp_substr,
    substring,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from apronworks.functions.columns import ColumnOrName, as_column

_END_MARKER_FIELD = "__ended"
_CORRUPT_RECORD_COLUMN = "__doubtful"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"


def is_json_object(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one valid JSON object. Treat a null result as false."""
    text = as_column(text)
    marked_array = try_parse_json(
        concat(lit("["), text, lit(f',"{_END_MARKER_FIELD}"]'))
    )
    return text.rlike(r"\A\s*\{") & (
        try_variant_get(marked_array, "$[1]", "string") == _END_MARKER_FIELD
    )


def parse_object(text: ColumnOrName, fields: str) -> Column:
    """Parse text into a struct with the given DDL fields; null unless it is exactly one JSON object.

    A field with a type mismatch is null. ``from_json`` ignores anything after the first object, so
    a marker field is inserted at the final brace. If the parsed object contains the marker, there
    was no trailing content.
    """
    text = as_column(text)
    unclosed_json = substring(text.cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
    marked_json = concat(unclosed_json, lit(f',"{_END_MARKER_FIELD}":true}}'))
    parsed = from_json(
        marked_json,
        f"{fields}, {_END_MARKER_FIELD} boolean, {_CORRUPT_RECORD_COLUMN} string",
        _STRICT_JSON_OPTIONS,
    )
    is_clean = (
        parsed[_END_MARKER_FIELD]
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & text.endswith("}")
    )
    return when(is_clean | is_json_object(text), parsed)


def quoted_numbers(parsed: Column, path: str = "$") -> Column:
    """Extract a map of plain decimal values, such as "84.2", from the JSON object at ``path``.

    This recovers quoted numbers, which :func:`parse_object` returns as null. The map is null if
    parsing found no type mismatch.
    """
    string_map = try_variant_get(
        try_parse_json(parsed[_CORRUPT_RECORD_COLUMN]), path, "map<string,string>"
    )
    pattern = lit(_DECIMAL_PATTERN)
    return transform_values(
        string_map, lambda _, value: regexp_substr(value, pattern).cast("double")
    )
