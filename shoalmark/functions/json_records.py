"""Strict JSON parsing for API pages, array files and single records.

Spark parses every number with a fraction or exponent as a double, which would turn ``1.10`` into ``1.1`` and ``1e999``
into a string. These numbers are escaped as marker-delimited strings before parsing and restored verbatim afterwards.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    replace,
    to_json,
    transform,
    transform_values,
    when,
    zip_with,
)

from shoalmark.functions.columns import ColumnOrName, as_column
from shoalmark.functions.numbers import parse_number
from shoalmark.schemas import RECORD_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# Delimited by DEL characters, so it is not expected to occur in any record.
_NUMBER_MARKER = "\x7fnum\x7f"

# From the end of the previous match, skip strings, punctuation and plain integers, then capture a numeric value.
_NEXT_NUMBER_TO_ESCAPE = (
    rf'\G((?:"{_STRING_CONTENT}"|[^"\d-]++|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

# Read every field as a string, so that a quoted number or a numeric date does not invalidate the record.
_RECORD_TYPE = (
    "struct<" + ", ".join(f"{field.json_name}: string" for field in RECORD_FIELDS) + ">"
)


def _evaluate_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive value only once, even if the expression references it multiple times."""
    return transform(F.array(value), expression)[0]


def _escape_numbers(text: ColumnOrName) -> Column:
    """Escape valid numbers other than plain integers as marker-delimited strings. Invalid JSON stays invalid."""
    return regexp_replace(
        text, _NEXT_NUMBER_TO_ESCAPE, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )


def _unescape_numbers(value: Column) -> Column:
    """Reverse ``_escape_numbers`` on a parsed value: an unquoted escaped number, or JSON containing escaped numbers."""
    unquoted = replace(
        replace(value, lit(f'"{_NUMBER_MARKER}')), lit(f'{_NUMBER_MARKER}"')
    )
    return when(
        value.contains(_NUMBER_MARKER), replace(unquoted, lit(_NUMBER_MARKER))
    ).otherwise(value)


def _parse_strict_json(text: ColumnOrName, sql_type: str, sentinel: object) -> Column:
    """Parse exactly one JSON value of the given type; return null for any other input.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the text is wrapped in an
    array followed by a sentinel of the same type, which must parse as the second element.
    """
    sentinel_json = json.dumps(sentinel)
    envelope = concat(lit(f'{{"{_NUMBER_MARKER}":['), text, lit(f",{sentinel_json}]}}"))
    parsed = from_json(
        envelope, f"`{_NUMBER_MARKER}` array<{sql_type}>", _STRICT_JSON_OPTIONS
    )
    expected = from_json(lit(sentinel_json), sql_type)
    return _evaluate_once(
        parsed,
        lambda doc: when(
            get(doc[_NUMBER_MARKER], 1) == expected, get(doc[_NUMBER_MARKER], 0)
        ),
    )


def is_object(record_json: ColumnOrName) -> Column:
    """Return whether the text is a JSON object. Assumes valid JSON with no leading whitespace."""
    return as_column(record_json).startswith("{")


def _blank_strings(text: ColumnOrName) -> Column:
    """Replace string values in valid JSON with empty strings, leaving keys intact.

    Parsing values as text strips quotes, making strings ambiguous with other types. Once blanked, only they are empty.
    """
    return regexp_replace(
        text, rf'("{_STRING_CONTENT}"\s*:)|("){_STRING_CONTENT}(")', "$1$2$3"
    )


def _extract_element_json(
    text: ColumnOrName, parse_elements: Callable[[Column], Column]
) -> Column:
    """Extract an array from a document with ``parse_elements``, returning each element as single-line JSON.

    In the rare case that some elements may not be objects, the document is parsed again to restore string quotes.
    """
    text = as_column(text)

    def serialize_element(element: Column, blanked: Column) -> Column:
        quoted = to_json(element.cast("variant"))
        return when(blanked == "", quoted).otherwise(
            coalesce(_unescape_numbers(element), lit("null"))
        )

    def restore_json(elements: Column) -> Column:
        has_only_objects = (
            forall(elements, is_object)
            & ~text.contains('"{')
            & ~text.contains('"\\u007')
        )
        fast_path = when(
            elements.isNull() | has_only_objects, transform(elements, _unescape_numbers)
        )
        return fast_path.otherwise(
            zip_with(elements, parse_elements(_blank_strings(text)), serialize_element)
        )

    return _evaluate_once(parse_elements(_escape_numbers(text)), restore_json)


def _null_unless_all(elements: Column, predicate: Callable[[Column], Column]) -> Column:
    return _evaluate_once(elements, lambda array: when(forall(array, predicate), array))


def parse_record_array(text: ColumnOrName) -> Column:
    """Parse a JSON array of objects into structs for ``raw_field``; return null for any other input."""
    return _null_unless_all(
        _parse_strict_json(
            _escape_numbers(text), f"array<{_RECORD_TYPE}>", [{"id": _NUMBER_MARKER}]
        ),
        isnotnull,
    )


def split_record_array(text: ColumnOrName) -> Column:
    """Like ``parse_record_array``, but return each record as single-line JSON with all of its fields."""
    return _null_unless_all(
        _extract_element_json(
            text,
            lambda source: _parse_strict_json(
                source, "array<string>", [_NUMBER_MARKER]
            ),
        ),
        is_object,
    )


def _parse_page_results(body: ColumnOrName) -> Column:
    parsed = _parse_strict_json(
        body, "struct<results: array<string>>", {"results": [_NUMBER_MARKER]}
    )
    return _evaluate_once(
        parsed, lambda page: when(page.isNotNull(), coalesce(page.results, F.array()))
    )


def page_length(body: ColumnOrName) -> Column:
    """Return the length of a page's ``results`` array: 0 if it is missing, null if the body is not a JSON object."""
    return array_size(_parse_page_results(body))


def page_records(body: ColumnOrName) -> Column:
    """Return each ``results`` element, of any type, as single-line JSON; null if the body is not a JSON object."""
    return _extract_element_json(body, _parse_page_results)


def parse_record(record_json: ColumnOrName) -> Column:
    """Parse one record into a struct for ``raw_field``; return null if it is not an object."""
    return when(
        is_object(record_json),
        from_json(_escape_numbers(record_json), _RECORD_TYPE, _STRICT_JSON_OPTIONS),
    )


def raw_field(record: ColumnOrName, name: str) -> Column:
    """Return a field of a parsed record: unquoted content for strings, JSON text for other types."""
    return _unescape_numbers(as_column(record)[name])


def typed_fields(record: ColumnOrName) -> list[Column]:
    """Return the twelve typed table columns of a parsed record. Unparseable numbers become null."""

    def cast_field(name: str, sql_type: str) -> Column:
        if sql_type == "double":
            return parse_number(replace(as_column(record)[name], lit(_NUMBER_MARKER)))
        return raw_field(record, name)

    return [
        cast_field(name, sql_type).alias(column)
        for name, column, sql_type in RECORD_FIELDS
    ]


def record_id(record_json: ColumnOrName) -> Column:
    """Return a record's top-level ``id`` as a string, or null."""
    escaped_id = from_json(
        _escape_numbers(record_json), "id string", _STRICT_JSON_OPTIONS
    ).id
    return when(is_object(record_json), _evaluate_once(escaped_id, _unescape_numbers))


def field_count(record_json: ColumnOrName) -> Column:
    """Count a record's distinct top-level keys, including those with null values; return 0 if it is not an object."""
    return coalesce(
        array_size(array_distinct(json_object_keys(record_json))), lit(0)
    ).cast("long")


def field_types(record_json: ColumnOrName) -> Column:
    """Return the distinct pairs of top-level key and JSON type: string, number, boolean, null, array or object."""

    def infer_json_type(_: Column, blanked: Column) -> Column:
        return (
            when(blanked == "", "string")
            .when(blanked.isNull(), "null")
            .when(blanked.isin("true", "false"), "boolean")
            .when(blanked.startswith("["), "array")
            .when(blanked.startswith("{"), "object")
            .otherwise("number")
        )

    fields = from_json(
        _blank_strings(record_json), "map<string, string>", _STRICT_JSON_OPTIONS
    )
    return array_distinct(map_entries(transform_values(fields, infer_json_type)))
