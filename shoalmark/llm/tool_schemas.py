"""Strict JSON parsing, canonical serialisation, and validation for the JSON Schema subset used in tool definitions."""

import json
import math
import operator
import re
from collections.abc import Mapping
from typing import Any

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each bound keyword to (applicable type, measurement function, comparison that must hold).
_BOUNDS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "exclusiveMinimum": ("number", operator.pos, operator.gt),
    "exclusiveMaximum": ("number", operator.pos, operator.lt),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}
_VALIDATED_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    "anyOf",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}

Schema = Mapping[str, Any] | bool


def canonical_json(value: Any) -> str:
    """Serialise a value to compact JSON with sorted keys and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def _parse_number(text: str) -> int | float:
    if not math.isfinite(value := float(text)):
        raise ValueError(f"{text} is no finite number")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _parse_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("An object has a key twice")
    return members


def parse_json(text: str) -> Any:
    """Parse JSON, raising ``ValueError`` if it has no canonical form. Whole numbers such as 2.0 become integers."""
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_parse_object,
        )
        canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("The value is nested too deeply") from error
    return value


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if a schema uses a keyword that ``matches_schema`` does not support."""
    if isinstance(schema, bool):
        return
    if unknown := set(schema) - _VALIDATED_KEYWORDS - _ANNOTATIONS - set(_BOUNDS):
        raise ValueError(f"Unsupported schema keywords: {', '.join(sorted(unknown))}")
    subschemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("anyOf", []),
    ]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        check_schema(subschema)


def matches_schema(value: Any, schema: Schema) -> bool:
    """Return whether a parsed value is valid against a schema."""
    if isinstance(schema, bool):
        return schema
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([types] if isinstance(types, str) else types)
    ):
        return False
    choices = [schema["const"]] if "const" in schema else schema.get("enum")
    if choices is not None and not any(
        value == c and isinstance(value, bool) == isinstance(c, bool) for c in choices
    ):
        return False
    for keyword, (type_name, measure, compare) in _BOUNDS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[type_name]
            and not compare(measure(value), schema[keyword])
        ):
            return False
    if not any(matches_schema(value, option) for option in schema.get("anyOf", [True])):
        return False
    if isinstance(value, str):
        return re.search(schema.get("pattern", ""), value) is not None
    if isinstance(value, list):
        return all(matches_schema(item, schema.get("items", True)) for item in value)
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        has_required = all(name in value for name in schema.get("required", ()))
        return has_required and all(
            matches_schema(member, properties.get(name, additional_schema))
            for name, member in value.items()
        )
    return True
