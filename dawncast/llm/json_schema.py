"""Strict JSON parsing, canonical serialisation, and validation for the JSON Schema subset used by tool definitions."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
# Maps each bound keyword to the types it applies to and the comparison that the value, or its length, must satisfy.
_BOUNDS = {
    "minimum": ((int, float), operator.ge),
    "maximum": ((int, float), operator.le),
    "exclusiveMinimum": ((int, float), operator.gt),
    "exclusiveMaximum": ((int, float), operator.lt),
    "minLength": ((str,), operator.ge),
    "maxLength": ((str,), operator.le),
    "minItems": ((list,), operator.ge),
    "maxItems": ((list,), operator.le),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_VALIDATION_KEYWORDS = {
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
_ENCODER = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False
)


def to_canonical_json(value: Any) -> str:
    """Serialise a value to JSON with sorted keys, no whitespace and minimal escaping."""
    return _ENCODER.encode(value)


def parse(text: str) -> Any:
    """Parse JSON text, converting whole numbers to integers regardless of notation.

    Raises ``ValueError`` for any input with no canonical form, including duplicate keys, infinities and lone surrogates.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_parse_object,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("The JSON is nested too deeply.") from error
    return value


def require_supported(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses keywords that :func:`iter_violations` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unknown := set(schema)
        - _VALIDATION_KEYWORDS
        - set(_BOUNDS)
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"These schema keywords are not supported: {', '.join(sorted(unknown))}."
        )
    nested = [
        schema[keyword]
        for keyword in ("additionalProperties", "items")
        if keyword in schema
    ]
    for subschema in [
        *nested,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ]:
        require_supported(subschema)


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the JSON path and keyword of each constraint that a parsed value violates, such as ``$.limit:maximum``."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}:forbidden",)
        return
    yield from (
        f"{path}:{keyword}"
        for keyword, rule in schema.items()
        if not _satisfies_constraint(value, keyword, rule)
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        yield from (
            f"{path}.{name}:required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[name], subschema, f"{path}.{name}")


def _satisfies_constraint(value: Any, keyword: str, rule: Any) -> bool:
    match keyword:
        case "type":
            allowed = {rule} if isinstance(rule, str) else set(rule)
            return (
                _TYPE_NAMES[type(value)] in allowed
                or type(value) is int
                and "number" in allowed
            )
        case "enum":
            return any(_satisfies_constraint(value, "const", option) for option in rule)
        case "const":
            return to_canonical_json(value) == to_canonical_json(
                parse(to_canonical_json(rule))
            )
        case "pattern":
            return not isinstance(value, str) or re.search(rule, value) is not None
        case "anyOf":
            return any(not any(iter_violations(value, option)) for option in rule)
    applicable_types, compare = _BOUNDS.get(keyword, ((), None))
    return type(value) not in applicable_types or compare(
        len(value) if isinstance(value, str | list) else value, rule
    )


def _parse_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("A key is repeated.")
    return members


def _parse_number(text: str) -> int | float:
    if not math.isfinite(value := float(text)):
        raise ValueError(f"{text} is not a finite number.")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value
