"""Strict JSON parsing.

``from_json`` alone is too permissive for raw input: it ignores trailing content after the first value and coerces
numbers to strings. Here the schema is declared with ``variant`` leaf fields, and each field is accepted
only if its JSON type matches the expected type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# JSON types accepted for each SQL type. Integers are accepted as doubles, but not the reverse.
_ACCEPTED_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "bigint": "BIGINT",
    "double": "BIGINT|DOUBLE|DECIMAL",
    "array<string>": "ARRAY<STRING>|ARRAY<VOID>",
}


def parse_document(text: Column, schema: str) -> Column:
    """Return a one-row generator of ``text`` parsed as ``schema``; null unless it is exactly one matching JSON value.

    The text is wrapped in an envelope that ends with its checksum. The parser reaches the checksum only if the
    text is not truncated and has no trailing content. Using a generator also blocks predicate pushdown into
    the expression, which would parse every document again.
    """
    checksum = xxhash64(text)
    envelope = concat(
        lit('{"values":['), text, lit('],"seal":'), checksum.cast("string"), lit("}")
    )
    parsed = from_json(
        envelope,
        f"values array<{schema}>, seal bigint, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(record: Column) -> Column:
        is_valid = (
            record["unreadable"].isNull()
            & (record["seal"] == checksum)
            & (size(record["values"]) == 1)
        )
        return when(is_valid, record["values"][0])

    return explode(transform(array(parsed), extract_payload))


def cast_variant(field: Column, sql_type: str) -> Column:
    """Cast a ``variant`` field to ``sql_type``, returning null if it is missing, null or of another JSON type."""
    return when(
        schema_of_variant(field).rlike(f"^({_ACCEPTED_TYPES[sql_type]})"),
        field.try_cast(sql_type),
    )


def has_type_mismatch(field: Column, sql_type: str) -> Column:
    """Return true if a ``variant`` field is present but does not match ``sql_type``."""
    return field.isNotNull() & cast_variant(field, sql_type).isNull()
