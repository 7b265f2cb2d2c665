"""Strict JSON parsing with per-field type validation.

``from_json`` alone is too lenient for persisted data: it accepts single quotes, ignores trailing content
after the first value, and reports a type mismatch in one field the same way as malformed JSON. Here malformed
JSON yields nothing, and a field of the wrong type becomes null without affecting the other fields. A string
field that holds another JSON type yields that value's JSON text, and duplicate keys resolve to the last value.

Flat, well-typed records are parsed once. Only the remaining records need additional parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    element_at,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

_CORRUPT_RECORD_COLUMN = "_broken_text"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_LIKE_OBJECT = r'"(?:\{|\\u007[bB])'


def _is_single_value(text: Column) -> Column:
    """Check that the text is exactly one JSON value with no trailing content.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel. The parser reads
    the sentinel as the second element only if nothing follows the value.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return get(elements, 1).eqNullSafe(sentinel)


def _has_no_early_closing_brace(text: Column) -> Column:
    """Check that no closing brace occurs before the last byte, which rules out trailing content after an object."""
    return (
        ~substring(text.cast("binary"), 1, octet_length(text) - 1)
        .cast("string")
        .contains("}")
    )


def _has_no_trailing_content(text: Column) -> Column:
    """Check that nothing follows the leading JSON object. Flat records skip the second parse."""
    return _has_no_early_closing_brace(text) | _is_single_value(text)


def _prefix_strings(text: Column) -> Column:
    """Prefix every JSON string and key with ``s``, so that a value's first character identifies its type."""
    return regexp_replace(text, _STRING_LITERAL, '"s$1"')


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object. Validate the result with :func:`is_object` and read it with :func:`fields`."""
    return from_json(
        text,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _STRICT_JSON_OPTIONS,
    )


def is_object(text: Column, parsed: Column) -> Column:
    """Check that ``text`` is a well-formed JSON object. ``parsed`` is its :func:`parse_object` result."""
    is_flat_and_valid = parsed[
        _CORRUPT_RECORD_COLUMN
    ].isNull() & _has_no_early_closing_brace(text)
    return parsed.isNotNull() & (
        is_flat_and_valid | (text.rlike(r"^\s*\{") & _is_single_value(text))
    )


def fields(text: Column, parsed: Column, schema: StructType) -> Column:
    """Return a well-formed object's fields as a struct. An int field is null unless it is a 32-bit JSON integer."""

    def enforce_type(
        value: Column, data_type: DataType, path: tuple[str, ...]
    ) -> Column:
        # When Spark fails to parse a value, it keeps any earlier value of the same key.
        is_last = parsed[_CORRUPT_RECORD_COLUMN].isNull() | value.isNull()
        if isinstance(data_type, StructType):
            children = {
                field.name: enforce_type(
                    value[field.name], field.dataType, (*path, field.name)
                )
                for field in data_type
            }
            is_struct = (
                (is_last | _get_last_value(text, path).startswith("{"))
                if path
                else lit(True)
            )
            return when(
                value.isNotNull() & is_struct,
                struct(*[child.alias(name) for name, child in children.items()]),
            )
        if isinstance(data_type, ArrayType):
            return when(is_last | _get_last_value(text, path).startswith("["), value)
        if data_type == IntegerType():
            return when(is_last, value).otherwise(
                _get_last_value(text, path).try_cast("int")
            )
        return value

    return enforce_type(parsed, schema, ())


def _get_last_value(text: Column, path: tuple[str, ...]) -> Column:
    """Return the value at a key path in :func:`_prefix_strings` form. Duplicate keys resolve to the last value."""
    value = _prefix_strings(text)
    for key in path:
        value = from_json(value, f"s{key} string", _STRICT_JSON_OPTIONS)[f"s{key}"]
    return value


def extract_array_objects(text: Column) -> Column:
    """Return the elements of a JSON array, with objects as JSON strings and all other elements as null.

    The result is null if the text is not a well-formed array.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(",["), sentinel, lit("]]"))

    def nullify_non_objects(parsed: Column) -> Column:
        elements = get(parsed, 0)
        # A string that starts with a brace looks like an object once parsed, so reparse with those braces removed.
        sanitized = from_json(
            regexp_replace(text, _STRING_LIKE_OBJECT, '"'),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        )
        type_probes = when(
            text.contains('"{') | text.contains('"\\u007'), sanitized
        ).otherwise(elements)
        objects = zip_with(
            elements,
            type_probes,
            lambda element, probe: when(probe.startswith("{"), element),
        )
        return when(get(parsed, 1) == array(sentinel), objects)

    return transform(
        array(from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)),
        nullify_non_objects,
    )[0]


def shape(text: Column) -> Column:
    """Return a schema signature. Equal signatures imply the same :func:`infer_field_types` result, at far lower cost.

    If Spark cannot infer a schema, as with malformed JSON, the signature is unique to the text.
    """
    schema = when(
        _has_no_trailing_content(text), schema_of_variant(try_parse_json(text))
    )
    return coalesce(schema, concat(lit("text:"), text))


def infer_field_types(text: Column) -> Column:
    """Return a JSON object's top-level fields as an array of ``(field, json_type)``, or null for any other input."""
    entries = when(
        _has_no_trailing_content(text),
        from_json(_prefix_strings(text), "map<string,string>", _STRICT_JSON_OPTIONS),
    )

    def describe_field(key: Column, value: Column) -> Column:
        json_type = (
            when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        return struct(substr(key, lit(2)).alias("field"), json_type.alias("json_type"))

    def describe_last_value_per_key(field_map: Column) -> Column:
        keys = reverse(map_keys(field_map))
        values = reverse(map_values(field_map))
        return transform(
            array_distinct(keys),
            lambda key: describe_field(
                key, element_at(values, array_position(keys, key).cast("int"))
            ),
        )

    return transform(array(entries), describe_last_value_per_key)[0]


def to_json_object(*columns: Column) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
