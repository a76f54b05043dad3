"""Strict JSON Lines parsing: each line must contain exactly one JSON object.

Spark's JSON reader is too permissive for an audit trail: it accepts single quotes, expands an array into
multiple records and ignores anything after the first value. Each line is instead parsed as the first element
of an array that ends with a sentinel: the line's own hash, which the line cannot contain. The sentinel is
the second element only if the line is exactly one object.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    md5,
    regexp_replace,
    replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)

from starsift.functions.expressions import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_line_"
# Patterns for numbers that Spark may have rounded or reformatted, and for JSON string and number literals.
_REFORMATTED_NUMBER_PATTERN = r'\A(?:-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"-?Infinity"|0)\z'
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][-+.0-9eE]*)'
_NUMBER_PATTERN = r"\A\s*[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\s*\z"


def _parse_single_object(line: Column, object_type: str) -> Column:
    sentinel = md5(line)
    wrapped = concat(
        lit("["), line, lit(f',{{"{_END_SENTINEL}":"'), sentinel, lit('"}]')
    )
    parsed = from_json(wrapped, f"array<{object_type}>", _STRICT_JSON_OPTIONS)
    return bind(
        parsed,
        lambda values: when(
            (size(values) == 2) & (get(values, 1)[_END_SENTINEL] == sentinel), values[0]
        ),
    )


def parse_object(line: Column, fields_ddl: str) -> Column:
    """Parse a line into a struct with the given DDL fields; null unless the line is a single JSON object."""
    return _parse_single_object(line, f"struct<{fields_ddl}, {_END_SENTINEL} string>")


def parse_object_entries(line: Column) -> Column:
    """Parse a line into top-level (key, string value) entries, keeping the last entry for duplicate keys."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = bind(
            reverse(keys),
            lambda reversed_keys: F.filter(
                entries,
                lambda entry, i: array_position(reversed_keys, entry["key"])
                == size(entries) - i,
            ),
        )
        return when(size(array_distinct(keys)) == size(entries), entries).otherwise(
            deduplicated
        )

    return bind(
        map_entries(_parse_single_object(line, "map<string,string>")), deduplicate_keys
    )


def infer_field_types(line: Column) -> Column:
    """Return a line's top-level (field_name, json_type) pairs; null unless it is a single JSON object.

    ``"5"`` and ``5`` are indistinguishable when parsed as strings. Inserting a space after every quote does
    not affect JSON validity and makes string values, and only string values, start with a space.
    """

    def infer_entry_type(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char == " ", "string")
            .when(first_char.isNull(), "null")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = replace(substr(entry["key"], lit(2)), lit('" '), lit('"'))
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    return transform(
        parse_object_entries(replace(line, lit('"'), lit('" '))), infer_entry_type
    )


def extract_scalar_text(value: Column, line: Column, field: str) -> Column:
    """Return a scalar field's text, or null if the field is an array or object in the source line.

    Numbers keep their original digits. The line is reparsed, with all numbers quoted, only if the value
    starts with a bracket or looks like a number that Spark may have reformatted.
    """
    prefix = substring(value, 1, 32)
    needs_reparse = (
        prefix.startswith("[")
        | prefix.startswith("{")
        | prefix.rlike(_REFORMATTED_NUMBER_PATTERN)
    )
    raw_value = from_json(
        regexp_replace(line, _STRING_OR_NUMBER_PATTERN, '"$1$2"'), f"`{field}` variant"
    )[field]
    reparsed = bind(
        raw_value,
        lambda variant: when(
            schema_of_variant(variant) == "STRING", variant.cast("string")
        ),
    )
    return when(needs_reparse, reparsed).otherwise(value)


def number(value: Column, data_type: str) -> Column:
    """Cast a field's text to a numeric type, whether or not it was quoted; null if it is not numeric.

    Integer types accept whole numbers in any notation, such as ``1.0`` or ``1e3``.
    """
    if data_type == "double":
        return when(value.rlike(_NUMBER_PATTERN), value.try_cast(data_type))
    decimal_value = value.try_cast("decimal(38,19)")
    return when(
        value.rlike(_NUMBER_PATTERN) & (decimal_value % 1 == 0),
        decimal_value.try_cast(data_type),
    )


def parse_integer_array(value: Column) -> Column:
    """Cast a variant to an integer array. Non-arrays and elements that cannot be cast become null."""
    return transform(
        value.try_cast("array<variant>"), lambda item: to_json(item).try_cast("bigint")
    )
