"""Strict JSON parsing and lenient type casting, built on Spark's variant type.

``from_json`` is a poor fit for model output: it accepts single quotes and trailing text, and one type
mismatch can null out other fields. It is only used as a fallback for valid JSON that the variant parser
rejects: input with duplicate keys (the last value is kept) or a very long string.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StructType

from pageloom.functions.sql_text import let, literals, struct

NUMERIC_VARIANT_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")

# Variant types accepted for each declared scalar type.
ACCEPTED_VARIANT_TYPES = {
    "string": ("STRING", *NUMERIC_VARIANT_TYPES),
    "int": ("BIGINT",),
    "bigint": ("BIGINT",),
    "double": NUMERIC_VARIANT_TYPES,
    "boolean": ("BOOLEAN",),
}

_OPTIONS = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '{2**31 - 1}')"


def parse_value(text: str, data_type: str) -> str:
    """Parse text as the given struct or map type. Return null unless it is exactly one JSON object."""
    is_valid_object = rf"{text} RLIKE r'^\s*\{{' AND {_is_valid(text)}"
    fallback = (
        f"if({is_valid_object}, from_json({text}, '{data_type}', {_OPTIONS}), NULL)"
    )
    return f"coalesce({_from_variant(text, data_type)}, {fallback})"


def parse_object(text: str, schema: StructType) -> str:
    """Parse text with the given schema. Return null unless it is exactly one JSON object.

    Unknown fields are ignored. Missing or mistyped values become null without affecting other fields, except
    that numbers in string fields are cast to strings.
    """
    return let(
        "shaped",
        parse_value(text, _with_variant_leaves(schema)),
        cast_variant_leaves("shaped", schema),
    )


def is_value(text: str) -> str:
    return f"({_from_variant(text, 'VARIANT')} IS NOT NULL OR {_is_valid(text)})"


def is_object(text: str) -> str:
    return f"({parse_value(text, 'STRUCT<>')} IS NOT NULL)"


def to_json(value: str) -> str:
    """Serialize a value to JSON, including null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def cast_variant_leaves(value: str, data_type: DataType) -> str:
    """Recursively cast variant leaves to their declared types, using null on a type mismatch."""
    if isinstance(data_type, StructType):
        fields = {
            field.name: cast_variant_leaves(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        }
        return f"if({value} IS NULL, NULL, {struct(**fields)})"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item -> {cast_variant_leaves('item', data_type.elementType)})"
    sql_type = data_type.simpleString()
    if sql_type == "variant":
        return value
    variant_type = f"substring_index(schema_of_variant({value}), '(', 1)"
    return f"if({variant_type} IN ({literals(ACCEPTED_VARIANT_TYPES[sql_type])}), try_cast({value} AS {sql_type}), NULL)"


def has_unknown_fields(variant_map: str, schema: StructType) -> str:
    """Check whether an object, given as a map of variants, has a field at any depth that is not in the schema."""
    checks = [
        f"size(array_except(map_keys(members), array({literals(schema.names)}))) > 0"
    ]
    for field in schema:
        is_array = isinstance(field.dataType, ArrayType)
        if isinstance(
            nested_type := field.dataType.elementType if is_array else field.dataType,
            StructType,
        ):
            value = (
                f"members['{field.name}']"
                if is_array
                else f"array(members['{field.name}'])"
            )
            objects = f"try_cast({value} AS ARRAY<MAP<STRING, VARIANT>>)"
            checks.append(
                f"exists({objects}, item -> {has_unknown_fields('item', nested_type)})"
            )
    return let("members", variant_map, f"coalesce({' OR '.join(checks)}, false)")


def _from_variant(text: str, data_type: str) -> str:
    checksum_matches = f"try_variant_get(pair, '$[1]', 'BIGINT') = xxhash64({text})"
    value = (
        f"if({checksum_matches}, try_variant_get(pair, '$[0]', '{data_type}'), NULL)"
    )
    return let("pair", f"try_parse_json({_wrap_with_checksum(text)})", value)


def _is_valid(text: str) -> str:
    return f"get(from_json({_wrap_with_checksum(text)}, 'ARRAY<STRING>', {_OPTIONS}), 1) <=> string(xxhash64({text}))"


def _wrap_with_checksum(text: str) -> str:
    """Wrap the text and its hash in a JSON array to detect trailing content.

    Spark stops parsing after the first value. Once wrapped, trailing content breaks the array or displaces the hash.
    """
    return f"concat('[', {text}, ',', string(xxhash64({text})), ']')"


def _with_variant_leaves(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        fields_ddl = ", ".join(
            f"`{field.name}`: {_with_variant_leaves(field.dataType)}"
            for field in data_type
        )
        return f"STRUCT<{fields_ddl}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_with_variant_leaves(data_type.elementType)}>"
    return "VARIANT"
