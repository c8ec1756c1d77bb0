"""Strict JSON parsing and serialization.

Responses are parsed as VARIANT rather than with a schema. This distinguishes the number 1 from
the string "1" and prevents one element of the wrong shape from invalidating the whole array.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    parse_json,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tickerloom.functions.columns import ColumnOrName, bind

END_SENTINEL = "tickerloom:end-of-document"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches the contents of a JSON string, excluding the surrounding quotes.
STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'
# JSON strings lose their quotes when read as text. This prefix distinguishes them from other types.
STRING_MARKER = "~"


def parse_json_array(
    text: ColumnOrName, keys: Sequence[str], field: str | None = None
) -> Column:
    """Parse a JSON array, either at the top level or under `field` of a JSON object.

    Returns null unless the entire text is one well-formed document of that shape. Spark's parser
    stops after the first value, so the text is wrapped in an array ending in a sentinel. The
    sentinel is the second element only if the document has no trailing content.

    Duplicate keys resolve to the last value, regardless of the session config. For an element
    with duplicate keys, only the fields in `keys` are guaranteed to be preserved.
    """
    document = concat(lit("["), text, lit(f',"{END_SENTINEL}"]'))
    path = f"$[0].{field}" if field else "$[0]"

    def unwrap(parsed: Column) -> Column:
        is_complete = try_variant_get(parsed, "$[1]", "string") == END_SENTINEL
        elements = when(is_complete, try_variant_get(parsed, path, "array<variant>"))
        may_have_duplicate_keys = parsed.isNull() & (json_array_length(document) == 2)
        return elements.when(
            may_have_duplicate_keys, _parse_per_element(document, keys, field)
        )

    return bind(try_parse_json(document), unwrap)


def _parse_per_element(
    document: Column, keys: Sequence[str], field: str | None
) -> Column:
    """Parse with `from_json`, which keeps a duplicate key's last value where VARIANT would fail."""

    def parse_object(raw: Column, field_names: Sequence[str]) -> Column:
        schema = ", ".join(f"`{STRING_MARKER}{name}` string" for name in field_names)
        return when(raw.startswith("{"), from_json(raw, schema, STRICT_JSON_OPTIONS))

    def parse_array(raw: Column) -> Column:
        return when(
            raw.startswith("["), from_json(raw, "array<string>", STRICT_JSON_OPTIONS)
        )

    def struct_to_variant(parsed: Column) -> Column:
        variant_fields = struct(
            *(_as_variant(parsed[STRING_MARKER + key]).alias(key) for key in keys)
        )
        non_object_fallback = when(parsed.isNull(), parse_json(lit("[]")))
        return non_object_fallback.otherwise(to_variant_object(variant_fields))

    def parse_element(raw: Column) -> Column:
        return coalesce(
            _as_variant(raw), bind(parse_object(raw, keys), struct_to_variant)
        )

    def extract_elements(wrapped: Column) -> Column:
        raw = when(get(wrapped, 1) == STRING_MARKER + END_SENTINEL, get(wrapped, 0))
        array_json = parse_object(raw, [field])[STRING_MARKER + field] if field else raw
        return transform(bind(array_json, parse_array), parse_element)

    marked_json = regexp_replace(
        document, f'"{STRING_CONTENT_PATTERN}"', f'"{STRING_MARKER}$1"'
    )
    return bind(bind(marked_json, parse_array), extract_elements)


def _as_variant(raw: Column) -> Column:
    """Strip string markers and convert to VARIANT. Return null if the value has duplicate keys."""
    unmarked_json = regexp_replace(
        coalesce(raw, lit("null")), f'"{STRING_MARKER}{STRING_CONTENT_PATTERN}"', '"$1"'
    )
    string_variant = when(
        raw.startswith(STRING_MARKER), substr(raw, lit(2)).cast("variant")
    )
    return string_variant.otherwise(try_parse_json(unmarked_json))


def is_json_object(value: ColumnOrName) -> Column:
    return schema_of_variant(value).startswith("OBJECT")


def json_string(value: ColumnOrName, field: str) -> Column:
    """Return a JSON object's field if it is a string, otherwise null."""
    return _typed_field(value, field, "STRING")


def json_integer(value: ColumnOrName, field: str) -> Column:
    """Return a JSON object's field if it is an integer literal, otherwise null."""
    return _typed_field(value, field, "BIGINT")


def _typed_field(value: ColumnOrName, field: str, sql_type: str) -> Column:
    field_value = try_variant_get(value, f"$.{field}", "variant")
    return when(
        schema_of_variant(field_value) == sql_type, field_value.try_cast(sql_type)
    )


def json_record(*fields: ColumnOrName) -> Column:
    """Serialize the fields as a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
