"""Strict JSON parsing and lossless JSON serialization of message payloads.

A payload is valid only if it is exactly one UTF-8 JSON object, and a field only if it has the
declared JSON type. ``from_json`` alone is more lenient: it ignores trailing text and coerces
numbers to strings. Every payload therefore gets a fast typed parse, and the few with an
ambiguous result fall back to a second, strict parse.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    nvl2,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from civicflow.functions.columns import (
    ColumnOrName,
    null_as_false,
    map_lookup,
    with_column_evaluated_once,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}

# Matches strings that from_json may have coerced from a non-string JSON value.
_MAYBE_NON_STRING_PATTERN = r'^(?:[\[{"]|(?:true|false|[-+.\deE]+)\z)'

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "~"
_JSON_TYPE_BY_FIRST_CHAR = {
    _STRING_MARKER: "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def to_payload(*fields: ColumnOrName) -> Column:
    """Serialize the fields as one JSON object, including null fields."""
    return to_json(
        struct(*fields),
        {
            "ignoreNullFields": "false",
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        },
    )


def to_timestamped_payload(*fields: ColumnOrName) -> Column:
    """Serialize like `to_payload`, prepending the processing time as ``timestamp``."""
    return to_payload(current_timestamp().alias("timestamp"), *fields)


def to_compact_payload(
    fields: Mapping[str, Column], doubles: Collection[str]
) -> Column:
    """Serialize like `to_payload`, writing the ``doubles`` in their shortest round-trip form."""

    def serialize_member(name: str, value: Column) -> Column:
        if name in doubles:
            return concat(
                lit(f'"{name}":'), coalesce(_format_shortest_double(value), lit("null"))
            )
        return regexp_replace(to_payload(value.alias(name)), r"^\{|\}\z", "")

    members = concat_ws(
        ",", *(serialize_member(name, value) for name, value in fields.items())
    )
    return concat(lit("{"), members, lit("}"))


def swap_field_names(text: Column, name_a: str, name_b: str) -> Column:
    """Swap the names of two top-level fields in a JSON object, leaving the rest unchanged."""

    def matches_key(token: Column, name: str) -> Column:
        key_pattern = "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        return token.rlike(rf'^"{key_pattern}"\s*:')

    def append_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + when(token == "{", 1).when(token == "}", -1).otherwise(0)
        new_key = when(matches_key(token, name_a), f'"{name_b}"').when(
            matches_key(token, name_b), f'"{name_a}"'
        )
        renamed = when(depth == 1, concat(new_key, substring_index(token, '"', -1)))
        return struct(
            depth.alias("depth"),
            concat(acc["text"], coalesce(renamed, token)).alias("text"),
        )

    tokens = regexp_extract_all(
        text, lit(rf'{_JSON_STRING_PATTERN}\s*:?|[{{}}]|[^"{{}}]+'), 0
    )
    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    return aggregate(tokens, initial_state, append_token)["text"]


def with_parsed_fields(
    messages: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Parse ``payload``; ``field_types`` maps field names to ``string``, ``double`` or ``int``.

    Adds ``text``, null unless the payload is valid UTF-8, and the struct ``fields``, null unless
    it is one JSON object. A missing or mistyped field is null and does not affect the others.
    """
    text = col("text")
    fast_parse = col("_quick")
    strict_parse = col("_careful")
    typed_schema = ", ".join(f"`{name}` {dtype}" for name, dtype in field_types.items())
    marked_schema = (
        "struct<"
        + "".join(f"`{_STRING_MARKER}{name}` string, " for name in field_types)
        + "end string>"
    )

    # If the only closing brace is the payload's last character, there is no trailing text.
    before_brace = substring_index(text, "}", 1)
    is_unambiguous = text.startswith("{") & (
        octet_length(before_brace) == octet_length(text) - 1
    )
    is_unambiguous &= fast_parse["_error"].isNull()
    for name in (name for name, dtype in field_types.items() if dtype == "string"):
        is_unambiguous &= ~null_as_false(
            fast_parse[name].rlike(_MAYBE_NON_STRING_PATTERN)
        )

    strict_object = _get_parsed_object(strict_parse)
    validated_fields = [
        _cast_if_type_matches(strict_object[_STRING_MARKER + name], dtype).alias(name)
        for name, dtype in field_types.items()
    ]
    parsed_fields = when(strict_parse.isNull(), fast_parse).when(
        _is_single_object(strict_parse),
        struct(*validated_fields, lit(None).alias("_error")),
    )
    parsed_df = (
        messages.withColumn("text", _decode_utf8("payload"))
        .withColumn(
            "_quick",
            from_json(text, f"{typed_schema}, _error string", _STRICT_JSON_OPTIONS),
        )
        .withColumn(
            "_careful",
            when(~is_unambiguous, _parse_with_string_markers(text, marked_schema)),
        )
        .select(*messages.columns, text, parsed_fields.alias("fields"))
    )
    return with_column_evaluated_once(parsed_df, "fields", col("fields"))


def with_field_types(messages: DataFrame) -> DataFrame:
    """Filter to messages that are exactly one JSON object, and list their top-level ``fields``.

    Each element is a struct of the ``field_name`` and the ``json_type`` of its value.
    """

    def describe_field(field: Column) -> Column:
        inferred_type = map_lookup(
            substring(field["value"], 1, 1), _JSON_TYPE_BY_FIRST_CHAR
        )
        json_type = nvl2(
            field["value"], coalesce(inferred_type, lit("number")), lit("null")
        )
        return struct(
            _strip_string_marker(field["key"]).alias("field_name"),
            json_type.alias("json_type"),
        )

    parsed = col("_parsed")
    fields = transform(map_entries(_get_parsed_object(parsed)), describe_field)
    parse_expr = _parse_with_string_markers(
        _decode_utf8("payload"), "map<string, string>"
    )
    return (
        with_column_evaluated_once(messages, "_parsed", parse_expr)
        .filter(_is_single_object(parsed))
        .select(*messages.columns, array_distinct(fields).alias("fields"))
    )


def _format_shortest_double(number: Column) -> Column:
    """Format a double in its shortest round-trip form.

    Before version 19, Java writes some very large and very small doubles with redundant digits.
    """
    default_str = number.cast("string")
    candidates = (format_string(f"%.{decimals}E", number) for decimals in range(1, 17))
    shortest = coalesce(
        *(
            when(candidate.try_cast("double") == number, candidate)
            for candidate in candidates
        ),
        default_str,
    )
    normalized = regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    return when(default_str.contains("E"), normalized).otherwise(default_str)


def _decode_utf8(payload_col: str) -> Column:
    return try_validate_utf8(col(payload_col).cast("string"))


def _parse_with_string_markers(text: Column, object_type: str) -> Column:
    """Parse JSON with a marker prefixed to every string, to distinguish strings from other types.

    The text is wrapped in an array and followed by a sentinel, which is parsed as the second
    element only if the text is a single complete value. A payload cannot forge the sentinel,
    because its key has no marker.
    """
    marked = regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped = concat(lit('{"parts":['), marked, lit(',{"end":""}]}'))
    return from_json(
        wrapped, f"parts array<{object_type}>, _error string", _STRICT_JSON_OPTIONS
    )


def _get_parsed_object(parsed: Column) -> Column:
    return get(parsed["parts"], 0)


def _is_single_object(parsed: Column) -> Column:
    has_sentinel = get(parsed["parts"], 1)["end"].isNotNull()
    return (
        parsed["_error"].isNull()
        & _get_parsed_object(parsed).isNotNull()
        & has_sentinel
    )


def _cast_if_type_matches(value: Column, dtype: str) -> Column:
    if dtype == "string":
        return when(value.startswith(_STRING_MARKER), _strip_string_marker(value))
    return value.try_cast(dtype)


def _strip_string_marker(text: Column) -> Column:
    return substr(text, lit(len(_STRING_MARKER) + 1))
