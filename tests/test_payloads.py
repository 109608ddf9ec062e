"""Compare strict payload decoding with Python's JSON parser. All payloads are synthetic."""

import json
import random

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from civicflow.functions.payloads import with_field_types, with_parsed_fields
from civicflow.sources.feeds import AIR, decode
from tests.odd_city import EDGE_CASE_STRINGS
from tests.records import air, make_dataframe, raw

FIELD_TYPES = {"name": "string", "count": "int", "level": "double"}
JSON_VALUE_CASES = (
    *(
        "0",
        "-0",
        "7",
        "7.0",
        "7.5",
        "1e2",
        "1E-2",
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    *(
        "123456789012345678901234567890123456789012345",
        "0.1234567890123456789",
        "1e308",
    ),
    *(
        '"7"',
        '"7.5"',
        '""',
        '" "',
        '"true"',
        '"NaN"',
        '"Infinity"',
        '"-INF"',
        '"{}"',
        '"e"',
    ),
    *(
        r'"\"\\\u00e9\n"',
        r'"\ud83d\ude8c"',
        r'"\u0000"',
        '"Ｂ１"',
        "true",
        "false",
        "null",
    ),
    *("[]", "[7]", "{}", '{"count": 7}', '{"a": 1, "a": 2}', "[" * 40 + "]" * 40),
    *(
        "NaN",
        "Infinity",
        "07",
        "+7",
        ".5",
        "7.",
        "0x7",
        "'7'",
        "nul",
        '"\t"',
        r'"\x"',
        "",
    ),
)
PAYLOAD_STRUCTURE_CASES = (
    *(
        "",
        " ",
        "{}",
        " {} ",
        "\r\n{}\t",
        "\f{}",
        "\ufeff{}",
        "{}\0",
        "{},",
        "{}{}",
        "{},{}",
        "{}]",
    ),
    *(
        "{",
        "}",
        "[]",
        "[{}]",
        "7",
        '"{}"',
        "null",
        "{name: 1}",
        '{"count": 1,}',
        "{} // note",
    ),
    *(
        '{"count": 1} {"count": 2}',
        '{"count": 1, "count": 2}',
        '{"count": 1, "count": "2"}',
    ),
    *('{"count": "1", "count": 2}', '{"Count": 1}', r'{"\u0063ount": 1}', '{"": 1}'),
    *(
        '{"_error": "x", "count": 1}',
        '{"_seal": 1, "name": "}"}',
        '{}]}, {"parts": [{}',
    ),
)


def payloads() -> list[bytes | None]:
    """Return payloads for every field/value pair and structure case, plus fuzzed variants."""
    valid_fields = {"name": '"a b"', "count": "12", "level": "0.5", "other": "1"}
    objects = [
        valid_fields | {name: value}
        for name in valid_fields
        for value in JSON_VALUE_CASES
    ]
    texts = [
        "{" + ", ".join(f'"{k}": {v}' for k, v in obj.items()) + "}" for obj in objects
    ]
    rng, mutated = random.Random(1), []
    for _ in range(3000):
        payload = bytearray(rng.choice(texts).encode())
        offset = rng.randrange(len(payload) + 1)
        inserted = rng.choices(b'{}[]",:\\ .e-1n\xc3', k=rng.randrange(3))
        payload[offset : offset + rng.randrange(3)] = inserted
        mutated.append(bytes(payload))
    return [
        None,
        b"\xff{}",
        *(text.encode() for text in (*texts, *PAYLOAD_STRUCTURE_CASES)),
        *mutated,
    ]


def reference_parse_payload(payload: bytes | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads((payload or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_cast_value(value: object, data_type: str) -> object:
    if data_type == "string":
        return (
            value.encode(errors="replace").decode() if isinstance(value, str) else None
        )
    if data_type == "int":
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    return float(value) if type(value) in (int, float) else None


def test_parsed_fields_match_reference_parser(spark: SparkSession):
    messages_df = make_dataframe(
        spark, "feed_messages", [raw("any", payload) for payload in payloads()]
    )
    mismatches = []
    for row in with_parsed_fields(messages_df, FIELD_TYPES).collect():
        expected = reference_parse_payload(row.payload)
        if expected is not None:
            expected = [
                reference_cast_value(expected.get(name), data_type)
                for name, data_type in FIELD_TYPES.items()
            ]
        if expected != (row.fields and [row.fields[name] for name in FIELD_TYPES]):
            mismatches.append((row.payload, row.fields))
    assert mismatches == []


def test_inferred_field_types_match_reference_parser(spark: SparkSession):
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    messages_df = make_dataframe(
        spark, "feed_messages", [raw("any", payload) for payload in payloads()]
    )
    expected = {
        payload: {
            name: type_names.get(type(value), "number")
            for name, value in parsed.items()
        }
        for payload in payloads()
        if (parsed := reference_parse_payload(payload)) is not None
    }
    result = with_field_types(messages_df).collect()
    assert {row.payload: dict(row.fields) for row in result} == expected


def test_multi_megabyte_payload_is_fully_parsed(spark: SparkSession):
    large_payload = json.dumps({"notes": {"all": 'x"\n' * 10**6}, "count": 5}).encode()
    messages_df = make_dataframe(
        spark,
        "feed_messages",
        [raw("any", large_payload), raw("any", large_payload + b"!")],
    )
    assert with_parsed_fields(messages_df, FIELD_TYPES).select(
        "fields.count"
    ).collect() == [(5,), (None,)]


def test_encode_decode_round_trip(spark: SparkSession):
    levels = (None, 0.1 + 0.2, 12.0, -1e-7, 1.7e308, 5e-324)
    records = [
        air(0, sensor_id=text, pm25=level)
        for text in EDGE_CASE_STRINGS
        for level in levels
    ]
    records_df = make_dataframe(spark, AIR.name, records)
    messages_df = records_df.select(
        col("rec_id").alias("msg_id"),
        lit(AIR.name).alias("topic"),
        AIR.payload().alias("payload"),
        "arrived_at",
    )
    assert decode(messages_df, AIR).drop("topic").collect() == records_df.collect()
