"""Tests for decoding payloads into typed columns. Payloads are synthetic, and many are deliberately malformed."""

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
)

from tests.builders import START, make_event, make_dataframe, make_message, messages
from tests.compare import assert_rows_equal, to_sorted_tuples
from ticklake.operators.decode import decode, extract_payload_shapes, select_tick_schema
from ticklake.schemas import TICK_SCHEMA, TICK_FIELDS, record


def decode_values(spark, field_name, json_values, schema=TICK_SCHEMA):
    decoded_df = decode(
        messages(spark, [f'{{"{field_name}": {value}}}' for value in json_values]),
        schema,
    )
    return [
        value
        for (value,) in decoded_df.orderBy("kafka_offset").select(field_name).collect()
    ]


def test_tick_schema_decodes_v1_and_v2(spark):
    v1 = make_event(1)
    v2 = make_event(
        2, schema_version="v2", analyst_rating="BUY", market_cap_billions=12.5
    )
    decoded_df = decode(messages(spark, [v1, v2 | {"unknown": [1]}]))
    assert_rows_equal(
        decoded_df.select(*TICK_FIELDS),
        [(*v1.values(), None, None), tuple(v2.values())],
    )


def test_double_accepts_numbers_and_non_finite_literals(spark):
    cases = {
        "7": 7.0,
        "1e2": 100.0,
        "-0.5": -0.5,
        "Infinity": math.inf,
        '"-Infinity"': -math.inf,
        "1e999": math.inf,
    }
    cases |= dict.fromkeys(
        ['"12.5"', '""', "true", "null", "[1]", '{"a": 1}', '"+INF"', '"nan"']
    )
    assert decode_values(spark, "price", cases) == list(cases.values())
    assert all(map(math.isnan, decode_values(spark, "price", ["NaN", '"NaN"'])))


def test_long_accepts_only_64_bit_integer_literals(spark):
    cases = {"12": 12, "-3": -3, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "1.0", "1e2", '"12"', "true", "NaN"])
    assert decode_values(spark, "volume", cases) == list(cases.values())


def test_string_preserves_text_and_serializes_other_values_as_compact_json(spark):
    cases = {
        '" padded "': " padded ",
        '""': "",
        r'"a\"b\\ é😀"': 'a"b\\ é😀',
        '"INFY"': "INFY",
        **{
            number: number
            for number in [
                "7",
                "1.5",
                "12345678.9",
                "-20000000.0",
                "0.0001",
                "0.00012345678901234567",
            ]
        },
        "true": "true",
        "NaN": "NaN",
        r'{"z": [1, " a\" "], "a": null}': r'{"z":[1," a\" "],"a":null}',
    }
    assert decode_values(spark, "symbol", cases) == list(cases.values())


def test_type_mismatch_does_not_affect_other_fields(spark):
    decoded_df = decode(
        messages(spark, [make_event(price="cheap", volume={"lots": [1]})])
    )
    assert to_sorted_tuples(decoded_df, "symbol", "price", "volume", "producer_id") == [
        ("ACME", None, None, "feed-1")
    ]


def test_duplicate_json_key_uses_last_value(spark):
    assert decode_values(
        spark, "price", ['1, "price": 2', '1, "price": null', '1, "price": "x"']
    ) == [2, None, None]
    shapes_df = extract_payload_shapes(
        messages(spark, [r'{"event_id": "a", "b": 1, "event_id": "c"}'])
    )
    assert [(row.event_id, sorted(row.names)) for row in shapes_df.collect()] == [
        ("c", ["b", "event_id"])
    ]


def test_field_names_are_case_sensitive(spark):
    assert to_sorted_tuples(
        decode(messages(spark, ['{"Price": 1, "SYMBOL": "A"}'])), "price", "symbol"
    ) == [(None, None)]


def test_payload_yields_no_fields_unless_single_json_object(spark):
    valid = b'{"symbol": "A", "price": 1}'
    payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        valid[:-1],
        b"[" + valid + b"]",
        valid + b" x",
        valid + valid,
    ]
    payloads += [
        valid + b"," + valid,
        valid.replace(b'"', b"'"),
        valid.replace(b"A", b"\xff"),
        valid[:-1] + b",}",
    ]
    payloads += [
        valid.replace(b"A", b"\t"),
        valid.replace(b"1", b"01"),
        valid.replace(b"1", b"+INF"),
    ]
    raw_df = messages(spark, payloads)
    assert to_sorted_tuples(decode(raw_df), "symbol", "price") == [(None, None)] * len(
        payloads
    )
    assert extract_payload_shapes(raw_df).isEmpty()


def test_parser_rejects_malformed_json_with_fuzzed_punctuation(spark):
    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    valid = '{"symbol": "A", "price": 1}'
    rng = random.Random(0)
    fragments = [
        *'[]{},:"\\ ',
        '"x"',
        "{}",
        '],"x":[',
        '{"end":"end"}',
        '"values":[',
        "]}",
        '\\"',
    ]
    payloads = [
        valid + suffix
        for suffix in ['],"x":[', '],"x":[{}', ',{"end":"end"}]}', ',{}],"x":[{}', "]}"]
    ]
    for _ in range(5_000):
        position = rng.choice([0, len(valid) - 1, len(valid), len(valid)])
        payloads.append(
            valid[:position]
            + "".join(rng.choices(fragments, k=rng.randint(0, 4)))
            + valid[position:]
        )
    raw_df = messages(spark, payloads)
    expected = [(n,) for n, payload in enumerate(payloads) if is_json_object(payload)]
    assert_rows_equal(
        decode(raw_df).filter("symbol IS NOT NULL").select("kafka_offset"), expected
    )
    assert_rows_equal(extract_payload_shapes(raw_df).select("kafka_offset"), expected)


def test_batch_id_uses_ten_second_windows_of_message_time(spark):
    raw_df = make_dataframe(
        spark,
        "raw_events",
        [
            make_message(make_event(), n, second)
            for n, second in enumerate([0, 9.999999, 10])
        ],
    )
    first_batch_id = int(START.timestamp()) // 10
    assert to_sorted_tuples(decode(raw_df), "batch_id") == [
        (first_batch_id,),
        (first_batch_id,),
        (first_batch_id + 1,),
    ]


def test_decode_supports_custom_schemas(spark):
    schema = record(ok=BooleanType(), tags=ArrayType(StringType()))
    assert decode_values(spark, "ok", ["true", "false", '"true"', "1"], schema) == [
        True,
        False,
        None,
        None,
    ]
    assert decode_values(spark, "tags", ['["a", null, 1]', "[]", '"[]"'], schema) == [
        ["a", "1"],
        [],
        None,
    ]
    with pytest.raises(TypeError, match="cannot be declared"):
        decode(messages(spark, []), record(day=DateType()))


def reference_cast(value, data_type):
    if isinstance(data_type, DoubleType):
        return (
            float(value)
            if type(value) in (int, float) or value in ("NaN", "Infinity", "-Infinity")
            else None
        )
    if isinstance(data_type, LongType):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


PLAIN_VALUES = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.text()
    | st.lists(st.text('ab "\\{}:,'), max_size=3)
)
ANY_NUMBER = PLAIN_VALUES | st.floats() | st.sampled_from(["NaN", "Infinity", "1.5"])
EVENTS = st.fixed_dictionaries(
    {}, optional={"symbol": PLAIN_VALUES, "price": ANY_NUMBER, "volume": ANY_NUMBER}
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(events=st.lists(EVENTS, min_size=40, max_size=40), ascii_only=st.booleans())
def test_decode_matches_python_reference(spark, events, ascii_only):
    schema = select_tick_schema("symbol", "price", "volume")
    decoded_df = decode(
        messages(
            spark, [json.dumps(event, ensure_ascii=ascii_only) for event in events]
        ),
        schema,
    )
    expected = [
        (
            offset,
            *[
                reference_cast(event.get(field.name), field.dataType)
                for field in schema
            ],
        )
        for offset, event in enumerate(events)
    ]
    assert_rows_equal(decoded_df.select("kafka_offset", *schema.names), expected)
