"""Tests for the data contract and the silver filter, using synthetic ticks with injected errors."""

import math

from pyspark.sql.functions import col, size

from tests.builders import ABSENT, make_event, messages
from ticklake.functions.rules import (
    CONTRACT_REJECT_REASON,
    FILTER_REJECT_REASON,
    DataContract,
)
from ticklake.operators.refine import QUALITY_GATES, QualityGate, decode_and_validate
from ticklake.operators.validation import validate

# Each case is (field overrides for a valid tick, passes the silver filter, satisfies the contract).
VALIDATION_CASES = [
    ({}, True, True),
    ({"symbol": None}, False, False),
    ({"price": ABSENT}, False, False),
    ({"price": "cheap"}, False, False),
    ({"price": 0}, False, True),
    ({"price": -1.0}, False, True),
    ({"price": " 1.5e1 "}, False, True),
    ({"price": True}, False, True),
    ({"price": "NaN"}, False, False),
    ({"price": math.inf}, False, False),
    ({"price": "1e999"}, False, False),
    ({"price": "1d"}, False, False),
    ({"price": "0x1p3"}, False, False),
    ({"price": "١٢"}, False, False),
    ({"event_id": ABSENT}, True, False),
    ({"event_timestamp": None}, True, False),
    ({"volume": "many"}, True, False),
    ({"volume": "1.5"}, True, False),
    ({"volume": math.nan}, True, False),
    ({"volume": [1]}, True, False),
    ({"volume": 1.5}, True, True),
    ({"volume": " +12 "}, True, True),
    ({"volume": 10**30}, True, True),
    ({"volume": None}, True, True),
    ({"symbol": "", "event_id": ""}, True, True),
    ({"event_timestamp": "soon", "bid": 99.0}, True, True),
]


def collect_in_offset_order(df, column):
    return [value for (value,) in df.orderBy("kafka_offset").select(column).collect()]


def passes(spark, gate, overrides):
    validated_df = decode_and_validate(
        messages(spark, [make_event(**fields) for fields in overrides]), gate
    )
    return collect_in_offset_order(validated_df, col("reason").isNull())


def test_filter_and_contract_reject_different_events(spark):
    overrides, filter_expected, contract_expected = map(list, zip(*VALIDATION_CASES))
    assert passes(spark, QUALITY_GATES["filter"], overrides) == filter_expected
    assert passes(spark, QUALITY_GATES["contract"], overrides) == contract_expected
    assert passes(spark, QUALITY_GATES["both"], overrides) == [
        all(results) for results in zip(filter_expected, contract_expected)
    ]


def test_non_finite_prices_can_be_allowed(spark):
    overrides = [{"price": "NaN"}, {"price": math.inf}, {"price": "cheap"}]
    lenient_gate = QualityGate(
        contract=DataContract(allow_non_finite=True), allow_non_finite=True
    )
    assert passes(spark, lenient_gate, overrides) == [True, True, False]


def test_valid_tick_has_no_errors(spark):
    result = validate(messages(spark, [make_event()])).first()
    assert (result.is_valid, result.errors, result.got) == (True, [], None)


def test_reports_all_errors_in_deterministic_order(spark):
    result = validate(
        messages(
            spark, [make_event(symbol=None, event_id=ABSENT, price="cheap", volume=[1])]
        )
    ).first()
    assert result.errors == [
        "Missing required field: 'event_id'",
        "Missing required field: 'symbol'",
        "Field 'price' must be numeric",
        "Field 'volume' must be integer",
    ]
    assert (result.is_valid, result.got) == (False, "price=cheap; volume=[1]")


def test_non_object_payload_is_missing_all_required_fields(spark):
    assert collect_in_offset_order(
        validate(messages(spark, [None, "[1]", '{"cut'])), size("errors")
    ) == [4, 4, 4]


def test_validate_supports_custom_contract(spark):
    contract = DataContract(required=("sensor",), numeric=("celsius",), integer=())
    readings_df = messages(spark, [{"sensor": 1, "celsius": "-4"}, {"celsius": "warm"}])
    expected = [
        [],
        ["Missing required field: 'sensor'", "Field 'celsius' must be numeric"],
    ]
    assert (
        collect_in_offset_order(validate(readings_df, contract), "errors") == expected
    )


def test_reject_reason_identifies_failed_rule(spark):
    validated_df = decode_and_validate(
        messages(spark, [make_event(price=-1), make_event(volume="many")]),
        QUALITY_GATES["both"],
    )
    assert collect_in_offset_order(validated_df, "reason") == [
        FILTER_REJECT_REASON,
        CONTRACT_REJECT_REASON,
    ]
    expected_errors = [
        ["Field 'price' must be a number above 0"],
        ["Field 'volume' must be integer"],
    ]
    assert collect_in_offset_order(validated_df, "errors") == expected_errors
