"""Strict JSON parsing on top of ``from_json``.

A typed ``from_json`` discards values it cannot convert, and an all-string schema cannot distinguish the
number 12.5 from the string "12.5". Validation needs both the raw value and its type, and a second parse
would double the main cost of ingestion. So every JSON string is prefixed with a space marker before a
single all-string parse. Each value is returned as a *token* whose first character identifies its JSON type:
a space for a string, a bracket for an array or object, and so on. Null and missing values are null tokens.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    replace,
    reverse,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from ticklake.schemas import record

_MARKER = " "
_END_SENTINEL = "end"
_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_NON_FINITE = ("NaN", "Infinity", "-Infinity")
_DECIMAL_PATTERN = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
# Spark's parser uses scientific notation at these magnitudes, where JSON writers use plain decimals.
_REDUNDANT_EXPONENT_PATTERN = r"\A-?\d\.\d+E(-4|[7-9]|1[0-5])\z"
# Infinity literals that Spark's parser accepts although no JSON writer produces them.
_NONSTANDARD_INFINITY_PATTERN = r"INF|\+Inf"

ALL_FIELDS_SCHEMA = MapType(StringType(), StringType())
ARRAY_SCHEMA = ArrayType(StringType())


def schema_for_fields(names: Sequence[str]) -> StructType:
    """Build a schema for only the given top-level fields, which is cheaper to parse than ``ALL_FIELDS_SCHEMA``."""
    return record(
        **{_MARKER + name: StringType() for name in names},
        **{_END_SENTINEL: StringType()},
    )


def document(payload: Column, shape: DataType = ALL_FIELDS_SCHEMA) -> Column:
    """Add string markers to a binary or string JSON payload for ``parse``. Return null for invalid UTF-8.

    Spark ignores content after the first JSON value, so the payload is wrapped in an array and followed by a
    sentinel. The sentinel is the second element only if the payload is exactly one value. A payload cannot
    forge it, because the sentinel string has no marker.
    """
    text = payload.cast("string")
    unquoted_text = regexp_replace(text, f'"{_STRING_BODY_PATTERN}"?', "")
    has_nonstandard_inf = (
        text.contains("INF") | text.contains("+Inf")
    ) & unquoted_text.rlike(_NONSTANDARD_INFINITY_PATTERN)
    marked = (
        when(~is_valid_utf8(text) | has_nonstandard_inf, None).when(
            text.contains('\\"'),
            regexp_replace(text, f'"{_STRING_BODY_PATTERN}("?)', f'"{_MARKER}$1$2'),
        )
        # Without escaped quotes, every quote delimits a string, and a space after a closing quote is harmless.
        .otherwise(replace(text, lit('"'), lit(f'"{_MARKER}')))
    )
    sentinel = (
        f'["{_END_SENTINEL}"]'
        if shape == ARRAY_SCHEMA
        else f'{{"{_END_SENTINEL}":"{_END_SENTINEL}"}}'
    )
    return concat(lit('{"values":['), marked, lit(f",{sentinel}]}}"))


def parse(marked_document: Column, shape: DataType) -> Column:
    """Parse the output of ``document`` into tokens with schema ``shape``. Unwrap the result with ``extract_tokens``."""
    wrapper_schema = record(values=ArrayType(shape), corrupt=StringType())
    return from_json(
        marked_document,
        wrapper_schema,
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "corrupt"},
    )


def extract_tokens(parsed: Column, shape: DataType = ALL_FIELDS_SCHEMA) -> Column:
    """Return the tokens of a parsed payload, or null unless it was exactly one value matching ``shape``."""
    sentinel = get(parsed["values"], 1)
    sentinel_value = (
        get(sentinel, 0) if shape == ARRAY_SCHEMA else sentinel[_END_SENTINEL]
    )
    return when(
        parsed["corrupt"].isNull() & (sentinel_value == _END_SENTINEL),
        get(parsed["values"], 0),
    )


def deduplicate_fields(fields: Column) -> Column:
    """Deduplicate the keys of an ``ALL_FIELDS_SCHEMA`` map, keeping the last value for each."""
    keys = map_keys(fields)
    last_entries = F.filter(
        map_entries(fields),
        lambda entry, index: array_position(reverse(keys), entry["key"])
        == size(keys) - index,
    )
    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, fields).otherwise(map_from_entries(last_entries))


def field(fields: Column, name: str) -> Column:
    """Return the token of a top-level field."""
    return fields[_MARKER + name]


def has_field(fields: Column, name: str) -> Column:
    """Check whether an ``ALL_FIELDS_SCHEMA`` map contains the field, even if its value is null."""
    return map_contains_key(fields, _MARKER + name)


def unmark(string_token: Column) -> Column:
    """Strip the marker from a string token or an ``ALL_FIELDS_SCHEMA`` map key."""
    return substr(string_token, lit(len(_MARKER) + 1))


def field_names(fields: Column) -> Column:
    """Return the field names in an ``ALL_FIELDS_SCHEMA`` map."""
    return transform(map_keys(fields), unmark)


def is_string(token: Column) -> Column:
    """Check whether the token is a JSON string."""
    return token.startswith(_MARKER)


def is_boolean(token: Column) -> Column:
    """Check whether the token is an unquoted true or false."""
    return token.isin("true", "false")


def json_type(token: Column) -> Column:
    """Return the token's JSON type: null, string, array, object, boolean or number."""
    return (
        when(token.isNull(), "null")
        .when(is_string(token), "string")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(is_boolean(token), "boolean")
        .otherwise("number")
    )


def as_text(token: Column) -> Column:
    """Return a string's content, or compact JSON for any other value. Floats use their shortest representation."""
    # Spark adds quotes to an unquoted NaN or infinity; unlike real strings, these have no marker.
    restored_json = regexp_replace(
        token, f'("){_MARKER}{_STRING_BODY_PATTERN}"|"([^"]*)"', "$1$2$3$1"
    )
    plain_decimal = regexp_replace(
        token.cast("decimal(38,21)").cast("string"), r"(\.\d+?)0+\z", "$1"
    )
    return (
        when(is_string(token), unmark(token))
        .when(token.rlike(_REDUNDANT_EXPONENT_PATTERN), plain_decimal)
        .otherwise(restored_json)
    )


def as_double(token: Column) -> Column:
    """Cast a JSON number, or a quoted or unquoted NaN or infinity, to double. Other values become null."""
    is_numeric = ~is_string(token) | token.isin(
        [_MARKER + literal for literal in _NON_FINITE]
    )
    return when(is_numeric, replace(token, lit('"')).try_cast("double"))


def as_long(token: Column) -> Column:
    """Cast a 64-bit JSON integer (no fraction or exponent) to long. Other values become null."""
    return when(~is_string(token), token.try_cast("long"))


def as_boolean(token: Column) -> Column:
    """Cast an unquoted true or false to boolean. Other values become null."""
    return when(is_boolean(token), token == "true")


def as_text_array(token: Column) -> Column:
    """Return the non-null elements of a JSON array as strings, or null if the token is not an array."""
    elements = array_compact(from_json(token, ARRAY_SCHEMA))
    return when(token.startswith("["), transform(elements, as_text))


_CONVERSIONS = {
    StringType(): as_text,
    DoubleType(): as_double,
    LongType(): as_long,
    BooleanType(): as_boolean,
    ARRAY_SCHEMA: as_text_array,
}


def as_type(token: Column, kind: DataType) -> Column:
    """Convert the token to the declared column type, returning null on a type mismatch."""
    if kind not in _CONVERSIONS:
        raise TypeError(f"a payload field cannot be declared as {kind.simpleString()}")
    return _CONVERSIONS[kind](token)


def decimal_value(token: Column) -> Column:
    """Parse a number or a decimal string as a double, allowing surrounding spaces."""
    return when(token.rlike(_DECIMAL_PATTERN), token.try_cast("double"))


def converts_to_integer(token: Column) -> Column:
    """Check whether the token is a finite number (fractions included) or an optionally signed integer string."""
    return when(is_string(token), token.rlike(_INTEGER_PATTERN)).otherwise(
        token.rlike(_DECIMAL_PATTERN)
    )
