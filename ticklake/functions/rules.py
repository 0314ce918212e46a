"""Validation rules for ticks: the silver filter and the data contract.

The *silver filter* checks typed values for a non-null symbol and a valid price. The *data contract*
checks the payload for required fields and convertible numbers. Neither implies the other:
a negative price satisfies the contract, and a tick without an id passes the filter.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    when,
)

from ticklake.functions import tokens
from ticklake.functions.numbers import is_finite, is_positive

# Rejection reasons stored with dead letters.
FILTER_REJECT_REASON = "null or invalid symbol/price"
CONTRACT_REJECT_REASON = "contract violation"

# Silver filter error messages.
NULL_SYMBOL_ERROR = "Field 'symbol' must not be null"
INVALID_PRICE_ERROR = "Field 'price' must be a number above 0"

# Data contract error messages.
MISSING_FIELD_ERROR = "Missing required field: '{}'"
NOT_NUMERIC_ERROR = "Field '{}' must be numeric"
NOT_INTEGER_ERROR = "Field '{}' must be integer"


def _has_valid_price(allow_non_finite: bool) -> Column:
    price = col("price")
    return price.isNotNull() & (price > 0 if allow_non_finite else is_positive(price))


def passes_filter(allow_non_finite: bool = False) -> Column:
    """Check that a typed tick passes the silver filter. Never null, so negating it selects all rejected rows."""
    return col("symbol").isNotNull() & _has_valid_price(allow_non_finite)


def filter_errors(allow_non_finite: bool = False) -> Column:
    """Return an error message for each silver filter rule that a typed tick violates."""
    return array_compact(
        array(
            when(col("symbol").isNull(), NULL_SYMBOL_ERROR),
            when(~_has_valid_price(allow_non_finite), INVALID_PRICE_ERROR),
        )
    )


def reject_cause(fields: Column) -> Column:
    """Return the first reason a payload fails the silver filter, or null if it passes."""
    price_token = tokens.field(fields, "price")
    price = tokens.as_double(price_token)
    return (
        when(fields.isNull(), "not_an_object")
        .when(tokens.field(fields, "symbol").isNull(), "symbol_missing")
        .when(price_token.isNull(), "price_missing")
        .when(price.isNull(), "price_mistyped")
        .when(~is_finite(price), "price_not_finite")
        .when(price <= 0, "price_not_positive")
    )


@dataclass(frozen=True)
class DataContract:
    """Required fields and type constraints for a payload. The defaults describe a tick.

    ``required`` fields must be present and non-null. Non-null ``numeric`` and ``integer`` fields must be
    convertible to that type; booleans and numeric strings are accepted. NaN and infinite values
    count as numeric only with ``allow_non_finite``.
    """

    required: tuple[str, ...] = ("event_id", "symbol", "price", "event_timestamp")
    numeric: tuple[str, ...] = ("price",)
    integer: tuple[str, ...] = ("volume",)
    allow_non_finite: bool = False

    @property
    def names(self) -> list[str]:
        """The sorted names of all fields that the contract validates."""
        return sorted({*self.required, *self.numeric, *self.integer})

    def errors(self, fields: Column) -> Column:
        """Return all validation errors for a payload: missing fields sorted by name, then type errors."""
        missing_errors = [
            when(tokens.field(fields, name).isNull(), MISSING_FIELD_ERROR.format(name))
            for name in sorted(self.required)
        ]
        type_errors = [
            when(is_invalid, message)
            for _, is_invalid, message in self._type_rules(fields)
        ]
        return array_compact(array(*missing_errors, *type_errors))

    def offending_values(self, fields: Column) -> Column:
        """Return ``name=value`` for each field with a type error, or null if there are none."""
        formatted_values = [
            when(
                is_invalid,
                concat(lit(f"{name}="), tokens.as_text(tokens.field(fields, name))),
            )
            for name, is_invalid, _ in self._type_rules(fields)
        ]
        return nullif(concat_ws("; ", *formatted_values), lit(""))

    def _type_rules(self, fields: Column) -> list[tuple[str, Column, str]]:
        """Return a (field name, violation condition, error message) tuple for each type rule."""
        rules = []
        for names, is_convertible, message in [
            (self.numeric, self._converts_to_number, NOT_NUMERIC_ERROR),
            (self.integer, tokens.converts_to_integer, NOT_INTEGER_ERROR),
        ]:
            for name in names:
                token = tokens.field(fields, name)
                is_invalid = (
                    token.isNotNull()
                    & ~tokens.is_boolean(token)
                    & ~is_convertible(token)
                )
                rules.append((name, is_invalid, message.format(name)))
        return rules

    def _converts_to_number(self, token: Column) -> Column:
        if self.allow_non_finite:
            return coalesce(
                tokens.as_double(token), tokens.decimal_value(token)
            ).isNotNull()
        return coalesce(is_finite(tokens.decimal_value(token)), lit(False))
