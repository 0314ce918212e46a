"""Column expressions for the field name lists that the schema registry stores and reports."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    forall,
    lit,
    sort_array,
    transform,
    when,
)

from ticklake.functions import tokens


def name_array(names: Iterable[str]) -> Column:
    """Return an array literal of names, typed as ``array<string>`` even when empty."""
    return array(*[lit(name) for name in names]).cast("array<string>")


def parse_names(json_text: Column) -> Column:
    """Parse a JSON array of strings into distinct names. Return null for any other input."""

    def extract_names(parsed: Column) -> Column:
        elements = tokens.extract_tokens(parsed, tokens.ARRAY_SCHEMA)
        return when(
            forall(elements, tokens.is_string),
            array_distinct(transform(elements, tokens.unmark)),
        )

    # Bind the parsed value to a lambda argument so the JSON is parsed once instead of at every reference.
    return transform(
        array(
            tokens.parse(
                tokens.document(json_text, tokens.ARRAY_SCHEMA), tokens.ARRAY_SCHEMA
            )
        ),
        extract_names,
    )[0]


def join_names(names: Column | str) -> Column:
    """Sort names by code point and join them with commas."""
    return array_join(sort_array(names), ",")
