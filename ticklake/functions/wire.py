"""Wire format for ticks published to a topic: message key, JSON value and event ID."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    col,
    format_string,
    lit,
    nullif,
    regexp_extract,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from ticklake.functions.numbers import is_finite
from ticklake.functions.times import format_iso_timestamp
from ticklake.schemas import BASELINE_FIELDS, TICK_FIELDS

# Fields in each schema version, and the formats of event IDs, producer IDs and prices.
VERSION_FIELDS = {"v1": BASELINE_FIELDS, "v2": TICK_FIELDS}
EVENT_ID_FORMAT = "EVT-%08d"
PRODUCER_ID_FORMAT = "stock-feed-{}"
PRICE_DECIMALS = 2
MISSING_SYMBOL_KEY = "UNKNOWN"
MALFORMED_PRICE = "not-a-number"

_EVENT_ID_PATTERN = r"\AEVT-(\d{1,18})\z"


def version_labels(version: str) -> dict[str, Column]:
    """Return literal columns for the schema version and its producer ID."""
    return {
        "schema_version": lit(version),
        "producer_id": lit(PRODUCER_ID_FORMAT.format(version)),
    }


def event_fields(version: str, round_prices: bool = True) -> dict[str, Column]:
    """Map a stored tick's columns to a schema version's fields. ``round_prices`` rounds half-even to cents."""
    if version not in VERSION_FIELDS:
        raise ValueError(
            f"unknown schema version {version!r}; choose from {list(VERSION_FIELDS)}"
        )
    derived = {
        **_identity_fields(),
        **version_labels(version),
        "market_cap_billions": _finite_or_null("market_cap_billions"),
    }
    if round_prices:
        derived |= {
            name: bround(_finite_or_null(name), PRICE_DECIMALS)
            for name in ("price", "bid", "ask")
        }
    return {name: derived.get(name, col(name)) for name in VERSION_FIELDS[version]}


def malformed_fields() -> dict[str, Column]:
    """Build a malformed event that consumers should reject, with a null symbol and a non-numeric price."""
    identity = _identity_fields()
    return {
        "event_id": identity["event_id"],
        "schema_version": lit("v1"),
        "symbol": lit(None).cast("string"),
        "price": lit(MALFORMED_PRICE),
        "event_timestamp": identity["event_timestamp"],
    }


def message_key(fields: Mapping[str, Column]) -> Column:
    """Encode the symbol as a UTF-8 key: null if it is null or empty, ``MISSING_SYMBOL_KEY`` if the field is missing."""
    return nullif(fields.get("symbol", lit(MISSING_SYMBOL_KEY)), lit("")).cast("binary")


def message_value(fields: Mapping[str, Column]) -> Column:
    """Serialize fields as UTF-8 JSON. Nulls are kept because consumers treat a missing field as a schema change."""
    event = struct(*[value.alias(name) for name, value in fields.items()])
    return to_json(event, {"ignoreNullFields": "false"}).cast("binary")


def event_number() -> Column:
    """Extract the producer's sequence number from ``event_id``, or null if the ID has a different format."""
    return regexp_extract("event_id", _EVENT_ID_PATTERN, 1).try_cast("long")


def payload_digest() -> Column:
    """Return the SHA-256 digest of ``msg_value``, used in place of the payload in shuffles and streaming state."""
    return unhex(sha2("msg_value", 256))


def _identity_fields() -> dict[str, Column]:
    return {
        "event_id": format_string(EVENT_ID_FORMAT, "tick_id"),
        "event_timestamp": format_iso_timestamp(col("event_ts")),
    }


def _finite_or_null(name: str) -> Column:
    """Replace NaN and infinity with null, since JSON cannot represent them."""
    return when(is_finite(col(name)), col(name))
