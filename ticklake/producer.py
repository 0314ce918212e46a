"""Producer that replays stored ticks to a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, when

from ticklake.functions import wire
from ticklake.operators.ratings import with_current_rating
from ticklake.sources.topics import Topic


def publish(
    ticks: DataFrame,
    destination: Topic,
    version: str = "v1",
    ratings: DataFrame | None = None,
    malformed_every: int | None = None,
    rounded: bool = True,
) -> int:
    """Send one message per tick, ordered by ``tick_id`` within each symbol, and return the number sent.

    Version 2 takes its two additional fields from ``ratings``. Set ``rounded=False`` to send prices
    exactly as stored. ``malformed_every`` enables fault injection: messages are replaced with a malformed
    stub based on ``tick_id``, so task retries and reruns corrupt the same messages.
    """
    fields = wire.event_fields(version, rounded)
    if version == "v2":
        if ratings is None:
            raise ValueError("version v2 needs ratings")
        ticks = with_current_rating(ticks, ratings)
    key = wire.message_key(fields)
    value = wire.message_value(fields)
    if malformed_every:
        should_corrupt = pmod("tick_id", lit(malformed_every)) == malformed_every - 1
        stub_fields = wire.malformed_fields()
        key = when(should_corrupt, wire.message_key(stub_fields)).otherwise(key)
        value = when(should_corrupt, wire.message_value(stub_fields)).otherwise(value)
    return destination.send(ticks, key, value, order="tick_id")
