"""Reconcile the layers against the source topic and recover from ingestion errors."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ticklake.functions import tokens
from ticklake.functions.numbers import is_positive
from ticklake.functions.rules import INVALID_PRICE_ERROR, passes_filter
from ticklake.operators.decode import (
    PAYLOAD_FIELDS_COLUMN,
    decode,
    parse_payloads,
    select_tick_schema,
)
from ticklake.operators.evolution import union_evolved
from ticklake.operators.ranking import top_n_per_group
from ticklake.operators.refine import SILVER_KEY, deduplicate
from ticklake.schemas import ARRIVAL_ORDER, MESSAGE_KEY
from ticklake.sources.workspace import materialize

# Message keys per task, sized for about 10 MB of shuffle data.
KEYS_PER_TASK = 1_000_000


def reconcile(
    messages: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    dead_letters: DataFrame,
    message_count: int | None = None,
) -> DataFrame:
    """Count each message's rows in each layer. A bronze count other than one means it was lost or duplicated.

    There is one group per message, so the partition count scales with the input. Pass ``message_count`` to avoid
    scanning all four tables just to count them. It only affects partitioning, never the result.
    """
    layers = {"bronze_rows": bronze, "silver_rows": silver, "dlq_rows": dead_letters}
    combined = union_evolved(
        {
            name: df.select(*MESSAGE_KEY)
            for name, df in {"sent": messages, **layers}.items()
        }
    )
    default_parallelism = messages.sparkSession.sparkContext.defaultParallelism
    # Each message is expected in the topic, in bronze and in at most one other layer.
    row_count = combined.count() if message_count is None else 3 * message_count
    num_partitions = max(default_parallelism, math.ceil(row_count / KEYS_PER_TASK))
    by_message = combined.repartition(num_partitions, *MESSAGE_KEY).groupBy(
        *MESSAGE_KEY
    )
    return by_message.agg(
        *[count_if(col("origin") == name).alias(name) for name in layers]
    )


def find_layer_discrepancies(
    messages: DataFrame, bronze: DataFrame, silver: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Return each ``layer`` and message where ``stored_rows`` differs from the ``expected_rows`` derived from the topic.

    ``finding`` is ``unknown`` (not in the topic), ``misplaced``, ``lost`` or ``doubled``. Rows below their Kafka
    partition's earliest retained offset have expired from the topic and are not reported.
    """
    decoded = decode(messages, select_tick_schema("event_id", "symbol", "price"))
    source = materialize(
        decoded.select(*ARRIVAL_ORDER, *SILVER_KEY, passes_filter().alias("is_valid"))
    )
    layers = {"bronze": bronze, "silver": silver, "dlq": dead_letters}
    comparison_dfs = {"first": deduplicate(source.filter("is_valid")), **layers}
    combined = union_evolved(
        {"sent": source}
        | {name: df.select(*MESSAGE_KEY) for name, df in comparison_dfs.items()}
    )

    origin = col("origin")
    expected_in_layer = {
        "bronze": origin == "sent",
        "silver": origin == "first",
        "dlq": ~col("is_valid"),
    }
    layer_counts = [
        struct(lit(name), count_if(expected_in_layer[name]), count_if(origin == name))
        for name in layers
    ]
    counts_by_message = combined.groupBy(*MESSAGE_KEY).agg(
        array(*layer_counts).alias("tallies"),
        F.max("event_id").alias("event_id"),
        F.max(expected_in_layer["bronze"]).alias("is_sent"),
    )
    earliest_offsets = source.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset")
    )
    is_expired = coalesce(col("kafka_offset") < col("first_offset"), lit(False))
    retained = counts_by_message.join(
        broadcast(earliest_offsets), "kafka_partition", "left"
    ).filter(~is_expired)

    expected = col("expected_rows")
    stored = col("stored_rows")
    finding = (
        when(~col("is_sent"), "unknown")
        .when(expected == 0, "misplaced")
        .when(stored == 0, "lost")
    )
    return (
        retained.select(
            "*", inline("tallies").alias("layer", "expected_rows", "stored_rows")
        )
        .filter(expected != stored)
        .select(
            "layer",
            *MESSAGE_KEY,
            finding.otherwise("doubled").alias("finding"),
            expected,
            stored,
            "event_id",
        )
    )


def drop_replays(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze, keeping the earliest ingested row for each message."""
    return top_n_per_group(bronze, ARRIVAL_ORDER, ["ingested_at"])


def build_replay_report(bronze: DataFrame) -> DataFrame:
    """Count the rows that ``drop_replays`` removes per batch: later re-ingestions and duplicates of the retained row."""
    writes = bronze.groupBy(*ARRIVAL_ORDER, "ingested_at", "batch_id").agg(
        count("*").alias("copies")
    )
    counts_after = (
        drop_replays(writes)
        .groupBy("batch_id")
        .agg(
            count("*").alias("rows_after"),
            F.sum(col("copies") - 1).alias("removed_copies"),
        )
    )
    counts_before = bronze.groupBy("batch_id").agg(count("*").alias("rows_before"))
    replay_count = col("rows_before") - col("rows_after") - col("removed_copies")
    report = (
        counts_before.join(counts_after, "batch_id", "left")
        .fillna(0)
        .withColumn("removed_replays", replay_count)
    )
    return report.select(
        "batch_id", "rows_before", "rows_after", "removed_replays", "removed_copies"
    )


def triage_dead_letters(dead_letters: DataFrame, silver: DataFrame) -> DataFrame:
    """Add ``quoted_price`` and a ``status`` to each dead letter.

    A row whose only error is a valid price encoded as a string is ``recovered``, or ``duplicate`` if silver or an
    earlier recovered row has the same batch and event ID. All other rows are ``dead``.
    """
    token = tokens.field(col(PAYLOAD_FIELDS_COLUMN), "price")
    price = tokens.decimal_value(token)
    is_recoverable = (
        (col("errors") == lit([INVALID_PRICE_ERROR]))
        & tokens.is_string(token)
        & is_positive(price)
    )
    parsed = parse_payloads(dead_letters, ["price"]).withColumn(
        "quoted_price", when(is_recoverable, price)
    )
    rejects = materialize(parsed.drop(PAYLOAD_FIELDS_COLUMN))

    join_key = struct(*SILVER_KEY).alias("key")
    candidates = deduplicate(rejects.filter(col("quoted_price").isNotNull())).select(
        join_key, *ARRIVAL_ORDER
    )
    # Semi-join silver against the small set of candidate keys so that it can be scanned without a shuffle.
    candidates = materialize(candidates)
    existing_keys = silver.select(join_key).join(candidates, "key", "left_semi")
    recovered = candidates.join(existing_keys, "key", "left_anti").select(
        *ARRIVAL_ORDER, lit("recovered").alias("status")
    )
    fallback_status = when(col("quoted_price").isNull(), "dead").otherwise("duplicate")
    return rejects.join(recovered, list(ARRIVAL_ORDER), "left").withColumn(
        "status", coalesce("status", fallback_status)
    )
