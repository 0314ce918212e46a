"""Data quality reports that profile raw payloads and audit the ingestion rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    posexplode_outer,
    when,
    xxhash64,
    zeroifnull,
)

from ticklake.functions import tokens
from ticklake.functions.rules import DataContract, passes_filter, reject_cause
from ticklake.functions.times import utc_date
from ticklake.functions.wire import payload_digest
from ticklake.operators.decode import (
    PAYLOAD_FIELDS_COLUMN,
    decode,
    parse_payloads,
    select_tick_schema,
    with_typed_fields,
)
from ticklake.operators.ranking import top_n_per_group
from ticklake.operators.refine import SILVER_KEY, deduplicate
from ticklake.schemas import (
    ARRIVAL_ORDER,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    TICK_FIELDS,
    V2_FIELDS,
)
from ticklake.sources.workspace import materialize


def _arrival_date() -> Column:
    return utc_date("kafka_timestamp").alias("arrival_date")


def _count_and_time_range() -> list[Column]:
    return [
        count("*").alias("messages"),
        F.min("kafka_timestamp").alias("first_at"),
        F.max("kafka_timestamp").alias("last_at"),
    ]


def _find_rejects(messages: DataFrame) -> DataFrame:
    decoded = decode(
        messages, select_tick_schema("producer_id"), also_parse=["symbol", "price"]
    )
    return decoded.withColumn("cause", reject_cause(col(PAYLOAD_FIELDS_COLUMN))).filter(
        col("cause").isNotNull()
    )


def count_reject_causes(messages: DataFrame) -> DataFrame:
    """Count messages that fail the silver filter by day, producer and first failed check."""
    cause_counts = (
        _find_rejects(messages)
        .groupBy(_arrival_date(), "producer_id", "cause")
        .agg(*_count_and_time_range())
    )
    daily_total = F.sum("messages").over(Window.partitionBy("arrival_date"))
    return cause_counts.withColumn("share", col("messages") / daily_total)


def sample_rejects(messages: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` rejected messages per day and error category, adding each stratum's ``population``.

    Messages are ranked by a seeded hash of ``MESSAGE_KEY``, so the sample is uniform and reproducible.
    """
    category = when(col("cause").startswith("price"), "bad_price").otherwise(
        col("cause")
    )
    rejects = materialize(
        _find_rejects(messages).select(
            *MESSAGE_SCHEMA.names, _arrival_date(), category.alias("cause")
        )
    )
    strata_cols = ["arrival_date", "cause"]
    sampled = top_n_per_group(
        rejects, strata_cols, [xxhash64(lit(seed), *MESSAGE_KEY), *MESSAGE_KEY], size
    )
    return sampled.join(
        rejects.groupBy(*strata_cols).agg(count("*").alias("population")), strata_cols
    )


def compare_quality_gates(
    messages: DataFrame, contract: DataContract = DataContract()
) -> DataFrame:
    """Count each producer's messages by whether they pass the silver filter and whether they pass the contract."""
    decoded = decode(
        messages,
        select_tick_schema("producer_id", "symbol", "price"),
        also_parse=contract.names,
    )
    return decoded.groupBy(
        "producer_id",
        passes_filter().alias("passes_filter"),
        (F.size(contract.errors(col(PAYLOAD_FIELDS_COLUMN))) == 0).alias(
            "passes_contract"
        ),
    ).agg(count("*").alias("messages"))


def audit_deduplication(messages: DataFrame) -> DataFrame:
    """Compare silver's key-based deduplication with exact payload deduplication, per day.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    decoded = decode(
        messages, select_tick_schema("event_id", "symbol", "price")
    ).filter(passes_filter())
    valid = materialize(
        decoded.select(*ARRIVAL_ORDER, *SILVER_KEY, payload_digest().alias("digest"))
    )
    deduped_by_key = deduplicate(valid).select(*ARRIVAL_ORDER, lit(True).alias("kept"))
    deduped_by_payload = top_n_per_group(valid, ["digest"], ARRIVAL_ORDER).select(
        *ARRIVAL_ORDER, lit(True).alias("new")
    )
    is_kept = col("kept").isNotNull()
    is_new = col("new").isNotNull()
    joined_by_day = deduped_by_key.join(
        deduped_by_payload, list(ARRIVAL_ORDER), "full"
    ).groupBy(_arrival_date())
    counts = joined_by_day.agg(
        count_if(is_kept & is_new).alias("kept_new"),
        count_if(~is_new).alias("kept_repeats"),
        count_if(~is_kept).alias("dropped_new"),
        count("*").alias("kept_or_new"),
    )
    daily_counts = valid.groupBy(_arrival_date()).count().join(counts, "arrival_date")
    dropped_duplicates = (col("count") - col("kept_or_new")).alias("dropped_repeats")
    return daily_counts.select(
        "arrival_date", "kept_new", "kept_repeats", dropped_duplicates, "dropped_new"
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile each combination of top-level field and JSON type, including the share of objects that contain it."""
    json_objects = parse_payloads(messages).filter(
        col(PAYLOAD_FIELDS_COLUMN).isNotNull()
    )
    entries = json_objects.select(
        "kafka_timestamp",
        posexplode_outer(PAYLOAD_FIELDS_COLUMN).alias("place", "name", "token"),
    )
    # Count each object once, at its first entry. An empty object explodes to one row with a null name.
    field_stats = entries.groupBy(
        tokens.unmark(col("name")).alias("field_name"),
        tokens.json_type(col("token")).alias("json_type"),
    ).agg(*_count_and_time_range(), count_if(zeroifnull("place") == 0).alias("objects"))
    field_stats = materialize(field_stats)
    return field_stats.filter(col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "messages",
        (col("messages") / field_stats.agg(F.sum("objects")).scalar()).alias("share"),
        "first_at",
        "last_at",
        col("field_name").isin(*TICK_FIELDS).alias("declared"),
    )


def summarise_version_adoption(messages: DataFrame) -> DataFrame:
    """Count declared schema versions, and messages whose fields do not match their version, per day and producer."""
    fields = col(PAYLOAD_FIELDS_COLUMN)
    version = col("schema_version")
    json_objects = parse_payloads(messages).filter(fields.isNotNull())
    v2_field_count = sum(
        tokens.has_field(fields, name).cast("int") for name in V2_FIELDS
    )
    is_v1 = version.eqNullSafe("v1")
    is_v2 = version.eqNullSafe("v2")
    labelled = with_typed_fields(
        json_objects, select_tick_schema("producer_id", "schema_version")
    )
    return labelled.groupBy(_arrival_date(), "producer_id").agg(
        count_if(is_v1).alias("labelled_v1"),
        count_if(is_v2).alias("labelled_v2"),
        count_if(~is_v1 & ~is_v2).alias("labelled_other"),
        count_if(
            (is_v1 & (v2_field_count > 0)) | (is_v2 & (v2_field_count < len(V2_FIELDS)))
        ).alias("mislabelled"),
        F.min(when(is_v2, col("kafka_timestamp"))).alias("first_v2_at"),
        F.max(when(is_v1, col("kafka_timestamp"))).alias("last_v1_at"),
    )


def compute_required_field_impact(
    messages: DataFrame, contract: DataContract = DataContract()
) -> DataFrame:
    """For each producer and optional tick field, count valid messages that would fail if the contract required it."""
    fields = col(PAYLOAD_FIELDS_COLUMN)
    optional_fields = [name for name in TICK_FIELDS if name not in contract.required]
    decoded = decode(
        messages,
        select_tick_schema("producer_id"),
        also_parse=[*contract.names, *optional_fields],
    )
    valid_by_producer = decoded.filter(F.size(contract.errors(fields)) == 0).groupBy(
        "producer_id"
    )
    missing_counts = [
        count_if(tokens.field(fields, name).isNull()).alias(f"no_{name}")
        for name in optional_fields
    ]
    missing_by_field = create_map(
        *[expr for name in optional_fields for expr in (lit(name), col(f"no_{name}"))]
    )
    return (
        valid_by_producer.agg(count("*").alias("passing"), *missing_counts)
        .select(
            "producer_id",
            "passing",
            explode(missing_by_field).alias("field_name", "would_fail"),
        )
        .select("producer_id", "field_name", "passing", "would_fail")
    )
