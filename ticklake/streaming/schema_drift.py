"""Track schema drift on a running stream and evolve the schema as new fields appear."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dense_rank,
    explode,
    flatten,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from ticklake.functions.names import name_array
from ticklake.functions.times import period_number
from ticklake.operators import drift
from ticklake.operators.decode import BATCH_SECONDS, extract_payload_shapes
from ticklake.operators.ordered import reverse_direction, scan, total
from ticklake.registry import BASELINE_VERSION, SchemaRegistry
from ticklake.schemas import ARRIVAL_ORDER, BASELINE_FIELDS
from ticklake.session import run_concurrently
from ticklake.sources.table import LoadRanges, Table
from ticklake.sources.upserts import sum_aggregates
from ticklake.sources.workspace import cached
from ticklake.streaming.job import (
    SMALL_PARTITION_SETTINGS,
    StreamJob,
    rebalance_messages,
)

_ARRIVAL_DDL = "kafka_timestamp timestamp, kafka_partition bigint, kafka_offset bigint"
# ``first`` is null for baseline fields. ``since`` counts the messages at or after ``first``.
_FIELD_STATE_SCHEMA = f"field_name string, first struct<{_ARRIVAL_DDL}, event_id string>, present bigint, since bigint"


class SchemaDriftTracker(StreamJob):
    """Registers a schema version for each message that introduces a field. Fields are never dropped from the schema.

    Each new field is logged once, and a removal is logged for every baseline field missing from a message.
    The state has one row per field. The timestamp, partition and offset of past messages are also stored,
    but are only read when a field appears in a message older than some that were already counted.
    """

    settings = SMALL_PARTITION_SETTINGS

    def __init__(self, spark: SparkSession, registry_path: str):
        versions = SchemaRegistry(spark, registry_path).versions
        if (
            versions.loads()
            and not versions.has_load(0)
            and versions.read().count() > 1
        ):
            raise ValueError(
                f"{registry_path} holds versions of another job; this one needs a registry of its own"
            )
        self.registry = SchemaRegistry.open(spark, registry_path)
        self.fields = Table(spark, f"{registry_path}/fields", _FIELD_STATE_SCHEMA)
        self.arrivals = Table(
            spark, f"{registry_path}/arrivals", f"{_ARRIVAL_DDL}, batch_id bigint"
        )
        self._arrival_batches = LoadRanges(self.arrivals, "batch_id")

    @property
    def tables(self) -> list[Table]:
        return [self.fields, self.arrivals, self.registry.removals]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_payload_shapes(rebalance_messages(stream))

    def process(self, batch: DataFrame, load: int) -> None:
        with cached(
            batch.withColumn(
                "batch_id", period_number("kafka_timestamp", BATCH_SECONDS)
            )
        ) as shapes:
            (batch_stats,) = shapes.agg(count_and_batch_range()).first()
            self.record(shapes, load, *batch_stats)

    def record(
        self, shapes: DataFrame, load: int, messages: int, low: int, high: int
    ) -> None:
        """Record drift for already cached ``shapes`` with a ``batch_id``, given their ``count_and_batch_range``."""
        if not messages:
            return
        self._arrival_batches.note(load, low, high)
        update_state = partial(self._update_fields, shapes, messages, low, load)
        log_removals = partial(
            self.registry.removals.append, _build_removal_entries(shapes), load
        )
        run_concurrently(
            shapes.sparkSession,
            [update_state, log_removals, partial(self.arrivals.append, shapes, load)],
        )

    def report(self) -> DataFrame:
        """Return the version and message that introduced each field, and how often it was present or missing."""
        removal_count = when(
            col("field_name") == drift.REMOVAL_EXEMPT_FIELD, 0
        ).otherwise(col("since") - col("present"))
        return _with_version_ids(self._known_fields()).select(
            "field_name",
            "version_id",
            "first.kafka_partition",
            "first.kafka_offset",
            col("first.kafka_timestamp").alias("first_at"),
            "present",
            removal_count.alias("removals"),
        )

    def _known_fields(self) -> DataFrame:
        if self.fields.loads():
            return self.fields.read()
        baseline = self.fields.spark.range(1, numPartitions=1).select(
            explode(name_array(BASELINE_FIELDS)), lit(None), lit(0), lit(0)
        )
        return self.fields.read().union(baseline)

    def _update_fields(
        self, shapes: DataFrame, messages: int, min_batch: int, load: int
    ) -> None:
        if self.fields.has_load(load):
            return
        with cached(_merge_field_state(self._known_fields(), shapes)) as fields:
            added_batch = period_number("first.kafka_timestamp", BATCH_SECONDS)
            recount_from, max_added_batch = fields.agg(
                F.min(when(col("moved"), added_batch)), F.max(added_batch)
            ).first()
            loads_to_recount = []
            if recount_from is not None:
                loads_to_recount = self._arrival_batches.overlapping(
                    recount_from, math.inf, except_load=load
                )
                self._register(fields, load)
            if max_added_batch is None or max_added_batch < min_batch:
                self.fields.replace(
                    fields.withColumn("since", col("since") + messages).hint(
                        "rebalance"
                    ),
                    load,
                )
            else:
                with cached(
                    _build_timeline(
                        fields, shapes, self.arrivals.read(loads_to_recount)
                    )
                ) as timeline:
                    self.fields.replace(
                        _update_since_counts(fields, timeline, messages).hint(
                            "rebalance"
                        ),
                        load,
                    )

    def _register(self, fields: DataFrame, load: int) -> None:
        """Overwrite the change log and schema versions, whose row counts are bounded by the number of fields."""
        added_fields = _with_version_ids(fields).filter(col("first").isNotNull())
        added_fields = added_fields.select("version_id", "field_name", "first.*")
        changes = added_fields.withColumn("change_type", lit(drift.NEW_FIELD))
        self.registry.changes.replace(
            drift.build_log_entries(changes, col("kafka_timestamp")), load
        )
        per_version = added_fields.groupBy("version_id", "kafka_timestamp").agg(
            collect_list("field_name").alias("names")
        )
        cumulative_names = flatten(
            collect_list("names").over(Window.orderBy("version_id"))
        )
        versions = per_version.withColumn(
            "names", concat(name_array(BASELINE_FIELDS), cumulative_names)
        )
        version_id = col("version_id")
        entry_columns = drift.build_version_entry(
            version_id, version_id, col("names"), col("kafka_timestamp")
        )
        baseline = self.registry.versions.read().filter(
            col("version") == BASELINE_VERSION
        )
        self.registry.versions.replace(
            baseline.union(versions.select(*entry_columns)), load
        )


def count_and_batch_range(condition: Column | bool = True) -> Column:
    """Aggregate the rows matching ``condition`` into a struct of their count and min and max ``batch_id``."""
    batch_id = when(lit(condition), col("batch_id"))
    return struct(count_if(lit(condition)), F.min(batch_id), F.max(batch_id))


def _build_removal_entries(shapes: DataFrame) -> DataFrame:
    field_diffs = drift.compare_field_names(shapes, name_array(BASELINE_FIELDS))
    change_columns = {
        "field_name": explode("removed_fields"),
        "change_type": lit(drift.REMOVED_FIELD),
    }
    return drift.build_log_entries(
        field_diffs.withColumns(change_columns), col("kafka_timestamp")
    )


def _with_version_ids(fields: DataFrame) -> DataFrame:
    return fields.withColumn(
        "version_id", dense_rank().over(Window.orderBy("first")).cast("long")
    )


def _merge_field_state(known_fields: DataFrame, shapes: DataFrame) -> DataFrame:
    """Merge a batch into the field state. ``moved`` flags fields that are new or have an earlier first occurrence."""
    # There are few distinct payload shapes, so group by shape before exploding the field names.
    occurrences = (
        shapes.groupBy("names")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, "event_id")).alias("earliest"),
            count("*").alias("sightings"),
        )
        .withColumn("field_name", explode("names"))
        .groupBy("field_name")
        .agg(F.min("earliest").alias("earliest"), F.sum("sightings").alias("sightings"))
    )
    is_new_or_earlier = col("present").isNull() | coalesce(
        col("earliest") < col("first"), lit(False)
    )
    return occurrences.join(known_fields, "field_name", "full").select(
        "field_name",
        is_new_or_earlier.alias("moved"),
        when(is_new_or_earlier, col("earliest")).otherwise(col("first")).alias("first"),
        (zeroifnull("present") + zeroifnull("sightings")).alias("present"),
        "since",
    )


def _build_timeline(
    fields: DataFrame, shapes: DataFrame, past_arrivals: DataFrame
) -> DataFrame:
    """Build a timeline of each added field's first occurrence and the ``new`` and ``past`` message counts.

    Within a batch, messages before the first field addition are aggregated into one row, and those at or after
    the last addition into another. Only the messages in between remain as individual rows.
    """
    added_fields = fields.filter(col("first").isNotNull()).select(
        "*", *[f"first.{name}" for name in ARRIVAL_ORDER]
    )
    arrival = struct(*ARRIVAL_ORDER)
    added_batch = period_number("kafka_timestamp", BATCH_SECONDS).alias("added_in")
    bounds = added_fields.groupBy(added_batch).agg(
        F.min(arrival).alias("earliest"), F.max(arrival).alias("latest")
    )
    position = when(arrival >= col("earliest"), least(arrival, "latest"))
    counts = (
        shapes.selectExpr(*ARRIVAL_ORDER, "batch_id", "1 AS new", "0 AS past")
        .union(
            past_arrivals.selectExpr(
                *ARRIVAL_ORDER, "batch_id", "0 AS new", "1 AS past"
            )
        )
        .join(bounds, col("batch_id").eqNullSafe(col("added_in")), "left")
        .groupBy("batch_id", position.alias("place"))
        .agg(
            struct(*[F.min(name).alias(name) for name in ARRIVAL_ORDER]).alias("start"),
            *sum_aggregates("new", "past"),
        )
        .withColumn("place", coalesce("place", "start"))
    )
    timeline = added_fields.unionByName(
        counts.select("place.*", "new", "past"), allowMissingColumns=True
    )
    return timeline.withColumn("is_message", col("new").isNotNull())


def _update_since_counts(
    fields: DataFrame, timeline: DataFrame, messages: int
) -> DataFrame:
    """Add the batch to each field's ``since`` count. Fields flagged as ``moved`` also recount past messages."""
    baseline = fields.filter(col("first").isNull()).withColumn(
        "since", col("since") + messages
    )
    field_counts = scan(
        timeline,
        [],
        [*ARRIVAL_ORDER, "is_message"],
        new_after=reverse_direction(total(col("new"))),
        past_after=reverse_direction(total(col("past"))),
    ).filter(~col("is_message"))
    previous_count = when(col("moved"), col("past_after")).otherwise(col("since"))
    added_fields = field_counts.withColumn(
        "since", previous_count + zeroifnull("new_after")
    )
    return baseline.unionByName(added_fields.select(*baseline.columns))
