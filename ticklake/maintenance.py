"""Maintenance jobs that rewrite lake layers. Run them while ingestion is stopped.

Each table is updated atomically and its old files are retained, so an interrupted job loses no data.
All jobs are idempotent.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    current_timestamp,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ticklake.operators import evolution, recovery, refine
from ticklake.operators.refine import QUALITY_GATES, QualityGate
from ticklake.schemas import MESSAGE_KEY
from ticklake.session import run_concurrently
from ticklake.sources.lake import Lake
from ticklake.sources.table import Table
from ticklake.sources.workspace import materialize

ROWS_PER_FILE = 2_000_000


def rebuild_from_bronze(
    bronze: DataFrame, lake: Lake, gate: QualityGate = QUALITY_GATES["filter"]
) -> None:
    """Rebuild the silver and dead-letter tables from ``bronze`` using the given quality ``gate``."""
    silver_df = refine.silver_from_bronze(bronze, gate)
    dead_letters_df = refine.dead_letters_from_bronze(bronze, gate)
    writes = [
        partial(lake.silver.replace, silver_df),
        partial(lake.dead_letters.replace, dead_letters_df.hint("rebalance")),
    ]
    run_concurrently(bronze.sparkSession, writes)


def repair_replays(bronze: DataFrame, target: Table) -> DataFrame:
    """Overwrite ``target`` with the deduplicated ``bronze`` messages and report the replays removed per batch."""
    target.with_columns(bronze.schema).replace(recovery.drop_replays(bronze))
    return recovery.build_replay_report(bronze)


def compact(
    table: Table, rows_per_file: int = ROWS_PER_FILE, whole: bool = False
) -> DataFrame:
    """Compact unmerged loads into files of about ``rows_per_file`` rows, without increasing the file count.

    If ``whole`` is set, rewrite all loads as a new version that is independent of the table's other directories.
    Each output file is written by its own task. Return the number of ``rows`` and ``files`` rewritten per partition.
    """
    loads = None if whole else table.unmerged_loads()
    table = table.with_stored_columns(loads)
    source_df = table.read(loads, [col("_metadata.file_path").alias("_file")])
    by_partition = source_df.groupBy(*table.partition_by)
    stats_df = by_partition.agg(
        count("*").alias("rows"), count_distinct("_file").alias("files")
    )
    # A struct makes the join key null-safe, and the literal makes it constant for unpartitioned tables.
    partition_key = struct(lit(0), *table.partition_by)
    task_count = least("files", ceil(col("rows") / rows_per_file))
    task_offset = F.sum(task_count).over(Window.orderBy(partition_key)) - task_count
    partition_plan_df = materialize(
        stats_df.withColumns(
            {"_partition": partition_key, "_tasks": task_count, "_first": task_offset}
        )
    )
    (total_tasks,) = partition_plan_df.agg(F.sum("_tasks")).first()
    if total_tasks:
        # Hashing the scan position distributes even exact duplicates and is deterministic across task retries.
        indexed_df = source_df.withColumns(
            {"_row": monotonically_increasing_id(), "_partition": partition_key}
        )
        joined_df = indexed_df.join(
            partition_plan_df.drop(*stats_df.columns), "_partition"
        )
        task_id = col("_first") + pmod(xxhash64("_row"), col("_tasks"))
        write = partial(table.replace, arrange=False) if whole else table.merge
        write(joined_df.repartitionById(total_tasks, task_id.cast("int")))
    return partition_plan_df.select(*stats_df.columns)


def backfill_fields(lake: Lake, fields: StructType) -> Lake:
    """Promote payload fields to columns in every layer and backfill them for all stored messages.

    Return the lake with the evolved schema. The change is persisted, so ingestion populates the columns on restart.
    """
    stored_tables = {
        name: table.with_stored_columns() for name, table in lake.layers.items()
    }
    # Spark column names are case-insensitive, so a field such as Price would overwrite price.
    base_columns = {
        name for table in lake.layers.values() for name in table.schema.names
    } - set(lake.promoted_fields.names)
    other_fields = [
        field
        for table in stored_tables.values()
        for field in table.schema
        if field not in fields.toNullable().fields
    ]
    reserved_names = {
        name.lower()
        for name in (*base_columns, *[field.name for field in other_fields])
    }
    if conflicts := [name for name in fields.names if name.lower() in reserved_names]:
        raise ValueError(f"the fields {conflicts} would overwrite other columns")

    bronze, silver, dead_letters = (
        table.with_columns(fields) for table in stored_tables.values()
    )
    for table in (bronze, dead_letters):
        if table.folder.exists():
            table.replace(evolution.promote_fields(table.read(), fields), arrange=False)
    if silver.folder.exists():
        # Silver does not store payloads, so look up the values in bronze.
        values_df = (
            bronze.read()
            .dropna("all", subset=fields.names)
            .select(*MESSAGE_KEY, *fields.names)
            .distinct()
        )
        with _preserve_batch_range(silver, silver):
            silver.replace(
                silver.read()
                .drop(*fields.names)
                .join(materialize(values_df), list(MESSAGE_KEY), "left")
            )
    evolved_lake = lake.changed(more_fields=fields)
    evolved_lake.remember()
    return evolved_lake


def convert(lake: Lake, table_format: str) -> Lake:
    """Copy a lake's tables to another table format. Ingestion then resumes from its checkpoint in the new format.

    The cutover is atomic and happens once all copies are complete. The old tables are retained.
    Each task copies one input split; use ``compact`` to merge small files.
    """
    converted_lake = lake.changed(table_format)
    if table_format != lake.table_format:
        with _preserve_batch_range(lake.silver, converted_lake.silver):
            run_concurrently(
                lake.spark,
                [
                    partial(_copy_table, *pair)
                    for pair in zip(lake.tables, converted_lake.tables)
                ],
            )
        converted_lake.remember()
    return converted_lake


def _copy_table(source: Table, target: Table) -> None:
    df = source.with_stored_columns().read()
    # The data is already partitioned. A shuffle would move whole decoded splits in blocks too coarse to subdivide.
    target.with_columns(df.schema).start_version(df, source.last_load(), arrange=False)


@contextmanager
def _preserve_batch_range(source: Table, target: Table) -> Iterator[None]:
    """Preserve the batch ID range across a rewrite that adds no batches, so ingestion avoids a full scan for it."""
    batch_range = source.ranges("batch_id").span()
    yield
    # Record the range last, so an interrupted rewrite leaves no stale metadata for another rewrite to pick up.
    if batch_range:
        target.ranges("batch_id").note_span(*batch_range)


def reprocess_dead_letters(lake: Lake) -> DataFrame:
    """Move recoverable dead letters into silver and return every dead letter with its ``status``.

    Silver is written first. If the job crashes between the two writes, the next run classifies the recovered
    records as duplicates and only removes them from the dead-letter table.
    """
    triaged_df = materialize(
        recovery.triage_dead_letters(lake.dead_letters.read(), lake.silver.read())
    )
    if not triaged_df.filter(col("status") != "dead").isEmpty():
        recovered_df = triaged_df.filter(col("status") == "recovered").withColumn(
            "price", col("quoted_price")
        )
        lake.silver.append(
            refine.enrich(refine.deduplicate(recovered_df), current_timestamp())
        )
        lake.dead_letters.replace(triaged_df.filter(col("status") == "dead"))
    return triaged_df
