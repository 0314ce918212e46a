"""Dashboard panels for a lake, returned as DataFrames that any front end can render."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from ticklake.operators import monitor
from ticklake.operators.ranking import newest
from ticklake.schemas import ARRIVAL_ORDER
from ticklake.sources.lake import Lake
from ticklake.sources.table import Table


def build_dashboard(
    lake: Lake, change_log_df: DataFrame, log_order: Sequence[str] = ("id",)
) -> dict[str, DataFrame]:
    """Return the summary metrics and three previews, keyed by panel name. Missing layers are treated as empty.

    Each layer's files are listed once, so all panels see the same snapshot of it while ingestion continues.
    """
    bronze_df = lake.bronze.read()
    silver_df = lake.silver.read()
    dead_letters_df = lake.dead_letters.read()
    return {
        "figures": monitor.figures(bronze_df, silver_df, dead_letters_df),
        "recent_events": monitor.recent_events(silver_df),
        "recent_rejects": monitor.recent_rejects(dead_letters_df),
        "recent_changes": monitor.recent_changes(change_log_df, log_order),
    }


def preview_latest(lake: Lake, files: int = 5) -> dict[str, DataFrame]:
    """Return the latest events and rejects, scanning only the latest ``files`` per layer regardless of lake size."""
    return {
        "recent_events": monitor.recent_events(
            preview(lake.silver, ARRIVAL_ORDER, files).drop("row_no")
        ),
        "recent_rejects": monitor.recent_rejects(
            preview(lake.dead_letters, ARRIVAL_ORDER, files).drop("row_no")
        ),
    }


def preview(
    table: Table, order_by: Sequence[str], files: int = 5, limit: int = 500
) -> DataFrame:
    """Return the latest rows from a table's most recently modified files, without opening any other file.

    Each row includes its file's modification time and the total row count of the selected files.
    """
    latest_files_df = (
        table.files().orderBy(desc("modificationTime"), desc("path")).limit(files)
    )
    modified_at = col("_metadata.file_modification_time").alias("file_modified_at")
    scanned_df = table.read_paths(
        [row.path for row in latest_files_df.collect()], [modified_at]
    )
    return newest(scanned_df, order_by, limit).withColumn(
        "rows_scanned", scanned_df.agg(count("*")).scalar()
    )
