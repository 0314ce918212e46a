"""Incrementally updated aggregate tables, where each load rewrites only the affected day partitions."""

from collections import deque
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklake.schemas import as_schema
from ticklake.sources.files import Folder, ScratchFolder
from ticklake.sources.table import (
    KEPT_WRITES,
    LOAD_COLUMN,
    conform_to_schema,
    empty_dataframe,
)
from ticklake.sources.workspace import cached


def sum_aggregates(*columns: str) -> list[Column]:
    """Build sum expressions for merging additive columns in an upsert."""
    return [F.sum(name).alias(name) for name in columns]


class DailyTable:
    """A Parquet table at ``<path>/load=<n>/day=<date>``. Each day is read from the latest load that contains it.

    ``day`` is the partition date expression and must not be null. As with ``Table``, loads are committed
    atomically and existing loads are skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, day: Column
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = as_schema(schema)
        self._day = day.cast("string")
        self._newest_loads: dict[str, int] = {}
        self._own_loads: dict[int, ScratchFolder] = {}
        self._outdated: deque[ScratchFolder] = deque()

    def has_load(self, load: int) -> bool:
        """Return whether this load or a later one has been committed."""
        return load <= max(self._loads(), default=-1)

    def days(self) -> dict[str, int]:
        """Map each day to its latest load. Partitions are listed only for loads added since the last call."""
        last_listed_load = max(self._newest_loads.values(), default=-1)
        for load in self._loads():
            if load > last_listed_load:
                self._newest_loads |= dict.fromkeys(
                    (self.folder / f"{LOAD_COLUMN}={load}").names("day="), load
                )
        return dict(self._newest_loads)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given ISO dates (all by default). Later writes do not affect the result."""
        load_by_day = {
            day: load
            for day, load in self.days().items()
            if days is None or day in days
        }
        if not load_by_day:
            return empty_dataframe(self.spark, self.schema)
        paths = [
            f"{self.folder.path}/{LOAD_COLUMN}={load}/day={day}"
            for day, load in load_by_day.items()
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        merge_exprs: Sequence[Column],
        load: int,
        days: Collection[str] | None = None,
    ) -> None:
        """Upsert ``updates_df`` (one row per key), combining matched rows with the ``merge_exprs`` aggregates.

        The key must determine the day. Pass the affected ``days``, if known, to avoid an extra scan of the updates.
        """
        if not self.days():
            self.rewrite(updates_df, load)
        elif days is None:
            with cached(updates_df):
                affected_days = [
                    day for (day,) in updates_df.select(self._day).distinct().collect()
                ]
                self.upsert(updates_df, key_columns, merge_exprs, load, affected_days)
        else:
            self.rewrite(
                self.read(days)
                .unionByName(updates_df)
                .groupBy(*key_columns)
                .agg(*merge_exprs),
                load,
            )

    def rewrite(self, df: DataFrame, load: int, days: Collection[str] = ()) -> None:
        """Overwrite the day partitions present in ``df``. Any of ``days`` with no rows in ``df`` are truncated."""
        if self.has_load(load):
            return
        staging_dir = self.folder.scratch("_staged")
        staging_dir.write_parquet(
            conform_to_schema(df, self.schema).withColumn("day", self._day), ["day"]
        )
        for day in days:
            (staging_dir / f"day={day}").create()
        if not staging_dir.names("day="):
            staging_dir.discard()
            return
        staging_dir.publish_as(self.folder / f"{LOAD_COLUMN}={load}")
        self._own_loads[load] = staging_dir
        self._discard_outdated_loads()

    def _loads(self) -> list[int]:
        return sorted(map(int, self.folder.names(f"{LOAD_COLUMN}=")))

    def _discard_outdated_loads(self) -> None:
        """Delete superseded loads beyond the retention limit to bound storage. Loads from earlier runs are kept."""
        for load in sorted(self._own_loads.keys() - set(self.days().values())):
            self._outdated.append(self._own_loads.pop(load))
        while len(self._outdated) > KEPT_WRITES:
            self._outdated.popleft().discard()
