"""Ingest job that also maintains a gold table of VWAP and moving average per symbol and event-time minute."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from ticklake.functions import ticks
from ticklake.functions.times import MINUTE, period_number, period_start, utc_date
from ticklake.operators.refine import deduplicate
from ticklake.sources.lake import Lake
from ticklake.sources.table import Table, empty_dataframe
from ticklake.sources.upserts import DailyTable, sum_aggregates
from ticklake.streaming.ingest import Ingest
from ticklake.streaming.job import scale_shuffle_partitions

_KEY = ("symbol", "minute_start")
_COUNTS_DDL = "symbol string, minute_start timestamp, ticks bigint, volume bigint"
_MINUTES_PER_DAY = 24 * 60


class IngestThroughGold(Ingest):
    """Incrementally refreshes ``minutes`` after each load, using the silver batches that the load changed.

    Silver rows can be retracted, and subtracting their prices would accumulate rounding errors. Retractions never
    cross a 10-second batch, so sums are stored per batch and recomputed whenever that batch changes.
    """

    def __init__(self, lake: Lake, gold_path: str, average_minutes: int = 5):
        if not 0 < average_minutes <= _MINUTES_PER_DAY:
            raise ValueError("the moving average must cover from a minute to a day")
        super().__init__(lake)
        day = utc_date("minute_start")
        sums_ddl = "turnover double, price_sum double, batch_id bigint"
        self.batch_sums = DailyTable(
            lake.spark, f"{gold_path}/batch_sums", f"{_COUNTS_DDL}, {sums_ddl}", day
        )
        averages_ddl = "vwap double, moving_average double"
        self.minutes = DailyTable(
            lake.spark, f"{gold_path}/minutes", f"{_COUNTS_DDL}, {averages_ddl}", day
        )
        self.average_minutes = average_minutes

    @property
    def tables(self) -> list[Table | DailyTable]:
        return [*super().tables, self.batch_sums, self.minutes]

    def process(self, batch: DataFrame, load: int) -> None:
        super().process(batch, load)
        min_batch, max_batch = (
            self.lake.batch_counts.read([str(load)])
            .agg(F.min("batch_id"), F.max("batch_id"))
            .first()
        )
        if min_batch is None:
            return
        silver_rows = self.silver_batches.read(min_batch, max_batch)
        counts_by_day = dict(
            silver_rows.groupBy(utc_date("event_ts")).count().collect()
        )
        changed_days = {str(day) for day in counts_by_day if day}
        unchanged = self.batch_sums.read(changed_days).filter(
            ~col("batch_id").between(min_batch, max_batch)
        )
        with scale_shuffle_partitions(batch, sum(counts_by_day.values())):
            # A union runs in the session of its left input, and only the stream's own session may be reconfigured.
            changed = empty_dataframe(batch.sparkSession, silver_rows.schema).union(
                silver_rows
            )
            self.batch_sums.rewrite(
                _aggregate_by_batch(deduplicate(changed)).unionByName(unchanged),
                load,
                changed_days,
            )

        # Moving averages cross midnight: also refresh the day after each changed day, and read one day of lookback.
        refresh_days = changed_days | (
            _shift_dates(changed_days, 1) & self.batch_sums.days().keys()
        )
        averages = self._averages(
            self.batch_sums.read(refresh_days | _shift_dates(refresh_days, -1))
        )
        self.minutes.rewrite(
            averages.filter(utc_date("minute_start").cast("string").isin(refresh_days)),
            load,
            refresh_days,
        )

    def _averages(self, batch_sums: DataFrame) -> DataFrame:
        minute_sums = batch_sums.groupBy(*_KEY).agg(
            *sum_aggregates("ticks", "volume", "turnover", "price_sum")
        )
        symbol_window = Window.partitionBy("symbol").orderBy(
            period_number("minute_start", MINUTE)
        )
        trailing_window = symbol_window.rangeBetween(1 - self.average_minutes, 0)
        moving_average = F.sum("price_sum").over(trailing_window) / F.sum("ticks").over(
            trailing_window
        )
        return minute_sums.withColumns(
            {"vwap": try_divide("turnover", "volume"), "moving_average": moving_average}
        )


def _aggregate_by_batch(silver: DataFrame) -> DataFrame:
    bucketed = silver.dropna(subset=["symbol", "event_ts"]).withColumn(
        "minute_start", period_start("event_ts", MINUTE)
    )
    return bucketed.groupBy(*_KEY, "batch_id").agg(
        count("*").alias("ticks"),
        F.sum(ticks.traded_volume()).alias("volume"),
        F.sum(ticks.turnover()).alias("turnover"),
        F.sum("price").alias("price_sum"),
    )


def _shift_dates(days: Collection[str], offset: int) -> set[str]:
    """Shift ISO dates by ``offset`` days, dropping any that fall outside the supported date range."""
    dates = [date.fromisoformat(day) for day in days]
    return {
        str(day + timedelta(offset))
        for day in dates
        if 0 < day.toordinal() + offset <= date.max.toordinal()
    }
