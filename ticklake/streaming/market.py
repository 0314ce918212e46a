"""Streaming gold tables built from typed ticks.

A window that accepts arbitrarily late ticks can never be evicted from Spark's state store. The window jobs
therefore aggregate each micro-batch independently and upsert the result into the affected date partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide, when

from ticklake.functions import ticks
from ticklake.functions.times import MINUTE, period_start, seconds_between, utc_date
from ticklake.sources.datasets import SCHEMAS
from ticklake.sources.table import Table
from ticklake.sources.upserts import DailyTable, sum_aggregates
from ticklake.sources.workspace import cached
from ticklake.streaming.job import StreamJob


class LatestQuotes(StreamJob):
    """Maintains the latest tick per symbol and exchange by event time, so late ticks never overwrite newer ones."""

    _KEY = ("symbol", "exchange")
    _QUOTE = (*ticks.TICK_ORDER, "price", "volume", "bid", "ask")

    def __init__(self, spark: SparkSession, path: str):
        self.quotes = Table(
            spark,
            path,
            "symbol string, exchange string, tick_id bigint, event_ts timestamp, price double, "
            "volume bigint, bid double, ask double, ticks bigint",
        )

    @property
    def tables(self) -> list[Table]:
        return [self.quotes]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(ticks.is_trade()).select(
            *self._KEY, *self._QUOTE, lit(1).alias("ticks")
        )

    def process(self, batch: DataFrame, load: int) -> None:
        grouped_quotes = self.quotes.read().unionByName(batch).groupBy(*self._KEY)
        latest_quotes = grouped_quotes.agg(
            F.max(struct(*self._QUOTE)).alias("quote"), *sum_aggregates("ticks")
        )
        self.quotes.replace(latest_quotes.select(*self._KEY, "quote.*", "ticks"), load)


class VwapWindows(StreamJob):
    """Maintains the volume-weighted average price per tumbling window and routes late ticks to a separate table.

    A tick is late if it was received more than ``grace_seconds`` after its window's end. Unlike a
    watermark, this depends only on the tick itself, so replays are deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = 5 * MINUTE,
        grace_seconds: int = 10 * MINUTE,
    ):
        self.windows = DailyTable(
            spark,
            f"{path}/windows",
            "symbol string, window_start timestamp, ticks bigint, late_ticks bigint, volume bigint, "
            "turnover double, vwap double",
            utc_date("window_start"),
        )
        self.late_ticks = Table(spark, f"{path}/late_ticks", SCHEMAS["tick_history"])
        self.window_seconds = window_seconds
        self.grace_seconds = grace_seconds

    @property
    def tables(self) -> list[Table | DailyTable]:
        return [self.windows, self.late_ticks]

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = period_start("event_ts", self.window_seconds)
        is_late = (
            seconds_between(window_start, "received_at")
            > self.window_seconds + self.grace_seconds
        )
        return stream.filter(ticks.is_trade()).withColumns(
            {"window_start": window_start, "is_late": is_late}
        )

    def process(self, batch: DataFrame, load: int) -> None:
        keys = ["symbol", "window_start"]
        is_late = col("is_late")
        weighted = batch.withColumn(
            "volume", when(is_late, 0).otherwise(ticks.traded_volume())
        )
        tick_metrics = weighted.withColumns(
            {
                "ticks": (~is_late).cast("long"),
                "late_ticks": is_late.cast("long"),
                "turnover": ticks.turnover(),
            }
        )
        vwap = try_divide(F.sum("turnover"), F.sum("volume")).alias("vwap")
        agg_exprs = [*sum_aggregates("ticks", "late_ticks", "volume", "turnover"), vwap]
        with cached(batch):
            self.late_ticks.append(batch.filter(is_late).hint("rebalance"), load)
            self.windows.upsert(
                tick_metrics.groupBy(*keys).agg(*agg_exprs), keys, agg_exprs, load
            )


class SlidingAverages(StreamJob):
    """Maintains the average, minimum and maximum price per symbol and sliding window, with no lateness limit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = 15 * MINUTE,
        slide_seconds: int = 5 * MINUTE,
    ):
        if window_seconds % slide_seconds:
            raise ValueError("the window must be a whole number of slides")
        self.windows = DailyTable(
            spark,
            path,
            "symbol string, window_start timestamp, window_end timestamp, ticks bigint, avg_price double, "
            "low_price double, high_price double, price_sum double",
            utc_date("window_start"),
        )
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds

    @property
    def tables(self) -> list[DailyTable]:
        return [self.windows]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(ticks.is_trade()).select("symbol", "event_ts", "price")

    def process(self, batch: DataFrame, load: int) -> None:
        # Pre-aggregate per slide interval so that only the aggregates are replicated across overlapping windows.
        slide_stats = batch.groupBy(
            "symbol", period_start("event_ts", self.slide_seconds).alias("slide")
        ).agg(
            count("*").alias("ticks"),
            F.sum("price").alias("price_sum"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
        window = F.window(
            "slide", f"{self.window_seconds} seconds", f"{self.slide_seconds} seconds"
        )
        windowed = slide_stats.withColumn("window", window).withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        keys = ["symbol", "window_start", "window_end"]
        agg_exprs = [
            *sum_aggregates("ticks", "price_sum"),
            (F.sum("price_sum") / F.sum("ticks")).alias("avg_price"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        ]
        self.windows.upsert(
            windowed.groupBy(*keys).agg(*agg_exprs), keys, agg_exprs, load
        )
