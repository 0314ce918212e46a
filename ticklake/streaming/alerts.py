"""Alerts for sudden price moves."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    inline,
    lit,
    struct,
    when,
)

from ticklake.functions import ticks
from ticklake.functions.times import DAY, period_number
from ticklake.operators.ordered import RunningAggregate, lag_struct, scan
from ticklake.session import run_concurrently
from ticklake.sources.table import RetractableTable, Table
from ticklake.sources.upserts import DailyTable
from ticklake.sources.workspace import cached
from ticklake.streaming.job import StreamJob

_RECEIPT_ORDER = ("received_at", "tick_id")
_TICK_FIELDS = (*_RECEIPT_ORDER, "price")
_TICK_DDL = "received_at timestamp, tick_id bigint, price double"
_ALERT_KEY = ["tick_id", "previous_tick_id"]


class PriceJumpAlerts(StreamJob):
    """Emits an alert when the ratio of a price to the previously received price falls outside ``band``.

    The state is the latest tick per symbol. It is stored in a table because a stateful function would process all
    ticks for a hot symbol in one task. A *late* tick, with a receipt time before that latest tick, is compared with
    its adjacent ticks instead. These come from the same day's stored prices or other days' first and last ticks.
    """

    def __init__(
        self, spark: SparkSession, path: str, band: tuple[float, float] = (0.95, 1.05)
    ):
        self.alerts = RetractableTable(
            spark,
            f"{path}/alerts",
            "tick_id bigint, symbol string, received_at timestamp, price double, previous_tick_id bigint, "
            "previous_price double, price_ratio double",
            key=_ALERT_KEY,
        )
        self.last_ticks = Table(
            spark, f"{path}/last_ticks", f"symbol string, {_TICK_DDL}"
        )
        self.prices = Table(
            spark,
            f"{path}/prices",
            f"symbol string, {_TICK_DDL}, day_no bigint",
            ["day_no"],
        )
        self.day_edges = DailyTable(
            spark,
            f"{path}/day_edges",
            f"symbol string, day_no bigint, first struct<{_TICK_DDL}>, last struct<{_TICK_DDL}>",
            date_from_unix_date(col("day_no").cast("int")),
        )
        self.band = band
        self._stored_days = self.prices.ranges("day_no")

    @property
    def tables(self) -> list[Table | DailyTable]:
        return [self.alerts, self.last_ticks, self.prices, self.day_edges]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        day = period_number("received_at", DAY).alias("day_no")
        return stream_df.filter(ticks.is_trade()).select("symbol", *_TICK_FIELDS, day)

    def process(self, batch_df: DataFrame, load: int) -> None:
        tick = struct(*_TICK_FIELDS)
        key_columns = ["symbol", "day_no"]
        day_bounds_df = batch_df.groupBy(*key_columns).agg(
            F.min(tick).alias("first"), F.max(tick).alias("last")
        )
        with cached(batch_df), cached(day_bounds_df):
            min_day, max_day = day_bounds_df.agg(
                F.min("day_no"), F.max("day_no")
            ).first()
            if min_day is None:
                return
            # Alerts depend on the state before this load, so write them and the latest ticks first.
            if not self.last_ticks.has_load(load):
                state_df = self.last_ticks.read()
                self._raise_alerts(
                    batch_df, self._neighbours(day_bounds_df, state_df, load), load
                )
                latest_df = (
                    state_df.unionByName(day_bounds_df.select("symbol", "last.*"))
                    .groupBy("symbol")
                    .agg(F.max(tick))
                )
                self.last_ticks.replace(
                    latest_df.toDF("symbol", "last").select("symbol", "last.*"), load
                )
            self._stored_days.note(load, min_day, max_day)
            merge_exprs = [F.min("first").alias("first"), F.max("last").alias("last")]
            upsert_day_bounds = partial(
                self.day_edges.upsert, day_bounds_df, key_columns, merge_exprs, load
            )
            run_concurrently(
                batch_df.sparkSession,
                [partial(self.prices.append, batch_df, load), upsert_day_bounds],
            )

    def _neighbours(
        self, day_bounds_df: DataFrame, state_df: DataFrame, load: int
    ) -> DataFrame:
        """Return candidate ticks from earlier loads, including those immediately before and after each new tick."""
        late_keys_df = (
            day_bounds_df.join(state_df, "symbol")
            .filter(col("first") < struct(*_TICK_FIELDS))
            .select("symbol", "day_no")
        )
        days = [day for (day,) in late_keys_df.select("day_no").distinct().collect()]
        if not days:
            return state_df
        stored_df = self._stored_days.read(
            min(days), max(days), except_load=load
        ).filter(col("day_no").isin(days))
        same_day_df = stored_df.join(
            late_keys_df, ["symbol", "day_no"], "left_semi"
        ).drop("day_no")
        boundary_ticks_df = self.day_edges.read().join(
            late_keys_df, "symbol", "left_semi"
        )
        boundary_ticks_df = boundary_ticks_df.select(
            "symbol", inline(array("first", "last"))
        )
        return (
            state_df.unionByName(same_day_df).unionByName(boundary_ticks_df).distinct()
        )

    def _raise_alerts(
        self, batch_df: DataFrame, neighbours_df: DataFrame, load: int
    ) -> None:
        """Append alerts for jumps to or from new ticks, and retract alerts whose ticks are no longer adjacent."""
        ticks_df = batch_df.select("symbol", *_TICK_FIELDS, lit(True).alias("is_new"))
        ticks_df = ticks_df.unionByName(neighbours_df.withColumn("is_new", lit(False)))
        stored_tick = when(~col("is_new"), struct("tick_id", "price"))
        lag_exprs = {
            "before": lag_struct("tick_id", "price", "is_new"),
            "old_before": RunningAggregate(stored_tick, exclusive=True),
        }
        is_alert = (col("is_new") | col("before.is_new")) & self._is_jump("before")
        is_retraction = (
            ~col("is_new") & col("before.is_new") & self._is_jump("old_before")
        )
        with cached(
            scan(ticks_df, ["symbol"], _RECEIPT_ORDER, **lag_exprs).filter(
                is_alert | is_retraction
            )
        ) as changes_df:
            self.alerts.append(_to_alerts(changes_df.filter(is_alert), "before"), load)
            self.alerts.retract(
                _to_alerts(changes_df.filter(is_retraction), "old_before"), load
            )

    def _is_jump(self, previous_tick_column: str) -> Column:
        return ~(col("price") / col(previous_tick_column)["price"]).between(*self.band)


def _to_alerts(df: DataFrame, previous_tick_column: str) -> DataFrame:
    prev_tick_id = col(previous_tick_column)["tick_id"]
    prev_price = col(previous_tick_column)["price"]
    return df.withColumns(
        {
            "previous_tick_id": prev_tick_id,
            "previous_price": prev_price,
            "price_ratio": col("price") / prev_price,
        }
    )
