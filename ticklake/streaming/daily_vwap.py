"""An incrementally updated daily VWAP table in which late-arriving ticks correct earlier trade dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, try_divide

from ticklake.functions import ticks
from ticklake.functions.times import utc_date
from ticklake.sources.upserts import DailyTable, sum_aggregates
from ticklake.sources.workspace import materialize

_KEY = ("symbol", "trade_date")


class DailyVwap:
    """Maintains one VWAP row per symbol and trade date. A load contains all trades received on one UTC date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DailyTable(
            spark,
            path,
            "symbol string, trade_date date, ticks bigint, volume bigint, turnover double, vwap double, "
            "loads int, last_load date",
            col("trade_date"),
        )

    def merge(self, trades_df: DataFrame) -> None:
        """Upsert the complete loads in ``trades_df`` in date order, skipping those up to the last committed load.

        The input is scanned once for all loads, and each load rewrites only the trade dates it affects.
        Raises ``ValueError`` if a skipped load has more trades than were applied, since those would be lost.
        """
        aggregated_df = trades_df.groupBy(
            "symbol",
            utc_date("event_ts").alias("trade_date"),
            utc_date("received_at").alias("last_load"),
        ).agg(
            count("*").alias("ticks"),
            F.sum(ticks.traded_volume()).alias("volume"),
            F.sum(ticks.turnover()).alias("turnover"),
        )
        totals_df = materialize(
            aggregated_df.withColumns(
                {"vwap": try_divide("turnover", "volume"), "loads": lit(1)}
            )
        )
        merge_exprs = [
            *sum_aggregates("ticks", "volume", "turnover", "loads"),
            try_divide(F.sum("turnover"), F.sum("volume")).alias("vwap"),
            F.max("last_load").alias("last_load"),
        ]
        load_summary_df = totals_df.groupBy("last_load").agg(
            collect_set(col("trade_date").cast("string")), F.sum("ticks")
        )
        load_sizes_dir = self.table.folder / "_load_sizes"
        for load_date, trade_dates, tick_count in sorted(load_summary_df.collect()):
            if not self.table.has_load(load_date.toordinal()):
                (load_sizes_dir / f"{load_date},{tick_count}").create()
                updates_df = totals_df.filter(col("last_load") == load_date)
                self.table.upsert(
                    updates_df, _KEY, merge_exprs, load_date.toordinal(), trade_dates
                )
            elif tick_count > max(
                map(int, load_sizes_dir.names(f"{load_date},")), default=0
            ):
                raise ValueError(
                    f"the load of {load_date} has grown since it, or a later one, was applied"
                )
