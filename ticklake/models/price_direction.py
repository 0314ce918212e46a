"""Predict whether a symbol's next trade will be at a higher price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
    when,
)

from ticklake.functions import ticks
from ticklake.functions.numbers import is_finite
from ticklake.functions.times import utc_date
from ticklake.operators.ordered import lead_struct, lag_struct, scan
from ticklake.sources.workspace import materialize

# Weight of the quote-side prior, as a pseudo-count of ticks, when smoothing each feature combination.
PRIOR_TICKS = 50

_FEATURE_COLUMNS = ("quote_side", "last_move", "against_mid")


def _build_features() -> dict[str, Column]:
    """Build three features valued -1, 0 or 1, using only data available when the tick arrives."""
    price = col("price")
    bid = col("bid")
    ask = col("ask")

    def compare_price(reference: Column) -> Column:
        return when(price > reference, 1).when(price < reference, -1).otherwise(0)

    side = (
        when(is_finite(ask) & (price >= ask), 1)
        .when(is_finite(bid) & (price <= bid), -1)
        .otherwise(0)
    )
    mid = when(ticks.has_quote(), ticks.midpoint())
    return dict(
        zip(
            _FEATURE_COLUMNS,
            [side, compare_price(col("before.price")), compare_price(mid)],
        )
    )


def predict_last_day(trades: DataFrame) -> DataFrame:
    """Return the uptick ``probability`` and the actual outcome, ``rose``, for the last day's trades.

    Because of bid-ask bounce, a trade's position within its quote and the previous price move are strong
    predictors of the next move. The model is the uptick rate on earlier days for each feature
    combination, smoothed towards the rate for the quote side alone.
    """
    dated = trades.select(
        "symbol",
        *ticks.TICK_ORDER,
        "price",
        "bid",
        "ask",
        utc_date("event_ts").alias("day")
    )
    with_lag_lead = scan(
        dated,
        ["symbol", "day"],
        ticks.TICK_ORDER,
        before=lag_struct("price"),
        after=lead_struct("price"),
    )
    labelled = with_lag_lead.filter(col("after").isNotNull()).withColumns(
        {"rose": col("after.price") > col("price"), **_build_features()}
    )
    examples = materialize(
        labelled.select("tick_id", "symbol", "day", "rose", *_FEATURE_COLUMNS)
    )
    is_test = col("day") == lit(dated.agg(F.max("day")).first()[0])

    feature_counts = examples.groupBy(*_FEATURE_COLUMNS).agg(
        count_if(~is_test).alias("seen"),
        count_if(~is_test & col("rose")).alias("rises"),
    )
    side_window = Window.partitionBy("quote_side")
    side_rate = coalesce(
        try_divide(F.sum("rises").over(side_window), F.sum("seen").over(side_window)),
        lit(0.5),
    )
    probability = (col("rises") + side_rate * PRIOR_TICKS) / (col("seen") + PRIOR_TICKS)
    probability_lookup = feature_counts.select(
        *_FEATURE_COLUMNS, probability.alias("probability")
    )  # At most 27 rows.
    predictions = examples.filter(is_test).join(
        broadcast(probability_lookup), list(_FEATURE_COLUMNS)
    )
    return predictions.select("tick_id", "symbol", "rose", "probability")
