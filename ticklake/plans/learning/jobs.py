"""Jobs that fit and apply a model. Predictive models hold out the last day as the test set."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.functions.ticks import is_trade
from ticklake.models import anomalies, liquidity, load_forecast, price_direction
from ticklake.sources.datasets import read_dataset
from ticklake.sources.topics import raw_topic


def learn_symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four liquidity classes by price level, trade size and relative spread."""
    return liquidity.cluster_by_liquidity(read_dataset(spark, data_dir, "tick_history"))


def learn_spread_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of relative spread on price and trade size for each exchange."""
    return liquidity.fit_spread_regression(
        read_dataset(spark, data_dir, "tick_history")
    )


def learn_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's tick count per half hour, for consumer capacity planning."""
    return load_forecast.forecast_last_day(
        read_dataset(spark, data_dir, "tick_history")
    )


def learn_price_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether the next price will be higher, using a trade's quote and the previous trade."""
    return price_direction.predict_last_day(
        read_dataset(spark, data_dir, "tick_history").filter(is_trade())
    )


def learn_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag minutes in which a producer's message rate, rejects, latency or payload shape deviate from its baseline."""
    return anomalies.score_minutes(raw_topic(spark, data_dir).read())
