"""Model how price level and trade size relate to the spread, using clustering and a per-exchange regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit, log, sqrt, when

from ticklake.functions import ticks
from ticklake.functions.numbers import is_positive
from ticklake.functions.times import utc_date
from ticklake.models.kmeans import assign_clusters
from ticklake.sources.workspace import materialize

FEATURES = ("log_price", "log_volume", "log_spread")

# Two predictors are treated as collinear if the unexplained variance fraction between them (1 - r^2) is below this.
_COLLINEARITY_TOLERANCE = 1e-10


def _with_features(history: DataFrame) -> DataFrame:
    """Add the three log features, dropping ticks for which any of them is undefined."""
    price = col("price")
    bid = col("bid")
    ask = col("ask")
    valid_df = history.filter(
        is_positive(price) & ticks.has_quote() & (col("volume") > 0) & (ask > bid)
    )
    return valid_df.withColumns(
        dict(zip(FEATURES, [log(price), log("volume"), log((ask - bid) / price)]))
    )


def cluster_by_liquidity(history: DataFrame, cluster_count: int = 4) -> DataFrame:
    """Cluster symbols by their mean features and return those means with each symbol's ``cluster_id``."""
    by_symbol = (
        _with_features(history).filter(col("symbol").isNotNull()).groupBy("symbol")
    )
    means_df = by_symbol.agg(
        count("*").alias("ticks"), *[avg(name).alias(name) for name in FEATURES]
    )
    return assign_clusters(materialize(means_df), FEATURES, cluster_count)


def fit_spread_regression(history: DataFrame, min_train_rows: int = 30) -> DataFrame:
    """Regress log spread on log price and log volume per exchange, holding out the last day for evaluation.

    Least squares needs only means and covariances, so a single aggregation fits all exchanges.
    """
    features_df = _with_features(history).dropna(subset=["exchange", "event_ts"])
    (test_date,) = features_df.agg(utc_date(F.max("event_ts"))).first()
    is_test = utc_date("event_ts") == lit(test_date)
    coefficients_df = materialize(
        _solve_least_squares(features_df.filter(~is_test)).filter(
            col("train_rows") >= min_train_rows
        )
    )
    linear_terms = col("price_slope") * col("log_price") + col("volume_slope") * col(
        "log_volume"
    )
    residual = col("log_spread") - col("intercept") - linear_terms
    test_by_exchange = (
        features_df.filter(is_test)
        .join(coefficients_df, "exchange")
        .groupBy("exchange")
    )
    metrics_df = test_by_exchange.agg(
        count("*").alias("test_rows"), sqrt(avg(residual * residual)).alias("test_rmse")
    )
    return (
        coefficients_df.join(metrics_df, "exchange", "left")
        .fillna({"test_rows": 0})
        .select(
            "exchange",
            "train_rows",
            "test_rows",
            "intercept",
            "price_slope",
            "volume_slope",
            "test_rmse",
        )
    )


def _solve_least_squares(train_df: DataFrame) -> DataFrame:
    """Solve the centred normal equations by Cramer's rule. Coefficients are null if there is no unique solution."""
    price_col, volume_col, spread_col = FEATURES
    var_p, var_v, cov_pv, cov_ps, cov_vs = (
        covar_pop(*pair)
        for pair in [
            (price_col, price_col),
            (volume_col, volume_col),
            (price_col, volume_col),
            (price_col, spread_col),
            (volume_col, spread_col),
        ]
    )
    predictors_vary = (F.min(price_col) < F.max(price_col)) & (
        F.min(volume_col) < F.max(volume_col)
    )
    determinant = var_p * var_v - cov_pv * cov_pv
    determinant = when(
        predictors_vary & (determinant > var_p * var_v * _COLLINEARITY_TOLERANCE),
        determinant,
    )
    price_slope = (cov_ps * var_v - cov_vs * cov_pv) / determinant
    volume_slope = (cov_vs * var_p - cov_ps * cov_pv) / determinant
    return train_df.groupBy("exchange").agg(
        count("*").alias("train_rows"),
        (
            avg(spread_col)
            - price_slope * avg(price_col)
            - volume_slope * avg(volume_col)
        ).alias("intercept"),
        price_slope.alias("price_slope"),
        volume_slope.alias("volume_slope"),
    )
