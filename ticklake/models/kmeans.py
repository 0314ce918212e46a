"""k-means on standardised columns. Keeps the best of several runs, as one often converges to a poor local optimum."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from ticklake.session import run_concurrently

_MAX_ITERATIONS = 100
# A standard deviation below this is rounding error, so the column is treated as constant.
_MIN_STDDEV = 1e-12


def assign_clusters(
    df: DataFrame, feature_cols: Sequence[str], k: int, n_init: int = 12
) -> DataFrame:
    """Add ``cluster_id``, from 0 to ``k`` - 1 in sorted centroid order. Each initialisation reads all of ``df``."""
    if df.isEmpty():
        return df.withColumn("cluster_id", lit(0))
    features_df = df.withColumn(
        "_point", array_to_vector(array(*_standardise_features(df, feature_cols)))
    )
    estimators = [
        KMeans(
            featuresCol="_point",
            predictionCol="cluster_id",
            k=k,
            maxIter=_MAX_ITERATIONS,
            seed=seed,
        )
        for seed in range(n_init)
    ]
    models = run_concurrently(
        df.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    centroid_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        best_model.transform(features_df)
        .withColumn("cluster_id", centroid_ranks[col("cluster_id")])
        .drop("_point")
    )


def _standardise_features(df: DataFrame, feature_cols: Sequence[str]) -> list[Column]:
    stats = df.agg(
        *[struct(avg(name), stddev_pop(name)) for name in feature_cols]
    ).first()
    return [
        (col(name) - mean) / stddev if (stddev or 0) > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(feature_cols, stats)
    ]
