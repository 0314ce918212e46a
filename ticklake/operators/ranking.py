"""Top-N row selection, per group and overall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in column ``rank`` if given.

    Spark applies the limit in each input task before the shuffle, so each task sends at most
    ``n`` rows even for a skewed key. Null keys are treated as equal.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    top_rows = df.withColumn("_place", row_number).filter(col("_place") <= n)
    return (
        top_rows.withColumnRenamed("_place", rank) if rank else top_rows.drop("_place")
    )


def newest(df: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return the last ``limit`` rows by ``order``, numbered newest first in ``row_no``. Avoids a full sort."""
    descending = [desc(name) for name in order]
    top_rows = df.orderBy(*descending).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*descending)).alias("row_no"), "*"
    )
