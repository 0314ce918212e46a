"""As-of joins and aggregations on a timestamp or offset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from ticklake.operators.ordered import RunningAggregate, latest, scan
from ticklake.sources.workspace import materialize


def aggregate_as_of(
    df: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    on: str,
    tie_break: str | None,
    **aggregates: RunningAggregate
) -> DataFrame:
    """For each distinct key and ``on`` value in ``df``, aggregate that key's ``history`` up to that value.

    Backward aggregates cover the history from that value onwards and cannot be mixed with forward ones.
    Both directions are inclusive. ``tie_break`` is an integer column that orders history rows with the same
    ``on`` value. Null keys and ``on`` values are dropped. A single ordered scan avoids a range join.
    """
    (backward,) = {agg.backward for agg in aggregates.values()}
    key_columns = [*by, on]
    lookup_keys = (
        df.select(*key_columns)
        .distinct()
        .withColumns({"_side": lit(not backward), "_tie": lit(0)})
    )
    history_values = history.select(
        *key_columns,
        lit(backward).alias("_side"),
        (col(tie_break) if tie_break else lit(0)).alias("_tie"),
        *[agg.value.alias(name) for name, agg in aggregates.items()],
    )
    timeline = history_values.unionByName(lookup_keys, allowMissingColumns=True).dropna(
        subset=key_columns
    )
    running_aggs = {
        name: RunningAggregate(col(name), agg.aggregate, backward=backward)
        for name, agg in aggregates.items()
    }
    results = scan(timeline, by, [on, "_side", "_tie"], **running_aggs).filter(
        col("_side") != backward
    )
    return results.select(*key_columns, *aggregates)


def as_of_join(
    df: DataFrame, versions: DataFrame, by: Sequence[str], on: str
) -> DataFrame:
    """Left-join each row to the latest version whose ``on`` value is at or before the row's.

    ``versions`` must have at most one row per key and ``on`` value. The ordered scan uses only distinct join
    keys. Its result is materialized so that Spark can split skewed partitions when joining it back to ``df``.
    """
    value_columns = [name for name in versions.columns if name not in (*by, on)]
    lookup_keys = materialize(df.select(*by, on).distinct())
    matches = aggregate_as_of(
        lookup_keys,
        materialize(versions),
        by,
        on,
        None,
        _version=latest(struct(*value_columns)),
    )
    return df.join(materialize(matches), [*by, on], "left").select(
        *df.columns, "_version.*"
    )
