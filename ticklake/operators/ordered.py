"""Skew-resistant running aggregates, lag/lead and run detection that avoid loading a whole group into one task.

Each operator range-partitions its groups into slices, summarises each slice with a map-side aggregate,
and prepends a carry-in row that summarises all preceding slices. A regular window over the slice
then gives exactly the same result as a window over the whole group. The rows are shuffled once.

The input is read several times (slice boundaries, summaries, rows), so materialize it if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_list,
    desc,
    flatten,
    inline,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from ticklake.operators.slices import SLICE_COLUMN, RangeSlicer
from ticklake.sources.workspace import materialize

PREVIOUS_VALUE_COLUMN = "value_before"

_CARRY_FLAG_COLUMN = "_carried"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over ordered values that can merge its own partial results. Nulls are ignored.

    ``aggregate`` is ``F.sum``, ``F.min`` or ``F.max``, or None to take the last value. In a ``scan``,
    ``exclusive`` excludes the current row and ``backward`` starts from the end of the group.
    """

    value: Column
    aggregate: Callable[[str], Column] | None = None
    exclusive: bool = False
    backward: bool = False

    def of_group(self, name: str, order: Sequence[str]) -> Column:
        """Build the ``groupBy`` aggregate for column ``name``. The input rows do not need to be sorted."""
        if self.aggregate:
            return self.aggregate(name).alias(name)
        agg_func = min_by if self.backward else max_by
        return agg_func(name, when(col(name).isNotNull(), struct(*order))).alias(name)

    def over(self, name: str, window: WindowSpec) -> Column:
        """Build the running aggregate of column ``name`` from the start of an ordered window."""
        frame = window.rowsBetween(
            Window.unboundedPreceding, -1 if self.exclusive else 0
        )
        return (
            self.aggregate(name) if self.aggregate else last(name, ignorenulls=True)
        ).over(frame)

    def along(self, order: Sequence[str]) -> list[Column]:
        """Return the sort expressions for this aggregate's direction."""
        return [desc(name) if self.backward else asc(name) for name in order]


def total(value: Column) -> RunningAggregate:
    """Build a running sum."""
    return RunningAggregate(value, F.sum)


def highest(value: Column) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(value, F.max)


def lowest(value: Column) -> RunningAggregate:
    """Build a running minimum."""
    return RunningAggregate(value, F.min)


def latest(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the last non-null value."""
    return RunningAggregate(value)


def lag_struct(*columns: Column | str) -> RunningAggregate:
    """Build an aggregate that returns the previous row's ``columns`` as a struct, or null for a group's first row."""
    return RunningAggregate(struct(*columns), exclusive=True)


def lead_struct(*columns: Column | str) -> RunningAggregate:
    """Build an aggregate that returns the next row's ``columns`` as a struct, or null for a group's last row."""
    return reverse_direction(lag_struct(*columns))


def reverse_direction(agg: RunningAggregate) -> RunningAggregate:
    """Return a copy of the aggregate that runs from the group's last row to its first."""
    return replace(agg, backward=True)


def scan(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate, grouped by ``group_cols``. If that is empty, all rows form one group.

    ``order`` must break ties within a group wherever row order affects the result; see ``RangeSlicer``.
    """
    return _scan_slices(rows, group_cols, order, aggregates).drop(SLICE_COLUMN)


def _scan_slices(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    slicer = RangeSlicer(rows, group_cols, order)
    sliced = slicer.apply(rows).withColumns(
        {name: agg.value for name, agg in aggregates.items()}
    )
    group_window = Window.partitionBy(*group_cols)
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN)
    summaries = sliced.groupBy(*group_cols, SLICE_COLUMN).agg(
        *_build_aggregates(aggregates, order)
    )
    carry_rows = summaries.withColumns(
        {
            name: replace(agg, exclusive=True).over(
                name, group_window.orderBy(*agg.along([SLICE_COLUMN]))
            )
            for name, agg in aggregates.items()
        }
    )
    running_cols = {
        name: agg.over(
            name, slice_window.orderBy(desc(_CARRY_FLAG_COLUMN), *agg.along(order))
        )
        for name, agg in aggregates.items()
    }
    return (
        _union_carried_rows(carry_rows, sliced)
        .withColumns(running_cols)
        .filter(~col(_CARRY_FLAG_COLUMN))
        .drop(_CARRY_FLAG_COLUMN)
    )


def _build_aggregates(
    aggregates: dict[str, RunningAggregate], order: Sequence[str]
) -> list[Column]:
    return [agg.of_group(name, order) for name, agg in aggregates.items()]


def _union_carried_rows(carry_rows: DataFrame, rows: DataFrame) -> DataFrame:
    """Union each slice's rows with its carry-in rows, flagging the latter."""
    return rows.withColumn(_CARRY_FLAG_COLUMN, lit(False)).unionByName(
        carry_rows.withColumn(_CARRY_FLAG_COLUMN, lit(True)), allowMissingColumns=True
    )


def with_trailing_mean(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_col: str,
    window_size: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the moving average of ``value_col`` over the current and ``window_size - 1`` preceding rows."""
    slicer = RangeSlicer(rows, group_cols, order)
    sliced = slicer.apply(rows)
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN)
    mean = avg(value_col).over(
        slice_window.orderBy(*order).rowsBetween(1 - window_size, 0)
    )
    slice_tails = (
        sliced.withColumn(
            "_from_end", row_number().over(slice_window.orderBy(*map(desc, order)))
        )
        .filter(col("_from_end") <= window_size)
        .groupBy(*group_cols, SLICE_COLUMN)
        .agg(collect_list(struct(*order, value_col)).alias("tail"))
    )
    # Every slice has at least one row, so looking back window_size slices is always enough.
    preceding_tails = collect_list("tail").over(
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(-window_size, -1)
    )
    lookback = slice_tails.withColumn(
        "lead_in",
        F.slice(sort_array(flatten(preceding_tails), asc=False), 1, window_size),
    )
    carry_rows = lookback.select(*group_cols, SLICE_COLUMN, inline("lead_in"))
    return (
        _union_carried_rows(carry_rows, sliced)
        .withColumn(output_col, mean)
        .filter(~col(_CARRY_FLAG_COLUMN))
        .drop(_CARRY_FLAG_COLUMN, SLICE_COLUMN)
    )


def collapse_runs(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    watch: str,
    breaks: Column,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Aggregate each run of consecutive rows into one row with a 1-based ``run_no`` (gaps and islands).

    A run starts at each group's first row and wherever ``breaks`` is true. That condition and the aggregates may
    reference ``PREVIOUS_VALUE_COLUMN``, the previous row's value of the non-null column ``watch``. Runs are
    pre-aggregated within slices, so only the partial results are numbered and merged.
    """
    previous_value = RunningAggregate(col(watch), exclusive=True)
    lagged = _scan_slices(
        rows, group_cols, order, {PREVIOUS_VALUE_COLUMN: previous_value}
    )
    running_window = (
        Window.partitionBy(*group_cols, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    value_cols = {name: agg.value for name, agg in aggregates.items()}
    partial_runs = (
        lagged.withColumn(
            "_starts", (col(PREVIOUS_VALUE_COLUMN).isNull() | breaks).cast("long")
        )
        .withColumns({"_piece": F.sum("_starts").over(running_window), **value_cols})
        .groupBy(*group_cols, SLICE_COLUMN, "_piece")
        .agg(F.sum("_starts").alias("_starts"), *_build_aggregates(aggregates, order))
        .withColumnRenamed(SLICE_COLUMN, "_part")
    )
    partial_run_order = ["_part", "_piece"]
    numbered = scan(
        materialize(partial_runs),
        group_cols,
        partial_run_order,
        run_no=total(col("_starts")),
    )
    return numbered.groupBy(*group_cols, "run_no").agg(
        *_build_aggregates(aggregates, partial_run_order)
    )
