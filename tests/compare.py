"""Compare Spark results with DuckDB results or with expected rows computed in Python."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ticklake.plans.equivalent_sql import load_equivalent_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps converted to timezone-aware UTC datetimes."""

    def normalize_timestamp(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: normalize_timestamp(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row.values())
        for row in to_records(data.select(list(columns)) if columns else data)
    )


def _sort_rows(rows: Iterable[Sequence]) -> list:
    """Sort by non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row):
        exact_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | None)
        ]
        return repr(exact_values), [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(
    result_df: DataFrame,
    job: Callable,
    data_dir: str,
    ignored_columns: Sequence[str] = (),
) -> None:
    """Assert that the result matches the job's equivalent SQL in all columns except ``ignored_columns``."""
    actual_df = result_df.drop(*ignored_columns)
    assert_rows_equal(
        actual_df,
        to_sorted_tuples(
            run_sql(load_equivalent_sql(job), data_dir), *actual_df.columns
        ),
    )
