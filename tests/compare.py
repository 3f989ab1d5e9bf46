"""Helpers for comparing DataFrames with DuckDB results and inspecting query plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def run_sql(input_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def to_sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as sorted tuples, excluding floating-point columns from the sort key."""
    table = _to_arrow(table)
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in _non_float_values(row, table.schema)
        ],
    )


def _to_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _non_float_values(row: tuple, schema: pa.Schema) -> list:
    return [
        value
        for value, field in zip(row, schema)
        if not pa.types.is_floating(field.type)
    ]


def assert_tables_equal(actual: pa.Table | DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    actual_table = _to_arrow(actual)
    assert actual_table.schema.names == expected.schema.names
    assert actual_table.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual_table), to_sorted_tuples(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert actual_table.num_rows == expected.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. This is the final plan if the DataFrame has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every write in the ``with`` block, whether to scratch storage or to an output."""
    plans = []

    def with_plan_capture(write):
        def capture_and_write(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
            return write(writer, *args, **kwargs)

        return capture_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
            )
        yield plans
