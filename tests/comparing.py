"""Test helpers for collecting Spark results and comparing them regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "raw_events",
    "raw_events_next",
    "landing_lines",
    "typed_events",
    "event_fixes",
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, with nulls last and UTC timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, allowing for floating-point summation error."""
    actual, expected = _normalize_result(actual), _normalize_result(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if not _values_match(*pair):
                actual_row, expected_row = (
                    table.slice(index, 1).to_pylist()[0] for table in (actual, expected)
                )
                raise AssertionError(
                    f"{name} differs:\n  got    {actual_row}\n  wanted {expected_row}"
                )


def _normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    exact_columns_first = sorted(
        fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in exact_columns_first]
    return table.cast(pa.schema(fields)).sort_by(sort_keys)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
