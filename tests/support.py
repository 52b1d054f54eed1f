"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ebbline.plans import sql
from tests.samples import SCHEMAS

DATA_SETS = ["sf0.01", "awkward", "empty"]

# Stop AQE from coalescing small shuffles into one partition, which would not happen at production scale.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def run_sql(statement_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return to_normalized_arrow(
            connection.sql(sql.render_statement(statement_name)).to_arrow_table()
        )


def to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timestamps as epoch microseconds and all columns nullable."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.int64() if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_records(result) -> list[dict]:
    return (
        result if isinstance(result, list) else to_normalized_arrow(result).to_pylist()
    )


def to_sorted_tuples(result, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples of the given columns (all columns by default)."""
    return sorted(
        (tuple(row[name] for name in columns or row) for row in to_records(result)),
        key=_sort_key,
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = to_records(actual)
    expected = to_records(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])}, expected {list(expected[0])}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row}\nexpected\n{expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> list:
    return [
        (
            (0, 0)
            if v is None
            else (1, round(v, 6)) if isinstance(v, (int, float)) else (2, str(v))
        )
        for v in row
    ]
