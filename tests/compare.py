"""Test helpers for order-insensitive row comparison, query plan inspection and DuckDB reference queries."""

import io
import math
import time
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa


def to_arrow_table(data) -> pa.Table:
    """Convert a DataFrame or Arrow table to an Arrow table with naive UTC timestamps."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def collect_tuples(data, *columns: str) -> list[tuple]:
    """Collect rows as tuples in no particular order, optionally selecting only the given columns."""
    table = to_arrow_table(data.select(list(columns)) if columns else data)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows(actual, expected: list[tuple]) -> None:
    """Assert that ``actual`` has exactly the expected rows, in any order and within floating-point tolerance."""
    actual_rows = sorted(collect_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(actual, expected) -> None:
    """Assert that both tables have the same schema and rows."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"found\n{actual.schema}\nexpected\n{expected.schema}"
    assert_rows(actual, collect_tuples(expected))


def get_physical_plan(df) -> str:
    """Return a DataFrame's formatted physical plan, including the details of each node."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def wait_until(condition: Callable[[], object], timeout_s: int = 120) -> None:
    """Poll until ``condition`` holds, failing on timeout. Used to wait for the effects of a running stream."""
    deadline = time.monotonic() + timeout_s
    while not condition():
        assert time.monotonic() < deadline, f"still waiting after {timeout_s} seconds"
        time.sleep(0.2)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()
