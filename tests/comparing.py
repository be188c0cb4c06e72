"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pandas as pd

from tidewatt.plans.catalog import expand_sql
from tidewatt.sources.dataset import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        if Path(table.path(data_dir)).exists():
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
    return connection.sql(expand_sql(sql))


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    result = run_sql(sql, data_dir)
    return pd.DataFrame(result.fetchall(), columns=result.columns)


def get_physical_plan(df, mode: str = "formatted") -> str:
    """Return the ``explain`` output. Capturing stdout would interleave the plans of concurrent jobs."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def assert_matches_sql(result_df, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, treating NaNs as equal and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
