"""Column helpers that control expression evaluation and predicate pushdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.times import parse_instant


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters reference it.

    With a plain ``withColumn``, Spark inlines the expression into each filter it pushes down.
    Wrapping it in a generator prevents this, as filters on its output cannot be pushed below it.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def parse_required_timestamps(df: DataFrame, **source_cols: str) -> DataFrame:
    """Add timestamps parsed from string columns, dropping rows where any of them fails to parse."""
    for output_col, source_col in source_cols.items():
        df = with_column_once(df, output_col, parse_instant(source_col)).filter(
            F.isnotnull(output_col)
        )
    return df


def require_non_null(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of ``cols``. Unlike ``dropna``, this is pushed down to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in cols))
