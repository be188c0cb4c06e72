"""Cleaning and formatting of forecasts and actuals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatt.schemas import MEASURES


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in ``col_name`` with null."""
    return F.expr(
        f"CASE WHEN abs(`{col_name}`) < double('Infinity') THEN `{col_name}` END"
    )


def finite_measures() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces non-finite forecasts and actuals with null."""
    return {col_name: finite_or_null(col_name) for col_name in MEASURES}


def truncate_to_long(measure: Column) -> Column:
    """Truncate a measure toward zero, returning null if it overflows a 64-bit integer."""
    return F.when(measure < 2.0**63, measure.try_cast("bigint"))


def delta_text(delta: Column) -> Column:
    """Format a delta with a sign and one decimal place, such as ``+13.0``, or ``N/A`` if null."""
    return F.when(delta.isNull(), "N/A").otherwise(F.format_string("%+.1f", delta))


def magnitude_bin(value: Column, bins_per_doubling: int = 64) -> Column:
    """Return an order-preserving bin index on a logarithmic scale.

    All finite doubles fall into at most 2,048 times ``bins_per_doubling`` bins, which bounds the
    size of the resulting histogram.
    """
    scaled = F.signum(value) * F.log2(F.abs(value) + 1) * bins_per_doubling
    return F.floor(scaled)
