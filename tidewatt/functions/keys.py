"""The hash key shared by all revisions of an interval."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def interval_key(start: Column | str, end: Column | str, scope: Column | str) -> Column:
    """Return the lowercase hex SHA-256 of ``start|end|scope``, or null if any input is null.

    The bounds are hashed as strings, so different formats of the same timestamp produce different keys.
    """
    separator = F.lit("|")
    return F.sha2(F.concat(start, separator, end, separator, scope), 256)
