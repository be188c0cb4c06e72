"""Parsing, bucketing and formatting of UTC timestamps.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SLOTS_PER_DAY = DAY // HALF_HOUR

UNKNOWN_DAY = "unknown"

# YYYY-MM-DDThh:mm[:ss[.fraction]][Z|+hh:mm|-hh:mm]; group 1 captures the part before the UTC offset.
_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
_COMMON_TIMESTAMP_PATTERN = (
    r"^\d\d\d\d-\d\d-\d\dT\d\d:\d\d(?:Z|:\d\d\.\d\d\d\d\d\d\+00:00)\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_DECIMAL_TYPE = "DECIMAL(18, 6)"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_instant(col_name: str) -> Column:
    """Parse a string column as a timestamp, defaulting to UTC. Malformed or invalid dates become null.

    A plain cast is unsuitable: it rejects ``2025-03-30T17:00Z``, the format feeds use for interval
    bounds, and accepts partial dates such as ``2025``. In a UTC session, the two common formats take
    a fast path that skips offset arithmetic and is more than twice as fast.
    """
    quoted_col = f"`{col_name}`"
    fast_path_sql = f"string(substr(binary({quoted_col}), 1, if(endswith({quoted_col}, 'Z'), 16, 26)))"
    local_time_sql = f"try_cast(regexp_extract({quoted_col}, r'{_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP_NTZ)"
    offset_minutes_sql = (
        f"bigint(try_cast(substr({quoted_col}, -6) AS INTERVAL HOUR TO MINUTE))"
    )
    return F.expr(
        f"""
        if(current_timezone() IN ('UTC', 'Etc/UTC') AND {quoted_col} RLIKE r'{_COMMON_TIMESTAMP_PATTERN}',
           try_cast({fast_path_sql} AS TIMESTAMP),
           timestamp_seconds(cast({local_time_sql} - {_EPOCH} AS {_SECONDS_DECIMAL_TYPE})
                             - if(substr({quoted_col}, -6, 1) IN ('+', '-'), {offset_minutes_sql} * 60, 0)))"""
    )


def pushdown_filter_since(col_name: str, instant: datetime) -> Column:
    """Return a coarse filter that keeps all timestamp strings at or after ``instant``.

    The plain string comparison is pushed down to the Parquet scan. A one-day margin covers every
    UTC offset, so some earlier timestamps also pass.
    """
    lower_bound = instant.astimezone(UTC).replace(tzinfo=None) - DAY
    return F.col(col_name) >= lower_bound.isoformat(timespec="minutes")


def pushdown_filter_before(col_name: str, instant: datetime) -> Column:
    """Like ``pushdown_filter_since``, but keep all timestamp strings before ``instant``."""
    upper_bound = instant.astimezone(UTC).replace(tzinfo=None) + DAY
    return F.col(col_name) < upper_bound.isoformat(timespec="minutes")


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def period_number(instant: Column | str, width: timedelta) -> Column:
    """Return the epoch-based index of the period of length ``width`` that contains ``instant``."""
    return floor_div(F.unix_micros(instant), to_micros(width))


def ceil_period_number(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the first period of length ``width`` starting at or after ``instant``."""
    return -floor_div(-F.unix_micros(instant), to_micros(width))


def period_start(period_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the period at ``period_index``."""
    return F.timestamp_micros(period_index.cast("bigint") * to_micros(width))


def is_aligned(instant: Column | str, width: timedelta) -> Column:
    """Check whether ``instant`` falls exactly on the start of a period of length ``width``."""
    return F.unix_micros(instant) % to_micros(width) == 0


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def hour_label(instant: Column | str) -> Column:
    """Return the partition label for the UTC hour of ``instant``, such as ``2025-03-30T17``."""
    hour = F.pmod(period_number(instant, HOUR), F.lit(24)).cast("string")
    return F.concat_ws("T", day_label(instant), F.lpad(hour, 2, "0"))


def day_label(instant: Column | str) -> Column:
    """Format the UTC date of ``instant`` as ``YYYY-MM-DD``, or ``unknown`` if it is null."""
    return F.coalesce(
        to_utc_ntz(instant).cast("date").cast("string"), F.lit(UNKNOWN_DAY)
    )


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``instant`` as elapsed time, unaffected by DST transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert ``instant`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def local_day(instant: Column | str, time_zone: Column) -> Column:
    """Return the date of ``instant`` in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), time_zone, to_utc_ntz(instant)).cast("date")


def local_midnight(day: Column, time_zone: Column) -> Column:
    """Return the timestamp at which ``day`` starts in ``time_zone``."""
    utc_ntz = F.convert_timezone(time_zone, F.lit("UTC"), day.cast("timestamp_ntz"))
    return F.timestamp_seconds((utc_ntz - F.expr(_EPOCH)).cast(_SECONDS_DECIMAL_TYPE))


def format_instant(instant: Column | str, separator: str = "T") -> Column:
    """Format ``instant`` as ``YYYY-MM-DDThh:mm:ss.ffffff+00:00``, omitting the fraction if it is zero."""
    text = F.overlay(to_utc_ntz(instant).cast("string"), F.lit(separator), 11)
    padded = F.when(is_aligned(instant, SECOND), text).otherwise(F.rpad(text, 26, "0"))
    return F.concat(padded, F.lit("+00:00"))


def format_bound(instant: Column | str) -> Column:
    """Format ``instant`` as ``YYYY-MM-DDThh:mmZ``, the canonical format for interval bounds."""
    text = F.overlay(to_utc_ntz(instant).cast("string"), F.lit("T"), 11)
    return F.concat(F.substring(text, 1, 16), F.lit("Z"))
