"""Choosing the latest revision among the observations of an interval."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.times import parse_instant
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.skew import aggregate_by_key
from tidewatt.schemas import EVENT_FIELDS, READING_FIELDS

# The fetch instant decides. The other fields only break ties, so that the winner never depends
# on the order in which rows are read.
REVISION_ORDER = (
    "fetched_at_ts",
    "from_ts",
    "to_ts",
    *READING_FIELDS,
    "fetched_at",
    "source",
)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Per key, the whole row that is greatest by ``order_by`` and then by the other columns.

    Nulls are lowest and NaN is highest. This is an aggregate, so each task reduces its share of a
    hot key to one row before the shuffle. It runs a job that samples the keys to size the tasks.
    """
    others = [name for name in rows.columns if name not in (*keys, *order_by)]
    winners = aggregate_by_key(
        rows, keys, F.max(F.struct(*order_by, *others)).alias("_winner")
    )
    return winners.select(
        *(name if name in keys else f"_winner.{name}" for name in rows.columns)
    )


def parse_fetch_time(events: DataFrame) -> DataFrame:
    """Add ``fetched_at_ts``, the fetch instant, which is null where ``fetched_at`` is junk."""
    return events.withColumn("fetched_at_ts", parse_instant("fetched_at"))


def revision_struct() -> Column:
    """A row's non-key fields as a struct that sorts from the oldest revision to the newest."""
    return F.struct(*REVISION_ORDER)


def get_latest_revisions(
    events: DataFrame, keep: Sequence[str] = (), per: Sequence[str] = ()
) -> DataFrame:
    """The newest row of each ``event_id`` with Silver's columns and those in ``keep``.

    With ``per``, a key has one newest row for each value of those columns. Rows without a key cannot
    be merged and stay behind in Bronze.
    """
    keyed = require_non_null(events, "event_id").select(*EVENT_FIELDS, *keep, *per)
    return latest_per_key(parse_fetch_time(keyed), ["event_id", *per], REVISION_ORDER)


def get_latest_revisions_where(events: DataFrame, condition: Column) -> DataFrame:
    """Those of the ``newest_revisions`` that meet ``condition``.

    Filtering first would let an older row win where the newest does not meet it. The condition only
    chooses the keys, at the scan, so that the rows of no other key are parsed and sorted.
    """
    keys = events.filter(condition).select("event_id").distinct()
    return get_latest_revisions(events.join(keys, "event_id", "left_semi")).filter(
        condition
    )
