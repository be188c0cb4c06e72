"""Feed uptime monitoring: poll sessionization and inactivity alerts.

Spark's session windows either drop late rows or emit every session with every batch. Sessions
are therefore stored in a table, where a late row can still extend a session or merge two.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatt.functions.times import (
    MINUTE,
    SECOND,
    day_label,
    hour_label,
    to_micros,
    micros_between,
    utc_day,
)
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.responses import filter_successful_polls
from tidewatt.operators.sequences import PRECEDING_ROWS
from tidewatt.operators.sessions import build_partial_sessions, merge_sessions
from tidewatt.operators.skew import salted_lookup_join, is_broadcastable
from tidewatt.sources.partitioned import AppendTable, Batch
from tidewatt.sources.published import VersionedTable, Version
from tidewatt.streaming.runner import start_foreach_batch
from tidewatt.workspace import staged

_SESSION_SCHEMA = "source string, session_start timestamp, session_end timestamp"
_POLL_SCHEMA = "response_id bigint, source string, fetched_at timestamp"
_ALERT_SCHEMA = (
    "source string, silent_from timestamp, silent_until timestamp, ongoing boolean"
)
_GAP_SCHEMA = (
    "source string, patience bigint, silent_from timestamp, silent_until timestamp"
)

# Sentinel end timestamp for a feed's last gap, which is still open.
_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def poll_session_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the session table for successful polls, partitioned by UTC end date."""
    return VersionedTable(
        spark, path, f"{_SESSION_SCHEMA}, polls bigint", utc_day("session_end")
    )


def start_poll_sessions(
    responses: DataFrame,
    sessions: VersionedTable,
    checkpoint: str,
    max_gap: timedelta = 20 * MINUTE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Group each feed's successful polls into sessions with no gap longer than ``max_gap``.

    Redelivered polls are deduplicated against a table stored under the checkpoint, with no lateness limit.
    """
    processed_polls = AppendTable(
        sessions.spark, f"{checkpoint}/polls", _POLL_SCHEMA, hour_label("fetched_at")
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with staged(processed_polls.unseen(batch_df, batch)) as new_polls:
            _extend_sessions(sessions, new_polls, max_gap, batch)
            processed_polls.append(new_polls, batch)

    polls = filter_successful_polls(responses).select(*processed_polls.schema.names)
    return start_foreach_batch(polls, process_batch, checkpoint, every)


class FeedInactivityMonitor:
    """Alerts on registered feeds that deliver no data for more than ``missed_polls`` poll intervals.

    Both bounds of the monitoring window count as deliveries, so a feed with no data is inactive for
    the entire window. Alerts are keyed by feed and start time, and are updated in place.

    A delivery can only split a gap, so the state holds just the gaps over the threshold and each feed's open
    gap, partitioned by end date. A batch skips gap partitions dated before its earliest delivery.
    """

    def __init__(
        self,
        feeds: DataFrame,
        alerts_path: str,
        checkpoint: str,
        watch_from: datetime,
        watch_until: datetime,
        missed_polls: int = 5,
    ) -> None:
        spark = feeds.sparkSession
        max_gap_micros = (
            F.col("poll_seconds").cast("bigint") * missed_polls * to_micros(SECOND)
        )
        end_day = utc_day("silent_until")
        self.alerts = VersionedTable(spark, alerts_path, _ALERT_SCHEMA, end_day)
        self._pauses = VersionedTable(
            spark, f"{checkpoint}/pauses", _GAP_SCHEMA, end_day
        )
        self._feeds = feeds.select(
            "source", F.greatest(max_gap_micros, F.lit(0)).alias("patience")
        )
        self._checkpoint = checkpoint
        self._from = watch_from.astimezone(UTC)
        self._until = watch_until.astimezone(UTC)

    def start(
        self, bronze: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Monitor the Bronze stream. Each batch updates alerts up to the latest delivery across all feeds."""
        self._admit_new_feeds()
        can_broadcast = is_broadcastable(self._feeds)

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            if can_broadcast:
                deliveries = batch_df.join(F.broadcast(self._feeds), "source")
            else:
                deliveries = salted_lookup_join(
                    batch_df, self._feeds, "source", spread_by="ingested_at"
                )
            sessions = build_partial_sessions(
                deliveries, ["source", "patience"], "ingested_at", F.col("patience")
            )
            with staged(sessions) as staged_sessions:
                bounds = staged_sessions.agg(
                    F.min(F.unix_micros("session_start")),
                    F.max(F.unix_micros("session_end")),
                )
                if None in (bounds_micros := tuple(bounds.first())):
                    return
                min_ts, max_ts = (
                    _EPOCH + timedelta(microseconds=micros) for micros in bounds_micros
                )
                self._split_pauses(staged_sessions, min_ts, batch)
            self._raise_alerts(min_ts, max_ts)

        in_window = F.col("ingested_at").between(self._from, self._until)
        monitored_rows = (
            require_non_null(bronze, "source")
            .filter(in_window)
            .select("source", "ingested_at")
        )
        return start_foreach_batch(
            monitored_rows, process_batch, self._checkpoint, every
        )

    def close(self) -> None:
        """Close the monitoring window, extending alerts to its end."""
        self._admit_new_feeds()
        self._raise_alerts(self._until, self._until)

    def _admit_new_feeds(self) -> None:
        """Initialize each untracked feed with an open gap from the start of the monitoring window."""
        base_version = self._pauses.current()
        partitions = _partitions_since(base_version, _MAX_TIMESTAMP)
        open_gaps = self._pauses.read(partitions, base_version)
        new_feeds = self._feeds.join(
            open_gaps,
            self._feeds["source"].eqNullSafe(open_gaps["source"]),
            "left_anti",
        )
        initial_gaps = new_feeds.withColumns(
            {"silent_from": F.lit(self._from), "silent_until": F.lit(_MAX_TIMESTAMP)}
        )
        if not initial_gaps.isEmpty():
            self._pauses.publish(
                base_version, open_gaps.unionByName(initial_gaps), replacing=partitions
            )

    def _split_pauses(
        self, sessions: DataFrame, min_ts: datetime, batch: Batch
    ) -> None:
        """Subtract each feed's activity sessions from its stored gaps."""
        base_version = self._pauses.current()
        if base_version.includes(batch):
            return
        partitions = _partitions_since(base_version, min_ts)
        boundary = F.explode(F.array("silent_from", "silent_until"))
        gap_boundaries = self._pauses.read(partitions, base_version).withColumn(
            "session_start", boundary
        )
        intervals = gap_boundaries.withColumn(
            "session_end", F.col("session_start")
        ).unionByName(sessions, True)
        preceding_window = (
            Window.partitionBy("source")
            .orderBy("session_start")
            .rowsBetween(*PRECEDING_ROWS)
        )
        candidate_gaps = intervals.select(
            "source",
            "patience",
            F.max("session_end").over(preceding_window).alias("silent_from"),
            F.max("silent_until").over(preceding_window).alias("pause_end"),
            F.col("session_start").alias("silent_until"),
        )
        exceeds_threshold = micros_between("silent_from", "silent_until") > F.col(
            "patience"
        )
        remaining_gaps = candidate_gaps.filter("silent_until <= pause_end").filter(
            exceeds_threshold
        )
        self._pauses.publish(
            base_version, remaining_gaps, replacing=partitions, batch=batch
        )

    def _raise_alerts(self, min_ts: datetime, max_ts: datetime) -> None:
        """Recompute ongoing alerts and any that deliveries at or after ``min_ts`` could affect."""
        alerts_version = self.alerts.current()
        gaps_version = self._pauses.current()
        previous_as_of = datetime.fromisoformat(
            alerts_version.notes.get("now", self._from.isoformat())
        )
        since = min(min_ts, previous_as_of)
        as_of = max(max_ts, previous_as_of)
        alerts = (
            self._pauses.read(_partitions_since(gaps_version, since), gaps_version)
            .withColumn("silent_until", F.least("silent_until", F.lit(as_of)))
            .filter(micros_between("silent_from", "silent_until") > F.col("patience"))
            .withColumn("ongoing", F.col("silent_until") == as_of)
        )
        self.alerts.publish(
            alerts_version,
            alerts,
            _partitions_since(alerts_version, since),
            notes={"now": as_of.isoformat()},
        )


def _partitions_since(version: Version, since: datetime) -> list[str]:
    return [day for day in version.partitions if day >= since.date().isoformat()]


def _extend_sessions(
    sessions: VersionedTable, polls: DataFrame, max_gap: timedelta, batch: Batch
) -> None:
    """Merge polls into the session table, skipping partitions whose sessions ended too early to be affected."""
    base_version = sessions.current()
    if base_version.includes(batch):
        return
    max_gap_micros = F.lit(to_micros(max_gap))
    with staged(
        build_partial_sessions(polls, ["source"], "fetched_at", max_gap_micros)
    ) as partial_sessions:
        cutoff = F.timestamp_micros(
            F.min(F.unix_micros("session_start") - max_gap_micros)
        )
        (first_day,) = partial_sessions.agg(day_label(cutoff)).first()
        partitions = [day for day in base_version.partitions if day >= first_day]
        existing_sessions = sessions.read(partitions, base_version).withColumnRenamed(
            "polls", "members"
        )
        merged = merge_sessions(
            existing_sessions.unionByName(partial_sessions), ["source"], max_gap_micros
        )
        sessions.publish(
            base_version,
            merged.withColumnRenamed("members", "polls"),
            replacing=partitions,
            batch=batch,
        )
