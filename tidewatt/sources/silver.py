"""Silver table storage: the latest revision of each interval, partitioned by day and key hash."""

from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack, nullcontext
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewatt.functions.times import UNKNOWN_DAY, day_label, parse_instant
from tidewatt.operators.merge import MergePolicy, get_accepted_changes, apply_revisions
from tidewatt.operators.sieve import KeySieve
from tidewatt.schemas import SILVER_SCHEMA, SILVER_FIELDS
from tidewatt.sources.formats import FILE_FORMATS, read_files
from tidewatt.sources.key_directory import KeyIndex
from tidewatt.sources.partitioned import Batch
from tidewatt.sources.published import VersionedTable, Version
from tidewatt.workspace import staged, estimate_size_bytes

# Number of hash buckets per day for a new table. Allow one per 128 MB of daily data.
BUCKETS_SETTING = "spark.tidewatt.silver.buckets"
_DEFAULT_BUCKETS = "1"

# Number of key index buckets for a new table; 0 disables the index. It helps when a batch has far fewer
# new keys than there are buckets, as live batches do. Allow one bucket per million expected keys.
KEY_INDEX_BUCKETS_SETTING = "spark.tidewatt.silver.directoryBuckets"

# Up to this size, shuffling the rewritten partitions is faster than prefiltering them by key.
_SMALL_REWRITE_BYTES = 8 * 2**20

# A larger batch can exceed 16 million keys, giving the prefilter a false positive rate of 1/6 or more.
_SELECTIVE_BATCH_BYTES = 512 * 2**20


class _MergeComparison(NamedTuple):
    """Result of comparing a batch with Silver, retained so that later steps avoid a rescan.

    ``candidates`` holds the existing rows the batch may replace, or None if they were not worth staging.
    """

    changes: DataFrame
    moves: list[tuple[str | None, str]]
    candidates: DataFrame | None


class SilverTable(VersionedTable):
    """File-based Silver table, partitioned by day and key bucket, e.g. ``2025-03-30_3``.

    A merge reads the target partitions of the incoming rows and rewrites only those that change.
    An event with an incorrect key can move a row to another day, so a key missing from its target
    partition is looked up in the ``KeyIndex`` or, without one, in the same bucket of the other days.
    ``trust_keys`` skips that lookup by assuming that every key is the hash of its interval bounds.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        trust_keys: bool = False,
        file_format: str | None = None,
    ) -> None:
        super().__init__(spark, path, SILVER_SCHEMA, file_format=file_format)
        self._trust_keys = trust_keys
        self._layout = _resolve_bucket_counts(spark, self.current())
        self._label = self._label_by("from_ts")
        num_index_buckets = self._layout["directory_buckets"]
        self._directory = (
            KeyIndex(spark, path, num_index_buckets, self._label)
            if num_index_buckets
            else None
        )

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read the current rows for the days in ``partition_days_since``, pruning earlier partitions."""
        version = self.current()
        return self.read_days(partition_days_since(version, start_time), version)

    def read_days(self, days: set[str], version: Version) -> DataFrame:
        return self.read(
            (
                partition
                for partition in version.partitions
                if _partition_day(partition) in days
            ),
            version,
        )

    def publish(
        self,
        base_version: Version,
        df: DataFrame,
        replacing: Iterable[str] = (),
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
        unchanged_df: DataFrame | None = None,
    ) -> None:
        with staged(df) if self._directory else nullcontext(df) as output_df:
            if self._directory:
                self._directory_of(base_version).add(output_df)
            super().publish(
                base_version,
                output_df,
                replacing,
                batch,
                {**(notes or {}), **self._layout},
                unchanged_df,
            )

    def merge(
        self,
        revisions_df: DataFrame,
        policy: MergePolicy = MergePolicy.LAST_BATCH,
        batch: Batch | None = None,
        *,
        is_staged: bool = False,
        on_changes: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Upsert one row per key, skipping the write if nothing changes.

        If the table does not exist, it is created from the batch. Otherwise the batch is read several
        times, so it is staged first unless ``is_staged`` is set. ``on_changes`` receives the output of
        ``get_accepted_changes`` before the commit, so it sees the same changes again on a retry.
        """
        base_version = self.current()
        if base_version.includes(batch):
            return
        if not base_version.partitions and on_changes is None:
            self.publish(base_version, revisions_df, batch=batch)
            return

        with ExitStack() as stack:
            batch_df = (
                revisions_df if is_staged else stack.enter_context(staged(revisions_df))
            )
            target_partitions = self.stored_partitions_of(batch_df, base_version)
            changes_df, moves, candidates_df = self._compare(
                base_version, target_partitions, batch_df, policy, stack
            )
            insert_partitions = {new for old, new in moves if old is None}
            if previous_partitions := self._former_partitions(
                batch_df, insert_partitions, target_partitions, base_version
            ):
                changes_df, moves, candidates_df = self._compare(
                    base_version,
                    target_partitions + previous_partitions,
                    batch_df,
                    policy,
                    stack,
                )
            changed_partitions = {
                partition for move in moves for partition in move if partition
            }
            if not changed_partitions:
                return
            if self._directory and any(old != new for old, new in moves):
                new_or_moved_df = self._with_old_label(changes_df).filter(
                    ~self._label.eqNullSafe(F.col("old_label"))
                )
                self._directory_of(base_version).add(new_or_moved_df)
            if on_changes is not None:
                on_changes(changes_df)
            self._rewrite(
                base_version,
                changed_partitions,
                changes_df,
                candidates_df,
                policy,
                batch,
            )

    def _compare(
        self,
        base_version: Version,
        partitions: list[str],
        batch_df: DataFrame,
        policy: MergePolicy,
        stack: ExitStack,
    ) -> _MergeComparison:
        """Stage the batch's changes to ``partitions``, collecting partition moves in the same job.

        Silver is prefiltered by key to avoid shuffling unrelated rows, even if the batch is too large
        to broadcast.
        """
        candidates_df = KeySieve(batch_df, "event_id").candidates(
            self.read(partitions, base_version)
        )
        should_stage = _should_stage_candidates(
            estimate_size_bytes(batch_df), self.size_of(partitions, base_version)
        )
        if should_stage:
            candidates_df = stack.enter_context(staged(candidates_df))
        accepted_df = get_accepted_changes(candidates_df, batch_df, policy)
        observation = Observation()
        observed_df = self._moves(accepted_df).observe(
            observation, F.collect_set("move").alias("moves")
        )
        changes_df = stack.enter_context(
            staged(observed_df.select(accepted_df.columns))
        )
        return _MergeComparison(
            changes_df,
            observation.get["moves"],
            candidates_df if should_stage else None,
        )

    def _rewrite(
        self,
        base_version: Version,
        changed_partitions: set[str],
        changes_df: DataFrame,
        candidates_df: DataFrame | None,
        policy: MergePolicy,
        batch: Batch | None,
    ) -> None:
        """Rewrite ``changed_partitions``. Large rewrites shuffle only the rows that may be replaced."""
        inserts_df = changes_df.filter(F.isnull("stored")).select(*SILVER_FIELDS)
        updates_df = changes_df.filter(F.isnotnull("stored"))
        existing_df = self.read(changed_partitions, base_version)
        unchanged_df = None
        if self.size_of(changed_partitions, base_version) > _SMALL_REWRITE_BYTES:
            key_filter = KeySieve(updates_df, "event_id")
            # The candidates can be reused: any row passing the updates' filter also passed the whole batch's.
            replaceable_df = (
                existing_df
                if candidates_df is None
                else candidates_df.filter(self._label.isin(changed_partitions))
            )
            existing_df, unchanged_df = key_filter.candidates(
                replaceable_df
            ), key_filter.others(existing_df)
        # A duplicate key in an imported table produces two changes but should yield only one new row.
        updated_df = apply_revisions(
            existing_df, updates_df.dropDuplicates(["event_id"]), policy
        )
        super().publish(
            base_version,
            updated_df.unionByName(inserts_df),
            changed_partitions,
            batch,
            self._layout,
            unchanged_df,
        )

    def _directory_of(self, base_version: Version) -> KeyIndex:
        """Return the key index, rebuilding it if the table is new or was copied without it."""
        if base_version.number == 0 or not self._directory.exists():
            self._directory.rebuild(self.read(version=base_version))
        return self._directory

    def _label_by(self, start_col: str) -> Column:
        bucket = F.pmod(F.xxhash64("event_id"), F.lit(self._layout["buckets"]))
        return F.concat_ws("_", day_label(parse_instant(start_col)), bucket)

    def _with_old_label(self, changes_df: DataFrame) -> DataFrame:
        old_partition = F.when(F.isnotnull("stored"), self._label_by("old_start"))
        return changes_df.withColumn("old_start", F.col("stored.from_ts")).withColumn(
            "old_label", old_partition
        )

    def _moves(self, changes_df: DataFrame) -> DataFrame:
        """Add a ``move`` struct with each row's old and new partition. The old one is null for inserts."""
        move = F.struct("old_label", self._label.alias("new_label"))
        return self._with_old_label(changes_df).withColumn("move", move)

    def _former_partitions(
        self,
        batch_df: DataFrame,
        insert_partitions: set[str],
        target_partitions: list[str],
        base_version: Version,
    ) -> list[str]:
        """Find partitions outside ``target_partitions`` that may contain any of the batch's keys."""
        buckets = (
            set()
            if self._trust_keys
            else set(map(_partition_bucket, insert_partitions))
        )
        other_partitions = [
            partition
            for partition in base_version.writes.keys() - target_partitions
            if _partition_bucket(partition) in buckets
        ]
        if not other_partitions:
            return []
        if self._directory is None:
            # Hashes are much cheaper to shuffle than keys, and a collision only costs one extra partition read.
            hashes_df = batch_df.select(F.xxhash64("event_id").alias("key_hash")).hint(
                "merge"
            )
            candidates_df = KeySieve(batch_df, "event_id").candidates(
                self.read(other_partitions, base_version)
            )
            join_condition = F.xxhash64("event_id") == F.col("key_hash")
            return self.partitions_of(
                candidates_df.join(hashes_df, join_condition, "left_semi")
            )
        matched_df = self.read(target_partitions, base_version).join(
            batch_df, "event_id", "left_semi"
        )
        indexed_partitions = self._directory_of(base_version).homes_of(
            batch_df.join(matched_df, "event_id", "left_anti")
        )
        return sorted(indexed_partitions.intersection(other_partitions))


def _should_stage_candidates(batch_bytes: int, partition_bytes: int) -> bool:
    """Return whether to stage the prefiltered existing rows instead of rescanning their partitions.

    They can be as numerous as the batch's rows. Staging costs one write and two reads to save at least one scan.
    """
    is_selective = batch_bytes <= min(partition_bytes / 3, _SELECTIVE_BATCH_BYTES)
    return is_selective and partition_bytes > _SMALL_REWRITE_BYTES


def _resolve_bucket_counts(spark: SparkSession, version: Version) -> dict[str, int]:
    """Return the bucket counts from the table metadata, or from the session config for a new table."""
    if "buckets" in version.notes:
        return {
            name: version.notes.get(name, 0)
            for name in ("buckets", "directory_buckets")
        }
    return {
        "buckets": int(spark.conf.get(BUCKETS_SETTING, _DEFAULT_BUCKETS)),
        "directory_buckets": int(spark.conf.get(KEY_INDEX_BUCKETS_SETTING, "0")),
    }


def partition_days(partitions: Iterable[str]) -> set[str]:
    """Return the distinct days of the given Silver partitions."""
    return set(map(_partition_day, partitions))


def partition_days_since(version: Version, start_time: datetime) -> set[str]:
    """Return the days in a Silver version that may contain intervals starting at or after ``start_time``."""
    first_day = start_time.astimezone(UTC).date().isoformat()
    return {
        day
        for day in partition_days(version.partitions)
        if day >= first_day and day != UNKNOWN_DAY
    }


def _partition_day(label: str) -> str:
    return label.rpartition("_")[0]


def _partition_bucket(label: str) -> str:
    return label.rpartition("_")[2]


def read_silver(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read the ``SilverTable`` at ``path``, falling back to a ``table_format`` table with Silver's columns."""
    if (table := SilverTable(spark, path)).exists():
        return table.read()
    if table_format in FILE_FORMATS:
        return read_files(spark, SILVER_SCHEMA, table_format, path)
    return spark.read.load(path, table_format).select(*SILVER_FIELDS)


class CatalogSilver:
    """Silver as a catalog table whose format supports ``MERGE INTO``, such as Delta or Iceberg.

    The format's connector must be on the classpath.
    """

    def __init__(
        self, spark: SparkSession, name: str, table_format: str = "delta"
    ) -> None:
        self.spark = spark
        self._name = name
        self._format = table_format

    def read(self) -> DataFrame:
        return self.spark.table(self._name).select(*SILVER_FIELDS)

    def merge(
        self,
        revisions_df: DataFrame,
        policy: MergePolicy = MergePolicy.LAST_BATCH,
        batch: Batch | None = None,
        *,
        is_staged: bool = False,
    ) -> None:
        """Upsert one row per key, like ``SilverTable.merge``.

        The merge is idempotent and the table format plans its own scans, so ``batch`` and
        ``is_staged`` are ignored.
        """
        batch_df = revisions_df.select(*SILVER_FIELDS)
        if not self.spark.catalog.tableExists(self._name):
            batch_df.write.format(self._format).saveAsTable(self._name)
            return
        merge_sql = f"""
            MERGE INTO {self._name} AS stored USING {{rows}} AS new ON stored.event_id = new.event_id
            WHEN MATCHED AND {policy.condition} THEN UPDATE SET *
            WHEN NOT MATCHED THEN INSERT *"""
        batch_df.sparkSession.sql(merge_sql, rows=batch_df)
