"""Versioned tables with atomic partition overwrites and snapshot isolation for readers.

Overwriting a directory in place exposes partial data to readers and loses rows if the job fails.
Instead, every write goes to a new directory and is committed by replacing a small pointer file that
maps each partition to its directory. Only one writer per table is supported.

    <table>/data/<write id>/part=2025-03-30/*.parquet
    <table>/current.json
"""

import json
import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewatt.functions.times import HOUR
from tidewatt.sources.filesystem import Location
from tidewatt.sources.formats import read_files
from tidewatt.sources.partitioned import PARTITION_COLUMN, Batch, PartitionedTable

_POINTER_FILE = "current.json"

# Copy unchanged rows with at most one task per this many bytes to avoid accumulating small files.
_COPY_BYTES_PER_TASK = 4 * 2**20


@dataclass(frozen=True)
class Version:
    """A table snapshot, as recorded in the pointer file.

    ``writes`` maps each partition to its write ID, ``batch`` is the last committed batch, and ``notes``
    holds job metadata. Version 0 means the table has never been written.
    """

    number: int = 0
    writes: dict[str, str] = field(default_factory=dict)
    batch: list | None = None
    notes: dict[str, Any] = field(default_factory=dict)
    file_format: str = "parquet"

    @property
    def partitions(self) -> list[str]:
        return sorted(self.writes)

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the directories of some or all partitions, relative to the table root."""
        selected = (
            self.writes.keys()
            if partitions is None
            else self.writes.keys() & set(partitions)
        )
        return [
            f"data/{self.writes[partition]}/{PARTITION_COLUMN}={partition}"
            for partition in sorted(selected)
        ]

    def changed_since(self, previous_writes: Mapping[str, str]) -> list[str]:
        """Return the partitions that were added, replaced or removed relative to ``previous_writes``."""
        return sorted(
            {
                partition
                for partition, _ in self.writes.items() ^ previous_writes.items()
            }
        )

    def includes(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed, which identifies a retry."""
        return (
            batch is not None
            and self.batch is not None
            and Batch(*self.batch).reaches(batch)
        )


class VersionedTable(PartitionedTable):
    """A partitioned table that commits each write as a new version.

    Directories that this instance wrote and later replaced are deleted after ``retention``, which gives
    readers time to finish. ``unused_paths`` lists any that a run leaves behind.

    An existing table keeps its file format. ``file_format`` only applies while the table has no data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Column | None = None,
        retention: timedelta = HOUR,
        file_format: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self._retention = retention.total_seconds()
        self._first_format = file_format
        self._own_last_used: dict[str, float] = {}

    def current(self) -> Version:
        return _read_current_version(self._root)

    def exists(self) -> bool:
        return self.current().number > 0

    def read(
        self, partitions: Iterable[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read some or all partitions of one version. Later writes do not affect the result."""
        version = version or self.current()
        paths = (f"{self._root.path}/{name}" for name in version.folders(partitions))
        return read_files(self.spark, self.schema, version.file_format, *paths)

    def size_of(self, partitions: Iterable[str], version: Version) -> int:
        """Return the total size in bytes of the given partitions."""
        return sum((self._root / name).size() for name in version.folders(partitions))

    def stored_partitions_of(self, df: DataFrame, version: Version) -> list[str]:
        """Return the partitions of ``df`` that exist in ``version``. Skips the Spark job for an empty table."""
        return (
            sorted(version.writes.keys() & self.partitions_of(df))
            if version.writes
            else []
        )

    def overwrite(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Replace the whole table."""
        base_version = self.current()
        self.publish(base_version, df, replacing=base_version.partitions, notes=notes)

    def publish(
        self,
        base_version: Version,
        df: DataFrame,
        replacing: Iterable[str] = (),
        batch: Batch | None = None,
        notes: Mapping[str, Any] | None = None,
        unchanged_df: DataFrame | None = None,
    ) -> None:
        """Commit a new version on top of ``base_version``, overwriting the ``replacing`` partitions with ``df``.

        ``unchanged_df`` holds the rows to retain from those partitions. Their files are already laid out
        by partition, so they are copied without a shuffle.
        """
        if base_version.number == 0 and any(
            name != "data" and name[0] != "." for name in self._root.names()
        ):
            raise FileExistsError(
                f"{self._root.path} holds other files, which a table there would hide"
            )
        write_id = uuid.uuid4().hex
        file_format = (
            base_version.file_format
            if base_version.writes
            else self._first_format or base_version.file_format
        )
        replaced_partitions = set(replacing)
        if unchanged_df is not None:
            unchanged_df = unchanged_df.coalesce(
                1
                + self.size_of(replaced_partitions, base_version)
                // _COPY_BYTES_PER_TASK
            )
        written_partitions = self._write(
            df, f"data/{write_id}", file_format, unchanged_df
        )
        retained_writes = {
            partition: base_version.writes[partition]
            for partition in base_version.writes.keys() - replaced_partitions
        }
        if retained_writes.keys() & written_partitions:
            raise ValueError(
                f"Rows fall into partitions that are not replaced: {retained_writes.keys() & written_partitions}"
            )
        writes = retained_writes | dict.fromkeys(written_partitions, write_id)
        merged_notes = base_version.notes | dict(notes or {})
        version = Version(
            base_version.number + 1,
            writes,
            batch or base_version.batch,
            merged_notes,
            file_format,
        )
        (self._root / _POINTER_FILE).replace_text(
            json.dumps(asdict(version), sort_keys=True)
        )

        now = time.monotonic()
        active_dirs = self._own_last_used.keys() & _with_parents(
            [*base_version.folders(), *version.folders()]
        )
        self._own_last_used |= dict.fromkeys(
            [*active_dirs, f"data/{write_id}", *version.folders(written_partitions)],
            now,
        )
        for name in [
            name
            for name, last_used in self._own_last_used.items()
            if now - last_used > self._retention
        ]:
            (self._root / name).remove()
            del self._own_last_used[name]


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the current version's partition directories, which any reader of the file format can open."""
    root = Location(spark, path)
    return [f"{root.path}/{name}" for name in _read_current_version(root).folders()]


def unused_paths(spark: SparkSession, path: str) -> list[str]:
    """List directories that the current version does not reference, for archiving while no job is writing."""
    root = Location(spark, path)
    referenced_dirs = _with_parents(_read_current_version(root).folders())
    write_dirs = {f"data/{name}" for name in (root / "data").names()}
    partition_dirs = {
        f"{write_dir}/{name}"
        for write_dir in write_dirs & referenced_dirs
        for name in (root / write_dir).names()
        if "=" in name
    }
    return [
        f"{root.path}/{name}"
        for name in sorted((write_dirs | partition_dirs) - referenced_dirs)
    ]


def _with_parents(directories: list[str]) -> set[str]:
    return {*directories, *(directory.rpartition("/")[0] for directory in directories)}


def _read_current_version(root: Location) -> Version:
    pointer_file = root / _POINTER_FILE
    return (
        Version(**json.loads(pointer_file.read_text()))
        if pointer_file.exists()
        else Version()
    )
