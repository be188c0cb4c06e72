"""Partitioned tables used as streaming sinks."""

import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatt.sources.filesystem import Location, is_hidden
from tidewatt.sources.parquet import read_parquet, write_partitioned

PARTITION_COLUMN = "part"


class Batch(NamedTuple):
    """Identifies a micro-batch, or one step of a micro-batch. The identifier is stable across retries."""

    stream_id: str
    number: int
    step: int = 0

    @classmethod
    def of(cls, batch_df: DataFrame, batch_id: int) -> "Batch":
        """Build the identifier from the arguments of a ``foreachBatch`` callback."""
        # The query ID is stored in the checkpoint, so it survives restarts and changes with a new checkpoint.
        return cls(
            batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            ),
            batch_id,
        )

    def reaches(self, other: "Batch") -> bool:
        """Return whether this is ``other`` or a later batch of the same stream."""
        return self.stream_id == other.stream_id and self >= other

    @property
    def folder(self) -> str:
        return f"batch={self.stream_id}_{self.number}_{self.step}"


def has_sink_log(table: Location) -> bool:
    """Return whether the table has a file sink metadata log. If so, readers see only the logged files."""
    return (table / "_spark_metadata").exists()


def batch_marker_path(table: Location, batch: Batch) -> Location:
    """Return the hidden directory that marks a batch as fully staged by ``append_files_idempotently``."""
    return table / f"_batches/{batch.folder}"


def append_files_idempotently(
    table: Location, batch: Batch, write_fn: Callable[[str], object]
) -> None:
    """Append the files written by ``write_fn`` to a plain directory exactly once, even across retries.

    ``write_fn`` receives the path of a hidden staging directory, which is renamed to the batch marker once
    the write completes. Only then are the files moved into the table, so a retry either starts over or
    moves the remaining files.
    """
    if has_sink_log(table):
        raise FileExistsError(
            f"{table.path} belongs to a file sink, whose log would hide other files"
        )
    marker_dir = batch_marker_path(table, batch)
    if not marker_dir.exists():
        staging_dir = table / f"_batches/draft-{uuid.uuid4().hex}"
        try:
            write_fn(staging_dir.path)
            staging_dir.move_to(marker_dir)
        finally:
            staging_dir.remove()
    _move_data_files(marker_dir, table)


def _move_data_files(source: Location, target: Location) -> None:
    if source.is_file():
        source.move_to(target)
        return
    target.make_folder()
    for name in source.names():
        if not is_hidden(name):
            _move_data_files(source / name, target / name)


class PartitionedTable:
    """A table partitioned by the ``partition_by`` expression (e.g. a date). Defaults to one partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Column | None = None,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._root = Location(spark, path)
        self._label = (
            F.lit("all") if partition_by is None else partition_by.cast("string")
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``. Only these values are collected to the driver."""
        return sorted(
            partition for (partition,) in df.select(self._label).distinct().collect()
        )

    def _write(
        self,
        df: DataFrame,
        subdir: str,
        file_format: str = "parquet",
        unchanged_df: DataFrame | None = None,
    ) -> list[str]:
        """Write ``df``, rebalanced by partition, together with ``unchanged_df``, which is not shuffled."""
        columns = *self.schema.names, self._label.alias(PARTITION_COLUMN)
        output_df = df.select(*columns).hint("rebalance", PARTITION_COLUMN)
        if unchanged_df is not None:
            output_df = unchanged_df.select(*columns).union(output_df)
        path = f"{self._root.path}/{subdir}"
        return write_partitioned(
            output_df, path, PARTITION_COLUMN, file_format=file_format, rebalance=False
        )


class AppendTable(PartitionedTable):
    """An append-only table stored as plain Parquet: ``<table>/part=<value>/batch=<batch>/*.parquet``.

    A batch's directories are moved into place once fully written. A retry skips those that already
    exist, which gives exactly-once appends without a transaction log.
    """

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append a batch idempotently. A retry must supply the same rows."""
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        try:
            for partition in self._write(df, staging_dir):
                partition_dir = self._root / f"{PARTITION_COLUMN}={partition}"
                if not (target := partition_dir / batch.folder).exists():
                    partition_dir.make_folder()
                    (
                        self._root / f"{staging_dir}/{PARTITION_COLUMN}={partition}"
                    ).move_to(target)
        finally:
            (self._root / staging_dir).remove()

    def read(
        self, partitions: Iterable[str] | None = None, without: Batch | None = None
    ) -> DataFrame:
        """Read some or all partitions, excluding rows from earlier attempts of the ``without`` batch."""
        names = (
            [""]
            if partitions is None
            else [f"{PARTITION_COLUMN}={partition}" for partition in set(partitions)]
        )
        paths = [
            directory.path
            for name in names
            if (directory := self._root / name).exists()
        ]
        if not paths:
            return read_parquet(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if without is None:
            return df
        return df.filter(~F.col("_metadata.file_path").contains(f"/{without.folder}/"))

    def unseen(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Return the distinct rows of ``df`` that no other batch has appended, using null-safe equality.

        Duplicates share a partition, so only the batch's partitions are read. The semi join runs first
        so that a small batch can filter the stored rows without shuffling them.
        """
        existing_df = self.read(
            self.partitions_of(df) if self._root.exists() else [], without=batch
        )
        row_struct = F.struct(*self.schema.names).alias("row")
        incoming_df = df.select(*self.schema.names).distinct().select(row_struct)
        duplicates_df = existing_df.select(row_struct).join(
            incoming_df, "row", "left_semi"
        )
        return incoming_df.join(duplicates_df, "row", "left_anti").select("row.*")
