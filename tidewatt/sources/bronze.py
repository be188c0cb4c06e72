"""Storage for the append-only Bronze table, which holds every observation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidewatt.functions.times import utc_day
from tidewatt.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA
from tidewatt.sources.filesystem import Location
from tidewatt.sources.formats import (
    FILE_FORMATS,
    detect_format,
    read_files,
    stream_files,
)
from tidewatt.sources.parquet import write_partitioned
from tidewatt.sources.partitioned import (
    Batch,
    append_files_idempotently,
    batch_marker_path,
    has_sink_log,
)
from tidewatt.sources.splits import read_with_small_splits

# Ingestion records each row's topic partition and offset.
POSITION_FIELDS = ("partition_id", "msg_offset")

_STORAGE_SCHEMA = StructType(
    [*BRONZE_SCHEMA, *(MESSAGE_SCHEMA[name] for name in POSITION_FIELDS)]
)

# The stream schema must declare the partition column, since a stream can start before any partition exists.
_PARTITION_COLUMN = "ingestion_day"
_STREAM_SCHEMA = StructType([*_STORAGE_SCHEMA]).add(_PARTITION_COLUMN, "date")

_INITIAL_BATCH = Batch("created", 0)


@dataclass(frozen=True)
class BronzeTable:
    """The Bronze table, partitioned by ingestion day, with one streaming writer and any number of readers.

    Spark's file sink logs the files of each committed batch, so readers never see partial or duplicate
    batches. A table bootstrapped with ``create`` has no sink log, and adding one would hide its existing
    rows, so its batches are appended through ``foreachBatch`` instead. Formats such as ``delta`` require
    their connector.
    """

    path: str
    table_format: str = "parquet"

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "BronzeTable":
        """Open an existing table, detecting its format."""
        return cls(path, detect_format(spark, path) or "parquet")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed batches, including each row's topic partition and offset."""
        if self.table_format in FILE_FORMATS:
            return read_with_small_splits(
                spark,
                lambda session: read_files(
                    session, _STORAGE_SCHEMA, self.table_format, self.path
                ),
            )
        return spark.read.format(self.table_format).load(self.path)

    def read_stream(
        self, spark: SparkSession, max_batch_bytes: int | None = None
    ) -> DataFrame:
        """Stream the existing rows, then new rows as they are appended."""
        if self.table_format in FILE_FORMATS:
            source_args = _STREAM_SCHEMA, self.table_format, self.path, max_batch_bytes
            stream_df = read_with_small_splits(
                spark, lambda session: stream_files(session, *source_args)
            )
            return stream_df.select(*BRONZE_SCHEMA.names)
        options = (
            {} if max_batch_bytes is None else {"maxBytesPerTrigger": max_batch_bytes}
        )
        return (
            spark.readStream.format(self.table_format)
            .options(**options)
            .load(self.path)
        )

    def create(self, history_df: DataFrame) -> bool:
        """Idempotently bootstrap the table with the unmodified rows of another Bronze table.

        There is no shuffle: each task writes one file per day in its input. Returns True if this call
        wrote the rows, or False if an earlier run did.
        """
        root = Location(history_df.sparkSession, self.path)
        is_new = not batch_marker_path(root, _INITIAL_BATCH).exists()
        if is_new and root.any_data_file():
            raise FileExistsError(f"{self.path} already holds another table")
        self._add(
            history_df.select(*_STORAGE_SCHEMA.names), _INITIAL_BATCH, rebalance=False
        )
        return is_new

    def stream_writer(self, events_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends all rows, including duplicates, with their batch timestamp."""
        spark = events_df.sparkSession
        ingested_df = events_df.withColumn("ingested_at", F.current_timestamp())
        if (existing_format := detect_format(spark, self.path)) not in (
            None,
            self.table_format,
        ):
            raise FileExistsError(
                f"{self.path} holds a {existing_format} table, not a {self.table_format} one"
            )
        if self.table_format in FILE_FORMATS:
            # CSV resolves columns by position, so write every column in a fixed order.
            ingested_df = _to_storage_schema(ingested_df)
        if existing_format in FILE_FORMATS and not has_sink_log(
            Location(spark, self.path)
        ):
            return ingested_df.writeStream.foreachBatch(
                lambda df, batch_id: self._add(df, Batch.of(df, batch_id))
            )
        writer = (
            _with_partition_column(ingested_df)
            .writeStream.format(self.table_format)
            .partitionBy(_PARTITION_COLUMN)
        )
        return writer.options(path=self.path, **FILE_FORMATS.get(self.table_format, {}))

    def _add(self, df: DataFrame, batch: Batch, rebalance: bool = True) -> None:
        def write_batch(path: str) -> None:
            output_df = _with_partition_column(df)
            write_partitioned(
                output_df,
                path,
                _PARTITION_COLUMN,
                file_format=self.table_format,
                rebalance=rebalance,
            )

        append_files_idempotently(
            Location(df.sparkSession, self.path), batch, write_batch
        )


def _to_storage_schema(df: DataFrame) -> DataFrame:
    missing_columns = set(_STORAGE_SCHEMA.names) - set(df.columns)
    null_columns = {
        name: F.lit(None).cast(_STORAGE_SCHEMA[name].dataType)
        for name in missing_columns
    }
    return df.withColumns(null_columns).select(*_STORAGE_SCHEMA.names)


def _with_partition_column(df: DataFrame) -> DataFrame:
    return df.withColumn(_PARTITION_COLUMN, utc_day("ingested_at"))
