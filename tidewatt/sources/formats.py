"""Spark's built-in file formats, with options for lossless round trips."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tidewatt.sources.filesystem import Location

# By default, text formats truncate timestamps to milliseconds, and CSV trims whitespace and reads
# empty strings as null.
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _TIMESTAMP_OPTIONS | _LOSSLESS_CSV_OPTIONS,
}


def detect_format(spark: SparkSession, path: str) -> str | None:
    """Detect a table's format from its Delta log or a data file's extension. Return None if it has neither."""
    root = Location(spark, path)
    if (root / "_delta_log").exists():
        return "delta"
    if (file_name := root.any_data_file()) is None:
        return None
    return next(
        (suffix for suffix in reversed(file_name.split(".")) if suffix in FILE_FORMATS),
        "parquet",
    )


def read_files(
    spark: SparkSession, schema: StructType, file_format: str, *paths: str
) -> DataFrame:
    """Read the ``schema`` columns from files or directories. The result is empty if no paths are given."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    df = spark.read.load(list(paths), file_format, schema, **FILE_FORMATS[file_format])
    return df.select(*schema.names)


def stream_files(
    spark: SparkSession,
    schema: StructType,
    file_format: str,
    path: str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a single file, or a directory's files from oldest to newest.

    ``max_batch_bytes`` splits a large backlog into multiple micro-batches.
    """
    if Location(spark, path).is_file():
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.options(**FILE_FORMATS[file_format])
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.load(path, file_format, schema).select(*schema.names)


def file_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a writer whose output is compatible with ``read_files``.

    Parquet uses Zstandard unless the session sets a codec, since Snappy cannot compress hexadecimal keys.
    """
    writer = df.write.format(file_format).options(**FILE_FORMATS[file_format])
    if file_format != "parquet":
        return writer
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return writer.option("compression", codec)
