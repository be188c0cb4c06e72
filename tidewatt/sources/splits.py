"""File scans with a capped input split size, regardless of table size.

Selecting the latest row per key sorts every row a task reads. Bronze is highly repetitive, so its rows
expand to about ten times their on-disk size: over 1 GB for one of Spark's default 128 MB splits.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MAX_SPLIT_BYTES = 32 * 2**20

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read a table or stream with ``read_fn``, using input splits of at most ``MAX_SPLIT_BYTES``.

    Spark has no per-table split size; it uses the config of the session that opened the files. To leave
    ``spark``'s config unchanged, a separate session opens them and shares them as a global temp view.
    """
    if _parse_byte_size(spark.conf.get(_SPLIT_SETTING)) <= MAX_SPLIT_BYTES:
        return read_fn(spark)
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark.") or scan_session.conf.isModifiable(key):
            scan_session.conf.set(key, value)
    scan_session.conf.set(_SPLIT_SETTING, MAX_SPLIT_BYTES)

    view_name = f"scan_{uuid.uuid4().hex}"
    read_fn(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
