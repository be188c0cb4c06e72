"""A secondary index that maps each key to the Silver partitions that may contain it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.sources.published import VersionedTable
from tidewatt.workspace import staged

_ENTRY_SCHEMA = "key_hash bigint, home string"


def key_index_path(table: str) -> str:
    """Return the path of a table's key index, which is hidden from readers of the table's files."""
    return f"{table.rstrip('/')}/.keys"


class KeyIndex:
    """An index from each key hash to every partition (``home``) that has held the key, bucketed by hash.

    Lookups and inserts touch only the buckets of the given keys. An entry is added before its row is
    published and is retained if the row moves to another partition. A failed batch, a moved row or a hash
    collision therefore costs one extra partition scan, but never causes a stored key to be missed.
    """

    def __init__(
        self, spark: SparkSession, table: str, buckets: int, home: Column
    ) -> None:
        self._table = VersionedTable(
            spark,
            key_index_path(table),
            _ENTRY_SCHEMA,
            F.pmod("key_hash", F.lit(buckets)),
        )
        self._entry = F.xxhash64("event_id").alias("key_hash"), home.alias("home")

    def exists(self) -> bool:
        return self._table.exists()

    def rebuild(self, df: DataFrame) -> None:
        """Overwrite the index with the keys in ``df``."""
        self._table.overwrite(df.select(*self._entry))

    def add(self, df: DataFrame) -> None:
        """Idempotently record the target partition of each key in ``df`` before its row is written."""
        base_version = self._table.current()
        with staged(df.select(*self._entry)) as entries_df:
            buckets = self._table.stored_partitions_of(entries_df, base_version)
            self._table.publish(
                base_version,
                self._table.read(buckets, base_version).union(entries_df).distinct(),
                buckets,
            )

    def homes_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that may contain a key in ``df``. Only partition values are collected."""
        with staged(df.select(*self._entry)) as lookup_keys_df:
            entries_df = self._table.read(self._table.partitions_of(lookup_keys_df))
            partitions_df = (
                entries_df.join(lookup_keys_df, "key_hash", "left_semi")
                .select("home")
                .distinct()
            )
            return {partition for (partition,) in partitions_df.collect()}
