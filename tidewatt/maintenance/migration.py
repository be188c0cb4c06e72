"""Migrate Bronze and Silver to another file format and verify that no rows were lost or changed."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewatt.functions.measures import finite_or_null
from tidewatt.functions.times import day_label, parse_instant
from tidewatt.operators.latest import get_latest_revisions
from tidewatt.schemas import ACTUAL, BRONZE_SCHEMA
from tidewatt.sources.bronze import POSITION_FIELDS, BronzeTable
from tidewatt.sources.formats import FILE_FORMATS, detect_format
from tidewatt.sources.silver import SilverTable, read_silver
from tidewatt.workspace import materialize


class MigrationError(RuntimeError):
    """Raised when a migration precondition fails or the target does not match the source."""


def migrate(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    new_bronze_path: str,
    new_silver_path: str,
    new_format: str,
    old_format: str | None = None,
) -> DataFrame:
    """Copy both tables, verify each against its source, then merge the new Bronze into the new Silver.

    The source tables are not modified and must have no concurrent writers. Their format is detected unless
    ``old_format`` is given. Reruns are idempotent: the completed Bronze copy is reused and verified again.
    A rerun fails before modifying Silver if rows have since been appended to either Bronze table.

    Returns the ``build_manifest`` output for stages ``bronze``, ``silver_copied`` and ``silver_merged``.
    """
    old_bronze = (
        BronzeTable(bronze_path, old_format)
        if old_format
        else BronzeTable.at(spark, bronze_path)
    )
    if new_format not in (
        allowed_formats := sorted(FILE_FORMATS.keys() - {old_bronze.table_format})
    ):
        raise MigrationError(
            f"The new format must be one of {', '.join(allowed_formats)}"
        )
    for path in (new_bronze_path, new_silver_path):
        if (existing_format := _detect_format(spark, path)) not in (None, new_format):
            raise MigrationError(f"{path} already holds a {existing_format} table")

    source_bronze = old_bronze.read(spark)
    bronze_table = BronzeTable(new_bronze_path, new_format)
    source_silver = read_silver(
        spark,
        silver_path,
        old_format or _detect_format(spark, silver_path) or "parquet",
    )

    observed_df, observation = _observe_checksums(
        source_bronze.select(*BRONZE_SCHEMA.names, *POSITION_FIELDS)
    )
    was_created = bronze_table.create(observed_df)
    checksums = _get_observed_checksums(observation) if was_created else None
    target_bronze = bronze_table.read(spark)
    bronze_manifest = _build_verified_manifest(
        "bronze", source_bronze, checksums, target_bronze, new_bronze_path
    )

    silver_table = SilverTable(spark, new_silver_path, file_format=new_format)
    observed_df, observation = _observe_checksums(source_silver)
    silver_table.overwrite(observed_df)
    target_silver = silver_table.read()
    silver_manifest = _build_verified_manifest(
        "silver_copied",
        source_silver,
        _get_observed_checksums(observation),
        target_silver,
        new_silver_path,
    )

    silver_table.merge(get_latest_revisions(target_bronze))
    return bronze_manifest.unionByName(silver_manifest).unionByName(
        build_manifest(silver_merged=silver_table.read())
    )


def _build_verified_manifest(
    stage: str,
    source: DataFrame,
    source_checksums: dict | None,
    target: DataFrame,
    target_name: str,
) -> DataFrame:
    """Build the target's manifest and verify its rows against the source in the same scan."""
    observed_df, observation = _observe_checksums(target)
    manifest = materialize(build_manifest(**{stage: observed_df}))
    require_same_rows(
        source,
        target,
        target_name,
        source_checksums,
        _get_observed_checksums(observation),
    )
    return manifest


def _observe_checksums(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the same rows and an ``Observation`` of their count and digest sums, set by the first action."""
    observation = Observation()
    chunks = {f"word_{n}": chunk for n, chunk in enumerate(_split_digest())}
    with_chunks = (
        df.withColumn("digest", _row_digest(df.dtypes))
        .withColumns(chunks)
        .drop("digest")
    )
    # Sum as decimal because billions of rows would overflow a bigint.
    checksums = (F.sum(F.col(name).cast("decimal(28)")).alias(name) for name in chunks)
    return (
        with_chunks.observe(observation, F.count("*"), *checksums).select(df.columns),
        observation,
    )


def _get_observed_checksums(observation: Observation) -> dict | None:
    """Return a completed job's metrics, or None if Spark pruned the observation, as it may on empty input."""
    return observation.get if observation._jo.getRow().length() else None


def require_same_rows(
    source: DataFrame,
    target: DataFrame,
    target_name: str,
    source_checksums: dict | None = None,
    target_checksums: dict | None = None,
) -> None:
    """Raise ``MigrationError`` unless both DataFrames contain the same rows, including duplicates.

    Each full row is hashed with SHA-256, and each task sums the digests into 4,096 buckets. The probability
    that different rows give a bucket the same count and sums is at most 2^-128. Only rows in mismatched
    buckets are shuffled, to count the missing and extra rows.

    Neither table is read if the precomputed full-table checksums match, which has the same collision bound.
    A mismatch between those checksums is inconclusive, because a retried task can be counted twice.
    """
    if source_checksums is not None and source_checksums == target_checksums:
        return
    # Compare doubles as strings: groupBy treats -0.0 and 0.0 as equal, but their string forms differ.
    values = [
        F.col(column).cast("string" if dtype == "double" else dtype)
        for column, dtype in target.dtypes
    ]
    digest = _row_digest(target.dtypes).alias("digest")
    source_rows, target_rows = (
        df.select(F.struct(*values).alias("row"), digest, F.lit(sign).alias("surplus"))
        for df, sign in ((source, -1), (target, 1))
    )
    combined = source_rows.union(target_rows)
    count_diff = F.col("surplus")
    bucket = F.substring("digest", 1, 3)
    sums = F.array(
        F.sum(count_diff), *(F.sum(count_diff * chunk) for chunk in _split_digest())
    ).alias("sums")
    mismatches = (
        combined.groupBy(bucket)
        .agg(sums)
        .filter(F.exists("sums", lambda total: total != 0))
        .collect()
    )
    if not mismatches:
        return
    candidate_rows = combined.filter(
        bucket.isin([bucket_id for bucket_id, _ in mismatches])
    )
    row_diffs = candidate_rows.groupBy("row").agg(F.sum(count_diff).alias("surplus"))
    missing, extra = row_diffs.agg(
        *(F.sum(F.greatest(diff, F.lit(0))) for diff in (-count_diff, count_diff))
    ).first()
    raise MigrationError(
        f"{target_name} lacks {missing} of its input's rows and holds {extra} others"
    )


def _split_digest() -> list[Column]:
    """Extract 128 bits of the ``digest`` column as four 32-bit chunks."""
    return [
        F.conv(F.substring("digest", start, 8), 16, 10).cast("bigint")
        for start in (9, 17, 25, 33)
    ]


def _row_digest(dtypes: list[tuple[str, str]]) -> Column:
    """Return the SHA-256 of an unambiguous row encoding: length-prefixed values, with a dash for null."""
    values = ((F.col(column).cast(dtype), dtype) for column, dtype in dtypes)
    tz_independent = (
        F.unix_micros(value) if dtype == "timestamp" else value
        for value, dtype in values
    )
    texts = (value.cast("string") for value in tz_independent)
    fields = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)), 256)


def build_manifest(**stages: DataFrame) -> DataFrame:
    """Return the row count, distinct key count and sum of finite actuals per stage and UTC start day."""
    day = day_label(parse_instant("from_ts")).alias("day_label")
    stage_dfs = (
        df.select(
            F.lit(stage).alias("stage"),
            day,
            "event_id",
            finite_or_null(ACTUAL).alias(ACTUAL),
        )
        for stage, df in stages.items()
    )
    return (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy("stage", "day_label")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("key_count"),
            F.sum(ACTUAL).alias("actual_sum"),
        )
    )


def _detect_format(spark: SparkSession, path: str) -> str | None:
    current_version = SilverTable(spark, path).current()
    return (
        current_version.file_format
        if current_version.number
        else detect_format(spark, path)
    )
