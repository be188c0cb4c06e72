"""Streaming join of advance forecasts to their subsequent actuals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatt.analytics.accuracy import filter_advance_forecasts
from tidewatt.analytics.revisions import filter_measured_rows
from tidewatt.functions.times import DAY, add_duration, utc_day
from tidewatt.operators.as_of import as_of_join
from tidewatt.operators.columns import require_non_null
from tidewatt.schemas import ACTUAL, FORECAST
from tidewatt.serving.views import add_forecast_delta
from tidewatt.sources.partitioned import AppendTable, Batch
from tidewatt.sources.published import Version, VersionedTable
from tidewatt.streaming.runner import start_foreach_batch
from tidewatt.workspace import staged

_PREDICTION_COLUMNS = ["event_id", "forecast_ts", FORECAST]

_OUTCOME_SCHEMA = """
    event_id string, forecast_ts timestamp, forecast_gco2_kwh double, actual_ts timestamp,
    actual_gco2_kwh double, forecast_actual_delta double"""

_ACTUAL_SCHEMA = "event_id string, actual_ts timestamp, actual_gco2_kwh double"


def outcome_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the outcome table, with one row per prediction, partitioned by its UTC fetch date."""
    return VersionedTable(spark, path, _OUTCOME_SCHEMA, utc_day("forecast_ts"))


def start_outcome_join(
    bronze_df: DataFrame,
    target_table: VersionedTable,
    checkpoint: str,
    horizon: timedelta = DAY,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Join each prediction to the latest actual fetched within ``horizon`` after it, if any.

    A stream-stream join would need a watermark and would produce every prediction-actual pair for
    a hot key. Instead, actuals are stored in a table with the checkpoint, and each batch recomputes
    only its own predictions and the existing ones that its actuals may affect.
    """
    actuals_table = AppendTable(
        target_table.spark,
        f"{checkpoint}/actuals",
        _ACTUAL_SCHEMA,
        utc_day("actual_ts"),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        base_version = target_table.current()
        with staged(_extract_actuals(batch_df)) as new_actuals_df:
            actuals_table.append(new_actuals_df, batch)
            pending_df = (
                filter_advance_forecasts(batch_df)
                .withColumnRenamed("fetch_ts", "forecast_ts")
                .select(*_PREDICTION_COLUMNS)
            )
            if base_version.partitions:
                lookback_df = target_table.read(
                    _days_within(new_actuals_df, "actual_ts", -horizon), base_version
                )
                pending_df = pending_df.union(
                    lookback_df.join(new_actuals_df, "event_id", "left_semi").select(
                        *_PREDICTION_COLUMNS
                    )
                )
            with staged(pending_df.distinct()) as predictions_df:
                upsert_outcomes(predictions_df, base_version)

    def upsert_outcomes(predictions_df: DataFrame, base_version: Version) -> None:
        candidates_df = actuals_table.read(
            _days_within(predictions_df, "forecast_ts", horizon)
        )
        outcomes_df = join_outcomes(
            predictions_df,
            candidates_df.join(predictions_df, "event_id", "left_semi"),
            horizon,
        )
        affected_days = target_table.stored_partitions_of(predictions_df, base_version)
        unchanged_df = target_table.read(affected_days, base_version).join(
            predictions_df, _PREDICTION_COLUMNS, "left_anti"
        )
        target_table.publish(
            base_version, unchanged_df.unionByName(outcomes_df), replacing=affected_days
        )

    return start_foreach_batch(bronze_df, process_batch, checkpoint, trigger_interval)


def join_outcomes(
    predictions_df: DataFrame, actuals_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Join each prediction to the latest actual for its key within ``horizon`` after ``forecast_ts``."""
    joined_df = as_of_join(
        predictions_df,
        actuals_df,
        ["event_id"],
        add_duration("forecast_ts", horizon),
        "actual_ts",
    )
    is_after_forecast = F.col("actual_ts") > F.col("forecast_ts")
    return add_forecast_delta(
        joined_df.withColumns(
            {
                name: F.when(is_after_forecast, F.col(name))
                for name in ("actual_ts", ACTUAL)
            }
        )
    )


def _extract_actuals(df: DataFrame) -> DataFrame:
    return (
        filter_measured_rows(require_non_null(df, "event_id"))
        .groupBy("event_id", F.col("fetch_ts").alias("actual_ts"))
        .agg(F.max(ACTUAL).alias(ACTUAL))
    )


def _days_within(df: DataFrame, timestamp_col: str, offset: timedelta) -> list[str]:
    """Return the UTC dates from each row's timestamp to that timestamp plus ``offset``, inclusive."""
    date_ranges_df = df.select(
        utc_day(timestamp_col).alias("own"),
        utc_day(add_duration(timestamp_col, offset)).alias("far"),
    )
    days_df = date_ranges_df.distinct().select(
        F.explode(F.sequence("own", "far")).alias("day")
    )
    return [day for (day,) in days_df.select(F.col("day").cast("string")).collect()]
