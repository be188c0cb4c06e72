"""Refresh the materialized data served to the dashboard front end."""

import logging
from datetime import UTC, datetime
from functools import partial, reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatt.functions.times import DAY
from tidewatt.serving import panels
from tidewatt.serving.views import sort_by_interval, trailing_range, parse_readings
from tidewatt.sources.silver import SilverTable, partition_days, partition_days_since
from tidewatt.sources.published import Version, VersionedTable

logger = logging.getLogger(__name__)

_PANEL_SCHEMAS = {
    "days": """
        day string, total_rows bigint, rows_24h bigint, coverage_start timestamp,
        coverage_end timestamp, latest_fetch timestamp,
        latest struct<start_ts: timestamp, event_id: string, forecast_gco2_kwh: double,
                      actual_gco2_kwh: double, index: string, forecast_actual_delta: double,
                      source: string>""",
    "trend": """
        event_id string, source string, start_ts timestamp, forecast_gco2_kwh double,
        actual_gco2_kwh double""",
    "distribution": "index string, row_count bigint",
}


class Dashboard:
    """The latest dashboard snapshot. All panels share one table, so they are replaced atomically.

    The KPIs cover all of Silver, which is too large to scan every few seconds. They are therefore
    pre-aggregated per daily Silver partition and combined on read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema_ddl = ", ".join(["panel string", *_PANEL_SCHEMAS.values()])
        self._table = VersionedTable(
            spark, path, schema_ddl, partition_by=F.col("panel")
        )

    def refresh(self, silver: SilverTable, as_of: datetime | None = None) -> None:
        """Refresh incrementally from the current Silver version, reading only recent or changed partitions."""
        as_of = as_of or datetime.now(UTC)
        silver_version = silver.current()
        dashboard_version = self._table.current()
        changed_days = partition_days(
            silver_version.changed_since(
                dashboard_version.notes.get("silver_writes", {})
            )
        )
        refresh_days = changed_days | partition_days_since(silver_version, as_of - DAY)
        unchanged_days_df = self._panel("days", dashboard_version).filter(
            F.col("day").isin(partition_days(silver_version.partitions) - refresh_days)
        )
        silver_df = silver.read_days(refresh_days, silver_version)
        self._publish(
            silver_df,
            as_of,
            silver_version,
            unchanged_days_df.withColumn("rows_24h", F.lit(0)),
        )

    def show(self, silver_df: DataFrame, as_of: datetime | None = None) -> None:
        """Run a full refresh from any DataFrame of Silver rows. ``as_of`` defaults to now."""
        self._publish(silver_df, as_of or datetime.now(UTC), Version())

    def try_refresh(self, silver: SilverTable, as_of: datetime | None = None) -> bool:
        """Refresh and return whether it succeeded. On failure, log the error and keep the previous snapshot."""
        try:
            self.refresh(silver, as_of)
        except (PySparkException, Py4JJavaError, OSError, ValueError):
            logger.exception("The dashboard could not be refreshed")
            return False
        return True

    def read(self) -> dict[str, DataFrame]:
        """Return ``summary``, ``status``, ``trend`` (sorted by time) and ``distribution`` (sorted by count)."""
        dashboard_version = self._table.current()
        overview_df = panels.combine_overviews(self._panel("days", dashboard_version))
        return {
            "summary": panels.summary(overview_df),
            "status": panels.format_status_line(overview_df),
            "trend": sort_by_interval(self._panel("trend", dashboard_version)),
            "distribution": self._panel("distribution", dashboard_version).orderBy(
                *panels.index_distribution_order()
            ),
        }

    def summary(self) -> DataFrame:
        """Return the same ``summary`` row as ``read``, without the other panels."""
        return panels.summary(
            panels.combine_overviews(self._panel("days", self._table.current()))
        )

    def provenance(self) -> dict[str, Any]:
        """Return the ``as_of`` and ``silver_version`` of the latest refresh."""
        metadata = self._table.current().notes
        return {name: metadata.get(name) for name in ("as_of", "silver_version")}

    def _panel(self, name: str, dashboard_version: Version) -> DataFrame:
        return self._table.read([name], dashboard_version).select(
            StructType.fromDDL(_PANEL_SCHEMAS[name]).names
        )

    def _publish(
        self,
        silver_df: DataFrame,
        as_of: datetime,
        silver_version: Version,
        unchanged_days_df: DataFrame | None = None,
    ) -> None:
        daily_df = panels.daily_overviews(parse_readings(silver_df), as_of)
        recent_df = trailing_range(silver_df, as_of)
        panel_dfs = {
            "days": (
                daily_df
                if unchanged_days_df is None
                else daily_df.unionByName(unchanged_days_df)
            ),
            "trend": panels.trend_points(recent_df),
            "distribution": panels.count_by_index(recent_df),
        }
        all_panels_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (
                panel_df.withColumn("panel", F.lit(name))
                for name, panel_df in panel_dfs.items()
            ),
        )
        metadata = {
            "as_of": as_of.isoformat(),
            "silver_version": silver_version.number,
            "silver_writes": silver_version.writes,
        }
        self._table.overwrite(all_panels_df, metadata)
