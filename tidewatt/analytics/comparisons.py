"""Compare feeds with the national series and with other feeds in the same area."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatt.analytics.points import measured_points, slot_day
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.sequences import BLOCK_SLOTS, slot_block
from tidewatt.operators.skew import lookup_join, salted_join
from tidewatt.schemas import ACTUAL, NATIONAL_SCOPE

FEEDS_PER_TILE = 64

_PAIR_MOMENTS_SCHEMA = """
    area string, source_a string, source_b string, points bigint, mean_a double, mean_b double,
    squares_a double, squares_b double, products double, gaps double"""


def compare_to_national(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return the mean difference from the national actual and count of points below it, per zone and UTC day."""
    feed_scopes = feeds.select(
        "source", (F.col("scope") == NATIONAL_SCOPE).alias("is_national")
    )
    points = lookup_join(
        measured_points(silver), feed_scopes, "source", spread_by="slot"
    )
    national = (
        points.where("is_national").groupBy("slot").agg(F.avg(ACTUAL).alias("national"))
    )
    return (
        points.where("NOT is_national")
        .join(national, "slot")
        .groupBy("source", slot_day())
        .agg(
            F.count("*").alias("points"),
            F.avg(F.col(ACTUAL) - F.col("national")).alias("mean_gap"),
            F.count_if(F.col(ACTUAL) < F.col("national")).alias("cleaner_points"),
        )
    )


def area_correlation(
    silver: DataFrame,
    feeds: DataFrame,
    min_points: int = 48,
    feeds_per_tile: int = FEEDS_PER_TILE,
) -> DataFrame:
    """Compute the pairwise correlation and mean absolute difference of the feeds in each area.

    Only pairs that share at least ``min_points`` slots are returned. To avoid a self-join of the
    points, feeds are hashed into tiles and time is split into blocks. Each task compares two tiles
    over one block as small matrices, and the per-block moments are then pooled. No task has to
    hold an entire area or feed.
    """
    moments = (
        _build_tile_pairs(silver, feeds, feeds_per_tile)
        .groupBy("area", "block", "low_tile", "high_tile")
        .applyInPandas(_compute_pair_moments, _PAIR_MOMENTS_SCHEMA)
    )
    pair_keys = ["area", "source_a", "source_b"]
    points = F.col("points")

    # Shift the means by the minimum block mean so that a constant series has exactly zero variance.
    pair_window = Window.partitionBy(*pair_keys)
    shifted = moments.withColumns(
        {
            side: F.col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
            for side in "ab"
        }
    )

    def pool_moment(moment_col: str, x: str, y: str) -> Column:
        product_of_sums = F.sum(points * F.col(x)) * F.sum(points * F.col(y))
        between_blocks = F.sum(points * F.col(x) * F.col(y)) - product_of_sums / F.sum(
            points
        )
        return F.sum(moment_col) + between_blocks

    denominator = F.sqrt(pool_moment("squares_a", "a", "a")) * F.sqrt(
        pool_moment("squares_b", "b", "b")
    )
    return (
        shifted.groupBy(*pair_keys)
        .agg(
            F.sum(points).alias("points"),
            F.try_divide(pool_moment("products", "a", "b"), denominator).alias(
                "correlation"
            ),
            (F.sum("gaps") / F.sum(points)).alias("mean_abs_gap"),
        )
        .where(points >= min_points)
    )


def _build_tile_pairs(
    silver: DataFrame, feeds: DataFrame, feeds_per_tile: int
) -> DataFrame:
    """Return one row per feed, block and tile pair that includes the feed's tile."""
    feed_areas = require_non_null(feeds, "area").select("source", "area")
    area_sizes = feed_areas.groupBy("area").agg(F.count("*").alias("feeds"))
    num_tiles = F.ceil(F.col("feeds") / feeds_per_tile)
    feed_tiles = salted_join(
        feed_areas, area_sizes, ["area"], size="feeds", spread_by="source"
    ).select(
        "source",
        "area",
        num_tiles.alias("tiles"),
        F.pmod(F.xxhash64("source"), num_tiles).alias("tile"),
    )
    point = F.struct(
        F.pmod("slot", BLOCK_SLOTS).alias("places"), F.col(ACTUAL).alias("actuals")
    )
    return (
        measured_points(silver)
        .groupBy("source", slot_block(F.col("slot")).alias("block"))
        .agg(F.collect_list(point).alias("series"))
        .join(feed_tiles, "source")
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "area",
            "block",
            F.least("tile", "other_tile").alias("low_tile"),
            F.greatest("tile", "other_tile").alias("high_tile"),
            "tile",
            "source",
            "series.places",
            "series.actuals",
        )
    )


def _compute_pair_moments(key: tuple, series: pd.DataFrame) -> pd.DataFrame:
    """Compute centred moments over each feed pair's shared slots, for one tile pair and block."""
    area, _, low_tile, high_tile = key
    series = series.sort_values("source")
    sources = series["source"].to_numpy()
    tiles = series["tile"].to_numpy()
    values = np.full((len(series), BLOCK_SLOTS), np.nan)
    for row, offsets, actuals in zip(values, series["places"], series["actuals"]):
        row[offsets] = actuals
    values = values[:, ~np.isnan(values).all(axis=0)]

    valid_mask = ~np.isnan(values)
    overlap_counts = valid_mask.astype(np.float32) @ valid_mask.T
    # Compare all feeds when a tile is paired with itself; otherwise compare only cross-tile pairs.
    pair_mask = (tiles[:, None] != tiles) | (low_tile == high_tile)
    idx_a, idx_b = np.nonzero(np.triu(pair_mask & (overlap_counts > 0), k=1))
    shared_mask = valid_mask[idx_a] & valid_mask[idx_b]
    mean_a, centred_a = _centre(values[idx_a], shared_mask)
    mean_b, centred_b = _centre(values[idx_b], shared_mask)
    return pd.DataFrame(
        {
            "area": area,
            "source_a": sources[idx_a],
            "source_b": sources[idx_b],
            "points": shared_mask.sum(axis=1),
            "mean_a": mean_a,
            "mean_b": mean_b,
            "squares_a": np.einsum("ij,ij->i", centred_a, centred_a),
            "squares_b": np.einsum("ij,ij->i", centred_b, centred_b),
            "products": np.einsum("ij,ij->i", centred_a, centred_b),
            "gaps": np.abs(values[idx_a] - values[idx_b]).sum(
                axis=1, where=shared_mask
            ),
        }
    )


def _centre(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's mean and deviations over the cells selected by ``mask``, exact for constant rows."""
    row_min = values.min(axis=1, where=mask, initial=np.inf, keepdims=True)
    shifted_sum = (values - row_min).sum(axis=1, where=mask, keepdims=True)
    mean = row_min + shifted_sum / mask.sum(axis=1, keepdims=True)
    return mean[:, 0], np.where(mask, values - mean, 0.0)
