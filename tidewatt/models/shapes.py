"""Cluster each feed's days by the shape of their intensity curve."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.analytics.points import half_hour_points, slot_day
from tidewatt.functions.times import SLOTS_PER_DAY
from tidewatt.models import ConvergenceError
from tidewatt.schemas import ACTUAL, FORECAST, MEASURES
from tidewatt.workspace import materialize

_SHAPES_PER_TASK = 50_000
_SEED = 48


def compute_day_shapes(silver: DataFrame) -> DataFrame:
    """Return the 48 values of each feed's complete UTC days, normalized by the daily mean.

    Uses the actual value, falling back to the forecast. Days without a positive mean are dropped.
    """
    value = F.coalesce(ACTUAL, FORECAST)
    shape = F.transform("curve", lambda point: point["value"] / F.col("mean"))
    return (
        half_hour_points(silver, *MEASURES)
        .groupBy("source", slot_day())
        .agg(
            F.count(value).alias("values"),
            F.avg(value).alias("mean"),
            F.sort_array(F.collect_list(F.struct("slot", value.alias("value")))).alias(
                "curve"
            ),
        )
        .filter((F.col("values") == SLOTS_PER_DAY) & (F.col("mean") > 0))
        .select("source", "utc_day", shape.alias("shape"))
    )


def cluster_day_shapes(
    silver: DataFrame, num_clusters: int = 4, max_passes: int = 10_000
) -> DataFrame:
    """Return each day's k-means ``cluster_no`` and squared ``distance`` to the cluster centroid.

    Raises ``ConvergenceError`` if k-means does not converge before reaching ``max_passes`` iterations.
    """
    day_shapes = materialize(compute_day_shapes(silver))
    num_days = day_shapes.count()
    if num_days == 0:
        return day_shapes.select(
            "source",
            "utc_day",
            F.lit(0).alias("cluster_no"),
            F.lit(0.0).alias("distance"),
        )

    model = _fit_kmeans(day_shapes, num_days, num_clusters, max_passes)
    if model.summary.numIter >= max_passes:
        raise ConvergenceError(
            f"The day shapes have not settled into clusters in {max_passes} passes"
        )
    predictions = model.transform(
        day_shapes.withColumn("features", array_to_vector("shape"))
    )
    centroids = predictions.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean_shape")
    )
    squared_diffs = F.zip_with(
        "shape", "mean_shape", lambda x, mean: (x - mean) * (x - mean)
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    # The centroids are safe to broadcast: there is only one row per cluster.
    return predictions.join(F.broadcast(centroids), "cluster_no").select(
        "source", "utc_day", "cluster_no", squared_distance.alias("distance")
    )


def _fit_kmeans(
    day_shapes: DataFrame, num_days: int, num_clusters: int, max_passes: int
) -> KMeansModel:
    """Fit k-means with both k-means|| and random initialization and return the better model.

    Unlike random initialization, k-means|| can waste a cluster on a single outlier day. Both sample
    per partition, so the shapes are partitioned and sorted deterministically.
    """
    train_df = materialize(
        day_shapes.groupBy("shape")
        .agg(F.count("*").alias("days"))
        .repartition(math.ceil(num_days / _SHAPES_PER_TASK), F.xxhash64("shape"))
        .sortWithinPartitions("shape")
        .select(array_to_vector("shape").alias("features"), "days")
    )
    # The block solver fails if there are fewer distinct shapes than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=_SEED, maxIter=max_passes, tol=1e-5, solver="row"
    )
    kmeans.setWeightCol("days").setPredictionCol("cluster_no")
    return min(
        (
            kmeans.fit(train_df, {kmeans.initMode: mode})
            for mode in ("k-means||", "random")
        ),
        key=_model_sort_key,
    )


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank by empty cluster count, then by training cost, rounded to ignore summation-order noise."""
    return model.summary.clusterSizes.count(0), float(
        f"{model.summary.trainingCost:.9g}"
    )
