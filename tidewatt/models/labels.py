"""Learn the intensity thresholds that separate the feeds' index labels."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.functions.measures import finite_or_null, magnitude_bin
from tidewatt.functions.times import parse_instant
from tidewatt.operators.columns import require_non_null
from tidewatt.schemas import ACTUAL, FORECAST, INDEX_LABELS

# This resolution puts consecutive integers in separate bins up to about 370 gCO2/kWh.
_BINS_PER_DOUBLING = 256


def infer_labels(silver: DataFrame, train_before: datetime) -> DataFrame:
    """Predict a standard label, ``predicted_index``, for each non-training row that has a measure.

    Training uses rows that have a standard label and start before ``train_before``. Labels are based on
    the actual, falling back to the forecast when it is missing.
    """
    df = require_non_null(
        silver.withColumn(
            "value", F.coalesce(finite_or_null(ACTUAL), finite_or_null(FORECAST))
        ),
        "value",
    )
    is_training = F.col("index").isin(*INDEX_LABELS) & (
        parse_instant("from_ts") < train_before
    )
    label_index = sum(
        (F.col("value") > threshold).cast("int")
        for threshold in fit_thresholds(df.filter(is_training))
    )
    return df.filter(~is_training.eqNullSafe(True)).select(
        "event_id",
        "index",
        F.lit(list(INDEX_LABELS))[label_index].alias("predicted_index"),
    )


def fit_thresholds(training_df: DataFrame) -> list[float]:
    """Find the ``value`` threshold between each pair of adjacent labels that misclassifies the fewest rows.

    Only a bounded-size histogram is collected. With no training rows, all values are classified as moderate.
    """
    histogram = sorted(
        training_df.groupBy(
            magnitude_bin(F.col("value"), _BINS_PER_DOUBLING).alias("bin")
        )
        .agg(
            F.min("value"),
            F.max("value"),
            *(F.count_if(F.col("index") == label) for label in INDEX_LABELS)
        )
        .drop("bin")
        .collect()
    )
    if not histogram:
        return [-np.inf, -np.inf, np.inf, np.inf]

    bins = np.array(histogram)
    bin_min = bins[:, 0]
    bin_max = bins[:, 1]
    counts = bins[:, 2:]
    split_points = np.concatenate(
        [[-np.inf], bin_max[:-1] / 2 + bin_min[1:] / 2, [np.inf]]
    )
    thresholds = []
    for upper_label in range(1, len(INDEX_LABELS)):
        gain = counts[:, :upper_label].sum(axis=1) - counts[:, upper_label:].sum(axis=1)
        thresholds.append(
            float(split_points[np.argmax(np.concatenate([[0], np.cumsum(gain)]))])
        )
    return thresholds
