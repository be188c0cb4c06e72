"""Estimate the probability that a newly fetched actual value will be revised."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.analytics.revisions import filter_measured_rows
from tidewatt.functions.measures import magnitude_bin
from tidewatt.functions.times import MINUTE, to_micros, micros_between, parse_instant
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.skew import salted_join
from tidewatt.schemas import ACTUAL
from tidewatt.workspace import materialize

# Age bins grow by 19% each, which gives about 260 classes over the full date range.
_AGE_BINS_PER_DOUBLING = 4
_UNKNOWN_AGE = -1_000

# Weight, in keys, of the prior that smooths each class toward the overall revision rate.
_PRIOR_KEYS = 2.0


def revision_risk(bronze: DataFrame, train_before: datetime) -> DataFrame:
    """Return the predicted ``risk`` and ``revised`` label for observations from ``train_before`` on.

    The risk is the revision rate among training observations of the same class. A class combines
    the time since the interval ended and whether the value differs from the first one fetched. Both
    features are known at fetch time. All keys have equal training weight, regardless of fetch count.
    """
    observations = _label_observations(bronze, train_before)
    train_df = observations.filter(F.col("fetch_ts") < train_before)
    weight = 1 / F.col("training_observations")
    class_stats = train_df.groupBy("class").agg(
        F.sum(weight).alias("keys"),
        F.sum(
            F.when(F.col(ACTUAL) != F.col("last_in_training"), weight).otherwise(0)
        ).alias("revised"),
    )
    return observations.filter(F.col("fetch_ts") >= train_before).select(
        "event_id",
        "fetch_ts",
        ACTUAL,
        (F.col(ACTUAL) != F.col("last")).alias("revised"),
        _lookup_risk(sorted(class_stats.collect())).alias("risk"),
    )


def _label_observations(bronze: DataFrame, train_before: datetime) -> DataFrame:
    observations = materialize(
        filter_measured_rows(require_non_null(bronze, "event_id"))
        .groupBy("event_id", "fetch_ts")
        .agg(F.max(ACTUAL).alias(ACTUAL), F.max(parse_instant("to_ts")).alias("end_ts"))
    )
    training_ts = F.when(F.col("fetch_ts") < train_before, F.col("fetch_ts"))
    key_stats = observations.groupBy("event_id").agg(
        F.count("*").alias("observations"),
        F.count(training_ts).alias("training_observations"),
        F.min_by(ACTUAL, "fetch_ts").alias("first"),
        F.max_by(ACTUAL, "fetch_ts").alias("last"),
        F.max_by(ACTUAL, training_ts).alias("last_in_training"),
    )
    age_minutes = micros_between("end_ts", "fetch_ts") / to_micros(MINUTE)
    age_bin = F.coalesce(
        magnitude_bin(age_minutes, _AGE_BINS_PER_DOUBLING), F.lit(_UNKNOWN_AGE)
    )
    is_corrected = (F.col(ACTUAL) != F.col("first")).cast("int")
    joined = salted_join(
        observations, key_stats, ["event_id"], size="observations", spread_by="fetch_ts"
    )
    return joined.withColumn("class", age_bin * 2 + is_corrected)


def _lookup_risk(class_stats: list[tuple[int, float, float]]) -> Column:
    """Look up the smoothed revision rate for a row's class, using the overall rate for unseen classes."""
    overall_rate = (sum(revised for _, _, revised in class_stats) + 0.5) / (
        sum(total for _, total, _ in class_stats) + 1
    )
    when_clauses = [
        f"WHEN {class_id} THEN {(revised + _PRIOR_KEYS * overall_rate) / (total + _PRIOR_KEYS):.6f}D"
        for class_id, total, revised in class_stats
    ]
    return (
        F.expr(f"CASE class {' '.join(when_clauses)} ELSE {overall_rate:.6f}D END")
        if when_clauses
        else F.lit(overall_rate)
    )
