"""Transition statistics for intensity labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatt.analytics.points import half_hour_points
from tidewatt.operators.columns import require_non_null
from tidewatt.operators.sequences import apply_bounded_window, lag_by_slots
from tidewatt.operators.skew import salted_join
from tidewatt.workspace import materialize


def index_transitions(silver: DataFrame) -> DataFrame:
    """Return label transition counts and probabilities between consecutive half-hour slots."""
    transitions = apply_bounded_window(
        require_non_null(half_hour_points(silver, "index"), "index"),
        lambda points, window: points.withColumn(
            "from_index", lag_by_slots("index", 1, window)
        ),
        before=1,
    )
    pair_counts = materialize(
        require_non_null(transitions, "from_index")
        .groupBy("from_index", F.col("index").alias("to_index"))
        .agg(F.count("*").alias("pairs"))
    )
    totals = pair_counts.groupBy("from_index").agg(
        F.sum("pairs").alias("total"), F.count("*").alias("successors")
    )
    return salted_join(
        pair_counts, totals, ["from_index"], size="successors", spread_by="to_index"
    ).select(*pair_counts.columns, (F.col("pairs") / F.col("total")).alias("share"))
