"""Per-feed Huber regression of actuals on forecasts, with all feeds fitted together.

Each iteration is one Spark aggregation that evaluates a few candidate lines per feed. The best one seeds
the next candidates: an iteratively reweighted least squares (IRLS) step, which lowers the loss reliably
but slowly, and steps progressively closer to Newton's, which converges once the outliers are identified.
A feed is excluded from later iterations once its duality gap is within tolerance.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatt.analytics.points import scored_points
from tidewatt.models import ConvergenceError
from tidewatt.operators.sequences import slot_block
from tidewatt.schemas import ACTUAL, FORECAST
from tidewatt.workspace import materialize

# Fraction of the outliers' IRLS weight included in each candidate's Hessian. A pure Newton step uses 0.
_OUTLIER_SHARES = (1.0, 0.2, 0.03, 1e-3, 1e-7)

# A fit has converged when its duality gap is within either the relative or the absolute tolerance.
_RELATIVE_GAP, _ABSOLUTE_GAP = 5e-5, 5e-7

_FEED_COLUMNS = ("source", "points", "blocks", "centre", "scale")


def fit_huber_calibration(
    silver: DataFrame, threshold: float = 10.0, min_points: int = 48
) -> DataFrame:
    """Return each feed's ``intercept`` and ``slope`` minimising mean Huber loss, and that ``mean_loss``.

    Residuals beyond ``threshold`` are penalised linearly rather than quadratically, making the fit robust
    to outliers. Feeds need at least ``min_points`` points and two distinct forecasts. Raises
    ``ConvergenceError`` if a loss stops decreasing before its duality gap is within tolerance.
    """
    blocks = materialize(
        scored_points(silver)
        .groupBy("source", slot_block(F.col("slot")).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(FORECAST, ACTUAL))).alias("pairs"))
    )
    feeds = _build_initial_candidates(blocks, min_points)
    converged_dfs = []
    while True:
        best_candidates = materialize(_select_best_candidates(blocks, feeds, threshold))
        converged_dfs.append(best_candidates.filter("converged"))
        unconverged = best_candidates.filter("NOT converged")
        remaining, stalled_feed = unconverged.agg(
            F.count("*"), F.min(F.expr("IF(stalled, source, NULL)"))
        ).first()
        if stalled_feed is not None:
            raise ConvergenceError(
                f"The line of feed {stalled_feed} cannot be proven to have the least loss"
            )
        if not remaining:
            break
        feeds = _build_next_candidates(unconverged)

    slope = F.col("tilt") / F.col("scale")
    return reduce(DataFrame.unionByName, converged_dfs).select(
        "source",
        "points",
        (F.col("height") - slope * F.col("centre")).alias("intercept"),
        slope.alias("slope"),
        "mean_loss",
    )


def _line_struct(height: Column, tilt: Column) -> Column:
    """Build a struct of a line's intercept (``height``) and slope (``tilt``).

    Both apply to the feed's standardised forecast, which keeps the equations well conditioned.
    """
    return F.struct(height.alias("height"), tilt.alias("tilt"))


def _build_initial_candidates(blocks: DataFrame, min_points: int) -> DataFrame:
    """Initialise each feed with the least-squares fit and the identity line (actual = forecast)."""
    centre, scale = F.col("centre"), F.col("scale")
    lines = F.array(
        _line_struct(F.col("mean"), F.col("covariance") / scale),
        _line_struct(centre, scale),
    )
    return (
        blocks.select("source", "block", F.inline("pairs"))
        .groupBy("source")
        .agg(
            F.count("*").alias("points"),
            F.collect_set("block").alias("blocks"),
            F.avg(FORECAST).alias("centre"),
            F.stddev_pop(FORECAST).alias("scale"),
            F.avg(ACTUAL).alias("mean"),
            F.covar_pop(FORECAST, ACTUAL).alias("covariance"),
            (F.min(FORECAST) < F.max(FORECAST)).alias("varies"),
        )
        .filter((F.col("points") >= min_points) & F.col("varies") & (scale > 0))
        .select(
            *_FEED_COLUMNS,
            lines.alias("lines"),
            F.lit(float("inf")).alias("previous_loss"),
        )
    )


def _select_best_candidates(
    blocks: DataFrame, feeds: DataFrame, threshold: float
) -> DataFrame:
    """Return each feed's lowest-loss candidate with its gradient and Hessian terms."""
    x, residual = F.col("x"), F.col("residual")
    clipped_residual = F.greatest(
        F.lit(-threshold), F.least(F.lit(threshold), residual)
    )
    is_inlier = F.abs(residual) <= threshold
    weights = {
        "inlier": is_inlier.cast("double"),
        "outlier": F.when(is_inlier, 0.0).otherwise(threshold / F.abs(residual)),
    }
    metrics = {
        "mean_loss": F.avg(clipped_residual * (residual - clipped_residual / 2)),
        "height": F.min("height"),
        "tilt": F.min("tilt"),
        "pull_0": F.avg(clipped_residual),
        "pull_1": F.avg(clipped_residual * x),
        "pull_squared": F.avg(clipped_residual * clipped_residual),
        "residual_0": F.avg(residual),
        "residual_1": F.avg(residual * x),
        "reach": F.max(F.abs(x)),
        **{
            f"{kind}_{power}": F.avg(weight * factor)
            for kind, weight in weights.items()
            for power, factor in enumerate((1, x, x * x))
        },
    }
    best_candidates = (
        feeds.select(
            "source", "centre", "scale", "lines", F.explode("blocks").alias("block")
        )
        .join(blocks, ["source", "block"])
        .select("*", F.posexplode("lines").alias("candidate", "line"))
        .select("source", "candidate", "centre", "scale", "line.*", F.inline("pairs"))
        .withColumn("x", (F.col(FORECAST) - F.col("centre")) / F.col("scale"))
        .withColumn("residual", F.col(ACTUAL) - F.col("height") - F.col("tilt") * x)
        .groupBy("source", "candidate")
        .agg(
            F.struct(*(value.alias(name) for name, value in metrics.items())).alias(
                "score"
            )
        )
        .groupBy("source")
        .agg(F.min("score").alias("score"))
    )
    loss = F.col("mean_loss")
    lower_bound = _loss_lower_bound(threshold)
    converged = loss - lower_bound <= F.greatest(
        _RELATIVE_GAP * lower_bound, F.lit(_ABSOLUTE_GAP)
    )
    return (
        feeds.join(best_candidates, "source")
        .select(*_FEED_COLUMNS, "previous_loss", "score.*")
        .withColumns(
            {"converged": converged, "stalled": loss >= F.col("previous_loss")}
        )
    )


def _loss_lower_bound(threshold: float) -> Column:
    """Return a lower bound on the mean Huber loss from the dual problem.

    For any ``u`` bounded by the threshold and orthogonal to 1 and the forecast, the mean of
    ``u * residual - u**2 / 2`` is a lower bound. Here ``u`` is the clipped residuals minus their own linear
    fit, rescaled to stay within the threshold. The bound equals the loss at the optimum.
    """
    g0 = F.col("pull_0")
    g1 = F.col("pull_1")
    mean_square = F.col("pull_squared")
    shrinkage = threshold / (threshold + F.abs(g0) + F.abs(g1) * F.col("reach"))
    cross_term = (
        F.col("mean_loss")
        + mean_square / 2
        - g0 * F.col("residual_0")
        - g1 * F.col("residual_1")
    )
    return F.greatest(
        shrinkage * cross_term - shrinkage**2 * (mean_square - g0**2 - g1**2) / 2,
        F.lit(0.0),
    )


def _build_next_candidates(best_candidates: DataFrame) -> DataFrame:
    def build_candidate(outlier_weight: Column) -> Column:
        h0, h1, h2 = (
            F.col(f"inlier_{n}") + outlier_weight * F.col(f"outlier_{n}")
            for n in range(3)
        )
        g0, g1 = F.col("pull_0"), F.col("pull_1")

        def divide_by_det(numerator: Column) -> Column:
            return F.coalesce(F.try_divide(numerator, h0 * h2 - h1 * h1), F.lit(0.0))

        return _line_struct(
            F.col("height") + divide_by_det(h2 * g0 - h1 * g1),
            F.col("tilt") + divide_by_det(h0 * g1 - h1 * g0),
        )

    lines = F.transform(F.lit(list(_OUTLIER_SHARES)), build_candidate)
    return best_candidates.select(
        *_FEED_COLUMNS, lines.alias("lines"), F.col("mean_loss").alias("previous_loss")
    )
