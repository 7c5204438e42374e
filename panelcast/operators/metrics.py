"""Regression and classification metrics for forecasts of returns and their direction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.statistics import correlation, population_variance
from panelcast.operators.segments import SEGMENT, GroupSegmenter
from panelcast.schema import PREDICTION, TARGET

REGRESSION_METRIC_NAMES = ("r2", "mae", "mse", "correlation")

PROB_UP = "prob_up"
DECISION_THRESHOLD = 0.5
# Confusion matrix cells as (actual, predicted) labels, where 1 means up.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

AUC_QUANTILES = 500
AUC_SKETCH_ACCURACY = 5000


def regression_metric_exprs(
    prediction: str = PREDICTION, outcome: str = TARGET
) -> list[Column]:
    """Build aggregate expressions for regression metrics over rows with both a prediction and an outcome."""
    error = F.col(prediction) - F.col(outcome)
    variance = population_variance(F.when(error.isNotNull(), F.col(outcome)))
    mse = F.avg(error * error)
    return [
        F.count(error).alias("n_scored"),
        variance.alias("outcome_variance"),
        (1 - F.try_divide(mse, variance)).alias("r2"),
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        correlation(F.col(prediction), F.col(outcome)).alias("correlation"),
    ]


def confusion_count_exprs(
    probability: str = PROB_UP, outcome: str = TARGET
) -> list[Column]:
    """Build aggregate expressions that count true and false positives and negatives."""
    actual_up = F.col(outcome) > 0
    predicted_up = F.col(probability) > DECISION_THRESHOLD
    return [
        F.count_if(
            (actual_up == bool(actual)) & (predicted_up == bool(predicted))
        ).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's confusion matrix as four rows, including cells with a zero count."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    counts_df = scored_df.groupBy(*group_cols).agg(*confusion_count_exprs())
    return counts_df.selectExpr(
        *group_cols, f"stack(4, {stack_args}) AS (went_up, predicted_up, n_forecasts)"
    )


def compute_classification_metrics(
    scored_df: DataFrame, segmenter: GroupSegmenter, outcome: str = TARGET
) -> DataFrame:
    """Compute confusion counts, accuracy, precision and exact ROC AUC per group.

    ``segmenter`` supplies the grouping keys and must be ordered by the probability column. Every row
    must have a non-null probability and outcome.
    """
    (probability,) = segmenter.order
    counts_df = scored_df.groupBy(*segmenter.keys, probability).agg(
        *confusion_count_exprs(probability, outcome)
    )
    counts_df = counts_df.withColumns(
        {"n_up": F.expr("tp + fn"), "n_down": F.expr("tn + fp")}
    )
    return _aggregate_auc(counts_df, segmenter, list(CONFUSION_CELLS)).withColumns(
        {
            "n_scored": F.expr("n_up + n_down"),
            "accuracy": F.expr("(tp + tn) / (n_up + n_down)"),
            "precision_score": F.expr("zeroifnull(try_divide(tp, tp + fp))"),
        }
    )


def approximate_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC in a single pass, using a quantile sketch of each class.

    Each class is summarised by 500 evenly spaced quantiles. This shifts its CDF by at most 0.0012
    (half a quantile step plus the sketch's rank error), so the AUC error is at most 0.0024. The
    bound is rank-based and holds however tightly the probabilities are clustered.
    """
    actual_up = F.col(TARGET) > 0
    quantile_levels = [(i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)]
    quantile_levels = F.expr(
        f"array({', '.join(f'{level}D' for level in quantile_levels)})"
    )

    def class_quantiles(in_class: Column) -> Column:
        return F.percentile_approx(
            F.when(in_class, F.col(PROB_UP)), quantile_levels, AUC_SKETCH_ACCURACY
        )

    sketches_df = scored_df.groupBy(*group_cols).agg(
        F.count_if(actual_up).alias("_ups"),
        F.count_if(~actual_up).alias("_downs"),
        F.concat(class_quantiles(actual_up), class_quantiles(~actual_up)).alias(
            "_points"
        ),
    )
    keys = (*group_cols, "_ups", "_downs")
    is_up = F.col("_place") < AUC_QUANTILES
    counts_df = (
        sketches_df.select(
            *keys, F.posexplode_outer("_points").alias("_place", PROB_UP)
        )
        .groupBy(*keys, PROB_UP)
        .agg(F.count_if(is_up).alias("n_up"), F.count_if(~is_up).alias("n_down"))
    )
    auc_df = _aggregate_auc(counts_df, GroupSegmenter(keys, (PROB_UP,)))
    return auc_df.selectExpr(
        *group_cols, "_ups AS n_up", "_downs AS n_down", "auc AS approx_auc"
    )


def _aggregate_auc(
    counts_df: DataFrame, segmenter: GroupSegmenter, extra_sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-score class counts into ``auc``, the fraction of concordant positive-negative pairs.

    A positive outranks the lower-scored negatives in its own segment and all negatives in earlier
    segments, so a group's scores never have to be ranked in a single task. Ties count as half.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_up", "n_down", "_wins", *extra_sum_cols)
    ]
    n_positives = F.col("n_up").cast("double")

    def count_preceding_negatives(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.zeroifnull(
            F.sum("n_down").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    n_negatives_below = (
        count_preceding_negatives(segmenter.partition, segmenter.order)
        + F.col("n_down") / 2
    )
    pair_counts_df = segmenter.assign(counts_df).withColumn(
        "_wins", n_positives * n_negatives_below
    )
    if segmenter.is_split:
        cross_segment_pairs = n_positives * count_preceding_negatives(
            segmenter.keys, [SEGMENT]
        )
        pair_counts_df = pair_counts_df.groupBy(*segmenter.partition).agg(*sum_exprs)
        pair_counts_df = pair_counts_df.withColumn(
            "_wins", F.col("_wins") + cross_segment_pairs
        )
    auc = F.try_divide("_wins", n_positives * F.col("n_down"))
    return (
        pair_counts_df.groupBy(*segmenter.keys)
        .agg(*sum_exprs)
        .withColumn("auc", auc)
        .drop("_wins")
    )
