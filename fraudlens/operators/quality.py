"""Binary classification metrics. Inputs have ``fraud_probability`` and an ``is_fraud`` label of 0 or 1."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numbers import ratio_or_zero, round_to
from fraudlens.operators.ordered import compute_running_aggregates, running_sum
from fraudlens.operators.scoring import (
    FRAUD_THRESHOLD,
    LOGGED_SCORE_DECIMALS,
    SCORE,
    is_flagged,
)
from fraudlens.schemas import LABEL

FALSE_POSITIVE_BUDGETS_PER_MILLE = (1, 10, 50)


def _count_classes(scored: DataFrame, *by: str) -> DataFrame:
    """Count fraud and legitimate rows per key. Grouping by score collapses tied scores into one row."""
    is_fraud = F.col(LABEL) == 1
    return scored.groupBy(*by).agg(
        F.count_if(is_fraud).alias("frauds"), F.count_if(~is_fraud).alias("legitimate")
    )


def _sum_where(condition: Column, count_col: str) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col(count_col))))


def _confusion_counts(threshold: float) -> list[Column]:
    flagged = is_flagged(threshold=threshold)
    return [
        _sum_where(flagged, "frauds").alias("tp"),
        _sum_where(flagged, "legitimate").alias("fp"),
        _sum_where(~flagged, "frauds").alias("fn"),
        _sum_where(~flagged, "legitimate").alias("tn"),
    ]


def _confusion_ratios() -> dict[str, Column]:
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision_score": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(tp * 2, tp * 2 + fp + fn),
    }


def _class_totals() -> list[Column]:
    return [F.sum("frauds").alias("positives"), F.sum("legitimate").alias("negatives")]


def _concordant_pair_ratio(negatives_below: Column) -> Column:
    """Return the fraction of concordant (fraud, legitimate) pairs, given the negatives ranked below each fraud.

    Pair counts use doubles because they can overflow a 64-bit integer.
    """
    frauds = F.col("frauds").cast("double")
    return F.try_divide(
        F.sum(frauds * negatives_below), F.sum(frauds) * F.sum("legitimate")
    )


def classification_metrics(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per group; a zero denominator gives 0."""
    class_counts = scored.withColumns(
        {"frauds": F.col(LABEL), "legitimate": 1 - F.col(LABEL)}
    )
    return (
        class_counts.groupBy(*by)
        .agg(*_confusion_counts(threshold))
        .withColumns(_confusion_ratios())
    )


def model_quality(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = FRAUD_THRESHOLD
) -> DataFrame:
    """Compute classification metrics, class sizes and the exact ``roc_auc`` per group in one pass.

    ROC-AUC is the fraction of (fraud, legitimate) pairs in which the fraud scores higher, with ties
    counted as half. It uses a cumulative count over distinct scores and is null if a class is missing.
    """
    ranked = compute_running_aggregates(
        _count_classes(scored, *by, SCORE),
        by,
        [SCORE],
        reached=running_sum(F.col("legitimate")),
    )
    roc_auc = _concordant_pair_ratio(F.col("reached") - F.col("legitimate") / 2).alias(
        "roc_auc"
    )
    summary = ranked.groupBy(*by).agg(
        *_class_totals(), *_confusion_counts(threshold), roc_auc
    )
    return summary.withColumns(_confusion_ratios())


def approximate_roc_auc(
    scored: DataFrame, model_col: str = "model_variant", tolerance: float = 0.002
) -> DataFrame:
    """Estimate ROC-AUC per model within ``tolerance``, with lower and upper bounds, without sorting the scores.

    Scores are binned at quantiles of each model's fraud scores. Each quantile value also gets its own
    bin, in which all pairs are ties. Only pairs within one of the remaining bins have unknown order,
    and each such bin holds at most about ``tolerance`` of the frauds, regardless of the distribution.
    The estimate is the midpoint of the bounds.
    """
    steps = math.ceil(1 / tolerance)
    quantiles = F.percentile_approx(
        SCORE, [step / steps for step in range(steps + 1)], 20 * steps
    )
    model_quantiles = (
        scored.filter(F.col(LABEL) == 1).groupBy(model_col).agg(quantiles).collect()
    )
    edges = {edge for _, model_edges in model_quantiles for edge in model_edges} | {0.0}
    splits = sorted(
        edges
        | {math.nextafter(edge, math.inf) for edge in edges}
        | {-math.inf, math.inf}
    )

    is_fraud = F.col(LABEL) == 1
    legitimate = F.col("legitimate")
    bins = (
        Bucketizer(splits=splits, inputCol=SCORE, outputCol="bin")
        .transform(scored.select(model_col, LABEL, SCORE))
        .groupBy(model_col, "bin")
        .agg(
            F.count_if(is_fraud).alias("frauds"),
            F.count_if(~is_fraud).alias("legitimate"),
            (F.min(SCORE) == F.max(SCORE)).alias("all_tied"),
        )
        .withColumn(
            "beaten",
            F.sum(legitimate).over(Window.partitionBy(model_col).orderBy("bin"))
            - legitimate / 2,
        )
    )
    error_bound = F.when(F.col("all_tied"), 0.0).otherwise(legitimate / 2)
    return bins.groupBy(model_col).agg(
        *_class_totals(),
        _concordant_pair_ratio(F.col("beaten")).alias("auc_estimate"),
        _concordant_pair_ratio(F.col("beaten") - error_bound).alias("auc_low"),
        _concordant_pair_ratio(F.col("beaten") + error_bound).alias("auc_high"),
    )


def tune_thresholds(
    scored: DataFrame,
    by: Sequence[str],
    budgets_per_mille: Sequence[int] = FALSE_POSITIVE_BUDGETS_PER_MILLE,
) -> DataFrame:
    """Find each group's lowest threshold within each false-positive budget, with its recall and false-positive rate.

    Scores are rounded as in the prediction log, which also caps each window partition at 1,000,001
    rows. The threshold is null if none meets the budget; groups missing a class are omitted.
    """
    rounded = scored.withColumn(SCORE, round_to(F.col(SCORE), LOGGED_SCORE_DECIMALS))
    cumulative_window = Window.partitionBy(*by).orderBy(F.desc(SCORE))
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    curve = _count_classes(rounded, *by, SCORE).withColumns(
        {
            "caught": F.sum("frauds").over(cumulative_window),
            "mistaken": F.sum("legitimate").over(cumulative_window),
            "positives": F.sum("frauds").over(group_window),
            "negatives": F.sum("legitimate").over(group_window),
        }
    )
    within_budget = F.col("mistaken") * 1000 <= F.col("budget_per_mille") * F.col(
        "negatives"
    )
    return (
        curve.filter((F.col("positives") > 0) & (F.col("negatives") > 0))
        .withColumn("budget_per_mille", F.explode(F.lit(list(budgets_per_mille))))
        .groupBy(*by, "budget_per_mille", "positives", "negatives")
        .agg(
            F.min(F.when(within_budget, F.col(SCORE))).alias("threshold"),
            F.max(F.when(within_budget, F.col("caught")).otherwise(0)).alias("tp"),
            F.max(F.when(within_budget, F.col("mistaken")).otherwise(0)).alias("fp"),
        )
        .withColumn("recall", F.col("tp") / F.col("positives"))
        .withColumn("false_positive_rate", F.col("fp") / F.col("negatives"))
        .drop("positives", "negatives")
    )
