"""Drift detection: compare live predictions with the baseline using the Population Stability Index (PSI).

Inputs are parsed predictions from ``predictions.parse_predictions``. Feature drift is visible
immediately, whereas the labels needed to detect model degradation take weeks to arrive.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.numbers import bin_index, round_to
from fraudlens.functions.statistics import (
    PSI_THRESHOLDS,
    population_stability_index,
    severity_band,
)
from fraudlens.functions.times import (
    HOUR,
    period_index_to_timestamp,
    period_index,
    period_start,
    shift_timestamp,
    utc_date,
)
from fraudlens.operators.baseline import BINS, Baseline, count_bins
from fraudlens.operators.predictions import LOOKBACK, count_flags
from fraudlens.operators.scoring import LOGGED_SCORE_DECIMALS, SCORE
from fraudlens.schemas import CLOCK_FEATURES
from fraudlens.session import checkpoint_dataframe

DRIFT_DETECTED = "drift_detected"
NO_DRIFT = "ok"
SKIPPED = "skipped"
DRIFT_THRESHOLD = 0.25
MIN_SAMPLE_SIZE = 30

# A flagged share near 0 or 1 is more likely caused by bad input data than by drift.
PLAUSIBLE_FLAGGED_SHARE_RANGE = (0.001, 0.9)


@dataclass(frozen=True)
class DriftRule:
    """Settings for detecting drift in a window of predictions.

    By default, each bin is expected to hold 10% of the values. This overstates drift for features with many
    tied values, whose deciles coincide. Set ``empirical`` to use the baseline's observed shares instead.
    """

    lookback: timedelta = LOOKBACK
    threshold: float = DRIFT_THRESHOLD
    min_rows: int = MIN_SAMPLE_SIZE
    empirical: bool = False


def psi_from_counts(
    counts: DataFrame, baseline: Baseline, rule: DriftRule = DriftRule()
) -> DataFrame:
    """Compute ``psi`` from the ``bin_counts`` returned by ``count_bins``."""
    if rule.empirical:
        shares = F.array(*[F.lit(bins.shares) for bins in baseline]).cast(
            "array<array<double>>"
        )
        expected = F.get(shares, "position")
    else:
        expected = F.array_repeat(F.lit(1 / BINS), BINS)
    psi = population_stability_index(
        F.col("bin_counts"), F.col("value_count"), expected
    )
    return counts.withColumn(
        "psi", F.when(F.col("sample_size") >= rule.min_rows, psi)
    ).drop("bin_counts")


def feature_psi(
    predictions: DataFrame,
    baseline: Baseline,
    by: Sequence[str] = (),
    rule: DriftRule = DriftRule(),
) -> DataFrame:
    """Compute ``psi`` per group and baseline feature; null if the group is too small or the feature has no values."""
    return psi_from_counts(count_bins(predictions, baseline, by), baseline, rule)


def windowed_psi(
    predictions: DataFrame, baseline: Baseline, rule: DriftRule = DriftRule()
) -> DataFrame:
    """Compute ``feature_psi`` per ``window_start`` over tumbling windows of length ``rule.lookback``."""
    windowed = predictions.withColumn(
        "window_start", period_start(F.col("logged_time"), rule.lookback)
    )
    return feature_psi(windowed, baseline, ["window_start"], rule)


def count_bins_in_sliding_windows(
    logs: Sequence[DataFrame],
    baseline: Baseline,
    window_ends: Sequence[datetime],
    step: timedelta,
    lookback: timedelta,
) -> DataFrame:
    """Compute ``count_bins`` across all prediction logs for the sliding windows ending at ``window_ends``.

    Each log is scanned once and pre-aggregated by hour, and overlapping windows reuse those counts.

    Window ends must be aligned to ``step``. If a log is missing an hour of a window, its time-of-day features
    are excluded from that window to avoid false drift. Its other features are still counted.
    """
    logged_time = F.col("logged_time")
    window_end = F.col("window_end")
    first_end = F.col("first_end")
    group_keys = {
        "first_end": period_index(logged_time, step) + 1,
        "last_end": period_index(shift_timestamp(logged_time, lookback), step),
        "clock_hour": F.when(
            F.coalesce(*CLOCK_FEATURES).isNotNull(), period_index(logged_time, HOUR)
        ),
    }
    has_all_hours = (
        F.size(F.collect_set("clock_hour").over(Window.partitionBy(window_end)))
        >= lookback // HOUR
    )

    def count_log_bins(log: DataFrame) -> DataFrame:
        return (
            count_bins(log.withColumns(group_keys), baseline, list(group_keys))
            .withColumn(
                "end_index",
                F.explode(F.sequence(first_end, first_end + lookback // step)),
            )
            .withColumn(
                "window_end", period_index_to_timestamp(F.col("end_index"), step)
            )
            .filter(
                window_end.isin(*window_ends)
                & (F.col("end_index") <= F.col("last_end"))
            )
            .withColumn(
                "is_counted", has_all_hours | ~F.col("feature").isin(*CLOCK_FEATURES)
            )
        )

    def sum_included(count: Column) -> Column:
        return F.sum(F.when(F.col("is_counted"), count).otherwise(0))

    return (
        reduce(DataFrame.unionByName, map(count_log_bins, logs))
        .groupBy(window_end, "position", "feature")
        .agg(
            F.sum("sample_size").alias("sample_size"),
            sum_included(F.col("value_count")).alias("value_count"),
            F.array(*[sum_included(F.col("bin_counts")[i]) for i in range(BINS)]).alias(
                "bin_counts"
            ),
        )
    )


def drift_reports(
    scores: DataFrame, by: Sequence[str] = (), rule: DriftRule = DriftRule()
) -> DataFrame:
    """Summarize ``feature_psi`` per group: status, all scores and the maximum. Always one row if ``by`` is empty.

    Ties at nine decimal places are broken by feature order in the baseline.
    """
    psi, max_psi = F.col("psi"), F.col("max_psi")
    sort_key = F.when(psi.isNotNull(), F.struct(F.round(psi, 9), -F.col("position")))
    entries = F.collect_list(F.when(psi.isNotNull(), F.struct("feature", psi)))
    skip_reason = F.when(
        F.col("sample_size") < rule.min_rows, "insufficient_data"
    ).otherwise("no_features")
    status = (
        F.when(max_psi.isNull(), SKIPPED)
        .when(max_psi > rule.threshold, DRIFT_DETECTED)
        .otherwise(NO_DRIFT)
    )
    return (
        scores.groupBy(*by)
        .agg(
            F.zeroifnull(F.max("sample_size")).alias("sample_size"),
            F.map_from_entries(F.sort_array(entries)).alias("psi_scores"),
            F.max_by("feature", sort_key).alias("max_drift_feature"),
            F.max(psi).alias("max_psi"),
        )
        .select(
            *by,
            status.alias("status"),
            F.when(max_psi.isNull(), skip_reason).alias("skip_reason"),
            "sample_size",
            "psi_scores",
            "max_drift_feature",
            max_psi,
            F.lit(float(rule.threshold)).alias("threshold"),
        )
    )


def drift_alerts(reports: DataFrame) -> DataFrame:
    """Return drifted reports with a human-readable ``subject`` and a ``trigger_reason`` for the retraining job."""
    max_drift_cols = ("max_drift_feature", "max_psi")
    return reports.filter(F.col("status") == DRIFT_DETECTED).withColumns(
        {
            "subject": F.format_string(
                "Drift detected: %s (PSI=%.3f)", *max_drift_cols
            ),
            "trigger_reason": F.format_string("drift:%s:psi=%.3f", *max_drift_cols),
        }
    )


def _with_log_date(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("log_date", utc_date(F.col("logged_time")))


def daily_bin_shares(predictions: DataFrame, baseline: Baseline) -> DataFrame:
    """Compute the share of values in each baseline bin per UTC date and feature, including empty bins."""
    return (
        count_bins(_with_log_date(predictions), baseline, ["log_date"])
        .filter(F.col("value_count") > 0)
        .withColumnRenamed("value_count", "values")
        .select(
            "log_date",
            "feature",
            F.posexplode("bin_counts").alias("bin", "value_count"),
            "values",
        )
        .withColumn("bin_share", F.col("value_count") / F.col("values"))
        .drop("values")
    )


def daily_drift(
    predictions: DataFrame,
    baseline: Baseline,
    rule: DriftRule = DriftRule(empirical=True),
) -> DataFrame:
    """Compute PSI per UTC date and feature. Full days cover all hours, matching the time-of-day features' baseline."""
    return (
        feature_psi(_with_log_date(predictions), baseline, ["log_date"], rule)
        .filter(F.col("psi").isNotNull())
        .select(
            "log_date",
            "feature",
            "value_count",
            "psi",
            (F.col("psi") > rule.threshold).alias("drifted"),
        )
    )


def _count_score_bins(scores: DataFrame, *by: str) -> DataFrame:
    score_bin = bin_index(
        F.col(SCORE), [i / BINS for i in range(1, BINS)], closed_right=True
    )
    return (
        scores.withColumn("bin", score_bin)
        .groupBy(*by)
        .agg(
            F.count(SCORE).alias("predictions"),
            F.avg(SCORE).alias("mean_score"),
            F.array(*[F.count_if(F.col("bin") == i) for i in range(BINS)]).alias(
                "bin_counts"
            ),
        )
    )


def score_drift(
    predictions: DataFrame, training_scores: DataFrame, min_rows: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Compute the PSI of each UTC date's scores against the model's training scores, using bins of width 0.1."""
    count = F.col("predictions")
    rounded_scores = training_scores.select(
        round_to(F.col(SCORE), LOGGED_SCORE_DECIMALS).alias(SCORE)
    )
    expected = _count_score_bins(rounded_scores).first()
    shares = [
        bin_count / max(expected.predictions, 1) for bin_count in expected.bin_counts
    ]
    return (
        _count_score_bins(_with_log_date(predictions), "log_date")
        .filter((count >= min_rows) & F.lit(expected.predictions > 0))
        .withColumn(
            "psi", population_stability_index(F.col("bin_counts"), count, F.lit(shares))
        )
        .select(
            "log_date",
            count,
            "mean_score",
            "psi",
            severity_band(F.col("psi"), PSI_THRESHOLDS).alias("band"),
        )
    )


def sanity_check_alerts(
    alerts: DataFrame, predictions: DataFrame, window: timedelta = LOOKBACK
) -> DataFrame:
    """Check whether each alerted window's flagged share is plausible, and add the previous window's share."""
    column_mapping = {"period_start": "window_start", "predictions": "scored"}
    flag_counts = checkpoint_dataframe(
        count_flags(predictions, window)
    ).withColumnsRenamed(column_mapping)
    next_start = shift_timestamp(F.col("window_start"), window)
    prev_shares = flag_counts.select(
        next_start.alias("window_start"), F.col("flagged_share").alias("previous_share")
    )
    verdict = F.when(
        F.col("flagged_share").between(*PLAUSIBLE_FLAGGED_SHARE_RANGE), "plausible"
    ).otherwise("suspect_input")
    return (
        alerts.select("window_start", "max_drift_feature", "max_psi")
        .join(flag_counts, "window_start", "left")
        .join(prev_shares, "window_start", "left")
        .fillna(0, ["scored", "flagged"])
        .withColumn("verdict", verdict)
    )
