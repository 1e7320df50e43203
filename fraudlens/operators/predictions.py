"""Parse the string-valued prediction log into typed rows and aggregate its scores."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import evaluate_once
from fraudlens.functions.numbers import parse_decimal
from fraudlens.functions.times import (
    HOUR,
    MAX_UTC_OFFSET,
    SECOND,
    parse_instant,
    period_start,
    utc_date,
)
from fraudlens.operators.scoring import SCORE, Model, align_features, is_flagged
from fraudlens.schemas import FEATURES, NUMERIC_FEATURES

LOOKBACK = timedelta(hours=6)

SCORE_BOUNDS = {
    **{f"{tenths / 10:.1f}": tenths / 10 for tenths in range(11)},
    "+Inf": math.inf,
}


def parse_predictions(
    log: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Parse ``logged_time`` and numeric columns. Rows with invalid times are dropped; invalid numbers become null."""
    numeric_cols = [
        parse_decimal(F.col(name)).alias(name) for name in (SCORE, *features)
    ]
    return (
        log.withColumn("logged_time", evaluate_once(parse_instant(F.col("logged_at"))))
        .filter(F.col("logged_time").isNotNull())
        .select("prediction_id", "logged_time", *numeric_cols)
    )


def flatten_log_entries(
    entries: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Flatten the scoring jobs' log entries to the output schema of ``parse_predictions``."""
    with_values = entries.withColumn(
        "values", F.map_from_arrays("feature_names", "feature_values")
    )
    feature_cols = [F.col("values")[name].alias(name) for name in features]
    return with_values.select(
        "prediction_id", F.col("logged_at").alias("logged_time"), SCORE, *feature_cols
    )


def filter_by_time_range(
    predictions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return parsed predictions from ``start`` (inclusive) to ``end`` (exclusive)."""
    return predictions.filter(
        (F.col("logged_time") >= start) & (F.col("logged_time") < end)
    )


def recent_predictions(
    log: DataFrame, as_of: datetime, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return parsed predictions in the ``lookback`` window before ``as_of``.

    The exact filter uses parsed timestamps. Raw strings are prefiltered on a range padded by the
    maximum UTC offset, because that predicate is pushed down to Parquet and skips most of a large log.
    """
    end = as_of.astimezone(timezone.utc)
    start = end - lookback
    earliest, latest = (
        bound.replace(tzinfo=None).isoformat(timespec="seconds")
        for bound in (start - MAX_UTC_OFFSET, end + MAX_UTC_OFFSET + SECOND)
    )
    return filter_by_time_range(
        parse_predictions(log.filter(F.col("logged_at").between(earliest, latest))),
        start,
        end,
    )


def score_histogram(predictions: DataFrame) -> DataFrame:
    """Build a cumulative score histogram per UTC date in steps of 0.1, with the score count and sum."""
    score = F.col(SCORE)
    buckets = [
        F.struct(
            F.lit(label).alias("le"),
            F.count_if(score <= bound).alias("cumulative_count"),
        )
        for label, bound in SCORE_BOUNDS.items()
    ]
    return (
        predictions.groupBy(utc_date(F.col("logged_time")).alias("log_date"))
        .agg(
            F.array(*buckets).alias("buckets"),
            F.count(score).alias("score_count"),
            F.sum(score).alias("score_sum"),
        )
        .filter(F.col("score_count") > 0)
        .select("log_date", F.inline("buckets"), "score_count", "score_sum")
    )


def count_flags(predictions: DataFrame, period: timedelta) -> DataFrame:
    """Compute the score count, flagged count and flag rate per tumbling window, omitting windows with no scores."""
    return (
        predictions.groupBy(
            period_start(F.col("logged_time"), period).alias("period_start")
        )
        .agg(
            F.count(SCORE).alias("predictions"),
            F.count_if(is_flagged()).alias("flagged"),
        )
        .filter(F.col("predictions") > 0)
        .withColumn("flagged_share", F.col("flagged") / F.col("predictions"))
    )


def hourly_flags(predictions: DataFrame) -> DataFrame:
    """Count flags per hour with a running total. The unpartitioned window only processes one row per hour."""
    hourly_counts = count_flags(predictions, HOUR).withColumnRenamed(
        "period_start", "hour_start"
    )
    return hourly_counts.withColumn(
        "flagged_total", F.sum("flagged").over(Window.orderBy("hour_start"))
    )


def run_shadow_test(log: DataFrame, canary: Model) -> DataFrame:
    """Rescore fully parseable log rows with the canary and measure agreement with logged scores per UTC date."""
    numeric_cols = [SCORE, *FEATURES]
    valid_predictions = (
        parse_predictions(log, FEATURES)
        .select("logged_time", evaluate_once(F.struct(*numeric_cols)).alias("numbers"))
        .select("logged_time", "numbers.*")
        .dropna()
    )
    logged_flagged = is_flagged()
    canary_flagged = is_flagged("canary_score")
    return (
        canary.predict(
            valid_predictions, align_features(canary, FEATURES), "canary_score"
        )
        .groupBy(utc_date(F.col("logged_time")).alias("log_date"))
        .agg(
            F.count("*").alias("predictions"),
            F.count_if(logged_flagged & canary_flagged).alias("both_flagged"),
            F.count_if(logged_flagged & ~canary_flagged).alias("only_logged_flagged"),
            F.count_if(~logged_flagged & canary_flagged).alias("only_canary_flagged"),
            F.avg(F.abs(F.col(SCORE) - F.col("canary_score"))).alias(
                "mean_abs_difference"
            ),
        )
    )
