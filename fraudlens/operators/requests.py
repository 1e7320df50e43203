"""Validate JSON scoring requests, align their features with the serving model and score them."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.json_values import json_number, with_parsed_json
from fraudlens.functions.numbers import round_to
from fraudlens.functions.times import SECOND, utc_date
from fraudlens.operators.scoring import (
    CANARY,
    LOGGED_SCORE_DECIMALS,
    SCORE,
    STABLE,
    Model,
    is_flagged,
)
from fraudlens.schemas import FEATURE_TYPES, FEATURES, MERCHANT_FEATURES

TYPED_ROUTE = "/predict"
LOOSE_ROUTE = "/invocations"
ROUTES = (TYPED_ROUTE, LOOSE_ROUTE)

PREDICTION_LIFETIME = timedelta(days=30)

_REQUIRED_FEATURES = [name for name in FEATURES if name not in MERCHANT_FEATURES]
_INTEGER_FEATURES = [name for name, dtype in FEATURE_TYPES.items() if dtype != "double"]
_ERROR_TYPES = ("missing", "not_numeric", "not_whole")


def _validate_bodies(requests: DataFrame) -> DataFrame:
    """Parse each body into the ``numbers`` map and add an array of failing fields per error type.

    All added columns are null if the body is not a JSON object. The typed route ignores non-feature fields.
    """
    is_loose = F.col("route") == LOOSE_ROUTE
    fields = F.map_filter("json_fields", lambda key, _: is_loose | key.isin(*FEATURES))
    numbers = F.transform_values(fields, lambda _, value: json_number(value))

    def keys_where(predicate: Callable[[Column], Column]) -> Column:
        return F.map_keys(F.map_filter("numbers", lambda _, number: predicate(number)))

    errors = {
        "missing": F.array_except(F.lit(_REQUIRED_FEATURES), F.map_keys("numbers")),
        "not_numeric": keys_where(F.isnull),
        "not_whole": F.array_intersect(
            F.lit(_INTEGER_FEATURES),
            keys_where(lambda number: number != F.rint(number)),
        ),
    }
    return (
        with_parsed_json(requests, "body")
        .select(*requests.columns, numbers.alias("numbers"))
        .withColumns(errors)
    )


def _reject_reason() -> Column:
    """Report a bad body or the first failing field, in feature order (typed route) or model order (loose route)."""
    is_typed = F.col("route") == TYPED_ROUTE
    field_order = F.when(is_typed, F.lit(list(FEATURES))).otherwise(
        F.col("feature_names")
    )
    failed_fields = F.when(is_typed, F.concat(*_ERROR_TYPES)).otherwise(
        F.col("not_numeric")
    )
    first_failed = F.get(
        F.filter(field_order, lambda name: F.array_contains(failed_fields, name)), 0
    )
    prefix = F.when(
        F.array_contains(F.map_keys("numbers"), first_failed), "invalid:"
    ).otherwise("missing:")
    return F.when(F.col("numbers").isNull(), "bad_body").when(
        F.size(failed_fields) > 0, F.concat(prefix, first_failed)
    )


def _build_feature_array(names: Sequence[str]) -> Column:
    numbers, zero = F.col("numbers"), F.lit(0.0)
    return F.array(*[F.coalesce(numbers[name], zero) for name in names])


def score_requests(
    requests: DataFrame,
    models: Mapping[str | int, Model],
    model_key: Column | None = None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate requests to the scoring routes and return a score or a ``reject_reason`` for each.

    ``model_key`` selects each request's model. It defaults to the canary if ``model_variant`` is canary,
    and to the stable model otherwise. A request whose model is missing gets neither a score nor a reason.

    The typed route requires all non-merchant features, and integer values for counts and flags. The
    loose route uses whichever of the model's features are in the body. On both routes, absent features
    default to 0. ``feature_names`` and ``feature_values`` hold the model inputs, and ``body`` is
    retained only for unscored requests.
    """
    if model_key is None:
        model_key = F.when(F.col("model_variant") == CANARY, CANARY).otherwise(STABLE)

    def select_by_model(dtype: str, columns: Iterable[Column]) -> Column:
        branches = [
            F.when(model_key == key, column) for key, column in zip(models, columns)
        ]
        return F.coalesce(*branches, F.lit(None).cast(dtype))

    feature_lists = [list(model.scaler.columns) for model in models.values()]
    feature_values = select_by_model(
        "array<double>", map(_build_feature_array, feature_lists)
    )
    df = (
        _validate_bodies(requests.filter(F.col("route").isin(*ROUTES)).distinct())
        .withColumn(
            "feature_names", select_by_model("array<string>", map(F.lit, feature_lists))
        )
        .withColumns(
            {"reject_reason": _reject_reason(), "feature_values": feature_values}
        )
    )
    score_cols = [f"_score_{index}" for index in range(len(models))]
    for model, feature_names, score_col in zip(
        models.values(), feature_lists, score_cols
    ):
        df = model.predict(
            df,
            [F.get("feature_values", index) for index in range(len(feature_names))],
            score_col,
        )
    score = F.when(
        F.col("reject_reason").isNull(),
        select_by_model("double", map(F.col, score_cols)),
    )
    return df.withColumn(SCORE, score).select(
        "request_id",
        "received_at",
        utc_date(F.col("received_at")).alias("log_date"),
        "route",
        "model_variant",
        *extra_cols,
        F.when(F.col(SCORE).isNull(), F.col("body")).alias("body"),
        "reject_reason",
        "feature_names",
        "feature_values",
        SCORE,
        is_flagged().alias("predicted_fraud"),
    )


def to_log_entries(responses: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Build a prediction log entry per scored request. IDs derive from the request ID, so retries reuse them."""
    return responses.filter(F.col(SCORE).isNotNull()).select(
        "request_id",
        F.concat(F.lit("prediction-"), F.col("request_id").cast("string")).alias(
            "prediction_id"
        ),
        F.col("received_at").alias("logged_at"),
        "log_date",
        (F.unix_seconds("received_at") + PREDICTION_LIFETIME // SECOND).alias(
            "expires_at"
        ),
        round_to(F.col(SCORE), LOGGED_SCORE_DECIMALS).alias(SCORE),
        "feature_names",
        "feature_values",
        *extra_cols,
    )


def count_field_errors(requests: DataFrame) -> DataFrame:
    """Count invalid typed-route requests by field and error type, including every failing field of a request."""
    typed_requests = requests.filter(F.col("route") == TYPED_ROUTE).select(
        "request_id", "received_at", "route", "body"
    )
    fields_by_error = {
        **{error_type: F.col(error_type) for error_type in _ERROR_TYPES},
        "bad_body": F.when(F.col("numbers").isNull(), F.lit(["body"])),
    }
    errors = F.map_from_arrays(
        F.lit(list(fields_by_error)), F.array(*fields_by_error.values())
    )
    # Deduplicate redeliveries after validation, so only failures are shuffled, and without their bodies.
    return (
        _validate_bodies(typed_requests)
        .select(
            "request_id", "received_at", F.explode(errors).alias("problem", "fields")
        )
        .select(
            "request_id",
            "received_at",
            "problem",
            F.explode_outer("fields").alias("field_name"),
        )
        .filter(F.col("field_name").isNotNull())
        .distinct()
        .groupBy("field_name", "problem")
        .agg(
            F.count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
