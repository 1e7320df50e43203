"""Feature engineering for raw card transactions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import features
from fraudlens.functions.columns import all_of, named
from fraudlens.functions.numbers import finite_or_null
from fraudlens.operators.lookups import join_dimension
from fraudlens.operators.ordered import add_row_numbers
from fraudlens.schemas import FEATURES, LABEL, MERCHANT_CATEGORIES, MERCHANT_PREFIX


def engineer_features(
    transactions: DataFrame,
    categories: Sequence[str] = MERCHANT_CATEGORIES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each transaction's ID, features, label (if present) and the columns listed in ``keep``.

    Merchant columns come from ``categories`` rather than the current batch, so training and
    scoring always use the same schema. This is a single projection and also supports streaming.
    """
    hour = F.col("hour_of_day")
    distance = F.col("distance_from_home_km")
    hour_sin, hour_cos = features.encode_cyclical_hour(hour)
    return transactions.select(
        "transaction_id",
        features.amount_log(F.col("amount")).alias("amount_log"),
        hour_sin.alias("hour_sin"),
        hour_cos.alias("hour_cos"),
        features.is_night(hour).alias("is_night"),
        "txn_count_last_hour",
        features.high_velocity(F.col("txn_count_last_hour")).alias("high_velocity"),
        finite_or_null(distance).alias("distance_from_home_km"),
        features.far_from_home(distance).alias("far_from_home"),
        "card_age_days",
        features.new_card(F.col("card_age_days")).alias("new_card"),
        *features.one_hot_encode_merchant(F.col("merchant_category"), categories),
        *([LABEL] if LABEL in transactions.columns else []),
        *keep,
    )


def feature_columns(features_df: DataFrame) -> list[str]:
    """Return the model input columns, regardless of which merchant categories were encoded."""
    non_string_columns = [
        name for name, dtype in features_df.dtypes if dtype != "string"
    ]
    return [
        name
        for name in non_string_columns
        if name in FEATURES or name.startswith(MERCHANT_PREFIX)
    ]


def is_complete(features_df: DataFrame) -> Column:
    """Return a predicate that matches rows with no null features."""
    return all_of(
        named(name).isNotNull()
        for name in feature_columns(features_df)
        if features_df.schema[name].nullable
    )


def filter_labelled_examples(features_df: DataFrame) -> DataFrame:
    """Keep rows usable for training or evaluation: no null features and a label of 0 or 1."""
    return features_df.filter(F.col(LABEL).isin(0, 1) & is_complete(features_df))


def fit_vocabulary(transactions: DataFrame) -> DataFrame:
    """Assign each distinct merchant category a zero-based ``position`` in code point order."""
    categories = transactions.select("merchant_category").dropna().distinct()
    return add_row_numbers(categories, ["merchant_category"], "position", start=0)


def get_distinct_categories(transactions: DataFrame) -> list[str]:
    """Collect the merchant categories to encode as one column each. Use ``one_hot_encode`` for high cardinality."""
    return [
        row.merchant_category
        for row in fit_vocabulary(transactions).orderBy("position").collect()
    ]


def one_hot_encode(transactions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace the merchant category with ``hot_column`` and a ``dummies`` array with one entry per vocabulary value.

    Null or unseen categories produce all zeros and a null ``hot_column``.
    """
    size = vocabulary.count()
    position = F.col("position").cast("int")
    zeros = F.array_repeat(F.lit(0), size)
    one_hot = F.concat(
        F.array_repeat(F.lit(0), position),
        F.lit([1]),
        F.array_repeat(F.lit(0), size - 1 - position),
    )
    encoded_columns = {
        "hot_column": F.when(
            position.isNotNull(), F.concat(F.lit(MERCHANT_PREFIX), "merchant_category")
        ),
        "dummies": F.when(position.isNotNull(), one_hot).otherwise(zeros),
    }
    indexed_df = join_dimension(transactions, vocabulary, "merchant_category")
    return indexed_df.withColumns(encoded_columns).drop("merchant_category", "position")
