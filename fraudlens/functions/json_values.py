"""Strict, type-aware JSON parsing built on Spark's variant type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import evaluate_once, let
from fraudlens.functions.numbers import DECIMAL_PATTERN, finite_or_null

ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

# A Unicode escape interrupted by a non-ASCII character. Spark's parser misreads some of those as hex digits.
_INVALID_UNICODE_ESCAPE = r"(?<!\\)(?:\\\\)*+\\u\p{XDigit}{0,3}\P{ASCII}"

# An unterminated string matches to the end of the text, so matching never restarts inside it.
_STRING = r'"(?:[^"\\]++|\\.)*+"?+'
_KEY_OR_STRING = rf"(?s)({_STRING})\s*+:|{_STRING}"

# A string (including the trailing colon if it is a key), or the text between two strings.
_JSON_FRAGMENT = rf'(?s){_STRING}(?:\s*+:)?|[^"]++'
_KEY_DIGITS = 10


def _may_have_duplicate_keys(keys: Column) -> Column:
    """Check whether any raw key is repeated or contains an escape, which could make it equal to another key."""
    return (F.size(F.array_distinct(keys)) < F.size(keys)) | F.array_join(
        keys, ""
    ).contains("\\")


def _with_numbered_keys(text: Column) -> Column:
    """Prefix every key with an increasing index to make it unique. Malformed JSON remains malformed."""

    def prefix_key(fragment: Column, index: Column) -> Column:
        key = F.concat(
            F.lit('"'),
            F.lpad(index.cast("string"), _KEY_DIGITS, "0"),
            F.substr(fragment, F.lit(2)),
        )
        return F.when(fragment.startswith('"') & fragment.endswith(":"), key).otherwise(
            fragment
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_JSON_FRAGMENT), 0), prefix_key),
        "",
    )


def _last_value_per_key(fields: Column) -> Column:
    """Strip the index prefixes from a map's keys, keeping the value with the highest index for each key."""

    def parse_key(key: Column, index: Column) -> Column:
        return F.struct(
            F.substr(key, F.lit(_KEY_DIGITS + 1)).alias("name"),
            key.alias("key"),
            index.alias("place"),
        )

    def build_deduplicated_map(keys: Column) -> Column:
        last_keys = F.filter(
            keys,
            lambda key, index: ~key["name"].eqNullSafe(F.get(keys, index + 1)["name"]),
        )
        entries = F.transform(
            last_keys,
            lambda key: F.struct(
                key["name"], F.get(F.map_values(fields), key["place"])
            ),
        )
        return F.map_from_entries(entries)

    return let(
        F.sort_array(F.transform(F.map_keys(fields), parse_key)), build_deduplicated_map
    )


def with_parsed_json(df: DataFrame, text_col: str) -> DataFrame:
    """Parse a text column once, adding ``json_valid`` and ``json_fields``.

    ``json_valid`` indicates whether the text is exactly one JSON value. ``json_fields`` maps an object's
    top-level keys to variants and is null for anything else. A JSON null is a variant, so it is distinct
    from a missing key. Duplicate keys keep their last value. Spark's parser rejects them unless
    ``ALLOW_DUPLICATE_KEYS`` is enabled. If it is disabled, texts are first scanned for duplicates, which costs
    about as much as parsing, and those that may contain any are parsed with index-prefixed keys.
    """
    # Spark ignores trailing content after the first value. Parsing "[text, hash of text]" and finding
    # the hash as the second element proves that the text was exactly one value.
    sentinel = F.xxhash64(text_col)
    wrapped_json = F.concat(
        F.lit("["), F.col(text_col), F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    keys = F.array_remove(F.regexp_extract_all(text_col, F.lit(_KEY_OR_STRING), 1), "")
    allow_duplicates = df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS).lower() == "true"
    is_numbered = F.col("_is_numbered")
    parsed = F.try_parse_json(
        F.when(is_numbered, _with_numbered_keys(wrapped_json)).otherwise(wrapped_json)
    )
    is_single_value = F.try_variant_get("_sealed", "$[1]", "bigint").eqNullSafe(
        sentinel
    )
    has_invalid_escape = F.col(text_col).contains("\\u") & F.col(text_col).rlike(
        _INVALID_UNICODE_ESCAPE
    )
    raw_fields = F.try_variant_get("_sealed", "$[0]", "map<string, variant>")
    fields = F.when(is_numbered, let(raw_fields, _last_value_per_key)).otherwise(
        raw_fields
    )
    return (
        df.withColumn(
            "_is_numbered",
            (
                F.lit(False)
                if allow_duplicates
                else evaluate_once(let(keys, _may_have_duplicate_keys))
            ),
        )
        .withColumn("_sealed", evaluate_once(parsed))
        .withColumn("json_valid", is_single_value & ~has_invalid_escape)
        .withColumn("json_fields", F.when(F.col("json_valid"), fields))
        .drop("_is_numbered", "_sealed")
    )


def json_string(value: Column) -> Column:
    """Extract the unescaped text of a JSON string; null for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_boolean(value: Column) -> Column:
    """Extract a JSON ``true`` or ``false``; null for any other value, such as ``"true"`` or ``1``."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_number(value: Column) -> Column:
    """Cast a JSON number, decimal string or boolean (1 or 0) to a finite double; null otherwise."""
    is_castable = (F.schema_of_variant(value) != "STRING") | value.cast("string").rlike(
        DECIMAL_PATTERN
    )
    return F.when(is_castable, finite_or_null(value.try_cast("double")))
