"""DuckDB SQL fragments shared by the reference queries."""


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_timestamp(expr: str, fraction_quantifier: str = "+") -> str:
    """Return SQL that parses an ISO-8601 timestamp, truncated to microseconds, or null if invalid."""
    time_pattern = rf"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{fraction_quantifier})?"
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT{time_pattern}{offset_pattern}')
        THEN TRY_CAST(regexp_replace({expr}, '(\.\d{{6}})\d+', '\1') AS TIMESTAMPTZ) END"""


def period(timestamp: str, seconds: int) -> str:
    """Return SQL that floors a timestamp to the start of its UTC-aligned tumbling window."""
    return f"to_timestamp(floor(epoch_us({timestamp}) / {seconds}e6) * {seconds})"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def severity_band(value: str, yellow_threshold: float, red_threshold: float) -> str:
    """Return SQL that maps a value to a green, yellow or red severity band."""
    return f"""CASE WHEN {value} >= {red_threshold} THEN 'red' WHEN {value} >= {yellow_threshold} THEN 'yellow'
        WHEN {value} NOTNULL THEN 'green' END"""


def json_kind(expr: str) -> str:
    """Return SQL for the type of the JSON value in a string, or null if invalid."""
    return f"CASE WHEN json_valid({expr}) THEN json_type({expr}) END"


def json_fields(table: str, key_col: str, json_col: str) -> str:
    """Return SQL that explodes top-level JSON keys into ``field``, ``kind`` and ``content``, keeping each key's last value."""
    return f"""
        SELECT t.{key_col}, j.key AS field, j.type AS kind, j.value ->> '$' AS content
        FROM {table} t, json_each(CASE WHEN {json_kind(f"t.{json_col}")} = 'OBJECT' THEN t.{json_col} ELSE '{{}}' END) j
        QUALIFY row_number() OVER (PARTITION BY t.{key_col}, j.key ORDER BY j.id DESC) = 1"""


def probability(feature_values: str) -> str:
    """Return SQL that scores a feature list with registry row ``m``. Values must be in the model's column order."""
    return f"""1 / (1 + exp(least(700, -(m.intercept + list_sum(list_transform(
        {feature_values}, lambda v, i: m.coefficients[i] * (v - m.means[i]) / m.scales[i]))))))"""
