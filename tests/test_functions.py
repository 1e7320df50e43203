import json
import math
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraudlens.functions import features, json_values, numbers, statistics, times
from tests.comparison import assert_same_rows
from tests.odd_tables import INF, NAN, INVALID_JSON_OBJECTS, timestamp_at


@pytest.fixture
def check(table):
    """Return a helper that asserts an expression maps each input to its expected value."""

    def assert_expression(expression, dtype, cases):
        inputs, expected = zip(*cases)
        df = table(f"value {dtype}", [(value,) for value in inputs])
        assert df.select(expression(F.col("value"))).toArrow().column(
            0
        ).to_pylist() == list(expected)

    return assert_expression


@pytest.fixture(params=["true", "false"])
def any_json_setting(spark, request):
    """Run with Spark's duplicate-key setting on and off, and assert that parsing leaves it unchanged."""
    config_key = json_values.ALLOW_DUPLICATE_KEYS
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, request.param)
    yield
    final_value = spark.conf.get(config_key)
    spark.conf.set(config_key, original_value)
    assert final_value == request.param


def test_flags_switch_exactly_at_thresholds(check):
    check(
        features.is_night,
        "bigint",
        [(5, 1), (6, 0), (21, 0), (22, 1), (-1, 1), (24, 1), (None, 0)],
    )
    check(features.high_velocity, "bigint", [(2, 0), (3, 1), (None, 0)])
    check(
        features.far_from_home,
        "double",
        [(100.0, 0), (100.1, 1), (NAN, 0), (INF, 0), (None, 0)],
    )
    check(features.new_card, "bigint", [(29, 1), (30, 0), (-1, 1), (None, 0)])


def test_amount_log_is_null_where_undefined(check):
    check(
        features.amount_log,
        "double",
        [(0.0, 0.0), (-0.5, math.log(0.5)), (-1.0, None), (INF, None), (NAN, None)],
    )


def test_cyclical_hour_encoding_has_no_floating_point_noise(check):
    check(
        lambda hour: features.encode_cyclical_hour(hour)[0],
        "bigint",
        [(2, 0.5), (10, 0.5), (12, 0.0), (None, None)],
    )
    check(
        lambda hour: features.encode_cyclical_hour(hour)[1].cast("string"),
        "bigint",
        [(6, "0.0"), (18, "0.0")],
    )


def test_decode_merchant_uses_first_active_one_hot_column(table):
    categories = "gas", "electronics", "grocery", "online", "restaurant", "travel"
    schema = ", ".join(f"merchant_{name} int" for name in categories)
    df = table(schema, [(1, 1, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0), (0, None, 0, 1, 0, 0)])
    assert [row[0] for row in df.select(features.decode_merchant()).collect()] == [
        "electronics",
        "unknown",
        "online",
    ]


def test_parse_decimal_accepts_only_finite_decimal_strings(check):
    valid_cases = [
        ("3", 3.0),
        (" -3.0 ", -3.0),
        ("+.5", 0.5),
        ("2.", 2.0),
        ("1E-2", 0.01),
    ]
    invalid_inputs = [
        None,
        "",
        ".",
        "nan",
        "inf",
        "None",
        "1d",
        "0x10",
        "1e999",
        "1,5",
        "1\n",
        "\t1",
        "1_0",
        "٣",
    ]
    check(
        numbers.parse_decimal,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_rounding_preserves_very_large_values(check):
    check(
        lambda value: numbers.round_to(value, 9),
        "double",
        [(0.1234567894, 0.123456789), (1e308, 1e308), (INF, INF)],
    )


def test_bins_between_equal_edges_stay_empty(check):
    check(
        lambda value: numbers.bin_index(value, [0, 0, 1]),
        "double",
        [(-1.0, 0), (0.0, 2), (1.0, 3), (None, None)],
    )
    check(
        lambda value: numbers.bin_index(value, [0, 1], closed_right=True),
        "double",
        [(0.0, 0), (1.0, 1), (2.0, 2)],
    )


def test_parse_instant_requires_seconds_and_utc_offset(check):
    valid_cases = [
        ("2025-03-31T00:00:00Z", timestamp_at(0)),
        ("2025-03-31T02:00:00+02:00", timestamp_at(0)),
        ("2025-03-31T00:00:00.9999999999Z", timestamp_at(0.999999)),
    ]
    invalid_inputs = [
        None,
        "2025-03-31",
        "2025-03-31T00:00Z",
        "2025-03-31T00:00:00",
        "2025-02-30T00:00:00Z",
    ]
    check(
        times.parse_instant,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )
    check(
        lambda text: times.parse_instant(text, 9),
        "string",
        [("2025-03-31T00:00:00.9999999999Z", None)],
    )


def test_periods_align_to_utc_including_before_epoch(check):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    cases = [
        (timestamp_at(0), timestamp_at(0)),
        (timestamp_at(-1e-6), timestamp_at(-3600)),
        (epoch - times.MICROSECOND, epoch - times.HOUR),
    ]
    check(lambda ts: times.period_start(ts, times.HOUR), "timestamp", cases)
    check(
        times.utc_date,
        "timestamp",
        [
            (timestamp_at(0), date(2025, 3, 31)),
            (timestamp_at(-1e-6), date(2025, 3, 30)),
        ],
    )
    check(
        times.utc_week_start,
        "timestamp",
        [(timestamp_at(0), date(2025, 3, 31)), (timestamp_at(-1), date(2025, 3, 24))],
    )


def test_window_must_be_multiple_of_step():
    with pytest.raises(ValueError, match="multiple"):
        times.count_steps(timedelta(seconds=90), times.MINUTE)


def test_severity_band_lower_bounds_are_inclusive(check):
    cases = [(0.0999, "green"), (0.1, "yellow"), (0.25, "red"), (None, None)]
    check(
        lambda psi: statistics.severity_band(psi, statistics.PSI_THRESHOLDS),
        "double",
        cases,
    )


def test_psi_includes_empty_bins(check):
    def compute_psi(counts):
        total = F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)
        return F.round(
            statistics.population_stability_index(counts, total, F.lit([0.1] * 10)), 6
        )

    check(
        compute_psi,
        "array<int>",
        [([7] * 10, 0.0), ([0] * 9 + [5], 8.283089), ([0] * 10, None)],
    )


def test_json_parsing_requires_single_well_formed_value(table, any_json_setting):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": 1}}',
        '{"a": 1}, 5]',
    ]
    texts = [
        *INVALID_JSON_OBJECTS,
        *malformed,
        ' {"a": 1, "a": 2, "b": {"c": 1, "c": 1}}\n',
    ]
    parsed_df = json_values.with_parsed_json(
        table("text string", [(text,) for text in texts]), "text"
    )
    valid_texts = [
        row.text for row in parsed_df.filter("json_valid").select("text").collect()
    ]
    assert valid_texts == ["null", "7", '"text"', "[]", '[{"title": "x"}]', texts[-1]]
    objects_df = parsed_df.filter(F.col("json_fields").isNotNull())
    assert objects_df.select(
        json_values.json_number(F.col("json_fields")["a"])
    ).collect() == [(2.0,)]


def test_duplicate_json_keys_resolve_to_last_value(table, any_json_setting):
    # Synthetic edge cases and deliberately malformed JSON.
    repeated_fields = ", ".join(f'"v": "{i}", "k{i}": 0' for i in range(5000))
    cases = {
        '{"v": "first", "v" : "spaced"}': "spaced",
        r'{"v": "first", "\u0076": "escaped"}': "escaped",
        r'{"v": 1, "": 1, "": 2, "v": "\"v\": \\"}': '"v": \\',
        '{"v": "outer", "w": [{"v": "inner", "v": ":"}]}': "outer",
        '{"v": "first", "v": null}': None,
        "{" + repeated_fields + "}": "4999",
    }
    malformed = [
        '{"v": "a", "v": "b",}',
        '{"v": "a", "v": "b"} 1',
        '{"v": "a" "v": "b"}',
        '{"v": "a", "v": "b\\',
    ]
    parsed_df = json_values.with_parsed_json(
        table("text string", zip([*cases, *malformed])), "text"
    )
    expected = [
        *((text, True, value) for text, value in cases.items()),
        *((text, False, None) for text in malformed),
    ]
    assert_same_rows(
        parsed_df.select(
            "text", "json_valid", json_values.json_string(F.col("json_fields")["v"])
        ),
        expected,
    )


def test_json_extractors_respect_value_types(check):
    def parse_and_extract(extractor):
        return lambda text: extractor(F.parse_json(text))

    check(
        parse_and_extract(json_values.json_string),
        "string",
        [('"5\\n"', "5\n"), ("5", None), ("null", None)],
    )
    check(
        parse_and_extract(json_values.json_boolean),
        "string",
        [("false", False), ('"true"', None), ("1", None)],
    )
    valid_cases = [
        ("2", 2.0),
        ("1e-2", 0.01),
        ('" 2.5 "', 2.5),
        ("true", 1.0),
        ("1" + "0" * 40, 1e40),
    ]
    invalid_inputs = ["null", '"true"', '"1d"', '"Infinity"', "1e999", "[1]", "{}"]
    check(
        parse_and_extract(json_values.json_number),
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(st.text(max_size=2), values, max_size=4),
    max_leaves=8,
)


def reference_parse_json(text):
    """Return whether the text is valid JSON, then its "v" field as string, boolean and finite number, or None if not that type."""
    try:
        document = json.loads(text, parse_int=float)
    except ValueError:
        return False, None, None, None
    value = document.get("v") if isinstance(document, dict) else None
    value = None if value in (INF, -INF) else value
    return True, *[
        value if isinstance(value, value_type) else None
        for value_type in (str, bool, float)
    ]


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(JSON_VALUES, min_size=40, max_size=40))
def test_json_parsing_matches_python_on_corrupted_documents(
    table, any_json_setting, values
):
    # Synthetic input: each generated document, plus every variant with one character deleted.
    documents = [json.dumps({"v": value}, ensure_ascii=False) for value in values]
    texts = {
        *documents,
        *(text[:i] + text[i + 1 :] for text in documents for i in range(len(text))),
    }
    value_col = F.col("json_fields")["v"]
    string_col = json_values.json_string(value_col)
    boolean_col = json_values.json_boolean(value_col)
    number_col = F.when(
        string_col.isNull() & boolean_col.isNull(), json_values.json_number(value_col)
    )
    parsed_df = json_values.with_parsed_json(table("text string", zip(texts)), "text")
    assert_same_rows(
        parsed_df.select("text", "json_valid", string_col, boolean_col, number_col),
        [(text, *reference_parse_json(text)) for text in texts],
    )
