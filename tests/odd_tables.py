"""Small, shuffled input tables made up mostly of edge cases, each skewed by one hot key.

All data is synthetic, including the names, the log lines and the malformed JSON.
"""

import json
import math
import os
import random
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fraudlens.frames import to_struct_type
from fraudlens.schemas import FEATURES, MERCHANT_CATEGORIES, TABLES

NAN, INF = math.nan, math.inf
MIDNIGHT = datetime(2025, 3, 31, tzinfo=timezone.utc)

EDGE_CASE_STRINGS = [
    None,
    "",
    " gas",
    "Grocery",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "#x",
    "a\\",
]
EDGE_CASE_STRINGS += ["é", "\uffff", "😀", '""']
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"title": "x"}]',
    "{",
    "{} x",
    "{}{}",
    "{},{}",
    "[1] ]",
]
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    "false",
    '"true"',
    '" 2 "',
    '"1e1"',
    '"+.5"',
    '"1d"',
    '"NaN"',
    '""',
]
EDGE_CASE_JSON_VALUES += ["[1]", "{}", "2.5", "3.0"]
EDGE_CASE_TITLES = [
    '"a"',
    '" b\\t"',
    '"\\u3000c d\\ufeff"',
    '"\\u0085"',
    '"\\u00a0\\n"',
    '""',
]
EDGE_CASE_TITLES += ["null", "5", '["x"]', '"true"']
EDGE_CASE_DONE_VALUES = ["true", "true", "false", '"true"', "1", "null"]


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``, the reference time for the test data."""
    return MIDNIGHT + timedelta(seconds=seconds)


def _format_json_object(pairs) -> str:
    return "{" + ", ".join(f'"{key}": {value}' for key, value in pairs) + "}"


def _maybe_edge_case(draw: random.Random, default, *edge_cases, chance=0.05):
    return draw.choice(edge_cases) if draw.random() < chance else default


def _card_transactions(draw):
    event_times = [
        timestamp_at(-day * 86400 + offset)
        for day in (10, 11, 16)
        for offset in (0, 1e-6, -1e-6, 4000.5)
    ]
    for i in range(700):
        is_fraud = draw.random() < 0.2
        yield (
            _maybe_edge_case(
                draw, f"t{i // 2}", "hot", "hot", "hot", "", " t1", chance=0.35
            ),
            _maybe_edge_case(
                draw,
                round(draw.lognormvariate(3 + is_fraud, 1), 2),
                None,
                NAN,
                INF,
                -1.0,
                -0.5,
                0.0,
                1e300,
            ),
            _maybe_edge_case(draw, draw.randrange(24), None, -1, 24),
            _maybe_edge_case(
                draw,
                draw.choice(MERCHANT_CATEGORIES[:5]),
                *EDGE_CASE_STRINGS,
                chance=0.3,
            ),
            _maybe_edge_case(
                draw,
                draw.choice([0, 0, 0, 1, 3]) + 2 * is_fraud,
                None,
                1000,
                chance=0.02,
            ),
            _maybe_edge_case(
                draw, round(draw.expovariate(0.02), 1), None, NAN, INF, -INF, 100.0
            ),
            _maybe_edge_case(draw, draw.randrange(1, 3000), None, -1, 29, 30),
            _maybe_edge_case(draw, int(is_fraud), None, 2, -1),
            _maybe_edge_case(draw, draw.choice(event_times), None),
        )


def _score_requests(draw):
    for request_id in range(400):
        feature_names = [
            name for name in (*FEATURES, "merchant_pharmacy") if draw.random() > 0.02
        ]
        pairs = [
            (name, _maybe_edge_case(draw, draw.randrange(3), *EDGE_CASE_JSON_VALUES))
            for name in feature_names
        ]
        pairs += [
            (
                draw.choice([*feature_names, "AMOUNT_LOG", "note"]),
                draw.choice(EDGE_CASE_JSON_VALUES),
            )
        ] * (draw.random() < 0.3)
        body = _maybe_edge_case(
            draw, _format_json_object(pairs), "{}", *INVALID_JSON_OBJECTS, chance=0.15
        )
        route = _maybe_edge_case(
            draw, draw.choice(["/predict", "/invocations"]), "/health", "/Predict"
        )
        yield request_id, timestamp_at(draw.uniform(-9e4, 8e4)), route, draw.choice(
            ["stable", "canary", "Canary"]
        ), body


def _prediction_log(draw):
    invalid_timestamps = [
        None,
        "soon",
        "2025-03-31 19:00:00Z",
        "2025-03-31T19:00:00",
        "2025-02-30T00:00:00Z",
    ]
    boundary_timestamps = [
        "2025-03-31T18:00:00Z",
        "2025-04-01T00:00:00Z",
        "2025-03-31T23:59:59.9999999999Z",
    ]
    edge_case_numbers = [
        None,
        "nan",
        "inf",
        "None",
        "1d",
        "1e999",
        "",
        " 3 ",
        "+1e0",
        ".5",
        "2.",
        "\t1",
    ]
    for i, start_hour in enumerate(
        [18] * 150 + [12] * 30 + [6] * 29 + [-6] * 40 + [-30] * 40
    ):
        tz = timezone(timedelta(hours=draw.choice([0, 2, -11, 14])))
        timestamp = (
            timestamp_at(start_hour * 3600 + draw.uniform(0, 21599))
            .astimezone(tz)
            .isoformat()
        )
        if start_hour == 18:
            timestamp = _maybe_edge_case(
                draw, timestamp, *invalid_timestamps, *boundary_timestamps, chance=0.2
            )
        score = _maybe_edge_case(
            draw,
            draw.choice(["0", "0.3", "0.5", "1.0", f"{draw.random():.6f}"]),
            "1.5",
            *edge_case_numbers,
        )
        boundary_values = ["0", "0.5", "0.49999999999999994", "4"]
        feature_values = [
            _maybe_edge_case(draw, draw.choice(boundary_values), *edge_case_numbers)
            for _ in FEATURES
        ]
        expiry = draw.choice([None, 1745744399, 1745744400, 1745744401])
        yield f"p{i}", timestamp, expiry, *(
            [None] * 17 if start_hour == -30 else [score, *feature_values]
        )


def _training_runs(draw):
    for i in range(200):
        model_type = _maybe_edge_case(
            draw, draw.choice(["trees", "net", "Net"]), "", None, "rare", chance=0.2
        )
        metrics = {
            name: _maybe_edge_case(
                draw, draw.randrange(5, 10) / 10, None, NAN, INF, -0.5, 1e-5, chance=0.3
            )
            for name in ("roc_auc", "f1", "lift")
        }
        yield (
            f"run{i:03}",
            draw.choice(
                [
                    "hot",
                    "hot",
                    "hot",
                    "cold",
                    f"group{draw.randrange(25)}",
                    f"group{draw.randrange(25)}",
                ]
            ),
            timestamp_at(-3600 * draw.randrange(30)),
            _maybe_edge_case(draw, f"models/{i}", None, "", chance=0.2),
            _maybe_edge_case(draw, {"model_type": model_type}, {}),
            _maybe_edge_case(draw, metrics, {}),
        )


def _model_registry(draw):
    for i in range(80):
        status = draw.choice(
            ["Approved", "approved", "Rejected", "PendingManualApproval"]
        )
        lineage = draw.choice(["net", None]), f"run{draw.randrange(200):03}"
        metadata = (
            status,
            "x",
            *lineage,
            draw.choice(["0.7", " .8", "nan", "n/a", None]),
            None,
        )
        yield i, f"group{i % 20}", i + 1, timestamp_at(
            -draw.randrange(3)
        ), *metadata, "none", 0, [], [], [], [], 0.0
    features_by_variant = {
        "stable": list(FEATURES),
        "canary": ["merchant_pharmacy", *reversed(FEATURES[1:-1])],
    }
    for version, (variant, feature_names) in enumerate(
        features_by_variant.items(), start=1
    ):
        scales = [
            1000.0 if name == "card_age_days" else 50.0 if name.endswith("_km") else 1.5
            for name in feature_names
        ]
        model_params = (
            feature_names,
            [draw.random() for _ in feature_names],
            scales,
            [draw.uniform(-0.5, 1) for _ in feature_names],
            -1.0,
        )
        metadata = "Approved", "x", "logistic_regression", None, "0.6", None
        yield 100 + version, "card-fraud", version, timestamp_at(
            version
        ), *metadata, variant, 10 - 3 * version, *model_params


def _generate_scrape_times(draw, interval=30):
    jitter = draw.choice([0, 0, 3])
    offsets = [
        second + round(draw.uniform(0, jitter), 3)
        for second in range(-600, 600, interval)
    ]
    offsets += [3540, 3570, 3600, 14400]
    return [
        timestamp_at(second)
        for second in offsets
        if draw.random() > 0.15 and not 100 < second < 100 + 120 * jitter
    ]


def _metric_samples(draw):
    for job, namespace, pod in [
        ("model-stable", "production", "a"),
        ("model-stable", "dev", "b"),
        ("model-canary", "dev-tools", "c"),
        ("shop", None, "d"),
    ]:
        counters = [
            ("http_requests_total", "/predict", status_class, None)
            for status_class in ("2xx", "5xx", "5xxx", None)
        ]
        counters += [("model_fraud_flagged_total", None, None, None)] * (pod == "a")
        histograms = {
            "/predict": ["0.1", "0.5", "1.0", "1", "+Inf", "big"],
            None: ["+Inf"],
            "/x": ["0.1"],
        }
        for route, bounds in histograms.items():
            counters += [
                ("http_request_duration_seconds_bucket", route, None, bound)
                for bound in bounds
            ]
        for metric, route, status_class, bound in counters:
            count = 0.0
            for scrape_time in _generate_scrape_times(draw):
                count = _maybe_edge_case(
                    draw, count + draw.choice([0, 0.5, 4, 30]) * (job != "shop"), 0.0
                )
                value = _maybe_edge_case(draw, count, None, NAN, INF)
                yield metric, job, namespace, pod, route, "POST", status_class, bound, None, scrape_time, value
        for scrape_time in _generate_scrape_times(draw, interval=60):
            cpu_percent = [90.5, 5.0, 70.0, 20.0, 90.5][scrape_time.minute // 4 % 5]
            base_labels = job, namespace, pod, None, None, None, None
            yield "CPUUtilization", *base_labels, None, scrape_time, _maybe_edge_case(
                draw, cpu_percent, None, NAN, INF
            )
            yield "kube_pod_info", *base_labels, None, scrape_time, _maybe_edge_case(
                draw, 1.0, None, NAN, INF, chance=0.3
            )
            published_metric = draw.choice(["PSI", "roc_auc", "f1"])
            dimension = draw.choice(["x", "", None])
            yield published_metric, *base_labels, dimension, scrape_time, draw.choice(
                [0.1, 0.4, NAN]
            )


def _http_requests(draw):
    edge_case_durations = [None, NAN, INF, -INF, 0.0, 0.1, 0.5, 1.0]
    periods = [-3, -2, -1, 0, 1, 4, 5, 10, 11, 12, 22, 23, 60]
    for request_id in range(900):
        job = draw.choice(
            ["hot", "hot", "hot", "calm", "brief", f"job{draw.randrange(4)}"]
        )
        period_start = 300 * draw.choice(periods[:-1] if job == "brief" else periods)
        yield (
            request_id,
            timestamp_at(
                period_start
                + draw.choice([0, 59.999999, 60, 299.999999, draw.uniform(0, 299)])
            ),
            job,
            "production",
            f"pod{draw.randrange(2)}",
            draw.choice(["/predict", None, "none"]),
            "GET",
            _maybe_edge_case(
                draw,
                200,
                None,
                99,
                404,
                500,
                503,
                599,
                600,
                chance=0.05 if job == "calm" else 0.6,
            ),
            (
                None
                if job == "job0"
                else draw.choice([*edge_case_durations, *[draw.expovariate(4)] * 30])
            ),
        )


def _container_logs(draw):
    messages = [
        '"ok\\n"',
        '"x\\nERROR: é"',
        '"\\u0045RROR"',
        '"error"',
        '""',
        "5",
        "null",
        '{"a": "ERROR"}',
    ]
    for line_id in range(300):
        event_time = timestamp_at(draw.uniform(-900, 1800))
        timestamps = [
            f"{event_time:%Y-%m-%dT%H:%M:%S}{suffix}"
            for suffix in ("Z", ".999999999Z", ".1234567891Z", ".5-00:10", "")
        ]
        pairs = [
            ("log", draw.choice(messages)),
            ("stream", draw.choice(['"stdout"', '"stderr"', '"\\u0073tderr"', "2"])),
            ("time", draw.choice([*map(json.dumps, timestamps), "0"])),
            (draw.choice(["log", "Log", "ERROR"]), draw.choice(messages)),
        ]
        json_line = _format_json_object(draw.sample(pairs, draw.choice([3, 4])))
        line = _maybe_edge_case(
            draw, json_line, "ERROR plain", *INVALID_JSON_OBJECTS, chance=0.2
        )
        labels = (
            draw.choice(["hot", "brief"]),
            draw.choice(["production", "preproduction"]),
            f"pod{draw.randrange(3)}",
        )
        yield line_id, event_time + timedelta(seconds=1), *labels, line


def _shop_users(_):
    return [
        (user_id, f" Name {user_id % 3}", "someone@example.com")
        for user_id in range(1, 9)
    ]


def _shop_products(_):
    prices = [89.99, 2.675, 0.0, 0.004999999, 1e-05, 19999.99, NAN, INF, 24.5, 1.005]
    return [
        (product_id, f"Thing {product_id}", price, price != 24.5)
        for product_id, price in enumerate(prices, start=1)
    ]


def _order_requests(draw):
    for request_id in range(300):
        user_id, product_id = (
            draw.choice([1, 1, 1, 1, None, 99, *range(1, 11)]) for _ in range(2)
        )
        yield request_id, timestamp_at(
            draw.randrange(-20, 20) * 3600
        ), user_id, product_id, draw.choice([None, 0, -1, 1, 3, 50_000])


def _task_requests(draw):
    for request_id in range(900):
        pairs = [
            ("title", draw.choice(EDGE_CASE_TITLES)),
            ("done", draw.choice(EDGE_CASE_DONE_VALUES)),
        ]
        pairs += [("title", f'"t{request_id}"'), ("Done", "true")]
        yield (
            request_id,
            timestamp_at(draw.randrange(-100, 60) * 1200),
            draw.choice([1, 1, 1, 1, 2, draw.randrange(3, 40)]),
            draw.choice(
                [
                    "POST",
                    "POST",
                    "POST",
                    "PUT",
                    "PUT",
                    "PUT",
                    "PUT",
                    "GET",
                    "DELETE",
                    "PATCH",
                    "post",
                ]
            ),
            draw.choice(
                [
                    None,
                    0,
                    1,
                    2,
                    draw.randrange(10),
                    draw.randrange(40),
                    draw.randrange(40),
                ]
            ),
            _maybe_edge_case(
                draw,
                _format_json_object(draw.sample(pairs, draw.randrange(5))),
                *INVALID_JSON_OBJECTS,
                chance=0.15,
            ),
        )


def _registry_actions(draw):
    actions = (
        ["approve"] * 4
        + ["deploy_canary"] * 4
        + ["promote"] * 3
        + ["roll_back", "reject"]
    )
    actions += ["Promote", " reject", ""]
    for action_id in range(900):
        group = draw.choice(["card-fraud"] * 4 + ["group1", "group1", "nowhere"])
        versions = [2, 22, 42] if group == "group1" else [1, 2]
        version = _maybe_edge_case(draw, draw.choice(versions), None, 99)
        timestamp = timestamp_at(draw.randrange(-20, 200) * 400)
        site = draw.choice([1, 1, 1, 2, 3])
        yield action_id, timestamp, site, group, version, draw.choice(actions)


_GENERATORS_WITH_DUPLICATES = (
    _registry_actions,
    _card_transactions,
    _score_requests,
    _metric_samples,
    _http_requests,
    _container_logs,
    _order_requests,
    _task_requests,
)
_GENERATORS_WITHOUT_DUPLICATES = (
    _prediction_log,
    _training_runs,
    _model_registry,
    _shop_users,
    _shop_products,
)


@cache
def odd_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table. Where duplicates are allowed, repeat some rows once and one many times."""
    tables = {}
    for generator in (*_GENERATORS_WITH_DUPLICATES, *_GENERATORS_WITHOUT_DUPLICATES):
        draw = random.Random(seed)
        rows = list(generator(draw))
        if generator in _GENERATORS_WITH_DUPLICATES:
            rows += draw.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        draw.shuffle(rows)
        tables[generator.__name__.lstrip("_")] = rows
    return tables


def write_file(
    path: Path, table_name: str, rows: list[tuple], arrival: int = 0
) -> None:
    """Write rows to a Parquet file with an input table's schema. Streams read files in ``arrival`` order."""
    schema = to_arrow_schema(to_struct_type(TABLES[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    os.utime(path, (1_700_000_000 + arrival,) * 2)


def write_table(path: Path, table_name: str, rows: list[tuple], parts: int = 3) -> str:
    """Write rows as a directory of Parquet part files and return its path."""
    for part in range(parts):
        part_rows = rows[len(rows) * part // parts : len(rows) * (part + 1) // parts]
        write_file(path / f"part-{part}.parquet", table_name, part_rows, arrival=part)
    return str(path)
