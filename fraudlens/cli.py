"""CLI for the batch jobs. Options are generated from each job's signature, and help text from its docstring."""

import argparse
import inspect
import re
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from types import UnionType

from pyspark.sql import DataFrame

from fraudlens.plans import (
    evaluation,
    feature_store,
    features,
    monitoring,
    orders,
    retention,
    retraining,
    rollout,
    serving,
    tasks,
    telemetry,
    training,
)
from fraudlens.session import build_session

JOBS = (
    features.generate_transactions,
    features.build_feature_table,
    features.report_fraud_rates,
    feature_store.read_features_as_of,
    training.train_model,
    training.train_and_select,
    evaluation.evaluate_runs,
    rollout.review_version,
    rollout.deploy_canary,
    rollout.promote_canary,
    rollout.roll_back_canary,
    rollout.judge_canary,
    rollout.apply_registry_actions,
    rollout.record_verdict,
    serving.score_transactions,
    serving.serve_requests,
    monitoring.snapshot_baseline,
    monitoring.check_drift,
    monitoring.backfill_drift,
    monitoring.renew_baselines,
    retraining.retrain_on_drift,
    telemetry.ingest_logs,
    telemetry.search_log_table,
    telemetry.watch_error_rate,
    retention.sweep_prediction_log,
    retention.sweep_log_table,
    retention.expire_predictions,
    retention.expire_telemetry,
    orders.take_orders,
    tasks.apply_task_requests,
    tasks.merge_days,
)

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``5m``, ``6h`` or ``1d``."""
    if not (match := re.fullmatch(r"(\d+)([smhd])", text)):
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime: instant,
    timedelta: duration,
}


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add an option for each job parameter of a supported type; other parameters keep their defaults."""
    for parameter in inspect.signature(job).parameters.values():
        option = "--" + parameter.name.replace("_", "-")
        arg_type = parameter.annotation
        if isinstance(arg_type, UnionType):
            arg_type = typing.get_args(arg_type)[0]
        if arg_type is bool:
            subparser.add_argument(option, action="store_true")
        elif arg_type in _ARG_PARSERS and parameter.default is parameter.empty:
            subparser.add_argument(option, type=_ARG_PARSERS[arg_type], required=True)
        elif arg_type in _ARG_PARSERS:
            subparser.add_argument(
                option,
                type=_ARG_PARSERS[arg_type],
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fraudlens", description="Run a job and show the start of its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    job(build_session(), **options).show(truncate=60)
