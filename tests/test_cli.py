import json
from datetime import datetime, timedelta, timezone

from fraudlens import cli
from fraudlens.plans import monitoring
from fraudlens.plans.training import train_and_select
from tests.odd_tables import timestamp_at, write_table
from tests.quick_models import select_trainer


def test_options_match_job_parameters():
    path_args = "--log-path a --baseline-path b --raw-path c --folder d"
    command = (
        f"check-drift {path_args} --check-time 2025-04-01 --lookback 1d --empirical"
    )
    options = cli.build_parser().parse_args(command.split())
    assert options.job is monitoring.check_drift
    assert options.check_time == datetime(2025, 4, 1, tzinfo=timezone.utc)
    assert (options.lookback, options.threshold, options.empirical) == (
        timedelta(days=1),
        0.25,
        True,
    )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__.replace("_", "-") in help_text for job in cli.JOBS)


def test_end_to_end_from_data_generation_to_monitoring(
    spark, tmp_path, monkeypatch, capsys
):
    def run_cli(command):
        cli.main(command.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    run_cli("generate-transactions --rows 2000 --output-path ~/raw")
    run_cli(
        "build-feature-table --input-path ~/raw --output-path ~/features --one-line-rows"
    )
    assert "grocery" in run_cli(
        "report-fraud-rates --features-path ~/features --results-path ~/report"
    )
    run_cli(
        "snapshot-baseline --features-path ~/features --baseline-path ~/baseline.json --approximate"
    )

    train_and_select(
        spark,
        f"{tmp_path}/raw",
        f"{tmp_path}/job",
        trainers=select_trainer("logistic_regression"),
    )
    assert "Approved" in run_cli("review-version --folder ~/job --model-version 1")
    assert "stable" in run_cli("deploy-canary --folder ~/job --model-version 1")
    high_risk_body = json.dumps(
        {"amount_log": 7, "txn_count_last_hour": 6, "distance_from_home_km": 450}
    )
    requests = [
        (i, timestamp_at(i), "/invocations", "canary", high_risk_body)
        for i in range(40)
    ]
    write_table(tmp_path / "requests", "score_requests", requests)
    assert "true" in run_cli(
        "serve-requests --requests-path ~/requests --registry-path ~/job/registry --folder ~/job"
    )

    path_args = "--log-path ~/job/prediction_log --baseline-path ~/baseline.json --raw-path ~/raw --folder ~/job"
    assert "drift_detected" in run_cli(
        f"check-drift {path_args} --check-time 2025-03-31T01:00"
    )
    assert "red" in run_cli(f"backfill-drift {path_args}")
    expire_command = "expire-predictions --source-path ~/job/prediction_log --table-path ~/swept --sweep-time"
    assert run_cli(f"{expire_command} 2025-04-30T00:00:38").count("prediction-") == 2

    for second in (4, 9):
        run_cli(
            f"sweep-prediction-log --table-path ~/job/prediction_log --sweep-time 2025-04-30T00:00:0{second}"
        )
    assert " 31|" in run_cli(f"check-drift {path_args} --check-time 2025-03-31T01:00")
