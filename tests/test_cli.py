import pandas as pd

from ebbline import cli


def test_cli_options_match_job_parameters():
    args = cli.build_parser().parse_args(
        ["churn_horizon_sweep", "in", "--horizons-hours", "6", "12"]
    )
    assert (args.data_dir, args.horizons_hours, args.lookback_hours) == (
        "in",
        [6, 12],
        24,
    )
    args = cli.build_parser().parse_args(
        ["flatten_events", "in", "--out-dir", "out", "--strict"]
    )
    assert (args.out_dir, args.strict) == ("out", True)


def test_runs_job_with_options_and_saves_result(
    spark, data_dirs, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "days")
    cli.main(
        [
            "net_deposits_daily",
            data_dirs["sf0.001"],
            "--outflows",
            "deposit_money",
            "--save",
            output_path,
        ]
    )
    daily_pdf = pd.read_parquet(output_path)
    assert daily_pdf.inflow_usd.sum() > 0 and (daily_pdf.net_usd == 0).all()
