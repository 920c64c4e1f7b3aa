"""End-to-end CLI tests, from ingestion to teardown."""

from __future__ import annotations

import json

from tests.support import make_json_line, make_lines_df
from wattshed.cli import main


def test_lake_lifecycle_from_deploy_to_teardown(spark, tmp_path, capsys):
    def run_cli(command: str, *args: str) -> str:
        namespace_args = ["--silver-namespace=cli_silver", "--gold-namespace=cli_gold"]
        main([command, str(tmp_path / "lake"), *args, *namespace_args])
        return capsys.readouterr().out

    deliveries = [
        ("2024-01-30 12:00", make_json_line(1, power=6000.0)),
        ("2024-01-20 00:00", make_json_line(2, power=1500.0)),
    ]
    make_lines_df(spark, *deliveries, ("2024-01-20 00:00", "PING")).write.parquet(
        str(tmp_path / "lines")
    )
    now_arg = "--now=2024-01-30T12:30"

    run_cli("deploy")
    run_cli("land", str(tmp_path / "lines"), "--sequence=line_id")
    assert "malformed" in run_cli("quarantine", str(tmp_path / "lines"))
    assert json.loads(run_cli("load", now_arg))["rows_read"] == 1
    assert json.loads(run_cli("backfill", now_arg)) == {
        "rows_read": 3,
        "rows_clean": 2,
        "rows_inserted": 1,
        "event_dates": ["2024-01-30"],
        "changed_dates": ["2024-01-30"],
    }
    assert json.loads(run_cli("stream"))["rows_inserted"] == 0
    assert "0 files replaced" in run_cli("compact", now_arg)
    assert "7.5" in run_cli(
        "sql",
        "SELECT sum(kwh) AS kwh FROM v_hourly_energy",
        "--export=total",
        "--format=csv",
    )
    assert list(tmp_path.glob("lake/results/query-results/total/*.csv"))
    assert run_cli("history").count("append") == 3
    assert [
        path.partition("/landing/")[2] for path in run_cli("expired", now_arg).split()
    ] == [
        "instantaneous/year=2024/month=01/day=20/hour=00",
        "receipts/delivered_date=2024-01-20",
        "errors/error_type=malformed/year=2024/month=01/day=20",
    ]
    run_cli("teardown")
    assert not spark.catalog.tableExists("cli_gold.v_hourly_energy")


def test_plans_can_be_listed_and_run(spark, small_dir, tmp_path, capsys):
    main(["plans"])
    assert "silver_row_count" in capsys.readouterr().out
    main(["plan", "silver_row_count", small_dir, "--output", str(tmp_path / "count")])
    assert spark.read.parquet(str(tmp_path / "count")).first().silver_rows > 0
