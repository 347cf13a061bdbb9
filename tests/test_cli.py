from __future__ import annotations

from datetime import datetime

import pytest

from contractflow import cli
from tests.feeds import EXAMPLES_DIR
from tests.tables import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_run_forwards_run_time_and_writes_output(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "coverage")
    cli.main(
        [
            "run",
            "calendar_coverage",
            "--data",
            small_dir,
            "--run-time",
            "2050-01-01",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path).filter("wanted"), "year"
    ) == [(year,) for year in range(2038, 2053)]


def test_feed_runs_a_contract_file(warehouse, capsys):
    contract_path = str(EXAMPLES_DIR / "fx_daily.json")
    cli.main(
        [
            "feed",
            contract_path,
            "--warehouse",
            warehouse.root,
            "--offline",
            "--run-time",
            "2025-02-01",
        ]
    )
    assert "Example Rates" in capsys.readouterr().out
    assert collect_sorted_rows(warehouse.logs.read("exports")) == [
        ("fx_daily.csv", 62, datetime(2025, 2, 1))
    ]


def test_contract_error_exits_with_message(warehouse):
    with pytest.raises(SystemExit, match="cannot be run"):
        cli.main(
            [
                "feed",
                str(EXAMPLES_DIR / "weather_ports.json"),
                "--warehouse",
                warehouse.root,
                "--offline",
            ]
        )
