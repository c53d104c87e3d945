"""The command line runs a job over a landed folder and writes its result."""

from __future__ import annotations

from conftest import data_dir
from quotehouse.__main__ import job_names, main


def test_cli_writes_job_result(spark, tmp_path):
    assert {"mart_daily_trading", "run_checks", "ingest_prices"} <= set(job_names())
    assert "derive_trades" not in job_names()
    out = str(tmp_path / "checks")
    main(["run_checks", data_dir("sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 60 and {r.status for r in rows} <= {"pass", "fail"}
