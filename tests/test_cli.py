"""The command-line runner."""

from __future__ import annotations

from support import row_bag
from weighbridge.__main__ import available_reports, main
from weighbridge.plans import sales


def test_every_job_is_listed():
    jobs = available_reports()
    assert "secondary_sales_pnl" in jobs and "daily_timesheet" in jobs
    assert all(callable(j) for j in jobs.values())


def test_runs_a_report_into_a_folder(spark, small_dir, tmp_path):
    out = str(tmp_path / "kpi")
    assert main(["kpi_by_plant", "--data", small_dir, "--out", out, "--as-of", "2026-03-18"]) == 0
    want = sales.run_kpi_by_plant(spark, small_dir, as_of="2026-03-18")
    assert row_bag(spark.read.parquet(out).collect()) == row_bag(want.collect())
