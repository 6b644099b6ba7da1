"""Physical plans: no Python evaluation, filters and columns reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from weighbridge.plans import (
    approx, attendance, ingest, ledgers, orders, prices, quality, sales, secondary,
)

JOBS = [secondary.run_secondary_sales_pnl, secondary.run_defect_price_realisation,
        sales.run_weekly_overview, sales.run_kpi_by_plant_day, ledgers.run_defect_ledger,
        ledgers.run_wastage_rate_by_material_week, attendance.run_daily_timesheet,
        orders.run_normalize_order_items, ingest.run_ingest_invoice_lines,
        quality.run_duplicate_invoice_lines, prices.run_price_in_effect_daily,
        approx.run_top_materials_by_kg]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_window_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(sales.run_kpi_by_plant(spark, small_dir))
    assert "GreaterThanOrEqual(invoice_ts,2026-03-13)" in plan
    assert "LessThan(invoice_ts,2026-03-20)" in plan
    assert "In(plant, [P101,P102])" in plan


def test_only_needed_columns_are_read(spark, small_dir):
    plan = _plan(sales.run_kpi_by_plant(spark, small_dir))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("material_name" not in line for line in scan)


@pytest.mark.parametrize("job", JOBS + [attendance.run_employee_day_grid,
                                        attendance.run_employee_hours_monthly],
                         ids=[j.__name__ for j in JOBS] + ["grid", "monthly"])
def test_no_cross_products(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_lookups_are_broadcast(spark, small_dir):
    plan = _plan(secondary.run_secondary_sales_pnl(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 3
