"""Every report against its reference SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from support import assert_same_rows, duck_views
from weighbridge.plans import (
    approx, attendance, customers, ingest, ledgers, margins, orders, prices, products, quality, rebuild, sales,
    secondary,
)

REPORTS = [
    (secondary, ["secondary_sales_pnl", "secondary_sales_daily", "defect_cost_lines",
                 "secondary_sales_trend", "defect_share_by_subcategory", "unmapped_defect_skus",
                 "defect_price_realisation", "coerce_purchase_prices",
                 "secondary_sales_cost_trend", "secondary_sales_totals", "secondary_sales_cogs"]),
    (ledgers, ["defect_ledger", "wastage_ledger", "ledger_pivot_days", "align_to_roster", "ledger_day_labels",
               "ledger_section_roster", "material_sales_daily", "material_wastage_daily",
               "wastage_by_reason", "wastage_rate_by_material_week",
               "return_rate_by_material_week"]),
    (sales, ["kpi_by_plant", "kpi_by_manager", "kpi_by_subcategory", "kpi_by_salesman_day",
             "kpi_by_salesman", "salesman_unique_customers", "returns_by_material",
             "kpi_by_master_subcategory", "kpi_by_plant_day", "filter_report_params",
             "weekly_overview", "export_ready_table", "kpi_by_manager_day",
             "enrich_manager"]),
    (attendance, ["daily_timesheet", "ingest_punches", "last_punch_per_day", "employee_day_grid",
                  "punch_anomalies", "employee_hours_monthly", "pair_entry_exit",
                  "sort_report_rows", "work_shifts"]),
    (products, ["materials_bought_together", "price_response", "propose_defect_bases"]),
    (orders, ["normalize_order_items", "split_timestamp_text", "order_fill_rate", "order_invoice_reconciliation"]),
    (rebuild, ["ledger_rebuild", "ledger_restatement"]),
    (margins, ["gross_margin_daily", "margin_change_weekly"]),
    (customers, ["customer_retention_weekly"]),
    (ingest, ["ingest_invoice_lines", "ingest_wastage_records", "backfill_previous_month"]),
    (quality, ["duplicate_invoice_lines", "late_invoice_lines", "lookup_key_conflicts",
               "salesman_name_conflicts"]),
    (prices, ["scan_price_archive", "price_changes", "price_in_effect_daily"]),
    (approx, ["top_materials_by_kg"]),
]
CASES = [(m, n) for m, names in REPORTS for n in names]
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck_views(path)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_report_matches_reference_sql(spark, folder, module, name):
    path, con = folder
    df = getattr(module, f"run_{name}")(spark, path)
    assert_same_rows(df, con, getattr(module, f"{name.upper()}_SQL"))
