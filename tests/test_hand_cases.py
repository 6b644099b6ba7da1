"""Hand-worked cases: expected values worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import invoice_lines, punches, table
from weighbridge import schemas
from weighbridge.plans import attendance, sales, secondary

ENTRY, EXIT, MARKET, DEPOT = "Entrée", "Sortie", "Marché", "Dépôt"


def _pnl_inputs(spark, extra_prices=()):
    lines = invoice_lines(spark, [
        {"material_id": "D1", "material_name": "Tomato Defect", "weight_kg": 10, "amount": 30},
        {"material_id": "D2", "material_name": "onion DEFECT", "weight_kg": 4, "amount": 8},
        {"material_id": "D3", "material_name": "Apple defective", "weight_kg": 5, "amount": 20},
        {"material_id": "D4", "material_name": "Mint Defect", "weight_kg": 7, "amount": 14},
        {"material_id": "M1", "material_name": "Tomato", "weight_kg": 100, "amount": 500},
    ])
    cmap = table(spark, schemas.CATEGORY_MAP, [
        ("D1", "Tomato Defect", "Veg"), ("D2", "onion DEFECT", "Veg"),
        ("D3", "Apple defective", "Fruit"), ("M1", "Tomato", "Veg")])
    bridge = table(spark, schemas.DEFECT_BRIDGE, [
        ("D1", "M1", "Tomato"), ("D2", "M2", "Onion"), ("D4", "M4", "Mint")])
    prices = table(spark, schemas.PURCHASE_PRICES,
                   [("M1", "2.50"), ("M2", "1,5"), ("M4", "1.00"), *extra_prices])
    rosters = table(spark, schemas.LEDGER_ROSTERS, [
        (section, pos, item)
        for section in secondary.PNL_SECTIONS
        for pos, item in enumerate(["Fruit", "Herbs", "Veg"], start=1)])
    return lines, cmap, bridge, prices, rosters


def _pnl(spark, extra_prices=()):
    rows = secondary.secondary_sales_pnl(*_pnl_inputs(spark, extra_prices),
                                         as_of=dt.date(2026, 3, 20)).collect()
    by_item = {}
    for r in rows:
        by_item.setdefault(r["item"], {})[r["section"]] = r["value"]
    return {item: tuple(v[s] for s in secondary.PNL_SECTIONS) for item, v in by_item.items()}


def test_secondary_sales_pnl_hand_case(spark):
    got = _pnl(spark)
    assert got == {"Fruit": (5, 20, 0), "Herbs": (0, 0, 0), "Veg": (14, 38, 25)}


def test_repeated_price_row_fans_out(spark):
    got = _pnl(spark, extra_prices=[("M1", "3.00")])
    assert got["Veg"] == (24, 68, 55)


def test_weekly_salesman_case(spark):
    days = [(13, "S1", "C1", "O1", "Salesman Order"), (13, "S1", "C1", "O1", "Salesman Order"),
            (19, "S1", "C1", "O2", "Salesman Order"), (19, "S1", "C2", "O3", "App Order"),
            (14, "S2", "C3", "O4", "Salesman Order"), (12, "S2", "C3", "O5", "Salesman Order"),
            (11, "S1", "C1", "O6", "Salesman Order"), (6, "S3", "C4", "O7", "Salesman Order")]
    lines = invoice_lines(spark, [
        {"invoice_ts": f"2024-03-{d:02d} 09:00:00", "salesman_id": s, "salesman_name": f"Rep {s}",
         "customer_id": c, "order_no": o, "channel": ch} for d, s, c, o, ch in days])
    managers = table(spark, schemas.SALESMAN_MANAGERS, [("S1", "Boss")])
    out = sales.weekly_overview(lines, managers, dt.date(2024, 3, 20))
    rows = {r["key"]: r for r in out.filter("level = 'salesman'").collect()}
    assert set(rows) == {"S1", "S2"}
    s1, s2 = rows["S1"], rows["S2"]
    assert (s1.customers, s1.orders, s1.kg, s1.amount) == (2, 2, 3, 30)
    assert (s1.customers_prior, s1.orders_prior, s1.kg_prior, s1.amount_prior) == (1, 1, 1, 10)
    assert (s2.customers, s2.orders, s2.kg, s2.amount) == (1, 1, 1, 10)
    assert s2.customers_prior is None and s2.kg_prior is None


def test_timesheet_cases(spark):
    d = "05/03/2026"
    p = punches(spark, [
        (1, "E1", d, "08:00:00", ENTRY, MARKET, "08:00"), (2, "E1", d, "16:30:00", EXIT, MARKET, None),
        (3, "E2", d, "09:00:00", ENTRY, MARKET, None), (4, "E2", d, "07:00:00", ENTRY, MARKET, None),
        (5, "E2", d, "12:00:00", EXIT, MARKET, None),
        (6, "E3", d, "08:00:00", ENTRY, MARKET, None), (7, "E3", d, "12:00:00", EXIT, MARKET, None),
        (8, "E3", d, "13:00:00", ENTRY, MARKET, None), (9, "E3", d, "17:00:00", EXIT, MARKET, None),
        (10, "E4", d, "06:00:00", EXIT, DEPOT, None), (11, "E4", d, "22:00:00", ENTRY, DEPOT, "22:00"),
        (12, "E5", d, "8:00:00", ENTRY, MARKET, None),
        (13, "E6", "6/3/2026", "08:00:00", ENTRY, "Autre", "08:01"),
        (14, "E7", "N/A", "08:00:00", ENTRY, MARKET, None),
    ])
    rows = {(r.employee, r.work_date.day): r for r in attendance.daily_timesheet(p).collect()}
    assert len(rows) == 6 * 2  # E1..E6 x 5 and 6 March; E7's punch is unreadable
    e1, e2, e3 = rows[("E1", 5)], rows[("E2", 5)], rows[("E3", 5)]
    assert (e1.market_in, e1.market_out, e1.market_duration) == ("08:00:00", "16:30:00", "08:30:00")
    assert (e2.market_in, e2.market_out, e2.market_duration) == ("07:00:00", "12:00:00", "05:00:00")
    assert (e3.market_in, e3.market_out, e3.market_duration) == ("13:00:00", "17:00:00", "04:00:00")
    e4 = rows[("E4", 5)]
    assert (e4.depot_in, e4.depot_out, e4.depot_duration) == ("22:00:00", "06:00:00", "08:00:00")
    assert e4.recorded_at == "22:00" and e1.recorded_at is None
    e5 = rows[("E5", 5)]
    assert (e5.market_in, e5.market_out, e5.market_duration) == ("8:00:00", None, "00:00:00")
    e6 = rows[("E6", 5)]
    assert (e6.market_in, e6.depot_in, e6.market_duration, e6.recorded_at) == (None, None, "00:00:00", None)
    assert rows[("E6", 6)].recorded_at == "08:01"


def test_decomposed_accent_fills_no_slot(spark):
    # "Entre\u0301e" is the decomposed spelling (e + combining accent); only the
    # composed form fills a slot, and lower case does not either.
    p = punches(spark, [(1, "E1", "05/03/2026", "08:00:00", "Entre\u0301e", MARKET, None),
                        (2, "E1", "05/03/2026", "09:00:00", "entrée", MARKET, None)])
    r = attendance.daily_timesheet(p).collect()[0]
    assert r.market_in is None
    issues = {x.issue for x in attendance.punch_anomalies(p).collect()}
    assert issues == {"no_slot"}


def test_blank_ids_are_not_counted(spark):
    lines = invoice_lines(spark, [
        {"invoice_ts": "2026-03-15 09:00:00", "customer_id": "", "order_no": "SO1"},
        {"invoice_ts": "2026-03-15T09:00:00Z", "customer_id": None, "order_no": "SO2"},
        {"invoice_ts": "2026-03-16T23:30:00.000+01:00", "customer_id": "C1", "order_no": " "},
        {"invoice_ts": None, "customer_id": "C2"},
        {"invoice_ts": "2026-03-20 09:00:00", "customer_id": "C3"},
    ])
    r = sales.kpi_by_plant(lines, dt.date(2026, 3, 20)).collect()
    assert [(x.plant, x.customers, x.orders, x.kg) for x in r] == [("P101", 1, 2, Decimal("3.000"))]


def test_timesheet_report_order_is_by_date_then_employee(spark):
    p = punches(spark, [(1, "E2", "31/03/2026", "08:00:00", ENTRY, MARKET, None),
                        (2, "E1", "1/4/2026", "08:00:00", ENTRY, MARKET, None),
                        (3, "E1", "31/03/2026", "09:00:00", ENTRY, MARKET, None)])
    rows = attendance.sort_report_rows(attendance.daily_timesheet(p)).collect()
    assert [(r.work_date.isoformat(), r.employee) for r in rows] == [
        ("2026-03-31", "E1"), ("2026-03-31", "E2"), ("2026-04-01", "E1"), ("2026-04-01", "E2")]


def test_timesheet_has_no_limit_on_dates(spark):
    from weighbridge.plans import attendance
    days = spark.sql("SELECT date_format(date_add(DATE'2000-01-01', CAST(id AS INT)), 'dd/MM/yyyy') AS d, id FROM range(4001)")
    punches_ = days.selectExpr("id AS seq", "'A' AS employee", "d AS date_text", "'08:00:00' AS time_text",
                               "'Entrée' AS direction", "'Marché' AS site", "CAST(NULL AS STRING) AS recorded_at")
    assert attendance.daily_timesheet(punches_).count() == 4001


def test_daily_plant_trend_counts_over_orders_instead_of_lines(spark, capsys):
    lines = invoice_lines(spark, [{"order_no": "A"}, {"order_no": "A"}, {"order_no": " ", "customer_id": None},
                                  {"order_no": "B", "amount": None}, {"line_id": 4, "order_no": "B", "amount": None}])
    trend = sales.kpi_by_plant_day(lines)
    r = trend.first()
    assert (r.customers, r.orders, str(r.kg), str(r.amount), r.lines) == (1, 2, "4.000", "30.00", 4)
    trend.explain("extended")
    spread = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("Expand [")[1]
    assert "line_id" not in spread.split("Aggregate [")[1].split("]")[0]
