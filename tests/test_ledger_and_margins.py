"""Hand-worked cases of restated ledgers, margins, reconciled orders, cohorts and forecasts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from builders import invoice_lines, punches, table
from weighbridge import schemas
from weighbridge.plans import attendance, customers, demand, margins, orders, rebuild, sales, secondary

MARCH = [dt.date(2026, 3, d) for d in range(32)[1:]]


def _at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def _wastage(spark, rows):
    return table(spark, schemas.WASTAGE_RECORDS, [
        (i, plant, ts, item, Decimal(kg), None, "clerk", recorded)
        for i, (plant, ts, item, kg, recorded) in enumerate(rows)])


def test_a_late_credit_and_a_late_line_restate_their_cells(spark):
    sold = {"material_id": "D1", "material_name": "Tomato defect", "invoice_ts": "2026-03-10 08:00:00"}
    lines = invoice_lines(spark, [
        {**sold, "weight_kg": 10, "amount": 30, "loaded_at": _at(10)},
        {**sold, "weight_kg": -4, "amount": -12, "loaded_at": _at(12, 23)},
        {**sold, "invoice_ts": "2026-03-11 08:00:00", "weight_kg": 5, "amount": 20, "loaded_at": _at(20)}])
    records = _wastage(spark, [("P109", _at(10), "M9", "2.5", _at(13, 0)), ("P101", _at(10), "M9", "1", _at(12))])
    rosters = table(spark, schemas.LEDGER_ROSTERS, [
        ("Defect (Kg)", 1, "D1"), ("Defect (Kg)", 2, "D1"), ("Dump (Kg)", 1, "M9"),
        *[(s, 1, "Veg") for s in secondary.PNL_SECTIONS]])
    sheets = (table(spark, schemas.CATEGORY_MAP, [("D1", "Tomato defect", "Veg")]),
              table(spark, schemas.DEFECT_BRIDGE, [("D1", "M1", "Tomato")]),
              table(spark, schemas.PURCHASE_PRICES, [("M1", "2")]))
    rows = rebuild.ledger_restatement(lines, records, *sheets, rosters, MARCH[0], MARCH[-1]).collect()
    got = {(r.section, r.day.day, r.pos): (int(r.posted), int(r.current), float(r.difference)) for r in rows}
    assert got == {
        # the credit arrived on the 12th, in time for the defect section of the 12th only
        ("Secondary Sales (kg)", 10, 1): (10, 6, -4.0), ("Secondary Sales (value)", 10, 1): (30, 18, -12.0),
        ("Secondary Sales COGS", 10, 1): (20, 12, -8.0),
        ("Defect (Kg)", 13, 1): (0, 5, 5.0), ("Defect (Kg)", 13, 2): (0, 5, 5.0),
        ("Secondary Sales (kg)", 11, 1): (0, 5, 5.0), ("Secondary Sales (value)", 11, 1): (0, 20, 20.0),
        ("Secondary Sales COGS", 11, 1): (0, 10, 10.0),
        ("Dump (Kg)", 12, 1): (1, 3, 2.5)}


def test_a_period_that_ends_before_it_starts_is_refused(spark, small_dir):
    with pytest.raises(ValueError, match="before it starts"):
        rebuild.run_ledger_rebuild(spark, small_dir, "2026-03-02", "2026-03-01")


@pytest.mark.parametrize("first, last", [("2026-02-10", "2026-02-12"), ("2026-03-20", "2026-03-20")])
def test_rebuilt_cells_do_not_depend_on_the_period(spark, small_dir, first, last):
    short = {tuple(r) for r in rebuild.run_ledger_rebuild(spark, small_dir, first, last).collect()}
    whole = {tuple(r) for r in rebuild.run_ledger_rebuild(spark, small_dir).collect()}
    assert short == {r for r in whole if first <= r[1].isoformat() <= last}


def _margin_inputs(spark):
    lines = invoice_lines(spark, [
        {"material_id": "M1", "weight_kg": 10, "amount": 50, "invoice_ts": "2026-03-02 08:00:00"},
        {"material_id": "M1", "weight_kg": 8, "amount": 48, "invoice_ts": "2026-03-09 08:00:00"},
        {"material_id": "D1", "weight_kg": 3, "amount": 6, "invoice_ts": "2026-03-09 08:00:00"},
        {"material_id": "D2", "weight_kg": 2, "amount": 5, "invoice_ts": "2026-03-09 08:00:00"},
        {"material_id": "M1", "weight_kg": 1, "amount": 1, "invoice_ts": "2026-03-15 08:00:00"}])
    records = _wastage(spark, [("P101", _at(9), "M1", "1.5", _at(9)), ("P101", _at(9), None, "9", _at(9))])
    master = table(spark, schemas.MATERIAL_MASTER,
                   [(m, m, "Goods", "Veg", "kg", None, "A", "on", None, _at(1), _at(1)) for m in ("M1", "D1")])
    # D1 has two bases of equal price, D2 one base with two prices
    bridge = table(spark, schemas.DEFECT_BRIDGE, [("D1", "M1", "x"), ("D1", "M3", "x"), ("D2", "M2", "x")])
    prices = table(spark, schemas.PURCHASE_PRICES,
                   [("M1", "4"), ("M1", " 4.0 "), ("M3", "4"), ("M3", "n/a"), ("M2", "1"), ("M2", "2"), ("D1", "99")])
    return lines, records, master, bridge, prices


def test_two_prices_for_one_base_make_the_cost_unknown(spark):
    rows = margins.gross_margin_daily(*_margin_inputs(spark)).filter("day = DATE '2026-03-09'").collect()
    got = {r.sub_category: tuple(map(float, r[3:])) for r in rows}
    assert got == {"Veg": (11, 54, 1.5, 44, 6, 0, 4), None: (2, 5, 0, 0, 0, 2, 5)}


def test_the_change_in_margin_splits_into_its_causes(spark):
    rows = margins.margin_change_weekly(*_margin_inputs(spark)).collect()
    got = {(r.week.day, r.sub_category): tuple(map(float, r[3:])) for r in rows}
    # M1: 1 kg less at 5 and 4 cents less 4 of cost, then a lower price; D1 and D2 are new
    assert got == {(9, "Veg"): (-1.0, 4.0, -6.0, -6.0, -9.0), (9, None): (0.0, 0.0, 5.0, 0.0, 5.0)}


def test_each_kind_of_disagreement_between_orders_and_sales(spark):
    fields = schemas.ORDER_LINES_RAW.fieldNames()
    rows = [("SO1", "I1", 10), ("SO2", "I2", 7), ("SO3", None, 9), ("SO4", "I4", None), ("so5", "I5", 1), (" ", "I6", 3)]
    raw = table(spark, schemas.ORDER_LINES_RAW, [
        tuple({"order_number": n, "invoice_number": i, "invoice_amount": a and Decimal(a)}.get(f) for f in fields)
        for n, i, a in rows])
    lines = invoice_lines(spark, [{"order_no": n, "amount": a} for n, a in
                                  [("SO1", 4), ("SO1", 6), ("SO2", 5), ("SO3", 9), ("SO5", 1), ("", 8)]])
    got = {r.order_no: (r.issue, r.order_amount, r.sales_amount, r.difference)
           for r in orders.order_invoice_reconciliation(raw, lines).collect()}
    assert got == {"SO2": ("amount_differs", 7, 5, -2), "SO3": ("sales_only", None, 9, 9), "SO4": ("orders_only", 0, None, 0),
                   "so5": ("orders_only", 1, None, -1), "SO5": ("sales_only", None, 1, 1)}


def test_a_customer_of_two_plants_is_in_two_cohorts(spark):
    visits = [("P101", "C1", 2), ("P101", "C1", 17), ("P101", "C2", 8), ("P109", "C1", 9), ("P101", " ", 2)]
    lines = invoice_lines(spark, [{"plant": p, "customer_id": c, "invoice_ts": f"2026-03-{d:02d}T10:00:00Z"}
                                  for p, c, d in visits])
    got = {(r.plant, r.cohort_week.day, r.weeks_since): (r.customers, r.cohort_size, r.retention)
           for r in customers.customer_retention_weekly(lines).collect()}
    assert got == {("P101", 2, 0): (2, 2, 1.0), ("P101", 2, 2): (1, 2, 0.5), ("P109", 9, 0): (1, 1, 1.0)}


def test_prior_salesman_counts_ignore_the_name(spark):
    lines = invoice_lines(spark, [{"salesman_name": name, "order_no": f"SO{i}", "invoice_ts": f"2026-03-{d:02d} 10:00:00"}
                                  for i, (name, d) in enumerate([("Old name", 8), ("New name", 8), ("New name", 15)])])
    managers = table(spark, schemas.SALESMAN_MANAGERS, [])
    row = sales.weekly_overview(lines, managers).filter("level = 'salesman'").first()
    assert (row.name, row.customers_prior, row.orders_prior) == ("New name", 1, 2)


@pytest.mark.parametrize("as_of", ["2026-02-12", "2026-03-25"])
def test_forecasts_beat_plain_averages_and_do_not_look_ahead(spark, mid_dir, as_of):
    run_day = dt.date.fromisoformat(as_of)
    lines = spark.read.parquet(f"{mid_dir}/invoice_lines.parquet")
    past = lines.filter(lines.invoice_ts < as_of)
    sold, bought, first = {}, set(), run_day
    for r in lines.dropDuplicates(["line_id"]).collect():
        if r.plant in ("P101", "P102") and r.invoice_ts:
            day = dt.date.fromisoformat(r.invoice_ts[:10])
            first = min(first, day)
            key = (r.plant, r.material_id, day)
            sold[key] = sold.get(key, 0.0) + float(r.weight_kg or 0)
            bought.add((r.plant, r.customer_id, (day - run_day).days // 7))

    forecast = demand.demand_forecast_daily(lines, as_of).collect()
    assert sorted(forecast) == sorted(demand.demand_forecast_daily(past, as_of).collect())
    means = {}
    for (plant, item, day), kg in sold.items():
        if day < run_day:
            means[plant, item] = means.get((plant, item), 0) + kg / (run_day - first).days
    actual = [sold.get((r.plant, r.material_id, r.day), 0.0) for r in forecast]
    error = sum((r.kg_forecast - a) ** 2 for r, a in zip(forecast, actual, strict=True))
    plain = sum((means[r.plant, r.material_id] - a) ** 2 for r, a in zip(forecast, actual, strict=True))
    assert len(forecast) == 7 * len(means) and error < plain and min(r.kg_forecast for r in forecast) >= 0

    chances = customers.customer_order_forecast(lines, as_of).collect()
    assert sorted(chances) == sorted(customers.customer_order_forecast(past, as_of).collect())
    share = sum((r.plant, r.customer_id, -1) in bought for r in chances) / len(chances)
    came = [(r.plant, r.customer_id, 0) in bought for r in chances]
    assert sum((r.p_order - c) ** 2 for r, c in zip(chances, came, strict=True)) < 1.02 * sum((share - c) ** 2 for c in came)
    assert len({r.p_order for r in chances}) > 1


def test_night_and_split_shifts_pair_with_their_own_exits(spark):
    entry, exit_, market, depot = "Entrée", "Sortie", "Marché", "Dépôt"
    rows = [(9, "Ana", "01/03/2026", "22:00:00", entry, market), (2, "Ana", "02/03/2026", "06:00:00", exit_, market),
            (3, "Ana", "02/03/2026", "09:00:00", entry, market), (4, "Ana", "02/03/2026", "09:00:05", entry, market),
            (5, "Ana", "02/03/2026", "10:00:00", exit_, market), (6, "Ana", "02/03/2026", "10:00:03", exit_, market),
            (7, "Ana", "03/03/2026", "08:00:00", entry, depot), (8, "Ana", "04/03/2026", "08:00:00", exit_, depot)]
    table_ = punches(spark, [(*r, None) for r in rows])
    got = {(r.entry_seq, r.exit_seq, r.seconds) for r in attendance.work_shifts(table_).collect()}
    assert got == {(9, 2, 8 * 3600), (4, 5, 3595)}
    assert {r.seq for r in attendance.unpaired_punches(table_).collect()} == {3, 6, 7, 8}
