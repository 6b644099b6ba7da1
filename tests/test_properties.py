"""Properties that hold for any input: partitioning independence, roster
shape, posting isolation, duration range, count relations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from support import row_bag
from weighbridge.operators.ledger import post_slices, read_ledger
from weighbridge.plans import attendance, ledgers, sales
from weighbridge.sources.tables import table_reader
from pyspark.sql import types as T


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    lines = table_reader(spark, mid_dir)("invoice_lines")
    one = sales.kpi_by_plant_day(lines.repartition(1))
    many = sales.kpi_by_plant_day(lines.repartition(13, "material_id"))
    assert row_bag(one.collect()) == row_bag(many.collect())


def test_roster_alignment_returns_exactly_the_roster(spark, mid_dir):
    t = table_reader(spark, mid_dir)
    out = ledgers.run_align_to_roster(spark, mid_dir).select("section", "pos", "item")
    roster = t("ledger_rosters").filter(F.col("section") == "Dump (Kg)")
    assert row_bag(out.collect()) == row_bag(roster.collect())


def test_posting_a_day_touches_only_that_slice(spark, small_dir, tmp_path):
    t = table_reader(spark, small_dir)
    rosters = t("ledger_rosters")
    path = str(tmp_path / "ledger")
    days = F.array(F.lit(dt.date(2026, 3, 18)), F.lit(dt.date(2026, 3, 19)))
    staged = (rosters.filter(F.col("section").isin("Defect (Kg)", "Dump (Kg)"))
              .withColumn("day", F.explode(days))
              .select("section", "day", "pos", "item", F.lit(-1).cast("decimal(28,3)").alias("value")))
    post_slices(staged, path)
    posted = ledgers.post_defect_ledger(t("invoice_lines"), rosters, path, dt.date(2026, 3, 19))
    once = row_bag(read_ledger(spark, path, T.DecimalType(28, 3)).collect())
    ledgers.post_defect_ledger(t("invoice_lines"), rosters, path, dt.date(2026, 3, 19))
    twice = row_bag(read_ledger(spark, path, T.DecimalType(28, 3)).collect())
    assert once == twice
    expected = row_bag(staged.filter(~((F.col("section") == "Defect (Kg)")
                                       & (F.col("day") == dt.date(2026, 3, 19)))).collect())
    expected.update(row_bag(posted.collect()))
    assert once == expected


def test_durations_lie_within_a_day(spark, mid_dir):
    sheet = attendance.run_daily_timesheet(spark, mid_dir)
    for r in sheet.select("market_duration", "depot_duration").distinct().collect():
        for text in r:
            h, m, s = (int(x) for x in text.split(":"))
            assert 0 <= h < 24 and 0 <= m < 60 and 0 <= s < 60


def test_customer_days_at_least_unique_customers(spark, mid_dir):
    out = sales.run_salesman_unique_customers(spark, mid_dir)
    names = out.groupBy("salesman_id").agg(F.count(F.lit(1)).alias("n"))
    single = out.join(names.filter("n = 1"), "salesman_id")
    assert single.filter(F.col("unique_customers") > F.col("customers")).count() == 0


def test_salesman_days_sum_to_salesman_totals(spark, mid_dir):
    daily = sales.run_kpi_by_salesman_day(spark, mid_dir)
    total = sales.run_kpi_by_salesman(spark, mid_dir)
    summed = sales.sum_daily(daily, ["salesman_id", "salesman_name"])
    assert row_bag(summed.collect()) == row_bag(total.collect())


def test_union_keeps_duplicates_and_pads_missing_columns(spark):
    from weighbridge.operators.columns import union_extracts
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    b = spark.createDataFrame([("y", 2)], "v string, id int")
    c = spark.createDataFrame([(3,)], "id int")
    rows = sorted(tuple(r) for r in union_extracts([a, b, c]).collect())
    assert rows == sorted([(1, "x"), (1, "x"), (2, "y"), (3, None)], key=str)


def test_conform_columns_orders_renames_and_copies(spark):
    from weighbridge.operators.columns import conform_columns
    df = spark.createDataFrame([(1, "a", 5)], "id int, name string, amount int")
    out = conform_columns(df, {"amount": "amount", "copy_of_amount": "amount", "label": "name",
                               "twice": F.col("amount") * 2})
    assert out.columns == ["amount", "copy_of_amount", "label", "twice"]
    assert tuple(out.first()) == (5, 5, "a", 10)


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from weighbridge.plans import ingest
    jobs = [ledgers.run_wastage_ledger, ledgers.run_material_wastage_daily,
            attendance.run_daily_timesheet, ingest.run_ingest_wastage_records,
            ledgers.run_ledger_day_labels]
    utc = [row_bag(job(spark, small_dir).collect()) for job in jobs]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shifted = [row_bag(job(spark, small_dir).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc
