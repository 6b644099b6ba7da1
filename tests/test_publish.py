"""Jobs that write: what is stored equals what is returned, and a second run keeps the table right."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from support import assert_same_rows, duck_views
from weighbridge.operators.sinks import read_replaced, replace_table
from weighbridge.plans import attendance, close, ingest, ledgers, orders, publish, rebuild, sales, secondary


def _rows(df) -> Counter:
    return Counter(map(str, df.select(sorted(df.columns)).collect()))


@pytest.mark.parametrize("job, report", [
    (publish.post_secondary_sales_pnl, secondary.run_secondary_sales_pnl),
    (publish.post_secondary_sales_daily, secondary.run_secondary_sales_daily),
    (publish.post_defect_section, ledgers.run_defect_ledger),
    (publish.post_dump_section, ledgers.run_wastage_ledger),
    (publish.rebuild_ledger, rebuild.run_ledger_rebuild),
    (publish.replace_order_export, orders.run_normalize_order_items),
    (publish.load_punches, attendance.run_ingest_punches),
    (publish.load_sales_lines, ingest.run_ingest_invoice_lines),
    (publish.load_wastage, ingest.run_ingest_wastage_records),
    (publish.load_month_before, ingest.run_backfill_previous_month),
])
def test_a_second_run_changes_nothing(spark, small_dir, tmp_path, job, report):
    target = str(tmp_path / "table")
    expected = report(spark, small_dir)
    for _ in range(2):
        returned = job(spark, small_dir, target=target)
        assert returned.columns == expected.columns
        replaced = job is publish.replace_order_export
        stored = read_replaced(spark, target) if replaced else spark.read.schema(expected.schema).parquet(target)
        assert _rows(returned) == _rows(stored) == _rows(expected)


def test_posting_another_day_keeps_the_first(spark, small_dir, tmp_path):
    target = str(tmp_path / "ledger")
    for day in ("2026-03-19", "2026-03-20"):
        publish.post_secondary_sales_pnl(spark, small_dir, day, target)
        publish.post_defect_section(spark, small_dir, day, target)
    slices = spark.read.parquet(target).select("section", "day").distinct().collect()
    assert len(slices) == 8


def test_overview_tables_hold_only_the_last_run(spark, small_dir, tmp_path):
    for day in ("2026-02-20", "2026-03-20"):
        rows = publish.replace_overview_tables(spark, small_dir, day, str(tmp_path))
    expected = sales.run_weekly_overview(spark, small_dir)
    stored = [read_replaced(spark, str(tmp_path / level)) for level in publish.OVERVIEW_LEVELS]
    assert sum(map(_rows, stored), Counter()) == _rows(rows) == _rows(expected)


def test_timesheet_history_grows_and_rejects_do_not_repeat(spark, mid_dir, tmp_path):
    history, aside = str(tmp_path / "history"), str(tmp_path / "aside")
    for _ in range(2):
        sheet = publish.append_timesheet(spark, mid_dir, history, aside)
    assert spark.read.parquet(history).count() == 2 * sheet.count()
    rejects = spark.read.parquet(aside)
    assert rejects.count() == rejects.select("seq").distinct().count() > 0


def test_a_failed_replacement_leaves_the_old_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_replaced(spark, path)
    for rows in (3, 5):
        replace_table(spark.range(rows), path)
    # the last of four tasks fails after the others have written their rows
    broken = spark.range(0, 40, 1, 4).select(
        F.when(F.col("id") == 39, F.raise_error(F.lit("broken row")).cast("bigint")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        replace_table(broken, path)
    assert sorted(r.id for r in read_replaced(spark, path).collect()) == list(range(5))


def test_rebuilding_a_period_leaves_other_days(spark, small_dir, tmp_path):
    target = str(tmp_path / "ledger")
    whole = publish.rebuild_ledger(spark, small_dir, "2026-02-01", "2026-02-10", target)
    publish.rebuild_ledger(spark, small_dir, "2026-02-09", "2026-02-12", target)
    stored = spark.read.schema(whole.schema).parquet(target)
    assert _rows(stored.filter("day <= DATE '2026-02-10'")) == _rows(whole)
    assert stored.select("day").distinct().count() == 12


def test_the_daily_close_writes_every_target_once(spark, mid_dir, tmp_path):
    def stored():
        read = {name: spark.read.parquet(str(tmp_path / name))
                for name in ("ledger", "punches", "punches-quarantine", "timesheet-history")}
        read |= {level: read_replaced(spark, str(tmp_path / "overview" / level)) for level in publish.OVERVIEW_LEVELS}
        return {name: _rows(df) for name, df in read.items()}

    first = close.daily_close(spark, mid_dir, target=str(tmp_path))
    before = stored()
    again = close.daily_close(spark, mid_dir, target=str(tmp_path))
    assert stored() == before and _rows(first) == _rows(again)
    assert_same_rows(first, duck_views(mid_dir), close.DAILY_CLOSE_SQL)
    assert sum(before["ledger"].values()) == sum(r.rows for r in first.collect() if r.day)
