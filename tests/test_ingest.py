"""Batch loads into day-partitioned fact tables: reruns, quarantines, backfills, merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import invoice_lines
from support import row_bag
from weighbridge.functions.dates import wall_clock
from weighbridge.operators.sinks import read_replaced
from weighbridge.plans import ingest
from weighbridge.sources.tables import table_reader


def test_rerunning_a_load_changes_nothing(spark, small_dir, tmp_path):
    lines = table_reader(spark, small_dir)("invoice_lines")
    fact, quarantine = str(tmp_path / "fact"), str(tmp_path / "quarantine")
    ingest.load_invoice_lines(lines, fact, quarantine)
    once = row_bag(ingest.read_fact_lines(spark, fact).collect())
    rejects = row_bag(spark.read.parquet(quarantine).collect())
    ingest.load_invoice_lines(lines, fact, quarantine)
    assert row_bag(spark.read.parquet(quarantine).collect()) == rejects
    assert row_bag(ingest.read_fact_lines(spark, fact).collect()) == once
    assert once == row_bag(ingest.ingest_invoice_lines(lines).collect())


def test_invalid_lines_are_quarantined_with_a_reason(spark):
    lines = invoice_lines(spark, [
        {"invoice_ts": None}, {"invoice_ts": "N/A"}, {"invoice_ts": "2026-02-30 10:00:00"},
        {"weight_kg": None}, {"amount": None}, {"customer_id": "  ", "salesman_id": ""},
        {"invoice_ts": "2026-03-20T25:61:00Z"},
    ])
    typed, quarantine = ingest.typed_invoice_lines(lines)
    reasons = {r.line_id: r.reason for r in quarantine.collect()}
    assert reasons == {1: "missing invoice_ts", 2: "unreadable invoice day",
                       3: "unreadable invoice day", 4: "missing weight_kg", 5: "missing amount"}
    rows = {r.line_id: r for r in typed.collect()}
    assert rows[6].customer_id is None and rows[6].salesman_id is None
    assert rows[6].invoice_time == "10:00:00"
    assert rows[7].invoice_date == dt.date(2026, 3, 20) and rows[7].invoice_time is None


def test_backfill_replaces_only_the_previous_month(spark, small_dir, tmp_path):
    lines = table_reader(spark, small_dir)("invoice_lines")
    fact = str(tmp_path / "fact")
    typed = ingest.ingest_invoice_lines(lines)
    stale = typed.withColumn("weight_kg", F.lit(-1).cast("decimal(18,3)"))
    ingest.write_day_partitions(stale, fact, "invoice_date")
    ingest.load_previous_month(lines, fact, dt.date(2026, 3, 20))
    stored = ingest.read_fact_lines(spark, fact)
    feb = (F.col("invoice_date") >= dt.date(2026, 2, 1)) & (F.col("invoice_date") <= dt.date(2026, 2, 28))
    month = ingest.backfill_previous_month(lines, dt.date(2026, 3, 20))
    kept_feb = stored.filter(feb & F.col("plant").isin("P101", "P102"))
    assert row_bag(kept_feb.collect()) == row_bag(month.collect())
    assert stored.filter(~feb).filter(F.col("weight_kg") != -1).count() == 0


def test_repeated_merge_is_a_no_op(spark, small_dir, tmp_path):
    lines = table_reader(spark, small_dir)("invoice_lines")
    cutoff = wall_clock(dt.datetime(2026, 3, 1))
    fact = str(tmp_path / "fact")
    ingest.write_day_partitions(ingest.ingest_invoice_lines(lines.filter(F.col("loaded_at") < cutoff)),
                                fact, "invoice_date")
    batch = lines.filter(F.col("loaded_at") >= cutoff)
    ingest.merge_invoice_lines(spark, fact, batch)
    once = row_bag(ingest.read_fact_lines(spark, fact).collect())
    ingest.merge_invoice_lines(spark, fact, batch)
    assert row_bag(ingest.read_fact_lines(spark, fact).collect()) == once
    assert once == row_bag(ingest.ingest_invoice_lines(lines).collect())


def test_wastage_load_and_ledger_post(spark, small_dir, tmp_path):
    from pyspark.sql import types as T
    from weighbridge.operators.ledger import read_ledger
    from weighbridge.plans import ledgers

    t = table_reader(spark, small_dir)
    table, quarantine = str(tmp_path / "wastage"), str(tmp_path / "wastage_quarantine")
    ingest.load_wastage_records(t("wastage_records"), table, quarantine)
    ingest.load_wastage_records(t("wastage_records"), table, quarantine)
    stored = spark.read.parquet(table).select(*ingest.ingest_wastage_records(t("wastage_records")).columns)
    assert row_bag(stored.collect()) == row_bag(ingest.ingest_wastage_records(t("wastage_records")).collect())
    ledger = str(tmp_path / "ledger")
    posted = ledgers.post_wastage_ledger(t("wastage_records"), t("ledger_rosters"), ledger,
                                         dt.date(2026, 3, 20))
    assert row_bag(read_ledger(spark, ledger, T.DecimalType(28, 3)).collect()) == row_bag(posted.collect())


def test_order_export_replaces_the_previous_one(spark, small_dir, tmp_path):
    from weighbridge.plans import orders
    raw = table_reader(spark, small_dir)("order_lines_raw")
    path = str(tmp_path / "export")
    orders.export_order_items(orders.normalize_order_items(raw, dt.date(2026, 3, 13)), path)
    latest = orders.normalize_order_items(raw, dt.date(2026, 3, 20))
    orders.export_order_items(latest, path)
    assert row_bag(read_replaced(spark, path).collect()) == row_bag(latest.collect())


def _stored(spark, path):
    return sorted((r.line_id, r.plant, str(r.invoice_date)) for r in ingest.read_fact_lines(spark, path).collect())


def test_late_lines_add_to_their_day_and_moved_lines_appear_once(spark, tmp_path):
    fact, quarantine = str(tmp_path / "fact"), str(tmp_path / "quarantine")
    ingest.load_invoice_lines(invoice_lines(spark, [{"line_id": 1}]), fact, quarantine)
    ingest.load_invoice_lines(invoice_lines(spark, [{"line_id": 2}]), fact, quarantine)
    assert _stored(spark, fact) == [(1, "P101", "2026-03-20"), (2, "P101", "2026-03-20")]
    moved = invoice_lines(spark, [{"line_id": i, "invoice_ts": "2026-03-21 08:00:00"} for i in (1, 2)])
    for _ in range(2):
        ingest.merge_invoice_lines(spark, fact, moved, quarantine)
        assert _stored(spark, fact) == [(1, "P101", "2026-03-21"), (2, "P101", "2026-03-21")]


def test_backfill_keeps_other_plants(spark, tmp_path):
    fact = str(tmp_path / "fact")
    lines = invoice_lines(spark, [{"line_id": i, "plant": p, "invoice_ts": "2026-02-10 09:00:00"}
                                  for i, p in ((1, "P101"), (2, "P109"))])
    ingest.load_invoice_lines(lines, fact, str(tmp_path / "quarantine"))
    ingest.load_previous_month(lines, fact, dt.date(2026, 3, 20))
    assert [x[:2] for x in _stored(spark, fact)] == [(1, "P101"), (2, "P109")]


def test_a_merged_batch_is_computed_once(spark, tmp_path):
    fact = str(tmp_path / "fact")
    lines = invoice_lines(spark, [{"line_id": i} for i in (1, 2, 3)])
    ingest.merge_invoice_lines(spark, fact, lines)
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    ingest.merge_invoice_lines(spark, fact, lines.mapInArrow(counted, lines.schema))
    assert computed.value == 3 and len(_stored(spark, fact)) == 3
