"""Streaming jobs driven over landed files: results, restarts and closed days."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import invoice_lines, punches
from support import row_bag
from weighbridge.plans import attendance, ingest
from weighbridge.streaming import invoices
from weighbridge.streaming import punches as punch_streams
from weighbridge.streaming.keyed_store import append_unseen, batch_days

ENTRY, EXIT, MARKET = "Entrée", "Sortie", "Marché"


def _drain(start):
    q = start()
    q.awaitTermination()


def test_ingest_stream_deduplicates_across_batches_and_restarts(spark, tmp_path):
    lines = invoice_lines(spark, [{"order_no": f"SO{i}"} for i in range(6)]
                          + [{"weight_kg": None}])
    src = str(tmp_path / "src")
    lines.filter("line_id <= 4").coalesce(1).write.parquet(src)
    # A late copy of line 2 arrives with the second file.
    lines.filter("line_id > 4 OR line_id = 2").coalesce(1).write.mode("append").parquet(src)
    fact, quarantine, ckpt = (str(tmp_path / n) for n in ("fact", "quarantine", "ckpt"))
    start = lambda: invoices.start_invoice_ingest(spark, src, fact, quarantine, ckpt,
                                                  max_files_per_trigger=1)
    _drain(start)
    _drain(start)
    got = ingest.read_fact_lines(spark, fact)
    assert row_bag(got.collect()) == row_bag(ingest.ingest_invoice_lines(lines).collect())
    assert spark.read.parquet(quarantine).count() == 1


def test_drain_adds_nothing_on_restart(spark, tmp_path):
    p = punches(spark, [(1, "E1", "05/03/2026", "08:00:00", ENTRY, MARKET, None),
                        (2, "E1", "05/03/2026", "17:00:00", EXIT, MARKET, None)])
    src, hist, ckpt = (str(tmp_path / n) for n in ("src", "hist", "ckpt"))
    p.write.parquet(src)
    start = lambda: punch_streams.start_punch_drain(spark, src, hist, ckpt)
    _drain(start)
    _drain(start)
    got = punch_streams.read_history(spark, hist)
    want = attendance.daily_timesheet(p).withColumn("batch_id", F.lit(0).cast("bigint"))
    assert row_bag(got.collect()) == row_bag(want.select(*got.columns).collect())


def test_closed_days_equal_batch_timesheet(spark, tmp_path):
    rows = []
    seq = 0
    for day in (3, 4, 5, 6, 7):
        for emp in ("E1", "E2"):
            for t, d in (("08:00:00", ENTRY), ("16:00:00", EXIT)):
                seq += 1
                rows.append((seq, emp, f"{day:02d}/03/2026", t, d, MARKET, t[:5]))
    p = punches(spark, rows)
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    for day in (3, 4, 5, 6, 7):
        p.filter(F.col("date_text") == f"{day:02d}/03/2026").coalesce(1).write.mode("append").parquet(src)
    start = lambda: punch_streams.start_closed_day_timesheet(spark, src, out, ckpt,
                                                             max_files_per_trigger=1)
    _drain(start)
    got = spark.read.parquet(out).select(*attendance.TIMESHEET_COLUMNS)
    closed = attendance.daily_timesheet(p, dense=False).filter(F.dayofmonth("work_date") <= 5)
    assert row_bag(got.collect()) == row_bag(closed.collect())


def test_a_mistyped_year_closes_no_day(spark, tmp_path):
    rows = [(day, "E1", f"{day:02d}/03/2026", "08:00:00", ENTRY, MARKET, None) for day in range(3, 8)]
    wrong = punches(spark, [(99, "E1", "04/03/2062", "08:00:00", ENTRY, MARKET, None)])
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    for row in rows:
        part = punches(spark, [row])
        (part.union(wrong) if row[0] == 4 else part).coalesce(1).write.mode("append").parquet(src)
    _drain(lambda: punch_streams.start_closed_day_timesheet(spark, src, out, ckpt, max_files_per_trigger=1))
    assert sorted(r.work_date.day for r in spark.read.parquet(out).collect()) == [3, 4, 5]
    assert [r.seq for r in punch_streams.punches_dated_ahead(spark, src).collect()] == [99]
    kept, ckpt = str(tmp_path / "ahead"), str(tmp_path / "ahead-ckpt")
    for _ in range(2):
        _drain(lambda: punch_streams.start_dated_ahead_quarantine(spark, src, kept, ckpt))
    assert [r.seq for r in spark.read.parquet(kept).collect()] == [99]


def test_running_totals_count_copies_once_and_read_only_their_days(spark, tmp_path):
    lines = invoice_lines(spark, [{"weight_kg": 2}, {"weight_kg": 3}, {"invoice_ts": "2026-03-21 09:00:00"}])
    src, store, out, ckpt = (str(tmp_path / n) for n in ("src", "store", "out", "ckpt"))
    start = lambda: invoices.start_sales_by_plant_day(spark, src, store, out, ckpt)
    lines.filter("line_id <> 2").coalesce(1).write.parquet(src)
    _drain(start)
    lines.filter("line_id <> 3").coalesce(1).write.mode("append").parquet(src)
    _drain(start)
    _drain(start)
    got = invoices.read_plant_day_totals(spark, out).collect()
    assert sorted((r.day.day, r.lines, float(r.kg)) for r in got) == [(20, 2, 5.0), (21, 1, 1.0)]
    assert len(list((tmp_path / "store-deltas").glob("day=*/batch_id=*"))) == 3


def test_replaying_a_batch_records_the_same_new_keys(spark, tmp_path):
    from weighbridge.streaming.invoices import LINE_STORE
    from weighbridge.streaming.keyed_store import read_or_empty, record_new_keys

    store = str(tmp_path / "store")
    first = invoice_lines(spark, [{"order_no": f"SO{i}"} for i in range(4)]).select(
        "line_id", "plant", "weight_kg", "amount", F.lit("2026-03-20").cast("date").alias("day"))
    for _ in range(2):
        new, days = record_new_keys(first, store, "line_id", "day", LINE_STORE, 0)
        assert sorted(r.line_id for r in new.collect()) == [1, 2, 3, 4]
    second = first.filter("line_id >= 3").union(
        first.filter("line_id = 1").withColumn("line_id", F.lit(9).cast("bigint")))
    for _ in range(2):
        new, _ = record_new_keys(second, store, "line_id", "day", LINE_STORE, 1)
        assert [r.line_id for r in new.collect()] == [9]
    stored = read_or_empty(spark, store, LINE_STORE)
    assert sorted(r.line_id for r in stored.collect()) == [1, 2, 3, 4, 9]


def test_appending_to_known_days_computes_the_rows_once(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = spark.range(5).selectExpr("id AS key", "DATE '2026-03-20' AS day")
    days = batch_days(rows, "day")
    append_unseen(rows.limit(2), store, "key", "day", rows.schema, days)
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    append_unseen(rows.mapInArrow(counted, rows.schema), store, "key", "day", rows.schema, days)
    assert computed.value == 5 and sorted(r.key for r in spark.read.parquet(store).collect()) == [0, 1, 2, 3, 4]
