"""Column functions against plain-Python definitions over generated values."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weighbridge.functions.dates import day_label, day_of_text, iso_week_start
from weighbridge.functions.durations import hms_text, wrapped_seconds
from weighbridge.functions.numbers import parse_price_text
from weighbridge.functions.text import has_defect_name

PLAIN = re.compile(r"[0-9]+(\.[0-9]{1,4})?")


def _expected_price(text):
    if text is None:
        return None
    t = text.strip(" ")
    return Decimal(t).quantize(Decimal("0.0001")) if PLAIN.fullmatch(t) else None


price_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[0-9]{1,6}([.,][0-9]{0,5})? ?\Z"),
    st.sampled_from(["", "n/a", "-1.00", "+2", "1e3", "٣.5", " 7 "]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(price_texts, min_size=1, max_size=40))
def test_price_parsing_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_price_text("t")).collect()]
    assert got == [_expected_price(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 86399), st.integers(0, 86399)), min_size=1, max_size=30))
def test_wrapped_durations(spark, pairs):
    base = dt.datetime(2026, 3, 5)
    rows = [(base + dt.timedelta(seconds=a), base + dt.timedelta(seconds=b)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(hms_text(wrapped_seconds(F.col("a"), F.col("b")))).collect()]
    want = []
    for a, b in pairs:
        s = (b - a) % 86400
        want.append(f"{s // 3600:02d}:{s % 3600 // 60:02d}:{s % 60:02d}")
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.dates(dt.date(2020, 1, 1), dt.date(2030, 12, 31)), min_size=1, max_size=30),
       st.sampled_from([" 10:00:00", "T08:30:00Z", "T23:59:59.999+01:00", ""]))
def test_day_week_and_label_of_text(spark, days, tail):
    df = spark.createDataFrame([(d.isoformat() + tail,) for d in days], "t string")
    rows = df.select(day_of_text("t").alias("d")).select(
        "d", iso_week_start("d"), day_label("d")).collect()
    for d, r in zip(days, rows):
        assert r[0] == d
        assert r[1] == d - dt.timedelta(days=d.weekday())
        assert r[2] == f"{d.day}-{d.strftime('%b')}"


def test_unreadable_day_text_is_null(spark):
    texts = [None, "", "N/A", "2026-02-30 10:00:00", "2026/03/05", "05-03-2026"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(day_of_text("t")).collect()] == [None] * len(texts)


def test_defect_names(spark):
    names = ["Tomato Defect", "DEFECT onion", "(defect) mint", "Defective kale", "DÉFECT leek",
             "Defect-Free pear", "apple", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(has_defect_name("n")).collect()]
    assert got == [True, True, True, True, False, True, False, False]
