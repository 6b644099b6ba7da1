"""CSV and sheet readers on made-up files with awkward rows."""

from __future__ import annotations

from decimal import Decimal

import pytest


def test_price_text_parsing(spark):
    from weighbridge.functions.numbers import parse_price_text
    texts = [" 12.50 ", "12,5", "n/a", "", None, "-3.00", "7", "3.1234", "3.12345", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_price_text("t")).collect()]
    assert got == [Decimal("12.5000"), None, None, None, None, None, Decimal("7.0000"),
                   Decimal("3.1234"), None, None]
