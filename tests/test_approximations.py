"""Sketch-based reports against brute-force exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from weighbridge.functions.dates import day_of_text, iso_week_start
from weighbridge.functions.text import blank_to_null
from weighbridge.plans import approx
from weighbridge.sources.tables import table_reader


def test_distinct_customer_estimates_within_ten_percent(spark, mid_dir):
    lines = table_reader(spark, mid_dir)("invoice_lines")
    est = approx.approx_distinct_customers_by_plant_week(lines)
    l = lines.withColumn("day", day_of_text("invoice_ts")).filter(F.col("day").isNotNull())
    exact = l.groupBy("plant", iso_week_start("day").alias("week")).agg(
        F.count_distinct(blank_to_null("customer_id")).alias("exact"),
        F.count_distinct("line_id").alias("exact_lines"))
    rows = est.join(exact, ["plant", "week"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.lines == r.exact_lines
        assert abs(r.customers_est - r.exact) <= 0.10 * r.exact


def _lower_percentile(sorted_values, q):
    """Smallest value with at least a fraction q of values at or below it."""
    n = len(sorted_values)
    return sorted_values[max(0, math.ceil(q * n) - 1)]


def test_weight_quantiles_within_one_percent_rank(spark, mid_dir):
    lines = table_reader(spark, mid_dir)("invoice_lines")
    got = {r.sub_category: r for r in approx.approx_weight_quantiles_by_subcategory(lines).collect()}
    weights = (lines.dropDuplicates(["line_id"]).filter(F.col("weight_kg").isNotNull())
               .groupBy("sub_category").agg(F.sort_array(F.collect_list("weight_kg")).alias("w"))
               .collect())
    assert weights
    for r in weights:
        w = r.w
        g = got[r.sub_category]
        assert g.lines == len(w)
        assert _lower_percentile(w, 0.49) <= g.p50 <= _lower_percentile(w, 0.51)
        assert _lower_percentile(w, 0.89) <= g.p90 <= _lower_percentile(w, 0.91)
