"""Rosters: the ordered row labels of a ledger section."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def section_roster(rosters: DataFrame, section: str) -> DataFrame:
    """The ordered labels of one section (exact name): ``section, pos, item``.

    A label listed twice gives two rows; an unknown section gives none.
    """
    return rosters.filter(F.col("section") == F.lit(section)).select("section", "pos", "item")


def align_to_roster(roster: DataFrame, totals: DataFrame, key: str, value: str,
                    value_type: str) -> DataFrame:
    """One row per roster row with the total of its item, 0 where there is none.

    ``totals`` must hold one row per ``key``; measures off the roster are left
    out. The totals side is an aggregate, so it is at most one row per
    material and is joined to the small roster without fanning out.
    """
    t = totals.select(F.col(key).alias("_key"), F.col(value).alias("_value"))
    return (roster.join(t, roster["item"] == t["_key"], "left")
            .select(*[c for c in roster.columns],
                    F.coalesce(F.col("_value"), F.lit(0)).cast(value_type).alias("value")))
