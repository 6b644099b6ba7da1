"""Lenient parsing of hand-typed numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: one or more digits, optionally '.' and one to four digits.
EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]{1,4})?$"


def parse_price_text(text: Column | str, precision: int = 14, scale: int = 4) -> Column:
    """Purchase price typed in a sheet, as decimal(14,4), or NULL.

    Surrounding white space is removed; anything else that is not a plain
    decimal (comma decimals, 'n/a', signs, empty text) gives NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(c, EDGE_SPACE, "")
    return F.when(F.regexp_like(trimmed, F.lit(PLAIN_DECIMAL)),
                  trimmed.try_cast(f"decimal({precision},{scale})"))
