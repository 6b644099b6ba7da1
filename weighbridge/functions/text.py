"""Text predicates and cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters stripped when deciding whether text is blank.
WHITE_SPACE = " \t\n\u000b\f\r"


def is_blank(c: ColumnOrName) -> Column:
    """True for text that is empty or only white space (NULL stays NULL)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE)) == F.lit("")


def blank_to_null(c: ColumnOrName) -> Column:
    """Blank or white-space-only text becomes NULL; other text is kept as written."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def has_defect_name(name: ColumnOrName) -> Column:
    """True where the name contains 'defect' in any letter case.

    The match is a substring match ('Defective' matches). Lower-casing keeps
    accented letters distinct, so 'DÉFECT' does not match; a NULL name is
    never a defect name.
    """
    return F.coalesce(F.lower(_col(name)).contains("defect"), F.lit(False))
