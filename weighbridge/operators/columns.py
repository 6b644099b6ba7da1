"""Column layout and stacking of extracts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, layout: Iterable[str] | Mapping[str, str | Column]) -> DataFrame:
    """Select, order, rename and copy columns into a fixed layout.

    ``layout`` lists output names in order; a mapping gives each output name
    its source column (a name, which may be used more than once to copy it)
    or an expression. Names without a source are taken as they are.
    """
    spec = layout if isinstance(layout, Mapping) else {name: name for name in layout}
    out = []
    for name, source in spec.items():
        c = F.col(source) if isinstance(source, str) else source
        out.append(c.alias(name))
    return df.select(*out)


def union_extracts(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack extracts by column name, keeping duplicates; columns missing from
    an extract are NULL in its rows."""
    frames = list(frames)
    if not frames:
        raise ValueError("no extracts to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
