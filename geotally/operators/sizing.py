"""Size checks that guard explicit broadcasts.

A side of a join is broadcast only after counting it and finding it under a
row bound.  Over the bound the plan falls back to a shuffled join, which
adaptive execution may still turn into a broadcast at run time when the
materialised side proves small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default row bound for explicitly broadcast lookup tables.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, weight: Column | None = None) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    ``weight`` optionally counts each row as several entries (for example
    the length of an array column), so that nested rows are sized too.  The
    check is one small aggregate over ``df``, meant for lookup tables only.
    """
    if weight is None:
        size = df.limit(max_rows + 1).count()
    else:
        size = df.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    return F.broadcast(df) if size <= max_rows else df
