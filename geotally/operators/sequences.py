"""Walks through the rows of each key in order, also where one key holds a large share of all rows.

A window over such a key would sort all of its rows in one task.  Here the
rows are sorted across tasks and every key's rows are cut into pieces, one per
task.  Windows run within the pieces, and what a piece needs from earlier ones is carried over from one
small row per piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.session import cut_lineage

PIECE = "_piece"


def cut_into_pieces(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with the number of their piece: consecutive rows of a key, in the order of the pieces.

    Written once, since another run of the same plan may cut elsewhere.
    """
    return cut_lineage(rows.repartitionByRange(*keys, *order).withColumn(PIECE, F.spark_partition_id()))


def latest_before(pieces: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the rows of the key before each row.

    ``pieces`` comes from :func:`cut_into_pieces` with the same keys and
    order; ``order`` must tell all rows of a key apart.  Keys must not be null.
    """
    within = Window.partitionBy(*keys, PIECE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_value")))
    ends = pieces.groupBy(*keys, PIECE).agg(F.max(known)["_value"].alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_end", ignorenulls=True).over(earlier)).where("_carried IS NOT NULL")
    return (
        pieces.withColumn(name, F.last(value, ignorenulls=True).over(within))
        .join(carried.drop("_end"), [*keys, PIECE], "left")
        .withColumn(name, F.coalesce(name, "_carried"))
        .drop("_carried")
    )
