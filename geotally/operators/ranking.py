"""Exact top-K per group.

Ranking uses ``row_number`` over a window partitioned by the group and
filtered to ``<= k``.  For K up to the session's
``spark.sql.optimizer.windowGroupLimitThreshold`` Spark plans this as a
partial ``WindowGroupLimit`` on each partition *before* the shuffle to the
group, so at most K rows per group and partition cross the network, however
large or skewed a group is.  Above that threshold the same effect is built
explicitly: rows are first cut to the top K within (group, salt) buckets,
where the salt is a hash of the ranked entity, and the survivors, at most
``salt_buckets * K`` per group, are ranked again.  Both forms are exact,
because every entity of a group's top K is in its bucket's top K.
"""

from __future__ import annotations

import numbers
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WINDOW_GROUP_LIMIT = 1000
SALT_BUCKETS = 64


def parse_k(k: object) -> int:
    """Validate K: an integer (or integer text); anything else is refused."""
    if isinstance(k, bool):
        raise TypeError(f"K must be an integer, got {k!r}")
    if isinstance(k, numbers.Integral):
        return int(k)
    if isinstance(k, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", k):
        return int(k)
    raise TypeError(f"K must be an integer, got {k!r}")


def _group_limit_threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", None)
    return int(value) if value is not None else DEFAULT_WINDOW_GROUP_LIMIT


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: object,
    salt_cols: Sequence[str] = (),
    rank_col: str = "rank",
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_cols`` order, numbered from 1.

    ``order_cols`` must make the order total (end with the entity column) so
    that ranks are deterministic.  ``k <= 0`` gives no rows.  ``salt_cols``
    name the ranked entity and are used only when ``k`` is above the
    window-group-limit threshold.  The rank column is BIGINT.
    """
    k = parse_k(k)
    group_cols = list(group_cols)
    if k <= 0:
        return df.where(F.lit(False)).withColumn(rank_col, F.lit(None).cast("bigint"))
    if k > _group_limit_threshold(df) and salt_cols:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
        bucketed = df.withColumn("_salt", salt)
        bucket_window = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
        df = (
            bucketed.withColumn("_rn", F.row_number().over(bucket_window))
            .where(F.col("_rn") <= k)
            .drop("_rn", "_salt")
        )
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn("_rn", F.row_number().over(window)).where(F.col("_rn") <= k)
    return ranked.withColumn(rank_col, F.col("_rn").cast("bigint")).drop("_rn")


def by_count_then(entity: str, count_col: str = "n") -> list[Column]:
    """Order by ``count_col`` descending, then ``entity`` ascending in binary order."""
    return [F.col(count_col).desc(), F.col(entity).asc()]
