"""Small-summary estimators: count-min sketch and Misra-Gries heavy hitters.

Both summaries are mergeable, so each task builds one over its own rows and
Spark merges them with an ordinary aggregation.  Their size is fixed by the
error parameters, never by the data.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.session import cut_lineage

# Ship this module's task functions by value, so executors run them without
# having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest count-min sketch (rows times columns) that is broadcast to probe it.
MAX_SKETCH_CELLS = 10_000_000


def _cells(key: Column, width: int, depth: int) -> Column:
    """The ``depth`` cells of a key: one hashed column per row, seeded by the row number."""
    return F.array(
        *[
            F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64(F.lit(i), key), F.lit(width)).alias("col"))
            for i in range(depth)
        ]
    )


def count_min_sketch(df: DataFrame, key_col: str, width: int, depth: int, weight: Column | None = None) -> DataFrame:
    """The sketch as a table ``(row, col, count)`` built from every row of ``df``, each counting ``weight`` (1) times.

    Partial aggregation leaves at most ``width * depth`` rows per task.
    """
    return (
        df.select((F.lit(1) if weight is None else weight).alias("_weight"), F.inline(_cells(F.col(key_col), width, depth)))
        .groupBy("row", "col")
        .agg(F.sum("_weight").alias("count"))
    )


def count_min_estimates(df: DataFrame, key_col: str, width: int, depth: int, weight: Column | None = None) -> DataFrame:
    """``(key, estimate)`` for every distinct key: the least of its cells in the sketch.

    An estimate is never below the true count; with ``width = e / epsilon``
    and ``depth = ln(1 / delta)`` it exceeds it by more than ``epsilon * N``
    with probability at most ``delta``.
    """
    if width * depth > MAX_SKETCH_CELLS:
        raise ValueError(f"sketch of {width * depth} cells is over the bound of {MAX_SKETCH_CELLS}")
    sketch = F.broadcast(count_min_sketch(df, key_col, width, depth, weight))
    keys = df.select(key_col).distinct()
    probes = keys.select(key_col, F.inline(_cells(F.col(key_col), width, depth)))
    return (
        probes.join(sketch, ["row", "col"])
        .groupBy(key_col)
        .agg(F.min("count").cast("bigint").alias("estimate"))
    )


def _prune(summary: pd.DataFrame, group: str, capacity: int) -> pd.DataFrame:
    """Misra-Gries reduction: in groups over capacity, subtract the (capacity+1)-th count and drop non-positives."""
    summary = summary.sort_values([group, "count"], ascending=[True, False], kind="stable")
    rank = summary.groupby(group, sort=False).cumcount()
    cut = summary["count"].where(rank == capacity)
    threshold = cut.groupby(summary[group]).transform("max").fillna(0)
    summary = summary.assign(count=summary["count"] - threshold)
    return summary[summary["count"] > 0]


def _misra_gries_partition(group: str, item: str, capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.DataFrame({group: pd.Series(dtype=object), item: pd.Series(dtype=object), "count": pd.Series(dtype="int64")})
        totals: dict[object, int] = {}
        for batch in batches:
            if batch.empty:
                continue
            for key, size in batch.groupby(group, dropna=False).size().items():
                totals[key] = totals.get(key, 0) + int(size)
            counts = batch.groupby([group, item], dropna=False).size().rename("count").reset_index()
            merged = pd.concat([summary, counts], ignore_index=True)
            merged = merged.groupby([group, item], dropna=False, sort=False)["count"].sum().reset_index()
            summary = _prune(merged, group, capacity)
        out = summary.assign(is_total=False)
        total_rows = pd.DataFrame(
            {group: list(totals.keys()), item: [None] * len(totals), "count": list(totals.values()), "is_total": True}
        )
        yield pd.concat([out, total_rows], ignore_index=True)[[group, item, "count", "is_total"]]

    return run


def misra_gries_heavy_hitters(
    df: DataFrame, group: str, item: str, phi: float, epsilon: float
) -> DataFrame:
    """Per ``group``, the items holding at least a ``phi`` share of its rows, with lower-bound counts.

    Each task keeps a Misra-Gries summary of ``ceil(1 / epsilon)`` counters
    per group, so memory is bounded whatever the data.  Summaries are
    merged by summing; the undercount of an item stays below
    ``epsilon * N_group``.  Every item with ``n >= phi * N`` is returned,
    none with ``n < (phi - epsilon) * N``, and ``n - epsilon * N <= n_estimate <= n``.
    """
    capacity = math.ceil(1.0 / epsilon)
    schema = f"{group} string, {item} string, count bigint, is_total boolean"
    # Small, and read twice: for the totals and for the items.
    summaries = cut_lineage(df.select(group, item).mapInPandas(_misra_gries_partition(group, item, capacity), schema))
    totals = summaries.where("is_total").groupBy(group).agg(F.sum("count").alias("_total"))
    merged = summaries.where(~F.col("is_total")).groupBy(group, item).agg(F.sum("count").alias("n_estimate"))
    return (
        merged.join(totals, group)
        .where(F.col("n_estimate") >= F.lit(phi - epsilon) * F.col("_total"))
        .select(group, item, F.col("n_estimate").cast("bigint").alias("n_estimate"))
    )
