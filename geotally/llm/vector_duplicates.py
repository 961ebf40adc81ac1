"""Near-duplicate vectors: spherical k-means cells, and blocked cosine products within each cell.

Two unit vectors at a small angle have a midpoint close to both.  A vector
therefore goes to its own cell and to every cell whose border is so near that
a midpoint could lie beyond it.  Each close pair then meets in the cell of
its midpoint, so no link is lost at the borders.  Pairs that meet in several
cells count in the first of them only.

Equal vectors of one label are compared once, with the number of their
copies.  Cells with more than ``BLOCK_VECTORS`` vectors are dealt to several tasks.
A task returns one row per vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import acos, fsum, sin

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.simhash import spanning_links
from geotally.llm.texts import saved
from geotally.llm.vectors import finite_vector, padded_rows
from geotally.operators.graph import connected_components
from geotally.operators.sizing import broadcast_if_bounded

# The cells grow with the square root of the vectors, up to as many as a small broadcast holds.
MAX_CELLS = 4096
# Vectors per cell that k-means learns from, and its rounds.
SAMPLE_PER_CELL = 32
ROUNDS = 8
# Vectors of one cell that a task compares with each other at a time.
BLOCK_VECTORS = 8192
STEP = 2048
# Cosines this close to the threshold are computed again without rounding errors of the sum.
DOUBT = 1e-12


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column as a matrix of unit vectors, shorter vectors filled up with zeros."""
    rows = padded_rows(column, width)
    # Scaled first, so that the squares of very large or small components stay in range.
    rows /= np.abs(rows).max(axis=1, initial=0, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_means(sample: np.ndarray, cells: int) -> np.ndarray:
    """Unit centres of at most ``cells`` cells, learned from a sample of unit vectors."""
    if not len(sample):
        return np.zeros((0, sample.shape[1]))
    centres = sample[:cells].copy()
    for _ in range(ROUNDS):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1)
        moved = length > 0
        centres[moved] = sums[moved] / length[moved, None]
    return centres


def visited_cells(vectors: np.ndarray, centres: np.ndarray, reach: float) -> np.ndarray:
    """Boolean ``vectors x centres``: cells in which a point within ``reach`` of the vector can lie."""
    closeness = vectors @ centres.T
    home = closeness.argmax(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    behind = closeness[np.arange(len(vectors)), home][:, None] - closeness
    return behind <= reach * between[home] + 1e-9


def deal_to_cells(centres: np.ndarray, width: int, reach: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that repeats each vector for every cell it visits, with the list of these cells."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                visits = visited_cells(unit_rows(part.column("vector"), width), centres, reach)
                row, cell = np.nonzero(visits)
                ends = np.concatenate(([0], np.cumsum(visits.sum(axis=1)))).astype(np.int32)
                cells = pa.ListArray.from_arrays(pa.array(ends), pa.array(cell.astype(np.int32)))
                taken = part.append_column("cells", cells).take(pa.array(row))
                yield taken.append_column("cell", pa.array(cell.astype(np.int32)))

    return run


def shared_before(a: list[np.ndarray], b: list[np.ndarray], cell: int) -> np.ndarray:
    """Boolean ``a x b``: whether two vectors already meet in a cell before ``cell``."""

    def marks(lists: list[np.ndarray]) -> np.ndarray:
        table = np.zeros((len(lists), cell), dtype=np.float32)
        for row, cells in zip(table, lists, strict=True):
            row[cells[cells < cell]] = 1
        return table

    left, right = marks(a), marks(b)
    used = left.any(axis=0) & right.any(axis=0)
    return left[:, used] @ right[:, used].T > 0


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean ``a x b``: cosine of at least ``threshold``, whichever way round a pair is compared."""
    cosine = a @ b.T
    close = cosine >= threshold
    for i, k in zip(*np.nonzero(np.abs(cosine - threshold) < DOUBT), strict=True):
        close[i, k] = fsum((a[i] * b[k]).tolist()) >= threshold
    return close


def links_in_cell(width: int, threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Arrow function over the vectors of one cell: per linked vector its links and the least vector joined to it."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        name = rows["class_no"].to_numpy()
        copies = rows["copies"].to_numpy()
        cells = [np.asarray(c) for c in rows["cells"].to_pylist()]
        vectors = unit_rows(rows["vector"].combine_chunks(), width)
        cell, one, other = (rows[c][0].as_py() for c in ("cell", "one", "other"))
        share = rows["share"].to_numpy()
        n_links = np.zeros(len(name), dtype=np.int64)
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        left, right = np.flatnonzero(share == one), np.flatnonzero(share == other)
        for i in range(0, len(left), STEP):
            # Within one share each pair of blocks is compared once.
            for k in range(i if one == other else 0, len(right), STEP):
                a, b = left[i : i + STEP], right[k : k + STEP]
                close = close_pairs(vectors[a], vectors[b], threshold)
                if one == other and i == k:
                    close = np.triu(close, 1)
                some_a, some_b = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
                if not len(some_a):
                    continue
                a, b, close = a[some_a], b[some_b], close[np.ix_(some_a, some_b)]
                close &= ~shared_before([cells[x] for x in a], [cells[x] for x in b], cell)
                n_links[a] += close @ copies[b]
                n_links[b] += copies[a] @ close
                x, y = np.nonzero(close)
                ends.append(spanning_links(name[a[x]], name[b[y]]))
        joined = spanning_links(*(np.concatenate(e) for e in zip(*ends, strict=True))) if ends else (name[:0], name[:0])
        least = dict(zip(joined[0].tolist(), joined[1].tolist(), strict=True))
        linked = np.flatnonzero(n_links)
        return pa.table(
            {
                "class_no": pa.array(name[linked]),
                "n_links": pa.array(n_links[linked]),
                "least": pa.array([least.get(x, x) for x in name[linked].tolist()], type=pa.int64()),
            }
        )

    return run


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, label, embedding)``.

    Rows of one label are linked when the cosine of their vectors is at least
    ``threshold`` (above 0).  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and
    ``kept`` marks the row with that id as representative of its group.

    Rows without a label, and vectors that are null, empty, zero or hold a null or
    non-finite component, are linked with nothing and kept.  Shorter vectors count as zero in the
    missing components.  Repeated rows are linked like any others and get a
    row each.  A row without ``vec_id`` is kept only if nothing is linked to
    it.  An empty table gives no rows; other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = vectors.select("vec_id", F.col("label").alias("_label"), F.col("embedding").alias("vector"))
    directed = finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    used = rows.where(F.col("_label").isNotNull() & directed)
    found = used.groupBy("_label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
    # The numbers are fixed once written.
    classes = saved(found.withColumn("class_no", F.monotonically_increasing_id()), "vector-classes")

    total, width = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    cells = max(1, min(MAX_CELLS, int(total**0.5)))
    share = min(1.0, cells * SAMPLE_PER_CELL / max(total, 1))
    sample = classes.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < F.lit(1e6 * share)).select("vector").toArrow()
    centres = spherical_means(unit_rows(sample["vector"].combine_chunks(), width), cells)
    if not len(centres):
        centres = np.zeros((1, width))
    reach = 2 * sin(acos(threshold) / 4)

    fields = f"_label {classes.schema['_label'].dataType.simpleString()}, vector {classes.schema['vector'].dataType.simpleString()}"
    dealt = classes.select("_label", "vector", "copies", "class_no").mapInArrow(
        deal_to_cells(centres, width, reach), f"{fields}, copies BIGINT, class_no BIGINT, cells ARRAY<INT>, cell INT"
    )
    large = (
        dealt.groupBy("_label", "cell")
        .agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_VECTORS)).cast("int").alias("shares"))
        .where("shares > 1")
    )
    spread = dealt.join(broadcast_if_bounded(saved(large, "large-cells")), ["_label", "cell"], "left").withColumn(
        "shares", F.coalesce("shares", F.lit(1))
    )
    mine = F.pmod(F.xxhash64("class_no"), F.col("shares")).cast("int")
    met = (
        spread.withColumn("share", mine)
        .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .withColumn("one", F.least("share", "against"))
        .withColumn("other", F.greatest("share", "against"))
    )
    links = saved(
        met.groupBy("_label", "cell", "one", "other").applyInArrow(
            links_in_cell(width, threshold), "class_no BIGINT, n_links BIGINT, least BIGINT"
        ),
        "vector-links",
    )
    degrees = links.groupBy("class_no").agg(F.sum("n_links").alias("n_links"))
    grouped = connected_components(links, [], "class_no", "least").withColumnRenamed("vertex", "class_no")
    firsts = grouped.join(classes, "class_no").groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = grouped.join(firsts, "component").join(degrees, "class_no").drop("component")
    per_class = (
        classes.join(known, "class_no", "left")
        .select(
            F.col("_label").alias("l"),
            F.col("vector").alias("v"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    result = rows.join(per_class, (F.col("_label") == F.col("l")) & (F.col("vector") == F.col("v")), "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
