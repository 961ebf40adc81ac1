"""Hard negatives: for an anchor and a similar row of its label, the best rows of other labels in a range of scores.

Every vector is summed up by the mean and the deviation of its segments.  For
two vectors, the products of the means plus or minus the products of the
deviations bound their inner product.  Coarse segments rule out most
vectors, finer ones more of the rest, and only what is left is scored exactly.

Requests (an anchor with a range of scores) and vectors are dealt to groups of
bounded size, and every group of requests meets every block of vectors in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.texts import saved
from geotally.llm.topk import EXACT, SCALE, products
from geotally.llm.vectors import finite_vector, padded_rows

# Segments per vector, from coarse to fine.
SEGMENTS = (1, 4, 16)
# Requests and vectors that one task holds at most, and those it compares at a time.
GROUP_ROWS = 32_768
LEAST_BLOCK = 2_048
REQUEST_SLICE = 512
VECTOR_SLICE = 1_024
LIMITS = np.iinfo(np.int64)


def segment_summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled means and deviations of each segment, whose products bound inner products.

    Of two vectors, ``means @ means + deviations @ deviations`` is at least the inner
    product and ``means @ means - deviations @ deviations`` at most.
    """
    parts = np.array_split(vectors, min(segments, max(vectors.shape[1], 1)), axis=1)
    means = np.stack([p.sum(axis=1) / max(p.shape[1], 1) ** 0.5 for p in parts], axis=1)
    centred = [p - (p.sum(axis=1) / max(p.shape[1], 1))[:, None] for p in parts]
    return means, np.stack([np.linalg.norm(p, axis=1) for p in centred], axis=1)


def best_of(request: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the first ``k`` rows of each request, highest score first, ties by the smaller id."""
    order = np.lexsort((ids, ~score, request))
    sorted_request = request[order]
    first = np.searchsorted(sorted_request, sorted_request, side="left")
    return order[np.arange(len(order)) - first < k]


def search_block(requests: dict[str, np.ndarray], block: dict[str, np.ndarray], k: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """``(request, score, id)``: the ``k`` best rows of a block in the range of each request.

    Both sides hold ``id``, ``label`` (a number) and ``vector``; requests also hold ``low`` and ``high``.
    """
    asked, vectors = requests["vector"], block["vector"]
    largest = np.abs(vectors).max(initial=0) * np.abs(asked).max(initial=0) * max(vectors.shape[1], 1)
    exact = bool(largest < EXACT)
    # Rounding of the bounds stays far below this.
    slack = 1 + largest * 1e-12
    summaries = [(segment_summaries(asked, s), segment_summaries(vectors, s)) for s in SEGMENTS] if exact else []
    # Long vectors first: they hold the highest scores, which then rule out the rest.
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    low, high = requests["low"].astype(np.float64), requests["high"].astype(np.float64)
    found = (np.empty(0, np.int64), np.empty(0, np.int64), block["id"][:0])
    for at in range(0, len(order), VECTOR_SLICE):
        cols = order[at : at + VECTOR_SLICE]
        open_pairs = (requests["label"][:, None] == block["label"][cols]) == same_label
        open_pairs &= requests["id"][:, None] != block["id"][cols]
        for (q_means, q_spreads), (v_means, v_spreads) in summaries:
            middle, margin = q_means @ v_means[cols].T, q_spreads @ v_spreads[cols].T
            open_pairs &= (middle + margin + slack >= low[:, None]) & (middle - margin - slack <= high[:, None])
            needed = open_pairs.any(axis=0)
            cols, open_pairs = cols[needed], open_pairs[:, needed]
        if not len(cols):
            continue
        score = products(asked, vectors[cols], exact)
        score = (score if exact else np.clip(score, LIMITS.min, LIMITS.max)).astype(np.int64)
        open_pairs &= (score >= requests["low"][:, None]) & (score <= requests["high"][:, None])
        if len(cols) > k:
            # Only rows that reach the k-th best of this slice can be among the k best of all.
            shown = np.where(open_pairs, score, LIMITS.min)
            open_pairs &= score >= np.partition(shown, -k, axis=1)[:, -k][:, None]
        row, col = np.nonzero(open_pairs)
        new = (row, score[row, col], block["id"][cols[col]])
        found = tuple(np.concatenate(x) for x in zip(found, new, strict=True))
        kept = best_of(*found, k)
        found = tuple(x[kept] for x in found)
        # A request with k rows needs nothing below the last of them.
        full = np.flatnonzero(np.bincount(found[0], minlength=len(low)) >= k)
        if len(full):
            last = np.searchsorted(found[0], full, side="right") - 1
            low[full] = np.maximum(low[full], found[1][last])
    return found


def search_group(width: int, k: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Arrow function that searches one block of vectors for one group of requests."""

    def side(rows: pa.Table, numbers: dict) -> dict[str, np.ndarray]:
        labels = [numbers.setdefault(x, len(numbers)) for x in rows["label"].to_pylist()]
        whole = np.floor(padded_rows(rows["vector"].combine_chunks(), width) * SCALE)
        ranges = {name: rows[name].to_numpy() for name in ("low", "high") if name in rows.column_names}
        return {"id": rows["vec_id"].to_numpy(), "label": np.array(labels, dtype=np.int64), "vector": whole, **ranges}

    def run(asked: pa.Table, vectors: pa.Table) -> pa.Table:
        numbers: dict = {}
        requests, block, parts = side(asked, numbers), side(vectors, numbers), []
        for at in range(0, len(asked), REQUEST_SLICE) if len(vectors) else ():
            some = {name: values[at : at + REQUEST_SLICE] for name, values in requests.items()}
            request, score, ids = search_block(some, block, k, same_label)
            parts.append((request + at, score, ids))
        request, score, ids = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.empty(0, np.int64),) * 3
        return pa.table({"request_no": asked["request_no"].to_numpy()[request], "found_id": ids, "score": score})

    return run


def best_in_range(requests: DataFrame, vectors: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """``(request_no, rank, found_id, score)``: the ``k`` best rows of ``vectors`` for every request.

    ``requests`` holds ``request_no``, ``vec_id``, ``label``, ``vector``, ``low`` and ``high``.
    """
    n_requests, n_vectors = requests.count(), vectors.count()
    groups = max(1, -(-n_requests // GROUP_ROWS))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-n_vectors // GROUP_ROWS), min(cores, n_vectors // LEAST_BLOCK))

    def dealt(key: str, shares: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(shares)).cast("int")

    def every(shares: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))

    asked = requests.withColumn("group", dealt("request_no", groups)).withColumn("block", every(blocks))
    spread = vectors.withColumn("block", dealt("vec_id", blocks)).withColumn("group", every(groups))
    found = (
        asked.groupBy("group", "block")
        .cogroup(spread.groupBy("group", "block"))
        .applyInArrow(search_group(width, k, same_label), "request_no BIGINT, found_id BIGINT, score BIGINT")
    )
    order = Window.partitionBy("request_no").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every row of ``anchors``.

    Both tables have ``vec_id``, ``label`` and ``embedding``.  A row's score is the inner
    product with the anchor of the components as whole numbers ``floor(256 * x)``; ties go to the smaller id.
    The positives are the anchor's best rows of its own label; the negatives of a positive are the best rows of other
    labels that score from ``low_percent`` to ``high_percent`` of it.

    Rows without an id or a label, and vectors that are null or hold a null or
    non-finite component, take no part.  Of rows with one id, the one with the
    smallest label and vector counts.  Shorter vectors count as zero in the
    missing components, and scores beyond a 64-bit integer as its limit.  An
    empty table gives no rows; other columns are ignored.
    """

    def usable(rows: DataFrame) -> DataFrame:
        scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
        whole = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite_vector(scaled))
        one = whole.groupBy("vec_id").agg(F.min(F.struct("label", F.col("embedding").alias("vector"))).alias("row"))
        return one.select(F.col("vec_id").cast("long").alias("vec_id"), "row.label", "row.vector")

    rows = saved(usable(vectors), "mined-vectors")
    asking = saved(usable(anchors), "anchors")
    width = max(t.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0] for t in (rows, asking))

    anywhere = asking.withColumns(
        {"request_no": F.col("vec_id"), "low": F.lit(int(LIMITS.min)), "high": F.lit(int(LIMITS.max))}
    )
    near = best_in_range(anywhere, rows, width, positives, same_label=True).select(
        F.monotonically_increasing_id().alias("request_no"),
        F.col("request_no").alias("anchor_id"),
        F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    pairs = saved(near, "anchor-positives")

    def part(percent: int) -> Column:
        return F.col("positive_score").cast("decimal(20,0)") * F.lit(percent).cast("decimal(5,0)") / F.lit(100).cast("decimal(3,0)")

    ranged = pairs.join(asking, pairs["anchor_id"] == asking["vec_id"]).select(
        "request_no",
        "vec_id",
        "label",
        "vector",
        F.ceil(part(low_percent)).cast("long").alias("low"),
        F.floor(part(high_percent)).cast("long").alias("high"),
    )
    far = best_in_range(ranged, rows, width, negatives, same_label=False)
    return far.join(pairs, "request_no").select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
