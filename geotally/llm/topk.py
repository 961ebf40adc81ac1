"""Exact top-k inner products by scoring blocks of vectors in the order of their upper bounds.

Vectors lie in blocks with a forward index (their components) and the largest
and smallest value of each component.  For a query these extremes bound every
score in the block.  Blocks are scored from the highest bound down, and a
query stops at the first block whose bound is below its k-th best score, so
no possible result is skipped.  Vectors are ordered by their strongest
components first, which keeps the blocks alike and the bounds tight.

Queries and vectors are dealt to groups of bounded size, and every group of
queries meets every group of vectors in a task of its own.  Such a task returns k rows
per query at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.texts import saved

BLOCK_VECTORS = 256
# Vectors and queries that meet in one task at most; small tables are spread over all cores.
GROUP_VECTORS = 32_768
GROUP_QUERIES = 8_192
LEAST_GROUP = 2_048
# Queries compared with a group of blocks at a time.
QUERY_SLICE = 1_024
SCALE = 256
# Whole numbers up to here are exact as doubles.
EXACT = float(1 << 53)


def whole_components(ids: list[int], vectors: list[list[float] | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, matrix)`` of ``floor(256 * x)``; vectors without an id, null or with a null or non-finite value are left out."""
    kept = [(i, v) for i, v in zip(ids, vectors, strict=True) if i is not None and v is not None and None not in v]
    width = max((len(v) for _, v in kept), default=0)
    matrix = np.zeros((len(kept), width))
    for row, (_, v) in zip(matrix, kept, strict=True):
        row[: len(v)] = v
    matrix = np.floor(matrix * SCALE)
    fine = np.isfinite(matrix).all(axis=1)
    return np.array([i for i, _ in kept], dtype=np.int64)[fine], matrix[fine]


def products(queries: np.ndarray, block: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products as doubles if those are exact, otherwise as whole numbers of any size."""
    if exact:
        return queries @ block.T
    as_int = np.frompyfunc(int, 1, 1)
    return as_int(queries) @ as_int(block.T)


class Best:
    """The k best ``(score, id)`` per query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.score = np.full((queries, k), -np.inf, dtype=object)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)
        self.least = np.full(queries, -np.inf)

    def add(self, rows: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        k = self.score.shape[1]
        for row, own in zip(rows, score, strict=True):
            near = np.flatnonzero(own >= self.score[row, -1])
            if len(near):
                scores = [*self.score[row], *own[near].tolist()]
                names = [*self.id[row].tolist(), *ids[near].tolist()]
                best = sorted(range(len(scores)), key=lambda i: (-scores[i], names[i]))[:k]
                self.score[row], self.id[row] = [scores[i] for i in best], [names[i] for i in best]
                self.least[row] = float(scores[best[-1]])


def search_group(best: Best, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Score a group of vectors block by block, each query in the order of its own bounds."""
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    if not len(vectors) or not len(queries):
        return
    largest = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * max(width, 1)
    exact = bool(largest < EXACT)
    strongest = np.argsort(-np.abs(vectors), axis=1)[:, :2]
    signs = np.take_along_axis(vectors, strongest, axis=1) > 0
    order = np.lexsort((signs[:, -1:].sum(1), strongest[:, -1:].sum(1), signs[:, :1].sum(1), strongest[:, :1].sum(1)))
    blocks = np.array_split(order, -(-len(order) // BLOCK_VECTORS))
    high = np.array([vectors[b].max(axis=0) for b in blocks])
    low = np.array([vectors[b].min(axis=0) for b in blocks])
    if exact:
        bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    else:
        bounds = np.full((len(queries), len(blocks)), np.inf)
    ranking = np.argsort(-bounds, axis=1, kind="stable")
    alive = np.arange(len(queries))
    for step in range(len(blocks)):
        turn = ranking[alive, step]
        going = bounds[alive, turn] >= best.least[alive]
        alive, turn = alive[going], turn[going]
        if not len(alive):
            break
        for b in np.unique(turn):
            rows = alive[turn == b]
            score = products(queries[rows], vectors[blocks[b]], exact)
            own = query_ids[rows][:, None] == ids[blocks[b]][None, :]
            if own.any():
                score = score.astype(object) if not exact else score
                score[own] = -np.inf
            hopeful = (score >= best.least[rows][:, None]).any(axis=1)
            best.add(rows[hopeful], score[hopeful], ids[blocks[b]])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors`` with the highest score for each query.

    Both tables have ``vec_id`` and ``embedding``.  The score is the inner
    product of the components as whole numbers ``floor(256 * x)``; ties go to
    the smaller ``vec_id``.  A query is not compared with rows of its own id.
    A repeated query counts once; each different vector of one id is a query.
    Vectors that have no id, are null or hold null or non-finite values take no part,
    shorter vectors count as zero in the missing components, and scores
    beyond a 64-bit integer are given as its limit.  An empty table gives no rows.
    """
    asked = queries.select("vec_id", "embedding").distinct().withColumn("query_no", F.monotonically_increasing_id())
    # The numbers are fixed once written.
    asked = saved(asked, "search-queries")
    n_queries, n_vectors = asked.count(), vectors.count()
    query_groups = max(1, -(-n_queries // GROUP_QUERIES))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    vector_groups = max(1, -(-n_vectors // GROUP_VECTORS), min(cores, n_vectors // LEAST_GROUP))

    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        # The number of a query stands for its id, which several queries can share.
        numbers, table = whole_components(some["query_no"].to_pylist(), some["embedding"].to_pylist())
        id_of = dict(zip(some["query_no"].to_pylist(), some["vec_id"].to_pylist(), strict=True))
        query_ids = np.array([id_of[n] for n in numbers.tolist()], dtype=np.int64)
        ids, matrix = whole_components(others["vec_id"].to_pylist(), others["embedding"].to_pylist())
        limits, rows = np.iinfo(np.int64), []
        for at in range(0, len(query_ids), QUERY_SLICE):
            own = slice(at, at + QUERY_SLICE)
            best = Best(len(query_ids[own]), k)
            search_group(best, query_ids[own], table[own], ids, matrix)
            rows += [
                (int(numbers[at + q]), int(query_ids[at + q]), int(name), min(max(int(score), limits.min), limits.max))
                for q in range(len(best.id))
                for name, score in zip(best.id[q], best.score[q], strict=True)
                if score != -np.inf
            ]
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        names = ["query_no", "query_id", "vec_id", "score"]
        return pa.table({name: pa.array(c, type=pa.int64()) for name, c in zip(names, columns, strict=True)})

    def dealt(rows: DataFrame, key: str, own: str, groups: int, other: str, others: int) -> DataFrame:
        mine = rows.where("vec_id IS NOT NULL").withColumn(own, F.pmod(F.xxhash64(key), F.lit(groups)).cast("int"))
        return mine.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("query_group", "vector_group")

    left = dealt(asked, "query_no", "query_group", query_groups, "vector_group", vector_groups)
    right = dealt(vectors.select("vec_id", "embedding"), "vec_id", "vector_group", vector_groups, "query_group", query_groups)
    found = left.cogroup(right).applyInArrow(run, "query_no BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT")
    order = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
