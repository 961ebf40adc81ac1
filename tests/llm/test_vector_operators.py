"""Near-duplicate vectors and hard negatives equal plain comparisons of all pairs, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from geotally.llm import hard_negatives as mining
from geotally.llm import vector_duplicates as duplicates

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, source STRING"


def crowded_vectors(seed: int = 5) -> list[tuple]:
    """Random vectors of three labels, with a chain of near copies, many exact copies and odd rows."""
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(size=12).tolist(), int(rng.integers(3)), "a") for i in range(400)]
    step = rng.normal(size=12)
    rows += [(1000 + i, (rows[7][1] + i * 0.12 * step).tolist(), 1, "b") for i in range(60)]
    rows += [(2000 + i, rows[3][1], 1, "b") for i in range(50)]
    rows += [
        (3000, None, 1, "odd"),
        (3001, [], 1, "odd"),
        (3002, [0.0] * 12, 1, "odd"),
        (3003, [None] + [1.0] * 11, 1, "odd"),
        (3004, [math.nan] + [1.0] * 11, 1, "odd"),
        (3005, [math.inf] + [1.0] * 11, 1, "odd"),
        (3006, rows[3][1], None, "odd"),
        (3007, [1e-30] * 12, 2, "odd"),
        (3008, [1e30] * 12, 2, "odd"),
        (3009, [3.0], 2, "odd"),
        (3010, [5.0] + [0.0] * 11, 2, "odd"),
    ]
    return rows


def finite(vector) -> bool:
    return vector is not None and None not in vector and all(map(math.isfinite, vector))


def padded(vector) -> np.ndarray:
    return np.array([*np.float32(vector), *[0.0] * (12 - len(vector))], dtype=np.float64)


def plain_groups(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    links: dict[int, set[int]] = {r[0]: set() for r in rows}
    used = [(i, padded(v), label) for i, v, label, _ in rows if label is not None and finite(v) and any(v)]
    for i, v, label in used:
        for k, w, other in used:
            if i != k and label == other:
                cosine = (v / np.linalg.norm(v)) @ (w / np.linalg.norm(w))
                if cosine >= threshold:
                    links[i].add(k)
    least = {i: i for i in links}
    for start in sorted(links):
        waiting = [start]
        while waiting:
            for k in links[waiting.pop()]:
                if least[k] > least[start]:
                    least[k] = least[start]
                    waiting.append(k)
    return {i: (len(links[i]), least[i]) for i in links}


@pytest.mark.parametrize("block", [duplicates.BLOCK_VECTORS, 20])
def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch, block):
    # Small blocks spread every cell over several tasks.
    monkeypatch.setattr(duplicates, "BLOCK_VECTORS", block)
    rows = crowded_vectors()
    expected = plain_groups(rows, 0.98)
    assert max(n for n, _ in expected.values()) >= 50
    found = duplicates.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_near_duplicate_vectors_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert duplicates.near_duplicate_vectors(empty).collect() == []
    # A repeated row and a row without an id, all with the same vector.
    rows = [(4, [1.0, 0.0], 1, None), (4, [1.0, 0.0], 1, None), (None, [2.0, 0.0], 1, None), (9, None, None, None)]
    found = duplicates.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False), (9, 0, 9, True)], key=str
    )
    with pytest.raises(ValueError):
        duplicates.near_duplicate_vectors(empty, threshold=0)


def plain_negatives(rows: list[tuple], anchor_ids: set[int]) -> set[tuple]:
    used = [(i, np.floor(padded(v) * 256), label) for i, v, label, _ in rows if label is not None and finite(v)]
    found = set()
    for anchor, v, label in used:
        if anchor in anchor_ids:
            ranked = sorted((-int(v @ w), i, other) for i, w, other in used if i != anchor)
            for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
                near = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
                found |= {(anchor, positive, n + 1, r[1], -score, -r[0]) for n, r in enumerate(near)}
    return found


@pytest.mark.parametrize("group", [mining.GROUP_ROWS, 30])
def test_hard_negatives_equal_a_full_ranking(spark, monkeypatch, group):
    monkeypatch.setattr(mining, "GROUP_ROWS", group)
    rows = [r for r in crowded_vectors() if r[0] != 3008]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in mining.hard_negatives(vectors, vectors.where("vec_id % 40 = 0 OR vec_id >= 3000")).collect()]
    expected = plain_negatives(rows, {r[0] for r in rows if r[0] % 40 == 0 or r[0] >= 3000})
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 300


def test_hard_negatives_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(empty, empty).collect() == []
    # Repeated rows count once; ids and labels may be missing.
    rows = [(1, [1.0, 1.0], 1, None)] * 2 + [(2, [1.0, 1.0], 1, None), (3, [0.5, 0.5], 2, None), (None, [0.5, 0.5], 2, None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = mining.hard_negatives(vectors, vectors.where("vec_id = 1")).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 3, 2 * 256 * 256, 256 * 256)]


def test_segment_products_bound_the_inner_product():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-300, 300, size=(2, 200, 13)).astype(float)
    for segments in (1, 3, 4, 16):
        (am, ad), (bm, bd) = mining.segment_summaries(a, segments), mining.segment_summaries(b, segments)
        middle, margin = am @ bm.T, ad @ bd.T
        assert (np.abs(a @ b.T - middle) <= margin + 1e-6).all()
