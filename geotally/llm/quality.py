"""Text quality by attention-based multiple-instance learning.

A text is a bag of passages of which only the whole has a label.  Each
passage is encoded from its byte statistics; a gated attention network
weighs the passages, and the weighted sum of their encodings is scored.  A
few bad passages in a long text can thus decide its label, and the weights
tell which they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.texts import drawn, slices, text_bytes

PASSAGE_BYTES = 512
HIDDEN, GATES = 24, 12
# Labelled texts a model is fitted on, about; a random sample beyond that.
SAMPLE_TEXTS = 6000
# Bytes of text they have together, about; of longer texts fewer are taken, each with all its passages.
SAMPLE_BYTES = 128 << 20
# Texts of each label that are drawn at least, if there are so many.
LEAST_TEXTS = 100
EPOCHS, BATCH, RATE, DECAY = 30, 64, 0.01, 1e-4

# Kinds of characters, counted in neighbouring pairs.
KINDS = 8
# Distances in bytes at which a passage is compared with itself, to notice repeated words.
LAGS = range(2, 25)


def kind_table() -> np.ndarray:
    """Kind of each byte: lower, upper, digit, space, line end, sentence mark, other mark, part of a non-ASCII letter."""
    table = np.full(256, 6)
    for c in range(256):
        char = chr(c)
        if c > 127:
            table[c] = 7
        elif char.islower():
            table[c] = 0
        elif char.isupper():
            table[c] = 1
        elif char.isdigit():
            table[c] = 2
        elif char == "\n":
            table[c] = 4
        elif char.isspace():
            table[c] = 3
        elif char in ".,;:'\"?()-":
            table[c] = 5
    return table.astype(np.uint8)


BYTE_KINDS = kind_table()
FEATURES = 128 + KINDS * KINDS + 2


def passages(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(features, first passage of each text)``; an empty text is one empty passage.

    Features are square roots of the shares of the ASCII characters and of
    the pairs of neighbouring character kinds, the largest share of bytes that
    repeat after one of ``LAGS``, and whether the passage is empty.
    """
    sizes = np.array([len(t or b"") for t in texts], dtype=np.int64)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    data = np.frombuffer(b"".join(t or b"" for t in texts), dtype=np.uint8)
    begin = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(begin, sizes)
    owner = np.repeat(first, sizes) + place // PASSAGE_BYTES
    total = int(counts.sum())
    ascii_ = data < 128
    chars = np.bincount(owner[ascii_] * 128 + data[ascii_], minlength=total * 128).reshape(total, 128)
    kind = BYTE_KINDS[data].astype(np.int64)
    inner = owner[1:] == owner[:-1]
    pair = (owner[1:] * KINDS * KINDS + kind[:-1] * KINDS + kind[1:])[inner]
    pairs = np.bincount(pair, minlength=total * KINDS * KINDS).reshape(total, KINDS * KINDS)
    length = np.bincount(owner, minlength=total)[:, None]
    x = np.sqrt(np.hstack((chars, pairs)) / np.maximum(length, 1))
    repeated = np.zeros((total, 1))
    filled = np.flatnonzero(length[:, 0])
    starts = (np.cumsum(length[:, 0]) - length[:, 0])[filled]
    for lag in LAGS if len(data) > LAGS[-1] else ():
        same = np.zeros(len(data), dtype=np.uint8)
        same[lag:] = data[lag:] == data[:-lag]
        share = np.add.reduceat(same, starts, dtype=np.int32) / length[filled, 0]
        repeated[filled, 0] = np.maximum(repeated[filled, 0], share)
    return np.hstack((x, repeated, length == 0)).astype(np.float32), first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(x: np.ndarray, first: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Passage encodings, attention weights that sum to 1 per text, and the text's score."""
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["look"]), sigmoid(h @ w["gate"])
    raw = (t * g) @ w["attend"]
    raw = np.exp(raw - np.maximum.reduceat(raw, first)[owner])
    a = raw / np.add.reduceat(raw, first)[owner]
    z = np.add.reduceat(h * a[:, None], first, axis=0)
    return {"owner": owner, "h": h, "t": t, "g": g, "a": a, "z": z, "score": sigmoid(z @ w["out"] + w["bias"])}


def gradients(x: np.ndarray, f: dict[str, np.ndarray], y: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss of a batch of texts."""
    d = (f["score"] - y) / len(y)
    dz = d[:, None] * w["out"]
    per_passage = dz[f["owner"]]
    da = (f["h"] * per_passage).sum(axis=1)
    mean = np.bincount(f["owner"], weights=da * f["a"], minlength=len(y))
    draw = (f["a"] * (da - mean[f["owner"]]))[:, None] * w["attend"]
    dt = draw * f["g"] * (1 - f["t"] ** 2)
    dg = draw * f["t"] * f["g"] * (1 - f["g"])
    dh = (per_passage * f["a"][:, None] + dt @ w["look"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
    attend = ((f["a"] * (da - mean[f["owner"]]))[:, None] * f["t"] * f["g"]).sum(axis=0)
    return {
        "encode": x.T @ dh,
        "encode_bias": dh.sum(axis=0),
        "look": f["h"].T @ dt,
        "gate": f["h"].T @ dg,
        "attend": attend,
        "out": f["z"].T @ d,
        "bias": d.sum(keepdims=True),
    }


def train(x: np.ndarray, first: np.ndarray, y: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
    """Weights fitted by Adam on the bags ``first`` of ``x`` with labels ``y``."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], HIDDEN), "look": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,), "out": (HIDDEN,)}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
    w |= {"encode_bias": np.zeros(HIDDEN), "bias": np.zeros(1)}
    m, v = ({k: np.zeros_like(p) for k, p in w.items()} for _ in range(2))
    last = np.append(first[1:], len(x))
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(y))
        for at in range(0, len(y), BATCH):
            chosen = order[at : at + BATCH]
            rows = np.concatenate([np.arange(first[i], last[i]) for i in chosen])
            sizes = (last - first)[chosen]
            part = x[rows]
            f = forward(part, np.cumsum(sizes) - sizes, w)
            step += 1
            rate = RATE * 0.5 * (1 + np.cos(np.pi * epoch / EPOCHS))
            for k, g in gradients(part, f, y[chosen], w).items():
                g = g + DECAY * w[k]
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.999 * v[k] + 0.001 * g * g
                w[k] = w[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return {k: p.astype(np.float32) for k, p in w.items()}


def within_bytes(texts: list[tuple[int, int, int]], most: int) -> list[tuple[int, int]]:
    """``(doc_id, quality)`` of as many ``(doc_id, quality, bytes)`` as have ``most`` bytes together.

    Each label keeps its share of the bytes, and one text at least.
    """
    total, kept = sum(size for _, _, size in texts), []
    for label in (0, 1):
        own = [(crc32(str(doc_id).encode()), doc_id, size) for doc_id, quality, size in texts if quality == label]
        room = most * sum(size for _, _, size in own) / max(total, 1)
        for i, (_, doc_id, size) in enumerate(sorted(own)):
            room -= size
            if i == 0 or room >= 0:
                kept.append((doc_id, label))
    return kept


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_bytes: int = SAMPLE_BYTES
) -> dict[str, np.ndarray]:
    """Weights learned from the rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) whose text is in ``docs``.

    Uses about ``sample_texts`` labelled texts of ``sample_bytes`` bytes together at most, of both
    labels and chosen by a hash of ``doc_id``; passages are encoded in the tasks and gathered as float16
    features of all passages of each training text.
    Repeated labels count once; other labels and null labels are ignored.  Without labels of both kinds
    every text scores the mean label (0.5 if there is none).
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    share = sample_texts / max(sum(counts.values()), 1)
    # A rare label is drawn more often than its share, so that it can be learned.
    shares = [min(1.0, max(share, LEAST_TEXTS / n)) if (n := counts.get(label)) else 0.0 for label in (0, 1)]
    # The drawn ids are bounded by the sample size, so they can be sent to every task.
    sample = drawn(known, F.when(F.col("quality") == 1, shares[1]).otherwise(shares[0]))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    sizes = [tuple(r) for r in texts.select("doc_id", "quality", F.coalesce(F.octet_length("text"), F.lit(0))).collect()]
    if sum(size for _, _, size in sizes) > sample_bytes:
        kept = docs.sparkSession.createDataFrame(within_bytes(sizes, sample_bytes), sample.schema)
        texts = docs.select("doc_id", "text").join(F.broadcast(kept.distinct()), "doc_id")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x, first = passages(text_bytes(part))
            bags = np.split(x, first[1:])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    part.column("quality").cast(pa.int32()),
                    pa.array([b.astype(np.float16).tobytes() for b in bags], type=pa.binary()),
                ],
                names=["doc_id", "quality", "bag"],
            )

    rows = (
        texts.mapInArrow(encode, "doc_id BIGINT, quality INT, bag BINARY")
        .toPandas()
        .sort_values(["doc_id", "quality"])
    )
    y = rows["quality"].to_numpy(dtype=np.float64)
    if not 0 < y.sum() < len(y):
        mean = y.mean() if len(y) else 0.5
        w = {"encode": np.zeros((FEATURES, HIDDEN)), "encode_bias": np.zeros(HIDDEN), "look": np.zeros((HIDDEN, GATES))}
        w |= {"gate": np.zeros((HIDDEN, GATES)), "attend": np.zeros(GATES), "out": np.zeros(HIDDEN)}
        return w | {"bias": np.array([60 * (mean - 0.5)])}
    bags = [np.frombuffer(b, dtype=np.float16).reshape(-1, FEATURES).astype(np.float32) for b in rows["bag"]]
    sizes = np.array([len(b) for b in bags])
    return train(np.concatenate(bags), np.cumsum(sizes) - sizes, y)


def score_quality(docs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, score, worst_passage)`` for every row of ``docs``, from its whole text.

    ``score`` (0 to 1) is the estimated chance of label 1 and
    ``worst_passage`` the number of the passage with the most attention.
    Null and empty texts are scored as one empty passage.
    Very long texts are read whole, repeated rows give a row each, and an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x, first = passages(text_bytes(part))
            f = forward(x, first, shared.value)
            top = [int(a.argmax()) for a in np.split(f["a"], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    pa.array(f["score"].astype(np.float64)),
                    pa.array(top, type=pa.int32()),
                ],
                names=["doc_id", "score", "worst_passage"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id BIGINT, score DOUBLE, worst_passage INT")
