"""Near-duplicate groups from 64-bit SimHash fingerprints, found through covering-code anchors.

A covering code is a set of anchor points such that every point lies within
a fixed radius of one of them.  Two fingerprints at most 4 bits apart differ
in at most 2 bits of their high half or in at most 1 bit of their low half.
Each 32-bit half therefore gets its own code: the binary Golay code on its
low 23 bits (every 23-bit value is within 3 bits of exactly one code word)
and all values of its upper 9 bits.  A fingerprint is at home at its one
nearest anchor and visits every anchor within radius plus threshold, so each
link is found at the anchor where one of its two ends is at home.

Exact copies share a fingerprint and are collapsed before any replication,
so the work depends on the distinct fingerprints, never on pairs of copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.texts import one_of_repeats, saved, slices, text_bytes
from geotally.operators.graph import connected_components

HASH_SEED = 42
GOLAY_BITS, GOLAY_CHECK_BITS, GOLAY_RADIUS = 23, 11, 3
# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_POLYNOMIAL = 0b101011100011
FREE_BITS = 32 - GOLAY_BITS
# Visitors of one anchor are spread over this many tasks; its few residents are repeated in each.
ANCHOR_SHARES = 8
# Fingerprint pairs compared at a time within one task.
PAIR_BLOCK = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the word shingles of one text; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for block in np.array_split(hashes, len(hashes) // 65_536 + 1):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, text_hash, fp)`` for every row; ``fp`` is the fingerprint as a signed 64-bit integer.

    ``text_hash`` tells texts of one ``doc_id`` apart.  Null and blank texts have fingerprint 0.  Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            fps = np.array([fingerprint(t, shingle_words) for t in text_bytes(part)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), part.column("text_hash"), pa.array(fps.view(np.int64))],
                names=["doc_id", "text_hash", "fp"],
            )

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(run, "doc_id BIGINT, text_hash BIGINT, fp BIGINT")


def golay_remainder(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials modulo the generator; 0 for code words."""
    left = values.astype(np.uint32)
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECK_BITS - 1, -1):
        left = np.where(left >> bit & 1, left ^ np.uint32(GOLAY_POLYNOMIAL << (bit - GOLAY_CHECK_BITS)), left)
    return left


@lru_cache
def corrections(weight: int) -> tuple[np.ndarray, np.ndarray]:
    """Flips of up to ``weight`` bits, grouped by remainder: ``(flips, first index per remainder)``.

    XORing a value with the flips of its remainder gives every code word within ``weight`` bits of it.
    """
    flips = np.array(
        [sum(1 << b for b in bits) for w in range(weight + 1) for bits in combinations(range(GOLAY_BITS), w)],
        dtype=np.uint32,
    )
    remainder = golay_remainder(flips)
    order = np.argsort(remainder, kind="stable")
    return flips[order], np.searchsorted(remainder[order], np.arange((1 << GOLAY_CHECK_BITS) + 1))


def anchors_within(half: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """``(index into half, anchor)`` for all anchors within the covering radius plus ``slack`` bits."""
    rows, anchors = [], []
    core, free = half & np.uint32((1 << GOLAY_BITS) - 1), half >> np.uint32(GOLAY_BITS)
    remainder = golay_remainder(core)
    for free_flips in range(slack + 1):
        flips, first = corrections(GOLAY_RADIUS + slack - free_flips)
        counts = first[remainder + 1] - first[remainder]
        row = np.repeat(np.arange(len(half)), counts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        word = core[row] ^ flips[first[remainder[row]] + step]
        for bits in combinations(range(FREE_BITS), free_flips):
            mask = np.uint32(sum(1 << b for b in bits))
            rows.append(row)
            anchors.append((free[row] ^ mask) << np.uint32(GOLAY_BITS) | word)
    return np.concatenate(rows), np.concatenate(anchors)


def anchor_rows(max_bits: int):
    """Arrow function from distinct fingerprints to their ``(place, share, visitor, fp)`` rows."""
    high_slack = max_bits // 2
    halves = ((0, 32, high_slack), (1, 0, max_bits - high_slack - 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                fps = batch.column("fp").slice(at, 4096).to_numpy(zero_copy_only=False).view(np.uint64)
                for half_no, shift, slack in halves:
                    if slack < 0:
                        continue
                    half = (fps >> np.uint64(shift)).astype(np.uint32)
                    tag = np.int64(half_no) << 32
                    home_row, home = anchors_within(half, 0)
                    row, anchor = anchors_within(half, slack)
                    share = (fps[row] % np.uint64(ANCHOR_SHARES)).astype(np.int32)
                    place = np.concatenate((np.repeat(home, ANCHOR_SHARES), anchor)).astype(np.int64) | tag
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(place),
                            pa.array(np.concatenate((np.tile(np.arange(ANCHOR_SHARES, dtype=np.int32), len(home)), share))),
                            pa.array(np.repeat([False, True], [len(home) * ANCHOR_SHARES, len(anchor)])),
                            pa.array(np.concatenate((np.repeat(fps[home_row], ANCHOR_SHARES), fps[row])).view(np.int64)),
                        ],
                        names=["place", "share", "visitor", "fp"],
                    )

    return run


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same nodes as the given links: each node with the least of its component."""
    nodes, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new[label]]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def link_at_anchors(max_bits: int):
    """Arrow function over rows sorted by anchor, residents first: links of fingerprints within ``max_bits``.

    Only the residents of the current anchor are held; visitors stream past them in blocks.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_place, held = np.int64(-1), np.empty(0, dtype=np.uint64)
        for batch in batches:
            place = batch.column("place").to_numpy() * ANCHOR_SHARES + batch.column("share").to_numpy()
            visitor = batch.column("visitor").to_numpy(zero_copy_only=False)
            fp = batch.column("fp").to_numpy().view(np.uint64)
            home_place = np.concatenate((np.full(len(held), held_place), place[~visitor]))
            home_fp = np.concatenate((held, fp[~visitor]))
            to_place, to_fp = place[visitor], fp[visitor]
            first = np.searchsorted(home_place, to_place, side="left")
            counts = np.searchsorted(home_place, to_place, side="right") - first
            found = []
            met = np.flatnonzero(counts)
            total = np.cumsum(counts[met])
            at = 0
            while at < len(met):
                stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIR_BLOCK, side="right")))
                some = met[at:stop]
                n = counts[some]
                who = np.repeat(some, n)
                other = home_fp[np.repeat(first[some] - (np.cumsum(n) - n), n) + np.arange(len(who))]
                mine = to_fp[who]
                near = (mine > other) & (np.bitwise_count(mine ^ other) <= max_bits)
                if near.any():
                    found.append(spanning_links(mine[near], other[near]))
                at = stop
            if found:
                a, b = spanning_links(*(np.concatenate(x) for x in zip(*found, strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"]
                )
            if len(place):
                held_place = place[-1]
                held = home_fp[home_place == held_place]

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, text_hash, fp, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` (0 to 4) bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null and blank texts share fingerprint 0 and are linked like any other.
    An empty table gives no rows; repeated rows give a row each.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4")
    marks = saved(fingerprints(docs, shingle_words), "fingerprints")
    classes = saved(marks.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprint-classes")
    met = (
        classes.select("fp")
        .mapInArrow(anchor_rows(max_bits), "place BIGINT, share INT, visitor BOOLEAN, fp BIGINT")
        .repartition("place", "share")
        .sortWithinPartitions("place", "share", "visitor")
    )
    links = saved(met.mapInArrow(link_at_anchors(max_bits), "a BIGINT, b BIGINT").distinct(), "fingerprint-links")
    grouped = connected_components(links, [], "a", "b").withColumnRenamed("vertex", "fp")
    linked = grouped.join(classes, "fp")
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    known = linked.join(least, "component").select("fp", "component_id")
    per_class = classes.join(known, "fp", "left").select("fp", F.coalesce("component_id", "least").alias("component_id"))
    return marks.join(per_class, "fp").select("doc_id", "text_hash", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with only the document of smallest ``doc_id`` of each near-duplicate group.

    Of rows that repeat both the id and the text, one stays.  Rows without an id all stay.
    """
    groups = saved(near_duplicate_groups(docs, shingle_words, max_bits), "document-groups")
    dropped = groups.where("doc_id != component_id").select("doc_id", "text_hash")
    repeated = groups.where("doc_id = component_id").groupBy("doc_id", "text_hash").count().where("count > 1").drop("count")
    same = (docs["doc_id"] == dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_hash"])
    return one_of_repeats(docs.join(dropped, same, "left_anti"), repeated, "text")
