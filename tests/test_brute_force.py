"""Queries without reference SQL, checked against plain-Python versions over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from compare import table_folder
from geotally.plans import photos
from geotally.plans.pairs import guarded_pairs, lenient_pairs

_BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")


def decode_by_hand(tag: str) -> str:
    """URL-decode a tag, falling back to the raw text, then lower-case and strip."""
    text = tag
    if not _BAD_ESCAPE.search(tag):
        raw = bytearray()
        i = 0
        while i < len(tag):
            ch = tag[i]
            if ch == "%":
                raw.append(int(tag[i + 1 : i + 3], 16))
                i += 3
            else:
                raw.extend((" " if ch == "+" else ch).encode("utf-8"))
                i += 1
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = tag
    return re.sub(r"^\s+|\s+$", "", text.lower())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_decoded_tag_counts_by_hand(spark, tables):
    folder = table_folder(tables)
    expected = Counter()
    for row in lenient_pairs(spark, folder).select("country", "tag").collect():
        tag = decode_by_hand(row["tag"])
        if tag:
            expected[(row["country"], tag)] += 1
    got = {(r["country"], r["tag"]): r["n"] for r in photos.decoded_tag_counts(spark, folder).collect()}
    assert got == dict(expected)


def test_combiner_as_is_by_hand(spark, sf001):
    k = 8
    per_shard = Counter(
        (r["source_file"], r["country"], r["tag"])
        for r in guarded_pairs(spark, sf001, keep=["source_file"]).select("source_file", "country", "tag").collect()
    )
    grouped = defaultdict(list)
    for (shard, country, tag), n in per_shard.items():
        grouped[(shard, country)].append((tag, n))
    merged: dict[tuple, int] = {}
    for shard, country in sorted(grouped):
        kept = sorted(grouped[(shard, country)], key=lambda t: (-t[1], t[0].encode("utf-8")))[:k]
        for tag, n in kept:
            key = (country, tag)
            # The first partial of a tag brings its count; each later one adds one.
            merged[key] = merged[key] + 1 if key in merged else n
    by_country = defaultdict(list)
    for (country, tag), n in merged.items():
        by_country[country].append((tag, n))
    expected = set()
    for country, items in by_country.items():
        for rank, (tag, n) in enumerate(sorted(items, key=lambda t: (-t[1], t[0].encode("utf-8")))[:k], start=1):
            expected.add((country, tag, n, rank))
    got = {tuple(r) for r in photos.top_tags_combiner_as_is(spark, sf001, k).collect()}
    assert got == expected


def test_watermarked_windows_are_complete_once_closed(spark, sf001, scratch_dir):
    import os
    import uuid

    from geotally.sources import tables
    from geotally.streaming import jobs as streams

    source = os.path.join(scratch_dir, f"src-{uuid.uuid4().hex}")
    cp = os.path.join(scratch_dir, f"cp-{uuid.uuid4().hex}")
    out = os.path.join(scratch_dir, f"out-{uuid.uuid4().hex}")
    lines = tables.photo_lines(spark, sf001)
    lines.coalesce(1).write.parquet(source)
    streams.start_upload_windows(spark, source, tables.country_boxes(spark, sf001), cp, out).awaitTermination()
    pairs = lenient_pairs(spark, sf001, keep=["uploaded_raw", "arrived_at"]).collect()
    exact = Counter()
    latest = None
    for r in pairs:
        raw = r["uploaded_raw"]
        if raw is not None and re.fullmatch(r"[+-]?[0-9]+", raw):
            seconds = min(int(raw), int(r["arrived_at"].replace(tzinfo=dt.timezone.utc).timestamp()))
            latest = seconds if latest is None else max(latest, seconds)
            start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds // 3600 * 3600)
            exact[(start, r["country"], r["tag"])] += 1
    got = {(r["window_start"], r["country"], r["tag"]): r["n"] for r in spark.read.parquet(out).collect()}
    # One micro-batch holds the whole feed, so no line is late: every emitted
    # window is complete, and every window that closed before the final
    # watermark (latest upload minus 6 hours) is emitted.
    watermark = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=latest - 6 * 3600)
    closed = {key: n for key, n in exact.items() if key[0] + dt.timedelta(hours=1) <= watermark}
    assert got and all(exact[key] == n for key, n in got.items())
    assert closed.keys() <= got.keys()
