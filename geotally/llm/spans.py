"""Spans of characters found in texts: order, overlaps and conversion to Arrow."""

from __future__ import annotations

import pyarrow as pa

# (kind, start, end, base): character offsets, end exclusive; base spans match a fixed pattern.
Span = tuple[str, int, int, bool]

SPANS = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, base: BOOLEAN>>"
SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])
)


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start, then by the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def as_arrow(rows: list[list[Span]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end", "base"), s, strict=True)) for s in row] for row in rows], SPAN_TYPE)


def covered(text: str, spans: list[Span]) -> bytearray:
    """One byte per character of ``text``: 1 inside any span, 0 elsewhere."""
    marks = bytearray(len(text))
    for _, start, end, _ in spans:
        marks[start:end] = b"\1" * (end - start)
    return marks


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in square brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]
