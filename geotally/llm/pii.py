"""Personal data in texts: fixed patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  The
field decides about strings that look similar but match no pattern, such as a
phone number without its country code.  Its nodes are all such mentions of a
text.  Neighbouring mentions are linked, and so are distant mentions with the
same digits or name, which share a potential that favours equal labels.
Loopy message passing spreads the evidence through the text; mentions that
match a pattern keep their label.

The weights are learned from the pattern matches themselves by maximum
pseudo-likelihood.  Every mention is shown a second time without the traits
that its pattern tests, so that the field learns from what else is typical.
A number that repeats the digits of a match in another form has no known
label and is left out of the learning.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.spans import SPANS, Span, as_arrow, covered, in_order, masked
from geotally.llm.texts import drawn, slices, with_column

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
# Texts the weights are fitted on, about; a random sample beyond that.
SAMPLE_TEXTS = 20_000
# A mention without a pattern match is reported from this probability on.
LEAST_PROBABILITY = 0.9
ROUNDS = 10

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Mentions that match no pattern but may be personal: long numbers with separators.
LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![0-9A-Za-z])")
# Words that may name the owner of an address, dots inside included.
NAME = re.compile(r"(?<![\w.%+-])[\w%+-]++(?:\.[\w%+-]++)*+(?!@)")
EVIDENCE = re.compile(r"[0-9@]")
# Names shorter than this are too common to recognise an address by.
LEAST_NAME = 6
CONTEXT_BUCKETS = 32


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, found from their @ signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, in order."""
    if not EVIDENCE.search(text):
        return []
    found: list[Span] = [("email", a, b, True) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split(".")):
            found.append(("ip", *m.span(), True))
    for m in NUMBER.finditer(text):
        if 12 <= len(digits := only_digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span(), True))
    for m in PHONE.finditer(text):
        if 9 <= len(only_digits(m[0])) <= 15:
            found.append(("phone", *m.span(), True))
    return in_order(found, KINDS)


@dataclass
class Mention:
    start: int
    end: int
    label: int
    key: str


def mentions(text: str, base: list[Span]) -> list[Mention]:
    """Pattern matches and the other strings of a text that might be personal data, in order."""
    found = [
        Mention(a, b, LABELS.index(kind), text[a:b].split("@")[0].lower() if kind == "email" else only_digits(text[a:b])[-9:])
        for kind, a, b, _ in base
    ]
    taken = covered(text, base)
    for m in LOOSE_NUMBER.finditer(text):
        if taken.find(1, *m.span()) < 0:
            found.append(Mention(*m.span(), 0, only_digits(m[0])[-9:]))
    names = {x.key for x in found if LABELS[x.label] == "email" and len(x.key) >= LEAST_NAME}
    if names:
        for m in NAME.finditer(text):
            if m[0].lower() in names and taken.find(1, *m.span()) < 0:
                found.append(Mention(*m.span(), 0, m[0].lower()))
    return sorted(found, key=lambda x: (x.start, x.end))


def unlabelled(items: list[Mention]) -> list[bool]:
    """Which mentions match no pattern but have the digits of one that does; a name alone is no address."""
    known = {m.key for m in items if m.label and LABELS[m.label] != "email"}
    return [not m.label and m.key in known for m in items]


def traits(text: str, m: Mention, bare: bool) -> list[int]:
    """Numbers of the traits a mention has; ``bare`` leaves out those that a pattern tests."""
    value, digits = text[m.start : m.end], only_digits(text[m.start : m.end])
    before = re.findall(r"\w+", text[max(0, m.start - 24) : m.start])
    found = [0, 1 + min(len(digits), 20), 22 + value.count(".") % 8, 30 + ("(" in value), 32 + ("-" in value), 34 + (" " in value)]
    found.append(36 + any(c.isalpha() for c in value))
    found.append(44 + crc32(before[-1].lower().encode()) % CONTEXT_BUCKETS if before else 43)
    if not bare:
        found += [38 + (value[0] == "+"), 40 + passes_luhn(digits), 42 * ("@" in value)]
    return found


TRAITS = 44 + CONTEXT_BUCKETS


def links(items: list[Mention]) -> list[tuple[int, int, int]]:
    """``(earlier, later, kind)``: neighbours in the text (0) and successive mentions of one key (1)."""
    last: dict[str, int] = {}
    edges = []
    for i, m in enumerate(items):
        if i:
            edges.append((i - 1, i, 0))
        if m.key in last:
            edges.append((last[m.key], i, 1))
        last[m.key] = i
    return edges


@dataclass
class Field:
    """Weights of traits per label, and of the label pairs of both kinds of links."""

    traits: np.ndarray
    pairs: np.ndarray


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit_field(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, steps: int = 200) -> Field:
    """Weights learned from the pattern matches of about ``sample_texts`` texts at most, chosen by a hash of ``doc_id`` and text."""
    total = docs.count()
    sample = drawn(docs, min(1.0, sample_texts / max(total, 1)), "text")

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows: dict[str, list] = {"label": [], "traits": [], "near": []}
            for text in part.column("text").to_pylist():
                items = mentions(text, base) if (base := pattern_spans(text or "")) or text and EVIDENCE.search(text) else []
                near = np.zeros((len(items), 2, len(LABELS)), dtype=int)
                unknown = unlabelled(items)
                for a, b, kind in links(items):
                    near[a, kind, items[b].label] += not unknown[b]
                    near[b, kind, items[a].label] += not unknown[a]
                for m, around, skipped in zip(items, near, unknown, strict=True):
                    for bare in () if skipped else (False, True):
                        rows["label"].append(m.label)
                        rows["traits"].append(traits(text, m, bare))
                        rows["near"].append(around.ravel().tolist())
            yield pa.RecordBatch.from_pydict(
                rows, pa.schema([("label", pa.int32()), ("traits", pa.list_(pa.int32())), ("near", pa.list_(pa.int32()))])
            )

    schema = "label INT, traits ARRAY<INT>, near ARRAY<INT>"
    rows = sample.select("text").mapInArrow(collect, schema).groupBy("label", "traits", "near").count().toPandas()
    size = len(LABELS)
    if rows.empty:
        return Field(np.zeros((TRAITS, size)), np.zeros((2, size, size)))
    x = np.zeros((len(rows), TRAITS + 2 * size))
    for i, (own, near) in enumerate(zip(rows["traits"], rows["near"], strict=True)):
        x[i, own] = 1
        x[i, TRAITS:] = near
    y = np.eye(size)[rows["label"]]
    weight = (rows["count"] / rows["count"].sum()).to_numpy()[:, None]
    w, slope = np.zeros((x.shape[1], size)), np.zeros((x.shape[1], size))
    for _ in range(steps):
        g = x.T @ (weight * (softmax(x @ w) - y)) + 1e-4 * w
        # The potential of a link is the same from both of its ends.
        for k in range(2):
            block = slice(TRAITS + k * size, TRAITS + (k + 1) * size)
            g[block] = (g[block] + g[block].T) / 2
        slope += g * g
        w -= 0.5 * g / (np.sqrt(slope) + 1e-8)
    return Field(w[:TRAITS], w[TRAITS:].reshape(2, size, size))


def beliefs(text: str, items: list[Mention], field: Field) -> np.ndarray:
    """Label probabilities of each mention after loopy message passing."""
    unary = np.array([field.traits[traits(text, m, m.label == 0)].sum(axis=0) for m in items])
    for row, m in zip(unary, items, strict=True):
        if m.label:
            row[:] = -50
            row[m.label] = 0
    edges = np.array(links(items), dtype=int).reshape(-1, 3)
    if not len(edges):
        return softmax(unary)
    source, target = np.concatenate((edges[:, 0], edges[:, 1])), np.concatenate((edges[:, 1], edges[:, 0]))
    pair = np.exp(field.pairs[np.concatenate((edges[:, 2], edges[:, 2]))])
    back = np.roll(np.arange(len(source)), len(edges))
    message = np.zeros((len(source), len(LABELS)))
    for _ in range(ROUNDS):
        incoming = unary.copy()
        np.add.at(incoming, target, message)
        out = np.einsum("ek,ekl->el", softmax(incoming[source] - message[back]), pair)
        message = 0.5 * message + 0.5 * np.log(out / out.sum(axis=1, keepdims=True))
    total = unary.copy()
    np.add.at(total, target, message)
    return softmax(total)


def find_spans(text: str | None, field: Field) -> list[Span]:
    """All spans of one text: pattern matches and what the field adds to them."""
    if not text or not EVIDENCE.search(text):
        return []
    base = pattern_spans(text)
    items = mentions(text, base)
    if all(m.label for m in items):
        return base
    added: list[Span] = []
    for m, p in zip(items, beliefs(text, items, field), strict=True):
        best = int(p[1:].argmax()) + 1
        if not m.label and p[best] >= LEAST_PROBABILITY:
            added.append((LABELS[best], m.start, m.end, False))
    return in_order(base + added, KINDS)


def personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``; null and empty texts have no spans.

    Very long texts are read whole, repeated rows give a row each, and an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = as_arrow([find_spans(t, shared.value) for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), found], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id BIGINT, spans {SPANS}")


def mask_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``[EMAIL]``; all rows and columns stay.

    A column ``n_chars`` is brought in line with the changed texts.  Null texts stay null, very long
    ones are masked whole, repeated rows alike, and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            new = [t if t is None else masked(t, find_spans(t, shared.value)) for t in texts]
            yield with_column(part, "text", pa.array(new, type=part.column("text").type))

    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))
    return out
