"""Secrets left in texts: fixed patterns, and strings that stay incompressible next to sensitive words.

A password or key that no pattern knows still differs from the code around
it: it cannot be predicted.  Each candidate near a sensitive word is
therefore measured by what it adds to the compressed size of its
surroundings, with a compressor primed by the identifiers that are common in
such places across the corpus.  Common names cost almost nothing; random
strings cost nearly their full length, also when repeated, and are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.spans import SPANS, Span, as_arrow, covered, in_order
from geotally.llm.texts import saved, slices

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
    r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Words that make what stands around them sensitive; every assignment pattern holds one of the first four.
SENSITIVE = ("pass", "secret", "token", "key", "credential", "auth", "private", "bearer")
SENSITIVE_WORD = re.compile("|".join(SENSITIVE), re.IGNORECASE)
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}+")
# A value given to a sensitive name; unlike other candidates it may be short or hold letters only.
ASSIGNED = re.compile(
    rf"(?:{'|'.join(SENSITIVE)})[A-Za-z0-9_-]*+[\"']?\x20*(?:[:=]|\bis\b)\x20*[\"']?([A-Za-z0-9+/_=-]{{6,}}+)", re.IGNORECASE
)
# The next line, if it holds a single string.
NEXT_LINE = re.compile(r"[^A-Za-z0-9+/_=\n-]*+\n[^A-Za-z0-9+/_=\n-]*+([A-Za-z0-9+/_=-]++)(?=[^A-Za-z0-9+/_=\n-]*+(?:\n|\Z))")
# Strings this long may be wrapped, with a last line of any length.
WRAPPED = 32
# Characters on both sides that are searched around a sensitive word besides its line, and that a candidate is compressed with.
SURROUNDINGS = 160
STRING_START, STRING_END = re.compile(r"[A-Za-z0-9+/_=-]*+"), re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]++\Z")
# Parts of a candidate that are long enough to give it away where they are repeated.
PART = re.compile(r"[A-Za-z0-9]{4,}+")
IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{2,}")
# Plain words inside identifiers; random strings seldom hold letters of one case that can be pronounced.
NAME = re.compile(r"[A-Z][a-z]{3,}|[a-z]{4,}|[A-Z]{4,}")
UNPRONOUNCEABLE = re.compile(r"[^aeiouy]{4}|[aeiouy]{3}|^[^aeiouy]*$", re.IGNORECASE)
# Bytes that a known name inside a candidate counts as: about a reference to a word of the dictionary.
NAME_BYTES = 2
DICTIONARY_WORDS = 4096
# Compressed bytes per character from which a candidate counts as unpredictable.
LEAST_NOVELTY = 0.7


def pattern_spans(text: str, sensitive: bool) -> list[Span]:
    found: list[Span] = []
    if sensitive:
        found += [("assign", *m.span(), True) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), True) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), True) for m in HEX.finditer(text)]
    return in_order(found, KINDS)


def surroundings(text: str, start: int, end: int) -> tuple[str, str]:
    """Text before and after a string, without strings that are cut off at the outer ends."""
    first, last = max(0, start - SURROUNDINGS), end + SURROUNDINGS
    before, after = text[first:start], text[end:last]
    if first and STRING_START.match(text, first - 1).end() > first:
        before = before[STRING_START.match(before).end() :]
    if STRING_START.match(text[last : last + 1]).end():
        after = STRING_END.sub("", after)
    return before, after


def sensitive_ranges(text: str) -> list[list[int]]:
    """Start and end of the lines with sensitive words and of what is near these words, in order and apart."""
    ranges: list[list[int]] = []
    line_start, line_end = 0, -1
    for word in SENSITIVE_WORD.finditer(text):
        if word.start() > line_end:
            line_start = text.rfind("\n", line_end + 1, word.start()) + 1 or line_end + 1
            line_end = text.find("\n", word.end())
            line_end = len(text) if line_end < 0 else line_end
        start, end = min(line_start, word.start() - SURROUNDINGS), max(line_end, word.end() + SURROUNDINGS)
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    return ranges


def is_mixed(value: str) -> bool:
    return any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def is_plain(value: str) -> bool:
    """Whether a string is made of pronounceable words, or has no letter."""
    return 2 * sum(map(len, names(value))) >= len(value) or not any(c.isalpha() for c in value)


def strings_to_measure(text: str) -> list[tuple[int, int]]:
    """Start and end of long strings of letters and digits, and of the values of sensitive names unless they are plain words."""
    long = {m.span() for m in CANDIDATE.finditer(text) if is_mixed(m[0])}
    return sorted(long | {m.span(1) for m in ASSIGNED.finditer(text) if not is_plain(m[1])})


def continues(value: str, line: str) -> bool:
    """Whether ``line`` can be the next line of a secret with the line ``value``: not made of plain words or marks."""
    if 2 * sum(map(len, names(line))) >= len(line):
        return False
    return len(line) >= 12 and is_mixed(line) or WRAPPED <= len(value) >= len(line) and any(c.isalnum() for c in line)


def candidates(text: str, base: list[Span]) -> list[dict]:
    """Long strings of letters and digits near a sensitive word, and the lines that continue them, with the text around them."""
    found: list[dict] = []
    taken = covered(text, base)

    def add(a: int, b: int, continued: bool) -> None:
        before, after = surroundings(text, a, b)
        found.append({"start": a, "end": b, "value": text[a:b], "before": before, "after": after, "continued": continued})

    ranges = iter(sensitive_ranges(text))
    near = next(ranges, None)
    done = 0
    for a, b in strings_to_measure(text):
        while near and near[1] <= a:
            near = next(ranges, None)
        if not near:
            break
        if a < done or b <= near[0] or taken.find(1, a, b) >= 0:
            continue
        add(a, b, False)
        while (line := NEXT_LINE.match(text, b)) and continues(text[a:b], line[1]) and taken.find(1, *line.span(1)) < 0:
            a, b = line.span(1)
            add(a, b, True)
        done = b
    return found


CANDIDATES = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, value: STRING, before: STRING, after: STRING, continued: BOOLEAN>>"
CANDIDATE_TYPE = pa.list_(
    pa.struct(
        [("start", pa.int64()), ("end", pa.int64())]
        + [(n, pa.string()) for n in ("value", "before", "after")]
        + [("continued", pa.bool_())]
    )
)


def first_pass(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pattern matches and candidates of every text."""
    for part in slices(batches):
        spans, maybe = [], []
        for text in part.column("text").to_pylist():
            text = text or ""
            lower = text.lower()
            sensitive = any(word in lower for word in SENSITIVE)
            base = pattern_spans(text, sensitive)
            spans.append(base)
            maybe.append(candidates(text, base) if sensitive else [])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").cast(pa.int64()), as_arrow(spans), pa.array(maybe, CANDIDATE_TYPE)],
            names=["doc_id", "spans", "candidates"],
        )


def names(text: str) -> list[str]:
    return [w for w in NAME.findall(text) if not UNPRONOUNCEABLE.search(w)]


def words_around(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(word, secret)`` for texts around candidates, and for candidates themselves if ``secret``.

    Plain words inside identifiers are listed too; those of a candidate do not give it away.
    """
    for batch in batches:
        words, secret = [], []
        for text, own in zip(batch.column("text").to_pylist(), batch.column("secret").to_pylist(), strict=True):
            plain = set(names(text))
            found = set(IDENTIFIER.findall(text))
            found = found - plain if own else found | plain
            words += found
            secret += [own] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(secret, pa.bool_())], names=["word", "secret"])


def common_words(found: DataFrame) -> list[str]:
    """The commonest words around candidates, most frequent first, without those that are part of any candidate.

    Each distinct surrounding text counts once, so copies of a document add nothing.
    """
    each = found.select(F.explode("candidates").alias("c"))
    around = each.select(F.concat_ws(" ", "c.before", "c.after").alias("text"), F.lit(False).alias("secret"))
    own = each.select(F.col("c.value").alias("text"), F.lit(True).alias("secret"))
    words = around.unionByName(own).distinct().mapInArrow(words_around, "word STRING, secret BOOLEAN")
    counts = words.groupBy("word").agg(F.count("*").alias("n"), F.max("secret").alias("secret"))
    top = counts.where("n > 1 AND NOT secret").orderBy(F.desc("n"), "word").limit(DICTIONARY_WORDS).collect()
    return [r["word"] for r in top]


def novelty(candidate: dict, compressor: zstandard.ZstdCompressor, common: frozenset[str] = frozenset()) -> float:
    """Compressed bytes that a candidate adds to its surroundings, per character.

    Copies of the candidate in its surroundings do not count, as a secret is no less secret when repeated.
    Plain words inside it that are among the ``common`` ones are known.
    """
    value, before, after = (candidate[k] for k in ("value", "before", "after"))
    size = len(value)
    for part in dict.fromkeys([value, *PART.findall(value)]):
        before, after = before.replace(part, ""), after.replace(part, "")
    known = [w for w in names(value) if w in common]
    for name in known:
        value = value.replace(name, "", 1)
    before, value, after = before.encode(), value.encode(), after.encode()
    added = len(compressor.compress(before + value + after)) - len(compressor.compress(before + after))
    return (added + NAME_BYTES * len(known)) / size


def novel_spans(maybe: list[dict], compressor: zstandard.ZstdCompressor, common: frozenset[str] = frozenset()) -> list[Span]:
    """The unpredictable ones of a text's candidates; lines that continue a reported one belong to it."""
    found: list[Span] = []
    reported = False
    for c in maybe:
        reported = c["continued"] and reported or novelty(c, compressor, common) >= LEAST_NOVELTY
        if reported:
            found.append(("novel", c["start"], c["end"], False))
    return found


def secret_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``; null and empty texts have no spans.

    Spans of kind ``novel`` are those found by compression; they overlap no pattern match.
    Very long texts are read whole, repeated rows give a row each, and an empty table gives none.
    """
    found = saved(docs.select("doc_id", "text").mapInArrow(first_pass, f"doc_id BIGINT, spans {SPANS}, candidates {CANDIDATES}"), "secret-candidates")
    common = common_words(found)
    # The end of a dictionary is the cheapest to refer to, so the commonest come last.
    primer = " ".join([*reversed(common), *SENSITIVE]).encode()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        known = frozenset(common)
        for batch in batches:
            rows = []
            for spans, maybe in zip(batch.column("spans").to_pylist(), batch.column("candidates").to_pylist(), strict=True):
                base: list[Span] = [(s["kind"], s["start"], s["end"], True) for s in spans]
                rows.append(in_order(base + novel_spans(maybe, compressor, known), KINDS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), as_arrow(rows)], names=["doc_id", "spans"])

    return found.mapInArrow(run, f"doc_id BIGINT, spans {SPANS}")
