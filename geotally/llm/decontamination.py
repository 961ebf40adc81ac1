"""Find and remove training texts that contain passages of a benchmark, with suffix arrays.

Each task cuts its texts into shards of bounded size and builds a suffix
array over the words of a shard.  Every suffix of every benchmark item is
then binary-searched in it: the suffixes that share its first words lie side
by side, so one search gives all places where the passage occurs, and the
match at each place is extended to its full length.

Words that no benchmark item uses can be part of no match.  They all get the
number 0, which ends a suffix, and suffixes that begin with one are left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.texts import slices, text_bytes

WINDOW_WORDS = 10
# Benchmark text sent to the tasks at a time; a larger benchmark is searched in several blocks of items.
BLOCK_BYTES = 4 << 20
# Places looked at together when the matches of a shard are listed.
PLACE_BLOCK = 1 << 20

# Letters A-Z in lower case; every other ASCII character that is no digit or letter becomes a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class Suffixes:
    """The benchmark suffixes to search: where each starts in the line of all items' words, its prefix length and its item.

    A 0 follows the words of each item.
    """

    vocabulary: dict[bytes, int]
    line: np.ndarray
    start: np.ndarray
    width: np.ndarray
    item: np.ndarray
    ids: list[str | None]
    longest: int


def benchmark_suffixes(items: list[tuple[str | None, bytes | None]], window: int) -> Suffixes:
    """Every suffix that starts a window; an item shorter than a window is searched whole."""
    vocabulary: dict[bytes, int] = {}
    line, start, width, item, ids = [], [], [], [], []
    longest = 0
    for item_id, text in items:
        numbers = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
        size = min(window, len(numbers))
        count = len(numbers) - size + 1 if numbers else 0
        start += range(len(line), len(line) + count)
        width += [size] * count
        item += [len(ids)] * count
        line += [*numbers, 0]
        longest = max(longest, len(numbers))
        ids.append(item_id)
    # A prefix is read at the full window, also at the end of the line.
    line += [0] * window
    return Suffixes(vocabulary, *(np.array(x, dtype=np.int64) for x in (line, start, width, item)), ids, longest)


def suffix_array(numbers: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the suffixes that begin with a known word, sorted by their first ``depth`` words.

    Suffixes end at the first 0.  ``numbers`` must end with ``depth`` zeros.
    Packs a few words into one sort key first, then doubles the sorted depth,
    each time only among suffixes that are still tied.
    """
    bits = max(1, int(numbers.max(initial=0)).bit_length())
    span = max(1, min(depth, 62 // bits))
    starts = np.flatnonzero(numbers)
    key = numbers[starts]
    alive = np.ones(len(starts), dtype=bool)
    for k in range(1, span):
        following = numbers[starts + k]
        alive &= following != 0
        key = key << bits | np.where(alive, following, 0)
    order = np.argsort(key, kind="stable")
    array, key, alive = starts[order], key[order], alive[order]
    rank = np.zeros(len(numbers) + 1, dtype=np.int64)
    new = np.concatenate(([True], key[1:] != key[:-1])) if len(key) else np.empty(0, dtype=bool)
    group = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    rank[array] = group + 1
    tied = np.flatnonzero(alive & ~(new & np.concatenate((new[1:], [True])))) if len(key) else np.empty(0, dtype=np.int64)
    while span < depth and len(tied):
        # Places of the array that are tied; ended suffixes of the same group come before all of them.
        at, first = array[tied], group[tied]
        following = rank[np.minimum(at + span, len(numbers))]
        order = np.lexsort((following, first))
        at, first, following = at[order], first[order], following[order]
        array[tied] = at
        new = np.concatenate(([True], (first[1:] != first[:-1]) | (following[1:] != following[:-1])))
        group[tied] = np.maximum.accumulate(np.where(new, tied, 0))
        rank[at] = group[tied] + 1
        tied = tied[(following != 0) & ~(new & np.concatenate((new[1:], [True])))]
        span *= 2
    return array


def prefix_range(array: np.ndarray, numbers: np.ndarray, wanted: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """For each benchmark suffix, the run of ``array`` whose suffixes share its first ``width`` words."""
    edges = []
    width = int(wanted.width.max(initial=0))
    queries = wanted.line[wanted.start[:, None] + np.arange(width)]
    used = np.arange(width)[None, :] < wanted.width[:, None]
    for right in (False, True):
        low, high = np.zeros(len(queries), dtype=np.int64), np.full(len(queries), len(array), dtype=np.int64)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            there = numbers[array[middle][:, None] + np.arange(width)]
            differs = (there != queries[open_]) & used[open_]
            first = differs.argmax(axis=1)
            row = np.arange(len(open_))
            less = there[row, first] < queries[open_, first]
            below = np.where(differs[row, first], less, right)
            low[open_] = np.where(below, middle + 1, low[open_])
            high[open_] = np.where(below, high[open_], middle)
        edges.append(low)
    return edges[0], edges[1]


@dataclass
class Matches:
    """Matches of one shard of texts: text number, first word in it, length in words and item number."""

    sizes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray


def search(texts: list[bytes | None], wanted: Suffixes) -> Matches:
    """All places in ``texts`` where a benchmark suffix matches its window or more, at full length.

    A match that could start one word earlier is left out, as the match from there contains it.
    """
    parts, sizes = [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        parts.append(np.fromiter(map(wanted.vocabulary.get, words, repeat(0)), dtype=np.int64, count=len(words)))
        parts.append(np.zeros(1, dtype=np.int64))
    numbers = np.concatenate([*parts, np.zeros(2 * wanted.longest + 2, dtype=np.int64)])
    array = suffix_array(numbers, wanted.longest)
    low, high = prefix_range(array, numbers, wanted)
    total = np.cumsum(high - low)
    found, at = [np.empty((2, 0), dtype=np.int64)], 0
    while at < len(total):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PLACE_BLOCK, side="right")))
        count = (high - low)[at:stop]
        query = np.repeat(np.arange(at, stop), count)
        place = array[np.repeat(low[at:stop] - (np.cumsum(count) - count), count) + np.arange(len(query))]
        before = numbers[place - 1]
        begins = (before == 0) | (before != wanted.line[wanted.start[query] - 1])
        found.append(np.stack((query[begins], place[begins])))
        at = stop
    query, place = np.concatenate(found, axis=1)
    length = wanted.width[query].copy()
    growing = np.arange(len(query))
    while growing.size:
        following = numbers[place[growing] + length[growing]]
        growing = growing[(following != 0) & (following == wanted.line[wanted.start[query[growing]] + length[growing]])]
        length[growing] += 1
    first = np.cumsum([0, *(n + 1 for n in sizes)])
    text = np.searchsorted(first, place, side="right") - 1
    return Matches(np.array(sizes, dtype=np.int64), text, place - first[text], length, wanted.item[query])


def benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[Suffixes]:
    """The benchmark in blocks of items of at most ``BLOCK_BYTES`` of text, never held at once."""
    items, held = [], 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    for row in rows.toLocalIterator():
        text = None if row.text is None else bytes(row.text)
        if items and held + len(text or b"") > BLOCK_BYTES:
            yield benchmark_suffixes(items, window)
            items, held = [], 0
        items.append((row.item_id, text))
        held += len(text or b"")
    yield benchmark_suffixes(items, window)


MATCHES = "ARRAY<STRUCT<start_word: BIGINT, n_words: BIGINT, item_id: STRING>>"
MATCH_TYPE = pa.list_(pa.struct([("start_word", pa.int64()), ("n_words", pa.int64()), ("item_id", pa.string())]))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Verbatim benchmark passages in each text: ``(doc_id, n_words, items, matches)``.

    ``matches`` lists each longest match with its first word, length and item;
    ``items`` the ids of the matched items, sorted.  A match has at least
    ``window`` words, or the whole item if that is shorter.  Words are runs of
    letters, digits and non-ASCII characters, with A-Z in lower case.  Null
    texts have no words.  A benchmark item without words matches nothing; one
    without an id is matched but not listed in ``items``.  Every row of
    ``docs`` gives one row; an empty table gives none, and an empty benchmark matches nothing.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in benchmark_blocks(benchmark, window)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = text_bytes(part)
            matches: list[list[dict]] = [[] for _ in texts]
            for shared in blocks:
                wanted = shared.value
                m = search(texts, wanted)
                order = np.lexsort((m.item, -m.length, m.start, m.text))
                reached: dict[tuple[int, int], int] = {}
                for text, start, length, item in zip(
                    *(x[order].tolist() for x in (m.text, m.start, m.length, m.item)), strict=True
                ):
                    # A suffix of a match found before it says nothing new.
                    if start + length > reached.get((text, item), 0):
                        reached[text, item] = start + length
                        matches[text].append({"start_word": start, "n_words": length, "item_id": wanted.ids[item]})
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(m.sizes), pa.array(matches, MATCH_TYPE)],
                names=["doc_id", "n_words", "matches"],
            )

    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id BIGINT, n_words BIGINT, matches {MATCHES}")
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    return found.select("doc_id", "n_words", items.alias("items"), "matches")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the texts that hold a benchmark passage; columns and other rows stay as they are."""
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in benchmark_blocks(benchmark, window)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for shared in blocks:
                clean = np.ones(part.num_rows, dtype=bool)
                clean[search(text_bytes(part), shared.value).text] = False
                part = part.filter(pa.array(clean))
            yield part

    return docs.mapInArrow(run, docs.schema)
