"""Text scores from a masked language model: how well each word is predicted from the words on both sides.

The model is a small network over a window: the two words before and the two
after a masked word are looked up, summed into one hidden layer and turned
into the probability of the masked word.  The sum of the log probabilities
over all words is the pseudo-likelihood of a text.

Words are counted over the whole corpus.  The most frequent ones, as many as
the square root of all words, are classes of their own; the others share
classes by their spelling.  A probability is that of the word's group times that of the word
within it.  Groups are equally frequent, so that both steps are short and run as dense products.
Every task trains on the windows of its own texts, each window once, and the weights are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.texts import saved, slices

# At most so many words have classes of their own: the model is sent to every task and stays below 100 MB.
MOST_WORDS = 1 << 18
# Classes of the other words, by a hash of their spelling.
SPELLINGS = 2048
SIDE = 2
HIDDEN = 16
# Round r trains on every window whose number leaves r when divided by the rounds.
TRAINING_ROUNDS = 2
BATCH = 16_384
RATE = 0.05
# Rows of weights that are averaged together.
BLOCK_ROWS = 4096


class Vocabulary(dict):
    """Class of each frequent word; other words get a class by their spelling."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + crc32(word) % SPELLINGS


def lower_words(part: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts in a row, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(part.column("text")))
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    words = lists.flatten()
    # White space at the ends of a text leaves empty words.
    real = pc.not_equal(words, "")
    owner = np.repeat(np.arange(len(lengths)), lengths)[real.to_numpy(zero_copy_only=False)]
    return words.filter(real), np.bincount(owner, minlength=len(lengths))


def frequent_words(docs: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The frequent lower-cased words of all texts, most frequent first and ties by the word, and the count of every class."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = pc.value_counts(lower_words(part)[0])
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.binary()), found.field("counts")], names=["word", "n"])

    words = docs.select("text").mapInArrow(count, "word BINARY, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))
    counts = saved(words, "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.orderBy(F.desc("n"), "word").limit(min(MOST_WORDS, int(total**0.5))).collect()
    # All words beyond the last one taken share classes by their spelling.
    last = (-top[-1]["n"], bytes(top[-1]["word"])) if top else (0, b"")
    below = (-F.col("n") > last[0]) | ((-F.col("n") == last[0]) & (F.col("word") > F.lit(last[1])))
    rest = counts.where(below).groupBy((F.crc32("word") % SPELLINGS).alias("at")).agg(F.sum("n").alias("n")).collect()
    sizes = np.zeros(len(top) + SPELLINGS, dtype=np.int64)
    sizes[: len(top)] = [r["n"] for r in top]
    for r in rest:
        sizes[len(top) + r["at"]] = r["n"]
    return Vocabulary({bytes(r["word"]): i for i, r in enumerate(top)}), sizes


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, classes)``: the word classes of each text as packed 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(vocabulary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = Vocabulary(shared.value)
        for part in slices(batches):
            words, lengths = lower_words(part)
            coded = words.dictionary_encode()
            known = coded.dictionary.cast(pa.binary()).to_pylist()
            numbers = np.fromiter(map(classes.__getitem__, known), dtype=np.int32, count=len(known))[coded.indices.to_numpy()]
            rows = [own.tobytes() for own in np.split(numbers, np.cumsum(lengths)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(rows, type=pa.binary())], names=["doc_id", "classes"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id BIGINT, classes BINARY")


@dataclass
class Model:
    """All weights as rows of ``HIDDEN`` numbers, and the first class of each group.

    The rows hold one vector per class for each place of the window, then one per group and one per class to predict.
    """

    rows: np.ndarray
    first: np.ndarray

    @property
    def edge(self) -> int:
        """The class that stands for the places before and after a text."""
        return int(self.first[-1])

    @cached_property
    def group_of(self) -> np.ndarray:
        """The group of each class, in the smallest type that sorts fast."""
        groups = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        return groups.astype(np.int16)

    @property
    def group_row(self) -> int:
        return 2 * SIDE * (self.edge + 1)

    @property
    def class_row(self) -> int:
        return self.group_row + len(self.first) - 1


def start_model(sizes: np.ndarray, seed: int = 3) -> Model:
    """A model that predicts every class by its share of the words, from the count of each class."""
    seen = sizes + 1.0
    groups = int(np.ceil(len(sizes) ** 0.5))
    edges = np.searchsorted(np.cumsum(seen), np.linspace(0, seen.sum(), groups + 1)[1:-1]) + 1
    first = np.unique(np.concatenate(([0], np.minimum(edges, len(sizes) - 1), [len(sizes)])))
    mass = np.add.reduceat(seen, first[:-1])
    model = Model(np.zeros((0, HIDDEN), dtype=np.float32), first)
    model.rows = np.zeros((model.class_row + len(sizes), HIDDEN), dtype=np.float32)
    model.rows[: model.group_row] = np.random.default_rng(seed).normal(0, 0.1, (model.group_row, HIDDEN))
    # The last hidden unit is always 1.
    model.rows[model.group_row : model.class_row, -1] = np.log(mass / mass.sum())
    model.rows[model.class_row :, -1] = np.log(seen / np.repeat(mass, np.diff(first)))
    return model


def windows(rows: list[bytes], edge_class: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words around, masked word, text number)`` of every word of the texts; text edges count as a word."""
    sizes = np.array([len(r) // 4 for r in rows], dtype=np.int64)
    edge = np.full(SIDE, edge_class, dtype=np.int32)
    line = np.concatenate([x for r in rows for x in (edge, np.frombuffer(r, dtype=np.int32))] + [edge])
    owner = np.repeat(np.arange(len(rows)), sizes)
    place = np.arange(len(owner)) + SIDE * (owner + 1)
    around = np.column_stack([line[place + d] for d in range(-SIDE, SIDE + 1) if d])
    return around, line[place], owner


def hidden_layer(around: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """``(hidden units, rows read)`` of each window."""
    read = around + np.arange(2 * SIDE) * (model.edge + 1)
    hidden = model.rows.take(read[:, 0], axis=0)
    for place in range(1, 2 * SIDE):
        hidden += model.rows.take(read[:, place], axis=0)
    np.tanh(hidden, out=hidden)
    hidden[:, -1] = 1
    return hidden, read


def choose(hidden: np.ndarray, chosen: np.ndarray, options: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(log probability of the chosen one, weight of each, total weight)`` of the ``options`` in each window."""
    weight = hidden @ options.T
    np.clip(weight, -60, 60, out=weight)
    own = weight[np.arange(len(chosen)), chosen]
    np.exp(weight, out=weight)
    total = weight @ np.ones(weight.shape[1], dtype=weight.dtype)
    return own - np.log(total), weight, total


def log_probability(around: np.ndarray, masked: np.ndarray, model: Model, gradient: np.ndarray | None = None) -> np.ndarray:
    """The log probability of each masked word; adds the slopes of all weights to ``gradient``."""
    hidden, read = hidden_layer(around, model)
    group = model.group_of[masked]
    order = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[order], np.arange(len(model.first)))
    back = np.zeros_like(hidden)

    def one_choice(windows: np.ndarray | slice, chosen: np.ndarray, low: int, high: int) -> np.ndarray:
        own = hidden[windows]
        log, error, total = choose(own, chosen, model.rows[low:high])
        if gradient is not None:
            # The error of a weight is its share, less 1 for the chosen one; the division comes last, on fewer numbers.
            error[np.arange(len(chosen)), chosen] -= total
            gradient[low:high] += error.T @ (own / total[:, None])
            back[windows] += (error @ model.rows[low:high]) / total[:, None]
        return log

    log = one_choice(slice(None), group, model.group_row, model.class_row)
    for g in np.flatnonzero(np.diff(ends)):
        some = order[ends[g] : ends[g + 1]]
        low, high = model.first[g], model.first[g + 1]
        if high - low > 1:
            log[some] += one_choice(some, masked[some] - low, model.class_row + low, model.class_row + high)
    if gradient is not None:
        back *= 1 - hidden * hidden
        cells = read.T[:, :, None] * HIDDEN + np.arange(HIDDEN)
        for place in cells:
            np.add.at(gradient.reshape(-1), place.ravel(), back.ravel())
    return log


class Training:
    """AdaGrad steps on a copy of a model's weights."""

    def __init__(self, model: Model) -> None:
        self.model = Model(model.rows.copy(), model.first)
        self.gradient, self.slope = np.zeros_like(model.rows), np.zeros_like(model.rows)
        self.uses = np.zeros(len(model.rows), dtype=np.int32)

    def learn(self, around: np.ndarray, masked: np.ndarray) -> None:
        for at in range(0, len(masked), BATCH):
            self.step(around[at : at + BATCH], masked[at : at + BATCH])

    def step(self, around: np.ndarray, masked: np.ndarray) -> None:
        rows, gradient = self.model.rows, self.gradient
        log_probability(around, masked, self.model, gradient)
        used = np.flatnonzero(gradient[:, 0])
        g = gradient.take(used, axis=0)
        slope = self.slope.take(used, axis=0)
        slope += g * g
        self.slope[used] = slope
        g *= RATE
        g /= np.sqrt(slope) + 1e-6
        rows[used] -= g
        self.uses[used] += 1
        gradient[used] = 0


CHANGES = "block INT, place BINARY, uses BINARY, change BINARY"


def mean_change(table: pa.Table) -> pa.Table:
    """The changes of one block of rows, averaged over the tasks by how often each used a row."""
    total, uses = np.zeros((BLOCK_ROWS, HIDDEN)), np.zeros(BLOCK_ROWS)
    for r in table.to_pylist():
        place, n = np.frombuffer(r["place"], dtype=np.int16), np.frombuffer(r["uses"], dtype=np.int32)
        total[place] += n[:, None] * np.frombuffer(r["change"], dtype=np.float16).reshape(-1, HIDDEN).astype(np.float64)
        uses[place] += n
    mean = (total / np.maximum(uses, 1)[:, None]).astype(np.float32)
    return pa.table({"block": table.column("block")[:1], "change": pa.array([mean.tobytes()], pa.binary())})


def train(texts: DataFrame, model: Model) -> Model:
    """``model`` trained in all tasks at once, once on every window of ``texts`` from :func:`encoded`."""
    for turn in range(TRAINING_ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterable[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            old = shared.value
            training = Training(old)
            for rows in class_slices(batches):
                around, masked, _ = windows(rows["classes"], old.edge)
                training.learn(around[turn::TRAINING_ROUNDS], masked[turn::TRAINING_ROUNDS])
            for at in range(0, len(old.rows), BLOCK_ROWS):
                uses = training.uses[at : at + BLOCK_ROWS]
                place = np.flatnonzero(uses)
                if len(place):
                    change = (training.model.rows[at + place] - old.rows[at + place]).astype(np.float16)
                    parts = [place.astype(np.int16), uses[place], change]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([at // BLOCK_ROWS], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in parts)],
                        names=["block", "place", "uses", "change"],
                    )

        changes = texts.mapInArrow(run, CHANGES).groupBy("block").applyInArrow(mean_change, "block INT, change BINARY")
        rows = model.rows.copy()
        for r in changes.toLocalIterator():
            part = rows[r["block"] * BLOCK_ROWS :][:BLOCK_ROWS]
            part += np.frombuffer(r["change"], dtype=np.float32).reshape(-1, HIDDEN)[: len(part)]
        model = Model(rows, model.first)
    return model


def class_slices(batches: Iterable[pa.RecordBatch], most: int = 1 << 19) -> Iterator[dict[str, list]]:
    """Rows of encoded texts in runs of about ``most`` bytes."""
    for batch in batches:
        rows: dict[str, list] = {"doc_id": [], "classes": []}
        held = 0
        for doc_id, classes in zip(batch.column("doc_id").to_pylist(), batch.column("classes").to_pylist(), strict=True):
            rows["doc_id"].append(doc_id)
            rows["classes"].append(classes)
            held += len(classes)
            if held >= most:
                yield rows
                rows, held = {"doc_id": [], "classes": []}, 0
        if rows["doc_id"]:
            yield rows


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, log_likelihood, score)`` for every row of ``docs``, by a model trained on the same texts.

    ``log_likelihood`` sums the log probability of each word given the words
    around it and ``score`` is its mean per word.  Null and blank texts have
    no words, sum 0 and a null score.
    Very long texts are read whole, repeated rows give a row each, and an empty table gives none.
    """
    vocabulary, sizes = frequent_words(docs)
    texts = saved(encoded(docs, vocabulary), "encoded-texts")
    shared = docs.sparkSession.sparkContext.broadcast(train(texts, start_model(sizes)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in class_slices(batches):
            around, masked, owner = windows(rows["classes"], shared.value.edge)
            own = np.empty(len(masked))
            for at in range(0, len(masked), BATCH):
                part = slice(at, at + BATCH)
                own[part] = log_probability(around[part], masked[part], shared.value)
            total = np.bincount(owner, weights=own, minlength=len(rows["doc_id"])).astype(np.float64)
            size = np.bincount(owner, minlength=len(rows["doc_id"]))
            mean = pa.array(total / np.maximum(size, 1), mask=size == 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["doc_id"], type=pa.int64()), pa.array(size), pa.array(total), mean],
                names=["doc_id", "n_words", "log_likelihood", "score"],
            )

    return texts.mapInArrow(run, "doc_id BIGINT, n_words BIGINT, log_likelihood DOUBLE, score DOUBLE")
