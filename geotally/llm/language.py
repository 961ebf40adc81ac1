"""Language of texts that may mix several languages, by expectation maximisation over n-grams.

Each language is a distribution over hashed byte trigrams, learned from
labelled texts.  A text is a mixture of languages: its proportions are those
that make its trigrams most likely.  How many languages it holds is decided
by likelihood less a penalty per language, so that chance resemblances do not
count as a second language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.texts import drawn, slices, text_bytes, with_column

UNKNOWN = "und"
GRAM_BITS = 14
# Labelled texts per language that a model is fitted on, about; a random sample beyond that.
SAMPLE_TEXTS = 2000
ROUNDS = 8
# Shares below this are not tried as a further language of a text.
LEAST_SHARE = 0.05
# Trigrams of a text overlap and depend on each other; this share of them counts as independent evidence.
EVIDENCE = 0.2

# A-Z in lower case; ASCII characters other than letters become spaces.
LETTER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


@dataclass
class LanguageModel:
    languages: list[str]
    # Probability of each hashed trigram, one column per language.
    grams: np.ndarray


def gram_counts(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed trigrams of each text: ``(text number, trigram, count)``, in order of texts."""
    # Runs of spaces are one space, and each text begins and ends with one.
    joined = [b" " + b" ".join((t or b"").translate(LETTER_BYTES).split()) + b" " for t in texts]
    sizes = np.array([len(t) for t in joined])
    data = np.frombuffer(b"".join(joined), dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return (np.empty(0, dtype=np.int64),) * 3
    gram = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(2654435761)
    gram >>= np.uint32(32 - GRAM_BITS)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    inside = owner[:-2] == owner[2:]
    key = np.sort((owner[:-2] << np.uint64(GRAM_BITS) | gram)[inside])
    first = np.flatnonzero(np.concatenate((key[:1] == key[:1], key[1:] != key[:-1])))
    count = np.diff(np.append(first, len(key)))
    key = key[first].astype(np.int64)
    return key >> GRAM_BITS, key & ((1 << GRAM_BITS) - 1), count


def fit_languages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """A model of the languages in column ``lang`` of ``labelled``; rows with a null text or language are ignored.

    Uses at most about ``sample_texts`` whole texts per language, chosen by a
    hash of ``doc_id`` and text.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0)))
    number = {lang: i for i, lang in enumerate(languages)}
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, sample_texts / sizes[lang]))))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(languages), 1 << GRAM_BITS), dtype=np.int64)
        for part in slices(batches):
            owner, gram, n = gram_counts(text_bytes(part))
            lang = np.array([number[x] for x in part.column("lang").to_pylist()])
            np.add.at(table, (lang[owner], gram), n)
        lang, gram = np.nonzero(table)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(gram), pa.array(table[lang, gram])], names=["lang_no", "gram", "n"]
        )

    rows = (
        drawn(known, share[F.col("lang")], "text")
        .select("text", "lang")
        .mapInArrow(count, "lang_no BIGINT, gram BIGINT, n BIGINT")
        .groupBy("lang_no", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = np.full((1 << GRAM_BITS, len(languages)), 0.5)
    table[rows["gram"], rows["lang_no"]] += rows["n"]
    return LanguageModel(languages, table / table.sum(axis=0))


def mixture(
    owner: np.ndarray, count: np.ndarray, likely: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text among its ``allowed`` languages, and the log-likelihood they reach.

    ``owner`` numbers the texts from 0 in order; every text has trigrams.
    """
    first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    total = np.add.reduceat(count, first)[:, None]
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likely * share[owner]
        joint *= (count / joint.sum(axis=1))[:, None]
        share = np.add.reduceat(joint, first, axis=0) / total
    reached = np.log((likely * share[owner]).sum(axis=1)) * count
    return share, np.add.reduceat(reached, first)


def language_shares(texts: list[bytes | None], model: LanguageModel) -> np.ndarray:
    """One row per text with the share of each language; zeros for texts without a letter."""
    shares = np.zeros((len(texts), len(model.languages)))
    if not model.languages:
        return shares
    lettered = np.flatnonzero([t is not None and has_letter(t) for t in texts])
    if not len(lettered):
        return shares
    owner, gram, count = gram_counts([texts[i] for i in lettered])
    likely = model.grams[gram]
    best, _ = mixture(owner, count, likely, np.ones((len(lettered), len(model.languages))))
    order = np.argsort(-best, axis=1, kind="stable")
    chosen = np.zeros_like(best)
    chosen[np.arange(len(best)), order[:, 0]] = 1.0
    # Texts with a second share worth a look: compare the nested sets of their strongest languages.
    mixed = np.flatnonzero((best > LEAST_SHARE).sum(axis=1) > 1)
    if len(mixed):
        rows = np.flatnonzero(np.isin(owner, mixed))
        part = np.searchsorted(mixed, owner[rows])
        letters = np.bincount(part, weights=count[rows])
        top = np.full(len(mixed), -np.inf)
        for size in range(1, int((best[mixed] > LEAST_SHARE).sum(axis=1).max()) + 1):
            allowed = np.zeros((len(mixed), best.shape[1]))
            np.put_along_axis(allowed, order[mixed, :size], 1.0, axis=1)
            share, reached = mixture(part, count[rows], likely[rows], allowed)
            value = EVIDENCE * reached - size * np.log(letters + 1)
            better = value > top
            chosen[mixed[better]], top[better] = share[better], value[better]
    shares[lettered] = chosen
    return shares


def has_letter(text: bytes) -> bool:
    """Whether a UTF-8 text holds a letter of any script."""
    if text.translate(None, NO_ASCII_LETTERS):
        return text.isascii() or bool(text.translate(None, NOT_ASCII_LETTERS)) or any(map(str.isalpha, text.decode()))
    return False


# Bytes that alone cannot be part of a letter, and all bytes but the ASCII letters.
NO_ASCII_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
NOT_ASCII_LETTERS = bytes(c for c in range(256) if not (c < 128 and chr(c).isalpha()))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, languages)`` for every row of ``docs``.

    ``languages`` maps each language found in the text to its share,
    ``lang_pred`` is the one with the largest share (ties: first by name) and
    ``score`` that share.  Null texts and texts without a letter are ``und``
    with score 0.  Only the text is read.
    Very long texts are read whole, repeated rows give a row each, and an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*shared.value.languages, UNKNOWN]
        for part in slices(batches):
            shares = language_shares(text_bytes(part), shared.value)
            padded = np.column_stack((shares, np.full(len(shares), 1e-9)))
            best = padded.argmax(axis=1)
            score = np.where(best < len(names) - 1, np.clip(padded.max(axis=1), 0, 1), 0.0)
            found = [[(names[j], float(row[j])) for j in np.flatnonzero(row)] for row in shares]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    pa.array([names[i] for i in best], type=pa.string()),
                    pa.array(score),
                    pa.array(found, type=pa.map_(pa.string(), pa.float64())),
                ],
                names=["doc_id", "lang_pred", "score", "languages"],
            )

    schema = "doc_id BIGINT, lang_pred STRING, score DOUBLE, languages MAP<STRING, DOUBLE>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts in which no language can be identified, and with the missing values of ``lang`` filled in.

    A null ``lang`` becomes the main language found in the text; other values and columns stay as they are.
    Very long texts are read whole, repeated rows are treated alike, and an empty table stays empty.  A
    model without languages keeps every text that has a letter and fills in nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value.languages, type=pa.string())
        for part in slices(batches):
            texts = text_bytes(part)
            if not len(names):
                yield part.filter(pa.array([t is not None and has_letter(t) for t in texts], type=pa.bool_()))
                continue
            shares = language_shares(texts, shared.value)
            if "lang" in part.schema.names:
                lang = part.column("lang")
                main = names.take(pa.array(shares.argmax(axis=1))).cast(lang.type)
                part = with_column(part, "lang", pc.coalesce(lang, main))
            yield part.filter(pa.array(shares.any(axis=1)))

    return docs.mapInArrow(run, docs.schema)
