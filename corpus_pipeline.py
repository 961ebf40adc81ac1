"""Turn a raw text corpus into a training mix.

The stages identify languages, keep one document of each near-duplicate
group, remove documents that hold benchmark passages, mask personal data and
mix the sources to their target weights.  Each stage works on all that the
stage before kept and is written to files before the next one starts, so an
interrupted run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotally.llm import decontamination, language, mixing, pii, simhash
from geotally.llm.texts import read, saved


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents in which no language can be identified."""
    return language.keep_identified(docs, language.fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold ten or more consecutive words of a benchmark item."""
    return decontamination.remove_contaminated(docs, read(spark, sf_dir, "benchmark"), window=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return pii.mask_personal_data(docs, pii.fit_field(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: runs of words in fixed-length blocks, by output shard."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
