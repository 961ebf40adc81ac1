"""Word-count queries over the text corpus.

Words are split only on space, tab, line feed, carriage return and form
feed; case and punctuation are kept unless a query says otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.ranking import by_count_then
from geotally.functions import normalize_word, words
from geotally.operators import count_by, tokenize, top_k_per_group, word_counts
from geotally.operators.sketches import count_min_estimates
from geotally.session import cut_lineage
from geotally.sources import tables



def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of every corpus line, with its position in the line."""
    lines = tables.corpus_lines(spark, tables_dir)
    return tokenize(lines, keep=["line_id", "volume"]).select("line_id", "volume", "pos", "word")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word of the corpus."""
    return word_counts(tables.corpus_lines(spark, tables_dir).select("value"))


def word_counts_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word in each volume."""
    return word_counts(tables.corpus_lines(spark, tables_dir).select("volume", "value"), by=["volume"])


def top_words(spark: SparkSession, tables_dir: str, k: object = 10) -> DataFrame:
    """The K most frequent words of the corpus, ranked from 1."""
    counts = word_count(spark, tables_dir)
    return top_k_per_group(counts, [], by_count_then("word"), k, salt_cols=["word"]).select("word", "n", "rank")


def top_words_per_volume(spark: SparkSession, tables_dir: str, k: object = 10) -> DataFrame:
    """The K most frequent words of each volume."""
    counts = word_counts_by_volume(spark, tables_dir)
    return top_k_per_group(counts, ["volume"], by_count_then("word"), k, salt_cols=["word"]).select(
        "volume", "word", "n", "rank"
    )


def normalized_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts ignoring case and leading or trailing punctuation."""
    tokens = tokenize(tables.corpus_lines(spark, tables_dir).select("value"))
    normal = tokens.select(normalize_word(F.col("word")).alias("word")).where(F.col("word") != "")
    return count_by(normal, ["word"])


def corpus_job_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the word count: lines, words, per-volume partial rows, distinct words.

    One pass with nested aggregations (per volume and word, per word, then
    overall).  Each line contributes one marker row, so empty lines are
    counted too.
    """
    lines = tables.corpus_lines(spark, tables_dir).select("volume", "value")
    rows = lines.select("volume", F.posexplode_outer(words(F.col("value"))).alias("pos", "word"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    per_volume = rows.groupBy("volume", "word").agg(
        F.count(F.when(first, F.lit(1))).alias("lines"), F.count("word").alias("words")
    )
    per_word = per_volume.groupBy("word").agg(
        F.sum("lines").alias("lines"),
        F.sum("words").alias("words"),
        F.count(F.when(F.col("word").isNotNull(), F.lit(1))).alias("partial_rows"),
    )
    totals = per_word.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("input_lines"),
        F.coalesce(F.sum("words"), F.lit(0)).cast("bigint").alias("emitted_words"),
        F.coalesce(F.sum("partial_rows"), F.lit(0)).cast("bigint").alias("partial_rows"),
        F.count(F.when(F.col("word").isNotNull(), F.lit(1))).alias("groups"),
    )
    ratio = F.when(F.col("partial_rows") > 0, F.col("emitted_words") / F.col("partial_rows"))
    return totals.withColumn("combine_ratio", ratio.cast("double"))


def approx_word_frequencies(
    spark: SparkSession, tables_dir: str, epsilon: float = 0.0001, delta: float = 0.001
) -> DataFrame:
    """Count-min estimates of every word's count: never under, over by at most ``epsilon * N`` w.h.p.

    The sketch has ``ceil(e / epsilon)`` columns and ``ceil(ln(1 / delta))``
    rows, fixed by the parameters and not by the data.
    """
    # Counted per volume first: the sketch then takes one entry per word and
    # volume instead of one per occurrence, and the corpus is read once.
    partial = cut_lineage(word_counts_by_volume(spark, tables_dir))
    width = math.ceil(math.e / epsilon)
    depth = math.ceil(math.log(1.0 / delta))
    return count_min_estimates(partial, "word", width, depth, F.col("n")).withColumnRenamed("estimate", "n_estimate")
