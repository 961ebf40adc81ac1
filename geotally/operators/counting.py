"""Counting operators: words, tags per country, merged partial counts.

All counts are ``groupBy(...).agg(count)`` or ``sum``, which Spark plans as
a partial aggregate on each input partition (the map-side combine), a
shuffle on the grouping key and a final aggregate.  A hot key therefore
crosses the network once per partition, never once per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.functions import words as word_array


def tokenize(lines: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word of each line, with its zero-based ``pos`` in the line.

    Words are maximal runs of characters other than space, tab, line feed,
    carriage return and form feed; case and punctuation are kept.
    """
    return lines.select(
        *[F.col(c) for c in keep],
        F.posexplode(word_array(F.col(value_col))).alias("pos", "word"),
    ).withColumn("pos", F.col("pos").cast("int"))


def count_by(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Number of rows per key, as BIGINT."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def word_counts(lines: DataFrame, value_col: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """``(by..., word, n)``: occurrences of each word, optionally per ``by`` columns."""
    return count_by(tokenize(lines, value_col, keep=by), [*by, "word"])


def country_tag_counts(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., country, tag, n)``: occurrences of each tag in each country."""
    return count_by(pairs, [*by, "country", "tag"])


def merge_partial_counts(partials: DataFrame, keys: Sequence[str] = ("country", "tag"), count_col: str = "n") -> DataFrame:
    """Sum already-counted rows into one total per key.

    Partials 10 and 7 give 17 whatever their order; null keys form their own
    group.
    """
    return partials.groupBy(*keys).agg(F.sum(count_col).cast("bigint").alias(count_col))
