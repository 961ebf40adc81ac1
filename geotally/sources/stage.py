"""Saved stages of partial counts.

A stage is a Parquet table of ``(country, tag, n)`` rows that a later run
reads back with a fixed schema, so the second half of a two-step job never
rereads the raw input.  Several rows may share a key; readers sum them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGE_SCHEMA = "country STRING, tag STRING, n BIGINT"


def write_stage(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save ``(country, tag, n)`` partial counts as Parquet."""
    counts.select(
        F.col("country").cast("string"), F.col("tag").cast("string"), F.col("n").cast("bigint")
    ).write.mode(mode).parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved stage with its fixed schema."""
    return spark.read.schema(STAGE_SCHEMA).parquet(path)
