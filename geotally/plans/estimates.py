"""Approximate queries: distinct counts, heavy hitters and quantiles with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.sketches import misra_gries_heavy_hitters
from geotally.plans.pairs import boxes, geocoded_lines, lenient_pairs, parsed_lines

# HyperLogLog++ relative standard deviation; 5% error is then five deviations.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_owners_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct owners among each country's geocoded lines."""
    geo = geocoded_lines(parsed_lines(spark, tables_dir), boxes(spark, tables_dir), keep=["owner"])
    return geo.groupBy("country").agg(
        F.approx_count_distinct("owner", DISTINCT_RSD).cast("double").alias("owners_estimate")
    )


def approx_distinct_tags_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct tags among each country's lenient pairs."""
    pairs = lenient_pairs(spark, tables_dir)
    return pairs.groupBy("country").agg(
        F.approx_count_distinct("tag", DISTINCT_RSD).cast("double").alias("tags_estimate")
    )


def approx_heavy_hitter_tags(
    spark: SparkSession, tables_dir: str, phi: float = 0.01, epsilon: float = 0.001
) -> DataFrame:
    """Tags holding at least a ``phi`` share of their country's occurrences (Misra-Gries summaries)."""
    pairs = lenient_pairs(spark, tables_dir).select("country", "tag")
    return misra_gries_heavy_hitters(pairs, "country", "tag", phi, epsilon)


def approx_lines_per_owner_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lines per owner."""
    quantiles = F.percentile_approx("lines", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    owned = parsed_lines(spark, tables_dir).where(F.col("owner").isNotNull() & (F.col("owner") != ""))
    return (
        owned.groupBy("owner")
        .agg(F.count(F.lit(1)).alias("lines"))
        .agg(quantiles.alias("q"))
        .select(
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )
