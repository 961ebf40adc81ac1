"""Queries over partial tag counts delivered by upstream sites.

A delivery is all rows of one ``(batch_id, delivered_at)``; a batch can be
delivered more than once with identical rows.  Deliveries are picked by
aggregating the small table of distinct deliveries and joining it back, so
no window ever sorts all rows of a (possibly huge) batch in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.ranking import by_count_then
from geotally.operators import country_lookup as country_lookup_op, merge_partial_counts as merge_op, top_k_per_group
from geotally.sources import tables



def chosen_deliveries(batches: DataFrame, which: str = "earliest") -> DataFrame:
    """``(batch_id, delivered_at)`` of the delivery of each batch that counts."""
    pick = F.min if which == "earliest" else F.max
    return (
        batches.select("batch_id", "delivered_at")
        .distinct()
        .groupBy("batch_id")
        .agg(pick("delivered_at").alias("delivered_at"))
    )


def rows_of_deliveries(batches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The rows of ``batches`` that belong to the given deliveries."""
    return batches.join(deliveries, ["batch_id", "delivered_at"], "left_semi")


def merge_partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum every delivered partial count per (country, tag); null country is its own group."""
    return merge_op(tables.count_batches(spark, tables_dir).select("country", "tag", "n"))


def country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct delivered country code with its box record, or nulls when unknown."""
    codes = tables.count_batches(spark, tables_dir).select("country").where(F.col("country").isNotNull()).distinct()
    resolved = country_lookup_op(codes, tables.country_boxes(spark, tables_dir), "country")
    return resolved.select(
        "country", "country_id", "min_lon", "min_lat", "max_lon", "max_lat", "centre_lon", "centre_lat"
    )


def staged_counts_ranking(batches: DataFrame, k: object = 8) -> DataFrame:
    """Top K tags per country from delivered partials, each batch counted once (its latest delivery)."""
    kept = rows_of_deliveries(batches, chosen_deliveries(batches, "latest")).where(F.col("country").isNotNull())
    totals = merge_op(kept.select("country", "tag", "n"))
    return top_k_per_group(totals, ["country"], by_count_then("tag"), k, salt_cols=["tag"]).select(
        "country", "tag", "n", "rank"
    )
