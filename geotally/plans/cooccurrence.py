"""Tags used together: pair counts per country and clusters of related tags.

Pairs are counted with the a-priori pruning rule: a pair can only be on
``min_lines`` lines if each of its tags is, so each line first drops the
tags that are rare in its country.  The pair rows that remain are counted
with a partial aggregation.  The per-line tag sets feed both the tag
frequencies and the pairs, so they are materialised once in a shared
folder (:func:`geotally.session.cut_lineage`) instead of parsing and
geocoding the raw lines twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import split_tags
from geotally.operators.graph import connected_components
from geotally.plans.pairs import boxes, geocoded_lines, parsed_lines
from geotally.session import cut_lineage


def tag_pair_counts_table(geo: DataFrame, min_lines: int = 5) -> DataFrame:
    """``(country, tag_a, tag_b, lines)`` from geocoded lines with ``line_id``, ``country`` and ``tags``."""
    distinct_tags = F.array_distinct(F.filter(split_tags(F.col("tags")), lambda t: t != ""))
    line_sets = cut_lineage(geo.select("line_id", "country", distinct_tags.alias("tags")).where(F.size("tags") >= 2))
    line_tags = line_sets.select("line_id", "country", F.explode("tags").alias("tag"))
    frequent = (
        line_tags.groupBy("country", "tag")
        .agg(F.count(F.lit(1)).alias("tag_lines"))
        .where(F.col("tag_lines") >= min_lines)
        .select("country", "tag")
    )
    kept = (
        line_tags.join(frequent, ["country", "tag"], "left_semi")
        .groupBy("line_id", "country")
        .agg(F.array_sort(F.collect_list("tag")).alias("tags"))
        .where(F.size("tags") >= 2)
    )
    # First one tag of the line, then the tags behind it: no task ever holds all pairs of a line.
    firsts = kept.select("country", "tags", F.posexplode("tags").alias("pos", "tag_a"))
    behind = F.slice("tags", F.col("pos") + 2, F.size("tags"))
    pairs = firsts.select("country", "tag_a", F.explode(behind).alias("tag_b"))
    return (
        pairs.groupBy("country", "tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= min_lines)
    )


def tag_pair_counts(spark: SparkSession, tables_dir: str, min_lines: int = 5) -> DataFrame:
    """Per country, lines carrying each pair of different tags, for pairs on at least ``min_lines`` lines."""
    geo = geocoded_lines(parsed_lines(spark, tables_dir), boxes(spark, tables_dir))
    return tag_pair_counts_table(geo, min_lines)


def tag_cooccurrence_components(spark: SparkSession, tables_dir: str, min_lines: int = 5) -> DataFrame:
    """Clusters of tags often used together: connected components of the pair graph per country."""
    edges = tag_pair_counts(spark, tables_dir, min_lines)
    components = connected_components(edges, ["country"], "tag_a", "tag_b")
    return components.select("country", F.col("vertex").alias("tag"), "component")
