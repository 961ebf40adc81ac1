"""Shared building blocks of the photo queries: parsed lines, geocoded lines, tag pairs.

Geocoding happens once per line, before tags are exploded, so the lookup
work does not grow with the number of tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators import explode_tags, guarded_lines, lenient_lines, parse_photo_lines, reverse_geocode
from geotally.operators.photos import lenient_condition, with_coordinates
from geotally.sources import tables

POLICIES = ("lenient", "guarded")


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every photo line with its positional fields."""
    return parse_photo_lines(tables.photo_lines(spark, tables_dir))


def boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.country_boxes(spark, tables_dir)


def policy_lines(parsed: DataFrame, policy: str = "lenient", on_malformed: str = "drop") -> DataFrame:
    """The lines a policy keeps, with ``lon`` and ``lat``."""
    if policy == "lenient":
        return lenient_lines(parsed)
    if policy == "guarded":
        return guarded_lines(parsed, on_malformed)
    raise ValueError(f"policy must be one of {POLICIES}, got {policy!r}")


def geocoded_lines(
    parsed: DataFrame,
    box_table: DataFrame,
    policy: str = "lenient",
    on_malformed: str = "drop",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Lines of a policy that fall in a country box, with ``country``.

    Columns: ``line_id``, ``tags``, ``lon``, ``lat``, ``country_id``,
    ``country`` and the ``keep`` columns.
    """
    ids = ["line_id"] if "line_id" in parsed.columns else []
    lines = policy_lines(parsed, policy, on_malformed).select(*ids, "tags", "lon", "lat", *keep)
    return reverse_geocode(lines, box_table, how="inner")


def all_lines_geocoded(parsed: DataFrame, box_table: DataFrame) -> DataFrame:
    """Every parsed line, with ``country`` for lenient lines in a box and null otherwise."""
    lenient = lenient_condition()
    coords = with_coordinates(parsed)
    located = coords.withColumn("lon", F.when(lenient, F.col("lon"))).withColumn("lat", F.when(lenient, F.col("lat")))
    return reverse_geocode(located, box_table, how="left")


def tag_pairs(
    parsed: DataFrame,
    box_table: DataFrame,
    policy: str = "lenient",
    on_malformed: str = "drop",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per tag of every geocoded line: ``line_id``, ``pos``, ``country``, ``tag`` and ``keep``."""
    geo = geocoded_lines(parsed, box_table, policy, on_malformed, keep)
    ids = ["line_id"] if "line_id" in geo.columns else []
    return explode_tags(geo.select(*ids, "country", "tags", *keep))


def lenient_pairs(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    return tag_pairs(parsed_lines(spark, tables_dir), boxes(spark, tables_dir), "lenient", keep=keep)


def guarded_pairs(
    spark: SparkSession, tables_dir: str, on_malformed: str = "drop", keep: Sequence[str] = ()
) -> DataFrame:
    return tag_pairs(parsed_lines(spark, tables_dir), boxes(spark, tables_dir), "guarded", on_malformed, keep)


def current_photos(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """``photo_id`` and parsed ``fields`` of the latest arrived line of every photo.

    Lines without a photo id are left out; ties go to the greater ``line_id``.
    An aggregate, so a photo id on very many lines never lies in one task.
    """
    parsed = parsed_lines(spark, tables_dir).where(F.col("photo_id").isNotNull() & (F.col("photo_id") != ""))
    latest = F.max(F.struct("arrived_at", "line_id", *fields)).alias("latest")
    return parsed.groupBy("photo_id").agg(latest).select("photo_id", *(F.col(f"latest.{f}").alias(f) for f in fields))
