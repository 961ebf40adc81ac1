"""Checks and corrections of published tag counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.functions import utc_day
from geotally.operators import count_by, explode_tags, merge_partial_counts, reverse_geocode
from geotally.plans.batches import chosen_deliveries, rows_of_deliveries
from geotally.plans.pairs import boxes, guarded_pairs, parsed_lines, policy_lines
from geotally.session import fresh_path
from geotally.sources import tables
from geotally.sources.versioned import read_parts, write_parts

CHANGES_SCHEMA = "country STRING, tag STRING, change BIGINT, n BIGINT, day DATE"


def count_differences(delivered: DataFrame, counted: DataFrame) -> DataFrame:
    """Keys on which two tables ``(country, tag, n)`` differ; a side without the key counts as 0.

    Both sides are added up in one grouping instead of being joined, so keys
    of one side only need no special care.
    """
    zero = F.lit(0).cast("long")
    sides = delivered.select("country", "tag", F.col("n").alias("delivered_n"), zero.alias("counted_n")).unionByName(
        counted.select("country", "tag", zero.alias("delivered_n"), F.col("n").alias("counted_n"))
    )
    totals = sides.groupBy("country", "tag").agg(
        F.sum("delivered_n").alias("delivered_n"), F.sum("counted_n").alias("counted_n")
    )
    differing = totals.withColumn("difference", F.col("delivered_n") - F.col("counted_n"))
    return differing.where("difference != 0")


def delivered_counts_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries and tags whose delivered counts differ from a fresh guarded count of the photo lines.

    Every delivered batch counts once, by its earliest delivery.
    """
    batches = tables.count_batches(spark, tables_dir)
    kept = rows_of_deliveries(batches, chosen_deliveries(batches, "earliest")).where(F.col("country").isNotNull())
    counted = count_by(guarded_pairs(spark, tables_dir), ["country", "tag"])
    return count_differences(merge_partial_counts(kept), counted)


def daily_photo_versions(parsed: DataFrame) -> DataFrame:
    """``(photo_id, day, until, tags, lon, lat)``: what counted for each photo from one day on, until another.

    A photo's version of a day is its latest line of that day.  Days on which
    nothing that is counted changed start no new version; ``until`` is null for the current one.
    """
    lines = parsed.where(F.col("photo_id").isNotNull() & (F.col("photo_id") != ""))
    latest = lines.groupBy("photo_id", utc_day(F.col("arrived_at")).alias("day")).agg(
        F.max(F.struct("arrived_at", "line_id", F.struct("tags", "lon", "lat").alias("counted")))["counted"].alias("counted")
    )
    # At most one row per photo and day is left, so no photo is too large for a window.
    by_day = Window.partitionBy("photo_id").orderBy("day")
    changed = latest.withColumn("before", F.lag("counted").over(by_day)).where(~F.col("counted").eqNullSafe(F.col("before")))
    return changed.withColumn("until", F.lead("day").over(by_day)).select("photo_id", "day", "until", "counted.*")


def tag_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(country, tag, change, n, day)``: by how much each day changed the counts of the photos known by then."""
    versions = policy_lines(daily_photo_versions(parsed_lines(spark, tables_dir)), "lenient")
    located = reverse_geocode(versions, boxes(spark, tables_dir), how="inner").select("country", "tags", "day", "until")
    events = F.array(
        F.struct(F.col("day").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")),
    )
    changes = (
        explode_tags(located)
        .select("country", "tag", F.inline(events))
        .where(F.col("day").isNotNull())
        .groupBy("country", "tag", "day")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
    so_far = Window.partitionBy("country", "tag").orderBy("day")
    return changes.withColumn("n", F.sum("change").over(so_far)).select("country", "tag", "change", "n", "day")


def tag_count_changes_job(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, days: Sequence[str] | None = None
) -> DataFrame:
    """Publish the changes of every day, or of the given ``days`` (``YYYY-MM-DD``), and return the whole table.

    Each day is a part of the table that a rerun replaces and that
    :func:`read_changes` can read alone.
    """
    path = output_path or fresh_path(spark, "tag-count-changes")
    if days is None:
        arrived = tables.photo_lines(spark, tables_dir).select(utc_day(F.col("arrived_at")).cast("string").alias("day"))
        days = [r["day"] for r in arrived.distinct().collect()]
    changes = tag_count_changes(spark, tables_dir).where(F.col("day").cast("string").isin(list(days)))
    write_parts(changes.repartitionByRange("day", "country", "tag"), path, "day", days)
    return read_changes(spark, path)


def read_changes(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """The published changes of all days, or of one ``day``."""
    return read_parts(spark, path, "day", CHANGES_SCHEMA, day).select("day", "country", "tag", "change", "n")
