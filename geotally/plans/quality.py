"""Data-quality queries: malformed lines, quarantine, duplicates, lateness, box table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import parse_decimal_integer, utc_day
from geotally.operators import (
    box_overlap_pairs as box_overlap_pairs_op,
    box_quality,
    count_by,
    line_category,
    ranked_boxes,
    reverse_geocode as reverse_geocode_op,
    top_k_per_group,
)
from geotally.plans.pairs import all_lines_geocoded, boxes, parsed_lines, policy_lines, tag_pairs
from geotally.session import fresh_path
from geotally.sources import tables, write_run

_MICROS_PER_SECOND = 1_000_000
_LATE_SECONDS = 24 * 3600


def categorized_lines(parsed: DataFrame, box_table: DataFrame) -> DataFrame:
    """Every parsed line with ``category``: its first defect, or ``ok``."""
    return all_lines_geocoded(parsed, box_table).withColumn("category", line_category())


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per source file and defect category (categories are exclusive)."""
    lines = categorized_lines(parsed_lines(spark, tables_dir), boxes(spark, tables_dir))
    return count_by(lines, ["source_file", "category"], "lines")


def photo_quarantine(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write every line the lenient jobs ignore, with its reason, as a new run of a table; read it back."""
    lines = categorized_lines(parsed_lines(spark, tables_dir), boxes(spark, tables_dir))
    quarantined = lines.where(F.col("category") != "ok").select(
        "line_id", "source_file", "arrived_at", F.col("category").alias("reason"), "value"
    )
    path = output_path or fresh_path(spark, "photo_quarantine")
    return spark.read.parquet(write_run(quarantined, path))


def _with_photo_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_lines(spark, tables_dir)
    return parsed.where(F.col("photo_id").isNotNull() & (F.col("photo_id") != ""))


def duplicate_photo_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo ids on two or more lines: line count, distinct line texts, first and last arrival."""
    lines = _with_photo_id(spark, tables_dir)
    return (
        lines.groupBy("photo_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            # Texts are told apart by their SHA-256, so that no text is shuffled.
            F.countDistinct(F.unhex(F.sha2("value", 256))).alias("distinct_values"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
        .where(F.col("lines") >= 2)
    )


def latest_line_per_photo(lines: DataFrame) -> DataFrame:
    """One line per photo id, the latest arrived (ties to the greater line_id).

    An aggregate of ``max(struct(arrived_at, line_id, ...))`` rather than a
    window: partial aggregation keeps one candidate per id and task, so a
    photo id repeated on a huge number of lines never lands in one task.
    """
    latest = F.max(F.struct("arrived_at", "line_id", "source_file", "value")).alias("latest")
    return lines.groupBy("photo_id").agg(latest).select(
        "photo_id",
        F.col("latest.line_id").alias("line_id"),
        F.col("latest.source_file").alias("source_file"),
        F.col("latest.arrived_at").alias("arrived_at"),
        F.col("latest.value").alias("value"),
    )


def photo_dedup(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write one line per photo id (the latest arrived) as a new run of a table and read it back."""
    deduped = latest_line_per_photo(_with_photo_id(spark, tables_dir))
    path = output_path or fresh_path(spark, "photo_dedup")
    return spark.read.parquet(write_run(deduped, path))


def top_tags_dedup(spark: SparkSession, tables_dir: str, k: object = 8) -> DataFrame:
    """Top K tags per country counting each photo id once, from its latest line."""
    order_and_tags = F.struct("arrived_at", "line_id", "tags", "lon", "lat")
    latest = _with_photo_id(spark, tables_dir).groupBy("photo_id").agg(F.max(order_and_tags).alias("latest"))
    pairs = tag_pairs(latest.select("latest.*"), boxes(spark, tables_dir), "lenient")
    counts = count_by(pairs, ["country", "tag"])
    order = [F.col("n").desc(), F.col("tag").asc()]
    return top_k_per_group(counts, ["country"], order, k, salt_cols=["tag"]).select("country", "tag", "n", "rank")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: lines with a readable upload time, late ones (over 24 h), and the largest delay.

    Delays are computed in exact decimal seconds, so no upload time can
    overflow.
    """
    parsed = parsed_lines(spark, tables_dir)
    uploaded = parse_decimal_integer(F.col("uploaded_raw"))
    arrived = (F.unix_micros("arrived_at").cast("decimal(38,6)") / F.lit(_MICROS_PER_SECOND)).cast("decimal(38,6)")
    lines = parsed.select(
        utc_day(F.col("arrived_at")).alias("day"),
        (arrived - uploaded.cast("decimal(38,6)")).alias("delay"),
    ).where(F.col("delay").isNotNull())
    return lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("delay") > F.lit(_LATE_SECONDS), F.lit(1))).alias("late_lines"),
        (F.max("delay").cast("double") / F.lit(3600.0)).alias("max_delay_hours"),
    )


def unmatched_points_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finite lenient points in no box, counted per ten-degree cell."""
    points = policy_lines(parsed_lines(spark, tables_dir), "lenient").select("line_id", "lon", "lat")
    finite = (F.abs("lon") <= F.lit(1.7976931348623157e308)) & (F.abs("lat") <= F.lit(1.7976931348623157e308))
    located = reverse_geocode_op(points.where(finite), boxes(spark, tables_dir), how="left")
    unmatched = located.where(F.col("country").isNull()).select(
        F.floor(F.col("lon") / F.lit(10.0)).try_cast("int").alias("cell_lon"),
        F.floor(F.col("lat") / F.lit(10.0)).try_cast("int").alias("cell_lat"),
    )
    return count_by(unmatched, ["cell_lon", "cell_lat"], "points")


def ambiguous_points_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For points in two or more boxes: how often each (winner, runner-up) occurs and how many were ties."""
    points = policy_lines(parsed_lines(spark, tables_dir), "lenient").select("line_id", "lon", "lat")
    ranked = ranked_boxes(points, boxes(spark, tables_dir), depth=2).where(F.col("containing") >= 2)
    first, second = F.col("ranked")[0], F.col("ranked")[1]
    pairs = ranked.select(
        first["country"].alias("country"),
        second["country"].alias("runner_up"),
        (first["distance"] == second["distance"]).alias("tie"),
    )
    return pairs.groupBy("country", "runner_up").agg(
        F.count(F.lit(1)).alias("points"), F.count(F.when(F.col("tie"), F.lit(1))).alias("ties")
    )


def box_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per box: inverted, point box, centre inside, number of overlapping boxes, area."""
    return box_quality(tables.country_boxes(spark, tables_dir))


def box_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of boxes sharing at least one point, with the shared rectangle's sides."""
    return box_overlap_pairs_op(tables.country_boxes(spark, tables_dir))
