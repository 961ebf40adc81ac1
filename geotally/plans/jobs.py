"""End-to-end batch jobs that read raw input files and write result files.

These are the command-line style jobs: they read text (or Parquet) from an
input path, compute with the operators, and write text lines in the
layouts downstream tools expect.  Text outputs use Spark's default
``errorifexists`` mode, so an existing output path is refused before any
work starts.  Each job returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.ranking import by_count_then
from geotally.functions import parse_decimal_integer, split_tags
from geotally.functions.time import epoch_timestamp
from geotally.operators import (
    country_tag_counts,
    guarded_failures,
    merge_partial_counts,
    parse_k,
    parse_photo_lines,
    reverse_geocode,
    top_k_per_group,
    word_counts,
)
from geotally.plans.batches import staged_counts_ranking
from geotally.plans.pairs import tag_pairs
from geotally.plans.photos import country_tag_count
from geotally.session import cut_lineage, fresh_path
from geotally.sources import (
    read_key_value_text,
    read_stage,
    read_text_lines,
    refuse_existing,
    tables,
    write_key_value_text,
    write_sharded_key_value_text,
    write_run,
    write_stage,
)



class MalformedInputError(ValueError):
    """Raised by guarded jobs in fail mode when an input line cannot be read."""


def _read_boxes(spark: SparkSession, boxes_path: str) -> DataFrame:
    return spark.read.schema(tables.COUNTRY_BOXES_SCHEMA).parquet(boxes_path)


def _rank_countries(counts: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(counts, ["country"], by_count_then("tag"), k, salt_cols=["tag"]).select(
        "country", "tag", "n", "rank"
    )


def write_ranking(ranking: DataFrame, output_path: str) -> DataFrame:
    """Write ``country<TAB>tag`` lines, best first within each country, and return the ranking.

    The ranking (at most K rows per country) is checkpointed first, so the
    counting behind it runs once for both the file and the returned rows.
    """
    refuse_existing(ranking.sparkSession, output_path)
    ranking = cut_lineage(ranking)
    write_key_value_text(ranking, output_path, ["country"], "tag", order_by=["country", "rank"])
    return ranking


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count every word of the text at ``input_path``; write ``word<TAB>n`` lines sorted by word."""
    counts = word_counts(read_text_lines(spark, input_path))
    write_key_value_text(counts, output_path, ["word"], "n", order_by=["word"])
    return read_key_value_text(spark, output_path, ["word"], "n")


def word_count_sharded_job(spark: SparkSession, input_path: str, output_path: str, shards: int = 3) -> DataFrame:
    """Word count written as at most ``shards`` files with disjoint words, each sorted by word."""
    counts = word_counts(read_text_lines(spark, input_path))
    write_sharded_key_value_text(counts, output_path, ["word"], "n", shards)
    return read_key_value_text(spark, output_path, ["word"], "n")


def _lenient_counts(spark: SparkSession, lines_path: str, boxes_path: str) -> DataFrame:
    parsed = parse_photo_lines(read_text_lines(spark, lines_path))
    return country_tag_counts(tag_pairs(parsed, _read_boxes(spark, boxes_path), "lenient"))


def country_tag_count_job(spark: SparkSession, lines_path: str, boxes_path: str, output_path: str) -> DataFrame:
    """Lenient tag counts per country over raw photo text; write ``country tag<TAB>n`` lines."""
    counts = _lenient_counts(spark, lines_path, boxes_path)
    write_key_value_text(counts, output_path, ["country", "tag"], "n", order_by=["country", "tag"])
    return read_key_value_text(spark, output_path, ["country", "tag"], "n")


def top_tags_job(spark: SparkSession, lines_path: str, boxes_path: str, output_path: str, k: object) -> DataFrame:
    """The K most frequent tags per country (lenient policy); write them best first per country.

    K and the output path are checked before any input is read.
    """
    k = parse_k(k)
    refuse_existing(spark, output_path)
    return write_ranking(_rank_countries(_lenient_counts(spark, lines_path, boxes_path), k), output_path)


def _guarded_parsed(spark: SparkSession, lines_path: str, on_malformed: str) -> DataFrame:
    parsed = parse_photo_lines(read_text_lines(spark, lines_path))
    if on_malformed == "fail":
        failures = guarded_failures(parsed)
        if not failures.isEmpty():
            first = failures.select("reason", "value").first()
            raise MalformedInputError(f"unreadable photo line ({first['reason']}): {first['value'][:200]!r}")
    return parsed


def guarded_counts(spark: SparkSession, lines_path: str, boxes_path: str, on_malformed: str = "fail") -> DataFrame:
    """Exact guarded tag counts per country; in fail mode, stop first if any line is unreadable."""
    parsed = _guarded_parsed(spark, lines_path, on_malformed)
    return country_tag_counts(tag_pairs(parsed, _read_boxes(spark, boxes_path), "guarded", on_malformed))


def top_tags_guarded_job(
    spark: SparkSession,
    lines_path: str,
    boxes_path: str,
    output_path: str,
    k: object,
    on_malformed: str = "fail",
) -> DataFrame:
    """Exact guarded top K per country; in fail mode the job stops before writing on a bad line."""
    k = parse_k(k)
    refuse_existing(spark, output_path)
    return write_ranking(_rank_countries(guarded_counts(spark, lines_path, boxes_path, on_malformed), k), output_path)


def save_guarded_stage(
    spark: SparkSession, lines_path: str, boxes_path: str, stage_path: str, on_malformed: str = "fail"
) -> None:
    """Stage one: save guarded per-country tag counts as a Parquet stage."""
    write_stage(guarded_counts(spark, lines_path, boxes_path, on_malformed), stage_path)


def rank_stage(spark: SparkSession, stage_path: str, output_path: str, k: object) -> DataFrame:
    """Stage two: read a saved stage, sum its partial counts and write the top K per country.

    Reads only the stage, so it can be rerun with any K without rereading photos.
    """
    k = parse_k(k)
    refuse_existing(spark, output_path)
    return write_ranking(_rank_countries(merge_partial_counts(read_stage(spark, stage_path)), k), output_path)


def top_tags_two_stage_job(
    spark: SparkSession,
    lines_path: str,
    boxes_path: str,
    stage_path: str,
    output_path: str,
    k: object,
    on_malformed: str = "fail",
) -> DataFrame:
    """Guarded top K per country as two runs; stage two starts only after stage one succeeded."""
    k = parse_k(k)
    refuse_existing(spark, output_path)
    save_guarded_stage(spark, lines_path, boxes_path, stage_path, on_malformed)
    return rank_stage(spark, stage_path, output_path, k)


def staged_counts_rank_job(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, k: object = 8
) -> DataFrame:
    """Rank delivered partial counts (latest delivery of each batch) and write the top K per country."""
    k = parse_k(k)
    batches = spark.read.schema(tables.COUNT_BATCHES_SCHEMA).parquet(tables.table_path(tables_dir, "count_batches"))
    return write_ranking(staged_counts_ranking(batches, k), output_path or fresh_path(spark, "staged_counts_rank"))


def country_tag_counts_sharded_export(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, shards: int = 3
) -> DataFrame:
    """Write the lenient per-country tag counts as at most ``shards`` sorted files with disjoint keys."""
    path = output_path or fresh_path(spark, "country_tag_counts")
    write_sharded_key_value_text(country_tag_count(spark, tables_dir), path, ["country", "tag"], "n", shards, escape=True)
    return read_key_value_text(spark, path, ["country", "tag"], "n", escape=True)


# Arrival times of the photo feed, to the microsecond.
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def typed_photos(lines: DataFrame, boxes: DataFrame) -> DataFrame:
    """Typed rows of the lines with 12 or more fields; every other column is parsed or null."""
    parsed = parse_photo_lines(lines).where(F.col("n_fields") >= 12)
    uploaded = parse_decimal_integer(F.col("uploaded_raw"))
    typed = parsed.select(
        "line_id",
        parse_decimal_integer(F.col("photo_id")).alias("photo_id"),
        "owner",
        epoch_timestamp(uploaded).alias("uploaded_at"),
        split_tags(F.col("tags")).alias("tags"),
        "lon",
        "lat",
        "source_file",
        "arrived_at",
    )
    located = reverse_geocode(typed, boxes, how="left")
    return located.select(
        "line_id", "photo_id", "owner", "uploaded_at", "tags", "lon", "lat", "country", "source_file", "arrived_at"
    )


def quarantined_short_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than 12 fields, with their reason (blank, short or no_coordinates)."""
    parsed = parse_photo_lines(lines).where(F.col("n_fields") < 12)
    m = F.col("n_fields")
    reason = F.when(m == 0, F.lit("blank")).when(m < 9, F.lit("short")).otherwise(F.lit("no_coordinates"))
    return parsed.select("line_id", "source_file", "arrived_at", reason.alias("reason"), "value")


def photo_feed_ingest_job(
    spark: SparkSession,
    feed_path: str,
    boxes_path: str,
    output_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Write a typed photo table and a quarantine of unreadable lines; return the typed table.

    The feed is text files of JSON lines: each holds one raw tab-separated
    line (``value``) with its ``line_id``, ``source_file`` and ``arrived_at``.

    Each output is written as a new run of its table (see
    :mod:`geotally.sources.versioned`), so rerunning on the same input
    replaces what readers see instead of adding rows, and nothing is deleted.
    """
    lines = spark.read.schema(tables.PHOTO_LINES_SCHEMA).json(feed_path, timestampFormat=FEED_TIME_FORMAT)
    boxes = spark.read.schema(tables.COUNTRY_BOXES_SCHEMA).parquet(boxes_path)
    out = output_path or fresh_path(spark, "photos_typed")
    quarantine = quarantine_path or fresh_path(spark, "photos_quarantine")
    typed = write_run(typed_photos(lines, boxes), out)
    write_run(quarantined_short_lines(lines), quarantine)
    return spark.read.parquet(typed)
