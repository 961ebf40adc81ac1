"""Photo-line queries: parsing, filtering, geocoding, tag counts and rankings.

Each function takes a Spark session and the folder holding the input
tables, and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators.ranking import by_count_then
from geotally.functions import decode_tag, epoch_day, parse_decimal_integer, split_tags, taken_month
from geotally.operators import (
    bbox_join as bbox_join_op,
    count_by,
    country_tag_counts,
    explode_tags as explode_tags_op,
    guarded_failures,
    reverse_geocode as reverse_geocode_op,
    top_k_per_group,
)
from geotally.plans.pairs import (
    all_lines_geocoded,
    boxes,
    geocoded_lines,
    guarded_pairs,
    lenient_pairs,
    parsed_lines,
    policy_lines,
    tag_pairs,
)



def photo_tsv_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional fields of every photo line, blank and repeated lines included."""
    return parsed_lines(spark, tables_dir).select(
        "line_id", "n_fields", "photo_id", "owner", "uploaded_raw", "tags", "lon_raw", "lat_raw"
    )


def explode_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated tag piece of every parsed line."""
    return explode_tags_op(parsed_lines(spark, tables_dir).select("line_id", "tags")).select("line_id", "pos", "tag")


def photo_lenient_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with 12 or more fields and two numeric coordinates (empty tags kept)."""
    return policy_lines(parsed_lines(spark, tables_dir), "lenient").select("line_id", "tags", "lon", "lat")


def photo_guarded_filter(spark: SparkSession, tables_dir: str, on_malformed: str = "drop") -> DataFrame:
    """Lines with tags and both coordinates present and numeric."""
    return policy_lines(parsed_lines(spark, tables_dir), "guarded", on_malformed).select(
        "line_id", "tags", "lon", "lat"
    )


def guarded_failure_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that would stop a guarded job in fail mode, with the reason."""
    return guarded_failures(parsed_lines(spark, tables_dir)).select("line_id", "reason")


def reverse_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lenient point with the country of its nearest containing box, or null."""
    points = policy_lines(parsed_lines(spark, tables_dir), "lenient").select("line_id", "lon", "lat")
    return reverse_geocode_op(points, boxes(spark, tables_dir), how="left").select(
        "line_id", "lon", "lat", "country_id", "country"
    )


def bbox_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (lenient point, containing box) pair with the distance to the box centre."""
    points = policy_lines(parsed_lines(spark, tables_dir), "lenient").select("line_id", "lon", "lat")
    return bbox_join_op(points, boxes(spark, tables_dir)).select("line_id", "country_id", "country", "distance")


def country_tag_pairs(spark: SparkSession, tables_dir: str, policy: str = "lenient") -> DataFrame:
    """One (country, tag) occurrence per tag of every geocoded line of the policy."""
    pairs = tag_pairs(parsed_lines(spark, tables_dir), boxes(spark, tables_dir), policy, "drop")
    return pairs.select("line_id", "pos", "country", "tag")


def country_tag_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lenient occurrences per (country, tag)."""
    return country_tag_counts(lenient_pairs(spark, tables_dir))


def top_tags(spark: SparkSession, tables_dir: str, k: object = 8) -> DataFrame:
    """The K most frequent tags of each country, lenient policy."""
    counts = country_tag_count(spark, tables_dir)
    return top_k_per_group(counts, ["country"], by_count_then("tag"), k, salt_cols=["tag"]).select(
        "country", "tag", "n", "rank"
    )


def top_tags_guarded(spark: SparkSession, tables_dir: str, k: object = 8, on_malformed: str = "drop") -> DataFrame:
    """The K most frequent tags per country under the guarded policy, counted exactly."""
    counts = country_tag_counts(guarded_pairs(spark, tables_dir, on_malformed))
    return top_k_per_group(counts, ["country"], by_count_then("tag"), k, salt_cols=["tag"]).select(
        "country", "tag", "n", "rank"
    )


def _shard_counts(spark: SparkSession, tables_dir: str, on_malformed: str) -> DataFrame:
    pairs = guarded_pairs(spark, tables_dir, on_malformed, keep=["source_file"]).withColumnRenamed(
        "source_file", "shard"
    )
    return country_tag_counts(pairs, by=["shard"])


def shard_top_tags(spark: SparkSession, tables_dir: str, k: object = 8, on_malformed: str = "drop") -> DataFrame:
    """Each input file's own top K tags per country (guarded pairs): the pruned partials."""
    counts = _shard_counts(spark, tables_dir, on_malformed)
    return top_k_per_group(counts, ["shard", "country"], by_count_then("tag"), k, salt_cols=["tag"]).select(
        "shard", "country", "tag", "n", "rank"
    )


def top_tags_shard_pruned(
    spark: SparkSession, tables_dir: str, k: object = 8, on_malformed: str = "drop"
) -> DataFrame:
    """Top K per country from per-file top-K partials summed: an approximate top K.

    The summed ``n`` is a lower bound of the true count; a tag that leads
    overall but misses every file's cut is lost, as with a pruning combiner.
    """
    kept = shard_top_tags(spark, tables_dir, k, on_malformed)
    merged = kept.groupBy("country", "tag").agg(F.sum("n").cast("bigint").alias("n"))
    return top_k_per_group(merged, ["country"], by_count_then("tag"), k, salt_cols=["tag"]).select(
        "country", "tag", "n", "rank"
    )


def top_tags_combiner_as_is(
    spark: SparkSession, tables_dir: str, k: object = 8, on_malformed: str = "drop"
) -> DataFrame:
    """The pruning-combiner job as it behaves, made deterministic.

    Each input file plays one map split: it counts its guarded pairs per
    (country, tag) and keeps its own top K per country.  The merge then
    reproduces the add-one defect: the first partial of a tag to arrive
    (files in name order) brings its count and every later partial adds one
    instead of its count.  The result is ranked per country as usual.  The
    original job stops on unreadable lines; ``on_malformed='drop'`` skips
    them instead.
    """
    kept = shard_top_tags(spark, tables_dir, k, on_malformed)
    merged = kept.groupBy("country", "tag").agg(
        (F.min_by("n", "shard") + F.count(F.lit(1)) - F.lit(1)).cast("bigint").alias("n")
    )
    return top_k_per_group(merged, ["country"], by_count_then("tag"), k, salt_cols=["tag"]).select(
        "country", "tag", "n", "rank"
    )


def global_top_tags(spark: SparkSession, tables_dir: str, k: object = 20) -> DataFrame:
    """The K most used tags over all countries, with the number of countries each appears in."""
    counts = country_tag_count(spark, tables_dir)
    per_tag = counts.groupBy("tag").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("countries")
    )
    return top_k_per_group(per_tag, [], by_count_then("tag"), k, salt_cols=["tag"]).select(
        "tag", "n", "countries", "rank"
    )


def tag_country_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: occurrences, countries, the country using it most and that country's share."""
    counts = country_tag_count(spark, tables_dir)
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("country").alias("country")))
    per_tag = counts.groupBy("tag").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("countries"),
        best.alias("best"),
    )
    return per_tag.select(
        "tag",
        "n",
        "countries",
        F.col("best.country").alias("top_country"),
        ((-F.col("best.neg_n")) / F.col("n")).cast("double").alias("top_share"),
    )


def top_tags_by_uploaders(spark: SparkSession, tables_dir: str, k: object = 8) -> DataFrame:
    """Top K tags per country by number of distinct owners, then occurrences."""
    pairs = lenient_pairs(spark, tables_dir, keep=["owner"])
    per_tag = pairs.groupBy("country", "tag").agg(
        F.countDistinct("owner").alias("owners"), F.count(F.lit(1)).alias("n")
    )
    order = [F.col("owners").desc(), F.col("n").desc(), F.col("tag").asc()]
    return top_k_per_group(per_tag, ["country"], order, k, salt_cols=["tag"]).select(
        "country", "tag", "owners", "n", "rank"
    )


def decoded_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country counts of URL-decoded, lower-cased, trimmed tags (empty results dropped)."""
    pairs = lenient_pairs(spark, tables_dir).withColumn("tag", decode_tag(F.col("tag")))
    return count_by(pairs.where(F.col("tag") != ""), ["country", "tag"])


def daily_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag occurrences per country and UTC upload day (lines with a readable upload time)."""
    pairs = lenient_pairs(spark, tables_dir, keep=["uploaded_raw"])
    dated = pairs.withColumn("day", epoch_day(parse_decimal_integer(F.col("uploaded_raw")))).where(
        F.col("day").isNotNull()
    )
    return count_by(dated, ["day", "country", "tag"]).select("day", "country", "tag", "n")


def monthly_country_photo_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded lines per country and month taken; unusable dates form the null month."""
    geo = geocoded_lines(parsed_lines(spark, tables_dir), boxes(spark, tables_dir), keep=["taken_raw"])
    return count_by(geo.withColumn("month", taken_month(F.col("taken_raw"))), ["country", "month"], "lines")


def country_photo_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: geocoded lines, distinct photos, distinct owners and tagged lines."""
    geo = geocoded_lines(parsed_lines(spark, tables_dir), boxes(spark, tables_dir), keep=["photo_id", "owner"])
    return geo.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("photo_id").alias("photos"),
        F.countDistinct("owner").alias("owners"),
        F.count(F.when(F.col("tags") != "", F.lit(1))).alias("tagged_lines"),
    )


def owner_activity_table(parsed: DataFrame, box_table: DataFrame) -> DataFrame:
    """Per owner: lines, distinct photos, countries reached and first/last arrival."""
    owned = parsed.where(F.col("owner").isNotNull() & (F.col("owner") != ""))
    geo = all_lines_geocoded(owned, box_table)
    return geo.groupBy("owner").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("photo_id").alias("photos"),
        F.countDistinct("country").alias("countries"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"),
    )


def owner_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_activity_table(parsed_lines(spark, tables_dir), boxes(spark, tables_dir))


def tag_job_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the tag counting job.

    input_lines, kept_lines (geocoded lenient lines), emitted_pairs,
    partial_rows (distinct (file, country, tag): the rows left if each file
    pre-aggregated its pairs) and groups (distinct (country, tag)).  Computed
    in one pass by nested aggregations, per (file, country, tag), then per
    (country, tag), then overall, so no table is joined to another.
    """
    parsed = parsed_lines(spark, tables_dir).select("line_id", "source_file", "n_fields", "tags", "lon_raw", "lat_raw")
    geo = all_lines_geocoded(parsed, boxes(spark, tables_dir))
    kept = F.col("country").isNotNull()
    # Every line gives at least one row: its tags when kept, else one null tag.
    rows = geo.select(
        "source_file",
        "country",
        kept.alias("kept"),
        F.posexplode_outer(F.when(kept, split_tags(F.col("tags")))).alias("pos", "tag"),
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    per_file = rows.groupBy("source_file", "country", "tag").agg(
        F.count(F.when(first, F.lit(1))).alias("lines"),
        F.count(F.when(first & F.col("kept"), F.lit(1))).alias("kept_lines"),
        F.count("tag").alias("pairs"),
    )
    per_key = per_file.groupBy("country", "tag").agg(
        F.sum("lines").alias("lines"),
        F.sum("kept_lines").alias("kept_lines"),
        F.sum("pairs").alias("pairs"),
        F.count(F.when(F.col("tag").isNotNull(), F.lit(1))).alias("partial_rows"),
    )

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_key.agg(
        total("lines").alias("input_lines"),
        total("kept_lines").alias("kept_lines"),
        total("pairs").alias("emitted_pairs"),
        total("partial_rows").alias("partial_rows"),
        F.count(F.when(F.col("tag").isNotNull(), F.lit(1))).alias("groups"),
    )


def owner_top_tags(spark: SparkSession, tables_dir: str, k: object = 8) -> DataFrame:
    """The K most used tags of each owner over geocoded lenient lines, to profile bulk accounts."""
    pairs = lenient_pairs(spark, tables_dir, keep=["owner"]).where(F.col("owner").isNotNull() & (F.col("owner") != ""))
    counts = count_by(pairs, ["owner", "tag"])
    return top_k_per_group(counts, ["owner"], by_count_then("tag"), k, salt_cols=["tag"]).select(
        "owner", "tag", "n", "rank"
    )


def tag_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (country, tag, month taken): occurrences, those of the calendar month before, and the change.

    Every monthly count goes to its own month and, as the previous count, to
    the next; summing both per month needs no join and no window.  Lines
    without a usable date taken are left out.
    """
    pairs = lenient_pairs(spark, tables_dir, keep=["taken_raw"])
    dated = pairs.withColumn("month", taken_month(F.col("taken_raw"))).where(F.col("month").isNotNull())
    monthly = count_by(dated, ["country", "tag", "month"])
    next_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 1), "yyyy-MM")
    none = F.lit(0).cast("bigint")
    own = F.struct(F.col("month").alias("month"), F.col("n").alias("n"), none.alias("prev_n"))
    following = F.struct(next_month.alias("month"), none.alias("n"), F.col("n").alias("prev_n"))
    return (
        monthly.select("country", "tag", F.inline(F.array(own, following)))
        .groupBy("country", "tag", "month")
        .agg(F.sum("n").alias("n"), F.sum("prev_n").alias("prev_n"))
        .where(F.col("n") > 0)
        .select("*", (F.col("n") - F.col("prev_n")).alias("change"))
    )


def owner_country_top_tags(spark: SparkSession, tables_dir: str, k: object = 8) -> DataFrame:
    """The K most used tags of each owner in each country, to show what a bulk account posts where."""
    pairs = lenient_pairs(spark, tables_dir, keep=["owner"]).where(F.col("owner").isNotNull() & (F.col("owner") != ""))
    counts = count_by(pairs, ["owner", "country", "tag"])
    return top_k_per_group(counts, ["owner", "country"], by_count_then("tag"), k, salt_cols=["tag"]).select(
        "owner", "country", "tag", "n", "rank"
    )
