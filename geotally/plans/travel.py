"""How photo owners travel: moves between countries, and trips.

Both follow each owner's photos in the order they were taken.  One account
can own a large share of all photos, so the walk uses
:mod:`geotally.operators.sequences` instead of a window per owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions.time import taken_second
from geotally.operators import reverse_geocode
from geotally.operators.sequences import cut_into_pieces, latest_before
from geotally.plans.pairs import boxes, current_photos, policy_lines

ORDER = ["taken_at", "photo_id"]


def dated_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(owner, taken_at, photo_id, country)`` of every photo with an owner, a usable date taken and a country."""
    photos = current_photos(spark, tables_dir, "owner", "taken_raw", "lon", "lat")
    dated = policy_lines(photos, "lenient").withColumn("taken_at", taken_second(F.col("taken_raw")))
    dated = dated.where((F.col("owner") != "") & F.col("taken_at").isNotNull())
    located = reverse_geocode(dated, boxes(spark, tables_dir), how="inner")
    return located.select("owner", "taken_at", "photo_id", "country")


def country_moves(photos: DataFrame) -> DataFrame:
    """``(from_country, to_country, moves, owners)`` over ``photos(owner, taken_at, photo_id, country)``."""
    pieces = cut_into_pieces(photos, ["owner"], ORDER)
    walked = latest_before(pieces, ["owner"], ORDER, "country", "from_country")
    moved = walked.where(F.col("from_country") != F.col("country")).withColumnRenamed("country", "to_country")
    # First per owner, so that distinct owners are a plain count.
    per_owner = moved.groupBy("from_country", "to_country", "owner").agg(F.count(F.lit(1)).alias("moves"))
    return per_owner.groupBy("from_country", "to_country").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("owners")
    )


def country_travel_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often photo owners move from one country to the next, and how many of them do."""
    return country_moves(dated_photos(spark, tables_dir))


def trips(photos: DataFrame, gap_hours: float = 48) -> DataFrame:
    """``(owner, started, ended, photos, countries)``: each owner's photos, parted where more than ``gap_hours`` pass."""
    pieces = cut_into_pieces(photos, ["owner"], ORDER)
    walked = latest_before(pieces, ["owner"], ORDER, "taken_at", "before")
    pause = F.unix_micros("taken_at") - F.unix_micros("before")
    parted = F.col("before").isNull() | (pause > F.lit(int(gap_hours * 3_600_000_000)))
    begun = walked.withColumn("own_start", F.when(parted, F.col("taken_at")))
    known = latest_before(begun, ["owner"], ORDER, "own_start", "last_start")
    return (
        known.groupBy("owner", F.coalesce("own_start", "last_start").alias("started"))
        .agg(
            F.max("taken_at").alias("ended"),
            F.count(F.lit(1)).alias("photos"),
            F.array_sort(F.collect_set("country")).alias("countries"),
        )
    )


def owner_trips(spark: SparkSession, tables_dir: str, gap_hours: float = 48) -> DataFrame:
    """The trips of every photo owner, with their dates and countries."""
    return trips(dated_photos(spark, tables_dir), gap_hours)
