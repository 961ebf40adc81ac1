"""Map tiles: how many photos lie in each tile of nine zoom levels, and their most used tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.functions import split_tags
from geotally.plans.pairs import current_photos, policy_lines
from geotally.session import fresh_path
from geotally.sources import latest_folder, write_run

DEEPEST_ZOOM = 8


def mapped_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(photo_id, tags, lon, lat)`` of every photo whose coordinates lie on the map."""
    photos = policy_lines(current_photos(spark, tables_dir, "tags", "lon", "lat"), "lenient")
    return photos.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))


def tag_names(tags: str = "tags") -> Column:
    """The tags of a photo without the empty ones; repeats stay."""
    return F.filter(split_tags(F.col(tags)), lambda tag: tag != "")


def map_tiles(photos: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """``(zoom, x, y, photos, top_tag)`` for the zoom levels 0 to ``deepest``.

    At zoom ``z`` the map has ``2^(z+1)`` columns from the west and ``2^z``
    rows from the north.  Photos are counted once, in the tiles of the
    deepest level; halving a tile's column and row gives the tile around it
    one level up, so all other levels are sums of these counts.
    """
    rows = 2**deepest

    def place(degrees: Column, last: int) -> Column:
        return F.least(F.floor(degrees / F.lit(180.0) * F.lit(float(rows))), F.lit(last)).cast("int")

    # A null among the tags stands for the photo itself.
    marked = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(tag_names(), F.array().cast("array<string>")))
    tiles = photos.select(
        place(F.col("lon") + F.lit(180.0), 2 * rows - 1).alias("x"),
        place(F.lit(90.0) - F.col("lat"), rows - 1).alias("y"),
        F.explode(marked).alias("tag"),
    )
    counts = tiles.groupBy("x", "y", "tag").agg(F.count(F.lit(1)).alias("n"))
    levels = F.array(
        *(
            F.struct(
                F.lit(zoom).alias("zoom"),
                F.shiftright("x", deepest - zoom).alias("x"),
                F.shiftright("y", deepest - zoom).alias("y"),
            )
            for zoom in range(deepest + 1)
        )
    )
    summed = counts.select("tag", "n", F.inline(levels)).groupBy("zoom", "x", "y", "tag").agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col("tag").isNotNull(), F.struct(-F.col("n"), "tag")))
    return summed.groupBy("zoom", "x", "y").agg(
        F.sum(F.when(F.col("tag").isNull(), F.col("n"))).alias("photos"), best["tag"].alias("top_tag")
    )


def photo_map_tiles_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the tiles of all photos as a new run of a table with a folder per zoom level, and read it back."""
    path = output_path or fresh_path(spark, "map-tiles")
    tiles = map_tiles(mapped_photos(spark, tables_dir)).repartitionByRange("zoom", "y", "x")
    write_run(tiles, path, partition_by=["zoom"])
    return read_tiles(spark, path)


def read_tiles(spark: SparkSession, path: str, zoom: int | None = None) -> DataFrame:
    """The newest tiles at ``path``; with ``zoom``, only the files of that level are read."""
    schema = "x INT, y INT, photos BIGINT, top_tag STRING, zoom INT"
    tiles = spark.read.schema(schema).parquet(latest_folder(spark, path)).select("zoom", "x", "y", "photos", "top_tag")
    return tiles if zoom is None else tiles.where(F.col("zoom") == zoom)
