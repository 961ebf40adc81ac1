"""Reverse geocoding of points against country bounding boxes.

A box contains a point when ``min_lat <= lat <= max_lat`` and
``min_lon <= lon <= max_lon``, edges included.  A box with
``min_lon > max_lon`` (one drawn across the antimeridian) contains nothing,
and NaN lies in no box.  Of the containing boxes a point takes the one whose
*stored* centre is nearest by planar distance in degrees,
``sqrt(dlat*dlat + dlon*dlon)``; a tie goes to the lower ``country_id``.

The box table is small, but points are many.  Rather than testing every
point against every box (a nested-loop join), boxes are assigned to the
cells of a coarse grid they overlap, the per-cell box lists are broadcast,
and each point is joined by its own cell with an equi-join.  The nearest
box is then picked with array functions on that row, so points are never
shuffled and every point stays its own row (duplicates included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_bounded

BOX_COLUMNS = [
    "country_id",
    "country",
    "min_lon",
    "min_lat",
    "max_lon",
    "max_lat",
    "centre_lon",
    "centre_lat",
]

# Grid cell size in degrees.
CELL_DEGREES = 10.0


def _cell(x: Column, lo: float, hi: float, cell: float) -> Column:
    """Monotone grid index of a coordinate, clamped to one overflow cell on each side.

    Because the index never decreases as ``x`` grows, a point inside a box
    always falls in a cell between the cells of the box's two edges.
    NaN sorts above every number in Spark and lands in the upper overflow
    cell, where the containment test rejects it.
    """
    first = int(lo // cell)
    last = int(hi // cell)
    return (
        F.when(x < F.lit(lo), F.lit(first - 1))
        .when(x >= F.lit(hi), F.lit(last + 1))
        .otherwise(F.floor(x / F.lit(cell)))
        .cast("int")
    )


def _lon_cell(x: Column, cell: float) -> Column:
    return _cell(x, -180.0, 180.0, cell)


def _lat_cell(x: Column, cell: float) -> Column:
    return _cell(x, -90.0, 90.0, cell)


def proper_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes that can contain a point (not inverted on either axis)."""
    return boxes.where((F.col("min_lon") <= F.col("max_lon")) & (F.col("min_lat") <= F.col("max_lat")))


def box_cells(boxes: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """One row per grid cell with the list of boxes that overlap it.

    Columns: ``cell_lon``, ``cell_lat``, ``boxes`` (array of box structs).
    """
    spread = proper_boxes(boxes).select(
        F.struct(*[F.col(c) for c in BOX_COLUMNS]).alias("box"),
        F.explode(
            F.sequence(_lon_cell(F.col("min_lon"), cell_degrees), _lon_cell(F.col("max_lon"), cell_degrees))
        ).alias("cell_lon"),
        F.col("min_lat"),
        F.col("max_lat"),
    )
    spread = spread.select(
        "box",
        "cell_lon",
        F.explode(
            F.sequence(_lat_cell(F.col("min_lat"), cell_degrees), _lat_cell(F.col("max_lat"), cell_degrees))
        ).alias("cell_lat"),
    )
    return spread.groupBy("cell_lon", "cell_lat").agg(F.collect_list("box").alias("boxes"))


def _cell_entries(boxes: DataFrame, cell_degrees: float) -> int:
    """How many (cell, box) entries :func:`box_cells` holds, computed from the box edges alone."""
    lon_cells = _lon_cell(F.col("max_lon"), cell_degrees) - _lon_cell(F.col("min_lon"), cell_degrees) + 1
    lat_cells = _lat_cell(F.col("max_lat"), cell_degrees) - _lat_cell(F.col("min_lat"), cell_degrees) + 1
    total = proper_boxes(boxes).agg(F.sum(lon_cells.cast("bigint") * lat_cells).alias("entries")).first()["entries"]
    return int(total or 0)


def _candidates(
    points: DataFrame,
    boxes: DataFrame,
    lon_col: str,
    lat_col: str,
    how: str,
    cell_degrees: float,
    broadcast_max_rows: int,
) -> DataFrame:
    """Points joined to the boxes of their cell, with ``_hits``: containing boxes, scored."""
    cells = box_cells(boxes, cell_degrees)
    if _cell_entries(boxes, cell_degrees) <= broadcast_max_rows:
        cells = F.broadcast(cells)
    lon, lat = F.col(lon_col), F.col(lat_col)
    keyed = points.withColumn("_cell_lon", _lon_cell(lon, cell_degrees)).withColumn(
        "_cell_lat", _lat_cell(lat, cell_degrees)
    )
    joined = keyed.join(
        cells,
        (F.col("_cell_lon") == cells["cell_lon"]) & (F.col("_cell_lat") == cells["cell_lat"]),
        how,
    )
    inside = F.filter(
        "boxes",
        lambda b: (b["min_lat"] <= lat) & (lat <= b["max_lat"]) & (b["min_lon"] <= lon) & (lon <= b["max_lon"]),
    )
    scored = F.transform(
        inside,
        lambda b: F.struct(
            F.sqrt(
                (b["centre_lat"] - lat) * (b["centre_lat"] - lat) + (b["centre_lon"] - lon) * (b["centre_lon"] - lon)
            ).alias("distance"),
            b["country_id"].alias("country_id"),
            b["country"].alias("country"),
        ),
    )
    return joined.select(*[F.col(c) for c in points.columns], scored.alias("_hits"))


def reverse_geocode(
    points: DataFrame,
    boxes: DataFrame,
    how: str = "left",
    lon_col: str = "lon",
    lat_col: str = "lat",
    cell_degrees: float = CELL_DEGREES,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``country_id`` and ``country`` of the containing box with the nearest centre.

    ``how='left'`` keeps every point, with nulls when no box contains it;
    ``how='inner'`` drops such points.  Input columns and rows are kept.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    hits = _candidates(points, boxes, lon_col, lat_col, how, cell_degrees, broadcast_max_rows)
    # sort_array orders the structs by (distance, country_id); slice keeps the best.
    best = F.slice(F.sort_array("_hits"), 1, 1)
    generator = F.inline_outer(best) if how == "left" else F.inline(best)
    return hits.select(*[F.col(c) for c in points.columns], generator).drop("distance")


def bbox_join(
    points: DataFrame,
    boxes: DataFrame,
    lon_col: str = "lon",
    lat_col: str = "lat",
    cell_degrees: float = CELL_DEGREES,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """One row per (point, containing box) with ``country_id``, ``country`` and ``distance``.

    Points in no box give no rows; repeated points give separate rows.
    """
    hits = _candidates(points, boxes, lon_col, lat_col, "inner", cell_degrees, broadcast_max_rows)
    return hits.select(*[F.col(c) for c in points.columns], F.inline("_hits"))


def ranked_boxes(
    points: DataFrame,
    boxes: DataFrame,
    depth: int = 2,
    lon_col: str = "lon",
    lat_col: str = "lat",
    cell_degrees: float = CELL_DEGREES,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add ``containing`` (how many boxes hold the point) and ``ranked``: its best ``depth`` boxes.

    ``ranked`` is an array of ``(distance, country_id, country)`` structs in
    (distance, country_id) order.  Only points in at least one box are kept.
    """
    hits = _candidates(points, boxes, lon_col, lat_col, "inner", cell_degrees, broadcast_max_rows)
    return hits.where(F.size("_hits") > 0).select(
        *[F.col(c) for c in points.columns],
        F.size("_hits").alias("containing"),
        F.slice(F.sort_array("_hits"), 1, depth).alias("ranked"),
    )


def country_lookup(
    df: DataFrame, boxes: DataFrame, code_col: str = "country", broadcast_max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Add ``country_id`` and the six box columns of the box whose code equals ``code_col``.

    Codes match exactly (case and white space matter); an unknown code gets
    nulls.
    """
    lookup = boxes.select(F.col("country").alias("_code"), *[F.col(c) for c in BOX_COLUMNS if c != "country"])
    lookup = broadcast_if_bounded(lookup, broadcast_max_rows)
    return df.join(lookup, F.col(code_col) == F.col("_code"), "left").drop("_code")


def box_overlap_pairs(boxes: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Every pair of proper boxes (``id_a < id_b``) that share at least one point, edges included.

    Two boxes can only overlap if they share a grid cell, so pairs are
    formed per cell with an equi-join on the cell and then deduplicated; no
    all-pairs join of the table is made.  ``lon_span`` and ``lat_span`` are
    the sides of the shared rectangle (zero when the boxes only touch).
    """
    spread = box_cells(boxes, cell_degrees).select("cell_lon", "cell_lat", F.explode("boxes").alias("b"))
    a = spread.select("cell_lon", "cell_lat", F.col("b").alias("a"))
    b = spread.select("cell_lon", "cell_lat", F.col("b").alias("b"))
    pairs = a.join(b, ["cell_lon", "cell_lat"]).where(F.col("a.country_id") < F.col("b.country_id"))
    lon_span = F.least("a.max_lon", "b.max_lon") - F.greatest("a.min_lon", "b.min_lon")
    lat_span = F.least("a.max_lat", "b.max_lat") - F.greatest("a.min_lat", "b.min_lat")
    return (
        pairs.select(
            F.col("a.country_id").alias("id_a"),
            F.col("b.country_id").alias("id_b"),
            lon_span.alias("lon_span"),
            lat_span.alias("lat_span"),
        )
        .where((F.col("lon_span") >= 0) & (F.col("lat_span") >= 0))
        .dropDuplicates(["id_a", "id_b"])
    )


def box_quality(boxes: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """One row per box with its defects: inverted, point box, centre inside, overlaps, area."""
    pairs = box_overlap_pairs(boxes, cell_degrees)
    degree = (
        pairs.select(F.col("id_a").alias("country_id"))
        .unionAll(pairs.select(F.col("id_b").alias("country_id")))
        .groupBy("country_id")
        .agg(F.count(F.lit(1)).cast("int").alias("overlaps"))
    )
    inverted = (F.col("min_lon") > F.col("max_lon")) | (F.col("min_lat") > F.col("max_lat"))
    centre_inside = (
        (F.col("min_lat") <= F.col("centre_lat"))
        & (F.col("centre_lat") <= F.col("max_lat"))
        & (F.col("min_lon") <= F.col("centre_lon"))
        & (F.col("centre_lon") <= F.col("max_lon"))
    )
    return boxes.join(degree, "country_id", "left").select(
        "country_id",
        "country",
        inverted.alias("inverted"),
        ((F.col("min_lon") == F.col("max_lon")) & (F.col("min_lat") == F.col("max_lat"))).alias("point_box"),
        centre_inside.alias("centre_inside"),
        F.coalesce(F.col("overlaps"), F.lit(0)).cast("int").alias("overlaps"),
        F.when(~inverted, (F.col("max_lon") - F.col("min_lon")) * (F.col("max_lat") - F.col("min_lat"))).alias(
            "area"
        ),
    )
