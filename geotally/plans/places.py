"""Places: where photos crowd together, and the tagged photos nearest to untagged ones.

Distances are plain ones in degrees, ``sqrt(dlat² + dlon²)``.  Points are
compared over grid cells, never all with all, and photos at the very same
point are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.operators import top_k_per_group
from geotally.operators.graph import connected_components
from geotally.operators.ranking import parse_k
from geotally.plans.tiles import mapped_photos, tag_names
from geotally.session import cut_lineage

# Grid cells of the neighbour search have sides of 2^-level degrees; at the coarsest level one cell holds the map.
COARSEST, FINEST = -9, 14


def distance(a: Column, b: Column) -> Column:
    """Distance in degrees of two structs with ``lon`` and ``lat``."""
    dlat, dlon = a["lat"] - b["lat"], a["lon"] - b["lon"]
    return F.sqrt(dlat * dlat + dlon * dlon)


def shifted(rows: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """Each row once per offset, with ``cx`` and ``cy`` of the cell that many cells away."""
    steps = F.explode(F.array(*(F.struct(F.lit(dx).alias("x"), F.lit(dy).alias("y")) for dx, dy in offsets)))
    moved = rows.withColumn("_step", steps)
    return moved.withColumn("cx", F.col("cx") + F.col("_step.x")).withColumn("cy", F.col("cy") + F.col("_step.y")).drop("_step")


def dense_points(points: DataFrame, radius: float, min_photos: int) -> DataFrame:
    """The ``points(point, n, cx, cy)`` with at least ``min_photos`` photos within ``radius``.

    All photos of one cell are near each other, so a cell with enough of
    them needs no comparison.  Only the few photos of other cells are compared with those around.
    """
    cells = points.groupBy("cx", "cy").agg(F.sum("n").alias("held"))
    full = points.join(cells.where(F.col("held") >= min_photos), ["cx", "cy"], "left_semi")
    thin = points.join(cells.where(F.col("held") < min_photos), ["cx", "cy"], "left_semi")
    around = shifted(thin.select("point", "cx", "cy", F.struct("cx", "cy").alias("home")), [(x, y) for x in range(-2, 3) for y in range(-2, 3)])
    others = points.select("cx", "cy", F.col("point").alias("other"), "n")
    near = around.join(others, ["cx", "cy"]).where(distance(F.col("point"), F.col("other")) <= radius)
    enough = near.groupBy("point", "home").agg(F.sum("n").alias("n")).where(F.col("n") >= min_photos)
    return full.select("point", "cx", "cy").unionByName(enough.select("point", "home.cx", "home.cy"))


def chained_cells(dense: DataFrame, side: float, radius: float) -> DataFrame:
    """``(cell, place)`` for the cells of ``dense(point, cx, cy)``; cells joined by a chain of near points share a place.

    Each cell is summed up by the points of its sixteen parts: one of them and
    their bounding box.  Two cells are joined if two of the chosen points are near each
    other.  All points are compared only where boxes come near enough, and only between
    places that are still apart after that.
    """
    part = F.struct(*(F.floor(F.col(f"point.{axis}") / F.lit(side / 4)).alias(axis) for axis in ("lon", "lat")))
    placed = cut_lineage(dense.withColumn("part", part))
    bounds = [f("point." + axis).alias(f"{name}_{axis}") for axis in ("lon", "lat") for name, f in (("low", F.min), ("high", F.max))]
    parts = placed.groupBy("cx", "cy", "part").agg(F.min("point").alias("point"), *bounds)
    held = F.struct("part", "point", "low_lon", "high_lon", "low_lat", "high_lat")
    one = parts.select("cx", "cy", F.struct("cx", "cy").alias("cell_a"), held.alias("a"))
    other = parts.select("cx", "cy", F.struct("cx", "cy").alias("cell_b"), held.alias("b"))
    ahead = [(x, y) for x in range(3) for y in range(-2, 3) if (x, y) > (0, 0)]

    def gap(axis: str) -> Column:
        a, b = F.col("a"), F.col("b")
        return F.greatest(F.lit(0.0), b[f"low_{axis}"] - a[f"high_{axis}"], a[f"low_{axis}"] - b[f"high_{axis}"])

    met = shifted(one, ahead).join(other, ["cx", "cy"]).where(F.sqrt(gap("lat") * gap("lat") + gap("lon") * gap("lon")) <= radius)
    near = distance(F.col("a.point"), F.col("b.point")) <= radius
    pairs = cut_lineage(met.select("cell_a", "cell_b", F.col("a.part").alias("part_a"), F.col("b.part").alias("part_b"), near.alias("near")))
    joined = connected_components(pairs.where("near").select("cell_a", "cell_b").distinct(), [], "cell_a", "cell_b")
    cells = parts.select(F.struct("cx", "cy").alias("cell")).distinct()
    first = cut_lineage(
        cells.join(joined.withColumnRenamed("vertex", "cell"), "cell", "left").select("cell", F.coalesce("component", "cell").alias("place"))
    )

    def side_of(letter: str) -> DataFrame:
        return first.select(F.col("cell").alias(f"cell_{letter}"), F.col("place").alias(f"place_{letter}"))

    def points_of(letter: str) -> DataFrame:
        return placed.select(F.struct("cx", "cy").alias(f"cell_{letter}"), F.col("part").alias(f"part_{letter}"), F.col("point").alias(letter))

    apart = pairs.where("NOT near").join(side_of("a"), "cell_a").join(side_of("b"), "cell_b").where("place_a != place_b")
    touching = apart.join(points_of("a"), ["cell_a", "part_a"]).join(points_of("b"), ["cell_b", "part_b"])
    links = touching.where(distance(F.col("a"), F.col("b")) <= radius).select("place_a", "place_b").distinct()
    again = connected_components(links, [], "place_a", "place_b").withColumnRenamed("vertex", "place")
    return first.join(again, "place", "left").select("cell", F.coalesce("component", "place").alias("place"))


def hotspots(photos: DataFrame, radius: float = 0.01, min_photos: int = 5) -> DataFrame:
    """``(hotspot, photos, lon, lat, top_tag)`` over ``photos(photo_id, lon, lat, tags)``.

    A photo is dense when ``min_photos`` photos, itself included, lie within
    ``radius`` degrees; dense photos near each other share a hotspot, named after its smallest photo id.
    """
    if radius <= 0:
        raise ValueError("radius must be above 0")
    # The diagonal of a cell is shorter than the radius, and two cells further on everything is beyond it.
    side = radius / 1.5
    known = cut_lineage(photos.select("photo_id", F.struct("lon", "lat").alias("point"), tag_names().alias("tags")))
    grid = [F.floor(F.col(f"point.{axis}") / F.lit(side)).alias(name) for axis, name in (("lon", "cx"), ("lat", "cy"))]
    points = cut_lineage(known.groupBy("point").agg(F.count(F.lit(1)).alias("n")).select("point", "n", *grid))
    dense = cut_lineage(dense_points(points, radius, min_photos))
    places = chained_cells(dense, side, radius)
    named = dense.select("point", F.struct("cx", "cy").alias("cell")).join(places, "cell").select("point", "place")
    members = known.join(named, "point")
    totals = members.groupBy("place").agg(
        F.min("photo_id").alias("hotspot"),
        F.count(F.lit(1)).alias("photos"),
        F.avg("point.lon").alias("lon"),
        F.avg("point.lat").alias("lat"),
    )
    uses = members.select("place", F.explode("tags").alias("tag")).groupBy("place", "tag").agg(F.count(F.lit(1)).alias("n"))
    top = uses.groupBy("place").agg(F.min(F.struct(-F.col("n"), "tag"))["tag"].alias("top_tag"))
    return totals.join(top, "place", "left").select("hotspot", "photos", "lon", "lat", "top_tag")


def photo_hotspots(spark: SparkSession, tables_dir: str, radius: float = 0.01, min_photos: int = 5) -> DataFrame:
    """The places where photos crowd together, each with its most used tag."""
    return hotspots(mapped_photos(spark, tables_dir), radius, min_photos)


def cell_at(level: Column, point: str = "point") -> Column:
    """The grid cell of a point at a level, as a struct ``(level, x, y)``."""
    scale = F.pow(F.lit(2.0), level)
    x = F.floor((F.col(f"{point}.lon") + F.lit(180.0)) * scale)
    y = F.floor((F.col(f"{point}.lat") + F.lit(90.0)) * scale)
    return F.struct(level.cast("int").alias("level"), x.alias("x"), y.alias("y"))


def nearest(wanted: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """``(point, rank, photo_id, distance)``: for each ``point`` of ``wanted``, the ``k`` nearest of ``known(photo_id, point)``.

    Every point starts in the smallest grid cell around it that holds ``k`` photos.  Their distances bound how
    far any of the ``k`` nearest can be, and only the cells around that reach closer are searched too.
    """
    # Of photos at one point only the first k can be among the nearest.
    held = cut_lineage(top_k_per_group(known, ["point"], [F.col("photo_id").asc()], k, salt_cols=["photo_id"]).drop("rank"))
    every_level = F.explode(F.sequence(F.lit(COARSEST), F.lit(FINEST)))
    deepest = held.groupBy(cell_at(F.lit(FINEST)).alias("deep")).agg(F.count(F.lit(1)).alias("n"))

    def above(deep: str, level: str) -> Column:
        x, y = (F.expr(f"shiftright({deep}.{axis}, {FINEST} - {level})") for axis in ("x", "y"))
        return F.struct(F.col(level).cast("int").alias("level"), x.alias("x"), y.alias("y"))

    filled = (
        deepest.withColumn("level", every_level)
        .groupBy(above("deep", "level").alias("cell"))
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= k)
        .select("cell")
    )
    asked = wanted.select("point").distinct().withColumn("deep", cell_at(F.lit(FINEST)))
    climbing = asked.select("deep").distinct().withColumn("level", every_level).withColumn("cell", above("deep", "level"))
    levels = climbing.join(filled, "cell").groupBy("deep").agg(F.max("level").alias("level"))
    start = asked.join(levels, "deep", "left").withColumn("level", F.coalesce("level", F.lit(COARSEST)))
    start = cut_lineage(start.select("point", "level", cell_at(F.col("level")).alias("cell")))

    used = [r["level"] for r in start.select("level").distinct().collect()]
    spread = held.withColumn("level", F.explode(F.array(*map(F.lit, used)) if used else F.array().cast("array<int>")))
    spread = spread.select("photo_id", F.col("point").alias("there"), cell_at(F.col("level"), "point").alias("cell"))
    order = [F.col("distance").asc(), F.col("photo_id").asc()]

    def measured(pairs: DataFrame) -> DataFrame:
        return pairs.select("point", "photo_id", distance(F.col("point"), F.col("there")).alias("distance"), "reach")

    inside = measured(start.withColumn("reach", F.lit(None).cast("double")).join(spread, "cell"))
    first = cut_lineage(top_k_per_group(inside, ["point"], order, k).select("point", "photo_id", "distance"))
    reach = first.groupBy("point").agg(F.max("distance").alias("reach"))
    ring = [(x, y) for x in range(-2, 3) for y in range(-2, 3) if (x, y) != (0, 0)]
    side = F.pow(F.lit(2.0), -F.col("level"))
    around = shifted(start.join(reach, "point").select("point", "level", "reach", F.col("cell.x").alias("cx"), F.col("cell.y").alias("cy")), ring)

    def gap(axis: str, index: str, origin: float) -> Column:
        low = F.col(index) * side - F.lit(origin)
        return F.greatest(F.lit(0.0), low - F.col(f"point.{axis}"), F.col(f"point.{axis}") - low - side)

    across, up = gap("lon", "cx", 180.0), gap("lat", "cy", 90.0)
    # A little more than the bound, since the borders of the cells are rounded.
    reached = around.where(F.sqrt(across * across + up * up) <= F.col("reach") + F.lit(1e-9))
    cells = reached.select("point", "reach", F.struct(F.col("level").cast("int").alias("level"), F.col("cx").alias("x"), F.col("cy").alias("y")).alias("cell"))
    outside = measured(cells.join(spread, "cell")).where(F.col("distance") <= F.col("reach"))
    both = first.unionByName(outside.drop("reach"))
    return top_k_per_group(both, ["point"], order, k)


def nearest_photos(spark: SparkSession, tables_dir: str, k: object = 5) -> DataFrame:
    """For each photo without tags, the K nearest photos with tags, to suggest tags from."""
    k = parse_k(k)
    photos = mapped_photos(spark, tables_dir).select(
        "photo_id", F.struct("lon", "lat").alias("point"), (F.size(tag_names()) > 0).alias("tagged")
    )
    photos = cut_lineage(photos if k > 0 else photos.limit(0))
    plain = photos.where("NOT tagged").select("photo_id", "point")
    found = nearest(plain, photos.where("tagged").select("photo_id", "point"), max(k, 1))
    return plain.join(found.withColumnRenamed("photo_id", "neighbour_id"), "point").select(
        "photo_id", "rank", "neighbour_id", "distance"
    )
