"""Containment, nearest-centre choice and plan shape of reverse geocoding."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from geotally.operators import bbox_join, box_overlap_pairs, box_quality, country_lookup, reverse_geocode
from geotally.plans import photos
from geotally.sources.tables import COUNTRY_BOXES_SCHEMA

# Four made-up boxes: two overlapping, one single point, one drawn across the antimeridian.
BOXES = [
    (0, "A", 0.0, 0.0, 10.0, 10.0, 5.0, 5.0),
    (1, "B", 6.0, 0.0, 16.0, 10.0, 11.0, 5.0),
    (2, "C", 20.0, 20.0, 20.0, 20.0, 20.0, 20.0),
    (3, "D", 170.0, 0.0, -170.0, 10.0, 180.0, 5.0),
]

POINTS = [
    (1, 0.0, 0.0, "A"),
    (2, 9.0, 5.0, "B"),
    (3, 8.0, 5.0, "A"),
    (4, 20.0, 20.0, "C"),
    (5, 17.0, 5.0, None),
    (6, 175.0, 5.0, None),
    (7, math.nan, 5.0, None),
    (8, math.inf, 5.0, None),
    (9, 10.0, 10.0, "B"),
    (10, None, 5.0, None),
]


@pytest.fixture()
def boxes(spark):
    return spark.createDataFrame(BOXES, COUNTRY_BOXES_SCHEMA)


@pytest.fixture()
def points(spark):
    return spark.createDataFrame([p[:3] for p in POINTS], "line_id bigint, lon double, lat double")


def test_nearest_containing_box(boxes, points):
    got = {r["line_id"]: r["country"] for r in reverse_geocode(points, boxes).collect()}
    assert got == {p[0]: p[3] for p in POINTS}


def test_inner_geocode_drops_points_in_no_box(boxes, points):
    got = {r["line_id"] for r in reverse_geocode(points, boxes, how="inner").collect()}
    assert got == {p[0] for p in POINTS if p[3] is not None}


def test_duplicate_points_stay_separate(spark, boxes):
    twice = spark.createDataFrame([(1, 1.0, 1.0), (1, 1.0, 1.0)], "line_id bigint, lon double, lat double")
    assert reverse_geocode(twice, boxes).count() == 2


def test_bbox_join_lists_every_containing_box(boxes, points):
    pairs = sorted((r["line_id"], r["country"], r["distance"]) for r in bbox_join(points, boxes).collect())
    assert (3, "A", 3.0) in pairs and (3, "B", 3.0) in pairs
    assert {p[0] for p in pairs} == {1, 2, 3, 4, 9}


@pytest.mark.parametrize("cell", [1.0, 10.0, 45.0])
def test_cell_size_does_not_change_results(boxes, points, cell):
    got = {r["line_id"]: r["country"] for r in reverse_geocode(points, boxes, cell_degrees=cell).collect()}
    assert got == {p[0]: p[3] for p in POINTS}


def test_geocode_is_nearest_row_of_bbox_join(spark, sf001):
    nearest = photos.reverse_geocode(spark, sf001).where("country IS NOT NULL")
    pairs = photos.bbox_join(spark, sf001)
    best = pairs.groupBy("line_id").agg(F.min(F.struct("distance", "country_id")).alias("b"))
    joined = nearest.join(best, "line_id")
    assert joined.where(F.col("b.country_id") != F.col("country_id")).count() == 0
    assert joined.count() == nearest.count()


def test_points_are_not_shuffled(spark, sf001):
    plan = photos.reverse_geocode(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning(line_id" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_country_lookup_is_exact(spark, boxes):
    codes = spark.createDataFrame([("A",), ("a",), (" A",), ("ZZ9",)], "country string")
    got = {r["country"]: r["country_id"] for r in country_lookup(codes, boxes).collect()}
    assert got == {"A": 0, "a": None, " A": None, "ZZ9": None}


def test_box_checks(boxes):
    rows = {r["country"]: r for r in box_quality(boxes).collect()}
    assert rows["D"]["inverted"] and rows["D"]["area"] is None and rows["D"]["overlaps"] == 0
    assert rows["C"]["point_box"] and rows["C"]["centre_inside"]
    assert rows["A"]["overlaps"] == 1 and rows["B"]["overlaps"] == 1
    pairs = [(r["id_a"], r["id_b"], r["lon_span"], r["lat_span"]) for r in box_overlap_pairs(boxes).collect()]
    assert pairs == [(0, 1, 4.0, 10.0)]
