"""Travel, hotspots and nearest photos on small made-up photos, against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from geotally.operators.sequences import cut_into_pieces, latest_before
from geotally.plans import places, travel
from geotally.plans.places import hotspots

DATED = "owner STRING, taken_at TIMESTAMP, photo_id STRING, country STRING"


@pytest.fixture(autouse=True)
def many_small_tasks(spark):
    """Keep small tables spread over all tasks, as large ones are."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def bulk_account_photos() -> list[tuple]:
    """One made-up account with most of the photos, many at the same second, and a few small ones."""
    rng = random.Random(4)
    start = dt.datetime(2010, 1, 1)
    rows = []
    for i in range(3000):
        owner = "bulk" if i % 10 else f"small-{rng.randrange(20)}"
        taken = start + dt.timedelta(hours=0 if i % 3 == 0 else rng.randrange(20_000))
        rows.append((owner, taken, f"{rng.randrange(10**6)}-{i}", rng.choice("ABCD")))
    return rows


def by_owner(rows):
    owned = defaultdict(list)
    for row in sorted(rows):
        owned[row[0]].append(row)
    return owned


def test_a_bulk_account_is_followed_across_pieces(spark):
    rows = bulk_account_photos()
    photos = spark.createDataFrame(rows, DATED)
    pieces = cut_into_pieces(photos, ["owner"], travel.ORDER)
    assert pieces.where("owner = 'bulk'").select("_piece").distinct().count() > 3
    moves, owners = Counter(), defaultdict(set)
    for owner, own in by_owner(rows).items():
        for before, after in zip(own, own[1:]):
            if before[3] != after[3]:
                moves[before[3], after[3]] += 1
                owners[before[3], after[3]].add(owner)
    got = {(r["from_country"], r["to_country"]): (r["moves"], r["owners"]) for r in travel.country_moves(photos).collect()}
    assert got == {pair: (n, len(owners[pair])) for pair, n in moves.items()}


def test_trips_of_a_bulk_account_cross_pieces(spark):
    rows = bulk_account_photos()
    expected = set()
    for owner, own in by_owner(rows).items():
        trip = [own[0]]
        for row in own[1:]:
            if row[1] - trip[-1][1] > dt.timedelta(hours=5):
                expected.add((owner, trip[0][1], trip[-1][1], len(trip), "".join(sorted({r[3] for r in trip}))))
                trip = []
            trip.append(row)
        expected.add((owner, trip[0][1], trip[-1][1], len(trip), "".join(sorted({r[3] for r in trip}))))
    found = travel.trips(spark.createDataFrame(rows, DATED), gap_hours=5).selectExpr(
        "owner", "CAST(started AS STRING)", "CAST(ended AS STRING)", "photos", "array_join(countries, '')"
    )
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == {(o, str(a), str(b), n, c) for o, a, b, n, c in expected}


def test_latest_before_skips_nulls(spark):
    rows = [("k", i, i if i in (2, 40) else None) for i in range(60)]
    pieces = cut_into_pieces(spark.createDataFrame(rows, "key STRING, at INT, value INT"), ["key"], ["at"])
    got = {r["at"]: r["last"] for r in latest_before(pieces, ["key"], ["at"], "value", "last").collect()}
    assert got == {i: None if i <= 2 else 2 if i <= 40 else 40 for i in range(60)}


def crowded_photos(seed: int) -> list[tuple]:
    """Made-up photos: a full square, a thin chain away from it, lone photos, and repeats of single points."""
    rng = random.Random(seed)
    points = [(rng.uniform(0, 0.05), rng.uniform(0, 0.05)) for _ in range(400)]
    points += [(0.1 + 0.004 * i, 0.1 + 0.002 * i) for i in range(60)]
    points += [(0.0501 + 0.0099 * (i > 9), 0.2) for i in range(20)]
    points += [(rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(200)]
    return [(f"p{rng.randrange(10**6)}-{i}", lon, lat, rng.choice(("a,b", "b", "c,c", "", ","))) for i, (lon, lat) in enumerate(points)]


@pytest.mark.parametrize("seed, radius, least", [(1, 0.01, 5), (2, 0.01, 3), (3, 0.03, 8), (4, 0.002, 2)])
def test_hotspots_equal_plain_density_clustering(spark, seed, radius, least):
    rows = crowded_photos(seed)

    def near(a, b):
        return math.sqrt((a[2] - b[2]) * (a[2] - b[2]) + (a[1] - b[1]) * (a[1] - b[1])) <= radius

    around = {a[0]: [b for b in rows if near(a, b)] for a in rows}
    dense = {r[0]: r for r in rows if len(around[r[0]]) >= least}
    expected, seen = {}, set()
    for name in sorted(dense):
        if name not in seen:
            group, waiting = [], [name]
            seen.add(name)
            while waiting:
                group.append(waiting.pop())
                new = [b[0] for b in around[group[-1]] if b[0] in dense and b[0] not in seen]
                seen.update(new)
                waiting += new
            tags = Counter(t for p in group for t in dense[p][3].split(",") if t)
            top = min(tags, key=lambda t: (-tags[t], t)) if tags else None
            expected[name] = (len(group), top, round(sum(dense[p][1] for p in group) / len(group), 9))
    assert len(expected) > 1
    found = hotspots(spark.createDataFrame(rows, "photo_id STRING, lon DOUBLE, lat DOUBLE, tags STRING"), radius, least).collect()
    assert {r["hotspot"]: (r["photos"], r["top_tag"], round(r["lon"], 9)) for r in found} == expected


def degrees_between(a, b) -> float:
    dlon, dlat = a[0] - b[0], a[1] - b[1]
    return math.sqrt(dlat * dlat + dlon * dlon)


@pytest.mark.parametrize("k", [1, 4, 700])
def test_nearest_photos_equal_a_full_ranking(spark, k):
    rng = random.Random(8)
    # Points on cell borders, in a tight crowd, far away from it, at the corners of the map and repeated ones.
    known = [(rng.choice((0.0, 0.5, 1.0, -2.0)), rng.choice((0.0, 0.25, 4.0))) for _ in range(80)]
    known += [(10 + rng.random() / 1000, 10 + rng.random() / 1000) for _ in range(400)]
    known += [(180.0, 90.0), (-180.0, -90.0), (-180.0, 90.0)]
    asked = known[:5] + [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(60)] + [(9.99, 10.0), (180.0, -90.0)]
    named = [(f"k{i:03}", p) for i, p in enumerate(known)]
    schema = "photo_id STRING, point STRUCT<lon: DOUBLE, lat: DOUBLE>"
    wanted = spark.createDataFrame([(str(i), p) for i, p in enumerate(asked)], schema)
    found = places.nearest(wanted, spark.createDataFrame(named, schema), k).collect()
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        got[tuple(r["point"])].append((r["distance"], r["photo_id"]))
    for point in set(asked):
        dist = [(degrees_between(point, p), name) for name, p in named]
        assert got[point] == sorted(dist)[:k]
