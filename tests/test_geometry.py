"""Column geometry: fixed point, tiles, UTM areas, centroids and the
six-decimal box text, checked against plain Python on small rows."""

import random

import pytest
from pyspark.sql import functions as F

from gridscout.functions import geo
from gridscout.functions.text import fixed_decimals


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_fixed_point_truncates_toward_zero(spark):
    vals = [1.23456789, -1.23456789, 0.00000009, -0.00000009, 89.99999999, 500.0]
    got = _one(spark, [(v,) for v in vals], "v double", geo.fixed_point(F.col("v")))
    assert got[:5] == [int(v * 10_000_000) for v in vals[:5]]
    assert got[5] is None  # 5e9 overflows an int: NULL, not an error


def test_tile_ids_of_known_places(spark):
    """Zoom 16 in the highest bits, then column and row, which overlap for rows from 16384 on."""
    places = [
        (0.0, 0.0, 4831870976),           # column 32768, row 32768
        (48.8584, 2.2945, 4838676497),    # Paris: 33185, 22545
        (64.1466, -21.9426, 4766385160),  # Reykjavik: 28773, 17416
        (-0.1807, -78.4678, 4597792800),  # Quito: 18483, 32800
        (-33.8568, 151.2153, 5282847133),  # Sydney: 60295, 39325
        (-54.8019, -68.3030, 4628147912),  # Ushuaia: 20333, 44744
        (-85.0, -180.0, 4295032724),      # the first column, row 65428
    ]
    got = _one(spark, [p[:2] for p in places], "lat double, lon double", geo.tile_id(F.col("lat"), F.col("lon")))
    assert got == [p[2] for p in places]


def test_utm_points_reference_values(spark):
    df = spark.createDataFrame([(0.0, 3.0, 31), (45.0, 3.0, 31), (40.7128, -74.0060, 18)], "lat double, lon double, z int")
    got = df.select(geo.utm_project(F.col("lat"), F.col("lon"), F.col("z")).alias("p")).collect()
    assert got[0].p.x == pytest.approx(500000.0, abs=1e-6) and got[0].p.y == pytest.approx(0.0, abs=1e-6)
    assert got[1].p.y == pytest.approx(4982950.400, abs=1e-3)
    assert got[2].p.x == pytest.approx(583959.372, abs=1e-3)
    assert got[2].p.y == pytest.approx(4507350.998, abs=1e-3)


def _ring(points):
    return [{"lat": la, "lon": lo} for la, lo in points]


RING_SCHEMA = "ring array<struct<lat: double, lon: double>>"


def test_area_ignores_start_and_direction(spark):
    square = [(52.4, 13.0), (52.4, 13.01), (52.41, 13.01), (52.41, 13.0)]
    rings = [square, square[2:] + square[:2], list(reversed(square)), square + [square[0]]]
    df = spark.createDataFrame([(_ring(r),) for r in rings], RING_SCHEMA)
    zone = geo.utm_zone(geo.ring_centroid(F.col("ring"))["lon"])
    got = [r[0] for r in df.select(geo.utm_ring_area(F.col("ring"), zone)).collect()]
    assert all(g == pytest.approx(got[0], rel=1e-9) for g in got)
    # 0.01 degree square at 52.4 N: about 757,500 square metres
    assert got[0] == pytest.approx(757_515, rel=2e-3)


def test_centroid_of_square_and_of_degenerate_ring(spark):
    sq = _ring([(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0), (0.0, 0.0)])
    line = _ring([(0.0, 0.0), (1.0, 1.0), (2.0, 2.0)])
    got = spark.createDataFrame([(sq,), (line,)], RING_SCHEMA).select(
        geo.ring_centroid(F.col("ring")).alias("c")).collect()
    assert (got[0].c.lon, got[0].c.lat) == pytest.approx((1.0, 1.0))
    assert (got[1].c.lon, got[1].c.lat) == pytest.approx((1.0, 1.0))  # zero area: vertex mean


def test_point_in_ring_edges_are_outside(spark):
    sq = _ring([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0)])
    pts = [(0.5, 0.5, True), (0.0, 0.5, False), (1.0, 1.0, False), (1.5, 0.5, False), (0.5, 0.0, False)]
    df = spark.createDataFrame([(la, lo, sq) for la, lo, _ in pts], "lat double, lon double, " + RING_SCHEMA)
    got = [r[0] for r in df.select(geo.point_in_ring(F.col("lat"), F.col("lon"), F.col("ring"))).collect()]
    assert got == [p[2] for p in pts]


def test_fixed_decimals_rounds_the_binary_value(spark):
    rnd = random.Random(3)
    vals = [47.9405875, 48.9364625, 51.9240875, 0.0000005, 1.0000005, -47.9405875, 2.5e-7, 123.4567895]
    vals += [round(rnd.uniform(-180, 180), 7) for _ in range(500)]
    got = _one(spark, [(v,) for v in vals], "v double", fixed_decimals(F.col("v")))
    assert got == ["%.6f" % v for v in vals]
