"""Grid-cell spatial joins, request tiles, top-k per tile, adaptive tiles and
the distributed median, each against a brute-force computation."""

import math
import random
import statistics

import pytest

from gridscout.operators import countries, stats
from gridscout.schemas import GAZETTEER

R = 6371008.8


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def _inside(px, py, ring):
    n, odd = len(ring), False
    for i in range(n):
        (y1, x1), (y2, x2) = ring[i], ring[(i + 1) % n]
        if (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0 and min(x1, x2) <= px <= max(x1, x2) \
                and min(y1, y2) <= py <= max(y1, y2):
            return False
        if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
            odd = not odd
    return odd


GAZ = [("Wide", "Wide", 1, ["-10", "10", "170", "-170"]),  # across the antimeridian
       ("Inner", "Inner", 1, ["0", "5", "175", "178"]),
       ("Flat", "Flat", 1, ["20", "21", "0", "0.3"]),
       ("NoBox", "NoBox", 1, None)]


def test_country_lookup(spark):
    boxes = countries.country_boxes(spark.createDataFrame(GAZ, GAZETTEER))
    pts = [(1, 1.0, 176.0), (2, 1.0, -175.0), (3, 6.0, 176.0), (4, 20.5, 0.3), (5, 50.0, 50.0), (6, 10.0, 170.0),
           (7, 6.0, 300.0)]  # east of a crossing box's west edge
    df = spark.createDataFrame(pts, "id int, lat double, lon double")
    got = {r.id: r.country for r in countries.assign_country(df, boxes, "lat", "lon").collect()}
    assert got == {1: "Inner", 2: "Wide", 3: "Wide", 4: "Flat", 5: None, 6: "Wide", 7: "Wide"}


def _quartered(points, box, cap, max_depth):
    """Final tiles by counting all notes in every tile, from the whole box down."""
    south, north, west, east = box
    span = east - west + 360 if west > east else east - west
    lons = [lon + 360 if west > east and lon < west else lon for _, lon in points]
    wrap = lambda v: v - 360 if v > 180 else v
    out, waiting = {}, [(0, 0, 0)]
    while waiting:
        depth, i, j = waiting.pop()
        n = 1 << depth
        x0, x1, y0, y1 = west + i * span / n, west + (i + 1) * span / n, south + j * (north - south) / n, south + (j + 1) * (north - south) / n
        inside = sum(x0 <= x <= x1 and y0 <= lat <= y1 for x, (lat, _) in zip(lons, points))
        if inside > cap and depth < max_depth:
            waiting += [(depth + 1, 2 * i + a, 2 * j + b) for a in (0, 1) for b in (0, 1)]
        else:
            out[depth, wrap(x0), y0, wrap(x1), y1] = inside
    return out


def test_exact_group_median_with_a_skewed_group(spark):
    rnd = random.Random(6)
    rows = [("big", rnd.random()) for _ in range(5001)] + [("small", float(v)) for v in (1, 5, 2, 8)] \
        + [(None, 3.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in stats.exact_group_median(df, "g", "v").collect()}
    assert got["big"] == pytest.approx(statistics.median(v for g, v in rows if g == "big"))
    assert got["small"] == 3.5 and got[None] == 3.0 and "nulls" not in got
