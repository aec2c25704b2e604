"""Geometry on columns: fixed-point coordinates, web-map tiles, polygon
centroid and area in the UTM zone, point-in-ring and great-circle distance.

Rings are ``array<struct<lat: double, lon: double>>`` in vertex order; a ring
is implicitly closed (a repeated closing vertex adds a zero-length edge and
changes nothing). Everything is expressed with built-in array functions
(``transform``, ``aggregate``, ``filter``), so a ring is processed inside the
row that holds it, with no explode and no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

ZOOM = 16
FIXED_POINT_SCALE = 10_000_000.0

# WGS84 ellipsoid and the UTM scale factor.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0

# Mean earth radius used for great-circle distances, metres.
EARTH_RADIUS_M = 6371008.8


def let(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value``.

    Inside the lambda ``v`` is a variable, so ``value`` appears once in the
    expression tree however often ``body`` uses it. This keeps expressions
    small when the optimizer substitutes a column's definition into a filter
    or a later projection (which it does without a cost check)."""
    return F.element_at(F.transform(F.array(value), body), 1)


# --- fixed point and tiles -------------------------------------------------

def fixed_point(deg: Column) -> Column:
    """Degrees times 1e7, truncated toward zero, as int (NULL on overflow)."""
    return (deg * F.lit(FIXED_POINT_SCALE)).try_cast("int")


def from_fixed_point(value: Column) -> Column:
    return value.cast("double") / F.lit(FIXED_POINT_SCALE)


def asinh_exact(x: Column) -> Column:
    """asinh that stays exact for negative input (odd symmetry)."""
    return F.signum(x) * F.asinh(F.abs(x))


def tile_x(lon: Column, zoom: int = ZOOM) -> Column:
    n = float(2 ** zoom)
    return ((lon + F.lit(180.0)) / F.lit(360.0) * F.lit(n)).try_cast("bigint")


def tile_y(lat: Column, zoom: int = ZOOM) -> Column:
    n = float(2 ** zoom)
    t = F.tan(F.radians(lat))
    return ((F.lit(1.0) - asinh_exact(t) / F.lit(math.pi)) / F.lit(2.0) * F.lit(n)).try_cast("bigint")


def packed_tile(x: Column, y: Column, zoom: int = ZOOM) -> Column:
    """(zoom << 28) | (x << 14) | y. At zoom 16 the fields overlap, so ids are
    not unique per tile; group by (x, y) where uniqueness matters."""
    return (F.shiftleft(F.lit(zoom).cast("bigint"), 28)
            .bitwiseOR(F.shiftleft(x, 14))
            .bitwiseOR(y))


def tile_id(lat: Column, lon: Column, zoom: int = ZOOM) -> Column:
    return packed_tile(tile_x(lon, zoom), tile_y(lat, zoom), zoom)


# --- rings -------------------------------------------------------------------

def _shoelace_terms(ring: Column, fx, fy):
    """Helpers over vertex indices for the cross products of consecutive
    vertices, measured from the first vertex for precision."""
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)
    x0, y0 = fx(ring[0]), fy(ring[0])

    def xi(i):
        return fx(ring[i]) - x0

    def yi(i):
        return fy(ring[i]) - y0

    def nxt(i):
        return F.pmod(i + 1, n)

    def cross(i):
        return xi(i) * yi(nxt(i)) - xi(nxt(i)) * yi(i)

    return n, idx, x0, y0, xi, yi, nxt, cross


def ring_area2(ring: Column, fx, fy) -> Column:
    """Twice the signed planar area of a ring (coordinates picked by fx, fy)."""
    n, idx, *_rest, cross = _shoelace_terms(ring, fx, fy)
    return F.aggregate(idx, F.lit(0.0), lambda acc, i: acc + cross(i))


def _lon(p):
    return p["lon"]


def _lat(p):
    return p["lat"]


def _centroid_of(r: Column) -> Column:
    n, idx, x0, y0, xi, yi, nxt, cross = _shoelace_terms(r, _lon, _lat)
    acc0 = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))

    def step(acc, i):
        return let(cross(i), lambda c: F.struct(
            (acc["a"] + c).alias("a"),
            (acc["cx"] + (xi(i) + xi(nxt(i))) * c).alias("cx"),
            (acc["cy"] + (yi(i) + yi(nxt(i))) * c).alias("cy")))

    closed = (n >= 2) & (r[0] == r[n - 1])
    m = F.when(closed, n - 1).otherwise(n)
    first_m = F.sequence(F.lit(0), m - 1)

    def finish(s):
        a = s["a"]
        mean_lon = F.aggregate(first_m, F.lit(0.0), lambda acc, i: acc + r[i]["lon"]) / m
        mean_lat = F.aggregate(first_m, F.lit(0.0), lambda acc, i: acc + r[i]["lat"]) / m
        return F.when(a != 0, F.struct((x0 + s["cx"] / (F.lit(3.0) * a)).alias("lon"),
                                       (y0 + s["cy"] / (F.lit(3.0) * a)).alias("lat"))
                      ).otherwise(F.struct(mean_lon.alias("lon"), mean_lat.alias("lat")))

    return let(F.aggregate(idx, acc0, step), finish)


def ring_centroid(ring: Column) -> Column:
    """Area-weighted planar centroid of a lon/lat ring as struct(lon, lat);
    the mean of the distinct vertices when the planar area is zero."""
    return F.when(ring.isNotNull(), let(ring, _centroid_of))


def utm_zone(lon: Column) -> Column:
    """UTM zone by longitude only (no regional exceptions)."""
    return (F.floor((lon + F.lit(180.0)) / F.lit(6.0)) + 1).cast("int")


def utm_epsg(zone: Column, lat: Column) -> Column:
    return F.when(lat >= 0, F.lit(32600) + zone).otherwise(F.lit(32700) + zone)


_N = WGS84_F / (2 - WGS84_F)
_A_RECT = WGS84_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
_E = math.sqrt(WGS84_F * (2 - WGS84_F))
# Krueger series coefficients of the forward transverse Mercator projection.
_ALPHA = (
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140,
    49561 * _N ** 4 / 161280,
)


def _tm_stage1(p: Column, zone: Column) -> Column:
    phi = F.radians(p["lat"])
    lam = F.radians(p["lon"] - (zone * 6 - 183).cast("double"))
    sphi = F.sin(phi)
    t = F.sinh(F.atanh(sphi) - F.lit(_E) * F.atanh(F.lit(_E) * sphi))
    return F.struct(t.alias("t"), lam.alias("lam"))


def _tm_stage2(q: Column) -> Column:
    t, lam = q["t"], q["lam"]
    xi_p = F.atan2(t, F.cos(lam))
    eta_p = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    return F.struct(xi_p.alias("xi"), eta_p.alias("eta"))


def _tm_stage3(r: Column) -> Column:
    xi_p, eta_p = r["xi"], r["eta"]
    east, north = eta_p, xi_p
    for j, alpha in enumerate(_ALPHA, start=1):
        east = east + F.lit(alpha) * F.cos(xi_p * (2 * j)) * F.sinh(eta_p * (2 * j))
        north = north + F.lit(alpha) * F.sin(xi_p * (2 * j)) * F.cosh(eta_p * (2 * j))
    k = UTM_K0 * _A_RECT
    return F.struct((F.lit(UTM_FALSE_EASTING) + F.lit(k) * east).alias("x"), (F.lit(k) * north).alias("y"))


def utm_points(ring: Column, zone: Column) -> Column:
    """The ring's vertices projected to UTM (struct x, y): WGS84 transverse
    Mercator of the zone, false northing omitted. Each intermediate value is
    computed once per vertex (three chained transforms)."""
    s1 = F.transform(ring, lambda p: _tm_stage1(p, zone))
    return F.transform(F.transform(s1, _tm_stage2), _tm_stage3)


def utm_project(lat: Column, lon: Column, zone: Column) -> Column:
    """One point to UTM (struct x, y)."""
    return let(F.struct(lat.alias("lat"), lon.alias("lon")),
               lambda p: let(_tm_stage1(p, zone), lambda q: let(_tm_stage2(q), _tm_stage3)))


def utm_ring_area(ring: Column, zone: Column) -> Column:
    """Absolute planar area (m^2) of a lon/lat ring projected to a UTM zone."""
    def area(s):
        return let(utm_points(s["ring"], s["zone"]),
                   lambda pts: F.abs(ring_area2(pts, lambda p: p["x"], lambda p: p["y"])) / F.lit(2.0))
    return F.when(ring.isNotNull(), let(F.struct(ring.alias("ring"), zone.alias("zone")), area))


def close_ring(ring: Column) -> Column:
    """The ring with its first vertex appended when the last differs."""
    def body(r):
        n = F.size(r)
        return F.when((n > 0) & (r[0] != r[n - 1]), F.concat(r, F.array(r[0]))).otherwise(r)
    return let(ring, body)


def point_in_ring(lat: Column, lon: Column, ring: Column) -> Column:
    """Even-odd rule on planar lon/lat; points on an edge are outside."""
    def body(s):
        py, px, r = s["lat"], s["lon"], s["ring"]
        n = F.size(r)
        idx = F.sequence(F.lit(0), n - 1)

        def edge(i):
            a = r[i]
            b = r[F.pmod(i + 1, n)]
            return a["lon"], a["lat"], b["lon"], b["lat"]

        def crosses(i):
            x1, y1, x2, y2 = edge(i)
            straddles = (y1 > py) != (y2 > py)
            x_at = (x2 - x1) * (py - y1) / (y2 - y1) + x1
            return straddles & (px < x_at)

        def on_edge(i):
            x1, y1, x2, y2 = edge(i)
            collinear = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0
            within = ((px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
                      & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2)))
            return collinear & within

        odd = F.size(F.filter(idx, crosses)) % 2 == 1
        return (n >= 3) & odd & ~F.exists(idx, on_edge)

    return let(F.struct(lat.alias("lat"), lon.alias("lon"), ring.alias("ring")), body)


def ring_envelope(ring: Column) -> Column:
    """struct(min_lon, min_lat, max_lon, max_lat) of a ring."""
    return F.struct(
        F.array_min(F.transform(ring, lambda p: p["lon"])).alias("min_lon"),
        F.array_min(F.transform(ring, lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform(ring, lambda p: p["lon"])).alias("max_lon"),
        F.array_max(F.transform(ring, lambda p: p["lat"])).alias("max_lat"),
    )


def sphere_grid(lat: Column, lon: Column, side: float) -> list[Column]:
    """The place of a point in a grid of cubes around the unit sphere, as three whole numbers."""
    la, lo = F.radians(lat), F.radians(lon)
    return [F.floor(a / side) for a in (F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la))]


def chord(distance_m: float) -> float:
    """The straight line, through the unit sphere, between points that far apart on the ground."""
    return 2 * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on the mean-radius sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
