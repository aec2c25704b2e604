"""Reference SQL (DuckDB dialect) stating what the industrial-area queries
return. Input tables are registered as views under their own names.

Rings are lists of struct(lat, lon); the centroid, the transverse Mercator
projection and the shoelace area are written with list lambdas, vertex by
vertex, independently of the Spark column expressions.
"""

from __future__ import annotations

import math

from gridscout.functions import geo

_N = geo.WGS84_F / (2 - geo.WGS84_F)
_A_RECT = geo.WGS84_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
_E = math.sqrt(geo.WGS84_F * (2 - geo.WGS84_F))
_K = geo.UTM_K0 * _A_RECT
_ALPHA = geo._ALPHA


def _lit(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def _centroid(r: str) -> str:
    """struct(lon, lat) of a ring expression ``r``."""
    n = f"len({r})"
    x0, y0 = f"{r}[1].lon", f"{r}[1].lat"

    def x(i):
        return f"({r}[{i} + 1].lon - {x0})"

    def y(i):
        return f"({r}[{i} + 1].lat - {y0})"

    def nx(i):
        return f"({r}[({i} + 1) % {n} + 1].lon - {x0})"

    def ny(i):
        return f"({r}[({i} + 1) % {n} + 1].lat - {y0})"

    cross = f"({x('i')} * {ny('i')} - {nx('i')} * {y('i')})"
    a = f"list_sum(list_transform(range({n}), lambda i: {cross}))"
    cx = f"list_sum(list_transform(range({n}), lambda i: ({x('i')} + {nx('i')}) * {cross}))"
    cy = f"list_sum(list_transform(range({n}), lambda i: ({y('i')} + {ny('i')}) * {cross}))"
    m = f"(CASE WHEN {n} >= 2 AND {r}[1] = {r}[{n}] THEN {n} - 1 ELSE {n} END)"
    mean_lon = f"list_sum(list_transform(range({m}), lambda i: {r}[i + 1].lon)) / {m}"
    mean_lat = f"list_sum(list_transform(range({m}), lambda i: {r}[i + 1].lat)) / {m}"
    return (f"(CASE WHEN {a} <> 0 THEN struct_pack(lon := {x0} + {cx} / (3.0 * {a}), lat := {y0} + {cy} / (3.0 * {a}))"
            f" ELSE struct_pack(lon := {mean_lon}, lat := {mean_lat}) END)")


def _projected(r: str, zone: str) -> str:
    """The ring's vertices in UTM metres: list of struct(x, y)."""
    phi = "radians(p.lat)"
    lam = f"radians(p.lon - ({zone} * 6 - 183))"
    t = f"sinh(atanh(sin({phi})) - {_lit(_E)} * atanh({_lit(_E)} * sin({phi})))"
    stage1 = f"list_transform({r}, lambda p: struct_pack(t := {t}, lam := {lam}))"
    stage2 = (f"list_transform({stage1}, lambda q: struct_pack(xi := atan2(q.t, cos(q.lam)), "
              f"eta := atanh(sin(q.lam) / sqrt(1 + q.t * q.t))))")
    east, north = "s.eta", "s.xi"
    for j, alpha in enumerate(_ALPHA, start=1):
        east += f" + {_lit(alpha)} * cos({2 * j} * s.xi) * sinh({2 * j} * s.eta)"
        north += f" + {_lit(alpha)} * sin({2 * j} * s.xi) * cosh({2 * j} * s.eta)"
    return (f"list_transform({stage2}, lambda s: struct_pack(x := {_lit(geo.UTM_FALSE_EASTING)} + {_lit(_K)} * ({east}), "
            f"y := {_lit(_K)} * ({north})))")


def _shoelace(pts: str) -> str:
    n = f"len({pts})"

    def x(i):
        return f"({pts}[{i} + 1].x - {pts}[1].x)"

    def y(i):
        return f"({pts}[{i} + 1].y - {pts}[1].y)"

    def nx(i):
        return f"({pts}[({i} + 1) % {n} + 1].x - {pts}[1].x)"

    def ny(i):
        return f"({pts}[({i} + 1) % {n} + 1].y - {pts}[1].y)"

    return f"abs(list_sum(list_transform(range({n}), lambda i: {x('i')} * {ny('i')} - {nx('i')} * {y('i')}))) / 2.0"


_MIN3 = "lambda m: m.role = '{role}' AND coalesce(len(m.geometry), 0) >= 3"

ELEMENTS_CTE = f"""
WITH els AS (
  SELECT * FROM osm_elements WHERE type IN ('way', 'relation')
  QUALIFY row_number() OVER (PARTITION BY type, id) = 1),
rel AS (
  SELECT id, list_concat(coalesce(list_filter(members, {_MIN3.format(role='outer')}), []),
                         coalesce(list_filter(members, {_MIN3.format(role='inner')}), [])) AS cands,
    CAST(coalesce(len(list_filter(members, {_MIN3.format(role='outer')})), 0) AS INTEGER) AS outer_rings,
    CAST(coalesce(len(list_filter(members, {_MIN3.format(role='inner')})), 0) AS INTEGER) AS inner_rings
  FROM els WHERE type = 'relation'),
rel_best AS (
  SELECT id, arg_max(m, (len(m.geometry), -i)) AS b
  FROM (SELECT id, unnest(cands) AS m, unnest(range(len(cands))) AS i FROM rel) GROUP BY id),
rings AS (
  SELECT e.type, e.id, e.tags,
    CASE WHEN e.type = 'way' THEN (CASE WHEN coalesce(len(e.geometry), 0) >= 3 THEN e.geometry END)
         ELSE b.b.geometry END AS ring
  FROM els e LEFT JOIN rel_best b ON e.type = 'relation' AND b.id = e.id),
centred AS (
  SELECT *, {_centroid('ring')} AS c FROM rings WHERE ring IS NOT NULL),
zoned AS (
  SELECT type, id, tags, ring, c.lon AS centroid_lon, c.lat AS centroid_lat,
    CAST(floor((c.lon + 180.0) / 6.0) + 1 AS INTEGER) AS zone FROM centred),
areas AS (
  SELECT *, CASE WHEN centroid_lat >= 0 THEN 32600 + zone ELSE 32700 + zone END AS epsg,
    {_shoelace(_projected('ring', 'zone'))} AS area
  FROM zoned),
tagged AS (SELECT * FROM els WHERE tags['landuse'] = 'industrial'),
member_refs AS (
  SELECT DISTINCT m.ref AS id FROM (SELECT unnest(members) AS m FROM tagged WHERE type = 'relation')
  WHERE m.type = 'way'),
selection AS (
  SELECT type, id, 'tagged' AS reason FROM tagged
  UNION ALL
  SELECT type, id, 'member' FROM els
  WHERE type = 'way' AND id IN (SELECT id FROM member_refs)
    AND id NOT IN (SELECT id FROM tagged WHERE type = 'way')),
measured AS (
  SELECT s.type, s.id, s.reason, e.tags, a.ring, a.area, a.centroid_lon, a.centroid_lat
  FROM selection s JOIN els e ON e.type = s.type AND e.id = s.id
  LEFT JOIN areas a ON a.type = s.type AND a.id = s.id),
export AS (
  SELECT type AS osm_type, id AS osm_id, 'industrial' AS landuse, round(area, 2) AS area_sqm,
    round(area / 10000.0, 2) AS area_hectares, area, centroid_lon, centroid_lat,
    coalesce(map_from_entries(list_filter(map_entries(tags), lambda e: e.key NOT IN
      ('osm_id', 'osm_type', 'landuse', 'area_sqm', 'area_hectares'))), MAP {{}}) AS properties,
    list_transform(CASE WHEN ring[1] <> ring[len(ring)] THEN list_append(ring, ring[1]) ELSE ring END,
                   lambda p: struct_pack(lon := p.lon, lat := p.lat)) AS ring
  FROM measured WHERE area >= 10000.0)
"""

INDUSTRIAL_SELECTION_SQL = ELEMENTS_CTE + "SELECT type, id, reason FROM selection"

WAY_RINGS_SQL = ELEMENTS_CTE + """
SELECT id, CAST(coalesce(len(geometry), 0) AS INTEGER) AS points,
  coalesce(len(geometry) >= 2 AND geometry[1] = geometry[len(geometry)], false) AS closed,
  coalesce(len(geometry), 0) >= 3 AS measurable
FROM els WHERE type = 'way'"""

RELATION_LARGEST_RINGS_SQL = ELEMENTS_CTE + """
SELECT r.id, r.outer_rings, r.inner_rings, b.b.role AS chosen_role, b.b.ref AS chosen_ref,
  CAST(coalesce(len(b.b.geometry), 0) AS INTEGER) AS points
FROM rel r LEFT JOIN rel_best b ON b.id = r.id"""

ELEMENT_AREAS_SQL = ELEMENTS_CTE + """
SELECT type, id, centroid_lon, centroid_lat, zone, epsg, area AS area_sqm FROM areas"""

INDUSTRIAL_AREA_AUDIT_SQL = ELEMENTS_CTE + """
SELECT type, id,
  CASE WHEN area IS NULL THEN 'degenerate' WHEN area >= 10000.0 THEN 'kept' ELSE 'too_small' END AS outcome,
  round(area, 2) AS area_sqm, round(area / 10000.0, 2) AS area_hectares
FROM measured"""

INDUSTRIAL_AREAS_EXPORT_SQL = ELEMENTS_CTE + """
SELECT osm_type, osm_id, landuse, area_sqm, area_hectares, properties, ring FROM export"""

INDUSTRIAL_COLLECTION_SUMMARY_SQL = ELEMENTS_CTE + """
SELECT 'Industrial areas >= 10000 sqm' AS description, (SELECT count(*) FROM export) AS count,
  (SELECT count(*) FROM measured) AS processed, 10000.0 AS min_area_sqm, CAST(NULL AS VARCHAR) AS country,
  CAST(NULL AS DOUBLE) AS south, CAST(NULL AS DOUBLE) AS west, CAST(NULL AS DOUBLE) AS north,
  CAST(NULL AS DOUBLE) AS east"""

INDUSTRIAL_AREA_TIERS_SQL = ELEMENTS_CTE + """
SELECT CASE WHEN area < 5000 THEN '<5000' WHEN area < 10000 THEN '5000-10000'
            WHEN area < 50000 THEN '10000-50000' WHEN area < 100000 THEN '50000-100000'
            WHEN area < 1000000 THEN '100000-1000000' ELSE '>=1000000' END AS tier,
  count(*) AS elements, sum(area) / 10000.0 AS total_hectares
FROM measured WHERE area IS NOT NULL GROUP BY tier"""
