"""Reference SQL (DuckDB dialect) for the jobs that combine notes, power
units, industrial sites and country boxes. Pairs are found by brute force
(every point against every ring or point), independently of the grid-cell
joins the Spark jobs use."""

from __future__ import annotations

from gridscout.plans import areas_sql, notes_sql, validation_sql


def _body(sql: str) -> str:
    """A query's CTE list without its leading WITH, to be combined."""
    head = sql.strip()
    assert head.startswith("WITH ")
    return head[len("WITH "):]


def _point_in_ring(px: str, py: str, r: str) -> str:
    """Even-odd rule on planar lon/lat; points on an edge are outside."""
    n = f"len({r})"
    a = f"{r}[i + 1]"
    b = f"{r}[(i + 1) % {n} + 1]"
    crosses = (f"(({a}.lat > {py}) <> ({b}.lat > {py}) AND "
               f"{px} < ({b}.lon - {a}.lon) * ({py} - {a}.lat) / ({b}.lat - {a}.lat) + {a}.lon)")
    on_edge = (f"(({b}.lon - {a}.lon) * ({py} - {a}.lat) - ({b}.lat - {a}.lat) * ({px} - {a}.lon) = 0 "
               f"AND {px} BETWEEN least({a}.lon, {b}.lon) AND greatest({a}.lon, {b}.lon) "
               f"AND {py} BETWEEN least({a}.lat, {b}.lat) AND greatest({a}.lat, {b}.lat))")
    return (f"({n} >= 3 AND len(list_filter(range({n}), lambda i: {crosses})) % 2 = 1 "
            f"AND NOT list_bool_or(list_transform(range({n}), lambda i: {on_edge})))")


_SITES_AND_NOTES = (areas_sql.ELEMENTS_CTE.rstrip() + ",\n" + _body(notes_sql.NOTES_CTE).rstrip())

_SITES_AND_UNITS = (areas_sql.ELEMENTS_CTE.rstrip() + ",\n" + _body(validation_sql.FLAGS_CTE).rstrip())

POWER_UNITS_IN_INDUSTRIAL_SITES_SQL = _SITES_AND_UNITS + f"""
SELECT u.element_type, u.element_id, x.osm_type, x.osm_id, u.unit_type
FROM units u JOIN export x
  ON u.lon BETWEEN list_min(list_transform(x.ring, lambda p: p.lon)) AND list_max(list_transform(x.ring, lambda p: p.lon))
 AND u.lat BETWEEN list_min(list_transform(x.ring, lambda p: p.lat)) AND list_max(list_transform(x.ring, lambda p: p.lat))
WHERE {_point_in_ring('u.lon', 'u.lat', 'x.ring')}"""

INDUSTRIAL_SITES_WITHOUT_POWER_UNITS_SQL = POWER_UNITS_IN_INDUSTRIAL_SITES_SQL.replace(
    "\nSELECT u.element_type, u.element_id, x.osm_type, x.osm_id, u.unit_type", ",\ninside AS (\nSELECT x.osm_type, x.osm_id", 1) + """)
SELECT osm_type, osm_id, area_sqm FROM export
WHERE (osm_type, osm_id) NOT IN (SELECT (osm_type, osm_id) FROM inside)
ORDER BY area_sqm DESC"""

POWER_NOTES_IN_INDUSTRIAL_SITES_SQL = _SITES_AND_NOTES + f""",
power_points AS (
  SELECT id AS note_id, latitude / 10000000.0 AS lat, longitude / 10000000.0 AS lon FROM notes WHERE is_power_related)
SELECT p.note_id, x.osm_type, x.osm_id, x.area_sqm
FROM power_points p JOIN export x
  ON p.lon BETWEEN list_min(list_transform(x.ring, lambda q: q.lon)) AND list_max(list_transform(x.ring, lambda q: q.lon))
 AND p.lat BETWEEN list_min(list_transform(x.ring, lambda q: q.lat)) AND list_max(list_transform(x.ring, lambda q: q.lat))
WHERE {_point_in_ring('p.lon', 'p.lat', 'x.ring')}"""

INDUSTRIAL_AREAS_BY_COUNTRY_SQL = _SITES_AND_NOTES + f""",
site_country AS (
  SELECT x.osm_type, x.osm_id, x.area, arg_min(b.name, (b.area, b.name)) AS country
  FROM export x LEFT JOIN box_area b ON {notes_sql.inside_box('x.centroid_lat', 'x.centroid_lon')}
  GROUP BY x.osm_type, x.osm_id, x.area)
SELECT country, count(*) AS sites, sum(area) AS total_sqm,
  arg_max(osm_id, (area, CASE WHEN osm_type = 'relation' THEN 0 ELSE -1 END, -osm_id)) AS largest_id
FROM site_country GROUP BY country"""

_HAVERSINE = ("2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(n.lat - r.lat) / 2), 2) + "
              "cos(radians(r.lat)) * cos(radians(n.lat)) * pow(sin(radians(n.lon - r.lon) / 2), 2))))")

REJECTED_UNITS_NEAR_POWER_NOTES_SQL = (
    validation_sql.REJECTIONS_CTE.rstrip() + ",\n" + _body(notes_sql.NOTES_CTE).rstrip() + f""",
rejected AS (
  SELECT DISTINCT r.id, r.country, u.lat, u.lon
  FROM rejections r JOIN units u ON r.element_type = u.element_type AND r.element_id = u.element_id),
power_points AS (
  SELECT id, latitude / 10000000.0 AS lat, longitude / 10000000.0 AS lon FROM notes WHERE is_power_related),
near AS (
  SELECT r.id, r.country, n.id AS note_id, {_HAVERSINE} AS d
  FROM rejected r, power_points n
  WHERE abs(n.lat - r.lat) <= 0.01)
SELECT id, country, count(*) AS notes, arg_min(note_id, (d, note_id)) AS nearest_note, min(d) AS nearest_m
FROM near WHERE d <= 1000.0 GROUP BY id, country""")

TILE_NOTE_ASSIGNMENT_SQL = notes_sql.NOTES_CTE.rstrip() + """,
grid AS (
  SELECT name, west, south, east - west AS dlon, north - south AS dlat,
    greatest(1, CAST(ceil((east - west) / 0.5) AS INTEGER)) AS n_lon,
    greatest(1, CAST(ceil((north - south) / 0.5) AS INTEGER)) AS n_lat
  FROM boxes WHERE south IS NOT NULL),
tiles AS (
  SELECT name, CAST(t AS INTEGER) AS tile_idx,
    west + (t // n_lat) * dlon / n_lon AS min_lon, south + (t % n_lat) * dlat / n_lat AS min_lat,
    west + (t // n_lat + 1) * dlon / n_lon AS max_lon, south + (t % n_lat + 1) * dlat / n_lat AS max_lat
  FROM grid, range(0, n_lon * n_lat) r(t)),
points AS (SELECT id, latitude / 10000000.0 AS lat, longitude / 10000000.0 AS lon, updated_at FROM notes),
assigned AS (
  SELECT p.id, t.name, t.tile_idx, p.updated_at FROM points p JOIN tiles t
    ON p.lat >= t.min_lat AND p.lat <= t.max_lat
   AND CASE WHEN t.min_lon > t.max_lon THEN (p.lon >= t.min_lon OR p.lon <= t.max_lon)
            ELSE (p.lon >= t.min_lon AND p.lon <= t.max_lon) END)
"""

TILE_TOP_NOTES_SQL = TILE_NOTE_ASSIGNMENT_SQL + """
SELECT name, tile_idx, CAST(row_number() OVER (PARTITION BY name, tile_idx ORDER BY updated_at DESC, id)
  AS INTEGER) AS rank, id, updated_at
FROM assigned QUALIFY rank <= 10000"""

TILE_NOTE_ASSIGNMENT_SQL = TILE_NOTE_ASSIGNMENT_SQL + "SELECT id, name, tile_idx FROM assigned"

COUNTRY_HINT_OVERVIEW_SQL = (
    _SITES_AND_NOTES + ",\n" + _body(validation_sql.REJECTIONS_CTE).replace("units AS (", "vunits AS (", 1)
    .replace("FROM units u", "FROM vunits u").rstrip() + f""",
site_country AS (
  SELECT x.osm_type, x.osm_id, arg_min(b.name, (b.area, b.name)) AS country
  FROM export x LEFT JOIN box_area b ON {notes_sql.inside_box('x.centroid_lat', 'x.centroid_lon')}
  GROUP BY x.osm_type, x.osm_id),
n AS (SELECT country, count(*) AS c FROM notes WHERE is_power_related GROUP BY country),
r AS (SELECT country, count(DISTINCT id) AS c FROM rejections GROUP BY country),
s AS (SELECT country, count(*) AS c FROM site_country GROUP BY country),
k AS (SELECT country FROM n UNION SELECT country FROM r UNION SELECT country FROM s)
SELECT k.country, coalesce(n.c, 0) AS power_notes, coalesce(r.c, 0) AS rejected_units,
  coalesce(s.c, 0) AS industrial_sites
FROM k LEFT JOIN n ON n.country IS NOT DISTINCT FROM k.country
LEFT JOIN r ON r.country IS NOT DISTINCT FROM k.country
LEFT JOIN s ON s.country IS NOT DISTINCT FROM k.country""")

MATCH_PLANT_REGISTER_SQL = (
    areas_sql.ELEMENTS_CTE.rstrip() + ",\n" + _body(validation_sql.REJECTIONS_CTE).rstrip() + f""",
places AS (
  SELECT u.element_type || '/' || u.element_id AS unit, f.source_group, u.lat, u.lon
  FROM units u JOIN flags f ON u.element_type = f.element_type AND u.element_id = f.element_id),
pairs AS (
  SELECT r.plant_id, n.unit, {_HAVERSINE} AS d
  FROM plant_register r, places n
  WHERE abs(n.lat - r.lat) <= 0.02 AND coalesce(r.source_group = n.source_group, true)),
nearest AS (
  SELECT plant_id, arg_min(unit, (d, unit)) AS unit, min(d) AS distance_m FROM pairs WHERE d <= 1000 GROUP BY plant_id),
faults AS (SELECT id, list(reason ORDER BY rule_order) AS reasons FROM rejections GROUP BY id),
around AS (
  SELECT r.plant_id, arg_min(x.osm_type || '/' || x.osm_id, (x.area_sqm, x.osm_type || '/' || x.osm_id)) AS site
  FROM plant_register r JOIN export x
    ON r.lon BETWEEN list_min(list_transform(x.ring, lambda q: q.lon)) AND list_max(list_transform(x.ring, lambda q: q.lon))
   AND r.lat BETWEEN list_min(list_transform(x.ring, lambda q: q.lat)) AND list_max(list_transform(x.ring, lambda q: q.lat))
  WHERE {_point_in_ring('r.lon', 'r.lat', 'x.ring')} AND r.plant_id NOT IN (SELECT plant_id FROM nearest)
  GROUP BY r.plant_id)
SELECT r.plant_id, r.capacity_mw, m.unit, m.distance_m,
  CASE WHEN m.unit IS NOT NULL THEN coalesce(f.reasons, []) END AS reasons, a.site
FROM plant_register r LEFT JOIN nearest m USING (plant_id) LEFT JOIN faults f ON f.id = m.unit LEFT JOIN around a USING (plant_id)""")
