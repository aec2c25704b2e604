"""Reference SQL (DuckDB dialect) stating what the power-unit validation
queries return. Input tables are registered as views under their own names."""

from __future__ import annotations

FLAGS_CTE = r"""
WITH units AS (
  SELECT * FROM power_units
  QUALIFY row_number() OVER (PARTITION BY element_type, element_id) = 1),
raw AS (
  SELECT u.*,
    coalesce(u.tags[u.unit_type || ':source'], u.tags['generator:source']) AS source,
    CASE WHEN u.tags[u.unit_type || ':source'] IS NOT NULL THEN u.unit_type || ':source'
         WHEN u.tags['generator:source'] IS NOT NULL THEN 'generator:source' END AS source_key,
    coalesce(u.tags[u.unit_type || ':method'], u.tags[u.unit_type || ':type']) AS technology,
    coalesce(len(list_filter(map_keys(u.tags), lambda k: k = 'name' OR starts_with(k, 'name:'))) > 0, false)
      AS has_name,
    u.tags[u.unit_type || ':output:electricity'] AS output,
    CAST(coalesce(cardinality(u.tags), 0) AS INTEGER) AS tag_count
  FROM units u),
source_map AS (SELECT DISTINCT source, source_group FROM plant_source_map),
flags AS (
  SELECT r.*, m.source_group,
    coalesce(regexp_matches(r.output, '^[0-9]+(\.[0-9]+)?\s*MW$'), false) AS capacity_ok
  FROM raw r LEFT JOIN source_map m ON m.source = r.source)"""

_TAGS_TEXT = r"""('tags: {' || coalesce(array_to_string(list_transform(
    list_sort(map_entries(tags)),
    lambda e: (CASE WHEN contains(e.key, '''') AND NOT contains(e.key, '"')
                    THEN '"' || replace(e.key, '\', '\\') || '"'
                    ELSE '''' || replace(replace(e.key, '\', '\\'), '''', '\''') || '''' END)
              || ': ' ||
              (CASE WHEN contains(e.value, '''') AND NOT contains(e.value, '"')
                    THEN '"' || replace(e.value, '\', '\\') || '"'
                    ELSE '''' || replace(replace(e.value, '\', '\\'), '''', '\''') || '''' END)), ', '), '')
  || '}')"""

REJECTIONS_CTE = FLAGS_CTE + r""",
tech_map AS (SELECT DISTINCT source_group, technology FROM plant_technology_map),
facts AS (
  SELECT f.*, f.source IS NOT NULL AS has_source,
    f.source IS NOT NULL AND f.source_group IS NOT NULL AS known,
    t.technology IS NOT NULL AS tech_ok,
    f.unit_type || ':output:electricity' AS output_key,
    coalesce(regexp_matches(f.output, '^([0-9]+(\.[0-9]+)?)\s*([A-Za-z]+)$'), false) AS unit_form,
    lower(regexp_extract(f.output, '^([0-9]+(\.[0-9]+)?)\s*([A-Za-z]+)$', 3))
      IN ('w', 'kw', 'mw', 'mwp', 'gw') AS unit_ok
  FROM flags f LEFT JOIN tech_map t ON t.source_group = f.source_group AND t.technology = f.technology),
failed AS (
  SELECT *, 1 AS rule_order, 'Missing source tag' AS reason, 'none' AS keywords, """ + _TAGS_TEXT + r""" AS details
  FROM facts WHERE NOT has_source
  UNION ALL
  SELECT *, 2, 'Missing source type', source,
    printf('Source value ''%s'' from tag ''%s'' is not recognized', source, source_key)
  FROM facts WHERE has_source AND source_group IS NULL
  UNION ALL
  SELECT *, 3, 'Missing technology tag', 'none',
    printf('No technology tag found. Element has %d tags but none specify technology', tag_count)
  FROM facts WHERE known AND technology IS NULL AND source_group <> 'Wind'
  UNION ALL
  SELECT *, 4, 'Missing technology type', technology,
    printf('"%s" not found in technology_mapping. Ensure updating source_technology_mapping with "%s"',
           technology, source_group)
  FROM facts WHERE known AND technology IS NOT NULL AND NOT tech_ok
  UNION ALL
  SELECT *, 5, 'Missing name tag', 'none', """ + _TAGS_TEXT + r"""
  FROM facts WHERE (NOT has_source OR known) AND NOT has_name
  UNION ALL
  SELECT *, 6, 'Missing output tag', 'none', """ + _TAGS_TEXT + r"""
  FROM facts WHERE known AND output IS NULL
  UNION ALL
  SELECT *, 7, 'Capacity placeholder value', 'none',
    printf('Tag ''%s'' contains placeholder value ''yes'' instead of actual capacity', output_key)
  FROM facts WHERE known AND output = 'yes'
  UNION ALL
  SELECT *, 8, 'Capacity regex no match', output,
    printf('Tag ''%s'' has value ''%s'' which could not be parsed', output_key, output)
  FROM facts WHERE known AND output IS NOT NULL AND output <> 'yes' AND NOT capacity_ok
  UNION ALL
  SELECT *, 9, 'Unsupported capacity unit', output,
    printf('Tag ''%s'' has value ''%s'' which could not be parsed', output_key, output)
  FROM facts WHERE known AND output IS NOT NULL AND output <> 'yes' AND NOT capacity_ok
    AND unit_form AND NOT coalesce(unit_ok, false)),
rejections AS (
  SELECT element_type || '/' || CAST(element_id AS VARCHAR) AS id, element_id, element_type, country, unit_type,
    CAST(rule_order AS INTEGER) AS rule_order, reason, keywords, details,
    'https://www.openstreetmap.org/' || element_type || '/' || CAST(element_id AS VARCHAR) AS url, lon, lat
  FROM failed)
"""

POWER_UNIT_RULE_FLAGS_SQL = FLAGS_CTE + """
SELECT element_type, element_id, source, source_group, technology, has_name, output, capacity_ok, tag_count
FROM flags"""

VALIDATE_POWER_UNITS_SQL = REJECTIONS_CTE + "SELECT * FROM rejections"

POWER_UNIT_CAPACITY_MW_SQL = FLAGS_CTE + r"""
SELECT element_type, element_id, unit_type, country,
  CAST(regexp_extract(output, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS capacity_mw
FROM flags WHERE capacity_ok"""

REJECTED_ELEMENTS_SQL = REJECTIONS_CTE + """
SELECT id, any_value(country) AS country, any_value(unit_type) AS unit_type,
  list(reason ORDER BY rule_order) AS reasons, CAST(count(*) AS INTEGER) AS reason_count
FROM rejections GROUP BY id"""

REJECTION_REASON_TOTALS_SQL = REJECTIONS_CTE + """
SELECT reason, count(*) AS rows, count(DISTINCT id) AS elements,
  count(*) FILTER (WHERE unit_type = 'plant') AS plants, count(*) FILTER (WHERE unit_type = 'generator') AS generators
FROM rejections GROUP BY reason"""

REJECTION_REPORT_SQL = REJECTIONS_CTE + """
SELECT country, reason, unit_type, CAST(GROUPING(country, reason, unit_type) AS INTEGER) AS level,
  count(*) AS rows, count(DISTINCT id) AS elements
FROM rejections GROUP BY CUBE (country, reason, unit_type)"""

REJECTION_COUNTRY_FILES_SQL = REJECTIONS_CTE + """
SELECT country, replace(country, ' ', '_') || '.geojson' AS file_name, count(*) AS features,
  count(DISTINCT id) AS elements
FROM rejections GROUP BY country"""

VALID_UNITS_BY_COUNTRY_SQL = REJECTIONS_CTE + r"""
SELECT f.country, f.source_group, count(*) AS units, count(*) FILTER (WHERE f.unit_type = 'plant') AS plants,
  sum(CASE WHEN f.capacity_ok THEN CAST(regexp_extract(f.output, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) END)
    AS capacity_mw
FROM flags f
WHERE NOT EXISTS (SELECT 1 FROM rejections r WHERE r.element_type = f.element_type AND r.element_id = f.element_id)
GROUP BY f.country, f.source_group"""

UNSUPPORTED_CAPACITY_UNITS_SQL = FLAGS_CTE + r""",
units_of AS (
  SELECT element_id, regexp_extract(output, '^([0-9]+(\.[0-9]+)?)\s*([A-Za-z]+)$', 3) AS unit
  FROM flags WHERE NOT capacity_ok AND regexp_matches(output, '^([0-9]+(\.[0-9]+)?)\s*([A-Za-z]+)$'))
SELECT unit, count(*) AS units, min(element_id) AS example FROM units_of
WHERE lower(unit) NOT IN ('w', 'kw', 'mw', 'mwp', 'gw') GROUP BY unit"""
