"""Reference SQL (DuckDB dialect) stating what the note queries return.

Each constant is a complete query over the input tables registered as views
under their own names. The tests run them with DuckDB and compare with the
Spark jobs. They are built from shared CTE fragments: the keyword dictionary,
the checked feed rows, the winning row per note and the notes table.

Timestamps are returned as UTC wall-clock TIMESTAMPs, so results do not
depend on the session time zone.
"""

from __future__ import annotations

_ISO_T = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
_SPACE_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
_SPACE_NAIVE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
_INT = r"^[+-]?[0-9]+$"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WS = r"^\s+|\s+$"


def ts(x: str) -> str:
    """SQL parsing a note date text (the accepted forms) to a UTC TIMESTAMP."""
    return (f"(CASE WHEN regexp_matches({x}, '{_ISO_T}') THEN TRY_CAST(CASE WHEN regexp_matches({x}, '{_HAS_ZONE}') "
            f"THEN {x} ELSE {x} || 'Z' END AS TIMESTAMPTZ) "
            f"WHEN regexp_matches({x}, '{_SPACE_UTC}') THEN TRY_CAST(substr({x}, 1, 19) || 'Z' AS TIMESTAMPTZ) "
            f"WHEN regexp_matches({x}, '{_SPACE_NAIVE}') THEN TRY_CAST({x} || 'Z' AS TIMESTAMPTZ) END) "
            f"AT TIME ZONE 'UTC'")


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '{_WS}', '', 'g')"


DICTIONARY_CTE = """
dictionary AS (
  SELECT CAST(row_number() OVER (ORDER BY part, o) AS INTEGER) AS position, keyword, lang FROM (
    SELECT 0 AS part, CAST(ord AS BIGINT) AS o, keyword, lang FROM power_keywords
    UNION ALL
    SELECT 1, CAST(line_no AS BIGINT), regexp_replace(value, '^[ \\t]+|[ \\t]+$', '', 'g'), 'file'
    FROM keyword_file WHERE regexp_replace(value, '^[ \\t]+|[ \\t]+$', '', 'g') <> '')),
kw AS (SELECT list(keyword ORDER BY position) AS words, count(*) AS n FROM dictionary)"""

CHECKED_CTE = f"""
parsed AS (
  SELECT f.*,
    CASE WHEN regexp_matches({_trim('id')}, '{_INT}') THEN TRY_CAST({_trim('id')} AS BIGINT) END AS note_id,
    CASE WHEN regexp_matches({_trim('_lat')}, '{_NUM}') THEN TRY_CAST({_trim('_lat')} AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches({_trim('_lon')}, '{_NUM}') THEN TRY_CAST({_trim('_lon')} AS DOUBLE) END AS lon,
    {ts('date_created')} AS created_row
  FROM note_feed f),
checked AS (
  SELECT *, CASE
    WHEN id IS NULL OR {_trim('id')} = '' THEN 'missing_id'
    WHEN note_id IS NULL THEN 'bad_id'
    WHEN _lat IS NULL OR _lat = '' OR _lon IS NULL OR _lon = '' THEN 'missing_coordinate'
    WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinate'
    WHEN date_created IS NULL OR date_created = '' THEN 'missing_date'
    WHEN created_row IS NULL THEN 'bad_date' END AS reason
  FROM parsed)"""

_NOTE_TEXT = ("coalesce(array_to_string(list_transform(list_filter(comments.comment, "
              "lambda c: c.text IS NOT NULL AND c.text <> ''), lambda c: lower(c.text)), ' '), '')")
_LAST_CLOSE = "(list_filter(comments.comment, lambda c: c.action = 'closed'))[-1].date"
_MAX_COMMENT = f"list_max(list_transform(comments.comment, lambda c: {ts('c.date')}))"

VALID_CTE = CHECKED_CTE + f""",
valid AS (
  SELECT v.*,
    CASE WHEN status IS NULL OR status = '' THEN 'open' ELSE status END AS status_n,
    CAST(coalesce(len(comments.comment), 0) AS INTEGER) AS n_comments,
    CASE WHEN {_MAX_COMMENT} IS NULL OR {_MAX_COMMENT} < created_row THEN created_row
         ELSE {_MAX_COMMENT} END AS updated_at,
    {ts(_LAST_CLOSE)} AS close_time,
    list_filter((SELECT words FROM kw), lambda k: contains({_NOTE_TEXT}, lower(k))) AS power_keywords
  FROM checked v WHERE reason IS NULL)"""

BOXES_CTE = """
best_hit AS (
  SELECT name, display_name, boundingbox FROM gazetteer
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY rank, display_name, boundingbox NULLS FIRST) = 1),
boxes AS (
  SELECT name, display_name,
    CASE WHEN ok THEN s END AS south, CASE WHEN ok THEN n END AS north,
    CASE WHEN ok THEN w END AS west, CASE WHEN ok THEN e END AS east,
    CASE WHEN ok THEN w > e END AS crosses_antimeridian
  FROM (SELECT *, coalesce(len(boundingbox) = 4 AND s IS NOT NULL AND n IS NOT NULL
                           AND w IS NOT NULL AND e IS NOT NULL, false) AS ok
        FROM (SELECT name, display_name, boundingbox,
                TRY_CAST(boundingbox[1] AS DOUBLE) AS s, TRY_CAST(boundingbox[2] AS DOUBLE) AS n,
                TRY_CAST(boundingbox[3] AS DOUBLE) AS w, TRY_CAST(boundingbox[4] AS DOUBLE) AS e
              FROM best_hit))),
box_area AS (
  SELECT name, south, north, west, east,
    (north - south) * CASE WHEN west > east THEN east - west + 360 ELSE east - west END AS area
  FROM boxes WHERE south IS NOT NULL)"""


def inside_box(lat: str, lon: str, b: str = "b") -> str:
    return (f"({lat} >= {b}.south AND {lat} <= {b}.north AND CASE WHEN {b}.west > {b}.east "
            f"THEN ({lon} >= {b}.west OR {lon} <= {b}.east) ELSE ({lon} >= {b}.west AND {lon} <= {b}.east) END)")


def tile_x(lon: str) -> str:
    return f"CAST(trunc(({lon} + 180.0) / 360.0 * 65536) AS BIGINT)"


def tile_y(lat: str) -> str:
    return f"CAST(trunc((1 - asinh(tan(radians({lat}))) / pi()) / 2 * 65536) AS BIGINT)"


def packed_tile(lat: str, lon: str) -> str:
    return f"((CAST(16 AS BIGINT) << 28) | ({tile_x(lon)} << 14) | {tile_y(lat)})"


def _fixed(x: str) -> str:
    return f"TRY_CAST(trunc({x} * 10000000.0) AS INTEGER)"


NOTES_CTE = "WITH " + DICTIONARY_CTE + "," + VALID_CTE + "," + BOXES_CTE + f""",
winner AS (
  SELECT *, first_value(created_row) OVER (PARTITION BY note_id ORDER BY run_id, created_row) AS first_created
  FROM valid
  QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY run_id DESC, n_comments DESC) = 1),
placed AS (
  SELECT w.note_id, arg_min(b.name, (b.area, b.name)) AS country
  FROM winner w JOIN box_area b ON {inside_box('w.lat', 'w.lon')}
  GROUP BY w.note_id),
notes AS (
  SELECT w.note_id AS id, {_fixed('w.lat')} AS latitude, {_fixed('w.lon')} AS longitude,
    {packed_tile('w.lat', 'w.lon')} AS tile, p.country,
    w.first_created AS created_at, w.updated_at, w.status_n AS status,
    CASE WHEN w.status_n = 'closed' THEN w.close_time END AS closed_at,
    len(w.power_keywords) > 0 AS is_power_related, w.power_keywords
  FROM winner w LEFT JOIN placed p ON p.note_id = w.note_id)
"""

KEYWORD_DICTIONARY_SQL = "WITH " + DICTIONARY_CTE + "\nSELECT position, keyword, lang FROM dictionary"

KEYWORD_CATALOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY encode(keyword), ord) AS INTEGER) AS rank, keyword,
  count(*) OVER () AS total
FROM power_keywords"""

NOTE_QUARANTINE_SQL = "WITH " + CHECKED_CTE + """
SELECT run_id, id, _lat, _lon, date_created, reason FROM checked WHERE reason IS NOT NULL"""

NOTE_POWER_TAGS_SQL = "WITH " + DICTIONARY_CTE + "," + VALID_CTE + """
SELECT run_id, note_id AS id, len(power_keywords) > 0 AS is_power_related, power_keywords FROM valid"""

NOTE_LIFECYCLE_SQL = "WITH " + DICTIONARY_CTE + "," + VALID_CTE + """
SELECT run_id, note_id AS id, status_n AS status, created_row AS created_at,
  CASE WHEN status_n = 'closed' THEN close_time END AS closed_at, updated_at, n_comments AS comments
FROM valid"""

NOTE_COORDINATES_SQL = "WITH " + DICTIONARY_CTE + "," + VALID_CTE + f""",
pts AS (SELECT DISTINCT note_id, _lat, _lon, lat, lon FROM valid)
SELECT note_id AS id, {_fixed('lat')} AS latitude, {_fixed('lon')} AS longitude,
  {_fixed('lat')} / 10000000.0 AS lat_deg, {_fixed('lon')} / 10000000.0 AS lon_deg
FROM pts"""

NOTE_TILE_IDS_SQL = "WITH " + DICTIONARY_CTE + "," + VALID_CTE + f""",
pts AS (SELECT DISTINCT note_id, _lat, _lon, lat, lon FROM valid)
SELECT note_id AS id, {tile_x('lon')} AS tile_x, {tile_y('lat')} AS tile_y, {packed_tile('lat', 'lon')} AS tile
FROM pts"""

COUNTRY_BBOX_LOOKUP_SQL = "WITH " + BOXES_CTE + """
SELECT name, display_name, south, north, west, east, crosses_antimeridian FROM boxes"""

NOTE_COUNTRY_ASSIGN_SQL = "WITH " + DICTIONARY_CTE + "," + VALID_CTE + "," + BOXES_CTE + f""",
pts AS (SELECT DISTINCT note_id, lat, lon FROM valid)
SELECT p.note_id AS id, p.lat, p.lon, arg_min(b.name, (b.area, b.name)) AS country
FROM pts p LEFT JOIN box_area b ON {inside_box('p.lat', 'p.lon')}
GROUP BY p.note_id, p.lat, p.lon"""

NOTE_TILE_SUMMARY_SQL = "WITH " + DICTIONARY_CTE + "," + CHECKED_CTE + f""",
tagged AS (
  SELECT run_id, reason, {packed_tile('lat', 'lon')} AS tile,
    len(list_filter((SELECT words FROM kw), lambda k: contains({_NOTE_TEXT}, lower(k)))) > 0 AS power
  FROM checked WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT run_id, tile, count(*) AS returned, count(*) FILTER (WHERE reason IS NULL) AS valid,
  count(*) FILTER (WHERE reason IS NULL AND power) AS power
FROM tagged GROUP BY run_id, tile HAVING count(*) FILTER (WHERE reason IS NULL) > 0"""

NOTE_IMPORT_SUMMARY_SQL = "WITH " + DICTIONARY_CTE + "," + VALID_CTE + """
SELECT (SELECT count(DISTINCT run_id) FROM note_feed) AS runs, count(*) AS total_notes,
  count(*) FILTER (WHERE len(power_keywords) > 0) AS power_notes,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE round(100.0 * count(*) FILTER (WHERE len(power_keywords) > 0) / count(*), 1) END AS power_percent,
  (SELECT n FROM kw) AS keyword_count
FROM valid"""

_VERSIONS_CTE = """,
versions AS (
  SELECT note_id AS id, run_id, n_comments AS comments, status_n AS status FROM valid
  QUALIFY row_number() OVER (PARTITION BY note_id, run_id ORDER BY n_comments DESC) = 1)"""

NOTE_THREAD_CHANGES_SQL = "WITH " + DICTIONARY_CTE + "," + VALID_CTE + _VERSIONS_CTE + """
SELECT id, run_id, comments,
  CAST(comments - coalesce(lag(comments) OVER (PARTITION BY id ORDER BY run_id), 0) AS INTEGER) AS added,
  status,
  coalesce(status <> lag(status) OVER (PARTITION BY id ORDER BY run_id), false) AS status_changed
FROM versions"""

STALE_NOTE_VERSIONS_SQL = "WITH " + DICTIONARY_CTE + "," + VALID_CTE + _VERSIONS_CTE + """,
pairs AS (
  SELECT a.id, a.run_id, a.comments, max(b.comments) AS best_comments
  FROM versions a JOIN versions b ON a.id = b.id AND b.run_id < a.run_id
  GROUP BY a.id, a.run_id, a.comments)
SELECT p.id, p.run_id, p.comments,
  (SELECT min(b.run_id) FROM versions b WHERE b.id = p.id AND b.run_id < p.run_id
     AND b.comments = p.best_comments) AS best_run,
  p.best_comments
FROM pairs p WHERE p.comments < p.best_comments"""

IMPORT_NOTES_SQL = NOTES_CTE + "SELECT * FROM notes"

POWER_NOTES_SQL = NOTES_CTE + "SELECT * FROM notes WHERE is_power_related"

POWER_NOTES_BY_COUNTRY_SQL = NOTES_CTE + """
SELECT country, count(*) AS notes FROM notes WHERE is_power_related GROUP BY country"""

NOTES_BY_STATUS_AND_COUNTRY_SQL = NOTES_CTE + """
SELECT country, status, count(*) AS notes, count(*) FILTER (WHERE is_power_related) AS power_notes,
  count(*) FILTER (WHERE is_power_related) / count(*) AS power_share
FROM notes GROUP BY country, status"""

TOP_POWER_KEYWORDS_SQL = NOTES_CTE + """
SELECT keyword, count(*) AS frequency FROM (SELECT unnest(power_keywords) AS keyword FROM notes)
GROUP BY keyword ORDER BY frequency DESC, encode(keyword) LIMIT 20"""

KEYWORD_LANGUAGE_DISTRIBUTION_SQL = NOTES_CTE + """
SELECT CASE
    WHEN lower(array_to_string(power_keywords, ', ')) LIKE '%apagón%' THEN 'Spanish'
    WHEN lower(array_to_string(power_keywords, ', ')) LIKE '%panne%' THEN 'French'
    WHEN lower(array_to_string(power_keywords, ', ')) LIKE '%停电%' THEN 'Chinese'
    WHEN lower(array_to_string(power_keywords, ', ')) LIKE '%энергия%' THEN 'Russian'
    WHEN lower(array_to_string(power_keywords, ', ')) LIKE '%كهرباء%' THEN 'Arabic'
    ELSE 'English/Other' END AS language, count(*) AS notes
FROM notes WHERE is_power_related GROUP BY language"""

KEYWORD_PAIRS_SQL = NOTES_CTE + """,
sets AS (SELECT id, list_distinct(power_keywords) AS k FROM notes),
words AS (SELECT id, unnest(k) AS w FROM sets)
SELECT a.w AS first, b.w AS second, count(*) AS notes
FROM words a JOIN words b ON a.id = b.id AND encode(a.w) < encode(b.w)
GROUP BY a.w, b.w"""

TILE_NOTE_DENSITY_SQL = NOTES_CTE + f"""
SELECT {tile_x('longitude / 10000000.0')} AS tile_x, {tile_y('latitude / 10000000.0')} AS tile_y,
  count(*) AS notes, count(*) FILTER (WHERE is_power_related) AS power_notes
FROM notes GROUP BY ALL ORDER BY notes DESC, tile_x, tile_y"""

NOTE_RESOLUTION_TIMES_SQL = NOTES_CTE + """
SELECT country, count(*) AS closed, count(*) FILTER (WHERE is_power_related) AS power_closed,
  median(epoch(closed_at) - epoch(created_at)) / 86400.0 AS median_days,
  max(epoch(closed_at) - epoch(created_at)) / 86400.0 AS max_days
FROM notes WHERE status = 'closed' AND closed_at IS NOT NULL GROUP BY country"""

RECENT_POWER_NOTES_SQL = NOTES_CTE + """
SELECT id, latitude / 10000000.0 AS lat, longitude / 10000000.0 AS lon, country, created_at,
  array_to_string(power_keywords, ', ') AS keywords
FROM notes
WHERE is_power_related
  AND created_at > (SELECT max(fetched_at) AT TIME ZONE 'UTC' FROM note_feed) - INTERVAL 30 DAYS
ORDER BY created_at DESC"""

NOTES_OPEN_OR_RECENTLY_CLOSED_SQL = NOTES_CTE + """
SELECT id, status, closed_at, updated_at, country FROM notes
WHERE status = 'open'
   OR closed_at >= (SELECT max(fetched_at) AT TIME ZONE 'UTC' FROM note_feed) - INTERVAL 7 DAYS"""

COUNTRY_TILES_SQL = "WITH " + BOXES_CTE + """,
grid AS (
  SELECT name, west, south, east - west AS dlon, north - south AS dlat,
    greatest(1, CAST(ceil((east - west) / 0.5) AS INTEGER)) AS n_lon,
    greatest(1, CAST(ceil((north - south) / 0.5) AS INTEGER)) AS n_lat
  FROM boxes WHERE south IS NOT NULL),
tiles AS (
  SELECT name, CAST(t AS INTEGER) AS tile_idx,
    west + (t // n_lat) * dlon / n_lon AS min_lon, south + (t % n_lat) * dlat / n_lat AS min_lat,
    west + (t // n_lat + 1) * dlon / n_lon AS max_lon, south + (t % n_lat + 1) * dlat / n_lat AS max_lat
  FROM grid, range(0, n_lon * n_lat) r(t))
SELECT *, printf('%.6f,%.6f,%.6f,%.6f', min_lon, min_lat, max_lon, max_lat) AS bbox FROM tiles"""

_AUTHOR_OK = "coalesce(c.uid, '') <> '' AND coalesce(c.\"user\", '') <> ''"

COMMENTS_CTE = NOTES_CTE.rstrip() + f""",
author_names AS (
  SELECT DISTINCT c."user" AS display_name
  FROM (SELECT unnest(comments.comment) AS c FROM valid)
  WHERE {_AUTHOR_OK} AND {ts('c.date')} IS NOT NULL),
new_users AS (
  SELECT (SELECT coalesce(max(id), 0) FROM note_users) + row_number() OVER (ORDER BY encode(display_name)) AS id,
    display_name
  FROM author_names WHERE display_name NOT IN (SELECT display_name FROM note_users)),
all_users AS (SELECT id, display_name FROM note_users UNION ALL SELECT id, display_name FROM new_users),
win_comments AS (
  SELECT note_id, CAST(unnest(range(len(comments.comment))) AS INTEGER) AS comment_idx,
    unnest(comments.comment) AS c
  FROM winner),
note_comments AS (
  SELECT w.note_id, w.comment_idx, u.id AS author_id,
    CASE WHEN w.c.text IS NULL THEN '' WHEN w.c.text = '' THEN NULL ELSE w.c.text END AS body,
    {ts('w.c.date')} AS created_at, coalesce(w.c.action, 'commented') AS event, true AS visible
  FROM win_comments w
  LEFT JOIN all_users u ON u.display_name = w.c."user"
    AND coalesce(w.c.uid, '') <> '' AND coalesce(w.c."user", '') <> ''
  WHERE w.c.date IS NOT NULL AND w.c.date <> '' AND {ts('w.c.date')} IS NOT NULL),
power_comments AS (
  SELECT n.*, c.comment_idx, c.author_id, c.body, c.created_at AS comment_at, c.event
  FROM notes n JOIN note_comments c ON c.note_id = n.id WHERE n.is_power_related)
"""


def _matching(words: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"contains(lower(body), lower('{w}'))" for w in words) + ")"


IMPORT_NOTE_COMMENTS_SQL = COMMENTS_CTE + "SELECT * FROM note_comments"

NOTES_WITH_COMMENTS_SQL = COMMENTS_CTE + """
SELECT n.id, n.latitude / 10000000.0 AS lat, n.longitude / 10000000.0 AS lon, n.country, n.created_at, n.status,
  array_to_string(n.power_keywords, ', ') AS keywords, c.comment_idx, c.body, c.created_at AS comment_at
FROM notes n LEFT JOIN note_comments c ON c.note_id = n.id
WHERE n.is_power_related
ORDER BY n.created_at DESC"""

OUTAGE_COMMENTS_BY_COUNTRY_SQL = COMMENTS_CTE + f"""
SELECT country, count(*) AS comments FROM power_comments
WHERE {_matching(('outage', 'apagón', 'panne', '停电'))} GROUP BY country"""

OUTAGE_RANKING_SQL = COMMENTS_CTE + f"""
SELECT country, count(*) AS outage_reports FROM power_comments
WHERE {_matching(('outage', 'blackout', 'apagón', 'panne'))} GROUP BY country ORDER BY outage_reports DESC"""

MAPPING_ISSUE_COMMENTS_BY_COUNTRY_SQL = COMMENTS_CTE + f"""
SELECT country, count(*) AS issues FROM power_comments
WHERE {_matching(('missing', 'wrong', 'incorrect', 'error'))} GROUP BY country"""

TOP_NOTE_REPORTERS_SQL = COMMENTS_CTE + """,
per_author AS (
  SELECT p.country, u.display_name, count(*) AS comments, count(*) FILTER (WHERE p.event = 'opened') AS opened
  FROM power_comments p JOIN all_users u ON u.id = p.author_id
  GROUP BY p.country, u.display_name)
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY comments DESC, encode(display_name))
  AS INTEGER) AS rank, display_name, comments, opened
FROM per_author
QUALIFY rank <= 10"""

POWER_NOTES_PER_RUN_SQL = "WITH " + DICTIONARY_CTE + "," + VALID_CTE + """,
firsts AS (SELECT note_id, min(run_id) AS run_id FROM valid WHERE len(power_keywords) > 0 GROUP BY note_id),
per_run AS (SELECT run_id, count(*) AS new_power_notes FROM firsts GROUP BY run_id),
rows_per_run AS (SELECT run_id, count(*) AS valid_rows FROM valid GROUP BY run_id)
SELECT p.run_id, p.new_power_notes, r.valid_rows FROM per_run p JOIN rows_per_run r ON r.run_id = p.run_id"""

NEW_POWER_NOTE_ALERTS_SQL = "WITH " + DICTIONARY_CTE + "," + VALID_CTE + """
SELECT note_id AS id, run_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, power_keywords
FROM valid WHERE len(power_keywords) > 0
QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY run_id, n_comments DESC) = 1"""

NOTE_KEYWORD_LANGUAGES_SQL = NOTES_CTE + """,
found AS (SELECT DISTINCT id, unnest(power_keywords) AS keyword FROM notes WHERE is_power_related),
langs AS (SELECT DISTINCT keyword, lang FROM dictionary)
SELECT l.lang, count(DISTINCT f.id) AS notes, count(*) AS keywords
FROM found f JOIN langs l ON l.keyword = f.keyword GROUP BY l.lang"""
