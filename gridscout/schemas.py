"""Declared schemas of the raw inputs and of the note tables the import writes."""

from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()

COMMENT = T.StructType([
    T.StructField("date", S), T.StructField("uid", S), T.StructField("user", S),
    T.StructField("action", S), T.StructField("text", S),
])

# A note as the notes feed delivers it: every field is text, comments nested.
NOTE_XML = T.StructType([
    T.StructField("_lat", S), T.StructField("_lon", S), T.StructField("id", S),
    T.StructField("date_created", S), T.StructField("status", S),
    T.StructField("comments", T.StructType([T.StructField("comment", T.ArrayType(COMMENT))])),
])

# One fetched note per row, tagged with the fetch run that returned it.
NOTE_FEED = T.StructType([T.StructField("run_id", L), T.StructField("fetched_at", TS)] + NOTE_XML.fields)

NOTE_USERS = T.StructType([
    T.StructField("id", L), T.StructField("display_name", S),
    T.StructField("created_at", TS), T.StructField("updated_at", TS),
])

NOTES = T.StructType([
    T.StructField("id", L), T.StructField("latitude", I), T.StructField("longitude", I),
    T.StructField("tile", L), T.StructField("country", S), T.StructField("created_at", TS),
    T.StructField("updated_at", TS), T.StructField("status", S), T.StructField("closed_at", TS),
    T.StructField("is_power_related", B), T.StructField("power_keywords", T.ArrayType(S)),
])

NOTE_COMMENTS = T.StructType([
    T.StructField("note_id", L), T.StructField("comment_idx", I), T.StructField("author_id", L),
    T.StructField("body", S), T.StructField("created_at", TS), T.StructField("event", S),
    T.StructField("visible", B),
])

LATLON = T.StructType([T.StructField("lat", D), T.StructField("lon", D)])

OSM_ELEMENT = T.StructType([
    T.StructField("type", S), T.StructField("id", L),
    T.StructField("tags", T.MapType(S, S)),
    T.StructField("lat", D), T.StructField("lon", D),
    T.StructField("nodes", T.ArrayType(L)),
    T.StructField("geometry", T.ArrayType(LATLON)),
    T.StructField("members", T.ArrayType(T.StructType([
        T.StructField("type", S), T.StructField("ref", L), T.StructField("role", S),
        T.StructField("geometry", T.ArrayType(LATLON)),
    ]))),
])

# An area-query answer: {"elements": [...]} in one JSON document.
OSM_DOCUMENT = T.StructType([T.StructField("elements", T.ArrayType(OSM_ELEMENT))])

# A fetched document: the answer to the request for one tile.
NOTE_DOCUMENTS = T.StructType([
    T.StructField("doc_id", L), T.StructField("fetched_at", TS), T.StructField("country", S),
    T.StructField("bbox", S), T.StructField("body", S),
])

POWER_UNITS = T.StructType([
    T.StructField("element_id", L), T.StructField("element_type", S), T.StructField("country", S),
    T.StructField("unit_type", S), T.StructField("tags", T.MapType(S, S)),
    T.StructField("lon", D), T.StructField("lat", D),
])

GAZETTEER = T.StructType([
    T.StructField("name", S), T.StructField("display_name", S), T.StructField("rank", I),
    T.StructField("boundingbox", T.ArrayType(S)),
])

POWER_KEYWORDS = T.StructType([T.StructField("ord", I), T.StructField("keyword", S), T.StructField("lang", S)])
KEYWORD_FILE = T.StructType([T.StructField("line_no", I), T.StructField("value", S)])
PLANT_SOURCE_MAP = T.StructType([T.StructField("source", S), T.StructField("source_group", S)])
PLANT_TECHNOLOGY_MAP = T.StructType([T.StructField("source_group", S), T.StructField("technology", S)])

PLANT_REGISTER = T.StructType([
    T.StructField("plant_id", L), T.StructField("name", S), T.StructField("source_group", S),
    T.StructField("capacity_mw", D), T.StructField("lon", D), T.StructField("lat", D),
])

REJECTION_PROPERTIES = T.StructType([
    T.StructField("id", S), T.StructField("element_id", L), T.StructField("element_type", S),
    T.StructField("country", S), T.StructField("unit_type", S), T.StructField("reason", S),
    T.StructField("keywords", S), T.StructField("details", S), T.StructField("timestamp", S),
    T.StructField("url", S),
])

REJECTION_COLLECTION = T.StructType([
    T.StructField("type", S),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", S),
        T.StructField("geometry", T.StructType([
            T.StructField("type", S), T.StructField("coordinates", T.ArrayType(D)),
        ])),
        T.StructField("properties", REJECTION_PROPERTIES),
    ]))),
])

TABLES = {
    "note_feed": NOTE_FEED,
    "note_users": NOTE_USERS,
    "osm_elements": OSM_ELEMENT,
    "power_units": POWER_UNITS,
    "gazetteer": GAZETTEER,
    "power_keywords": POWER_KEYWORDS,
    "keyword_file": KEYWORD_FILE,
    "plant_source_map": PLANT_SOURCE_MAP,
    "plant_technology_map": PLANT_TECHNOLOGY_MAP,
    "plant_register": PLANT_REGISTER,
    "note_documents": NOTE_DOCUMENTS,
}
