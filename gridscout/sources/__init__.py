"""Readers for the raw inputs: Parquet tables, notes XML, area-query JSON,
rejection GeoJSON folders and keyword text files."""

from gridscout.sources.tables import read_table, Tables
from gridscout.sources.files import (
    read_notes_xml, read_osm_json, read_rejection_geojson, read_keyword_text,
)

__all__ = ["read_table", "Tables", "read_notes_xml", "read_osm_json",
           "read_rejection_geojson", "read_keyword_text"]
