"""Areas by box and by country, and comment languages, against plain Python over the same rows."""

import json
import os
from collections import Counter

import pytest

from gridscout.operators import areas as A
from gridscout.plans import notes
from gridscout.sources.tables import Tables


def _touches(row, south, west, north, east):
    points = row.geometry if row.type == "way" else [p for m in row.members or [] for p in m.geometry or []]
    if not points:
        return False
    lats, lons = [p.lat for p in points], [p.lon for p in points]
    lon_ok = (min(lons) <= east and max(lons) >= west) if west <= east else (max(lons) >= west or min(lons) <= east)
    return min(lats) <= north and max(lats) >= south and lon_ok


def _expected(elements, exported, box):
    tagged = {(e.type, e.id): e for e in elements if (e.tags or {}).get("landuse") == "industrial" and e.type != "node"}
    inside = {k for k, e in tagged.items() if _touches(e, *box)}
    members = {("way", m.ref) for k in inside if k[0] == "relation" for m in tagged[k].members or [] if m.type == "way"}
    return (inside | members) & exported


def test_no_country_has_a_box(spark, data_root):
    elements = Tables(spark, os.path.join(data_root, "sf0.001")).osm_elements
    assert A.select_industrial_by_country(elements, []).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_comment_languages(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    power = {r.id for r in notes.power_notes(spark, base).select("id").collect()}
    words = [r.keyword.lower() for r in notes.keyword_dictionary(spark, base).collect()]
    want = Counter()
    for c in notes.import_note_comments(spark, base).collect():
        if c.note_id in power:
            found = ", ".join(w for w in words if w in (c.body or "").lower())
            want[next((lang for word, lang in notes.LANGUAGE_RULES if word in found), notes.OTHER_LANGUAGE)] += 1
    assert {r.language: r.comments for r in notes.note_comment_languages(spark, base).collect()} == want
