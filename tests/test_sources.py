"""Readers of the exchange formats and the way geometry from node refs."""

import json
import os
import tempfile

from gridscout.operators.areas import resolve_way_geometry
from gridscout.schemas import OSM_ELEMENT
from gridscout.sources.files import read_keyword_text, read_notes_xml, read_osm_json

NOTES_XML = """<osm version="0.6"><note lon="0.1" lat="51.5"><id>7</id>
 <date_created>2013-02-20 10:31:02 UTC</date_created><status>open</status>
 <comments><comment><date>2013-02-20 10:31:02 UTC</date><uid>1</uid><user>Al</user>
 <action>opened</action><text>power out</text></comment>
 <comment><date>2013-02-21 10:31:02 UTC</date><action>commented</action><text/></comment></comments></note>
 <note lon="1" lat="2"><id>8</id></note></osm>"""


def _write(text, name):
    d = tempfile.mkdtemp(prefix="sources-")
    with open(os.path.join(d, name), "w", encoding="utf-8") as f:
        f.write(text)
    return d


def test_notes_xml_reads_every_note_as_text(spark):
    rows = {r.id: r for r in read_notes_xml(spark, _write(NOTES_XML, "a.xml"), run_id=3).collect()}
    assert set(rows) == {"7", "8"}
    assert rows["7"]._lat == "51.5" and rows["7"].run_id == 3
    texts = [c.text for c in rows["7"].comments.comment]
    assert texts[0] == "power out" and texts[1] in ("", None)
    assert rows["8"].comments is None and rows["8"].date_created is None


def test_area_answer_json(spark):
    doc = {"elements": [
        {"type": "way", "id": 1, "tags": {"landuse": "industrial"}, "nodes": [10, 11],
         "geometry": [{"lat": 1.0, "lon": 2.0}, {"lat": 1.5, "lon": 2.5}]},
        {"type": "node", "id": 10, "lat": 1.0, "lon": 2.0},
        {"type": "relation", "id": 5, "tags": {"type": "multipolygon"},
         "members": [{"type": "way", "ref": 1, "role": "outer", "geometry": [{"lat": 1.0, "lon": 2.0}]}]}]}
    df = read_osm_json(spark, _write(json.dumps(doc), "answer.json"))
    got = {(r.type, r.id): r for r in df.collect()}
    assert set(got) == {("way", 1), ("node", 10), ("relation", 5)}
    assert got[("relation", 5)].members[0].role == "outer" and got[("way", 1)].geometry[1].lon == 2.5


def test_keyword_file_lines_in_order(spark):
    rows = read_keyword_text(spark, _write("power\n  \n\tsubstation \nkV\n", "kw.txt")).collect()
    assert [(r.line_no, r.value) for r in rows] == [(1, "power"), (2, "  "), (3, "\tsubstation "), (4, "kV")]


def test_way_geometry_from_node_refs(spark):
    rows = [("node", 1, None, 0.0, 0.0, None, None, None), ("node", 2, None, 0.0, 1.0, None, None, None),
            ("node", 3, None, 1.0, 1.0, None, None, None),
            ("way", 10, None, None, None, [3, 1, 2, 3], None, None),
            ("way", 11, None, None, None, [1, 99], None, None),
            ("way", 12, None, None, None, [1, 2], [{"lat": 5.0, "lon": 5.0}], None)]
    out = {r.id: r.geometry for r in resolve_way_geometry(spark.createDataFrame(rows, OSM_ELEMENT)).collect()
           if r.type == "way"}
    assert [(p.lat, p.lon) for p in out[10]] == [(1.0, 1.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0)]
    assert out[11] is None and [(p.lat, p.lon) for p in out[12]] == [(5.0, 5.0)]
