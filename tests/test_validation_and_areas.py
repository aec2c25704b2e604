"""Power-unit rules and industrial selection on rows built here."""

from pyspark.sql import functions as F

from gridscout.operators import areas as A
from gridscout.operators import validation as V
from gridscout.schemas import OSM_ELEMENT, PLANT_SOURCE_MAP, PLANT_TECHNOLOGY_MAP, POWER_UNITS

SOURCES = [("solar", "Solar"), ("wind", "Wind"), ("diesel", "Oil"), ("diesel", "Oil")]
TECHS = [("Solar", "photovoltaic"), ("Oil", "combustion")]


def _unit(i, tags, unit="plant", country="Xland"):
    return (i, "way", country, unit, tags, 1.0, 2.0)


def _reasons(spark, units):
    df = spark.createDataFrame(units, POWER_UNITS)
    flags = V.rule_flags(df, spark.createDataFrame(SOURCES, PLANT_SOURCE_MAP))
    rows = V.rejections(flags, spark.createDataFrame(TECHS, PLANT_TECHNOLOGY_MAP)).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r.element_id, r.rule_order)):
        out.setdefault(r.element_id, []).append((r.reason, r.keywords))
    return out


def test_rules_in_order_with_their_gates(spark):
    ok = {"plant:source": "solar", "plant:method": "photovoltaic", "name": "S", "plant:output:electricity": "5 MW"}
    units = [
        _unit(1, ok),
        _unit(2, {"name": "x", "plant:output:electricity": "yes"}),              # no source: name rule only
        _unit(3, {"plant:source": "battery"}),                                    # unknown source: nothing else
        _unit(4, {"plant:source": "wind", "name:en": "W", "plant:output:electricity": "2 MW"}),  # wind: no tech
        _unit(5, {"plant:source": "diesel", "plant:type": "turbine", "plant:output:electricity": "yes"}),
        _unit(6, dict(ok, **{"plant:output:electricity": "5 kV"})),
        _unit(7, dict(ok, **{"plant:output:electricity": "2.7Mw"})),
        _unit(8, dict(ok, **{"plant:output:electricity": "30MW"})),
        _unit(9, {"generator:source": "solar", "generator:method": "photovoltaic", "name": "g",
                  "generator:output:electricity": "1 MW"}, unit="generator"),
        _unit(10, None),
        _unit(11, {"generator:source": "solar", "plant:method": "photovoltaic", "name": "n",
                   "plant:output:electricity": "1 MW", "plant:output:steam": "yes"}),
        _unit(1, ok),  # a repeated row counts once
    ]
    got = _reasons(spark, units)
    assert 1 not in got and 8 not in got and 9 not in got and 11 not in got
    assert got[2] == [("Missing source tag", "none")]
    assert got[3] == [("Missing source type", "battery")]
    assert 4 not in got
    assert got[5] == [("Missing technology type", "turbine"), ("Missing name tag", "none"),
                      ("Capacity placeholder value", "none")]
    assert got[6] == [("Capacity regex no match", "5 kV"), ("Unsupported capacity unit", "5 kV")]
    assert got[7] == [("Capacity regex no match", "2.7Mw")]
    assert got[10] == [("Missing source tag", "none"), ("Missing name tag", "none")]


def test_tag_text_of_details(spark):
    # made-up tags for the test, one value holding a quote
    df = spark.createDataFrame([({"b": "it's", "a": "x"},)], "tags map<string,string>")
    assert df.select(V.tags_text(F.col("tags"))).first()[0] == "tags: {'a': 'x', 'b': \"it's\"}"


def _way(i, tags, pts):
    return ("way", i, tags, None, None, None, [{"lat": a, "lon": b} for a, b in pts], None)


def _rel(i, tags, members):
    return ("relation", i, tags, None, None, None, None,
            [{"type": t, "ref": r, "role": role, "geometry": None if g is None else [{"lat": a, "lon": b} for a, b in g]}
             for t, r, role, g in members])


SQ = [(0.0, 0.0), (0.0, 0.01), (0.01, 0.01), (0.01, 0.0), (0.0, 0.0)]
BIG = [(0.0, 0.0), (0.0, 0.02), (0.01, 0.03), (0.02, 0.02), (0.02, 0.0), (0.0, 0.0)]


def test_selection_members_and_largest_ring(spark):
    ind = {"landuse": "industrial"}
    rows = [
        _way(1, ind, SQ), _way(1, ind, SQ), _way(2, {"landuse": "Industrial"}, SQ),
        _way(3, {"landuse": "industrial;retail"}, SQ), _way(4, None, BIG), _way(5, ind, SQ[:2]),
        _rel(9, dict(ind, type="multipolygon"), [("way", 4, "outer", SQ), ("way", 1, "inner", BIG),
                                                 ("way", 77, "outer", SQ[:2]), ("node", 6, "label", None)]),
        ("node", 6, ind, 1.0, 1.0, None, None, None),
    ]
    osm = spark.createDataFrame(rows, OSM_ELEMENT)
    sel = {(r.type, r.id): r.reason for r in A.select_industrial(A.distinct_elements(osm)).collect()}
    assert sel == {("way", 1): "tagged", ("way", 5): "tagged", ("relation", 9): "tagged", ("way", 4): "member"}
    m = {(r.type, r.id): r for r in A.measure(A.select_industrial(A.distinct_elements(osm))).collect()}
    assert m[("way", 5)].area_sqm is None
    assert len(m[("relation", 9)].ring) == len(BIG)  # the inner ring has more vertices and wins
    assert m[("way", 4)].area_sqm > m[("way", 1)].area_sqm


def test_box_filter_edges_and_antimeridian(spark):
    ind = {"landuse": "industrial"}
    rows = [_way(1, ind, SQ), _way(2, ind, [(p[0], p[1] + 179.985) for p in SQ]),
            _way(3, ind, [(p[0] + 10, p[1]) for p in SQ])]
    osm = A.distinct_elements(spark.createDataFrame(rows, OSM_ELEMENT))

    def ids(box):
        return sorted(r.id for r in A.select_industrial(osm, box).collect())

    assert ids((0.01, 0.01, 1.0, 1.0)) == [1]          # touching a corner counts
    assert ids((-1.0, 179.99, 1.0, -179.0)) == [2]      # across the antimeridian
    assert ids((5.0, -1.0, 20.0, 1.0)) == [3]
    assert ids(None) == [1, 2, 3]
