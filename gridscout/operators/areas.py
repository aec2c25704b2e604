"""Industrial land: selection, rings, areas in the UTM zone and the export.

Pipeline (all narrow except the copy removal and the member-way lookup):

1. ``select_industrial``: ways and relations with ``landuse=industrial``
   (exact value), optionally whose point envelope overlaps a box, plus the
   member ways of selected relations (reason ``member``).
2. ``distinct_elements``: of what is selected, ways and relations once per
   (type, id).
3. ``element_ring``: a way's own geometry; for a relation the member ring
   with most points (outers first, so they win ties).
4. ``measure``: centroid, UTM zone, EPSG code and area of every ring.
5. ``export_rows`` / ``audit``: the kept features and every outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gridscout.functions import geo

DEFAULT_MIN_AREA = 10_000.0
# Keys of computed feature properties; a tag with one of these names is
# dropped in favour of the computed value.
COMPUTED_PROPERTIES = ("osm_id", "osm_type", "landuse", "area_sqm", "area_hectares")
# Documented size classes of industrial areas, m^2 (lower bounds inclusive).
AREA_TIERS = ((5_000.0, "<5000"), (10_000.0, "5000-10000"), (50_000.0, "10000-50000"),
              (100_000.0, "50000-100000"), (1_000_000.0, "100000-1000000"))
TOP_TIER = ">=1000000"


def distinct_elements(osm: DataFrame) -> DataFrame:
    """Ways and relations, once per (type, id); repeated rows are copies."""
    return osm.where(F.col("type").isin("way", "relation")).dropDuplicates(["type", "id"])


def resolve_way_geometry(elements: DataFrame) -> DataFrame:
    """Fill the geometry of ways that carry only node references.

    Area queries can return ways as node ids without coordinates; the
    coordinates then come from the node elements of the same answer. Each
    reference is joined to its node by id and the vertices are put back in
    reference order. A way keeps its own geometry when it has one; a way
    with a reference to a node that is absent gets no geometry. A way has a
    bounded number of nodes, so regrouping its vertices is a small group."""
    nodes = (elements.where((F.col("type") == "node") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
             .select(F.col("id").alias("node_id"), "lat", "lon").dropDuplicates(["node_id"]))
    bare = elements.where((F.col("type") == "way") & F.col("geometry").isNull() & F.col("nodes").isNotNull())
    refs = bare.select("id", F.posexplode("nodes").alias("pos", "node_id"))
    placed = refs.join(nodes, "node_id", "left")
    rebuilt = (placed.groupBy("id")
               .agg(F.array_sort(F.collect_list(F.struct("pos", "lat", "lon"))).alias("pts"),
                    F.count(F.lit(1)).alias("n"), F.count("lat").alias("found"))
               .select(F.col("id").alias("_way"),
                       F.when(F.col("n") == F.col("found"),
                              F.transform("pts", lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon"))))
                       .alias("_geometry")))
    is_bare = (F.col("type") == "way") & F.col("geometry").isNull()
    joined = elements.join(rebuilt, is_bare & (F.col("id") == F.col("_way")), "left")
    return joined.withColumn("geometry", F.coalesce(F.col("geometry"), F.col("_geometry"))).drop("_way", "_geometry")


def _points(el_type: Column) -> Column:
    member_pts = F.flatten(F.transform(F.coalesce(F.col("members"), F.array()),
                                       lambda m: F.coalesce(m["geometry"], F.array())))
    return F.when(el_type == "way", F.col("geometry")).otherwise(member_pts)


def _overlaps(env: Column, box: Column) -> Column:
    """Whether an envelope touches a box (south, west, north, east)."""
    lat_ok = (env["min_lat"] <= box["north"]) & (env["max_lat"] >= box["south"])
    east_ok, west_ok = env["min_lon"] <= box["east"], env["max_lon"] >= box["west"]
    # a box across the antimeridian: [west, 180] and [-180, east]
    return lat_ok & F.when(box["west"] <= box["east"], east_ok & west_ok).otherwise(east_ok | west_ok)


def select_industrial(elements: DataFrame, box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Selected elements with ``reason`` 'tagged' or 'member', each once.

    Repeated rows are copies, so they are removed only after the selection.

    ``box`` is (south, west, north, east); edges inclusive."""
    tagged = elements.where(F.try_element_at(F.col("tags"), F.lit("landuse")) == "industrial")
    tagged = distinct_elements(tagged)
    if box is not None:
        return _with_members(_touching(tagged, [("", *box)]), elements).drop("country")
    return _with_members(tagged.withColumn("country", F.lit("")), elements).drop("country")


def select_industrial_by_country(elements: DataFrame, boxes: list[tuple]) -> DataFrame:
    """As ``select_industrial`` for each of the boxes (name, south, west, north, east).

    An element is returned once for each box that it touches, named by ``country``."""
    tagged = elements.where(F.try_element_at(F.col("tags"), F.lit("landuse")) == "industrial")
    return _with_members(_touching(distinct_elements(tagged), boxes), elements)


def _touching(tagged: DataFrame, boxes: list[tuple]) -> DataFrame:
    names = ("country", "south", "west", "north", "east")
    all_boxes = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, b)]) for b in boxes]).cast(
        "array<struct<country:string,south:double,west:double,north:double,east:double>>")
    env = geo.ring_envelope(_points(F.col("type")))
    hit = geo.let(env, lambda e: F.filter(all_boxes, lambda b: F.coalesce(_overlaps(e, b), F.lit(False))))
    return tagged.withColumn("_box", F.explode(hit)).withColumn("country", F.col("_box.country")).drop("_box")


def _with_members(tagged: DataFrame, elements: DataFrame) -> DataFrame:
    """Tagged elements and the member ways of their relations, each once per country."""
    refs = (tagged.where(F.col("type") == "relation")
            .select("country", F.explode("members").alias("m"))
            .where(F.col("m.type") == "way")
            .select("country", F.col("m.ref").alias("id")).distinct())
    tagged_ways = tagged.where(F.col("type") == "way").select("country", "id")
    members = (elements.where(F.col("type") == "way")
               .join(refs.join(tagged_ways, ["country", "id"], "left_anti"), "id").dropDuplicates(["country", "id"]))
    return (tagged.withColumn("reason", F.lit("tagged"))
            .unionByName(members.withColumn("reason", F.lit("member"))))


def way_ring_facts(ways: DataFrame) -> DataFrame:
    """points, closed and measurable of each way's ring."""
    g = F.col("geometry")
    n = F.coalesce(F.size(g), F.lit(0))
    closed = (n >= 2) & F.coalesce(g[0] == F.element_at(g, -1), F.lit(False))
    return ways.select("id", n.cast("int").alias("points"),
                       F.when(n >= 2, closed).otherwise(F.lit(False)).alias("closed"),
                       (n >= 3).alias("measurable"))


def _ring_candidates() -> Column:
    members = F.coalesce(F.col("members"), F.array())

    def usable(role):
        return lambda m: (m["role"] == role) & F.coalesce(F.size(m["geometry"]) >= 3, F.lit(False))

    return F.concat(F.filter(members, usable("outer")), F.filter(members, usable("inner")))


def relation_ring_facts(relations: DataFrame) -> DataFrame:
    """Candidate counts and the chosen ring of each relation."""
    cands = _ring_candidates()
    best = F.array_max(F.transform(cands, lambda m, i: F.struct(
        F.size(m["geometry"]).alias("points"), (-i).alias("neg_idx"),
        m["role"].alias("role"), m["ref"].alias("ref"))))
    members = F.coalesce(F.col("members"), F.array())
    outer = F.size(F.filter(members, lambda m: (m["role"] == "outer")
                            & F.coalesce(F.size(m["geometry"]) >= 3, F.lit(False))))
    inner = F.size(F.filter(members, lambda m: (m["role"] == "inner")
                            & F.coalesce(F.size(m["geometry"]) >= 3, F.lit(False))))
    staged = relations.select("id", outer.cast("int").alias("outer_rings"),
                              inner.cast("int").alias("inner_rings"), best.alias("_best"))
    return staged.select(
        "id", "outer_rings", "inner_rings",
        F.col("_best.role").alias("chosen_role"), F.col("_best.ref").alias("chosen_ref"),
        F.coalesce(F.col("_best.points"), F.lit(0)).cast("int").alias("points"))


def element_ring(el_type: Column) -> Column:
    """The ring measured for an element: a way's geometry when it has at least
    3 points, a relation's member ring with most points; NULL otherwise."""
    g = F.col("geometry")
    way_ring = F.when(F.coalesce(F.size(g), F.lit(0)) >= 3, g)
    cands = _ring_candidates()
    best = F.array_max(F.transform(cands, lambda m, i: F.struct(
        F.size(m["geometry"]).alias("points"), (-i).alias("neg_idx"), m["geometry"].alias("ring"))))
    return F.when(el_type == "way", way_ring).otherwise(best["ring"])


def measure(elements: DataFrame) -> DataFrame:
    """Add ring, centroid_lon/lat, zone, epsg and area_sqm (NULL without a ring)."""
    df = elements.withColumn("ring", element_ring(F.col("type")))
    df = df.withColumn("_c", geo.ring_centroid(F.col("ring")))
    df = (df.withColumn("centroid_lon", F.col("_c.lon")).withColumn("centroid_lat", F.col("_c.lat"))
          .drop("_c")
          .withColumn("zone", geo.utm_zone(F.col("centroid_lon")))
          .withColumn("epsg", geo.utm_epsg(F.col("zone"), F.col("centroid_lat"))))
    return df.withColumn("area_sqm", geo.utm_ring_area(F.col("ring"), F.col("zone")))


def measured_selection(osm: DataFrame, box=None) -> DataFrame:
    """Selected industrial elements with their measurements."""
    return measure(select_industrial(osm, box))


def audit(measured: DataFrame, min_area: float = DEFAULT_MIN_AREA) -> DataFrame:
    """Outcome of every selected element: kept, too_small or degenerate."""
    area = F.col("area_sqm")
    outcome = (F.when(area.isNull(), "degenerate").when(area >= F.lit(min_area), "kept")
               .otherwise("too_small"))
    return measured.select("type", "id", outcome.alias("outcome"),
                           F.round(area, 2).alias("area_sqm"),
                           F.round(area / 10_000.0, 2).alias("area_hectares"))


def export_rows(measured: DataFrame, min_area: float = DEFAULT_MIN_AREA, *also: str) -> DataFrame:
    """Kept features: computed properties, remaining tags and the closed ring.

    ``area`` (unrounded), the centroid and the columns ``also`` are kept
    beside the export columns for downstream joins."""
    kept = measured.where(F.col("area_sqm") >= F.lit(min_area))
    props = F.map_filter(F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>")),
                         lambda k, v: ~k.isin(*COMPUTED_PROPERTIES))
    ring = F.transform(geo.close_ring(F.col("ring")),
                       lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))
    return kept.select(
        F.col("type").alias("osm_type"), F.col("id").alias("osm_id"),
        F.lit("industrial").alias("landuse"),
        F.round("area_sqm", 2).alias("area_sqm"),
        F.round(F.col("area_sqm") / 10_000.0, 2).alias("area_hectares"),
        props.alias("properties"), ring.alias("ring"),
        F.col("area_sqm").alias("area"), "centroid_lon", "centroid_lat", *also)


EXPORT_COLUMNS = ["osm_type", "osm_id", "landuse", "area_sqm", "area_hectares", "properties", "ring"]


def feature_json(exported: DataFrame) -> Column:
    """One GeoJSON Feature per row as text; non-ASCII kept as is.

    Properties: the computed values (numbers stay numbers), then each
    remaining tag as a string."""
    fixed = F.to_json(F.struct("osm_id", "osm_type", "landuse", "area_sqm", "area_hectares"))
    tags = F.to_json(F.col("properties"))
    props = F.when(F.size("properties") > 0,
                   F.concat(F.regexp_replace(fixed, "}$", ""), F.lit(","), F.regexp_replace(tags, "^[{]", ""))
                   ).otherwise(fixed)
    coords = F.to_json(F.array(F.transform("ring", lambda p: F.array(p["lon"], p["lat"]))))
    return F.concat(F.lit('{"type":"Feature","geometry":{"type":"Polygon","coordinates":'), coords,
                    F.lit('},"properties":'), props, F.lit("}"))


def area_tier(area: Column) -> Column:
    expr = F.lit(TOP_TIER)
    for bound, label in reversed(AREA_TIERS):
        expr = F.when(area < F.lit(bound), F.lit(label)).otherwise(expr)
    return expr


def collection_description(min_area: float) -> str:
    return f"Industrial areas >= {int(min_area)} sqm"
