"""Country boxes from the gazetteer and the lookup of points in them.

``country_boxes`` resolves each name to the box of its best gazetteer hit.
``boxes_containing`` labels every point with the boxes that contain it,
smallest box first. A gazetteer has one row per country name, so the lookup is
one constant expression per box evaluated in the point rows: a narrow
projection, no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

BOX_STRUCT = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("south", T.DoubleType()),
    T.StructField("north", T.DoubleType()), T.StructField("west", T.DoubleType()),
    T.StructField("east", T.DoubleType()), T.StructField("area", T.DoubleType()),
])


def country_boxes(gazetteer: DataFrame) -> DataFrame:
    """One row per distinct name: the best hit (lowest rank, then display_name,
    then the box text, so equal hits with different boxes resolve the same way
    every time) and its box read from ``boundingbox`` = [south, north, west, east]. A box
    that is missing, not of four values, or with a value that does not parse
    gives four NULLs; there is no fallback to a worse hit."""
    best = (gazetteer.groupBy("name")
            .agg(F.min(F.struct("rank", "display_name", "boundingbox")).alias("b"))
            .select("name", "b.display_name", "b.boundingbox"))
    bb = F.col("boundingbox")
    vals = [F.try_element_at(bb, F.lit(i)).try_cast("double") for i in range(1, 5)]
    ok = (F.size(bb) == 4) & vals[0].isNotNull() & vals[1].isNotNull() & vals[2].isNotNull() & vals[3].isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    cols = [F.when(ok, v).alias(n) for v, n in zip(vals, ["south", "north", "west", "east"])]
    out = best.select("name", "display_name", *cols)
    return out.withColumn("crosses_antimeridian", F.col("west") > F.col("east"))


def box_area_deg(south: Column, north: Column, west: Column, east: Column) -> Column:
    width = F.when(west > east, east - west + F.lit(360.0)).otherwise(east - west)
    return (north - south) * width


def _python_area(s: float, n: float, w: float, e: float) -> float:
    width = (e - w + 360.0) if w > e else (e - w)
    return (n - s) * width


def boxes_containing(df: DataFrame, boxes: DataFrame, lat: str, lon: str,
                     out: str = "boxes", tol: float = 0.0) -> DataFrame:
    """Add ``out``: array of the boxes (name, south, north, west, east, area)
    containing (lat, lon), edges inclusive (widened by ``tol`` degrees), sorted
    by area then name. Boxes across the antimeridian (west > east) contain
    longitudes >= west or <= east."""
    valid = boxes.where(F.col("south").isNotNull()).select("name", "south", "north", "west", "east")
    rows = valid.collect()
    entries = sorted(
        ((_python_area(r.south, r.north, r.west, r.east), r.name, r) for r in rows),
        key=lambda t: (t[0], t[1]))
    la, lo = F.col(lat), F.col(lon)
    literal_boxes = F.array(*[
        F.struct(F.lit(r.name).alias("name"), F.lit(r.south).alias("south"),
                 F.lit(r.north).alias("north"), F.lit(r.west).alias("west"),
                 F.lit(r.east).alias("east"), F.lit(area).alias("area"))
        for area, _name, r in entries
    ]) if entries else F.array().cast(T.ArrayType(BOX_STRUCT))

    def inside(p, b):
        in_lat = (p["lat"] >= b["south"] - F.lit(tol)) & (p["lat"] <= b["north"] + F.lit(tol))
        in_lon = F.when(b["west"] > b["east"],
                        (p["lon"] >= b["west"] - F.lit(tol)) | (p["lon"] <= b["east"] + F.lit(tol))) \
            .otherwise((p["lon"] >= b["west"] - F.lit(tol)) & (p["lon"] <= b["east"] + F.lit(tol)))
        return in_lat & in_lon

    # the point is wrapped once, so a computed coordinate is evaluated once
    point = F.array(F.struct(la.alias("lat"), lo.alias("lon")))
    hits = F.element_at(F.transform(point, lambda p: F.filter(literal_boxes, lambda b: inside(p, b))), 1)
    empty = F.array().cast(T.ArrayType(BOX_STRUCT))
    return df.withColumn(out, F.coalesce(hits, empty)).withColumn(
        out, F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), F.col(out)).otherwise(empty))


def assign_country(df: DataFrame, boxes: DataFrame, lat: str, lon: str, out: str = "country") -> DataFrame:
    """Label each row with the smallest containing box's name (ties by name)."""
    tmp = "_country_boxes"
    return (boxes_containing(df, boxes, lat, lon, tmp)
            .withColumn(out, F.try_element_at(F.col(tmp), F.lit(1))["name"]).drop(tmp))
