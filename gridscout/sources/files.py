"""Readers for the exchange formats of the mapping tools.

* notes XML documents (``<osm><note lat=.. lon=..>...</note></osm>``), any number
  of files in a folder, one row per ``note`` element;
* area-query JSON answers (``{"elements": [...]}``), one document per file;
* folders of per-country rejection FeatureCollections;
* plain keyword files, one keyword per line.

All are distributed file scans; a folder of many files is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridscout.schemas import NOTE_XML, OSM_DOCUMENT, REJECTION_COLLECTION


def read_notes_xml(spark: SparkSession, path: str, run_id: int | None = None) -> DataFrame:
    """Read every ``note`` element of the XML documents under ``path``.

    The schema is declared with all fields as text, so nothing is lost or
    re-typed before validation. Malformed records are dropped by the reader;
    the good notes of a damaged file are kept. With ``run_id`` the rows are
    tagged with that fetch run, giving the note feed layout.
    """
    df = (spark.read.format("xml")
          .option("rowTag", "note")
          .option("mode", "DROPMALFORMED")
          .schema(NOTE_XML)
          .load(path))
    if run_id is not None:
        df = df.select(F.lit(run_id).cast("bigint").alias("run_id"),
                       F.current_timestamp().alias("fetched_at"), "*")
    return df


def read_osm_json(spark: SparkSession, path: str) -> DataFrame:
    """Read area-query answers and return one row per element."""
    docs = spark.read.schema(OSM_DOCUMENT).option("multiLine", "true").json(path)
    return docs.select(F.explode("elements").alias("e")).select("e.*")


def read_rejection_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of rejection FeatureCollections back into rows.

    One row per feature, with the point as lon/lat and, where ``details`` holds
    the printed tag map (``tags: {'k': 'v', ...}``), that map recovered as
    ``tags``.
    """
    fc = (spark.read.schema(REJECTION_COLLECTION).option("multiLine", "true")
          .json(path).withColumn("source_file", F.input_file_name()))
    rows = fc.select("source_file", F.explode("features").alias("f"))
    details = F.col("f.properties.details")
    tags = F.when(
        details.startswith("tags: "),
        F.from_json(F.substring(details, 7, 1 << 30), "map<string,string>",
                    {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}),
    )
    return rows.select(
        "f.properties.*",
        F.col("f.geometry.coordinates").getItem(0).alias("lon"),
        F.col("f.geometry.coordinates").getItem(1).alias("lat"),
        tags.alias("tags"),
        F.regexp_extract("source_file", r"([^/]+)\.geojson$", 1).alias("file_key"),
    )


def read_keyword_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyword file as (line_no, value) rows, blank lines included."""
    lines = spark.read.text(path)
    return lines.select(
        (F.row_number().over(_file_order()) ).cast("int").alias("line_no"),
        F.col("value"),
    )


def _file_order():
    from pyspark.sql import Window
    # keyword files are small, single files; their line order is the read order
    return Window.orderBy(F.monotonically_increasing_id())
