"""Validation of power plant and generator tags.

Every unit (``u`` = its unit_type, ``plant`` or ``generator``) is checked by
nine rules in order; each failed rule gives one rejection row:

1. no ``u:source`` (nor ``generator:source``): 'Missing source tag'; then only
   the name rule runs;
2. source not in the source mapping: 'Missing source type', keywords = the
   source; nothing else is reported;
3. no ``u:method`` / ``u:type`` and the source group is not Wind:
   'Missing technology tag';
4. (source group, technology) not in the technology mapping:
   'Missing technology type', keywords = the technology;
5. no ``name`` and no ``name:*`` key: 'Missing name tag';
6. no ``u:output:electricity``: 'Missing output tag';
7. output is exactly ``yes``: 'Capacity placeholder value';
8. otherwise output not "number [spaces] MW": 'Capacity regex no match';
9. ... and its unit (number, spaces, letters) is not a power unit:
   'Unsupported capacity unit'.

Rules are column expressions over the unit row; the two mappings are small
equi-joined dimension tables. Rows are produced with one ``posexplode`` of
the compacted rule array, so each unit is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Texts of the rejection rows, as the rejection files carry them.
REASONS = (
    (1, "Missing source tag"),
    (2, "Missing source type"),
    (3, "Missing technology tag"),
    (4, "Missing technology type"),
    (5, "Missing name tag"),
    (6, "Missing output tag"),
    (7, "Capacity placeholder value"),
    (8, "Capacity regex no match"),
    (9, "Unsupported capacity unit"),
)
NO_KEYWORDS = "none"
PLACEHOLDER = "yes"
ELEMENT_URL = "https://www.openstreetmap.org/"
WIND_GROUP = "Wind"
# A well-formed capacity: a number, optional spaces, then MW (case counts).
CAPACITY_RE = r"^[0-9]+(\.[0-9]+)?\s*MW$"
# A value of the form number, optional spaces, letters; group 3 is the unit.
UNIT_RE = r"^([0-9]+(\.[0-9]+)?)\s*([A-Za-z]+)$"
# Units of power, compared ignoring case.
POWER_UNITS = ("w", "kw", "mw", "mwp", "gw")


def _tag(key: Column) -> Column:
    return F.try_element_at(F.col("tags"), key)


def distinct_units(units: DataFrame) -> DataFrame:
    """One row per (element_type, element_id); repeated rows are copies."""
    return units.dropDuplicates(["element_type", "element_id"])


def rule_flags(units: DataFrame, source_map: DataFrame) -> DataFrame:
    """The tag facts the rules read, one row per distinct unit."""
    u = F.col("unit_type")
    own_source = _tag(F.concat(u, F.lit(":source")))
    gen_source = _tag(F.lit("generator:source"))
    src_key = F.when(own_source.isNotNull(), F.concat(u, F.lit(":source"))).when(
        gen_source.isNotNull(), F.lit("generator:source"))
    technology = F.coalesce(_tag(F.concat(u, F.lit(":method"))), _tag(F.concat(u, F.lit(":type"))))
    keys = F.coalesce(F.map_keys("tags"), F.array().cast("array<string>"))
    has_name = F.exists(keys, lambda k: (k == "name") | k.startswith("name:"))
    output = _tag(F.concat(u, F.lit(":output:electricity")))
    mapping = source_map.select("source", "source_group").dropDuplicates(["source"])
    df = (distinct_units(units)
          .withColumn("source", F.coalesce(own_source, gen_source))
          .withColumn("source_key", src_key)
          .withColumn("technology", technology)
          .withColumn("has_name", has_name)
          .withColumn("output", output)
          .withColumn("capacity_ok", F.coalesce(output.rlike(CAPACITY_RE), F.lit(False)))
          .withColumn("tag_count", F.coalesce(F.size("tags"), F.lit(0)).cast("int")))
    return df.join(mapping, "source", "left")


FLAG_COLUMNS = ["element_type", "element_id", "source", "source_group", "technology", "has_name",
                "output", "capacity_ok", "tag_count"]


def tags_text(tags: Column) -> Column:
    """``tags: {'k': 'v', ...}`` with keys sorted, as the rejection details
    print a tag map (values holding a single quote are double-quoted)."""
    entries = F.array_sort(F.coalesce(F.map_entries(tags), F.array().cast("array<struct<key:string,value:string>>")))

    def quote(s: Column) -> Column:
        esc = F.regexp_replace(s, r"\\", r"\\\\")
        return F.when(s.contains("'") & ~s.contains('"'), F.concat(F.lit('"'), esc, F.lit('"'))).otherwise(
            F.concat(F.lit("'"), F.regexp_replace(esc, "'", r"\\'"), F.lit("'")))

    body = F.array_join(F.transform(entries, lambda e: F.concat(quote(e["key"]), F.lit(": "), quote(e["value"]))), ", ")
    return F.concat(F.lit("tags: {"), body, F.lit("}"))


def rejections(flags: DataFrame, tech_map: DataFrame) -> DataFrame:
    """One row per failed rule per unit (columns of the rejection files)."""
    techs = tech_map.select("source_group", "technology").distinct().withColumn("_tech_ok", F.lit(True))
    df = flags.join(techs, ["source_group", "technology"], "left")
    u = F.col("unit_type")
    has_source = F.col("source").isNotNull()
    known = has_source & F.col("source_group").isNotNull()
    unit = F.regexp_extract(F.col("output"), UNIT_RE, 3)
    unit_ok = F.lower(unit).isin(*POWER_UNITS)
    has_unit_form = F.coalesce(F.col("output").rlike(UNIT_RE), F.lit(False))
    output_key = F.concat(u, F.lit(":output:electricity"))
    tags_txt = tags_text(F.col("tags"))
    unparsed = F.format_string("Tag '%s' has value '%s' which could not be parsed", output_key, F.col("output"))

    def rule(order: int, cond: Column, keywords: Column, details: Column) -> Column:
        return F.when(cond, F.struct(F.lit(order).alias("rule_order"), F.lit(dict(REASONS)[order]).alias("reason"),
                                     keywords.alias("keywords"), details.alias("details")))

    none = F.lit(NO_KEYWORDS)
    tech_missing = known & F.col("technology").isNull() & (F.col("source_group") != WIND_GROUP)
    tech_unknown = known & F.col("technology").isNotNull() & F.col("_tech_ok").isNull()
    out_missing = known & F.col("output").isNull()
    placeholder = known & (F.col("output") == PLACEHOLDER)
    bad_capacity = known & F.col("output").isNotNull() & (F.col("output") != PLACEHOLDER) & ~F.col("capacity_ok")
    rules = F.array_compact(F.array(
        rule(1, ~has_source, none, tags_txt),
        rule(2, has_source & F.col("source_group").isNull(), F.col("source"),
             F.format_string("Source value '%s' from tag '%s' is not recognized", F.col("source"), F.col("source_key"))),
        rule(3, tech_missing, none,
             F.format_string("No technology tag found. Element has %d tags but none specify technology", F.col("tag_count"))),
        rule(4, tech_unknown, F.col("technology"),
             F.format_string('"%s" not found in technology_mapping. Ensure updating source_technology_mapping with "%s"',
                             F.col("technology"), F.col("source_group"))),
        rule(5, (~has_source | known) & ~F.col("has_name"), none, tags_txt),
        rule(6, out_missing, none, tags_txt),
        rule(7, placeholder, none,
             F.format_string("Tag '%s' contains placeholder value 'yes' instead of actual capacity", output_key)),
        rule(8, bad_capacity, F.col("output"), unparsed),
        rule(9, bad_capacity & has_unit_form & ~unit_ok, F.col("output"), unparsed),
    ))
    ex = df.select("element_id", "element_type", "country", "unit_type", "lon", "lat",
                   F.explode(rules).alias("r"))
    rid = F.concat(F.col("element_type"), F.lit("/"), F.col("element_id").cast("string"))
    return ex.select(
        rid.alias("id"), "element_id", "element_type", "country", "unit_type",
        F.col("r.rule_order").cast("int").alias("rule_order"), F.col("r.reason").alias("reason"),
        F.col("r.keywords").alias("keywords"), F.col("r.details").alias("details"),
        F.concat(F.lit(ELEMENT_URL), rid).alias("url"), "lon", "lat")


def capacity_mw(flags: DataFrame) -> Column:
    return F.regexp_extract(F.col("output"), r"^([0-9]+(\.[0-9]+)?)", 1).cast("double")


def file_key(country: Column) -> Column:
    """Per-country file name: spaces become '_', commas and letters kept."""
    return F.concat(F.regexp_replace(country, " ", "_"), F.lit(".geojson"))
